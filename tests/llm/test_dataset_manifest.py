"""The hash tree against one built in plain Python. All texts are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortspark.llm.dataset_manifest import audit

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, key string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (*row[:4], text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The root of some digests, and for each the (left, right) neighbours on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[i].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
            at[i] = place // 16
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in order:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
    trees = [tree([leaf(r, r[4]) for r in sources[s]]) for s in order]
    root, upper = tree([t[0] for t in trees])
    out = []
    for s, (subroot, paths), above in zip(order, trees, upper):
        for r, path in zip(sources[s], paths):
            node = leaf(r, r[5])
            for left, right in path + above:
                node = sha(left + node + right)
            proof = sha("".join(left + right for left, right in path + above))
            out.append((r[0], s, leaf(r, r[4]), subroot, root, proof, node, node == root))
    return out


def check(spark, rows):
    got = audit(spark.createDataFrame(rows, SCHEMA).repartition(5), "received")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_proofs_equal_plain_python(spark):
    rng = random.Random(5)
    rows = []
    for i in rng.sample(range(-3000, 3000), 700) + [2 ** 63 - 1, -2 ** 63, 2 ** 40]:
        source = "hot" if i % 2 else rng.choice([None, "", "é", "z", "Z", *[f"site{k}" for k in range(20)]])
        text = rng.choice([None, "", "Größe", "same", "Some Text " * rng.randint(1, 50)])
        rows.append((i, source, rng.choice([None, "en"]), rng.choice([None, 7]), text, text if i % 3 else "altered", "x", 1))
    check(spark, rows)


@pytest.mark.parametrize("rows", [
    [(1, "a", "en", 1, "x", "x", "k", 1)],
    [(None, None, None, None, None, None, None, None)] * 2 + [(5, None, None, None, "b", "b", None, None)],
    [(7, "a", "en", 1, "twice", "twice", "k", 1)] * 40 + [(6, "a", "en", 1, t, t, "k", 1) for t in "cab"],
], ids=["one row", "no ids", "repeated rows"])
def test_odd_rows(spark, rows):
    check(spark, rows)


def test_empty_table_has_no_proofs(spark):
    assert audit(spark.createDataFrame([], SCHEMA), "received").count() == 0


def test_the_given_order_of_rows_does_not_matter(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                   F.lit(1).alias("n_chars"), F.col("id").cast("string").alias("text")).withColumn("received", F.col("text"))
    roots = {r.root for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(3)) for r in audit(d, "received").collect()}
    assert len(roots) == 1
