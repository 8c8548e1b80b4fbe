"""Near-duplicate documents: similarity sketches, banding, exact verification.

A document is the set of its 5-word shingles. Its sketch places every shingle in a
bin by hash, round after round, until each bin holds a value: few rounds for long
texts, and never an empty bin for short ones. Documents that agree on a whole band
of bins are candidates; links count only once confirmed on the full sets.

Groups of copies can be large, so their pairs are never listed. Equal sets count as
one document. In each bucket all others are compared with one leader, first the member
with the smallest share of shingles of its own, then others. Members still apart after
that meet only over their rarest shingles, of which two similar sets must share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import Remembered, deal_out, group_totals, materialise, read_table

WORDS = 5
SIMILARITY = 75  # per cent of the union that two sets share
BANDS, ROWS = 48, 5  # a pair at the threshold goes unseen with a chance of 2e-6
BINS = BANDS * ROWS
LEADERS = 2
CACHED_WORDS = 50_000
EMPTY = np.uint64(2 ** 64 - 1)

_hashes = Remembered(xxhash.xxh3_64_intdigest, CACHED_WORDS)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles, A-Z in lower case.

    With fewer words the whole sequence is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    h = np.array([_hashes[w] for w in words], np.uint64)
    size = min(WORDS, len(h))
    if not size:
        return h
    joined = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        joined = _mix(joined * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - size + 1 + k])
    return np.unique(joined)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each non-empty set.

    Round r < BINS throws every element into a random bin; should bins stay empty,
    round BINS + b puts all elements into bin b. Earlier rounds win, then lower hashes.
    """
    values = np.full(len(sets) * BINS, EMPTY)
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for r in range(2 * BINS):
        h = _mix(items + np.uint64(r + 1) * np.uint64(0xD1B54A32D192ED03 % 2 ** 55))
        bins = (h % np.uint64(BINS)).astype(np.int64) if r < BINS else r - BINS
        np.minimum.at(values, owner * BINS + bins, (np.uint64(r) << np.uint64(55)) | (h >> np.uint64(9)))
        unfilled = (values.reshape(-1, BINS) == EMPTY).any(1)[owner]
        items, owner = items[unfilled], owner[unfilled]
        if not len(items):
            break
    return values.reshape(-1, BINS)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of a sketch; the band's number is part of it."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for k in range(ROWS):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k::ROWS])
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) of whole texts; set_id and bands null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                sets = [shingles(t) for t in part.column(1).to_pylist()]
                filled = [s for s in sets if len(s)]
                bands = iter(band_keys(sketch(filled)).tolist() if filled else [])
                yield pa.record_batch([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, items): the full shingle set of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                yield pa.record_batch([part.column(0), pa.array(
                    [shingles(t).view(np.int64) for t in part.column(1).to_pylist()], pa.list_(pa.int64()))],
                    names=["id", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, items array<long>")


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("both")) \
        .where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * SIMILARITY).select("a", "b")


def common_counts(sets: DataFrame) -> DataFrame:
    """(id, common): how many items of each set some other set has too."""
    own = sets.select("id", F.explode("items").alias("item")).groupBy("item").agg(F.min("id").alias("id"), F.count("*").alias("n")) \
        .where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    return sets.select("id", F.size("items").alias("n")).join(own, "id", "left") \
        .select("id", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))


def may_link(n: str, common: str, m: str, other_common: str) -> Column:
    """Whether sets of ``n`` and ``m`` items can be similar enough, sharing at most what is common."""
    shared = F.least(common, other_common)
    return shared * 100 >= (F.col(n) + F.col(m) - shared) * SIMILARITY


def rare_pairs(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): members of ``apart`` (id, component) in different components that may be similar enough.

    Each set is put in order, items that fewest of the sets hold first. Similar sets then
    share an item early on, with enough items after the first shared one in either.
    """
    items = apart.join(sets, "id").select("id", "component", F.size("items").alias("n"), F.explode("items").alias("item"))
    holders = items.groupBy("item").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("holders", "item"))
    rare = materialise(items.join(holders, "item").withColumn("rest", F.col("n") - rank + 1)
                       .where((F.col("rest") * 100 >= F.col("n") * SIMILARITY) & (F.col("low") < F.col("high")))
                       .select("item", "id", "component", "n", "rest"), "rare-items")
    others = rare.select("item", F.col("id").alias("b"), F.col("component").alias("other"), F.col("n").alias("m"),
                         F.col("rest").alias("other_rest"))
    return rare.join(others, "item").where((F.col("component") < F.col("other")) & may_link("n", "rest", "m", "other_rest")) \
        .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def connect(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge ``groups`` (id, component) along ``links`` (a, b) between components.

    Each component takes the least name among its neighbours, then that one's own
    name, until nothing changes. A component is named by its least member.
    """
    links = materialise(links.where("a != b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    names = materialise(both.select(F.col("a").alias("id")).distinct().withColumn("name", F.col("id")), "names")
    moved = 1
    while moved:
        near = both.join(names.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("name").alias("near"))
        step = names.join(near, "id").select("id", F.least("name", "near").alias("name"), F.col("name").alias("was"))
        jump = names.select(F.col("id").alias("name"), F.col("name").alias("further"))
        new = materialise(step.join(jump, "name").select("id", F.least("name", "further").alias("name"), "was"), "names")
        moved = new.where("name != was").count()
        names = new.drop("was")
    return groups.join(names.withColumnRenamed("id", "component"), "component", "left").select(
        "id", F.coalesce("name", "component").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    component_id is the least doc_id reachable over links; kept marks that document.
    Texts without words are linked with nothing. Rows with a null doc_id are kept, in
    no component. Extra columns play no part.
    """
    rows = materialise(deal_out(sketch_documents(docs), "doc_id"), "sketches")
    totals = group_totals(rows.where("doc_id is not null"), "set_id", "doc_id").select("set_id", "_salt", F.col("least").alias("id"))
    members = rows.drop("bands").join(totals, ["set_id", "_salt"], "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).alias("id"))

    first = totals.select("id").distinct()
    bands = rows.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands").join(first, "id", "left_semi") \
        .select("id", "n", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    meetings = materialise(bands.join(shared, "band", "left_semi").distinct(), "meetings")
    groups = materialise(meetings.select("id").distinct().withColumn("component", F.col("id")), "groups")
    sets = materialise(shingle_sets(docs.join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"))
                       .dropDuplicates(["id"]), "sets")
    # A member leaves a bucket where no partner of any size there could share enough with it.
    smallest = meetings.groupBy("band").agg(F.min("n").alias("least"))
    buckets = materialise(meetings.join(common_counts(sets), "id").join(smallest, "band")
                          .withColumn("best", F.greatest("least", "common"))
                          .where(may_link("n", "common", "best", "best")).drop("least", "best"), "buckets")

    for turn in range(LEADERS + 1):
        now = buckets.join(groups, "id")
        if turn < LEADERS:
            order = F.xxhash64("id", F.lit(turn)) if turn else 1 - F.col("common") / F.col("n")
            leaders = now.groupBy("band").agg(F.min(F.struct(order.alias("o"), "id", "n", "common", "component")).alias("l")) \
                .select("band", F.col("l.id").alias("b"), F.col("l.n").alias("m"), F.col("l.common").alias("other_common"),
                        F.col("l.component").alias("other"))
            pairs = now.join(leaders, "band").where("component != other").where(may_link("n", "common", "m", "other_common")) \
                .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
        else:
            apart = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            pairs = rare_pairs(now.join(apart, "band", "left_semi").select("id", "component").distinct(), sets)
        found = confirm(pairs, sets)
        names = [groups.select(F.col("id").alias(c), F.col("component").alias(f"{c}_")) for c in "ab"]
        links = found.join(names[0], "a").join(names[1], "b").select(F.col("a_").alias("a"), F.col("b_").alias("b"))
        groups = materialise(connect(groups, links), "groups")

    component = F.coalesce("component", "id")
    return members.join(groups, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same, and the one of each group that stays."""
    return near_duplicates(read_table(spark, folder, "documents"))
