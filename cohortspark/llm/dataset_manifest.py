"""A hash tree over the rows of a corpus, with a proof for every document.

Each row is a leaf. Per source the leaves stand by doc_id, every 16 neighbours become
one node, and so on up to one digest a source; the sources' digests lead to the root in
the same way. Whoever knows the root can check one document from its leaf and proof.

No leaf is sorted to find its place. The doc_ids of a source form a bitmap of 64-bit
words, of which only those with a bit are stored; tasks make parts of it, which are
merged by OR. Counts of the bits in earlier words, kept for three sizes of range, turn
the place of a doc_id into a look-up and one count of bits. A node is then the array of
the 16 slots that share its number, so no step holds more than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.numbering import number_rows
from cohortspark.llm.common import materialise

FAN_BITS = 4
FAN = 1 << FAN_BITS
FIELDS = ("doc_id", "source", "lang", "n_chars")
RANGE_BITS = 19  # a range has at most 2 ** 19 parts; three of them and a 64-bit word span all ids
NO_ID = -(1 << 58)  # the word of rows without a doc_id, before all others


def leaf_digest(text: str, fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value; ``-`` for null."""
    def encoded(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[encoded(c) for c in (*fields, text)]), 256)


def _shift(by: str, value: Column, bits: Column | int) -> Column:
    return F.call_function(by, value, F.lit(bits) if isinstance(bits, int) else bits.cast("int"))


def _directory(leaves: DataFrame) -> DataFrame:
    """(key, word, bits, n, before, size): the bitmap of each key, with the rows before each word and in all."""
    bit = _shift("shiftleft", F.lit(1).cast("long"), F.col("doc_id").bitwiseAND(63))
    words = leaves.groupBy("key", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n")) \
        .withColumn("range", F.shiftright("word", RANGE_BITS)).withColumn("area", F.shiftright("range", RANGE_BITS))
    ranges = words.groupBy("key", "area", "range").agg(F.sum("n").alias("n"))
    areas = ranges.groupBy("key", "area").agg(F.sum("n").alias("n"))

    def earlier(parent: list[str], part: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*parent).orderBy(part).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))

    areas = areas.select("key", "area", earlier(["key"], "area").alias("_areas"),
                         F.sum("n").over(Window.partitionBy("key")).alias("size"))
    ranges = ranges.select("key", "area", "range", earlier(["key", "area"], "range").alias("_ranges"))
    words = words.withColumn("_words", earlier(["key", "area", "range"], "word"))
    return words.join(ranges, ["key", "area", "range"]).join(areas, ["key", "area"]).select(
        "key", "word", "bits", "n", (F.col("_areas") + F.col("_ranges") + F.col("_words")).alias("before"), "size")


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``position`` (from 0, by doc_id within ``key``) and ``size`` (rows of the key).

    Rows without a doc_id come first. Rows that share one follow each other by digest;
    only they, and those in the same word of the bitmap, are put in order.
    """
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)))
    directory = materialise(_directory(leaves), "bitmap")
    unique = F.col("n") == F.coalesce(F.bit_count("bits"), F.lit(0))
    below = F.bitwise_not(_shift("shiftleft", F.lit(-1).cast("long"), F.col("doc_id").bitwiseAND(63)))
    single = leaves.join(directory.where(unique), ["key", "word"]).withColumn(
        "position", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)))
    in_order = Window.partitionBy("key", "word").orderBy("doc_id", "digest")
    shared = leaves.join(directory.where(~unique), ["key", "word"]).withColumn(
        "position", F.col("before") + F.row_number().over(in_order) - 1)
    return single.unionByName(shared).drop("word", "bits", "n", "before")


def _grow(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Levels of runs over ``nodes`` (key, position, size, digest), and one node for each key.

    A run is (key, run, size, slots, digests): up to 16 neighbours. A key with one node
    is done and passes its digest on.
    """
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 1
    while True:
        slot = F.struct(F.col("position").bitwiseAND(FAN - 1).alias("slot"), "digest", *carried)
        runs = nodes.groupBy("key", F.shiftright("position", FAN_BITS).alias("run"), "size") \
            .agg(F.sort_array(F.collect_list(slot)).alias("slots")).withColumn("digests", F.col("slots.digest"))
        levels.append(materialise(runs, "manifest-level"))
        digest = F.when(F.col("size") == 1, F.col("digests")[0]).otherwise(F.sha2(F.array_join("digests", ""), 256))
        nodes = levels[-1].select("key", F.col("run").alias("position"),
                                  F.ceil(F.col("size") / FAN).alias("size"), digest.alias("digest"))
        carried, size = [], -(-size // FAN)
        if size == 1:
            return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest level with their proofs, from ``tops`` (key, path, ...), one row a key.

    A proof lists, from the leaf upwards, the digests left and right of the way to the root.
    """
    known = tops.withColumn("position", F.lit(0).cast("long"))
    for runs in reversed(levels):
        slots = runs.withColumnRenamed("run", "position").join(known, ["key", "position"]) \
            .select("*", F.posexplode("slots").alias("_at", "_node"))
        beside = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("_at")), "").alias("left"),
                          F.array_join(F.slice("digests", F.col("_at") + 2, F.lit(FAN)), "").alias("right"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(beside), "path"))
        place = _shift("shiftleft", F.col("position"), FAN_BITS) + F.col("_node.slot")
        known = slots.withColumns({"path": path, "position": place}).select(
            "key", "position", "path", *[c for c in tops.columns if c not in ("key", "path")], "_node.*").drop("slot")
        if runs is not levels[0]:
            known = known.drop("digest")
    return known


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def build_manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """doc_id, source, leaf, path, subroot (of the source) and root for every row of ``docs``.

    ``received``: a column with each text as it arrived elsewhere; ``received_leaf`` is the
    leaf of the row with that text (without ``received``, the leaf itself).
    Leaves cover doc_id, source, lang, n_chars and text; other columns don't count. Nulls
    differ from empty values, and rows without a source form one of their own, the first.
    Repeated rows are leaves of their own. An empty table has no root and gives no rows.
    """
    leaves = materialise(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest("text").alias("digest"), leaf_digest(received or "text").alias("received_leaf")), "leaves")
    levels, subroots = _grow(place_leaves(leaves), ["doc_id", "received_leaf"])
    sources = materialise(subroots.select(F.col("key").alias("source_key"), "digest"), "subroots")
    numbered = number_rows(sources, [], [F.col("source_key")], "position", start=0)
    upper, root = _grow(numbered.select(F.lit("").alias("key"), "position", F.lit(sources.count()).cast("long").alias("size"),
                                        "digest", "source_key"), ["source_key"])
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(upper, root.select("key", F.col("digest").alias("root"), nothing.alias("path"))).select(
        F.col("source_key").alias("key"), "path", "root", F.col("digest").alias("subroot"))
    return _descend(levels, materialise(tops, "source-proofs")).select(
        "doc_id", F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source"), F.col("digest").alias("leaf"),
        "received_leaf", "path", "subroot", "root")


def audit(docs: DataFrame, received: str) -> DataFrame:
    """Check the texts of column ``received`` against the manifest of ``docs``.

    doc_id, source, leaf, subroot, root, proof_sha256 (digest of all digests in the proof),
    folded_root (where the received text leads) and verified (that is the root).
    """
    beside = F.transform("path", lambda x: F.concat(x["left"], x["right"]))
    return build_manifest(docs, received).select(
        "doc_id", "source", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
