"""Repeated and nearly repeated lines across a corpus.

Two lines are near copies if few edits lead from one to the other, more for longer
lines (``BANDS``), or if they have the same number of words and differ in one.

Lines at most e edits apart are found without comparing all lines: cut a line into
e + 1 segments, and at least one segment survives the edits unchanged. So each line
is indexed by its segments and looks for those of lines of its own or a slightly
smaller length, at the few places where they can have moved to. In longer segments
only the text from the next word on counts, so that most of these places give the same
key. Lines that share a segment but differ by more are told apart by the parities of
their words and letters; the other candidates are checked by edit distance.

Lines that differ in one word, however long, are equal once the word at that place is
left out, so they are grouped by what is left. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import let, materialise, read_table

# (length, edits): how many edits a line of at least that length may be away from a longer one.
# One edit replaces a line of one character as a whole, so that has no near copies.
BANDS = ((2, 1), (24, 2), (96, 3), (192, 4), (384, 5), (768, 6), (1536, 7))
MIN_WORDS = 10  # lines of fewer words that differ in one are near copies only by their edits
SHORT_HASHES = 1 << 20


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df``, materialised; the shuffle files that this took are dropped at once, as nothing reads them again."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(name, before)


def _bands(length: Column, bands: tuple[tuple[int, int], ...], own: bool) -> Column:
    """The (low, edits) of the bands in which a line is stored (own: just one) or looked up."""
    chosen = []
    for at, (low, edits) in enumerate(bands):
        inside = length >= low
        if at + 1 < len(bands):
            inside = inside & (length < bands[at + 1][0] + (0 if own else edits))
        chosen.append(F.when(inside, F.struct(F.lit(low).alias("low"), F.lit(edits).alias("edits"))))
    return F.array_compact(F.array(*chosen))


def _segments(lines: DataFrame, bands: tuple[tuple[int, int], ...], own: bool) -> DataFrame:
    """(key, id, parities, length, edits): the keys under which lines are stored (own) or looked up.

    Lines of similar length form a group and have segments of one size. Some segment k
    is unchanged with at most k edits before it and at most edits - k after it, so those
    of the first half are placed from the start of the line and the others from its end:
    then they move least, whatever the length of the other line.

    If a space is among the first ``room`` characters of a segment, its key starts there.
    The place before then has the same key, unless it starts with a space itself.
    """
    length, edits, group, k, size, room, reach, shift, skip = (
        F.col(c) for c in ("length", "band.edits", "group", "k", "size", "room", "reach", "shift", "skip"))
    width = F.when(edits == 1, 1).otherwise(4 * edits)  # at least edits, so a line looks into two groups at most
    groups = [F.floor(length / width).cast("int")] + ([] if own else [F.floor((length - edits) / width).cast("int")])
    start = F.when(2 * k <= edits, size * k + 1).otherwise(length - size * (edits - k + 1) + 1)
    # The text around a segment is cut out once for all places. It begins one character before the first of them.
    begin, size_around = start - reach - 1, size + 2 * reach + 1
    around = F.when(begin == 0, F.concat(F.lit(" "), F.substring("line", F.lit(1), size_around - 1))) \
        .otherwise(F.substring("line", begin, size_around))
    placed = lines.select("id", "line", "parities", "length", F.explode(_bands(length, bands, own)).alias("band")) \
        .select("*", F.explode(F.array_distinct(F.array(*groups))).alias("group")) \
        .withColumn("size", F.floor(F.greatest(group * width, F.col("band.low")) / (edits + 1)).cast("int")) \
        .select("*", F.explode(F.sequence(F.lit(0), edits)).alias("k")) \
        .withColumns({"reach": F.lit(0) if own else F.least(k, edits - k), "room": F.when(edits > 2, F.floor(size / 3)).otherwise(0).cast("int")}) \
        .select("id", "parities", "length", edits.alias("edits"), "group", "k", "size", "room", "reach", around.alias("around"))
    edits = F.col("edits")
    if own:
        placed = placed.withColumn("shift", F.lit(0))
    else:
        placed = placed.select("*", F.explode(F.sequence(F.lit(0), 2 * reach)).alias("shift"))
    placed = placed.withColumn("skip", F.instr(F.substring("around", shift + 2, room), " "))
    again = (shift > 0) & skip.between(1, room - 1) & (F.substring("around", shift + 1, F.lit(1)) != " ")
    return placed.where(~again).select(
        F.xxhash64(edits, group, k, F.substring("around", shift + F.greatest(skip, F.lit(1)) + 1, size - room)).alias("key"),
        "id", "parities", "length", "edits")


def _parities(parts: Column) -> Column:
    """64 bits: for each hash modulo 64 of the parts of a line, whether it stands there an odd number of times.

    One edit flips at most two of them for characters, and three for words, as it may join or part words.
    """
    return F.aggregate(parts, F.lit(0).cast("long"),
                       lambda bits, part: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(part))))


def _differ(one: str, other: str) -> Column:
    """In how many parities two columns differ."""
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other)))


def near_lines(lines: DataFrame, edits: int | None = None, min_length: int = 2) -> DataFrame:
    """(a, b): ids of different lines of ``lines`` (id, line; both unique) within ``edits`` edits.

    Without ``edits``, the length of the shorter line decides (``BANDS``).
    """
    return _near(_described(lines.withColumn("place", F.col("id"))), BANDS if edits is None else ((min_length, edits),))


def _described(lines: DataFrame) -> DataFrame:
    """With the length of each line, the parities and number of its words and hashes of its two halves."""
    n, half = F.col("n_words"), F.floor(F.col("n_words") / 2).cast("int")
    return lines.withColumn("words", F.split("line", " ")) \
        .withColumns({"length": F.length("line"), "parities": _parities(F.col("words")), "n_words": F.size("words")}).drop("words") \
        .withColumns({"first_half": F.xxhash64(F.lit(0), n, F.call_function("substring_index", "line", F.lit(" "), half)),
                      "last_half": F.xxhash64(F.lit(1), n, F.call_function("substring_index", "line", F.lit(" "), half - n))})


def _chosen(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``lines`` with one of ``ids``.

    Short hashes of the ids, of which there are a million at most, are broadcast first. So
    the texts of few other lines are shuffled.
    """
    def short(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df["id"]), F.lit(SHORT_HASHES)).cast("int")

    hashes = ids.select(short(ids).alias("_short")).distinct()
    return lines.withColumn("_short", short(lines)).join(F.broadcast(hashes), "_short", "left_semi").drop("_short") \
        .join(ids, "id", "left_semi")


def _near(lines: DataFrame, bands: tuple[tuple[int, int], ...]) -> DataFrame:
    """(a, b): the places of lines near each other."""
    stored = _segments(lines, bands, True).toDF("key", "a", "p", "short", "edits")
    sought = _segments(lines, bands, False).drop("edits").toDF("key", "b", "q", "long")
    alike = (F.col("long") - F.col("short")).between(0, F.col("edits")) & (_differ("p", "q") <= 3 * F.col("edits"))
    pairs = _written(stored.join(sought, "key").where((F.col("a") != F.col("b")) & alike).select("a", "b", "edits").distinct(),
                     "line-pairs")
    used = _written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "line-ids")
    texts = _written(_chosen(lines.select("id", "place", "line"), used).withColumn("letters", _parities(F.split("line", ""))), "line-texts")
    return pairs.join(texts.toDF("a", "x_place", "x", "p"), "a").join(texts.toDF("b", "y_place", "y", "q"), "b") \
        .where(_differ("p", "q") <= 2 * F.col("edits")) \
        .where(F.call_function("levenshtein", "x", "y", "edits").between(0, F.col("edits"))) \
        .select(F.col("x_place").alias("a"), F.col("y_place").alias("b"))


def one_word_apart(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, near): for lines (id, line) that differ from others in one word, the least id among those and their own."""
    return _one_word_apart(_described(lines.withColumn("place", F.col("id"))), min_words)


def _one_word_apart(lines: DataFrame, min_words: int) -> DataFrame:
    """The same for described lines, with their places for ids.

    Such lines share their first or their second half, so only lines that do are
    looked at word by word.
    """
    halves = lines.where(F.col("n_words") >= min_words).select("id", F.explode(F.array("first_half", "last_half")).alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("_n")).where("_n > 1")
    ids = _written(halves.join(common, "half", "left_semi").select("id").distinct(), "line-ids")
    alike = _chosen(lines.select("id", "place", "line"), ids).select("place", F.split("line", " ").alias("words")) \
        .withColumn("n", F.size("words"))

    def without_each(codes: Column) -> Column:
        whole = F.aggregate(codes, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))
        return let(whole, lambda all_codes: F.transform(codes, lambda code: all_codes.bitwiseXOR(code)))

    rests = _written(alike.select(F.col("place").alias("id"), "n", F.posexplode(let(
        F.transform("words", lambda word, place: F.xxhash64(word, place)), without_each)).alias("at", "rest")), "line-rests")
    groups = rests.groupBy("n", "at", "rest").agg(F.min("id").alias("near"), F.count("*").alias("_n")).where("_n > 1")
    return rests.join(groups, ["n", "at", "rest"]).select("id", "near")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_repeated, n_near, dropped_lines for every document.

    Lines are split at newlines; those without a word don't count. A line is repeated if
    an equal one stands earlier (smaller doc_id, then line number), else near if a near
    copy does. dropped_lines numbers both kinds, from 0. A null or
    empty text has no lines. Rows with a null doc_id are left out; rows that share a
    doc_id are counted together.
    """
    def fingerprint(line: Column | str) -> Column:
        return F.struct(F.xxhash64(line), F.hash(line))

    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")) \
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    place = F.struct("doc_id", "line_no")
    # Segments are many, so they carry a number and not the place.
    distinct = _written(_described(lines.groupBy("line").agg(F.min(place).alias("place"), F.count("*").alias("n")))
                        .withColumns({"id": F.monotonically_increasing_id(), "key": fingerprint("line")}), "lines")
    links = _near(distinct, BANDS).select(F.greatest("a", "b").alias("place"), F.least("a", "b").alias("near"))
    earlier = links.union(_one_word_apart(distinct, MIN_WORDS).where("near < id")).groupBy("place").agg(F.min("near").alias("near"))
    known = distinct.select("place", "n", "key").join(earlier, "place", "left") \
        .where("n > 1 or near is not null").select("key", F.col("place").alias("first"), "near")
    judged = lines.select("doc_id", "line_no", fingerprint("line").alias("key")).join(known, "key", "left")
    repeated, near = F.coalesce(F.col("first") < place, F.lit(False)), F.coalesce(F.col("near") < place, F.lit(False))
    counts = judged.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.count_if(repeated).alias("n_repeated"), F.count_if(near & ~repeated).alias("n_near"),
        F.array_sort(F.collect_set(F.when(repeated | near, F.col("line_no")))).alias("dropped_lines"))
    return docs.where("doc_id is not null").select("doc_id").distinct().join(counts, "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_repeated", "n_near")],
        F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document already stand, exactly or nearly, earlier in the corpus."""
    return repeated_lines(read_table(spark, folder, "documents"))
