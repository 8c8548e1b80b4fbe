"""Phrases of two to four words that keep company more than their parts do.

Every word opens a window of itself and the three words after it, padded where a piece
of text ends. Only these longest windows are counted. A phrase of any length begins as
many windows as it has occurrences, so one ROLLUP over the window's columns gives the
counts of all shorter phrases.

Most windows occur once and would only fill the shuffle. So earlier passes count
hashes: of words, of pairs of frequent words, then of triples of frequent pairs. A window
is cut short where it would hold one below the threshold, since no frequent phrase can.
Hashes only spare work: whatever they let through is counted exactly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import materialise, read_table

LONGEST = 4
MIN_COUNT = 30
INSIDE_PERCENT = 80  # a phrase goes if a longer one around it has at least this share of its occurrences
PER_LANGUAGE = 2000
FILTER_BITS = 1 << 26
BITMAP_BYTES = 4096  # of Spark's bitmap functions
PART_BYTES, PART_HASHES = 1 << 22, 1 << 22
BREAK = b"."
# Capitals in lower case; every sign that ends a piece of text becomes the same one.
_FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r",
                        string.ascii_lowercase.encode() + BREAK * 10)
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(lang, text) parts of some megabytes, cut between pieces only."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py().translate(_FOLD).replace(BREAK, b" . ")
            start = 0
            while len(text) - start > PART_BYTES:
                end = text.find(b" . ", start + PART_BYTES)
                if end < 0:
                    break
                yield lang, text[start:end]
                start = end
            held.setdefault(lang, []).append(text[start:])
            sizes[lang] = sizes.get(lang, 0) + len(text) - start
            if sizes[lang] >= PART_BYTES:
                yield lang, b" . ".join(held.pop(lang))
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, b" . ".join(texts)


class FrequentHashes:
    """Set of hashes in 8 MB, whatever the size of the corpus; it may hold some that were never added."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8) if bits is None else bits

    @classmethod
    def above(cls, counts: DataFrame, min_count: int) -> FrequentHashes:
        """Those that have ``min_count`` in all in ``counts`` (hash, n)."""
        often = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        place = F.col("hash") % FILTER_BITS + 1  # the bitmap functions count from 1
        rows = often.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        out = cls()
        for r in rows:
            out.bits[(r.part - 1) * BITMAP_BYTES:r.part * BITMAP_BYTES] = np.frombuffer(r.bits, np.uint8)
        return out

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes % FILTER_BITS
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


class CodedText:
    """The words of a part as numbers, with a hash of each word, pair and so on up to ``longest``.

    ``runs[k]``: whether k + 1 words start here without a break between them.
    """

    def __init__(self, lang: str, text: bytes, longest: int):
        # Stripped, since a space at either end would give an empty word.
        padded = pa.array([(text + (b" " + BREAK) * (LONGEST - 1)).strip()], pa.binary()).view(pa.string())
        coded = pc.ascii_split_whitespace(padded).values.dictionary_encode()
        self.codes, self.words = coded.indices.to_numpy(), coded.dictionary.view(pa.binary()).to_pylist()
        self.stop = int(self.codes[-1])
        self.size = len(self.codes) - (LONGEST - 1)
        word = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)[self.codes]
        inside = self.codes != self.stop
        self.hashes, self.runs = [], []
        mixed, run = np.full(self.size, xxhash.xxh3_64_intdigest(lang), np.uint64), np.ones(self.size, bool)
        for k in range(longest):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word[k:k + self.size]
            run = run & inside[k:k + self.size]
            self.hashes.append(((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(20)).astype(np.int64))
            self.runs.append(run)

    def frequent(self, size: int, known: FrequentHashes) -> np.ndarray:
        """Where a run of ``size`` words starts whose hash is ``known``."""
        return self.runs[size - 1] & known.has(self.hashes[size - 1])


def _both(starts: np.ndarray) -> np.ndarray:
    """Where one starts and the next does too."""
    return starts & np.append(starts[1:], False)


def _count_hashes(batches: Iterator[pa.RecordBatch], size: int, shorter: FrequentHashes | None) -> Iterator[pa.RecordBatch]:
    """(hash, n) of the runs of ``size`` words of which both parts, one word shorter, are frequent."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(hashes), pa.array(counts)], names=["hash", "n"])

    for lang, text in _parts(batches):
        coded = CodedText(lang, text, size)
        some = coded.runs[0] if shorter is None else coded.runs[size - 1] & _both(coded.frequent(size - 1, shorter))
        held.append(coded.hashes[size - 1][some])
        if sum(map(len, held)) >= PART_HASHES:
            yield counted()
    if held:
        yield counted()


def _windows(lang: str, text: bytes, known: list[FrequentHashes]) -> pa.RecordBatch:
    """The distinct windows of a part with their counts, each with its words joined by spaces.

    The padding is an empty word, and so are rare first words.
    """
    coded = CodedText(lang, text, LONGEST - 1)
    codes, n = coded.codes.astype(np.int64), coded.size
    keeps = [coded.frequent(k, frequent) for k, frequent in enumerate(known, 1)]
    keeps.append(_both(keeps[-1]))
    lead = [np.where(keep, codes[k:k + n], coded.stop)[coded.runs[0]] for k, keep in enumerate(keeps)]
    base = len(coded.words)
    first, firsts = pd.factorize(lead[0] * base + lead[1])
    last, lasts = pd.factorize(lead[2] * base + lead[3])
    place, windows = pd.factorize(first * max(1, len(lasts)) + last)
    first, last = firsts[windows // max(1, len(lasts))], lasts[windows % max(1, len(lasts))]
    coded.words[coded.stop] = b""
    texts = pa.array(coded.words, pa.binary()).cast(pa.string())
    columns = [texts.take(pa.array(c)) for c in (first // base, first % base, last // base, last % base)]
    return pa.record_batch([pa.array([lang] * len(windows), pa.string()), pc.binary_join_element_wise(*columns, " "),
                            pa.array(np.bincount(place, minlength=len(windows)), pa.int64())], names=["lang", "window", "n"])


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, size, f): phrases of 1 to 4 words that occur ``min_count`` times or more in a language.

    Size 0, with an empty phrase, is the language's number of words. Occurrences lie
    within one piece of text and may overlap.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")) \
        .where("text is not null")
    known: list[Broadcast] = []
    for length in range(1, LONGEST):
        def hashes(batches: Iterator[pa.RecordBatch], length: int = length, shorter: Broadcast | None = known[-1] if known else None):
            return _count_hashes(batches, length, shorter and shorter.value)

        frequent = FrequentHashes.above(texts.mapInArrow(hashes, "hash long, n long"), min_count)
        known.append(docs.sparkSession.sparkContext.broadcast(frequent))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _parts(batches):
            yield _windows(lang, text, [k.value for k in known])

    counted = texts.mapInArrow(windows, "lang string, window string, n long").groupBy("lang", "window").agg(F.sum("n").alias("n")) \
        .withColumn("words", F.split("window", " ")).select("lang", *[F.col("words")[k].alias(w) for k, w in enumerate(_WORDS)], "n")
    # Bit k of the grouping number is set where the k-th column from the end is summed over.
    size = LONGEST - F.bit_count(F.grouping_id())
    rolled = counted.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"), size.cast("int").alias("size"))
    last = F.get(F.array(*_WORDS), F.col("size") - 1)
    return rolled.where((F.col("size") == 0) | ((F.col("size") > 0) & (last != "") & (F.col("f") >= min_count))) \
        .select("lang", F.concat_ws(" ", *_WORDS).alias("phrase"), "size", "f")


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and its two parts at the cut that scores lowest, n all words.
    score is 2,000,000 a / (l + r), rounded down: 1,000,000 if the parts never stand alone.
    Phrases that mostly occur inside one longer phrase are left out. A null text has no
    words; documents without a language form the language ``und``. Repeated rows count
    again. An empty table gives no rows. Only the columns lang and text are read.
    """
    phrases = materialise(count_phrases(docs, min_count), "phrases")
    words = F.split("phrase", " ")

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    found = phrases.where("size > 1").withColumnRenamed("f", "a")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    sides = [phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)) for side, count in (("left", "l"), ("right", "r"))]
    score = F.expr("2000000BD * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    around = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * _exact("longer") < INSIDE_PERCENT * _exact("a")))

    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    top = own.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= per_language) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= per_language)
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                           "best.l", "best.r", "n", "best.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The set phrases of each language of the corpus."""
    return collocations(read_table(spark, folder, "documents"))
