"""Passages that repeat across documents, found by prefix-free parsing.

A hash over a sliding window picks trigger places by content alone. They cut each text
into phrases that overlap so that every string of ``LENGTH`` bytes lies in exactly one
phrase, and equal strings always meet the same trigger. So copies parse into equal
phrases, and the dictionary of distinct phrases, each with the earliest document of its
parse, stands for the whole corpus: a phrase known from an earlier document is repeated
throughout. Phrases that share a trigger but differ, at the edges of a passage, meet in
one task, which sorts a suffix array over them: equal strings become neighbours there,
the earliest document first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import materialise, read_table

LENGTH = 50
TRIGGER = 24  # bytes that a trigger's hash covers
CROWD = 20_000  # phrases of one trigger from which on its strings are dealt out one by one
SORTED_AT_ONCE = 4 << 20  # bytes of phrases that one suffix array covers


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling the stretch that a value covers."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:len(x) - width + size], x[width - size:])


class Phrases:
    """The parse of one text: phrase k holds the strings that start in first[k]..last[k]."""

    def __init__(self, data: bytes):
        self.words = _mix(np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)))  # the 8 bytes from each place on
        reach = LENGTH - TRIGGER + 1
        least = _sliding_min(self._hashes(slice(0, len(data) - TRIGGER + 1), TRIGGER), reach)
        bounds = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
        long = np.flatnonzero(np.diff(bounds) > reach)  # text that repeats itself: cut, as a phrase's ends must overlap
        if len(long):
            bounds = np.sort(np.concatenate([bounds, *(np.arange(bounds[k] + reach, bounds[k + 1], reach) for k in long)]))
        self.first, self.last = bounds[:-1], bounds[1:] - 1
        self.triggers = least[self.first].view(np.int64)

    def _hashes(self, places: np.ndarray | slice, size: int) -> np.ndarray:
        total, factor = np.uint64(0), 0x9E3779B97F4A7C15
        for at in [*range(0, size - 8, 8), size - 8]:
            total = total + self.words[at:][places] * np.uint64(factor)
            factor = factor * 0x9E3779B97F4A7C15 % 2 ** 64
        return total

    def strings(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``LENGTH`` bytes that start at ``places``."""
        return _mix(self._hashes(places, LENGTH)).view(np.int64)

    def contents(self) -> np.ndarray:
        """A hash of each phrase's text: its first and last string cover it all."""
        ends = self.strings(self.first).view(np.uint64) * np.uint64(3) + self.strings(self.last).view(np.uint64) * np.uint64(5)
        return _mix(ends + (self.last - self.first).astype(np.uint64)).view(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    """(row, doc_id, text) of a batch's texts of at least ``LENGTH`` bytes, by doc_id."""
    ids = batch.column("doc_id").to_numpy()
    for row in np.argsort(ids, kind="stable").tolist():
        data = (batch.column("text")[row].as_py() or "").encode()
        if len(data) >= LENGTH:
            yield row, int(ids[row]), data


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each text. Those that an earlier text of the batch has too are settled.

    Settled ones have no content and a trigger of their own, so copies of one passage
    don't pile up on its triggers.
    """
    for batch in batches:
        parses = [(np.full(len(p.first), doc_id), np.arange(len(p.first), dtype=np.int32), p.triggers, p.contents())
                  for doc_id, p in ((doc_id, Phrases(data)) for _, doc_id, data in _texts(batch))]
        if not parses:
            continue
        docs, phrase, trigger, content = map(np.concatenate, zip(*parses))
        order = np.argsort(content, kind="stable")
        starts = np.ones(len(order), bool)
        starts[1:] = (np.diff(content[order]) != 0) | (np.diff(trigger[order]) != 0)
        head = np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
        settled = np.zeros(len(order), bool)
        settled[order] = docs[order][head] < docs[order]
        own = _mix(docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + phrase.astype(np.uint64)).view(np.int64)
        yield pa.record_batch([pa.array(docs), pa.array(np.where(settled, own, trigger)), pa.array(content, mask=settled),
                               pa.array(phrase)], names=["doc_id", "trigger", "content", "phrase"])


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases numbered in ``unsure``, and string by string of those in ``crowded``."""
    for batch in batches:
        for row, doc_id, data in _texts(batch):
            p = Phrases(data)
            unsure, crowded = (np.array(batch.column(c)[row].as_py(), np.int64) for c in ("unsure", "crowded"))
            unsure, crowded = unsure[unsure < len(p.first)], crowded[crowded < len(p.first)]
            single = np.concatenate([np.arange(p.first[k], p.last[k] + 1) for k in crowded] or [np.zeros(0, np.int64)])
            first, last = np.concatenate([p.first[unsure], single]), np.concatenate([p.last[unsure], single])
            yield pa.record_batch([
                pa.array(np.concatenate([p.triggers[unsure], p.strings(single)])), pa.array(np.full(len(first), doc_id)),
                pa.array(first.astype(np.int32)),
                pa.array([data[a:b + LENGTH] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
                names=["key", "doc_id", "place", "bytes"])


def _repeats(docs: np.ndarray, places: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(doc_id, begin, end) of the runs of strings that an earlier document has, and the phrases with a new string.

    ``docs`` must ascend among phrases that share a string.
    """
    sizes = np.array([len(t) for t in texts])
    phrase = np.repeat(np.arange(len(texts)), sizes - LENGTH + 1)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1), sizes - LENGTH + 1)
    joined = b"".join(texts)
    strings = np.ndarray((len(joined) - LENGTH + 1,), f"S{LENGTH}", joined, strides=(1,))[(np.cumsum(sizes) - sizes)[phrase] + within]
    order = np.argsort(strings, kind="stable")  # the suffix array, as deep as a string is long
    ranked = strings[order]
    starts = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    head = np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    old = np.zeros(len(order), bool)
    old[order] = docs[phrase[order[head]]] < docs[phrase[order]]
    runs_on = old[1:] & old[:-1] & (phrase[1:] == phrase[:-1])
    begin, end = np.flatnonzero(old & ~np.append(False, runs_on)), np.flatnonzero(old & ~np.append(runs_on, False))
    at = phrase[begin]
    return docs[at], places[at] + within[begin], places[at] + within[end], np.unique(phrase[order[starts]])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings among phrases that come sorted by key and doc_id.

    Only phrases of one key can share strings. A key with more of them than fit one
    suffix array goes on in the next, with those of its phrases that brought new strings.
    """
    held: list[tuple[int, int, int, bytes]] = []
    volume = 0

    def judged(rows: list) -> tuple[pa.RecordBatch, np.ndarray]:
        _, docs, places, texts = zip(*rows)
        *runs, new = _repeats(np.array(docs, np.int64), np.array(places, np.int64), list(texts))
        return pa.record_batch([pa.array(c.astype(np.int64)) for c in runs], names=["doc_id", "begin", "end"]), new

    for batch in batches:
        held.extend(zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "place", "bytes"))))
        volume += batch.column("bytes").nbytes
        if volume >= SORTED_AT_ONCE:
            runs, new = judged(held)
            yield runs
            held = [held[k] for k in new.tolist() if held[k][0] == held[-1][0]]
            volume = sum(len(row[3]) for row in held)
    if held:
        yield judged(held)[0]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, known, runs in zip(*(batch.column(c) for c in ("doc_id", "text", "known", "runs"))):
            data = (text.as_py() or "").encode()
            edges = np.zeros(len(data) + 1, np.int64)
            if len(data) >= LENGTH:
                spans = [(run["begin"], run["end"]) for run in runs.as_py() or [] if run["end"] <= len(data) - LENGTH]
                if known.is_valid and len(known):
                    p = Phrases(data)
                    spans += [(p.first[k], p.last[k]) for k in known.as_py() if k < len(p.first)]
                if spans:
                    begin, end = np.array(spans, np.int64).T
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, end + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((doc_id.as_py(), len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept: texts without passages from earlier documents.

    A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with a
    smaller doc_id. kept holds the other bytes and may split a character. Null texts
    are empty. Rows without a doc_id keep their text and take nothing from others. A
    doc_id should be unique; if it repeats, marks found in one row apply to all its rows.
    A trigger with more than ``crowd`` phrases has its strings compared one by one, in many tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id is not null")
    parse = named.mapInArrow(_parse, "doc_id long, trigger long, content long, phrase int").repartition("trigger")
    same, alike = Window.partitionBy("trigger", "content"), Window.partitionBy("trigger")
    judged = parse.withColumn("earliest", F.min("doc_id").over(same)).select(
        "doc_id", "phrase", (F.col("content").isNull() | (F.col("earliest") < F.col("doc_id"))).alias("repeated"),
        ((F.min("content").over(alike) < F.max("content").over(alike))
         & (F.min("doc_id").over(alike) < F.max("doc_id").over(alike))).alias("differ"),
        (F.count("*").over(alike) > crowd).alias("crowded"))

    def phrases(wanted: str) -> Column:
        return F.collect_set(F.when(F.expr(wanted), F.col("phrase")))

    marks = materialise(judged.where("repeated or differ").groupBy("doc_id").agg(
        phrases("repeated").alias("known"), phrases("not repeated and not crowded").alias("unsure"),
        phrases("not repeated and crowded").alias("crowded")), "phrases")
    unsure = marks.where("size(unsure) + size(crowded) > 0").select("doc_id", "unsure", "crowded")
    runs = named.join(unsure, "doc_id").mapInArrow(_dictionary, "key long, doc_id long, place int, bytes binary") \
        .repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_compare, "doc_id long, begin long, end long") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    found = marks.select("doc_id", "known").join(runs, "doc_id", "left")
    return texts.join(found, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document already stands in earlier ones, with a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
