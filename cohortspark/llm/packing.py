"""Packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing runs on bounded groups of pieces. Lower bounds from
dual-feasible functions tell which groups already use the fewest sequences
possible; the others pool their partly filled sequences and pack them anew.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import Remembered, materialise, read_table

CAPACITY = 1024
END_ID = 2
GROUP_ROWS = 20_000
ROUNDS = 4
CACHED_WORDS = 100_000

# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No split of PATTERN spans two of these stretches, so each is encoded on its own.
STRETCH = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long, free long, certified boolean"


_words: dict[str, Remembered] = {}


def word_ids(rank_file: str) -> Remembered:
    """This process's ids by stretch of text, as little-endian 32-bit numbers."""
    if rank_file not in _words:
        import tiktoken
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        encode = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        _words[rank_file] = Remembered(lambda stretch: array("I", encode(stretch)).tobytes(), CACHED_WORDS)
    return _words[rank_file]


@functools.cache
def added_tokens(rank_file: str) -> tuple[re.Pattern | None, dict[str, bytes]]:
    """Markup with ids of its own, such as <|endoftext|>, from the JSON file beside the ranks."""
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as file:
        ids = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.load(file)["added_tokens"]}
    longest_first = sorted(ids, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first))})") if ids else None, ids


def token_ids(text: str | None, rank_file: str) -> bytes:
    """The ids of a text; a null text has none. The text between markup is encoded on its own."""
    words, (markup, ids) = word_ids(rank_file), added_tokens(rank_file)
    parts = markup.split(text or "") if markup else [text or ""]  # every second one is markup
    return b"".join(ids[part] if k % 2 else b"".join(map(words.__getitem__, STRETCH.findall(part)))
                    for k, part in enumerate(parts))


def cut_documents(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids, an end id closing each document.

    Only longer documents are cut; their first piece takes the remainder.
    """
    end = array("I", [END_ID]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), rank_file) + end
                total = len(ids) // 4
                start = 0
                for piece, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, by dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    weight = np.concatenate([[0], np.cumsum(count * size)])
    number = np.concatenate([[0], np.cumsum(count)])
    small = np.arange(0, capacity // 2 + 1)  # ignore items below it, round up those above capacity less it
    loads = weight[capacity - small + 1] - weight[small] + capacity * (number[-1] - number[capacity - small + 1])
    best = -(-int(loads.max()) // capacity)
    for k in range(1, 33):  # items rounded to multiples of 1 / k
        scaled = np.where((k + 1) * size % capacity == 0, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * scaled).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and place there, and each bin's free room."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # free room -> bins
    open_rooms = 0  # bit r: some bin has r free
    bins, places, free = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], places[i], free[b] = b, capacity - room, room - n
        if room > n:
            rooms[room - n].append(b)
            open_rooms |= 1 << (room - n)
    return bins, places, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """Place every piece: adds sequence_id and offset. Rows are never dropped.

    Groups hold about ``group_rows`` pieces, dealt out by a hash, so memory is
    bounded whatever the input. A new round takes only the partly filled
    sequences of groups above their lower bound, and counts only if it saves some.
    """
    def packed(rows: DataFrame, n: int, turn: int) -> DataFrame:
        groups = -(-n // group_rows)

        def fill(key: tuple, table: pa.Table) -> pa.Table:
            lengths = table.column("length").to_numpy()
            bins, places, free = best_fit(lengths, capacity)
            first = (turn << 56) + (key[0].as_py() << 24)
            done = len(free) == fewest_bins(lengths, capacity)
            return pa.table([*table.select(names).columns, pa.array(first + bins), pa.array(places),
                             pa.array(free[bins]), pa.array(np.full(len(bins), done))],
                            names=[*names, "sequence_id", "offset", "free", "certified"])

        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        dealt = rows.select(*names, F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).alias("_group"))
        return materialise(dealt.groupBy("_group").applyInArrow(fill, PLACED), "packed")

    sequences = F.count_distinct("sequence_id")
    pieces = materialise(pieces, "pieces")
    current = packed(pieces, max(1, pieces.count()), 0)
    done = []
    for turn in range(1, rounds):
        loose = current.where("not certified and free > 0")
        n, before = loose.agg(F.count("*"), sequences).first()
        if not n:
            break
        again = packed(loose, n, turn)
        if again.agg(sequences).first()[0] >= before:
            break
        done.append(current.where("certified or free = 0"))
        current = again
    for part in done:
        current = current.unionByName(part)
    return current.drop("free", "certified")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut_documents(read_table(spark, folder, "documents"), ranks))
