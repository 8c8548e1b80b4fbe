"""SentencePiece encoding and decoding without the library's own encoder.

A merge-type vocabulary has one right encoding of a text: the one repeated
merging gives. It is found here by backtracking: take the longest piece that
starts at a position, keep it if it may follow the piece before it, else try a
shorter one, and never return to a position found to lead nowhere. Two pieces may
follow each other when merging their joined text gives just these two again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import Remembered, read_table

SPACE = "▁"
CACHED_WORDS = 200_000
CACHED_PAIRS = 500_000


class PieceCoder:
    """Encoder and decoder for one vocabulary of scored pieces with byte fallback.

    ``pieces``: texts by id; ``scores``: merge priority by id; ``plain``: ids that
    text may become (not control or byte pieces); ``byte_ids``: id of each byte.
    """

    def __init__(self, pieces: list[str], scores: list[float], plain: set[int], byte_ids: list[int]):
        import ahocorasick
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        self.byte_of = {i: b for b, i in enumerate(byte_ids)}
        self.id_of = {pieces[i]: i for i in plain}
        self.finder = ahocorasick.Automaton()
        for text, i in self.id_of.items():
            self.finder.add_word(text, i)
        self.finder.make_automaton()
        known = "".join(re.escape(c) for c in sorted({c for c in self.id_of if len(c) == 1}))
        self.runs = re.compile(f"[{known}]+|[^{known}]")
        # No piece has a space after another character, or a letter beside a sign, so merges
        # stay inside such a stretch. Signs that the vocabulary joins with others aren't letters.
        signs = "".join({c for p in self.id_of for c in p if not c.isalpha()} - {SPACE})
        letter = rf"[^\W\d_{re.escape(signs)}]"
        self.stretches = re.compile(rf"{SPACE}*(?:{letter}+|(?:(?!{SPACE}|{letter}).)+)|{SPACE}+", re.DOTALL)
        if any(len(self.stretches.findall(p)) > 1 for p in self.id_of):
            raise ValueError("this vocabulary has pieces that span words")
        self.pairs: dict[int, bool] = {}
        self.sizes = [len(p) for p in pieces]
        self.words = Remembered(self._encode_word, CACHED_WORDS)
        self.coded = Remembered(self._code_word, CACHED_WORDS)

    @classmethod
    def load(cls, model_file: str) -> PieceCoder:
        from sentencepiece import SentencePieceProcessor
        m = SentencePieceProcessor(model_file=model_file)
        ids = range(m.get_piece_size())
        plain = {i for i in ids if not (m.is_control(i) or m.is_byte(i) or m.is_unknown(i) or m.is_unused(i))}
        return cls([m.id_to_piece(i) for i in ids], [m.get_score(i) for i in ids], plain,
                   [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def merge(self, text: str) -> list[int]:
        """Ids of ``text`` by merging the best-scored neighbours, the leftmost first."""
        parts = list(text)
        while True:
            best = None
            for k in range(len(parts) - 1):
                i = self.id_of.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.scores[i] > best[0]):
                    best = self.scores[i], k
            if best is None:
                return [self.id_of[p] for p in parts]
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging keeps the two pieces as they are; ``left`` -1 is a start."""
        pair = (left + 1) * len(self.pieces) + right
        ok = self.pairs.get(pair)
        if ok is None:
            both = [right] if left < 0 else [left, right]
            ok = self.merge("".join(self.pieces[i] for i in both)) == both
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            self.pairs[pair] = ok
        return ok

    def _encode_run(self, text: str) -> list[int]:
        options: list[list[int]] = [[] for _ in text]  # pieces by start, the longest last
        sizes = self.sizes
        for last, i in self.finder.iter(text):
            options[last - sizes[i] + 1].append(i)
        failed = 0  # bit p: the rest from p can't be encoded
        path: list[int] = []
        at, before, end = 0, -1, len(text)
        while at < end:
            untried = options[at]
            while untried:
                i = untried.pop()
                if not failed >> (at + sizes[i]) & 1 and self.may_follow(before, i):
                    path.append(i)
                    at += sizes[i]
                    before = i
                    break
            else:  # each start of a text has one encoding, so no other way leads here
                failed |= 1 << at
                at -= sizes[path.pop()]
                before = path[-1] if path else -1
        return path

    def _encode_word(self, word: str) -> tuple[int, ...]:
        return tuple([i for run in self.runs.findall(word) for i in (
            self._encode_run(run) if run[0] in self.id_of else [self.byte_ids[b] for b in run.encode()])])

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin or end ids; an empty text has none."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.words.__getitem__, self.stretches.findall(marked))))

    def _code_word(self, word: str) -> tuple[int, str, str]:
        ids = self._encode_word(word)
        return len(ids), ",".join(map(str, ids)), self._joined(ids)

    def code(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids joined by commas, and the text that they decode to.

        As ``encode`` and ``decode``, but each distinct word is coded and written out once:
        bytes of a character never spread over two words, so the words can be decoded apart.
        """
        if not text:
            return 0, "", ""
        counts, ids, texts = zip(*map(self.coded.__getitem__, self.stretches.findall(SPACE + text.replace(" ", SPACE))))
        return sum(counts), ",".join(ids), self._spaced("".join(texts))

    def decode(self, ids: list[int]) -> str:
        """The text of ids: byte pieces joined into characters, the first space removed."""
        return self._spaced(self._joined(ids))

    @staticmethod
    def _spaced(text: str) -> str:
        return text.removeprefix(SPACE).replace(SPACE, " ")

    def _joined(self, ids: Sequence[int]) -> str:
        pieces, byte_of = self.pieces, self.byte_of
        if byte_of.keys().isdisjoint(ids):
            return "".join([pieces[i] for i in ids])
        parts, pending = [], bytearray()
        for i in ids:
            if i in byte_of:
                pending.append(byte_of[i])
                continue
            if pending:
                parts.append(pending.decode(errors="replace"))
                pending.clear()
            parts.append(pieces[i])
        return "".join(parts) + pending.decode(errors="replace")


_coders: dict[str, PieceCoder] = {}


def coder(model_file: str) -> PieceCoder:
    """This process's coder for a model; it keeps its word cache between tasks."""
    if model_file not in _coders:
        _coders[model_file] = PieceCoder.load(model_file)
    return _coders[model_file]


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """(doc_id, ids): the ids of each whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(model_file).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column(0), pa.array([encode(t or "") for t in part.column(1).to_pylist()],
                                                                pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col(ident).cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = coder(model_file).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(
                    [decode(ids or []) for ids in part.column(1).to_pylist()], pa.string())],
                    names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def digest_documents(docs: DataFrame, model_file: str, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of each whole text; a null text counts as empty.

    Texts are encoded and decoded in one pass, and no list of ids leaves it.
    """
    def sha(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(model_file).code
        for batch in batches:
            rows = [(n, sha(ids), sha(decoded)) for n, ids, decoded in (code(t.as_py() or "") for t in batch.column(1))]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(ident).cast("long").alias("doc_id"), text).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def coding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return digest_documents(read_table(spark, folder, "documents"), model)
