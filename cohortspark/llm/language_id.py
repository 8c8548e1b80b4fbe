"""The language of a text, by how well known text of each language describes it.

A word is cut into phrases, each the longest that occurs somewhere in the known text of
a language. The fewer phrases, the closer the text is to that language: their number,
times the bits it takes to name a place in the known text, estimates the cross-entropy
a letter. A suffix automaton holds all substrings of the known text, so each letter is
one step. Words come again and again, so only distinct ones of some megabytes are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import read_table

# Known text of a language: at most so many texts, characters of each, and characters in all.
SAMPLE_TEXTS, SAMPLE_LENGTH, SAMPLE_CHARS = 100, 10_000, 60_000
UNKNOWN = "und"
CHAR_BITS = 21
LONGEST_WORD = 64  # longer runs of letters are cut
PART_CHARS, PART_WORDS = 1 << 22, 1 << 14
LETTERS = regex.compile(rf"\p{{L}}{{1,{LONGEST_WORD}}}")


def text_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return LETTERS.findall((text or "").lower())


def suffix_automaton(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the automaton that reads exactly the substrings of ``text`` from state 0.

    Sorted keys (state and character in one number) and the state that each leads to.
    """
    steps: list[dict[int, int]] = [{}]
    shorter, length, last = [-1], [0], 0
    for char in map(ord, text):
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        shorter.append(0)
        while at >= 0 and char not in steps[at]:
            steps[at][char] = new
            at = shorter[at]
        if at >= 0:
            to = steps[at][char]
            if length[to] > length[at] + 1:  # ``to`` also ends longer strings, which don't end here
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                shorter.append(shorter[to])
                shorter[to] = len(steps) - 1
                while at >= 0 and steps[at].get(char) == to:
                    steps[at][char] = shorter[to]
                    at = shorter[at]
                to = shorter[to]
            shorter[new] = to
        last = new
    keys = np.array([(s << CHAR_BITS) + c for s, step in enumerate(steps) for c in step], np.int64)
    states = np.array([t for step in steps for t in step.values()], np.int32)
    order = np.argsort(keys)
    return keys[order], states[order]


@dataclass
class KnownLanguage:
    """The automaton of a language's known text and the bits that name a place in it."""

    name: str
    keys: np.ndarray
    states: np.ndarray
    bits: float

    def step(self, states: np.ndarray | int, chars: np.ndarray) -> np.ndarray:
        """The next state of each, -1 if there is none."""
        keys = (np.asarray(states, np.int64) << CHAR_BITS) + chars
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.states[at], -1)

    def phrases(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each word: a row of ``chars``, of which the first ``lengths`` count, longest word first.

        A character that the known text lacks is a phrase of its own.
        """
        counts, states = np.ones(len(chars), np.int64), np.zeros(len(chars), np.int64)
        for k in range(chars.shape[1]):
            n = np.searchsorted(-lengths, -k)  # words of more than k characters
            after = self.step(states[:n], chars[:n, k])
            ended = np.flatnonzero(after < 0)
            fresh = self.step(0, chars[ended, k])
            counts[ended] += np.where(states[ended] > 0, 1, 0) + (fresh < 0)  # state 0: no phrase is open
            after[ended] = np.maximum(fresh, 0)
            states[:n] = after
        return counts


def count_phrases(words: np.ndarray, languages: list[KnownLanguage]) -> np.ndarray:
    """A row for each word and a column for each language."""
    out = np.empty((len(words), len(languages)), np.int64)
    for at in range(0, len(words), PART_WORDS):
        some = [f" {w} " for w in words[at:at + PART_WORDS]]
        lengths = np.array([len(w) for w in some])
        order = np.argsort(-lengths, kind="stable")
        chars = np.array(some).view(np.uint32).reshape(len(some), -1)[order].astype(np.int64)
        for k, language in enumerate(languages):
            out[at + order, k] = language.phrases(chars, lengths[order])
    return out


def learn_languages(rated: DataFrame) -> list[KnownLanguage]:
    """Languages of the rows (doc_id, text, lang) that have a lang and a letter in their text.

    The texts are chosen by a hash of doc_id, those of up to ``SAMPLE_LENGTH`` characters
    first. One task makes the automaton of a language.
    """
    usable = rated.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy("_long", F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", (F.length("text") > SAMPLE_LENGTH).alias("_long")) \
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= SAMPLE_TEXTS).select("doc_id", "lang").distinct()
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "doc_id", F.substring("text", 1, SAMPLE_LENGTH).alias("text"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        known = " "
        for text in rows.sort_values(["doc_id", "text"])["text"]:
            known += "".join(f"{w} " for w in text_words(text))
            if len(known) >= SAMPLE_CHARS:
                break
        known = known[:SAMPLE_CHARS]
        keys, states = suffix_automaton(known)
        return pd.DataFrame({"lang": rows["lang"][:1], "keys": [keys.tobytes()], "states": [states.tobytes()],
                             "bits": [float(np.log2(len(known) + 1))]})

    rows = texts.groupBy("lang").applyInPandas(build, "lang string, keys binary, states binary, bits double").collect()
    return [KnownLanguage(r.lang, np.frombuffer(r["keys"], np.int64), np.frombuffer(r.states, np.int32), r.bits)
            for r in sorted(rows, key=lambda r: r.lang)]


def judge_texts(texts: list[str | None], languages: list[KnownLanguage]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    words = [text_words(t) for t in texts]
    sizes = np.array([len(w) for w in words])
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    some = np.flatnonzero(sizes)
    if not (len(some) and languages):
        return list(names), scores
    codes, distinct = pd.factorize(np.array([w for each in words for w in each], dtype=object))
    counts = count_phrases(distinct, languages)[codes]
    starts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
    costs = np.add.reduceat(counts, starts) * np.array([x.bits for x in languages])
    best = costs.argmin(1)
    names[some] = np.array([x.name for x in languages], object)[best]
    ranked = np.sort(costs, 1)
    scores[some] = 1 - ranked[:, 0] / ranked[:, 1] if len(languages) > 1 else 1.0
    return list(names), scores


def predict_languages(docs: DataFrame, languages: list[KnownLanguage], text: str = "text", ident: str = "doc_id") -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs``, from its whole text alone.

    score is the share by which the next best language needs more bits: 0 for a tie, near
    1 if nothing else comes close. A text that is null or has no letter is ``und`` with
    score 0, as is every text when no language is known. Equal costs go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def judged(held: list[tuple[int, str]]) -> pa.RecordBatch:
        names, scores = judge_texts([t for _, t in held], shared.value)
        return pa.record_batch([pa.array([i for i, _ in held], pa.int64()), pa.array(names, pa.string()), pa.array(scores)],
                               names=["doc_id", "lang_pred", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc, value.as_py()))
                chars += len(held[-1][1] or "")
                if chars >= PART_CHARS:
                    yield judged(held)
                    held, chars = [], 0
        if held:
            yield judged(held)

    return docs.select(F.col(ident).cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = learn_languages(docs.where(~held_out))
    return predict_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
