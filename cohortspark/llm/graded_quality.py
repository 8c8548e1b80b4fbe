"""Quality grades from a cumulative-link (ordinal) regression on hashed words.

One set of word weights gives a text's score; ordered thresholds cut the score into
grades. The model gives the expected grade and the chance of the top grade.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import Remembered, read_table

BUCKETS = 1 << 18
TRAIN_DOCS = 10_000
SIGNIFICANT = 5.0
KEEP_FROM = 0.75  # chance of the top grade
MAX_FEATURES = 2000
STEPS = 15
DECAY = 1.0
CACHED_WORDS = 200_000
PART_ROWS = 1000


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def _word_features(word: str) -> tuple[tuple[int, ...], str]:
    """Buckets of a word's lower-cased letters and beginnings; the look of its case and of what follows it."""
    core = word.strip("\"'.,;:!?()[]{}#*$%&|<>-_").lower()
    look = "up" if word.isupper() and len(word) > 2 else "low"
    return tuple({_bucket(f"w{core[:k]}") for k in (3, 5, 7, None)}), look + word[len(word.rstrip("!?#*$%&|<>")):][-3:]


_words = Remembered(_word_features, CACHED_WORDS)


def text_features(text: str | None) -> list[int]:
    """Buckets of a whole text: its words, looks that a twentieth of them share, repetition, length."""
    words = (text or "").split()
    known = [_words[w] for w in set(words)]
    found = set(chain.from_iterable([buckets for buckets, _ in known]))
    found.update(_bucket(f"l{look}") for look, n in Counter([look for _, look in known]).items() if 20 * n >= len(known))
    found.add(_bucket(f"r{8 * len(known) // max(1, len(words))}"))
    found.add(_bucket(f"n{min(6, len(words) // 10)}"))
    return sorted(found)


@dataclass
class GradeModel:
    """Chance of a grade above k: 1 / (1 + exp(thresholds[k] - score))."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        score = self.weights[text_features(text)].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def fit_grades(texts: list[list[int]], grades: np.ndarray, steps: int = STEPS, decay: float = DECAY) -> GradeModel:
    """Fit weights and ordered thresholds to the features and grades (0, 1, ...) of some texts.

    Features that go with the grades by more than chance take part: their texts exceed some
    grade more or less often than all do, by ``SIGNIFICANT`` standard deviations. Of these at most
    ``MAX_FEATURES``, the strongest. Weights take Newton steps, then the thresholds do.
    """
    n, cuts = len(texts), max(1, int(grades.max()))
    index = np.arange(n)
    share = np.clip([(grades > k).mean() for k in range(cuts)], 1e-3, 1 - 1e-3)
    thresholds = np.log(1 / share - 1)

    def tails(score: np.ndarray) -> np.ndarray:
        """Chance of a grade of at least k, in column k."""
        inner = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        return np.column_stack([np.ones(n), inner, np.zeros(n)])

    def by_score(tail: np.ndarray) -> np.ndarray:
        return tail[index, grades] + tail[index, grades + 1] - 1

    def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and features of some texts at a time, as those of all would take much memory."""
        for at in range(0, n, PART_ROWS):
            some = texts[at:at + PART_ROWS]
            yield np.repeat(np.arange(at, at + len(some)), [len(t) for t in some]), np.concatenate(some)

    seen, surplus = np.zeros(BUCKETS), np.zeros((cuts, BUCKETS))
    for rows, columns in parts():
        seen += np.bincount(columns, minlength=BUCKETS)
        for k in range(cuts):
            surplus[k] += np.bincount(columns, ((grades > k) - share[k])[rows], BUCKETS)
    strength = np.max(np.abs(surplus) / np.sqrt(np.maximum(seen, 1) * (share * (1 - share))[:, None]), axis=0)
    telling = np.argsort(-strength, kind="stable")[:MAX_FEATURES]
    telling = telling[strength[telling] >= SIGNIFICANT]
    place = np.full(BUCKETS, -1)
    place[telling] = np.arange(len(telling))
    matrix = np.zeros((n, len(telling)), np.float32)
    for rows, columns in parts():
        has = place[columns] >= 0
        matrix[rows[has], place[columns[has]]] = 1
    weights = np.zeros(len(telling), np.float32)  # a product with 64-bit numbers would copy the whole matrix
    for _ in range(steps):
        tail = tails(matrix @ weights)
        bend = (tail * (1 - tail))[index[:, None], np.column_stack([grades, grades + 1])].sum(1).astype(np.float32)
        curve = decay * np.eye(len(telling), dtype=np.float32)
        for at in range(0, n, PART_ROWS):
            part = matrix[at:at + PART_ROWS]
            curve += part.T @ (part * bend[at:at + PART_ROWS, None])
        slope = matrix.T @ by_score(tail).astype(np.float32) + decay * weights
        weights -= np.clip(np.linalg.solve(curve, slope), -1, 1)
        score = matrix @ weights
        for k in range(cuts):  # each threshold in turn, between its neighbours
            tail = tails(score)
            bend = tail[:, k + 1] * (1 - tail[:, k + 1])
            each = np.where(grades == k, -bend / np.maximum(tail[:, k] - tail[:, k + 1], 1e-9),
                            np.where(grades == k + 1, bend / np.maximum(tail[:, k + 1] - tail[:, k + 2], 1e-9), 0))
            step = np.clip(each.sum() / max((each ** 2).sum(), 1.0), -0.5, 0.5)
            low = thresholds[k - 1] + 1e-2 if k else -np.inf
            high = thresholds[k + 1] - 1e-2 if k + 1 < cuts else np.inf
            thresholds[k] = np.clip(thresholds[k] - step, low, high)
    spread = np.zeros(BUCKETS, np.float32)
    spread[telling] = weights
    return GradeModel(spread, thresholds)


def train_grades(rated: DataFrame, train_docs: int = TRAIN_DOCS) -> GradeModel:
    """Fit to at most ``train_docs`` rows (doc_id, text, grade), chosen by a hash of the id.

    Rows without a grade are left out. With no rows every text gets even chances.
    """
    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    chosen = rated.where("grade is not null").select("doc_id", "grade") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs).select("doc_id").distinct()
    rows = rated.where("grade is not null").join(F.broadcast(chosen), "doc_id", "left_semi") \
        .select("grade", features("text").alias("f")).limit(train_docs).toPandas()
    if rows.empty:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(1))
    return fit_grades(list(rows["f"]), rows["grade"].to_numpy(np.int64))


def grade_texts(docs: DataFrame, model: GradeModel, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """doc_id, expected_grade, top_chance and kept (``top_chance`` is high) of every row.

    A null text is graded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_chance double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = np.array([shared.value.tails(t) for t in texts]).reshape(-1, len(shared.value.thresholds))
        return pd.DataFrame({"expected_grade": tails.sum(1), "top_chance": tails[:, -1]})

    return docs.select(F.col(ident).alias("doc_id"), grade(text).alias("g")).select(
        "doc_id", "g.*", (F.col("g.top_chance") >= KEEP_FROM).alias("kept"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents with a grade: 0 poor, 1 well written but toxic, 2 good."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is likely to be, learned from the labelled ones."""
    return grade_texts(read_table(spark, folder, "documents"), train_grades(rated_documents(spark, folder)))
