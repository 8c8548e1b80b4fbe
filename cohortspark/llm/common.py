"""Shared steps of the corpus jobs: reading tables, cutting lineage, hot keys."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.session import fresh_work_dir

# A word is a run of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


class Remembered(dict):
    """``compute(text)`` by text, for words that come again and again.

    Holds at most twice ``size`` results: when full, only those used since the
    last time it was full stay. Texts over 64 characters are computed each time.
    """

    def __init__(self, compute: Callable[[str], Any], size: int):
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, text: str) -> Any:
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        if len(text) <= 64:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps then start from files every executor can reach, so the loss of
    an executor costs a re-read and not the work before it.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Catalyst inlines a column used inside a lambda and would evaluate it for
    each element; a lambda's own argument is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def deal_out(df: DataFrame, ident: str, salts: int = 64) -> DataFrame:
    """Add ``_salt``, a number below ``salts`` from a hash of ``ident``.

    One key may hold a large share of all rows; with (key, _salt) as the key no
    task gets all of them.
    """
    return df.withColumn("_salt", F.pmod(F.xxhash64(ident), F.lit(salts)))


def group_totals(dealt: DataFrame, key: str, ident: str) -> DataFrame:
    """(key, _salt, least, greatest, members): what each ``key`` group holds as a whole.

    Splits are summed up first, so a window sees at most ``salts`` rows of a key.
    Join it to ``dealt`` on (key, _salt). Rows with a null key are in no group.
    """
    sums = dealt.where(F.col(key).isNotNull()).groupBy(key, "_salt").agg(
        F.min(ident).alias("_min"), F.max(ident).alias("_max"), F.count("*").alias("_n"))
    whole = Window.partitionBy(key)
    return sums.select(key, "_salt", F.min("_min").over(whole).alias("least"),
                       F.max("_max").over(whole).alias("greatest"), F.sum("_n").over(whole).alias("members"))
