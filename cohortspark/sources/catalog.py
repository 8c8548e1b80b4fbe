"""The catalog: a named set of tables read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.sources.schemas import SCHEMAS, VERSIONED


def latest_per_key(df: DataFrame, keys, order: str = "modified") -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value.

    Exact repeats of that row collapse to one. The window's rank filter lets
    Spark insert a partial per-key limit before the shuffle, so superseded
    versions are dropped map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Catalog:
    """Tables of one catalog folder, each Parquet file named after its table.

    ``raw(name)`` is the table as exported; ``current(name)`` keeps the current
    row of each record for the versioned entity tables. DataFrames are memoised
    so that a plan using a table twice shares one subtree, which Spark can then
    reuse as one exchange.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = dict(tables or {})
        self._current: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.root, name))
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        if name not in VERSIONED:
            return self.raw(name)
        if name not in self._current:
            self._current[name] = latest_per_key(self.raw(name), "pk")
        return self._current[name]

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A copy of this catalog in which ``name`` is replaced by ``df``."""
        tables = dict(self._raw)
        tables[name] = df
        return Catalog(self.spark, self.root, tables)

    # Small dimension tables of fixed size, safe to broadcast.
    def applications(self) -> DataFrame:
        return F.broadcast(self.raw("applications"))

    def resources(self) -> DataFrame:
        return F.broadcast(self.raw("resources"))
