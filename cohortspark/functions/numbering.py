"""Consecutive numbering of rows without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "ordinal",
                start: int = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... within each group, in ``order_cols``.

    A window partitioned by the group would hand a whole group to one task.
    Instead the rows are range-partitioned on (group, order), so a large
    group spreads over many tasks; each task numbers its rows locally, and a
    small table of per-(task, group) counts gives each task's offset. That
    table has about as many rows as there are tasks plus groups.

    The sorted rows are checkpointed with their task and place, since a second
    sort may deal them out differently. The session needs a checkpoint folder.
    """
    keyed = df.orderBy(*[F.col(c) for c in group_cols], *order_cols)
    keyed = keyed.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    first = keyed.groupBy("_part", *group_cols).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = keyed.join(offsets.select("_part", *group_cols, "_first", "_offset"), ["_part", *group_cols])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + start).cast("long")) \
        .drop("_part", "_mid", "_first", "_offset")
