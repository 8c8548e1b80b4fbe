"""Small building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses an analysis can hold.
STATUSES = ["CREATED", "STAGED", "SUBMITTED", "STARTED", "IN_PROGRESS", "FINISHED", "SUCCEEDED", "FAILED",
            "REJECTED"]


def as_set(c: Column) -> Column:
    """Distinct elements of an array, null as empty, sorted."""
    return F.array_sort(F.array_distinct(F.coalesce(c, F.array().cast("array<bigint>"))))


def not_true(c: Column) -> Column:
    """Negation that keeps rows where the condition is null."""
    return ~F.coalesce(c, F.lit(False))


def members(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per distinct (request, role, experiment) of a request table
    with ``targets`` and ``references`` arrays."""
    t = requests.select(key, F.lit("target").alias("role"), F.explode(as_set(F.col("targets"))).alias("experiment_pk"))
    r = requests.select(key, F.lit("reference").alias("role"),
                        F.explode(as_set(F.col("references"))).alias("experiment_pk"))
    return t.unionByName(r)


def first_target(c: Column) -> Column:
    return F.try_element_at(c, F.lit(1))


def empty_long_array() -> Column:
    return F.array().cast("array<bigint>")
