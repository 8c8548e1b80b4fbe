"""Dependency graph of analyses: transitive closure by iterative joins.

Each step joins the current frontier of (analysis, other) pairs to the
edge table and keeps only pairs not seen before, so the loop runs as many
times as the longest shortest chain. Every step's result is checkpointed to
the shared folder, which keeps lineage short and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import work_root
from cohortspark.sources.catalog import Catalog


def upstream_edges(analyses: DataFrame) -> DataFrame:
    """Edges (pk depends on up) where ``up`` is a current analysis; repeated
    upstream entries count once."""
    e = analyses.select("pk", F.explode(F.array_distinct("upstream")).alias("up"))
    return e.join(analyses.select(F.col("pk").alias("up")), "up", "left_semi").distinct()


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reach(edges: DataFrame, start: DataFrame) -> DataFrame:
    """All (src, dst, depth) with a chain of one or more edges from src to
    dst, depth the fewest edges. ``start`` holds the depth-1 pairs
    (src, dst); each step extends chains at their source end:
    (x -> src) + (src ... dst) = (x ... dst)."""
    seen = _cut(start.select("src", "dst", F.lit(1).alias("depth")).distinct())
    frontier = seen
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        step = frontier.join(edges.select(F.col("pk").alias("x"), F.col("up").alias("src")), "src") \
            .select(F.col("x").alias("src"), "dst").distinct()
        frontier = _cut(step.join(seen, ["src", "dst"], "left_anti").select("src", "dst", F.lit(depth).alias("depth")))
        seen = seen.unionByName(frontier)  # only the new pairs are written
    return seen


def reachable(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Every ``node`` that a chain of edges (src, dst) of any length leads to from ``start``
    (node), those of ``start`` included. Cycles do no harm."""
    edges = _cut(edges.select("src", "dst"))
    seen = new = _cut(start.select("node").distinct())
    while not new.isEmpty():
        step = edges.join(new.withColumnRenamed("node", "src"), "src", "left_semi").select(F.col("dst").alias("node")).distinct()
        new = _cut(step.join(seen, "node", "left_anti"))
        seen = seen.unionByName(new)
    return seen


def invalidation_closure(cat: Catalog) -> DataFrame:
    """Analyses that depend, directly or through a chain, on a failed or
    rejected analysis: fewest edges to any root, and roots reachable."""
    a = cat.current("analyses")
    edges = upstream_edges(a)
    roots = a.where(F.col("status").isin("FAILED", "REJECTED")).select(F.col("pk").alias("dst"))
    start = edges.join(roots, edges["up"] == roots["dst"]).select(F.col("pk").alias("src"), "dst")
    pairs = reach(edges, start)
    return pairs.groupBy(F.col("src").alias("pk")).agg(F.min("depth").cast("int").alias("depth"),
                                                       F.count_distinct("dst").alias("n_roots"))


def analysis_lineage(cat: Catalog) -> DataFrame:
    """Every (analysis, ancestor) reachable through upstream links, with the
    fewest edges and the ancestor's application and status."""
    a = cat.current("analyses")
    edges = upstream_edges(a)
    start = edges.select(F.col("pk").alias("src"), F.col("up").alias("dst"))
    pairs = reach(edges, start)
    info = a.select(F.col("pk").alias("dst"), F.col("application_pk").alias("ancestor_application_pk"),
                    F.col("status").alias("ancestor_status"))
    return pairs.join(info, "dst").select(F.col("src").alias("pk"), F.col("dst").alias("ancestor_pk"),
                                          F.col("depth").cast("int").alias("depth"), "ancestor_application_pk",
                                          "ancestor_status")
