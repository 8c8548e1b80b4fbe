"""How many bases capture panels cover and share, by a sweep along each chromosome.

A sweep turns intervals into steps (+1 where one starts, -1 where it ends) and sums them
up in order of position. Intervals are never compared with each other. The positions are
split into blocks; each block is summed by itself, starting from the sum of the blocks
before it, so a long chromosome spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.intervals import parse_bed
from cohortspark.sources.catalog import Catalog

BLOCK_BITS = 20
PANEL_SUFFIX = "_targets_bedfile"


def steps(intervals: DataFrame) -> DataFrame:
    """Two rows for each interval (start, end): ``pos`` and ``step``, 1 or -1."""
    ends = F.array(F.struct(F.col("start").alias("pos"), F.lit(1).alias("step")),
                   F.struct(F.col("end").alias("pos"), F.lit(-1).alias("step")))
    return intervals.withColumn("_e", F.explode(ends)).select(*[c for c in intervals.columns if c not in ("start", "end")], "_e.*")


def sweep(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches (keys, start, end, depth) between neighbouring ends, with the number of intervals over each."""
    at = steps(intervals).groupBy(*keys, "pos").agg(F.sum("step").alias("step")).where("step != 0") \
        .withColumn("block", F.shiftright("pos", BLOCK_BITS))
    along = Window.partitionBy(*keys).orderBy("block")
    blocks = at.groupBy(*keys, "block").agg(F.sum("step").alias("net"), F.min("pos").alias("first")).select(
        *keys, "block", F.coalesce(F.sum("net").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(along).alias("next"))
    inside = Window.partitionBy(*keys, "block").orderBy("pos")
    return at.join(blocks, [*keys, "block"]).select(
        *keys, F.col("pos").alias("start"), F.coalesce(F.lead("pos").over(inside), "next").alias("end"),
        (F.col("before") + F.sum("step").over(inside)).alias("depth")).where("end is not null")


def shared_bases(panels: DataFrame, intervals: DataFrame) -> DataFrame:
    """Bases that each pair of panels of one assembly covers and shares.

    ``panels``: assembly, panel; ``intervals``: panel, chrom, start, end (not included).
    A base covered several times counts once. Pairs that share nothing are listed too.
    """
    covered = sweep(intervals.select("panel", "chrom", "start", "end"), ["panel", "chrom"]).where("depth > 0")
    bases = covered.groupBy("panel").agg(F.sum(F.col("end") - F.col("start")).alias("bases"))
    sized = panels.join(bases, "panel", "left").select("assembly", "panel", F.coalesce("bases", F.lit(0)).alias("bases"))
    pairs = sized.toDF("assembly", "panel_a", "bases_a").join(sized.toDF("assembly", "panel_b", "bases_b"), "assembly") \
        .where("panel_a < panel_b")
    sides = pairs.select("panel_a", "panel_b", F.explode(F.array("panel_a", "panel_b")).alias("panel"))
    both = sweep(covered.join(sides, "panel").select("panel_a", "panel_b", "chrom", "start", "end"), ["panel_a", "panel_b", "chrom"]) \
        .where("depth = 2").groupBy("panel_a", "panel_b").agg(F.sum(F.col("end") - F.col("start")).alias("shared"))
    return pairs.join(both, ["panel_a", "panel_b"], "left").select(
        "assembly", "panel_a", "panel_b", "bases_a", "bases_b", F.coalesce("shared", F.lit(0)).alias("shared"))


def panel_overlap(cat: Catalog) -> DataFrame:
    """The latest targets file of every technique and assembly, compared pair by pair.
    Chromosomes are the same with and without a leading chr, and MT is M."""
    r = cat.raw("resources").where((F.col("model") == "techniques") & F.col("data_id").endswith(PANEL_SUFFIX))
    latest = r.groupBy("owner", "data_id").agg(F.max(F.struct("registered", "pk")).alias("r"))
    panels = latest.select(F.expr(f"substring(data_id, 1, length(data_id) - {len(PANEL_SUFFIX)})").alias("assembly"),
                           F.col("r.pk").alias("panel"))
    name = F.regexp_replace("chrom", "^chr", "")
    good = parse_bed(cat.raw("interval_lines")).where("reason is null").select(
        F.col("resource_pk").alias("panel"), F.when(name == "MT", "M").otherwise(name).alias("chrom"), "start", "end")
    return shared_bases(panels, good.join(panels, "panel", "left_semi"))
