"""Individuals registered more than once, brought together under one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.catalog import Catalog

KEY = ["center", "_species", "_identifier"]


def _plain(c: str) -> Column:
    return F.lower(F.trim(F.col(c), F.lit(" \t\n\r")))


def unify_individuals(cat: Catalog) -> DataFrame:
    """What becomes of each individual, and how many samples and experiments it has afterwards.

    Individuals of a center are the same if species and identifier are, letter case and
    outer white space aside; an empty identifier says nothing. The newest record (greatest
    pk) survives, unless the group names two sexes or two birth years.
    """
    people = cat.current("individuals").select("pk", "gender", "birth_year", "center", _plain("species").alias("_species"),
                                               F.nullif(_plain("identifier"), F.lit("")).alias("_identifier"))
    year = F.nullif("birth_year", F.lit(0))
    groups = people.where("_identifier is not null").groupBy(*KEY).agg(
        F.max("pk").alias("_survivor"), F.count("*").alias("_n"),
        (F.coalesce(F.bool_or(F.col("gender") == "MALE") & F.bool_or(F.col("gender") == "FEMALE"), F.lit(False))
         | F.coalesce(F.min(year) < F.max(year), F.lit(False))).alias("_conflict")).where("_n > 1")
    judged = people.join(groups, KEY, "left").select(
        "pk", F.when(F.col("_n").isNull() | F.col("_conflict"), F.col("pk")).otherwise(F.col("_survivor")).alias("survivor_pk"),
        F.when(F.col("_n").isNull(), "alone").when(F.col("_conflict"), "conflict")
        .when(F.col("pk") == F.col("_survivor"), "survivor").otherwise("merged").alias("state"))

    per_sample = cat.current("experiments").groupBy("sample_pk").agg(F.count("*").alias("n"))
    held = cat.current("samples").select(F.col("pk").alias("sample_pk"), "individual_pk").join(per_sample, "sample_pk", "left") \
        .groupBy(F.col("individual_pk").alias("pk")).agg(F.count("*").alias("n_samples"), F.sum("n").alias("n_experiments"))
    totals = judged.join(held, "pk").groupBy(F.col("survivor_pk").alias("pk")).agg(
        F.sum("n_samples").alias("n_samples"), F.sum("n_experiments").alias("n_experiments"))
    return judged.join(totals, "pk", "left").select(
        "pk", "survivor_pk", "state", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_samples", "n_experiments")])


def write_unified(cat: Catalog, verdicts: DataFrame, out_dir: str) -> None:
    """Write individuals, samples and analyses as they are after the merge, and conflicts for a curator.

    A survivor takes over the tags of all its records, such as a withdrawn consent.
    """
    people = cat.current("individuals")
    fate = verdicts.select(F.col("pk").alias("individual_pk"), "survivor_pk")
    tags = people.select(F.col("pk").alias("individual_pk"), F.explode("tags").alias("tag")).join(fate, "individual_pk") \
        .groupBy(F.col("survivor_pk").alias("pk")).agg(F.array_sort(F.collect_set("tag")).alias("_tags"))
    people.join(verdicts.where("state <> 'merged'").select("pk"), "pk", "left_semi").join(tags, "pk", "left") \
        .withColumn("tags", F.coalesce("_tags", "tags")).select(*people.columns).write.mode("overwrite").parquet(f"{out_dir}/individuals")
    for name in ("samples", "analyses"):
        rows = cat.current(name)
        rows.join(fate, "individual_pk", "left").withColumn("individual_pk", F.coalesce("survivor_pk", "individual_pk")) \
            .select(*rows.columns).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    people.join(verdicts.where("state = 'conflict'").select("pk"), "pk", "left_semi").orderBy("center", _plain("identifier"), "pk") \
        .write.mode("overwrite").parquet(f"{out_dir}/conflicts")
