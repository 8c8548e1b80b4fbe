"""Tumours that have all the analyses an integrated study needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_object
from cohortspark.operators.consent import INTERNAL_RESULTS, has_withdrawn
from cohortspark.sources.catalog import Catalog


def study_cohort(cat: Catalog, calls: str = "CALL_SNV", expression: str = "EXPR_QUANT") -> DataFrame:
    """Each tumour's newest variant calls against normals of its own individual, and newest gene expression.

    Tumours of individuals who withdrew consent are left out.
    """
    people = cat.current("individuals").where(~has_withdrawn()).select(F.col("pk").alias("individual_pk"))
    samples = cat.current("samples").select(F.col("pk").alias("sample_pk"), "individual_pk", "category")
    tumours = samples.where("category = 'TUMOR'").join(people, "individual_pk", "left_semi").drop("category")
    origin = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), "sample_pk").join(samples, "sample_pk")

    apps = F.broadcast(cat.raw("applications").where(F.col("name").isin(calls, expression)).select(F.col("pk").alias("application_pk"), "name"))
    done = cat.current("analyses").where("status = 'SUCCEEDED'").join(apps, "application_pk")
    targets = done.select(F.col("pk").alias("analysis_pk"), "name", F.explode("targets").alias("experiment_pk")) \
        .join(origin.select("experiment_pk", "sample_pk"), "experiment_pk").join(tumours, "sample_pk")

    # Whose normals an analysis was called against: one individual's only, or it doesn't count.
    references = done.where(F.col("name") == calls).select(F.col("pk").alias("analysis_pk"), F.explode("references").alias("experiment_pk"))
    owner = F.when(F.col("category") == "NORMAL", F.col("individual_pk"))
    matched = references.join(origin, "experiment_pk", "left").groupBy("analysis_pk").agg(
        F.min(owner).alias("individual_pk"), F.max(owner).alias("_other"), F.count_if(owner.isNull()).alias("_unfit")) \
        .where("_unfit = 0 and individual_pk = _other").select("analysis_pk", "individual_pk")

    called = targets.where(F.col("name") == calls).join(matched, ["analysis_pk", "individual_pk"]) \
        .groupBy("sample_pk").agg(F.max("analysis_pk").alias("calls_pk"))
    expressed = targets.where(F.col("name") == expression).groupBy("sample_pk").agg(F.max("analysis_pk").alias("expression_pk"))
    has_calls, has_expression = F.col("calls_pk").isNotNull(), F.col("expression_pk").isNotNull()
    return tumours.join(called, "sample_pk", "left").join(expressed, "sample_pk", "left").select(
        "sample_pk", "individual_pk", "calls_pk", "expression_pk",
        F.when(has_calls & has_expression, "ready").when(has_calls, "no_expression").when(has_expression, "no_calls")
        .otherwise("nothing").alias("state"))


def write_sample_sheet(cat: Catalog, cohort: DataFrame, out_dir: str) -> None:
    """Tab-separated lines for the ready tumours: sample, kind of analysis, result key and path."""
    ready = cohort.where("state = 'ready'").select("sample_pk", "individual_pk", F.explode(F.create_map(
        F.lit("calls"), F.col("calls_pk"), F.lit("expression"), F.col("expression_pk"))).alias("kind", "analysis_pk"))
    paths = cat.current("analyses").select(F.col("pk").alias("analysis_pk"), F.explode(json_object(F.col("results"))).alias("key", "path")) \
        .where(F.col("path").startswith("/") & ~F.col("key").isin(INTERNAL_RESULTS))
    ready.join(paths, "analysis_pk").select("sample_pk", "individual_pk", "kind", "analysis_pk", "key", "path") \
        .write.mode("overwrite").option("sep", "\t").option("header", True).csv(out_dir)
