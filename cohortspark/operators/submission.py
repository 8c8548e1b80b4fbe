"""Job arrays for the analyses that a run would start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.numbering import number_rows
from cohortspark.operators.events import run_durations
from cohortspark.operators.work import classify_work
from cohortspark.sources.catalog import Catalog

ARRAY_SIZE = 10_000


def target_methods(cat: Catalog) -> DataFrame:
    """(analysis_pk, application_pk, methods): the sorted methods of each analysis's targets, joined by ``|``."""
    targets = cat.current("analyses").select(F.col("pk").alias("analysis_pk"), "application_pk", F.explode("targets").alias("experiment_pk"))
    methods = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), F.col("technique.method").alias("method"))
    return targets.join(methods, "experiment_pk", "left").groupBy("analysis_pk", "application_pk").agg(
        F.array_join(F.array_sort(F.collect_set("method")), "|").alias("methods"))


def time_limits(cat: Catalog, methods: DataFrame, percent: int = 95) -> DataFrame:
    """Seconds that ``percent`` of the earlier successful runs of an application and methods key didn't exceed."""
    key = ["application_pk", "methods"]
    runs = run_durations(cat.raw("record_events")).where("final_status = 'SUCCEEDED'").join(methods, "analysis_pk")
    seconds = runs.groupBy(*key, "seconds").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*key)
    return seconds.withColumn("_up_to", F.sum("n").over(group.orderBy("seconds"))).withColumn("_all", F.sum("n").over(group)) \
        .where(F.col("_up_to") * 100 >= F.col("_all") * percent).groupBy(*key).agg(F.min("seconds").alias("limit_seconds"))


def submission_plan(cat: Catalog, array_size: int = ARRAY_SIZE) -> DataFrame:
    """Every runnable analysis as a task of a job array, with the time limit of its kind.

    An array holds analyses of one application whose targets were made by the same methods.
    """
    methods = target_methods(cat)
    jobs = classify_work(cat, commit=True, force=False, restart=False).where(F.col("outcome").isin("run", "restage")) \
        .select("analysis_pk").join(methods, "analysis_pk")
    numbered = number_rows(jobs.where("application_pk is not null"), ["application_pk", "methods"], ["analysis_pk"], "_n", start=0)
    return numbered.join(time_limits(cat, methods), ["application_pk", "methods"], "left").select(
        "analysis_pk", "application_pk", "methods", (F.floor(F.col("_n") / array_size) + 1).cast("long").alias("array_no"),
        (F.col("_n") % array_size + 1).alias("task_no"), "limit_seconds")


def write_submitted(cat: Catalog, plan: DataFrame, out_dir: str, commit: bool = False) -> None:
    """Write the analyses with the planned ones marked SUBMITTED; a dry run writes nothing."""
    if commit:
        planned = plan.select(F.col("analysis_pk").alias("pk"), F.lit("SUBMITTED").alias("_status"))
        rows = cat.current("analyses")
        rows.join(planned, "pk", "left").withColumn("status", F.coalesce("_status", "status")).select(*rows.columns) \
            .write.mode("overwrite").parquet(out_dir)
