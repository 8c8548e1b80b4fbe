"""How far the work has come: month-end counts per project and waiting times per experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.events import raw_data_events, status_events
from cohortspark.sources.catalog import Catalog

OUTCOMES = {"SUCCEEDED": "n_succeeded", "FAILED": "n_failed", "REJECTED": "n_rejected"}


def project_progress(cat: Catalog) -> DataFrame:
    """Analyses of each project by their state at the end of each month, without gaps.

    An analysis counts from its first logged status on, in every project of its targets.
    Months are those of the log, up to its last one. Each change of state becomes a step
    up in one count and a step down in another; a project's counts are running sums of
    its monthly steps, so no task sees all analyses of a project.
    """
    events = status_events(cat.raw("record_events")).where("status <> ''") \
        .join(cat.current("analyses").select(F.col("pk").alias("record_pk")), "record_pk", "left_semi")
    month = F.trunc("ts", "month").alias("month")
    last = events.groupBy("record_pk", month).agg(F.max(F.struct("seq", "status")).alias("last"))
    timeline = Window.partitionBy("record_pk").orderBy("month")
    reached = last.withColumn("last", F.max("last").over(timeline)).withColumn("before", F.lag("last").over(timeline))

    targets = cat.current("analyses").select(F.col("pk").alias("record_pk"), F.explode("targets").alias("experiment_pk"))
    projects = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), F.explode("project_pks").alias("project_pk"))
    owners = targets.join(projects, "experiment_pk").select("record_pk", "project_pk").distinct()

    def step(condition: str):
        now, before = (F.coalesce(F.expr(condition.format(s)), F.lit(False)).cast("long") for s in ("last.status", "before.status"))
        return F.sum(now - before)

    steps = reached.join(owners, "record_pk").where("project_pk is not null").groupBy("project_pk", "month").agg(
        *[step(f"{{}} = '{status}'").alias(name) for status, name in OUTCOMES.items()],
        step("{} is not null").alias("n_all"))
    end = last.agg(F.max("month")).first()[0]
    months = steps.groupBy("project_pk").agg(F.min("month").alias("start")).select(
        "project_pk", F.explode(F.sequence("start", F.lit(end).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("project_pk").orderBy("month")
    counts = months.join(steps, ["project_pk", "month"], "left").select(
        "project_pk", "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in (*OUTCOMES.values(), "n_all")])
    return counts.select("project_pk", "month", *OUTCOMES.values(),
                         (F.col("n_all") - sum(F.col(c) for c in OUTCOMES.values())).alias("n_open"))


def turnaround_times(cat: Catalog, align: str = "ALIGN_DNA", call: str = "CALL_SNV") -> DataFrame:
    """When each DNA experiment got its data, was first aligned after that, and first called after that."""
    dna = cat.current("experiments").where("technique.category = 'DNA'").select(F.col("pk").alias("experiment_pk"))
    imported = raw_data_events(cat.raw("record_events")).where(F.size("files") > 0) \
        .groupBy(F.col("record_pk").alias("experiment_pk")).agg(F.min("ts").alias("imported")).join(dna, "experiment_pk", "left_semi")
    apps = F.broadcast(cat.raw("applications").where(F.col("name").isin(align, call)).select(F.col("pk").alias("application_pk"), "name"))
    runs = cat.current("analyses").join(apps, "application_pk").select(
        F.col("pk").alias("record_pk"), "name", F.explode(F.array_distinct("targets")).alias("experiment_pk"))
    done = status_events(cat.raw("record_events")).where("status = 'SUCCEEDED'").select("record_pk", "ts").join(runs, "record_pk")

    def first(since: DataFrame, after: str, name: str, column: str) -> DataFrame:
        reached = done.where(F.col("name") == name).join(since.select("experiment_pk", after), "experiment_pk") \
            .where(F.col("ts") >= F.col(after)).groupBy("experiment_pk").agg(F.min("ts").alias(column))
        return since.join(reached, "experiment_pk", "left")

    return first(first(imported, "imported", align, "aligned"), "aligned", call, "called") \
        .select("experiment_pk", "imported", "aligned", "called")
