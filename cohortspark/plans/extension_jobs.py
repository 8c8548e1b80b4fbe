"""Jobs showing the extension points on the catalog's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import extensions
from cohortspark.operators.intake import distinct_files
from cohortspark.sources.catalog import Catalog


def apply_application(spark: SparkSession, root: str) -> DataFrame:
    """Example logic run on every analysis a committed run would execute."""
    return extensions.apply_application(extensions.runnable_work(Catalog(spark, root)), extensions.builtin_logic)


def custom_validation(spark: SparkSession, root: str) -> DataFrame:
    """Built-in rules, then two user rules: at most two targets, and a
    storage directory must be set."""
    cat = Catalog(spark, root)
    a = cat.current("analyses").where(F.size(F.coalesce("targets", F.array())) > 0)
    requests = a.select(F.col("pk").alias("request_id"), "application_pk", "targets", "references", "storage_url")
    rules = {"at_most_two_targets": lambda: F.size(F.array_distinct("targets")) > 2}
    out = extensions.custom_validation(cat, requests.drop("storage_url"), rules)
    no_dir = requests.select("request_id", F.col("storage_url").isNull().alias("_nodir"))
    out = out.join(no_dir, "request_id")
    return out.select(F.col("request_id").alias("analysis_pk"), "application_pk",
                      F.coalesce("first_rule", F.when(F.col("_nodir"), F.lit("storage_set"))).alias("first_rule"),
                      (F.col("n_failed") + F.col("_nodir").cast("long")).alias("n_failed"))


def custom_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Inputs of analyses whose application declares no dependencies, from
    the example provider (the first target's BAM)."""
    cat = Catalog(spark, root)
    a = cat.current("analyses").where(F.size(F.coalesce("targets", F.array())) > 0)
    requests = a.select(F.col("pk").alias("request_id"), "application_pk", "targets", "references")
    return extensions.custom_inputs(cat, requests, extensions.first_target_bam(cat))


def custom_inspectors(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    paths = distinct_files(cat.raw("file_inventory")).select("path")
    return extensions.inspect_files(paths, [extensions.builtin_inspector, extensions.index_inspector]) \
        .select("path", "file_type", "error")


def apply_handlers(spark: SparkSession, root: str) -> DataFrame:
    """Two example handlers on demand: storage directories of succeeded
    analyses, and raw files of experiments in project 1."""
    cat = Catalog(spark, root)
    inv = cat.raw("file_inventory")
    records = {"analyses": cat.current("analyses").where(F.col("status") == "SUCCEEDED"),
               "experiments": cat.current("experiments").where(F.array_contains("project_pks", F.lit(1)))}
    handlers = {"storage_on_disk": ("analyses", extensions.storage_dir_handler(inv)),
                "raw_files_on_disk": ("experiments", extensions.raw_files_handler(inv))}
    return extensions.apply_handlers(records, handlers)
