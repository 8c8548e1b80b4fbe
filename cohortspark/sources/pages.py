"""Paged exports: text files with one page a line, each a JSON object that holds many records.

``count`` is the number of records on all pages, ``next`` the number of the next page and
``results`` the records. A page that breaks off or is no such object is damaged, and none of
its records is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.sources.files import TIMESTAMP_FORMAT
from cohortspark.sources.schemas import SCHEMAS


def read_pages(spark: SparkSession, paths: list[str] | str, entity: str, timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """(text, damaged, count, next, results) of every page; the last three are null for a damaged one."""
    schema = f"count BIGINT, next BIGINT, results ARRAY<STRUCT<{SCHEMAS[entity]}>>, _damaged STRING"
    page = F.from_json("value", schema, {"timestampFormat": timestamp_format, "columnNameOfCorruptRecord": "_damaged"})
    lines = spark.read.text(paths).where(F.length("value") > 0).select("value", page.alias("p"))
    damaged = F.col("p._damaged").isNotNull() | F.col("p.results").isNull()
    return lines.select(F.col("value").alias("text"), damaged.alias("damaged"),
                        *[F.when(~damaged, F.col(f"p.{c}")).alias(c) for c in ("count", "next", "results")])


def page_records(pages: DataFrame) -> DataFrame:
    """The records of intact pages."""
    return pages.where("not damaged").select(F.inline("results"))


def page_report(pages: DataFrame) -> DataFrame:
    """One row: pages, damaged pages, records announced (by any intact page), read, and missing."""
    return pages.agg(F.count("*").alias("n_pages"), F.count_if("damaged").alias("n_damaged"), F.max("count").alias("announced"),
                     F.coalesce(F.sum(F.when(~F.col("damaged"), F.size("results"))), F.lit(0)).alias("n_read")) \
        .withColumn("n_missing", F.greatest(F.col("announced") - F.col("n_read"), F.lit(0)))


def write_damaged_pages(pages: DataFrame, out_dir: str) -> None:
    """Quarantine: the text of each damaged page."""
    pages.where("damaged").select("text").write.mode("append").parquet(out_dir)


def refresh(local: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of ``local``, one a pk, updated by newer ``records`` and with those of new pks added.

    ``source`` tells where a row came from: local or export. Equally new rows stay as they are.
    """
    rows = local.withColumn("source", F.lit("local")).unionByName(records.select(*local.columns).withColumn("source", F.lit("export")))
    newest = Window.partitionBy("pk").orderBy(F.desc_nulls_last("modified"), F.desc("source"))
    return rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
