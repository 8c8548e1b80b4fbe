"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch meets it in a
sort-merge anti-join, which need not shuffle or sort the index, and only texts
that the index lacks are appended.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cohortspark.llm.common import deal_out, free_name, group_totals, materialise, read_table
from cohortspark.session import fresh_work_dir

BUCKETS = 64


@F.pandas_udf(BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the UTF-8 text with A-Z in lower case; a null text counts as empty."""
    return texts.map(lambda t: hashlib.sha256((t or "").encode().lower()).digest())


def open_index(spark: SparkSession, name: str, path: str, buckets: int = BUCKETS) -> str:
    """Register the index stored at ``path`` as table ``name``, creating it when new."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest BINARY, doc_id BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")
    return name


def add_documents(docs: DataFrame, index: str, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Add the texts of ``docs`` to ``index``; return what became of each row.

    doc_id, keep_id, group_size (rows of this batch with the text), kept,
    text_sha256. A text known from earlier batches keeps its indexed document;
    of equal new texts the greatest id stays. Adding a batch again appends nothing.
    Repeated rows share one id and so one verdict. Rows without an id lose to any
    row with one.
    """
    spark = docs.sparkSession
    rows = materialise(deal_out(docs.select(F.col(ident).cast("long").alias("doc_id"),
                                            text_digest(F.col(text)).alias("digest")), "doc_id"), "digests")
    new = rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id")) \
        .join(spark.table(index).hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    new.repartition(buckets, "digest").write.insertInto(index)

    # The index now holds every text of the batch, and its document never changes.
    indexed = spark.table(index).select("digest", F.col("doc_id").alias("_indexed"))
    totals = group_totals(rows, "digest", "doc_id").join(indexed.hint("merge"), "digest")
    keep = F.col("_indexed")
    return rows.join(totals, ["digest", "_salt"]).select(
        "doc_id", keep.alias("keep_id"), F.col("members").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(spark: SparkSession) -> str:
    """An empty index below the shared work folder."""
    return open_index(spark, f"digest_index_{uuid.uuid4().hex[:12]}", fresh_work_dir(spark, "digest-index"))


def drop_copies(docs: DataFrame, index: str | None = None) -> DataFrame:
    """``docs`` with one row for each text that ``index`` (default: an empty one) lacked."""
    kept = add_documents(docs, index or new_index(docs.sparkSession)).where("kept").select(
        F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest")).distinct()
    digest = free_name(docs, "digest")
    marked = docs.withColumn(digest, text_digest("text"))
    return marked.join(kept, marked["doc_id"].eqNullSafe(kept["_id"]) & (marked[digest] == kept["_digest"]),
                       "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one stays."""
    return add_documents(read_table(spark, folder, "documents"), new_index(spark))
