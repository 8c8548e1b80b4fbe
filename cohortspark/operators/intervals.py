"""BED text of technique resources parsed into sorted interval tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.natural import natural_key
from cohortspark.functions.numbering import number_rows


def parse_bed(lines: DataFrame) -> DataFrame:
    """Classify every line: header (no row), bad (with a reason) or good
    (chrom, start, end, rest). Fields split on tabs, or on runs of spaces
    when a line has no tab. A position beyond 64 bits is a bad one."""
    l = lines.select("resource_pk", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    t = F.btrim("line", F.lit(" \t\r\n\v\f"))
    header = (t == "") | t.startswith("track") | t.startswith("browser") | t.startswith("#")
    l = l.where(~header)
    fields = F.when(F.col("line").contains("\t"), F.split("line", "\t")).otherwise(F.split(F.trim("line"), " +"))
    l = l.withColumn("f", fields)
    start_txt, end_txt = F.try_element_at("f", F.lit(2)), F.try_element_at("f", F.lit(3))
    start = F.when(start_txt.rlike("^[0-9]+$"), start_txt.try_cast("long"))
    end = F.when(end_txt.rlike("^[0-9]+$"), end_txt.try_cast("long"))
    reason = (F.when(F.size("f") < 3, "too_few_fields").when(start.isNull(), "bad_start")
              .when(end.isNull(), "bad_end").when(end < start, "end_before_start"))
    return l.select("resource_pk", "line_no", "line", F.col("f")[0].alias("chrom"), start.alias("start"),
                    end.alias("end"),
                    F.when(F.size("f") > 3, F.array_join(F.slice("f", 4, 1 << 30), "\t")).alias("rest"),
                    reason.alias("reason"))


def bed_import(lines: DataFrame) -> DataFrame:
    """Good lines with their 1-based rank within the resource in natural
    chromosome order, then start, end and the whole line. Ranks are given
    by a range-partitioned sort, so one large BED file spreads over many
    tasks."""
    p = parse_bed(lines).where(F.col("reason").isNull())
    p = p.withColumn("_key", natural_key(F.col("chrom")))
    ranked = number_rows(p, ["resource_pk"], [F.col("_key"), F.col("start"), F.col("end"), F.col("line"),
                                              F.col("line_no")], "ordinal")
    return ranked.select("resource_pk", "ordinal", "chrom", "start", "end", "rest")


def bad_bed_lines(lines: DataFrame) -> DataFrame:
    return parse_bed(lines).where(F.col("reason").isNotNull()).select("resource_pk", "line_no", "reason")


def write_sorted_intervals(intervals: DataFrame, out_dir: str) -> None:
    """Sorted Parquet per resource: range partitioning keeps each file's
    min/max statistics tight for later range lookups."""
    intervals.repartitionByRange("resource_pk", "ordinal").sortWithinPartitions("resource_pk", "ordinal") \
        .write.mode("overwrite").partitionBy("resource_pk").parquet(out_dir)
