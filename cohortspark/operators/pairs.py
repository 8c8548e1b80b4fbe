"""Submitted pair sheets: parse target/reference lines and resolve ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.common import not_true
from cohortspark.sources.catalog import Catalog

WHITESPACE_EDGES = r"^[ \t\r]+|[ \t\r]+$"


def read_pairs(sheets: DataFrame) -> DataFrame:
    """Parse sheet lines into target and reference ids. Blank and ``#`` lines
    give no row; a line with one field gets error ``one_column``."""
    s = sheets.select("sheet_id", "application_pk", "line_no",
                      F.regexp_replace("line", WHITESPACE_EDGES, "").alias("_l"))
    s = s.where((F.col("_l") != "") & ~F.col("_l").startswith("#"))
    fields = F.filter(F.split("_l", "\t"), lambda x: x != "")
    s = s.withColumn("_f", fields)
    one = F.size("_f") < 2
    tid = F.when(~one, F.regexp_replace(F.col("_f")[0], WHITESPACE_EDGES, ""))
    rid = F.when(~one, F.regexp_replace(F.col("_f")[1], WHITESPACE_EDGES, ""))
    return s.select("sheet_id", "application_pk", "line_no", tid.alias("target_id"), rid.alias("reference_id"),
                    F.when(one, F.lit("one_column")).alias("error"))


def resolve_pairs(parsed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Resolve both ids to experiment keys by exact system id; a missing
    target is reported before a missing reference."""
    ids = experiments.groupBy("system_id").agg(F.min("pk").alias("pk"))
    t = ids.select(F.col("system_id").alias("target_id"), F.col("pk").alias("target_pk"))
    r = ids.select(F.col("system_id").alias("reference_id"), F.col("pk").alias("reference_pk"))
    j = parsed.join(t, "target_id", "left").join(r, "reference_id", "left")
    err = (F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("target_pk").isNull(), "missing_target")
           .when(F.col("reference_pk").isNull(), "missing_reference"))
    return j.select("sheet_id", "application_pk", "line_no", "target_pk", "reference_pk", err.alias("error"))


def resolved_pairs(cat: Catalog) -> DataFrame:
    return resolve_pairs(read_pairs(cat.raw("pair_sheets")), cat.current("experiments"))


def propose_pairs(cat: Catalog, assembly: str = "HGA1", application_pk: int = 6) -> DataFrame:
    """Aligned human DNA tumours the application was never run on, each with
    the lowest fitting normal of its individual: same technique, aligned to
    the same assembly. Normals are summed up per individual and technique
    first, so tumours and normals of one individual never meet pair by pair."""
    people = cat.current("individuals").where(F.col("species") == "HUMAN").select(F.col("pk").alias("individual_pk"))
    samples = cat.current("samples").select(F.col("pk").alias("sample_pk"), "individual_pk", "category").join(people, "individual_pk")
    e = cat.current("experiments").where(F.col("technique.category") == "DNA").select(
        "pk", "sample_pk", F.col("technique.pk").alias("technique_pk"),
        (~not_true(F.exists("bam_files", lambda b: b["assembly"] == assembly))).alias("aligned")).join(samples, "sample_pk")
    called = cat.current("analyses").where(F.col("application_pk") == application_pk).select(F.explode("targets").alias("pk"))
    tumours = e.where((F.col("category") == "TUMOR") & F.col("aligned")).join(called, "pk", "left_anti")
    normals = e.where(F.col("category") == "NORMAL")
    usable = normals.where("aligned").groupBy("individual_pk", "technique_pk").agg(
        F.min("pk").alias("reference_pk"), F.count("*").alias("n_usable"))
    owners = normals.select("individual_pk").distinct().withColumn("_normal", F.lit(True))
    j = tumours.join(usable, ["individual_pk", "technique_pk"], "left").join(owners, "individual_pk", "left")
    reason = F.when(F.col("_normal").isNull(), "no_normal").when(F.col("reference_pk").isNull(), "no_usable")
    return j.select(F.col("pk").alias("target_pk"), "reference_pk", F.coalesce("n_usable", F.lit(0)).alias("n_usable"),
                    reason.alias("reason"))


def write_pair_sheet(cat: Catalog, proposed: DataFrame, out_dir: str) -> None:
    """Write proposed pairs as lines of a pair sheet: target and reference id, separated by a tab."""
    ids = cat.current("experiments").select("pk", "system_id")
    targets = ids.select(F.col("pk").alias("target_pk"), F.col("system_id").alias("_target"))
    references = ids.select(F.col("pk").alias("reference_pk"), F.col("system_id").alias("_reference"))
    proposed.join(targets, "target_pk").join(references, "reference_pk") \
        .select(F.concat_ws("\t", "_target", "_reference").alias("value")).write.mode("overwrite").text(out_dir)
