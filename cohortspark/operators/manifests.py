"""Attaching files listed in YAML manifests to experiments."""

from __future__ import annotations

import json

import pandas as pd
import yaml
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortspark.functions.filetypes import classify_path
from cohortspark.operators.intake import destination

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ENTRY_TYPE = StructType([
    StructField("entries", ArrayType(StructType([StructField("path", StringType()),
                                                 StructField("annotations", StringType())]))),
    StructField("error", StringType()),
])


@pandas_udf(ENTRY_TYPE)
def parse_manifest(texts: pd.Series) -> pd.DataFrame:
    """A YAML map from file path to its annotations, as (path, JSON) entries."""
    entries, errors = [], []
    for text in texts:
        try:
            doc = yaml.safe_load(text) if text is not None else None
            if not isinstance(doc, dict):
                raise ValueError("not a map")
            entries.append([{"path": str(k), "annotations": json.dumps(v if v is not None else {}, sort_keys=True,
                                                                         default=str)} for k, v in doc.items()])
            errors.append(None)
        except (yaml.YAMLError, ValueError):
            entries.append([])
            errors.append("bad_manifest")
    return pd.DataFrame({"entries": entries, "error": errors})


def import_manifests(manifests: DataFrame, experiments: DataFrame, inventory: DataFrame, user: str,
                     ignore_ownership: bool = False) -> DataFrame:
    """Files of many manifests (manifest_id, filter_field, filter_value, text),
    each naming exactly one experiment without raw data or BAMs by its system_id
    or identifier; a column system_id can stand in place of the two filter columns.
    Every file must be listed as a file, owned by ``user`` (unless ignored) and
    have one type. Of several importable manifests for one experiment only that
    with the least id is imported; the others then find data there. One row per
    (manifest, path) with its error; ``manifest_ok`` is true when the whole
    manifest can be imported."""
    if "filter_field" not in manifests.columns:
        manifests = manifests.select("manifest_id", F.lit("system_id").alias("filter_field"),
                                     F.col("system_id").alias("filter_value"), "text")
    keys = ["filter_field", "filter_value"]
    rows = manifests.select("manifest_id", *keys, parse_manifest(F.col("text")).alias("m")).select(
        "manifest_id", *keys, F.col("m.error").alias("manifest_error"), F.explode_outer("m.entries").alias("f"))
    rows = rows.select("manifest_id", *keys, "manifest_error", F.col("f.path").alias("path"),
                       F.col("f.annotations").alias("annotations"))
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                                for c in ("system_id", "identifier") if c in experiments.columns]))
    exps = experiments.select("*", named.alias("_by")).groupBy(
        F.col("_by.field").alias("filter_field"), F.col("_by.value").alias("filter_value")).agg(
        F.count("*").alias("_n"), F.min(F.struct("pk", "system_id", "storage_url", F.size(F.coalesce("raw_data", F.array()))
                                                 .alias("n_raw"), F.size(F.coalesce("bam_files", F.array()))
                                                 .alias("n_bam"))).alias("_e"))
    exps = exps.select(*keys, "_n", F.when(F.col("_n") == 1, F.col("_e")).alias("e"))
    files = inventory.where(F.col("kind") == "file").dropDuplicates(["path"]).select(
        "path", F.lit(True).alias("_listed"), "owner")
    j = rows.join(exps, keys, "left").join(files, "path", "left")
    t = classify_path(F.col("path"))
    j = j.withColumn("_t", t)
    error = (F.when(F.col("manifest_error").isNotNull(), F.col("manifest_error"))
             .when(F.col("_n").isNull(), "experiment_not_found").when(F.col("_n") > 1, "ambiguous_experiment")
             .when((F.col("e.n_raw") > 0) | (F.col("e.n_bam") > 0), "experiment_has_data")
             .when(F.col("_listed").isNull(), "missing_file"))
    if not ignore_ownership:
        error = error.when(~F.col("owner").eqNullSafe(F.lit(user)), "not_owner")
    error = error.when(F.col("_t.file_type").isNull(), "no_type")
    j = j.withColumn("error", error)
    bad = j.groupBy("manifest_id").agg(F.count_if(F.col("error").isNotNull()).alias("_bad"), F.min("e.pk").alias("_pk"))
    same = Window.partitionBy(F.when(F.col("_bad") == 0, F.col("_pk")), F.when(F.col("_bad") > 0, F.col("manifest_id"))) \
        .orderBy("manifest_id")
    late = (F.col("_bad") == 0) & (F.row_number().over(same) > 1)
    bad = bad.select("manifest_id", late.alias("_late"), F.when(late, 1).otherwise(F.col("_bad")).alias("_bad"))
    out = j.join(bad, "manifest_id").withColumn("error", F.when(F.col("_late"), "experiment_has_data").otherwise(F.col("error")))
    return out.select("manifest_id", F.col("e.pk").alias("experiment_pk"), "path", F.col("_t.file_type").alias("file_type"),
                      F.when(F.col("e.pk").isNotNull() & F.col("path").isNotNull(),
                             destination(F.col("e.storage_url"), F.col("e.pk"), F.col("e.system_id"), F.col("path")))
                      .alias("destination"), "annotations", "error", (F.col("_bad") == 0).alias("manifest_ok"))
