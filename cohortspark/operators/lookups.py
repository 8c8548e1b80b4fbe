"""Catalog queries: filters, lookups, projections and nested views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_object, json_variant_object, variant_json_text
from cohortspark.operators.common import not_true
from cohortspark.sources.catalog import Catalog


def filter_fields(cat: Catalog, statuses=("SUCCEEDED", "FINISHED"), min_application_pk: int = 4,
                  excluded_runners=("svc_runner", "svc_import")) -> DataFrame:
    """Analyses by equality, membership, greater-than, null and negated tests,
    all ANDed. A negated test keeps rows where the tested value is null."""
    a = cat.current("analyses")
    cond = (F.col("status").isin(*statuses) & (F.col("application_pk") > min_application_pk)
            & F.col("project_pk").isNull() & F.col("individual_pk").isNull()
            & not_true(F.col("ran_by").isin(*excluded_runners)))
    return a.where(cond).select("pk", "application_pk", "status", "ran_by")


def filter_related(cat: Catalog, category: str = "NORMAL") -> DataFrame:
    """Experiments whose (current) sample has the given category; a semi join,
    so rows never multiply."""
    samples = cat.current("samples").where(F.col("category") == category).select(F.col("pk").alias("sample_pk"))
    return cat.current("experiments").join(samples, "sample_pk", "left_semi").select("pk", "system_id", "sample_pk")


def filter_to_many(cat: Catalog, project_pk: int = 1) -> DataFrame:
    """Analyses with at least one target experiment in a project."""
    in_project = (cat.current("experiments").where(F.array_contains("project_pks", F.lit(project_pk)))
                  .select(F.col("pk").alias("experiment_pk")))
    a = cat.current("analyses")
    links = a.select(F.col("pk").alias("analysis_pk"), F.explode(F.array_distinct("targets")).alias("experiment_pk"))
    hits = links.join(in_project, "experiment_pk", "left_semi").select(F.col("analysis_pk").alias("pk"))
    return a.join(hits, "pk", "left_semi").select("pk", "application_pk", "status")


def filter_json(cat: Catalog, key: str = "library_kit") -> DataFrame:
    """Experiments whose custom field ``key`` is null: no object, no key, or
    a JSON null."""
    m = json_object(F.col("custom_fields"))
    has_key = F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
    value_null = F.try_element_at(m, F.lit(key)).isNull()
    e = cat.current("experiments").select("pk", "system_id", has_key.alias("has_key"),
                                          (~has_key | value_null).alias("_isnull"))
    return e.where("_isnull").drop("_isnull")


def lookup_identifiers(experiments: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Resolve identifiers: all digits is a key, anything else a system id
    (exact, case-sensitive). One row per distinct identifier."""
    ids = identifiers.select("identifier").distinct()
    is_key = F.col("identifier").rlike(r"^[0-9]+$")
    ids = ids.withColumn("kind", F.when(is_key, F.lit("pk")).otherwise(F.lit("system_id")))
    ids = ids.withColumn("_key", F.when(is_key, F.expr("try_cast(identifier as bigint)")))
    by_pk = experiments.select(F.col("pk").alias("_key"), F.col("pk").alias("_pk_by_key"))
    by_sid = experiments.select(F.col("system_id").alias("identifier"), F.col("pk").alias("_pk_by_sid"))
    out = (ids.join(by_pk, "_key", "left")
           .join(by_sid, (ids["identifier"] == by_sid["identifier"]) & (ids["kind"] == "system_id"), "left")
           .select(ids["identifier"], "kind", F.coalesce("_pk_by_key", "_pk_by_sid").alias("pk")))
    return out.groupBy("identifier", "kind").agg(F.min("pk").alias("pk"))


def select_analyses(cat: Catalog, selectors=(("ALIGN_DNA", None, None), ("CALL_SNV", "2.0.0", None), (None, None, 13)),
                    status: str = "SUCCEEDED") -> DataFrame:
    """Analyses of applications named by (name, version or None, key or None)
    selectors, with a fixed status filter the caller cannot widen."""
    apps = cat.raw("applications")
    cond = F.lit(False)
    for name, version, key in selectors:
        if key is not None:
            cond = cond | (F.col("pk") == key)
        else:
            c = F.col("name") == name
            if version is not None:
                c = c & (F.col("version") == version)
            cond = cond | c
    chosen = F.broadcast(apps.where(cond).select(F.col("pk").alias("application_pk")))
    a = cat.current("analyses").where(F.col("status") == status)
    return a.join(chosen, "application_pk", "left_semi").select("pk", "application_pk")


def project_paths(cat: Catalog) -> DataFrame:
    """Dotted paths out of nested experiments as text. A missing key, or a step
    into null or a non-object, gives ``missing:<key>``; a null leaf stays null;
    a step over a list maps over its elements."""
    e = cat.current("experiments")
    cf = json_object(F.col("custom_fields"))

    def custom(key: str) -> Column:
        return F.when(cf.isNull() | ~F.map_contains_key(cf, F.lit(key)), F.lit("missing:" + key)) \
            .otherwise(F.try_element_at(cf, F.lit(key)))

    method = F.when(F.col("technique").isNull(), F.lit("missing:method")).otherwise(F.col("technique.method"))
    version = F.when(F.col("platform").isNull(), F.lit("missing:version")).otherwise(F.col("platform.version"))
    raw_types = F.when(F.col("raw_data").isNull(), F.lit("missing:file_type")).otherwise(
        F.array_join(F.transform("raw_data", lambda r: F.when(r.isNull(), F.lit("missing:file_type"))
                                 .otherwise(F.coalesce(r["file_type"], F.lit("None")))), ","))
    return e.select("pk", method.alias("method"), version.alias("platform_version"), raw_types.alias("raw_types"),
                    custom("read_length").alias("read_length"), custom("kit").alias("kit"))


def custom_fields(cat: Catalog) -> DataFrame:
    """Custom fields as ordinary fields: a present custom key shadows the
    built-in column, even when its value is null."""
    s = cat.current("samples")
    m = json_variant_object(F.col("custom_fields"))
    has_source = F.coalesce(F.map_contains_key(m, F.lit("source")), F.lit(False))
    src = F.try_element_at(m, F.lit("source"))
    src_text = F.when(F.schema_of_variant(src) == "STRING", F.try_variant_get(src, "$", "string")) \
        .otherwise(variant_json_text(src))
    pdx = F.try_element_at(m, F.lit("is_pdx"))
    pdx_text = F.when(F.coalesce(F.map_contains_key(m, F.lit("is_pdx")), F.lit(False)),
                      F.when(pdx.isNull() | F.is_variant_null(pdx), F.lit("null")).otherwise(F.to_json(pdx)))
    return s.select("pk", "source", F.when(has_source, src_text).otherwise(F.col("source")).alias("source_effective"),
                    pdx_text.alias("is_pdx"), has_source.alias("shadowed"))


def list_raw_data(cat: Catalog, types=("FASTQ_R1", "FASTQ_R2")) -> DataFrame:
    """Raw files of each experiment of the chosen types; experiments with none
    give one row flagged no_data."""
    e = cat.current("experiments").select(
        "pk", F.array_distinct(F.filter(F.coalesce("raw_data", F.array()),
                                        lambda r: r["file_type"].isin(*types))).alias("files"))
    e = e.select("pk", F.transform("files", lambda r: F.struct(r["file_url"].alias("file_url"),
                                                               r["file_type"].alias("file_type"),
                                                               r["hash_value"].alias("size"))).alias("files"))
    e = e.select(F.col("pk").alias("experiment_pk"), F.array_distinct("files").alias("files"))
    rows = e.select("experiment_pk", F.explode_outer("files").alias("f"))
    return rows.select("experiment_pk", F.col("f.file_url").alias("file_url"), F.col("f.file_type").alias("file_type"),
                       F.col("f.size").alias("size"), F.col("f").isNull().alias("no_data"))


def list_results(cat: Catalog, result_key: str = "bam", application_name: str = "ALIGN_DNA") -> DataFrame:
    """One result key of every analysis of the named applications; ``present``
    tells an absent key from a JSON null."""
    apps = F.broadcast(cat.raw("applications").where(F.col("name") == application_name)
                       .select(F.col("pk").alias("application_pk")))
    a = cat.current("analyses").join(apps, "application_pk", "left_semi")
    m = json_object(F.col("results"))
    present = F.coalesce(F.map_contains_key(m, F.lit(result_key)), F.lit(False))
    return a.select("pk", "application_pk", "status", present.alias("present"),
                    F.try_element_at(m, F.lit(result_key)).alias("value"))


BUILTIN_RESULT_KEYS = ["command_log", "command_err", "command_script"]


def result_catalog(cat: Catalog) -> DataFrame:
    """Declared result keys of every application at each level, plus the three
    built-in script and log keys; a declared key hides the built-in one."""
    apps = cat.raw("applications")
    declared = apps.select(F.col("pk").alias("application_pk"), F.explode("results").alias("r")).select(
        "application_pk", F.col("r.level").alias("level"), F.col("r.result_key").alias("result_key"),
        F.col("r.frontend_type").alias("frontend_type"), F.coalesce("r.optional", F.lit(False)).alias("optional"),
        F.lit(False).alias("builtin"))
    builtin = apps.select(F.col("pk").alias("application_pk"),
                          F.explode(F.array(*[F.lit(k) for k in BUILTIN_RESULT_KEYS])).alias("result_key")).select(
        "application_pk", F.lit("analysis").alias("level"), "result_key", F.lit(None).cast("string").alias("frontend_type"),
        F.lit(False).alias("optional"), F.lit(True).alias("builtin"))
    builtin = builtin.join(declared, ["application_pk", "level", "result_key"], "left_anti")
    return declared.unionByName(builtin).dropDuplicates(["application_pk", "level", "result_key"])


def count_records(cat: Catalog) -> DataFrame:
    """Analyses per application and status over the whole table."""
    return cat.current("analyses").groupBy("application_pk", "status").agg(F.count("*").alias("n"))


def hydrate_records(cat: Catalog) -> DataFrame:
    """Experiments nested with their sample, individual and projects."""
    e = cat.current("experiments")
    s = cat.current("samples").select(F.col("pk").alias("_spk"), F.col("individual_pk").alias("_ipk"),
                                      F.struct("pk", "system_id", "category").alias("sample"))
    i = cat.current("individuals").select(F.col("pk").alias("_ipk"),
                                          F.struct("pk", "system_id", "species").alias("individual"))
    projects = cat.raw("projects").select(F.col("pk").alias("_ppk"), "title")
    links = e.select(F.col("pk").alias("_epk"), F.explode(F.array_distinct("project_pks")).alias("_ppk"))
    nested = (links.join(projects, "_ppk").groupBy("_epk")
              .agg(F.array_sort(F.collect_list(F.struct(F.col("_ppk").alias("pk"), "title"))).alias("projects")))
    out = (e.join(s, e["sample_pk"] == s["_spk"], "left").join(i, "_ipk", "left")
           .join(nested, e["pk"] == nested["_epk"], "left"))
    empty = F.array().cast("array<struct<pk:bigint,title:string>>")
    return out.select("pk", "system_id", "sample", "individual", F.col("technique.method").alias("technique_method"),
                      F.coalesce("projects", empty).alias("projects"))


def individual_tree(cat: Catalog) -> DataFrame:
    """Every individual with its samples, each with its experiments, built
    bottom-up with one aggregation per level."""
    e = cat.current("experiments")
    exps = (e.groupBy("sample_pk").agg(F.array_sort(F.collect_list(
        F.struct("pk", "system_id", F.col("technique.method").alias("method")))).alias("experiments")))
    s = cat.current("samples")
    empty_e = F.array().cast("array<struct<pk:bigint,system_id:string,method:string>>")
    samples = (s.join(exps, s["pk"] == exps["sample_pk"], "left")
               .select(s["pk"], s["system_id"], s["category"], s["individual_pk"],
                       F.coalesce("experiments", empty_e).alias("experiments")))
    per_ind = samples.groupBy("individual_pk").agg(F.array_sort(F.collect_list(
        F.struct("pk", "system_id", "category", "experiments"))).alias("samples"))
    i = cat.current("individuals")
    empty_s = F.array().cast(
        "array<struct<pk:bigint,system_id:string,category:string,"
        "experiments:array<struct<pk:bigint,system_id:string,method:string>>>>")
    return (i.join(per_ind, i["pk"] == per_ind["individual_pk"], "left")
            .select(i["pk"], i["system_id"], F.coalesce("samples", empty_s).alias("samples")))


def normalize_records(cat: Catalog) -> DataFrame:
    """Technique and platform records nested in experiments, one row per
    parent key, with how many experiments carry it and how many variants of
    the full record were seen."""
    e = cat.current("experiments")
    out = None
    for entity in ("technique", "platform"):
        part = (e.where(F.col(entity).isNotNull())
                .groupBy(F.col(f"{entity}.pk").alias("pk"))
                .agg(F.min(f"{entity}.slug").alias("slug"), F.count("*").alias("n_experiments"),
                     F.count_distinct(F.to_json(F.col(entity))).alias("n_variants"))
                .select(F.lit(entity).alias("entity"), "pk", "slug", "n_experiments", "n_variants"))
        out = part if out is None else out.unionByName(part)
    return out


def metadata_rows(cat: Catalog) -> DataFrame:
    """Experiments flattened with their sample, individual, technique,
    platform and project fields."""
    e = cat.current("experiments")
    s = cat.current("samples").select(F.col("pk").alias("_spk"), F.col("individual_pk").alias("_ipk"),
                                      F.col("system_id").alias("sample_system_id"),
                                      F.col("category").alias("sample_category"))
    i = cat.current("individuals").select(F.col("pk").alias("_ipk"), F.col("system_id").alias("individual_system_id"),
                                          "species")
    projects = F.array_join(F.transform(F.array_sort(F.array_distinct(F.coalesce("project_pks", F.array()))),
                                        lambda p: p.cast("string")), ",")
    return (e.join(s, e["sample_pk"] == s["_spk"], "left").join(i, "_ipk", "left")
            .select("pk", "system_id", "identifier", "sample_system_id", "sample_category", "individual_system_id",
                    "species", F.col("technique.method").alias("method"),
                    F.col("platform.slug").alias("platform_slug"), projects.alias("projects")))


# Header of the tab-separated export: dotted field names in column order.
EXPORT_HEADER = ["pk", "system_id", "identifier", "sample.system_id", "sample.category", "individual.system_id",
                 "individual.species", "technique.method", "platform.slug", "projects"]


def write_metadata(rows: DataFrame, tsv_dir: str, json_dir: str) -> None:
    """Write the export twice: TSV with the dotted header, and JSON lines with
    sorted keys and null fields kept. In the TSV, a backslash, tab or line end inside
    a value is written as \\\\, \\t, \\n or \\r; null and empty text are both empty."""
    escaped = [F.replace(F.replace(F.replace(F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t")),
                                   F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")).alias(c) if kind == "string" else F.col(c)
               for c, kind in rows.dtypes]
    renamed = rows.select(*escaped).toDF(*EXPORT_HEADER)
    renamed.write.mode("overwrite").option("sep", "\t").option("header", True).option("nullValue", "") \
        .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("quote", "\u0000").csv(tsv_dir)
    rows.select(*sorted(rows.columns)).write.mode("overwrite").option("ignoreNullFields", False).json(json_dir)


def export_quality_report(cat: Catalog, tables=("individuals", "samples", "experiments", "analyses")) -> DataFrame:
    """Per exported entity table: rows, records, exact repeats, superseded
    versions and records changed at least once."""
    out = None
    for name in tables:
        df = cat.raw(name)
        versions = df.groupBy("pk", "modified").agg(F.count("*").alias("n"))
        per_pk = versions.groupBy("pk").agg(F.sum("n").alias("rows"), F.count("*").alias("versions"))
        part = per_pk.agg(
            F.sum("rows").alias("n_rows"), F.count("*").alias("n_records"),
            (F.sum("rows") - F.sum("versions")).alias("n_repeats"),
            (F.sum("versions") - F.count("*")).alias("n_versions"),
            F.count_if(F.col("versions") > 1).alias("n_changed"),
        ).select(F.lit(name).alias("table_name"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                                   ("n_rows", "n_records", "n_repeats", "n_versions", "n_changed")])
        out = part if out is None else out.unionByName(part)
    return out
