"""Bulk table changes: each maps a snapshot and a set of changes to the new
values and a report of what changed. Writing is an ordinary DataFrameWriter
call on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_long, json_object, json_string_text, json_variant_object
from cohortspark.operators.common import empty_long_array
from cohortspark.operators.storage import analysis_level, declared_results, newest_matching_file
from cohortspark.operators.results import application_specs
from cohortspark.sources.catalog import Catalog


def catalog_intake(cat: Catalog) -> DataFrame:
    """Rejected current rows of individuals, samples and experiments with the
    first reason: bad_species, bad_category, missing_parent, rejected_parent.
    Rejection flows from individuals to samples to experiments."""
    ind = cat.current("individuals").select("pk", F.when(~F.coalesce(F.col("species").isin("HUMAN", "MOUSE"),
                                                                     F.lit(False)), "bad_species").alias("reason"))
    parents = ind.select(F.col("pk").alias("individual_pk"), F.lit(True).alias("_p"),
                         F.col("reason").isNotNull().alias("_prej"))
    smp = cat.current("samples").join(parents, "individual_pk", "left").select(
        "pk", F.when(~F.coalesce(F.col("category").isin("TUMOR", "NORMAL"), F.lit(False)), "bad_category")
        .when(F.col("_p").isNull(), "missing_parent").when(F.col("_prej"), "rejected_parent").alias("reason"))
    sparents = smp.select(F.col("pk").alias("sample_pk"), F.lit(True).alias("_p"), F.col("reason").isNotNull().alias("_prej"))
    exp = cat.current("experiments").join(sparents, "sample_pk", "left").select(
        "pk", F.when(F.col("_p").isNull(), "missing_parent").when(F.col("_prej"), "rejected_parent").alias("reason"))
    out = None
    for name, df in (("individuals", ind), ("samples", smp), ("experiments", exp)):
        part = df.where(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "pk", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def write_intake(cat: Catalog, out_dir: str) -> None:
    """Write clean current snapshots and the quarantine table."""
    rejects = catalog_intake(cat)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    for name in ("individuals", "samples", "experiments"):
        bad = rejects.where(F.col("table_name") == name).select("pk")
        cat.current(name).join(bad, "pk", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/{name}")


def analysis_events(cat: Catalog, endpoint: str = "analyses") -> DataFrame:
    """Change-log rows of one endpoint, each delivery of a seq once."""
    return cat.raw("record_events").where(F.col("endpoint") == endpoint).dropDuplicates(["seq"])


def apply_status_events(cat: Catalog) -> DataFrame:
    """Latest later change per field (status, ran_by, storage_usage) applied
    to the current analyses; ``changed`` when any value differs."""
    a = cat.current("analyses").select("pk", "status", "ran_by", "storage_usage", "modified")
    ev = analysis_events(cat).where(F.col("field").isin("status", "ran_by", "storage_usage"))
    ev = ev.where(~F.coalesce(json_string_text(F.col("value")) == "", F.lit(False)))
    j = ev.join(a.select(F.col("pk").alias("record_pk"), "modified"), "record_pk").where(F.col("ts") > F.col("modified"))
    last = j.groupBy("record_pk").agg(*[
        F.max_by(F.col("value"), F.when(F.col("field") == f, F.col("seq"))).alias(f"_{f}") for f in
        ("status", "ran_by", "storage_usage")], *[
        F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"_has_{f}") for f in ("status", "ran_by", "storage_usage")])
    out = a.join(last.withColumnRenamed("record_pk", "pk"), "pk", "left")
    status = F.when(F.col("_has_status"), json_string_text(F.col("_status"))).otherwise(F.col("status"))
    ran_by = F.when(F.col("_has_ran_by"), json_string_text(F.col("_ran_by"))).otherwise(F.col("ran_by"))
    usage = F.when(F.col("_has_storage_usage"), json_long(F.col("_storage_usage"))).otherwise(F.col("storage_usage"))
    out = out.select("pk", status.alias("new_status"), ran_by.alias("new_ran_by"), usage.alias("new_usage"),
                     "status", "ran_by", "storage_usage")
    changed = ~(F.col("new_status").eqNullSafe(F.col("status")) & F.col("new_ran_by").eqNullSafe(F.col("ran_by"))
                & F.col("new_usage").eqNullSafe(F.col("storage_usage")))
    return out.select("pk", F.col("new_status").alias("status"), F.col("new_ran_by").alias("ran_by"),
                      F.col("new_usage").alias("storage_usage"), changed.alias("changed"))


def patch_records(cat: Catalog) -> DataFrame:
    """The latest later raw-data patch of each experiment replaces its list
    whole; an empty list clears it."""
    e = cat.current("experiments").select("pk", "raw_data", "modified")
    ev = analysis_events(cat, "experiments").where(F.col("field") == "raw_data")
    j = ev.join(e.select(F.col("pk").alias("record_pk"), "modified"), "record_pk").where(F.col("ts") > F.col("modified"))
    last = j.groupBy(F.col("record_pk").alias("pk")).agg(F.max_by("value", "seq").alias("_patch"))
    out = e.join(last, "pk", "left")
    new = F.from_json("_patch", "array<struct<file_url:string,file_type:string>>")
    old_pairs = F.transform(F.coalesce("raw_data", F.array()), lambda r: F.struct(r["file_url"].alias("file_url"),
                                                                                  r["file_type"].alias("file_type")))
    patched = F.col("_patch").isNotNull()
    n_before = F.size(F.coalesce("raw_data", F.array()))
    n_after = F.when(patched, F.size(F.coalesce(new, F.array()))).otherwise(n_before)
    changed = patched & ~F.coalesce(old_pairs == F.coalesce(new, F.array().cast(
        "array<struct<file_url:string,file_type:string>>")), F.lit(False))
    return out.select("pk", n_before.cast("int").alias("n_before"), n_after.cast("int").alias("n_after"),
                      changed.alias("changed"))


def delete_records(cat: Catalog) -> DataFrame:
    """Rejected analyses deleted with their links, unless an analysis that
    is not itself being deleted still uses one as upstream."""
    a = cat.current("analyses")
    cand = a.where(F.col("status") == "REJECTED").select(F.col("pk").alias("up"))
    refs = a.select(F.col("pk").alias("referrer"), F.explode(F.array_distinct("upstream")).alias("up"))
    non_cand_refs = refs.join(cand.withColumnRenamed("up", "referrer"), "referrer", "left_anti")
    in_use = cand.join(non_cand_refs, "up", "left_semi")
    deleted = cand.join(in_use, "up", "left_anti")
    trimmed = refs.join(deleted, "up", "left_semi").join(deleted.withColumnRenamed("up", "referrer"), "referrer",
                                                         "left_anti").select("referrer").distinct()
    bams = cat.current("experiments").select("pk", F.explode("bam_files.analysis_pk").alias("up"))
    bam_removed = bams.join(deleted, "up", "left_semi").select("pk").distinct()
    return (deleted.select(F.lit("analyses").alias("table_name"), F.col("up").alias("pk"), F.lit("deleted").alias("action"))
            .unionByName(in_use.select(F.lit("analyses").alias("table_name"), F.col("up").alias("pk"),
                                       F.lit("in_use").alias("action")))
            .unionByName(trimmed.select(F.lit("analyses").alias("table_name"), F.col("referrer").alias("pk"),
                                        F.lit("upstream_trimmed").alias("action")))
            .unionByName(bam_removed.select(F.lit("experiments").alias("table_name"), "pk",
                                            F.lit("bam_removed").alias("action"))))


ALLOWED_BULK_STATUSES = ("STAGED", "SUBMITTED")


def bulk_status(cat: Catalog, status: str = "SUBMITTED", user: str = "analyst01",
                selected_status: str = "STAGED") -> DataFrame:
    """Set every selected analysis to STAGED or SUBMITTED and record the user.
    Any other target status is refused and selects nothing."""
    a = cat.current("analyses")
    if status not in ALLOWED_BULK_STATUSES:
        a = a.where(F.lit(False))
    sel = a.where(F.col("status") == selected_status)
    return sel.select("pk", F.col("status").alias("old_status"), F.lit(status).alias("status"),
                      F.col("ran_by").alias("old_ran_by"), F.lit(user).alias("ran_by"))


PROCESSING_TAG = "PROCESSING FINISHED"


def declared_keys(cat: Catalog) -> DataFrame:
    """Declared result keys per (application, level), sorted."""
    return declared_results(cat).groupBy("application_pk", "level").agg(
        F.array_sort(F.collect_set("result_key")).alias("keys"))


def promote_finished(cat: Catalog, force: bool = False) -> DataFrame:
    """FINISHED analyses become SUCCEEDED when every declared result key is
    present in a results object, FAILED otherwise; tagged ones are held unless forced."""
    a = cat.current("analyses").where(F.col("status") == "FINISHED").withColumn(
        "level", analysis_level(F.col("project_pk"), F.col("individual_pk")))
    j = a.join(F.broadcast(declared_keys(cat)), ["application_pk", "level"], "left")
    m = json_object(F.col("results"))
    keys = F.coalesce("keys", F.array().cast("array<string>"))
    missing = F.filter(keys, lambda k: ~F.coalesce(F.map_contains_key(m, k), F.lit(False)))
    held = F.lit(False) if force else F.coalesce(F.array_contains("tags", PROCESSING_TAG), F.lit(False))
    outcome = F.when(held, "held").when(m.isNotNull() & (F.size(missing) == 0), "SUCCEEDED").otherwise("FAILED")
    return j.select("pk", outcome.alias("outcome"), F.when(~held, F.array_join(missing, ",")).alias("missing_keys"))


BUILTIN_FILES = [("command_log", "/head_job.log"), ("command_err", "/head_job.err"), ("command_script", "/head_job.sh")]


def collect_results(cat: Catalog) -> DataFrame:
    """Results rebuilt from built-in log paths, newest pattern-matched files
    and stored computed values (later sources win); ``ok`` when every
    declared key is present."""
    a = cat.current("analyses").where(F.col("status").isin("SUCCEEDED", "IN_PROGRESS")
                                      & F.col("storage_url").isNotNull())
    a = a.select(F.col("pk").alias("analysis_pk"), "application_pk", "storage_url", "results",
                 analysis_level(F.col("project_pk"), F.col("individual_pk")).alias("level"))
    builtin = a.select("analysis_pk", F.explode(F.array(*[
        F.struct(F.lit(k).alias("result_key"), F.concat("storage_url", F.lit(s)).alias("value")) for k, s in
        BUILTIN_FILES])).alias("b")).select("analysis_pk", "b.*", F.lit(1).alias("prio"), F.lit("builtin").alias("source"))
    pattern = newest_matching_file(cat).join(a.select("analysis_pk"), "analysis_pk", "left_semi") \
        .where(F.col("error").isNull()).select("analysis_pk", "result_key", F.col("path").alias("value"),
                                               F.lit(2).alias("prio"), F.lit("pattern").alias("source"))
    specs = F.broadcast(declared_results(cat).where(F.col("pattern").isNull()).select("application_pk", "level",
                                                                                      "result_key"))
    stored = a.select("analysis_pk", "application_pk", "level",
                      F.explode(json_object(F.col("results"))).alias("result_key", "value"))
    computed = stored.join(specs, ["application_pk", "level", "result_key"]).select(
        "analysis_pk", "result_key", "value", F.lit(3).alias("prio"), F.lit("computed").alias("source"))
    allr = builtin.unionByName(pattern).unionByName(computed)
    best = allr.groupBy("analysis_pk", "result_key").agg(F.max_by(F.struct("value", "source"), "prio").alias("b"))
    keys = a.join(F.broadcast(declared_keys(cat)), ["application_pk", "level"], "left").select(
        "analysis_pk", F.explode(F.coalesce("keys", F.array().cast("array<string>"))).alias("result_key"))
    missing = keys.join(best, ["analysis_pk", "result_key"], "left_anti").select("analysis_pk").distinct() \
        .withColumn("_bad", F.lit(True))
    out = best.join(missing, "analysis_pk", "left")
    return out.select("analysis_pk", "result_key", F.col("b.value").alias("value"), F.col("b.source").alias("source"),
                      F.col("_bad").isNull().alias("ok"))


def register_bams(cat: Catalog) -> DataFrame:
    """Alignment results flagged as BAM recorded as their first target's
    alignment for the application's assembly; existing entries stay and the
    lowest analysis key wins among new ones."""
    apps = application_specs(cat)
    flagged = [(pk, r["result_key"], a["assembly"]["name"]) for pk, a in apps.items() if a["assembly"] is not None
               for r in (a["results"] or []) if r["store_as_bam"]]
    if not flagged:
        return cat.spark.createDataFrame([], "experiment_pk bigint, assembly string, url string, analysis_pk bigint")
    spec = cat.spark.createDataFrame(flagged, "application_pk bigint, result_key string, assembly string").distinct()
    a = cat.current("analyses").where((F.col("status") == "SUCCEEDED")
                                      & (F.size(F.coalesce("targets", empty_long_array())) > 0))
    entries = a.select(F.col("pk").alias("analysis_pk"), "application_pk",
                       F.try_element_at("targets", F.lit(1)).alias("experiment_pk"),
                       F.explode(json_variant_object(F.col("results"))).alias("result_key", "v"))
    entries = entries.where(F.schema_of_variant("v") == "STRING").select(
        "analysis_pk", "application_pk", "experiment_pk", "result_key", F.try_variant_get("v", "$", "string").alias("url"))
    cands = entries.join(F.broadcast(spec), ["application_pk", "result_key"])
    e = cat.current("experiments")
    have = e.select(F.col("pk").alias("experiment_pk"), F.explode("bam_files.assembly").alias("assembly"))
    cands = cands.join(e.select(F.col("pk").alias("experiment_pk")), "experiment_pk", "left_semi") \
        .join(have, ["experiment_pk", "assembly"], "left_anti")
    best = cands.groupBy("experiment_pk", "assembly").agg(F.min(F.struct("analysis_pk", "url")).alias("b"))
    return best.select("experiment_pk", "assembly", "b.url", "b.analysis_pk")


# Index companions registered with every genome sequence, by suffix.
GENOME_INDEX_SUFFIXES = ["fai", "amb", "ann", "bwt", "pac", "sa", "dict"]


def slug(c):
    """Lower case; runs of characters other than letters and digits become one
    underscore; leading and trailing underscores dropped."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def register_references(cat: Catalog, bed_assembly: str = "HGA2") -> DataFrame:
    """Proposed reference entries (a genome with its index files per assembly,
    a targets and a baits BED per technique) with added or rejected."""
    res = cat.raw("resources")
    owners = res.select("model", "owner").distinct()
    genome = owners.where(F.col("model") == "assemblies").select(
        "model", "owner", F.concat(F.lit("/data/assemblies/"), "owner", F.lit("/genome_fasta/"), "owner",
                                   F.lit(".fasta")).alias("url"))
    genome = genome.select("model", "owner", F.explode(F.array(
        F.struct(F.lit("genome_fasta").alias("raw_id"), F.col("url").alias("url")),
        *[F.struct(F.lit(f"genome_fasta_{s}").alias("raw_id"), F.concat("url", F.lit("." + s)).alias("url"))
          for s in GENOME_INDEX_SUFFIXES])).alias("e")).select("model", "owner", "e.*")
    beds = owners.where(F.col("model") == "techniques").select("model", "owner", F.explode(F.array(*[
        F.struct(F.lit(f"{bed_assembly}_{k}_bedfile").alias("raw_id"),
                 F.concat(F.lit("/data/techniques/"), F.lower("owner"), F.lit(f"/{bed_assembly}/{k}.bed.gz")).alias("url"))
        for k in ("targets", "baits")])).alias("e")).select("model", "owner", "e.*")
    # Genome ids go through the slug rule; BED keys are fixed names.
    proposed = genome.select("model", "owner", slug(F.col("raw_id")).alias("data_id"), "url").unionByName(
        beds.select("model", "owner", F.col("raw_id").alias("data_id"), "url"))
    taken = res.select("model", "owner", "data_id").distinct().withColumn("_taken", F.lit(True))
    j = proposed.join(taken, ["model", "owner", "data_id"], "left")
    return j.select("model", "owner", "data_id", "url",
                    F.when(F.col("_taken").isNull(), "added").otherwise("rejected").alias("action"))


def get_or_create(cat: Catalog) -> DataFrame:
    """Create requests resolved by natural key (center, species, identifier,
    normalised): requests sharing a key resolve to the smallest key."""
    i = cat.current("individuals")
    nk = F.concat_ws("|", F.col("center"), F.upper("species"), F.upper(F.btrim("identifier", F.lit(" \t\r\n\v\f"))))
    rows = i.select("pk", nk.alias("natural_key"))
    first = rows.groupBy("natural_key").agg(F.min("pk").alias("resolved_pk"))
    j = rows.join(first, "natural_key")
    return j.select("pk", "natural_key", "resolved_pk", (F.col("pk") == F.col("resolved_pk")).alias("created"))


def status_snapshot(cat: Catalog) -> DataFrame:
    """Current analyses with the change log applied: new status, runner and
    storage usage, and ``modified`` moved to the latest event considered, so
    applying the same log again changes nothing."""
    applied = apply_status_events(cat).select("pk", F.col("status").alias("_s"), F.col("ran_by").alias("_r"),
                                              F.col("storage_usage").alias("_u"))
    a = cat.current("analyses")
    ev = analysis_events(cat).where(F.col("field").isin("status", "ran_by", "storage_usage"))
    latest = ev.join(a.select(F.col("pk").alias("record_pk"), F.col("modified").alias("_m")), "record_pk") \
        .where(F.col("ts") > F.col("_m")).groupBy(F.col("record_pk").alias("pk")).agg(F.max("ts").alias("_t"))
    out = a.join(applied, "pk").join(latest, "pk", "left")
    out = out.withColumn("status", F.col("_s")).withColumn("ran_by", F.col("_r")).withColumn("storage_usage", F.col("_u")) \
        .withColumn("modified", F.greatest("modified", F.coalesce("_t", "modified")))
    return out.select(*a.columns)


def unknown_record_events(cat: Catalog) -> DataFrame:
    """Analysis change events whose record is not a current analysis (rejects)."""
    return analysis_events(cat).join(cat.current("analyses").select(F.col("pk").alias("record_pk")), "record_pk",
                                     "left_anti")
