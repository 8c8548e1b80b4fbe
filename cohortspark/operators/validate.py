"""Cohort validation: which requests break which rule of their application.

A request is a row with ``request_id``, ``application_pk``, ``targets`` and
``references``. All rules are Columns over one table of member facts and
one aggregation per request, so checking many rules costs one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_variant_object, variant_truthy
from cohortspark.operators.common import as_set, empty_long_array, not_true
from cohortspark.operators.pairs import resolved_pairs
from cohortspark.operators.storage import latest_resources
from cohortspark.sources.catalog import Catalog

# Every rule an application may list, in the order they are documented.
RULES = ["pair", "dna_pair", "one_target", "one_target_no_reference", "at_least_one_target_one_reference",
         "has_raw_data", "single_data_type", "fastq_only", "dna_only", "rna_only", "methods", "normals_only",
         "pdx_only", "species", "same_technique", "same_platform", "individuals", "bams", "beds"]
# Rules that need more than the members' experiments, by the table they need.
NEEDS = {"samples": {"normals_only", "pdx_only", "species", "individuals"}, "individuals": {"species"}, "beds": {"beds"}}


def bed_files(cat: Catalog) -> DataFrame:
    """Registered targets BED files per (technique slug, assembly) whose file
    exists on disk. Resources are a small fixed table; the inventory is only
    probed for their urls."""
    res = latest_resources(cat).where((F.col("model") == "techniques")
                                      & F.col("data_id").endswith("_targets_bedfile"))
    res = res.select(F.col("owner").alias("tech_slug"),
                     F.regexp_replace("data_id", "_targets_bedfile$", "").alias("assembly_name"), "url")
    on_disk = cat.raw("file_inventory").where(F.col("kind") == "file").select(F.col("path").alias("url")) \
        .join(F.broadcast(res.select("url")), "url", "left_semi").distinct()
    return res.join(on_disk.withColumn("bed_ok", F.lit(True)), "url", "left").select(
        "tech_slug", "assembly_name", F.coalesce("bed_ok", F.lit(False)).alias("bed_ok"))


def member_facts(cat: Catalog, requests: DataFrame, rules: list[str] = RULES) -> DataFrame:
    """One row per distinct (request, experiment) with the facts that ``rules``
    test; an experiment on both sides is one member with both flags. Tables that
    none of the rules needs are not read, and their facts are not to be used."""
    sides = requests.select("request_id", "application_pk", as_set(F.col("targets")).alias("_t"),
                            as_set(F.col("references")).alias("_r"))
    m = sides.select("*", F.explode(F.array_union("_t", "_r")).alias("experiment_pk")).select(
        "request_id", "application_pk", "experiment_pk", F.array_contains("_t", F.col("experiment_pk")).alias("is_target"),
        F.array_contains("_r", F.col("experiment_pk")).alias("is_reference"))
    raw_types = F.array_distinct(F.transform(F.coalesce("raw_data", F.array()), lambda x: F.when(
        x["file_type"].startswith("FASTQ_"), F.lit("FASTQ")).otherwise(x["file_type"])))
    e = cat.current("experiments").select(
        F.col("pk").alias("experiment_pk"), F.lit(True).alias("found"), "sample_pk",
        F.col("technique.pk").alias("tech_pk"), F.col("technique.method").alias("method"),
        F.col("technique.category").alias("tech_category"), F.col("technique.slug").alias("tech_slug"),
        F.col("platform.pk").alias("platform_pk"), F.size(F.coalesce("raw_data", F.array())).alias("n_raw"),
        raw_types.alias("raw_types"),
        F.transform(F.coalesce("bam_files", F.array()), lambda b: b["assembly"]).alias("bam_assemblies"))
    s = cat.current("samples").select(
        F.col("pk").alias("sample_pk"), F.lit(True).alias("s_found"), F.col("category").alias("sample_category"),
        "individual_pk",
        variant_truthy(F.try_element_at(json_variant_object(F.col("custom_fields")), F.lit("is_pdx"))).alias("is_pdx"))
    i = cat.current("individuals").select(F.col("pk").alias("individual_pk"), F.lit(True).alias("i_found"), "species")
    apps = F.broadcast(cat.raw("applications").select(
        F.col("pk").alias("application_pk"), F.col("methods").alias("app_methods"),
        F.col("assembly.name").alias("assembly_name"), F.col("assembly.species").alias("assembly_species")))
    j = m.join(e, "experiment_pk", "left").join(apps, "application_pk", "left")
    for table, facts, keys in (("samples", s, ["sample_pk"]), ("individuals", i, ["individual_pk"]),
                               ("beds", F.broadcast(bed_files(cat)), ["tech_slug", "assembly_name"])):
        if NEEDS[table].intersection(rules):
            j = j.join(facts, keys, "left")
        else:
            j = j.withColumns({f.name: F.lit(None).cast(f.dataType) for f in facts.schema if f.name not in keys})
    found = F.coalesce("found", F.lit(False))
    s_found = found & F.coalesce("s_found", F.lit(False))
    i_found = s_found & F.coalesce("i_found", F.lit(False))
    return j.select(
        "request_id", "application_pk", "is_target", "is_reference", "experiment_pk", found.alias("found"), "tech_pk", "platform_pk",
        F.when(s_found, F.col("individual_pk")).alias("individual_pk"), "raw_types",
        (found & (F.col("tech_category") == "DNA")).alias("dna"),
        (found & (F.col("tech_category") == "RNA")).alias("rna"),
        (found & F.coalesce(F.array_contains("app_methods", F.col("method")), F.lit(False))).alias("method_ok"),
        (found & (F.col("n_raw") > 0)).alias("has_raw"),
        (s_found & (F.col("sample_category") == "NORMAL")).alias("normal"),
        (s_found & F.coalesce("is_pdx", F.lit(False))).alias("pdx"),
        (F.col("assembly_name").isNull() | (i_found & (F.col("species") == F.col("assembly_species")))).alias("species_ok"),
        (found & F.col("assembly_name").isNotNull()
         & F.coalesce(F.array_contains("bam_assemblies", F.col("assembly_name")), F.lit(False))).alias("bam_ok"),
        (found & F.coalesce("bed_ok", F.lit(False))).alias("bed_ok"))


def _count_bad(flag: str) -> Column:
    return F.count_if(~F.coalesce(F.col(flag), F.lit(False)))


def rule_table(cat: Catalog, requests: DataFrame, checked: list[str] = RULES) -> DataFrame:
    """Per request: its application's rules, a failure flag per checked rule and
    the detail columns the reports need. Rules that aren't ``checked`` never fail."""
    f = member_facts(cat, requests, checked)
    is_t, is_r = F.col("is_target"), F.col("is_reference")
    g = f.groupBy("request_id").agg(
        F.count_if(is_t).alias("n_t"), F.count_if(is_r).alias("n_r"),
        F.min(F.when(is_t, F.col("experiment_pk"))).alias("t_pk"),
        F.min(F.when(is_r, F.col("experiment_pk"))).alias("r_pk"),
        _count_bad("dna").alias("n_not_dna"), _count_bad("rna").alias("n_not_rna"),
        _count_bad("method_ok").alias("n_bad_method"), _count_bad("has_raw").alias("n_without"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("raw_types")))).alias("types"),
        _count_bad("normal").alias("n_not_normal"), _count_bad("pdx").alias("n_not_pdx"),
        _count_bad("species_ok").alias("n_bad_species"),
        F.array_sort(F.collect_list(F.when(~F.col("bam_ok"), F.col("experiment_pk")))).alias("missing_bams"),
        _count_bad("bed_ok").alias("n_bad_bed"),
        F.array_sort(F.collect_set(F.when(is_t & F.col("found"), F.col("tech_pk")))).alias("t_tech"),
        F.array_sort(F.collect_set(F.when(is_r & F.col("found"), F.col("tech_pk")))).alias("r_tech"),
        F.array_sort(F.collect_set(F.when(is_t & F.col("found"), F.col("platform_pk")))).alias("t_plat"),
        F.array_sort(F.collect_set(F.when(is_r & F.col("found"), F.col("platform_pk")))).alias("r_plat"),
        F.array_sort(F.collect_set(F.when(is_t, F.struct("individual_pk")))).alias("t_ind"),
        F.array_sort(F.collect_set(F.when(is_r, F.struct("individual_pk")))).alias("r_ind"))
    req = requests.select("request_id", "application_pk")
    apps = F.broadcast(cat.raw("applications").select(F.col("pk").alias("application_pk"), "rules"))
    j = req.join(g, "request_id", "left").join(apps, "application_pk", "left")
    n_t, n_r = F.coalesce("n_t", F.lit(0)), F.coalesce("n_r", F.lit(0))
    pair = ~((n_t == 1) & (n_r == 1) & (F.col("t_pk") != F.col("r_pk")))
    single = (F.col("n_without") > 0) | (F.size("types") != 1)

    def one_and_equal(a, b):
        return ~((F.size(a) == 1) & (F.size(b) == 1) & (F.col(a) == F.col(b)))

    fails = {
        "pair": pair,
        "dna_pair": pair | (F.col("n_not_dna") > 0),
        "one_target": n_t != 1,
        "one_target_no_reference": ~((n_t == 1) & (n_r == 0)),
        "at_least_one_target_one_reference": ~((n_t >= 1) & (n_r >= 1)),
        "has_raw_data": F.col("n_without") > 0,
        "single_data_type": single,
        "fastq_only": single | (F.try_element_at("types", F.lit(1)) != "FASTQ"),
        "dna_only": F.col("n_not_dna") > 0,
        "rna_only": F.col("n_not_rna") > 0,
        "methods": F.col("n_bad_method") > 0,
        "normals_only": F.col("n_not_normal") > 0,
        "pdx_only": F.col("n_not_pdx") > 0,
        "species": F.col("n_bad_species") > 0,
        "same_technique": one_and_equal("t_tech", "r_tech"),
        "same_platform": one_and_equal("t_plat", "r_plat"),
        "individuals": (n_r > 0) & one_and_equal("t_ind", "r_ind"),
        "bams": F.size("missing_bams") > 0,
        "beds": F.col("n_bad_bed") > 0,
    }
    fail_map = F.map_from_arrays(F.array(*[F.lit(k) for k in checked]),
                                 F.array(*[F.coalesce(fails[k], F.lit(True)) for k in checked]))
    rules = F.coalesce("rules", F.array().cast("array<string>"))
    failing = F.filter(rules, lambda r: F.coalesce(F.try_element_at(fail_map, r), F.lit(False)))
    return j.select("request_id", "application_pk", rules.alias("rules"), fail_map.alias("fails"),
                    failing.alias("failing"), F.coalesce("n_without", F.lit(0)).alias("n_without"),
                    F.array_join("types", ",").alias("types"), F.coalesce("n_not_normal", F.lit(0)).alias("n_not_normal"),
                    "missing_bams", F.coalesce("n_bad_bed", F.lit(0)).alias("n_bad_bed"))


def analysis_requests(cat: Catalog) -> DataFrame:
    a = cat.current("analyses").where(F.size(F.coalesce("targets", empty_long_array())) > 0)
    return a.select(F.col("pk").alias("request_id"), "application_pk", "targets", "references")


def requests_under(cat: Catalog, rules: list[str]) -> DataFrame:
    """Requests of applications that list any of ``rules``."""
    apps = cat.raw("applications").where(F.arrays_overlap("rules", F.array(*map(F.lit, rules)))) \
        .select(F.col("pk").alias("application_pk"))
    return analysis_requests(cat).join(apps, "application_pk", "left_semi")


def failures(cat: Catalog, rules: list[str]) -> DataFrame:
    """(analysis_pk, rule, detail columns) for each listed rule an analysis's
    application lists and the analysis breaks."""
    t = rule_table(cat, requests_under(cat, rules), rules)
    t = t.select("*", F.explode(F.filter("failing", lambda r: r.isin(*rules))).alias("rule"))
    return t.withColumnRenamed("request_id", "analysis_pk")


def check_pairs(cat: Catalog) -> DataFrame:
    return failures(cat, ["pair", "dna_pair"]).select("analysis_pk", "rule")


def check_cardinality(cat: Catalog) -> DataFrame:
    """Needs only the request's own lists, not its members' records."""
    n_t, n_r = F.size(as_set(F.col("targets"))), F.size(as_set(F.col("references")))
    fails = {"one_target": n_t != 1, "one_target_no_reference": (n_t != 1) | (n_r != 0),
             "at_least_one_target_one_reference": (n_t < 1) | (n_r < 1)}
    broken = F.array_compact(F.array(*[F.when(bad & F.array_contains("rules", rule), F.lit(rule)) for rule, bad in fails.items()]))
    apps = cat.raw("applications").select(F.col("pk").alias("application_pk"), "rules")
    return requests_under(cat, list(fails)).join(apps, "application_pk").select(
        F.col("request_id").alias("analysis_pk"), F.explode(broken).alias("rule"))


def check_raw_data(cat: Catalog) -> DataFrame:
    return failures(cat, ["has_raw_data"]).select("analysis_pk", "rule", F.col("n_without").cast("long"))


def check_data_type(cat: Catalog) -> DataFrame:
    return failures(cat, ["single_data_type", "fastq_only"]).select("analysis_pk", "rule", "types")


def check_technique(cat: Catalog) -> DataFrame:
    return failures(cat, ["methods", "dna_only", "rna_only"]).select("analysis_pk", "rule")


def check_sample(cat: Catalog) -> DataFrame:
    return failures(cat, ["normals_only"]).select("analysis_pk", "rule", F.col("n_not_normal").cast("long")
                                                  .alias("n_bad"))


def check_pdx(cat: Catalog) -> DataFrame:
    return failures(cat, ["pdx_only"]).select("analysis_pk", "rule")


def check_species(cat: Catalog) -> DataFrame:
    return failures(cat, ["species"]).select("analysis_pk", "rule")


def check_same_assay(cat: Catalog) -> DataFrame:
    return failures(cat, ["same_technique", "same_platform"]).select("analysis_pk", "rule")


def check_individuals(cat: Catalog) -> DataFrame:
    return failures(cat, ["individuals"]).select("analysis_pk", "rule")


def check_bams(cat: Catalog) -> DataFrame:
    return failures(cat, ["bams"]).select("analysis_pk", "rule", F.col("missing_bams").alias("missing"))


def check_beds(cat: Catalog) -> DataFrame:
    return failures(cat, ["beds"]).select("analysis_pk", "rule", F.col("n_bad_bed").cast("long").alias("n_bad"))


def check_unmatched(cat: Catalog, source: str = "BLOOD") -> DataFrame:
    """Pairs for unmatched calling: the members must come from different
    individuals and the reference from the given source material. Gives the
    first rule each resolved pair line breaks, null when it passes."""
    s = cat.current("samples").select(F.col("pk").alias("sample_pk"), "individual_pk", "source")
    e = cat.current("experiments").select("pk", "sample_pk").join(s, "sample_pk")
    t = e.select(F.col("pk").alias("target_pk"), F.col("individual_pk").alias("_t"))
    r = e.select(F.col("pk").alias("reference_pk"), F.col("individual_pk").alias("_r"), "source")
    j = resolved_pairs(cat).where(F.col("error").isNull()).join(t, "target_pk", "left").join(r, "reference_pk", "left")
    rule = F.when(not_true(F.col("_t") != F.col("_r")), "individuals").when(not_true(F.col("source") == source), "source")
    return j.select("sheet_id", "line_no", rule.alias("rule"))


def cohort_violations(cat: Catalog) -> DataFrame:
    """Every analysis re-validated against its application's rules in order:
    the first rule it breaks and how many it breaks."""
    t = rule_table(cat, analysis_requests(cat))
    return t.select(F.col("request_id").alias("analysis_pk"), "application_pk",
                    F.try_element_at("failing", F.lit(1)).alias("first_rule"), F.size("failing").cast("long").alias("n_failed"))


def pair_sheet_submission(cat: Catalog) -> DataFrame:
    """Each data line of each submitted sheet: invalid (parse, resolve or
    first broken rule), duplicate of an earlier line, or valid."""
    pairs = resolved_pairs(cat)
    w = Window.partitionBy("sheet_id", "target_pk", "reference_pk").orderBy("line_no")
    pairs = pairs.withColumn("_dup", F.col("error").isNull() & (F.row_number().over(w) > 1))
    ok = pairs.where(F.col("error").isNull() & ~F.col("_dup"))
    requests = ok.select(F.struct("sheet_id", "line_no").alias("request_id"), "application_pk",
                         F.array("target_pk").alias("targets"), F.array("reference_pk").alias("references"))
    verdict = rule_table(cat, requests).select(F.col("request_id.sheet_id").alias("sheet_id"),
                                               F.col("request_id.line_no").alias("line_no"),
                                               F.try_element_at("failing", F.lit(1)).alias("first_rule"))
    j = pairs.join(verdict, ["sheet_id", "line_no"], "left")
    outcome = (F.when(F.col("error").isNotNull(), "invalid").when(F.col("_dup"), "duplicate")
               .when(F.col("first_rule").isNotNull(), "invalid").otherwise("valid"))
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("_dup"), F.lit(None)) \
        .otherwise(F.col("first_rule"))
    return j.select("sheet_id", "line_no", "target_pk", "reference_pk", outcome.alias("outcome"), reason.alias("reason"))
