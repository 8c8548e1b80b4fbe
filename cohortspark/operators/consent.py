"""What derives from individuals who withdrew consent, and what may be handed over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_object
from cohortspark.operators.common import not_true
from cohortspark.operators.graph import reachable
from cohortspark.operators.intake import distinct_files
from cohortspark.operators.storage import directory_totals, files_below
from cohortspark.sources.catalog import Catalog

WITHDRAWN = "consent-withdrawn"
# Results that every analysis has and nobody is handed: its script and logs.
INTERNAL_RESULTS = ["command_log", "command_err", "command_script"]


def has_withdrawn() -> Column:
    return F.coalesce(F.array_contains("tags", WITHDRAWN), F.lit(False))


def _uses(analyses: DataFrame) -> DataFrame:
    """(analysis_pk, experiment_pk) for targets and references, each once."""
    members = F.array_distinct(F.concat(*[F.coalesce(c, F.array().cast("array<bigint>")) for c in ("targets", "references")]))
    return analyses.select(F.col("pk").alias("analysis_pk"), F.explode(members).alias("experiment_pk"))


def _node(kind: str, *keys: str) -> Column:
    return F.concat_ws(":", F.lit(kind), *[F.col(k).cast("string") for k in keys])


def derivation_edges(cat: Catalog) -> DataFrame:
    """(src, dst): dst derives from src. Nodes are analyses and, between the members of a
    project-level merge and the merge itself, their project and application, so that a
    merge of many members costs one edge each."""
    a = cat.current("analyses")
    upstream = a.select(F.explode("upstream").alias("up"), "pk").select(_node("analysis", "up"), _node("analysis", "pk"))
    merges = a.where("project_pk is not null").select("application_pk", "project_pk", "pk")
    projects = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), F.explode("project_pks").alias("project_pk"))
    members = a.select("pk", "application_pk", F.explode("targets").alias("experiment_pk")).join(projects, "experiment_pk") \
        .join(merges.select("application_pk", "project_pk"), ["application_pk", "project_pk"], "left_semi") \
        .select(_node("analysis", "pk"), _node("merge", "application_pk", "project_pk"))
    merged = merges.select(_node("merge", "application_pk", "project_pk"), _node("analysis", "pk"))
    return upstream.union(members).union(merged).toDF("src", "dst").distinct()


def withdrawn_records(cat: Catalog) -> DataFrame:
    """(endpoint, pk, storage_url) of every record that derives from a withdrawn individual."""
    individuals = cat.current("individuals").where(has_withdrawn()).select("pk")
    samples = cat.current("samples").join(individuals.select(F.col("pk").alias("individual_pk")), "individual_pk", "left_semi").select("pk")
    experiments = cat.current("experiments").join(samples.select(F.col("pk").alias("sample_pk")), "sample_pk", "left_semi") \
        .select("pk", "storage_url")
    a = cat.current("analyses")
    using = _uses(a).join(experiments.select(F.col("pk").alias("experiment_pk")), "experiment_pk", "left_semi").select("analysis_pk")
    about = a.join(individuals.select(F.col("pk").alias("individual_pk")), "individual_pk", "left_semi").select("pk")
    nodes = reachable(derivation_edges(cat), using.union(about).select(_node("analysis", "analysis_pk").alias("node")))
    pks = nodes.where(F.col("node").startswith("analysis:")).select(F.substring_index("node", ":", -1).cast("long").alias("pk"))
    analyses = a.join(pks, "pk", "left_semi").select("pk", "storage_url")
    nowhere = F.lit(None).cast("string").alias("storage_url")
    parts = {"individuals": individuals.select("pk", nowhere), "samples": samples.select("pk", nowhere),
             "experiments": experiments, "analyses": analyses}
    out = None
    for endpoint, part in parts.items():
        part = part.select(F.lit(endpoint).alias("endpoint"), "pk", "storage_url")
        out = part if out is None else out.unionByName(part)
    return out


def consent_withdrawal(cat: Catalog) -> DataFrame:
    """Withdrawn records with the bytes and files stored for each."""
    records = withdrawn_records(cat)
    totals = directory_totals(cat.raw("file_inventory")).withColumnRenamed("dir", "storage_url").where("storage_url != ''")
    return records.join(totals, "storage_url", "left").select(
        "endpoint", "pk", "storage_url", F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce("n_files", F.lit(0)).alias("n_files"))


def write_deletion_list(cat: Catalog, records: DataFrame, out_dir: str) -> None:
    """Every stored file below the directories of ``records``, each path once, for whoever deletes them."""
    files = distinct_files(cat.raw("file_inventory")).select("path", "size", "owner")
    files_below(files, records.where("storage_url != ''").select(F.col("storage_url").alias("dir")).distinct()) \
        .select("path", "size", "owner").distinct().write.mode("overwrite").parquet(out_dir)


def project_release(cat: Catalog) -> DataFrame:
    """Files that each project hands over: raw data and alignments of experiments whose individual
    exists and has not withdrawn, and results of succeeded analyses that used only such
    experiments of the project. ``problem`` tells what is wrong with a file on disk."""
    people = cat.current("individuals").where(~has_withdrawn()).select(F.col("pk").alias("individual_pk"))
    samples = cat.current("samples").join(people, "individual_pk", "left_semi").select(F.col("pk").alias("sample_pk"))
    e = cat.current("experiments").join(samples, "sample_pk", "left_semi").select(
        F.col("pk").alias("experiment_pk"), "raw_data", "bam_files", F.explode(F.array_distinct("project_pks")).alias("project_pk"))
    raw = e.select("project_pk", F.lit(1).alias("rank"), F.explode("raw_data.file_url").alias("path"))
    bam = e.select("project_pk", F.lit(2), F.explode("bam_files.url"))

    # An analysis is released in a project if as many of its members are there as it has.
    a = cat.current("analyses").where("status = 'SUCCEEDED' and size(targets) > 0")
    uses = _uses(a)
    sizes = uses.groupBy("analysis_pk").agg(F.count("*").alias("n_members"))
    inside = uses.join(e.select("experiment_pk", "project_pk"), "experiment_pk").groupBy("analysis_pk", "project_pk").agg(F.count("*").alias("n_inside"))
    whole = inside.join(sizes, "analysis_pk").where("n_inside = n_members").select("analysis_pk", "project_pk")
    values = a.select(F.col("pk").alias("analysis_pk"), F.explode(json_object(F.col("results"))).alias("key", "path")) \
        .where(F.col("path").startswith("/") & ~F.col("key").isin(INTERNAL_RESULTS))
    result = values.join(whole, "analysis_pk").select("project_pk", F.lit(3), "path")

    paths = raw.union(bam).union(result).where("path is not null").groupBy("project_pk", "path").agg(F.min("rank").alias("rank"))
    listed = cat.raw("file_inventory").dropDuplicates(["path"]).select("path", "kind", "size", "readable").withColumnRenamed("kind", "is")
    problem = (F.when(F.col("is").isNull(), "missing").when(F.col("is") != "file", "not_file")
               .when(not_true(F.col("readable")), "unreadable").when(F.coalesce("size", F.lit(0)) == 0, "empty"))
    return paths.join(listed, "path", "left").select(
        "project_pk", "path", F.element_at(F.array(*map(F.lit, ("raw", "bam", "result"))), F.col("rank")).alias("kind"),
        "size", problem.alias("problem"))


def write_release_lists(release: DataFrame, out_dir: str) -> None:
    """One folder of tab-separated lists for each project, without files that have a problem."""
    release.where("problem is null").select("project_pk", "path", "kind", "size").repartition("project_pk") \
        .write.mode("overwrite").partitionBy("project_pk").option("sep", "\t").option("header", True).csv(out_dir)
