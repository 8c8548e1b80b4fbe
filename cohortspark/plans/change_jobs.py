"""Bulk change, merge, graph, event-log and BED jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import changes, events, graph, group_merge, intervals, merge
from cohortspark.sources.catalog import Catalog


def catalog_intake(spark: SparkSession, root: str) -> DataFrame:
    return changes.catalog_intake(Catalog(spark, root))


def apply_status_events(spark: SparkSession, root: str) -> DataFrame:
    return changes.apply_status_events(Catalog(spark, root))


def patch_records(spark: SparkSession, root: str) -> DataFrame:
    return changes.patch_records(Catalog(spark, root))


def delete_records(spark: SparkSession, root: str) -> DataFrame:
    return changes.delete_records(Catalog(spark, root))


def bulk_status(spark: SparkSession, root: str) -> DataFrame:
    return changes.bulk_status(Catalog(spark, root))


def promote_finished(spark: SparkSession, root: str) -> DataFrame:
    return changes.promote_finished(Catalog(spark, root))


def collect_results(spark: SparkSession, root: str) -> DataFrame:
    return changes.collect_results(Catalog(spark, root))


def register_bams(spark: SparkSession, root: str) -> DataFrame:
    return changes.register_bams(Catalog(spark, root))


def register_references(spark: SparkSession, root: str) -> DataFrame:
    return changes.register_references(Catalog(spark, root))


def get_or_create(spark: SparkSession, root: str) -> DataFrame:
    return changes.get_or_create(Catalog(spark, root))


def project_merge_ready(spark: SparkSession, root: str) -> DataFrame:
    return merge.project_merge_ready(Catalog(spark, root))


def individual_merge_ready(spark: SparkSession, root: str) -> DataFrame:
    return merge.individual_merge_ready(Catalog(spark, root))


def merge_rollup(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_rollup(Catalog(spark, root))


def merge_projects(spark: SparkSession, root: str) -> DataFrame:
    """The results of every project that is ready, summed up into its merge analysis."""
    return group_merge.merge_groups(Catalog(spark, root), "project", group_merge.ResultSummary())


def merge_individuals(spark: SparkSession, root: str) -> DataFrame:
    """As ``merge_projects``, for individuals."""
    return group_merge.merge_groups(Catalog(spark, root), "individual", group_merge.ResultSummary())


def project_analysts(spark: SparkSession, root: str) -> DataFrame:
    return merge.project_analysts(Catalog(spark, root))


def project_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return merge.project_dashboard(Catalog(spark, root))


def invalidation_closure(spark: SparkSession, root: str) -> DataFrame:
    return graph.invalidation_closure(Catalog(spark, root))


def analysis_lineage(spark: SparkSession, root: str) -> DataFrame:
    return graph.analysis_lineage(Catalog(spark, root))


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    return events.run_durations(Catalog(spark, root).raw("record_events"))


def stuck_analyses(spark: SparkSession, root: str) -> DataFrame:
    return events.stuck_analyses(Catalog(spark, root))


def retry_signals(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return events.retry_signals(cat, events.failed_signals(cat.raw("hook_attempts")))


def bed_import(spark: SparkSession, root: str) -> DataFrame:
    return intervals.bed_import(Catalog(spark, root).raw("interval_lines"))


def completion_throughput(spark: SparkSession, root: str) -> DataFrame:
    return events.completion_throughput(Catalog(spark, root).raw("record_events"))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return events.user_sessions(Catalog(spark, root).raw("record_events"))


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Batch form over the whole change log (the streaming job gives the same rows)."""
    return events.status_changes(Catalog(spark, root).raw("record_events"))


def data_import_events(spark: SparkSession, root: str) -> DataFrame:
    return events.data_import_events(Catalog(spark, root).raw("record_events"))


def merge_triggers(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return events.merge_triggers(cat, events.status_changes(cat.raw("record_events")))


def bad_bed_lines(spark: SparkSession, root: str) -> DataFrame:
    """BED lines set aside, with the reason (the quarantine of bed_import)."""
    return intervals.bad_bed_lines(Catalog(spark, root).raw("interval_lines"))


def merge_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every succeeded input of every ready merge group, as rows."""
    cat = Catalog(spark, root)
    p = merge.merge_inputs(cat, "project").selectExpr("'project' AS level", "*")
    i = merge.merge_inputs(cat, "individual").selectExpr("'individual' AS level", "*")
    return p.unionByName(i)


def manual_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge.manual_merge(Catalog(spark, root))
