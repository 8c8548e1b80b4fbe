"""Catalog queries, file intake and storage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import consent, intake, lookups, pairs, panels, patterns, storage
from cohortspark.sources.catalog import Catalog


def filter_fields(spark: SparkSession, root: str) -> DataFrame:
    return lookups.filter_fields(Catalog(spark, root))


def filter_related(spark: SparkSession, root: str) -> DataFrame:
    return lookups.filter_related(Catalog(spark, root))


def filter_to_many(spark: SparkSession, root: str) -> DataFrame:
    return lookups.filter_to_many(Catalog(spark, root))


def filter_json(spark: SparkSession, root: str) -> DataFrame:
    return lookups.filter_json(Catalog(spark, root))


def select_analyses(spark: SparkSession, root: str) -> DataFrame:
    return lookups.select_analyses(Catalog(spark, root))


def project_paths(spark: SparkSession, root: str) -> DataFrame:
    return lookups.project_paths(Catalog(spark, root))


def custom_fields(spark: SparkSession, root: str) -> DataFrame:
    return lookups.custom_fields(Catalog(spark, root))


def list_raw_data(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_raw_data(Catalog(spark, root))


def list_results(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_results(Catalog(spark, root))


def result_catalog(spark: SparkSession, root: str) -> DataFrame:
    return lookups.result_catalog(Catalog(spark, root))


def count_records(spark: SparkSession, root: str) -> DataFrame:
    return lookups.count_records(Catalog(spark, root))


def hydrate_records(spark: SparkSession, root: str) -> DataFrame:
    return lookups.hydrate_records(Catalog(spark, root))


def individual_tree(spark: SparkSession, root: str) -> DataFrame:
    return lookups.individual_tree(Catalog(spark, root))


def normalize_records(spark: SparkSession, root: str) -> DataFrame:
    return lookups.normalize_records(Catalog(spark, root))


def metadata_export(spark: SparkSession, root: str) -> DataFrame:
    return lookups.metadata_rows(Catalog(spark, root))


def export_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return lookups.export_quality_report(Catalog(spark, root))


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs.read_pairs(Catalog(spark, root).raw("pair_sheets")).drop("application_pk")


def resolve_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs.resolved_pairs(Catalog(spark, root)).drop("application_pk")


def match_files(spark: SparkSession, root: str) -> DataFrame:
    return intake.match_files(Catalog(spark, root))


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    return intake.classify_files(Catalog(spark, root))


def raw_data_import(spark: SparkSession, root: str) -> DataFrame:
    return intake.raw_data_import(Catalog(spark, root))


def file_destinations(spark: SparkSession, root: str) -> DataFrame:
    return intake.file_destinations(intake.raw_data_import(Catalog(spark, root)))


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return intake.import_summary(cat, intake.raw_data_import(cat))


def register_raw_data(spark: SparkSession, root: str) -> DataFrame:
    return intake.register_raw_data(intake.raw_data_import(Catalog(spark, root)))


def check_file_access(spark: SparkSession, root: str) -> DataFrame:
    return intake.check_file_access(intake.import_rows(Catalog(spark, root)))


def pair_fastq(spark: SparkSession, root: str) -> DataFrame:
    return intake.pair_fastq(Catalog(spark, root))


def duplicate_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return intake.duplicate_identifiers(Catalog(spark, root))


def identifier_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return intake.identifier_overlaps(Catalog(spark, root))


def landing_backlog(spark: SparkSession, root: str) -> DataFrame:
    return intake.landing_backlog(Catalog(spark, root))


def distinct_landing_ids(spark: SparkSession, root: str) -> DataFrame:
    return intake.distinct_landing_ids(Catalog(spark, root))


def assign_storage_paths(spark: SparkSession, root: str) -> DataFrame:
    return storage.assign_storage_paths(Catalog(spark, root))


def storage_usage(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_usage(Catalog(spark, root))


def orphan_storage(spark: SparkSession, root: str) -> DataFrame:
    return storage.orphan_storage(Catalog(spark, root))


def list_paths(spark: SparkSession, root: str) -> DataFrame:
    return storage.list_paths(Catalog(spark, root))


def newest_matching_file(spark: SparkSession, root: str) -> DataFrame:
    return storage.newest_matching_file(Catalog(spark, root))


def check_paths(spark: SparkSession, root: str) -> DataFrame:
    return storage.check_paths(Catalog(spark, root))


def check_genome_indexes(spark: SparkSession, root: str) -> DataFrame:
    return storage.check_genome_indexes(Catalog(spark, root))


def link_index(spark: SparkSession, root: str) -> DataFrame:
    return storage.link_index(Catalog(spark, root))


def trash_manifest(spark: SparkSession, root: str) -> DataFrame:
    return storage.trash_manifest(Catalog(spark, root))


def file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return storage.file_size_quantiles(Catalog(spark, root))


def resolve_bams(spark: SparkSession, root: str) -> DataFrame:
    return storage.resolve_bams(Catalog(spark, root))


def resolve_beds(spark: SparkSession, root: str) -> DataFrame:
    return storage.resolve_beds(Catalog(spark, root))


def resolve_references(spark: SparkSession, root: str) -> DataFrame:
    return storage.resolve_references(Catalog(spark, root))


def consent_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """What to delete or stop using after individuals withdrew consent."""
    return consent.consent_withdrawal(Catalog(spark, root))


def project_release(spark: SparkSession, root: str) -> DataFrame:
    """Every file that a project's data release contains, checked on disk."""
    return consent.project_release(Catalog(spark, root))


def storage_reclaim(spark: SparkSession, root: str) -> DataFrame:
    """How much analysis storage each owner uses and could free."""
    return storage.storage_reclaim(Catalog(spark, root))


def panel_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Whether calls from two capture panels can be compared: the bases both cover."""
    return panels.panel_overlap(Catalog(spark, root))


def check_output_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Whether succeeded analyses left the outputs that their applications declare."""
    return patterns.check_output_patterns(Catalog(spark, root))
