"""Work reconciliation, dependency and validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import cohorts, pairs, progress, results, submission, validate, work
from cohortspark.sources.catalog import Catalog


def call_readiness(spark: SparkSession, root: str) -> DataFrame:
    return work.call_readiness(Catalog(spark, root))


def create_analyses(spark: SparkSession, root: str) -> DataFrame:
    return work.create_analyses(Catalog(spark, root))


def classify_work(spark: SparkSession, root: str) -> DataFrame:
    return work.classify_work(Catalog(spark, root)).select("analysis_pk", "outcome", "reason")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return work.run_summary(Catalog(spark, root))


def result_protection(spark: SparkSession, root: str) -> DataFrame:
    return work.result_protection(Catalog(spark, root))


def rerun_queue(spark: SparkSession, root: str) -> DataFrame:
    return work.rerun_queue(Catalog(spark, root))


def reconcile_individuals(spark: SparkSession, root: str) -> DataFrame:
    return work.reconcile_individuals(Catalog(spark, root))


def build_requests(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    ok = pairs.resolved_pairs(cat).where("error is null")
    return work.build_requests(cat, ok)


def target_reference_overlap(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalog(spark, root)
    return work.target_reference_overlap(cat, pairs.resolved_pairs(cat).where("error is null"))


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return work.analysis_report(Catalog(spark, root))


def method_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return work.method_cohorts(Catalog(spark, root))


def match_results(spark: SparkSession, root: str) -> DataFrame:
    return results.match_results(Catalog(spark, root))


def single_result(spark: SparkSession, root: str) -> DataFrame:
    return results.single_result(Catalog(spark, root))


def resolve_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return results.resolve_dependencies(Catalog(spark, root))


def match_existing(spark: SparkSession, root: str) -> DataFrame:
    return work.match_existing_pairs(Catalog(spark, root))


def pair_sheet_submission(spark: SparkSession, root: str) -> DataFrame:
    return validate.pair_sheet_submission(Catalog(spark, root))


def cohort_violations(spark: SparkSession, root: str) -> DataFrame:
    return validate.cohort_violations(Catalog(spark, root))


def check_pairs(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_pairs(Catalog(spark, root))


def check_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_cardinality(Catalog(spark, root))


def check_raw_data(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_raw_data(Catalog(spark, root))


def check_data_type(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_data_type(Catalog(spark, root))


def check_technique(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_technique(Catalog(spark, root))


def check_sample(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_sample(Catalog(spark, root))


def check_pdx(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_pdx(Catalog(spark, root))


def check_species(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_species(Catalog(spark, root))


def check_same_assay(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_same_assay(Catalog(spark, root))


def check_individuals(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_individuals(Catalog(spark, root))


def check_bams(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_bams(Catalog(spark, root))


def check_beds(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_beds(Catalog(spark, root))


def check_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_unmatched(Catalog(spark, root))


def propose_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs.propose_pairs(Catalog(spark, root))


def derived_results(spark: SparkSession, root: str) -> DataFrame:
    return results.derived_results(Catalog(spark, root))


def reanalysis_plan(spark: SparkSession, root: str) -> DataFrame:
    return results.reanalysis_plan(Catalog(spark, root))


def study_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Tumours by what they still lack for a study of variants and gene expression."""
    return cohorts.study_cohort(Catalog(spark, root))


def submission_plan(spark: SparkSession, root: str) -> DataFrame:
    """All runnable analyses as job arrays with time limits."""
    return submission.submission_plan(Catalog(spark, root))


def project_progress(spark: SparkSession, root: str) -> DataFrame:
    """Where each project's analyses stood at the end of each month."""
    return progress.project_progress(Catalog(spark, root))


def turnaround_times(spark: SparkSession, root: str) -> DataFrame:
    """How long DNA experiments waited for alignment and variant calls."""
    return progress.turnaround_times(Catalog(spark, root))
