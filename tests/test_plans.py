"""Every job plans without Cartesian products or nested-loop joins, and
scans read only the columns they need."""

import inspect
import os

import pytest

from cohortspark.plans import catalog_jobs, change_jobs, extension_jobs, work_jobs
from tests.conftest import data_dir

JOBS = sorted((m.__name__.rsplit(".", 1)[1], n, f) for m in (catalog_jobs, change_jobs, extension_jobs, work_jobs)
              for n, f in inspect.getmembers(m, inspect.isfunction) if f.__module__ == m.__name__)


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_no_nested_loops(spark, module, name, fn):
    df = fn(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_pruning_reaches_the_scan(spark):
    # The category test must wait for the current row of each sample (an
    # older version may have another category), so only columns are pruned.
    df = catalog_jobs.filter_related(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pk:bigint,category:string,modified:timestamp>" in plan


def test_filters_on_unversioned_tables_reach_the_scan(spark):
    df = catalog_jobs.classify_files(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,file)]" in plan
    assert "ReadSchema: struct<path:string,kind:string>" in plan


@pytest.mark.parametrize("name,tables", [("check_technique", {"analyses", "experiments", "applications"}),
                                         ("check_sample", {"analyses", "experiments", "applications", "samples"}),
                                         ("check_beds", {"analyses", "experiments", "applications", "resources", "file_inventory"})])
def test_a_rule_check_reads_only_what_it_needs(spark, name, tables):
    df = getattr(work_jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    assert {os.path.basename(f).split(".")[0] for f in df.inputFiles()} == tables
