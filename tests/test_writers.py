"""Writers: exports, snapshots and sorted intervals round-trip."""

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import changes, intervals, lookups
from cohortspark.sources.catalog import Catalog


@pytest.fixture()
def out():
    d = tempfile.mkdtemp(prefix="writers-test-")
    yield d
    shutil.rmtree(d)


def test_metadata_export_tsv_and_json(spark, small_root, out):
    rows = lookups.metadata_rows(Catalog(spark, small_root))
    lookups.write_metadata(rows, f"{out}/tsv", f"{out}/json")
    lines = [ln for f in sorted(glob.glob(f"{out}/tsv/part-*")) for ln in open(f).read().splitlines()]
    header = lines[0].split("\t")
    assert header == lookups.EXPORT_HEADER
    assert sum(1 for ln in lines if ln.split("\t") != header) == rows.count()
    records = [json.loads(ln) for f in glob.glob(f"{out}/json/part-*") for ln in open(f)]
    assert len(records) == rows.count()
    assert all(list(r) == sorted(r) and len(r) == len(rows.columns) for r in records)
    assert any(r["species"] is None for r in records) or rows.where("species is null").count() == 0


def test_intake_snapshots_partition_current_rows(spark, odd_root, out):
    cat = Catalog(spark, odd_root)
    changes.write_intake(cat, out)
    rejects = spark.read.parquet(f"{out}/quarantine")
    for name in ("individuals", "samples", "experiments"):
        clean = spark.read.parquet(f"{out}/{name}").select("pk")
        bad = rejects.where(F.col("table_name") == name).select("pk")
        current = cat.current(name).select("pk")
        assert clean.join(bad, "pk").count() == 0
        assert clean.unionByName(bad).exceptAll(current).count() == 0
        assert current.exceptAll(clean.unionByName(bad)).count() == 0


def test_sorted_intervals_round_trip(spark, small_root, out):
    ranked = intervals.bed_import(Catalog(spark, small_root).raw("interval_lines"))
    intervals.write_sorted_intervals(ranked, f"{out}/bed")
    back = spark.read.parquet(f"{out}/bed")
    assert back.count() == ranked.count()
    assert back.select("resource_pk", "ordinal").distinct().count() == ranked.count()
    assert os.path.isdir(f"{out}/bed")


def test_second_import_registers_nothing(spark, small_root, out):
    from cohortspark.operators import intake
    cat = Catalog(spark, small_root)
    first = intake.register_raw_data(intake.raw_data_import(cat))
    assert first.count() > 0
    intake.write_import(cat, out)
    snapshot = spark.read.parquet(f"{out}/experiments")
    again = Catalog(spark, small_root, tables={"experiments": snapshot})
    assert intake.register_raw_data(intake.raw_data_import(again)).count() == 0
    done = snapshot.join(first.select(F.col("experiment_pk").alias("pk")), "pk", "left_semi")
    assert done.where("storage_url is null or size(raw_data) = 0").count() == 0
    labels = {r.label for r in spark.read.parquet(f"{out}/summary").collect()}
    assert labels <= {"skipped", "matched", "missing"}


def test_second_creation_creates_nothing(spark, small_root):
    from cohortspark.operators import work
    cat = Catalog(spark, small_root)
    created = work.create_analyses(cat)
    n = created.count()
    assert n > 0
    keys = created.select("pk").collect()
    assert sorted(r.pk for r in keys) == list(range(min(r.pk for r in keys), min(r.pk for r in keys) + n))
    grown = cat.raw("analyses").unionByName(work.created_rows(cat, created, "2027-01-01 00:00:00"))
    again = Catalog(spark, small_root, tables={"analyses": grown})
    assert work.create_analyses(again).count() == 0
    readiness = work.call_readiness(again)
    assert readiness.where("outcome = 'run' and reason = 'new'").count() == 0


def test_applying_status_events_twice_changes_nothing(spark, small_root):
    from cohortspark.operators import changes
    cat = Catalog(spark, small_root)
    assert changes.apply_status_events(cat).where("changed").count() > 0
    again = Catalog(spark, small_root, tables={"analyses": changes.status_snapshot(cat)})
    assert changes.apply_status_events(again).where("changed").count() == 0
    assert changes.unknown_record_events(cat).where("endpoint != 'analyses'").count() == 0
