"""File-system jobs on small trees made in a fresh temporary folder."""

import os
import shutil
import tempfile

import pytest

from cohortspark.operators import extensions, manifests, transfer
from cohortspark.sources.files import scan_files


@pytest.fixture()
def tree():
    base = tempfile.mkdtemp(prefix="tree-test-")
    os.makedirs(f"{base}/lab/run1/sub")
    os.makedirs(f"{base}/data/experiments/00/01/1")
    for name in ("lab/run1/A_R1.fastq.gz", "lab/run1/_run_complete", "lab/run1/.DS_Store", "lab/run1/sub/empty.txt",
                 "data/experiments/00/01/1/x.bam"):
        open(f"{base}/{name}", "w").close()
    with open(f"{base}/lab/run1/A_R2.fastq.gz", "w") as fh:
        fh.write("ACGT")
    os.symlink(f"{base}/lab/run1", f"{base}/lab/run1/sub/loop")      # a cycle back to its parent
    os.symlink(f"{base}/data/experiments", f"{base}/lab/to_storage")  # into the managed root
    os.symlink(f"{base}/lab/nowhere", f"{base}/lab/dangling")
    yield base
    shutil.rmtree(base)


def test_scan_lists_everything_once(spark, tree):
    rows = {r.path[len(tree):]: r for r in scan_files(spark, [f"{tree}/lab"], skip_root=f"{tree}/data").collect()}
    assert rows["/lab/run1/_run_complete"].kind == "file"
    assert rows["/lab/run1/.DS_Store"].size == 0
    assert rows["/lab/run1/A_R2.fastq.gz"].size == 4
    assert rows["/lab/run1/sub/loop"].kind == "link"
    assert rows["/lab/dangling"].link_target.endswith("/lab/nowhere")
    assert not any(p.startswith("/lab/to_storage/") for p in rows)      # managed storage not entered
    assert not any(p.startswith("/lab/run1/sub/loop/") for p in rows)   # the cycle is entered once


def test_transfer_copy_and_link_are_idempotent(spark, tree):
    src = f"{tree}/lab/run1/A_R2.fastq.gz"
    rows = spark.createDataFrame([(src, f"{tree}/data/experiments/00/01/1/data/A_R2.fastq.gz"),
                                  (f"{tree}/lab/missing.bam", f"{tree}/data/x/missing.bam")],
                                 "source_path string, destination string")
    planned = transfer.transfer_files(rows, "copy", commit=False).collect()
    assert {r.outcome for r in planned} == {"planned"}
    first = {r.source_path: r.outcome for r in transfer.transfer_files(rows, "copy", commit=True).collect()}
    assert first == {src: "copied", f"{tree}/lab/missing.bam": "missing_source"}
    again = {r.source_path: r.outcome for r in transfer.transfer_files(rows, "copy", commit=True).collect()}
    assert again[src] == "exists"
    assert os.path.exists(src)
    link_rows = spark.createDataFrame([(src, f"{tree}/data/l/A.fastq.gz")], "source_path string, destination string")
    assert transfer.transfer_files(link_rows, "link", commit=True).first().outcome == "linked"
    assert transfer.transfer_files(link_rows, "link", commit=True).first().outcome == "exists"


def test_manifest_checks(spark):
    exps = spark.createDataFrame(
        [(1, "E1", None, [], []), (2, "E2", None, [("/d/f", "BAM", 1, None)], [])],
        "pk long, system_id string, storage_url string, "
        "raw_data array<struct<file_url:string,file_type:string,hash_value:long,file_data:string>>, "
        "bam_files array<struct<assembly:string,url:string,analysis_pk:long>>")
    inv = spark.createDataFrame([("/l/E1_R1.fastq.gz", "file", "me"), ("/l/E1.fastq", "file", "me"),
                                 ("/l/E1.bam", "file", "other")], "path string, kind string, owner string")
    m = spark.createDataFrame([
        ("m1", "E1", '"/l/E1_R1.fastq.gz": {lane: 1}\n"/l/E1.fastq": {}\n"/l/E1.bam": {}\n"/l/gone.bam": {}'),
        ("m2", "E2", '"/l/E1_R1.fastq.gz": {}'),
        ("m3", "E9", '"/l/E1_R1.fastq.gz": {}'),
        ("m4", "E1", "- just\n- a list"),
    ], "manifest_id string, system_id string, text string")
    got = {(r.manifest_id, r.path): r.error for r in manifests.import_manifests(m, exps, inv, user="me").collect()}
    assert got[("m1", "/l/E1_R1.fastq.gz")] is None
    assert got[("m1", "/l/E1.fastq")] == "no_type"
    assert got[("m1", "/l/E1.bam")] == "not_owner"
    assert got[("m1", "/l/gone.bam")] == "missing_file"
    assert got[("m2", "/l/E1_R1.fastq.gz")] == "experiment_has_data"
    assert got[("m3", "/l/E1_R1.fastq.gz")] == "experiment_not_found"
    assert got[("m4", None)] == "bad_manifest"


def test_manifests_choose_experiments_by_identifier(spark):
    exps = spark.createDataFrame([(1, "E1", "OAK-1"), (2, "E2", "OAK-2"), (3, "E3", "OAK-2")],
                                 "pk long, system_id string, identifier string").selectExpr(
        "*", "string(null) storage_url", "array() raw_data", "array() bam_files")
    inv = spark.createDataFrame([("/l/a_R1.fastq.gz", "file", "me")], "path string, kind string, owner string")
    m = spark.createDataFrame([(k, f, v, '"/l/a_R1.fastq.gz": {}') for k, f, v in (
        (1, "identifier", "OAK-1"), (2, "system_id", "E1"), (3, "identifier", "OAK-2"), (4, "identifier", "E1"))],
        "manifest_id long, filter_field string, filter_value string, text string")
    got = {r.manifest_id: (r.experiment_pk, r.error, r.manifest_ok) for r in
           manifests.import_manifests(m, exps, inv, user="me").collect()}
    assert got == {1: (1, None, True), 2: (1, "experiment_has_data", False), 3: (None, "ambiguous_experiment", False),
                   4: (None, "experiment_not_found", False)}


def test_inspectors_disagreeing_is_an_error(spark):
    paths = spark.createDataFrame([("/a_R1_001.fastq.gz",), ("/a.bam.bai",), ("/a.bam",), ("/a.xyz",)], "path string")
    got = {r.path: (r.file_type, r.error) for r in extensions.inspect_files(
        paths, [extensions.builtin_inspector, extensions.index_inspector]).collect()}
    assert got == {"/a_R1_001.fastq.gz": (None, "ambiguous_type"), "/a.bam.bai": ("BAI", None),
                   "/a.bam": ("BAM", None), "/a.xyz": (None, None)}


def test_application_failure_is_isolated(spark):
    work = spark.createDataFrame([(1, "/data/analyses/00/01/1"), (2, None)], "analysis_pk long, storage_url string")
    rows = extensions.apply_application(work, extensions.builtin_logic).collect()
    ok = [r for r in rows if r.analysis_pk == 1]
    assert {r.result_key for r in ok} == {"command_script", "command_log", "command_err"}
    assert {r.status for r in ok} == {"FINISHED"}
    bad = [r for r in rows if r.analysis_pk == 2]
    assert len(bad) == 1 and bad[0].status == "FAILED" and "storage" in bad[0].error


def test_annotations_by_base_name_then_hook(spark):
    files = spark.createDataFrame([(1, "/d/S_L001_R1.fastq.gz", "FASTQ_R1"), (1, "/d/other.bam", "BAM")],
                                  "experiment_pk long, file_url string, file_type string")
    ann = spark.createDataFrame([("S_L001_R1.fastq.gz", '{"kit":"K1"}')], "base_name string, annotations string")
    got = {r.file_url: r.file_data for r in extensions.annotate_files(files, ann, extensions.lane_hook).collect()}
    assert got == {"/d/S_L001_R1.fastq.gz": '{"kit":"K1","lane":"L001"}', "/d/other.bam": "{}"}


def test_latest_annotations_win_and_broken_ones_are_reported(spark):
    files = spark.createDataFrame([(1, f"/d/{n}", "BAM") for n in "abcd"], "experiment_pk long, file_url string, file_type string")
    sent = spark.createDataFrame([(2, "a", '{"k":"new"}'), (1, "a", '{"k":"old"}'), (3, "b", "[1]"), (4, "c", "{broken")],  # made up
                                 "pk long, file_name string, annotations string")
    got = {r.file_url[-1]: (r.file_data, r.error) for r in
           extensions.annotate_files(files, extensions.latest_annotations(sent), extensions.lane_hook).collect()}
    assert got == {"a": ('{"k":"new"}', None), "b": ("{}", "bad_annotations"), "c": ("{}", "bad_annotations"), "d": ("{}", None)}


def test_an_equally_long_destination_is_a_conflict(spark, tmp_path):
    from cohortspark.operators.transfer import transfer_files
    for name, content in (("a", "one"), ("b", "two"), ("c", "one")):
        (tmp_path / name).write_text(content)
    rows = spark.createDataFrame([(f"{tmp_path}/a", f"{tmp_path}/b"), (f"{tmp_path}/a", f"{tmp_path}/c")],
                                 "source_path string, destination string")
    got = {r.destination[-1]: r.outcome for r in transfer_files(rows, commit=True, tasks=1).collect()}
    assert got == {"b": "conflict", "c": "exists"} and (tmp_path / "b").read_text() == "two"
