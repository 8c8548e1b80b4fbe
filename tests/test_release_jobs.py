"""Consent, panels and output patterns against brute force on random and hand-made catalogs."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import consent, graph, panels, patterns, storage, work
from cohortspark.sources.catalog import Catalog
from cohortspark.sources.schemas import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def table(spark, name, rows):
    """A catalog table from dictionaries; fields that a row leaves out are null."""
    fields = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(f.name, DAY if f.name == "modified" else None) for f in fields) for r in rows], fields)


def test_closure_on_random_graphs_with_cycles(spark):
    rng = random.Random(3)
    for _ in range(3):
        individuals = [{"pk": i, "tags": ["consent-withdrawn"] if i % 4 == 0 else ["x"]} for i in range(8)]
        samples = [{"pk": i, "individual_pk": rng.randrange(10)} for i in range(16)]
        experiments = [{"pk": i, "sample_pk": rng.randrange(18), "project_pks": rng.sample(range(5), rng.randint(0, 2)), "storage_url": f"/e/{i}"}
                       for i in range(24)]
        analyses = [{"pk": i, "application_pk": rng.randrange(2), "storage_url": f"/a/{i}" if i % 3 else None,
                     "targets": [rng.randrange(30)] if i % 5 else [], "references": [rng.randrange(30)] if i % 7 == 0 else None,
                     "upstream": rng.sample(range(60), rng.randint(0, 2)), "project_pk": i % 6 if i % 10 == 0 else None,
                     "individual_pk": i % 8 if i % 15 == 1 else None} for i in range(60)]
        files = [{"path": f"/a/{i}/sub/f{k}", "kind": "file", "size": k or None} for i in range(40) for k in range(2)]
        cat = Catalog(spark, "", {"individuals": table(spark, "individuals", individuals), "samples": table(spark, "samples", samples),
                                  "experiments": table(spark, "experiments", experiments), "analyses": table(spark, "analyses", analyses),
                                  "file_inventory": table(spark, "file_inventory", files)})
        bad = {("individuals", r["pk"]) for r in individuals if "consent-withdrawn" in r["tags"]}
        before = None
        projects = {e["pk"]: e["project_pks"] for e in experiments}
        while before != bad:
            before = set(bad)
            bad |= {("samples", s["pk"]) for s in samples if ("individuals", s["individual_pk"]) in bad}
            bad |= {("experiments", e["pk"]) for e in experiments if ("samples", e["sample_pk"]) in bad}
            tainted = {(a["application_pk"], p) for a in analyses if ("analyses", a["pk"]) in bad for t in a["targets"] for p in projects.get(t, [])}
            bad |= {("analyses", a["pk"]) for a in analyses if ("individuals", a["individual_pk"]) in bad
                    or (a["application_pk"], a["project_pk"]) in tainted or any(("analyses", u) in bad for u in a["upstream"])
                    or any(("experiments", x) in bad for x in a["targets"] + (a["references"] or []))}
        got = {(r.endpoint, r.pk): (r.bytes, r.n_files) for r in consent.consent_withdrawal(cat).collect()}
        assert set(got) == bad
        assert all(v == ((1, 2) if k[0] == "analyses" and k[1] % 3 and k[1] < 40 else (0, 0)) for k, v in got.items())


def test_deletion_list_holds_each_file_once(spark, tmp_path):
    files = table(spark, "file_inventory", [{"path": p, "kind": "file", "size": 1, "owner": "o"} for p in ("/a/1/x", "/a/1/b/y", "/a/10/z", "/a/1/x")])
    records = spark.createDataFrame([("/a/1",), ("/a/1/b",), ("",), (None,)], "storage_url string")
    consent.write_deletion_list(Catalog(spark, "", {"file_inventory": files}), records, str(tmp_path / "out"))
    assert sorted(r.path for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["/a/1/b/y", "/a/1/x"]


def test_one_member_outside_the_project_excludes_an_analysis(spark):
    experiments = [{"pk": 1, "sample_pk": 1, "project_pks": [7, 8]}, {"pk": 2, "sample_pk": 1, "project_pks": [7]}, {"pk": 3, "sample_pk": 2, "project_pks": [7]}]
    results = '{"vcf": "/r/%s", "command_log": "/r/log", "n": 3, "text": "no path"}'
    analyses = [{"pk": i, "status": "SUCCEEDED", "targets": t, "references": r, "results": results % i}
                for i, t, r in ((1, [1], None), (2, [1, 1], [2]), (3, [1], [3]), (4, [], [1]))]
    cat = Catalog(spark, "", {"individuals": table(spark, "individuals", [{"pk": 1, "tags": []}, {"pk": 2, "tags": ["consent-withdrawn"]}]),
                              "samples": table(spark, "samples", [{"pk": 1, "individual_pk": 1}, {"pk": 2, "individual_pk": 2}]),
                              "experiments": table(spark, "experiments", experiments), "analyses": table(spark, "analyses", analyses),
                              "file_inventory": table(spark, "file_inventory", [{"path": "/r/1", "kind": "file", "size": 0, "readable": True}])})
    got = {(r.project_pk, r.path, r.kind, r.problem) for r in consent.project_release(cat).collect()}
    assert got == {(7, "/r/1", "result", "empty"), (8, "/r/1", "result", "empty"), (7, "/r/2", "result", "missing")}


def test_shared_bases_equal_counting_each_base(spark, monkeypatch):
    monkeypatch.setattr(panels, "BLOCK_BITS", 4)
    rng = random.Random(8)
    rows = [(rng.randrange(1, 6), rng.choice("12"), lo, lo + rng.choice([0, 1, 5, 60])) for lo in [rng.randrange(200) for _ in range(80)]]
    names = spark.createDataFrame([("A", 1), ("A", 2), ("A", 3), ("B", 4), ("B", 5), ("B", 6)], "assembly string, panel long")
    bases = {p: {(c, x) for q, c, lo, hi in rows if q == p for x in range(lo, hi)} for p in range(1, 7)}
    got = panels.shared_bases(names, spark.createDataFrame(rows, "panel long, chrom string, start long, end long").repartition(3)).collect()
    assert {tuple(r)[1:] for r in got} == {(a, b, len(bases[a]), len(bases[b]), len(bases[a] & bases[b]))
                                           for a, b in ((1, 2), (1, 3), (2, 3), (4, 5), (4, 6), (5, 6))} and len(got) == 6


LISTING = [("/d", "dir", None), ("/d/a.txt", "file", 3), ("/d/.a.txt", "file", 3), ("/d/b.txt", "file", 0), ("/d/x*y", "dir", None),
           ("/d/x*y/a.txt", "file", 1), ("/d/xzy", "link", "/d/a.txt"), ("/d/l1", "link", "/d/xzy"), ("/d/l2", "link", "/gone"),
           ("/d/c1", "link", "/d/c2"), ("/d/c2", "link", "/d/c1"), ("/d/s", "dir", None), ("/d/s/.h", "dir", None), ("/d/s/.h/a.txt", "file", 9)]
GLOBS = [None, "*.txt", ".*", "*", "a.txt", "a?txt", "x*y", "x*y/*", "*/*.txt", "s/*/a.txt", "s/.*/*", "l1", "l*", "c*", "no/*", "**", "*y/a*"]


@pytest.mark.parametrize("folder", ["/d", "/d/x*y", "/absent"])
def test_patterns_equal_plain_matching(spark, folder):
    files = table(spark, "file_inventory", [{"path": p, "kind": k, "size": x if k == "file" else None, "link_target": x if k == "link" else None}
                                            for p, k, x in LISTING + LISTING[:3]])
    wanted = [(i, folder, g, e) for i, g in enumerate(GLOBS) for e in ("files", "dirs")]
    df = spark.createDataFrame([(f"{i}{e}", f, g, e) for i, f, g, e in wanted], "id string, folder string, glob string, expects string")
    got = {r.id: (r.n_matches, r.problem) for r in patterns.match_patterns(df, files, ["id"]).collect()}
    entries = {p: (k, x) for p, k, x in LISTING}

    def real(path):
        for _ in range(50):
            kind, extra = entries.get(path, (None, None))
            if kind != "link":
                return kind, extra
            path = extra
        return None, None

    for i, f, g, e in wanted:
        names = [] if g is None else ["".join("[^/]*" if c == "*" else re.escape(c) for c in n) for n in g.split("/")]
        names = [("(?![.])" if n.startswith("[^/]*") else "") + n for n in names]
        hits = [real(p) for p in entries if re.fullmatch("/".join([re.escape(f), *names]), p)]
        kind = "dir" if e == "dirs" else "file"
        problem = ("no_match" if not hits else "wrong_kind" if any(k != kind for k, _ in hits)
                   else "empty" if any(k == "file" and not x for k, x in hits) else None)
        assert got[f"{i}{e}"] == (len(hits), problem), (f, g, e)


def test_reachable_stops_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")], "src string, dst string")
    start = spark.createDataFrame([("b",), ("b",), ("z",)], "node string")
    assert sorted(r.node for r in graph.reachable(edges, start).collect()) == ["a", "b", "c", "d", "z"]


def largest_share(rows):
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_files_of_a_busy_directory_stay_in_their_tasks(spark, monkeypatch):
    monkeypatch.setattr(storage, "BUSY_FILES", 20, raising=False)
    paths = [f"/data/analyses/{i % 10}/{i}" for i in range(100)]
    analyses = [{"pk": 5, "storage_url": "/data/analyses", "status": "FAILED"}, {"pk": 4, "storage_url": "/data/analyses", "status": "SUCCEEDED"},
                {"pk": 9, "storage_url": "/data/analyses/3", "status": "STARTED"}, {"pk": 1, "storage_url": "/data", "status": "REJECTED"}]
    tables = {"analyses": table(spark, "analyses", analyses), "experiments": table(spark, "experiments", []),
              "file_inventory": table(spark, "file_inventory", [{"path": p, "kind": "file", "size": 1, "owner": "o"} for p in paths])}
    got = {r["class"]: (r.n_files, r.bytes) for r in storage.storage_reclaim(Catalog(spark, "", tables)).collect()}
    assert got == {"leftover": (90, 90), "active": (10, 10)}
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(5)
    below = storage.files_below(files, tables["analyses"].select(F.col("storage_url").alias("dir"), "pk"))
    assert sorted((r.path, r.pk) for r in below.collect()) == sorted(
        (p, a["pk"]) for p in paths for a in analyses if p.startswith(a["storage_url"] + "/"))
    assert largest_share(below) < 0.4


@pytest.mark.parametrize("busy", [15, 100_000])
def test_each_folder_is_matched_once_whatever_its_files(spark, monkeypatch, busy):
    monkeypatch.setattr(storage, "BUSY_FILES", busy)
    top = "/data/analyses"
    # Odd names: doubled slashes, a line break, and a folder that only begins like another.
    folders = [top, f"{top}/1", f"{top}/1/sub", f"{top}/1/", f"{top}/1/new\nline", f"{top}/11", f"{top}/2/a/b", f"{top}/3"]
    files = [{"path": f"{f}/{i}", "kind": "file", "size": i or None, "owner": "ab"[i % 2]} for f in folders for i in range(20)]
    analyses = [{"pk": pk, "storage_url": url, "status": status} for pk, url, status in [
        (1, f"{top}/1", "SUCCEEDED"), (2, f"{top}/1/sub", "FAILED"), (3, f"{top}/1/sub", "STARTED"), (4, f"{top}/2", "STARTED"),
        (5, f"{top}/2/a/b/7", "FAILED"), (6, None, "FAILED"), (7, "", "FAILED"), (8, f"{top}/3/", None)]]
    used = [{"pk": 1, "raw_data": [(f"{top}/1/2", "BAM", None, None), (None, None, None, None)]}, {"pk": 2}]
    tables = {"analyses": table(spark, "analyses", analyses), "experiments": table(spark, "experiments", used),
              "file_inventory": table(spark, "file_inventory", files * 2 + [{"kind": "file"}, {"path": f"{top}/1/x", "kind": "dir"}])}
    matched, files_below = [], storage.files_below
    monkeypatch.setattr(storage, "files_below", lambda files, *args: matched.append(files.count()) or files_below(files, *args))
    want = {}
    for f in files:
        above = [(-len(a["storage_url"]), a["pk"], a["status"]) for a in analyses if a["storage_url"] and f["path"].startswith(a["storage_url"] + "/")]
        status = min(above)[2] if above else "orphan"
        group = "in_use" if f["path"] == f"{top}/1/2" else {"orphan": "orphan", "FAILED": "failed", "SUCCEEDED": "leftover"}.get(status, "active")
        n, size = want.get((f["owner"], group), (0, 0))
        want[f["owner"], group] = n + 1, size + (f["size"] or 0)
    assert {(r.owner, r["class"]): (r.n_files, r.bytes) for r in storage.storage_reclaim(Catalog(spark, "", tables)).collect()} == want
    assert matched == [len(folders)]


def test_panel_requests_of_one_project_are_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(work, "KEYS_PER_TASK", 50, raising=False)
    samples = [{"pk": 1, "category": "TUMOR"}, {"pk": 2, "category": "NORMAL"}, {"pk": 3, "category": None}]
    experiments = [{"pk": i, "sample_pk": 1 + i % 3, "project_pks": [1, 1, 2], "technique": (1, "n", "s", "m", "DNA")} for i in range(90)]
    requests = work.panel_requests(Catalog(spark, "", {"samples": table(spark, "samples", samples), "experiments": table(spark, "experiments", experiments)}))
    assert sorted((r.targets, r.references) for r in requests.collect()) == [([i], list(range(1, 90, 3))) for i in range(0, 90, 3)]
    assert largest_share(requests) < 0.4
