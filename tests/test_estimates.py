"""Approximate jobs stay within their stated error of the exact answer."""

import os

import duckdb

from cohortspark.plans import catalog_jobs


def exact(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW file_inventory AS SELECT * FROM read_parquet('{os.path.join(root, 'file_inventory.parquet')}')")
    con.execute(f"CREATE VIEW experiments AS SELECT * FROM read_parquet('{os.path.join(root, 'experiments.parquet')}')")
    return con.execute(sql).fetchall()


def test_size_quantiles_within_one_percent_rank(spark, small_root):
    got = {r.area: r for r in catalog_jobs.file_size_quantiles(spark, small_root).collect()}
    sizes = exact(small_root, "SELECT regexp_extract(path, '^(/[^/]+/[^/]+)', 1) AS area, list(size) FROM "
                              "(SELECT DISTINCT ON (path) * FROM file_inventory WHERE kind = 'file' AND size IS NOT NULL) "
                              "GROUP BY 1")
    assert set(got) == {a for a, _ in sizes}
    for area, values in sizes:
        n = len(values)
        r = got[area]
        assert r.n == n and r.total_bytes == sum(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= max(0.01 * n, 1)


def test_distinct_landing_estimates(spark, small_root):
    got = {r.center: r for r in catalog_jobs.distinct_landing_ids(spark, small_root).collect()}
    files = exact(small_root, "SELECT regexp_extract(path, '^/lab/landing/([^/]+)/', 1) AS c, count(DISTINCT path), "
                              "count(DISTINCT owner) FROM file_inventory WHERE kind = 'file' AND "
                              "regexp_matches(path, '^/lab/landing/[^/]+/') GROUP BY 1")
    assert set(got) == {c for c, _, _ in files}
    for center, n_files, owners in files:
        assert got[center].n_files == n_files
        est = got[center].approx_owners
        assert abs(est - owners) <= (2 if owners < 40 else 0.05 * owners)
