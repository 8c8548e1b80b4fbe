"""Paged exports with damaged pages. The records are made up for the test."""

from cohortspark.sources import files, pages


def page(count, following, *records):
    return '{"count": %d, "next": %s, "results": [%s]}' % (count, following, ", ".join(records))


def record(pk, day, system_id):
    return '{"pk": %d, "system_id": "%s", "modified": "2026-01-%02dT00:00:00.000000Z", "new_field": 1}' % (pk, system_id, day)


def test_cut_pages_add_nothing(spark, tmp_path):
    whole = page(7, 2, record(1, 5, "newer"), record(2, 1, "older"), record(3, 2, "added"))
    cut = page(7, 3, record(4, 1, "lost"), record(5, 1, "lost"))[:-30]
    texts = [whole, cut, "", "[]", '{"count": 7, "next": null}', page(7, "null", record(6, 1, "last"))]
    (tmp_path / "p").write_text("\n".join(texts))
    got = pages.read_pages(spark, str(tmp_path / "p"), "experiments")
    assert pages.page_report(got).first() == (5, 3, 7, 4, 3)
    local = tmp_path / "local"
    local.write_text("\n".join([record(1, 3, "a"), record(2, 3, "b"), '{"pk": 9, "system', record(7, 1, "c")]))
    mirror = pages.refresh(files.scan_entities(spark, str(local), "experiments"), pages.page_records(got))
    assert {(r.pk, r.system_id, r.source) for r in mirror.collect()} == {
        (1, "newer", "export"), (2, "b", "local"), (3, "added", "export"), (6, "last", "export"), (7, "c", "local")}
    pages.write_damaged_pages(got, str(tmp_path / "q"))
    assert {r.text for r in spark.read.parquet(str(tmp_path / "q")).collect()} == set(texts[1:2] + texts[3:5])
    assert [r.text for r in files.damaged_lines(spark, str(local), "experiments").collect()] == ['{"pk": 9, "system']
