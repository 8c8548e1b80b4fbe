"""Write steps and edge cases of the study, submission and progress jobs."""

import datetime as dt

from cohortspark.operators import cohorts, people, progress, submission
from cohortspark.sources.catalog import Catalog
from cohortspark.sources.schemas import SCHEMAS


def table(spark, name, *rows):
    """Rows of made-up records; fields not named are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_sample_sheet_lists_results_of_ready_tumours_only(spark, small_root, tmp_path):
    cat = Catalog(spark, small_root)
    cohort = cohorts.study_cohort(cat)
    cohorts.write_sample_sheet(cat, cohort, str(tmp_path / "sheet"))
    sheet = spark.read.option("sep", "\t").option("header", True).csv(str(tmp_path / "sheet"))
    ready = {str(r.sample_pk) for r in cohort.where("state = 'ready'").collect()}
    assert ready and {r.sample_pk for r in sheet.collect()} <= ready
    assert sheet.where("path not like '/%'").count() == 0


def test_jobs_are_cut_into_full_arrays_and_marked_only_on_commit(spark, small_root, tmp_path):
    cat = Catalog(spark, small_root)
    plan = submission.submission_plan(cat, array_size=3).cache()
    sizes = plan.groupBy("application_pk", "methods", "array_no").count().collect()
    last = {}
    for r in sizes:
        key = r.application_pk, r.methods
        last[key] = max(last.get(key, 0), r.array_no)
    assert all(r["count"] == 3 or r.array_no == last[r.application_pk, r.methods] for r in sizes)
    submission.write_submitted(cat, plan, str(tmp_path / "dry"))
    assert not (tmp_path / "dry").exists()
    submission.write_submitted(cat, plan, str(tmp_path / "run"), commit=True)
    after = spark.read.parquet(str(tmp_path / "run"))
    assert after.count() == cat.current("analyses").count()
    assert after.join(plan.withColumnRenamed("analysis_pk", "pk"), "pk").where("status <> 'SUBMITTED'").count() == 0


def test_progress_fills_quiet_months_and_ignores_order_of_arrival(spark):
    def event(seq, month, pk, status):
        return {"seq": seq, "ts": dt.datetime(2024, month, 5, tzinfo=dt.timezone.utc), "endpoint": "analyses", "field": "status",
                "record_pk": pk, "value": f'"{status}"'}
    events = [event(1, 1, 1, "CREATED"), event(4, 4, 1, "FAILED"), event(2, 2, 2, "SUCCEEDED"), event(3, 1, 2, "REJECTED"),
              event(4, 4, 1, "FAILED"), event(5, 4, 9, "SUCCEEDED"), event(6, 4, 1, "")]
    cat = Catalog(spark, "", {
        "record_events": table(spark, "record_events", *events),
        "experiments": table(spark, "experiments", {"pk": 7, "project_pks": [1, 1]}),
        "analyses": table(spark, "analyses", {"pk": 1, "targets": [7, 7]}, {"pk": 2, "targets": [7]})})
    rows = {r.month.month: tuple(r)[2:] for r in progress.project_progress(cat).collect()}
    # The second analysis was rejected with a later seq than its success, though in an earlier month.
    assert rows == {1: (0, 0, 1, 1), 2: (0, 0, 1, 1), 3: (0, 0, 1, 1), 4: (0, 1, 1, 0)}
    empty = cat.with_table("record_events", table(spark, "record_events"))
    assert progress.project_progress(empty).count() == 0


def test_contradictory_and_unnamed_individuals_stay_apart(spark):
    def person(pk, identifier, **rest):
        return {"pk": pk, "identifier": identifier, "center": "A", "species": "HUMAN", **rest}
    cat = Catalog(spark, "", {
        "individuals": table(spark, "individuals", person(1, "P1", gender="MALE"), person(2, " p1\n", gender="FEMALE"),
                             person(3, "P2", birth_year=1950), person(4, "p2", birth_year=0), person(5, "P2 ", center="B"),
                             person(6, " "), person(7, ""), person(8, None), person(9, "P3", birth_year=1950), person(10, "p3", birth_year=1951)),
        "samples": table(spark, "samples", {"pk": 1, "individual_pk": 3}, {"pk": 2, "individual_pk": 4}, {"pk": 3, "individual_pk": 1}),
        "experiments": table(spark, "experiments", {"pk": 1, "sample_pk": 1}, {"pk": 2, "sample_pk": 1})})
    got = {r.pk: tuple(r)[1:] for r in people.unify_individuals(cat).collect()}
    assert got == {1: (1, "conflict", 1, 0), 2: (2, "conflict", 0, 0), 3: (4, "merged", 0, 0), 4: (4, "survivor", 2, 2),
                   5: (5, "alone", 0, 0), 6: (6, "alone", 0, 0), 7: (7, "alone", 0, 0), 8: (8, "alone", 0, 0),
                   9: (9, "conflict", 0, 0), 10: (10, "conflict", 0, 0)}
