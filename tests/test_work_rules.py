"""Outcomes of a run for existing analyses, and the choice of their dependencies."""

from pyspark.sql import functions as F

from cohortspark.operators.work import work_outcome

# What happens to a protected analysis: without flags or with commit, when its own user restarts
# it, when somebody else does, and with force.
OUTCOMES = """
CREATED      run   run   invalid  wipe_and_run
STAGED       run   run   invalid  wipe_and_run
SUBMITTED    skip  skip  skip     wipe_and_run
STARTED      skip  skip  skip     wipe_and_run
IN_PROGRESS  run   run   invalid  wipe_and_run
FINISHED     skip  skip  skip     skip
SUCCEEDED    skip  skip  skip     skip
FAILED       skip  run   invalid  wipe_and_run
REJECTED     skip  skip  skip     skip
succeeded    run   run   invalid  wipe_and_run
-            run   run   invalid  wipe_and_run
"""
FLAGS = [("me", {}), ("me", {"restart": True}), ("you", {"restart": True}), ("you", {"force": True})]


def outcomes(df, **flags):
    flags = {"commit": False, "force": False, "restart": False} | flags
    outcome, reason = work_outcome(F.col("status"), F.col("protect"), F.col("ran_by"), F.lit("me"), **flags)
    return {r.status or "-": (r.o, r.r) for r in df.select("status", outcome.alias("o"), reason.alias("r")).collect()}


def test_outcomes_by_status_and_flags(spark):
    table = [line.split() for line in OUTCOMES.split("\n") if line]
    for column, (ran_by, flags) in enumerate(FLAGS, 1):
        want = {row[0]: row[column] for row in table}
        reasons = {status: status if o == "skip" else "other_user" if o == "invalid" else None for status, o in want.items()}
        for protect in (True, False):
            df = spark.createDataFrame([(None if r[0] == "-" else r[0], protect, ran_by) for r in table],
                                       "status string, protect boolean, ran_by string")
            for commit in (False, True):
                expected = {status: (o, reasons[status]) for status, o in want.items()}
                if not protect and (commit or flags):  # results that may be overwritten are made again
                    expected["SUCCEEDED"] = ("restage", None)
                assert outcomes(df, commit=commit, **flags) == expected, (ran_by, flags, protect, commit)


def test_member_on_both_sides_counts_once(spark, small_root):
    from pyspark.sql import functions as F

    from cohortspark.operators.validate import rule_table
    from cohortspark.sources.catalog import Catalog
    cat = Catalog(spark, small_root)
    pk = cat.current("experiments").where(F.size("raw_data") == 0).agg(F.min("pk")).first()[0]
    request = spark.createDataFrame([(1, 1, [pk], [pk])], "request_id long, application_pk long, targets array<long>, references array<long>")
    row = rule_table(cat, request).first()
    assert row.n_without == 1 and row.fails["pair"] and not row.fails["at_least_one_target_one_reference"]


def test_reanalysis_states(spark, small_root):
    from cohortspark.operators import results
    from cohortspark.sources.catalog import Catalog
    cat = Catalog(spark, small_root)
    rows = {r.pk: r for r in cat.current("analyses").select("pk", "application_pk", "status", "targets", "references", "upstream").collect()}

    def request(r):
        return r.application_pk, frozenset(r.targets or []), frozenset(r.references or [])
    runs = {(request(r), up) for r in rows.values() for up in r.upstream or []}
    plan = results.reanalysis_plan(cat).collect()
    assert len(plan) == len({(p.analysis_pk, p.input_name) for p in plan}) > 0
    for p in plan:
        r = rows[p.analysis_pk]
        want = ("blocked" if p.expected_pk is None else "current" if p.expected_pk in (r.upstream or [])
                else "replaced" if (request(r), p.expected_pk) in runs else "redo")
        assert r.status == "SUCCEEDED" and p.state == want
    today = {r.request_pk: r for r in results.single_result(cat).collect()}
    assert all(p.expected_pk == (None if today[p.analysis_pk].error else today[p.analysis_pk].upstream_pk)
               for p in plan if rows[p.analysis_pk].application_pk == 6 and p.input_name == results.application_specs(cat)[6].dependencies[0].input_name)
