"""User merges over partial states. The results are made up for the test."""

import json
import os
from collections import Counter

import pytest

from cohortspark.operators import group_merge


class Collected(group_merge.ResultSummary):
    """Fails on a marked input, and at the end for groups with an even sum."""

    def add(self, state, results):
        if "broken" in results:
            raise RuntimeError("broken input")
        return super().add(state, results)

    def finish(self, state):
        if state["x"]["sum"] % 2 == 0:
            raise ZeroDivisionError("even")
        return {"sum": state["x"]["sum"]}


def test_errors_stay_with_their_group(spark, monkeypatch):
    monkeypatch.setattr(group_merge, "HELD_STATES", 3)
    rows = [(g, 1, json.dumps({"x": k, "path": "/p", "flag": True})) for g in range(8) for k in range(g + 1)]
    rows += [(3, 1, '{"broken": 1}'), (5, 1, None), (5, 1, "{not json"), (6, 1, "[1]"), (6, 2, '{"x": 7}')]
    df = spark.createDataFrame(rows, "group_pk long, application_pk long, results string").repartition(5)
    got = {(r.group_pk, r.application_pk): (r.n_inputs, r.results and json.loads(r.results)["sum"], r.error)
           for r in group_merge.merge_results(df, Collected()).collect()}
    want = {(g, 1): (g + 1, s, None) if s % 2 else (g + 1, None, "ZeroDivisionError: even") for g in range(8) for s in [g * (g + 1) // 2]}
    want |= {(3, 1): (5, None, "RuntimeError: broken input"), (5, 1): (8, None, "ValueError: an input has no results"),
             (6, 1): (8, None, "ValueError: an input has no results"), (6, 2): (1, 7, None)}
    assert got == want
