"""Merging the results of a project's or individual's analyses by user logic.

A merge is written as partial states, so that a group of any size spreads over tasks:
each task folds the inputs it meets into one state a group, and only the states move.
An error in user code ends the merge of that group alone.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.numbering import number_rows
from cohortspark.functions.paths import storage_dir
from cohortspark.operators.merge import merge_analyses, merge_inputs
from cohortspark.sources.catalog import Catalog

HELD_STATES = 10_000  # groups a task keeps before it passes their states on
GROUP = "group_pk long, application_pk long"


class ResultMerge(Protocol):
    """User logic for one application or more. States must be picklable."""

    def start(self) -> Any:
        """The state of a group without inputs."""

    def add(self, state: Any, results: dict[str, Any]) -> Any:
        """The state after one more input, given its results."""

    def join(self, left: Any, right: Any) -> Any:
        """One state from two of the same group; their order carries no meaning."""

    def finish(self, state: Any) -> dict[str, Any]:
        """Results of the merge."""


class ResultSummary:
    """How many inputs have a value for each result and, of numbers, the least, greatest and mean.

    An input without results can't be merged.
    """

    def start(self) -> dict[str, dict]:
        return {}

    def add(self, state: dict[str, dict], results: dict[str, Any]) -> dict[str, dict]:
        if not results:
            raise ValueError("an input has no results")
        numeric = {k: isinstance(v, (int, float)) and not isinstance(v, bool) for k, v in results.items()}
        return self.join(state, {k: {"n": 1, "numbers": 1, "min": v, "max": v, "sum": v} if numeric[k] else {"n": 1, "numbers": 0}
                                 for k, v in results.items() if v is not None})

    def join(self, left: dict[str, dict], right: dict[str, dict]) -> dict[str, dict]:
        out = dict(left)
        for key, new in right.items():
            old = out.get(key, {"n": 0, "numbers": 0})
            out[key] = both = {"n": old["n"] + new["n"], "numbers": old["numbers"] + new["numbers"]}
            for name, pick in (("min", min), ("max", max), ("sum", sum)):
                values = [x[name] for x in (old, new) if name in x]
                if values:
                    both[name] = pick(values)
        return out

    def finish(self, state: dict[str, dict]) -> dict[str, Any]:
        return {key: {"n": s["n"]} | ({"min": s["min"], "max": s["max"], "mean": round(s["sum"] / s["numbers"], 6)} if s["numbers"] else {})
                for key, s in sorted(state.items())}


def _attempt(work: Callable[..., Any], *args: Any) -> tuple[Any, str | None]:
    """What user code returns, or the error it raised."""
    try:
        return work(*args), None
    except Exception as error:  # any error of user code belongs to its group
        return None, f"{type(error).__name__}: {error}"


def merge_results(inputs: DataFrame, merge: ResultMerge) -> DataFrame:
    """(group_pk, application_pk, n_inputs, results, error) from ``inputs`` (group_pk, application_pk, results).

    ``results`` is JSON, both ways; input that is no JSON object counts as an empty one. With an
    error, of the inputs' errors the first in text order, there are no results.
    """
    def fold(batches: Iterator[pd.DataFrame], take: Callable[[Any, Any], Any]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], list] = {}  # inputs, state, error

        def states() -> pd.DataFrame:
            rows = [(*key, n, pickle.dumps(state), error) for key, (n, state, error) in held.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["group_pk", "application_pk", "n", "state", "error"], dtype=object)

        for batch in batches:
            for group, app, n, value, error in zip(*[batch[c] for c in ("group_pk", "application_pk", "n", "value", "error")]):
                entry = held.get((group, app))
                if entry is None:
                    entry = held[group, app] = [0, *_attempt(merge.start)]
                entry[0] += n
                if error is None and entry[2] is None:
                    entry[1], error = _attempt(take, entry[1], value)
                entry[2] = min([e for e in (entry[2], error) if e is not None], default=None)
                if len(held) >= HELD_STATES and take is add:
                    yield states()
        yield states()

    def add(state: Any, text: str | None) -> Any:
        try:
            results = json.loads(text or "{}")
        except ValueError:
            results = {}
        return merge.add(state, results if isinstance(results, dict) else {})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in fold(batches, lambda state, other: merge.join(state, pickle.loads(other))):
            done = [(None, e) if e is not None else _attempt(lambda s: json.dumps(merge.finish(pickle.loads(s))), s)
                    for s, e in zip(batch["state"], batch["error"])]
            yield pd.DataFrame({"group_pk": batch["group_pk"], "application_pk": batch["application_pk"], "n_inputs": batch["n"],
                                "results": [r for r, _ in done], "error": [e for _, e in done]}, dtype=object)

    none = F.lit(None).cast("string")
    rows = inputs.select("group_pk", "application_pk", F.lit(1).cast("long").alias("n"), F.col("results").alias("value"), none.alias("error"))
    partial = rows.mapInPandas(lambda b: fold(b, add), f"{GROUP}, n long, state binary, error string").withColumnRenamed("state", "value")
    # All states of a group meet in one task, which still takes them one by one.
    return partial.repartition("group_pk", "application_pk").mapInPandas(
        finish, f"{GROUP}, n_inputs long, results string, error string")


def merge_groups(cat: Catalog, level: str, merge: ResultMerge) -> DataFrame:
    """One merge analysis for every ready group of a level, with its results.

    merge_pk is the group's existing merge analysis, or a new key after all others. status
    is SUCCEEDED, FAILED (``error`` tells why), or STARTED for a merge that is still
    running, which is left alone.
    """
    analyses = cat.current("analyses")
    inputs = merge_inputs(cat, level).join(analyses.select(F.col("pk").alias("analysis_pk"), "results"), "analysis_pk")
    known = merge_analyses(analyses, f"{level}_pk").select("group_pk", "application_pk", F.col("m.pk").alias("known_pk"),
                                                           (F.col("m.status") == "STARTED").alias("running"))
    merged = merge_results(inputs.join(known.where("running"), ["group_pk", "application_pk"], "left_anti"), merge)
    held = merge_inputs(cat, level).join(known.where("running"), ["group_pk", "application_pk"]).groupBy("group_pk", "application_pk") \
        .agg(F.count("*").alias("n_inputs")).withColumns({"results": F.lit(None).cast("string"), "error": F.lit(None).cast("string")})
    # Written once, so that numbering and results come from one run of the user's code.
    rows = merged.unionByName(held).join(known, ["group_pk", "application_pk"], "left").checkpoint()
    top = cat.raw("analyses").agg(F.max("pk")).first()[0] or 0
    new = number_rows(rows.where("known_pk is null").select("group_pk", "application_pk"), [],
                      [F.col("group_pk"), F.col("application_pk")], "new_pk", start=top + 1)
    pk = F.coalesce("known_pk", "new_pk")
    status = F.when(F.col("running"), "STARTED").when(F.col("error").isNotNull(), "FAILED").otherwise("SUCCEEDED")
    return rows.join(new, ["group_pk", "application_pk"], "left").select(
        F.lit(level).alias("level"), "group_pk", "application_pk", pk.alias("merge_pk"), storage_dir("analyses", pk).alias("storage_url"),
        "n_inputs", status.alias("status"), "results", "error")
