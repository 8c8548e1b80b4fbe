"""Formatting of preference data: one prompt, a chosen and a rejected completion.

The turns that both conversations begin with are rendered once, as the prompt; the
rest becomes two completions, with the stretches a model should learn marked.
Everything is SQL functions on one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import let

HEAD = "<|{}|>\n"
END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def _turns(df: DataFrame, side: str) -> Column:
    """The turns of one side in order; a turn delivered twice counts once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_set(F.when(F.col("side") == side, turn)))


def _common_turns(a: Column, b: Column) -> Column:
    """How many turns both begin with, by role and text."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")


def _head(turn: Column) -> Column:
    before, after = HEAD.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def _learned(turns: Column) -> Column:
    """array<struct<start, end>> of the rendered turns: texts of the learned role with their end mark."""
    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(_head(t))
        end = start + F.length(t["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from its turns (pair_id, side 'chosen' or 'rejected', turn, role, text).

    pair_id, n_common, prompt, chosen, chosen_learned, rejected, rejected_learned.
    The ``_learned`` spans are code points of their completion, end exclusive;
    everything outside them is masked. A null role is a user's, a null text empty.
    If one conversation begins with all of the other, the shorter one's completion
    is empty; so is that of a missing side. Rows without a pair_id are left out.
    """
    both = turns.where("pair_id is not null").groupBy("pair_id").agg(
        _turns(turns, "chosen").alias("a"), _turns(turns, "rejected").alias("b"))

    def formatted(n: Column) -> Column:
        a, b = (F.slice(F.col(c), n + 1, F.greatest(F.size(c), F.lit(1))) for c in "ab")
        return F.struct(n.alias("n_common"), _render(F.slice("a", F.lit(1), n)).alias("prompt"),
                        _render(a).alias("chosen"), _learned(a).alias("chosen_learned"),
                        _render(b).alias("rejected"), _learned(b).alias("rejected_learned"))

    return both.select("pair_id", let(_common_turns(F.col("a"), F.col("b")), formatted).alias("f")).select("pair_id", "f.*")
