"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is built from SQL functions over the whole text, so the filter runs
inside the scan's stage, without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import WHITE_SPACE, let, read_table

SYMBOLS = "[#*$%&|<>]+"

# Frequent function words of the languages the filter accepts.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "with", "as"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "que", "dans"],
    "es": ["el", "la", "los", "de", "del", "y", "un", "una", "que", "en"],
    "de": ["der", "die", "das", "und", "ein", "in", "zu", "den", "von", "ist"],
}


@dataclass(frozen=True)
class Rule:
    """A text passes when low <= 100 * measure / per <= high; ``per`` None means 1/100."""

    name: str
    measure: str
    per: str | None = None
    low: int | None = None
    high: int | None = None


# Failing one of these rejects a text whatever the others say.
BASE_RULES = [
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words", "n_words", high=50),
]

RULES = [
    Rule("word_length", "word_chars", "n_words", low=200, high=1500),
    Rule("symbols", "n_symbols", "n_words", high=10),
    Rule("stop_words", "n_stop_words", "n_words", low=2),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=50),
]


def _repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that occurs more than once; ``words`` are hashes.

    Windows are sorted by hash, each with its place, so equal ones are neighbours.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def again(s: Column) -> Column:
        return F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]))

    places = let(F.sort_array(windows), lambda s: F.flatten(F.transform(again(s), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return F.size(F.array_distinct(places)).cast("long")


def measures(text: Column, stop_words: dict[str, list[str]] | None = None) -> Column:
    """struct of whole-text measures; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a word),
    n_dup_lines (equal to an earlier one), n_repeat_words, n_stop_words (in any language).
    """
    text = F.coalesce(text, F.lit(""))
    stops = sorted({w for ws in (stop_words or STOP_WORDS).values() for w in ws})
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(stops))).cast("long").alias("n_stop_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    return let(F.struct(let(words, of_words).alias("w"),
                        let(F.transform(lines, lambda x: F.xxhash64(x)), of_lines).alias("l"),
                        symbols.cast("long").alias("n_symbols")),
               lambda m: F.struct(*[m["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
                                  *[m["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
                                  m["n_symbols"].alias("n_symbols")))


def failed_rules(measured: Column, rules: list[Rule]) -> Column:
    """Names of the rules that a text with these measures breaks, in order.

    A ratio over zero words or lines breaks nothing.
    """
    tests = []
    for r in rules:
        value = measured[r.measure] * (100 if r.per else 1)
        per = measured[r.per] if r.per else F.lit(1)
        broken = F.lit(False)
        if r.low is not None:
            broken = broken | (value < per * r.low)
        if r.high is not None:
            broken = broken | (value > per * r.high)
        tests.append(F.when(broken, F.lit(r.name)))
    return F.array_compact(F.array(*tests))


def passes(text: Column, rules: list[Rule] | None = None) -> Column:
    """True for a text that breaks no rule; for use in ``where``."""
    return let(measures(text), lambda m: F.size(failed_rules(m, BASE_RULES + (RULES if rules is None else rules))) == 0)


def judge(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, measures, broken rules and verdict.

    Null and empty texts have no words and fail; repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    verdict = let(measures(F.col(text)), lambda m: F.struct(
        m.alias("m"), failed_rules(m, BASE_RULES).alias("base"), failed_rules(m, rules).alias("more")))
    return docs.select(F.col(ident).alias("doc_id"), verdict.alias("v")).select(
        "doc_id", "v.m.*", (F.size("v.base") > 0).alias("base_failed"),
        (F.size("v.base") + F.size("v.more") == 0).alias("kept"), F.concat("v.base", "v.more").alias("failed_rules"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are well-formed enough to train on, and why the others are not."""
    return judge(read_table(spark, folder, "documents"))
