"""Natural ("version") ordering of names such as chromosomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(name: Column) -> Column:
    """A sortable key: the name split into digit and non-digit runs.

    Each run becomes struct(kind, digits, text): digit runs sort as numbers
    (kind 0, compared by length of the run without leading zeros, then its
    digits), text runs as text (kind 1), so a number sorts before text and a
    prefix before its extensions. chr2 < chr10 < chrM < chrUn_ctg1; 9 < 10 < MT.
    """
    runs = F.regexp_extract_all(name, F.lit(r"(\d+|\D+)"), 1)

    def run_key(run: Column) -> Column:
        is_digit = run.rlike(r"^\d")
        stripped = F.regexp_replace(run, r"^0+(?=\d)", "")
        return F.struct(
            F.when(is_digit, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
            F.when(is_digit, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
            F.when(is_digit, stripped).otherwise(run).alias("text"),
        )

    return F.transform(runs, run_key)
