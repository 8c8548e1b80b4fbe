"""Path, storage-directory and glob expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as one and the same separator when matching identifiers
# in paths; all of them become an underscore.
SEPARATORS = "-. "


def shard(pk: Column) -> Column:
    """Two-level shard of a key: the two digits before the last two, the last
    two, then the key (7 gives 00/07/7, 12345 gives 23/45/12345)."""
    pk = pk.cast("long")
    return F.format_string("%02d/%02d/%d", F.pmod(F.floor(pk / 100), F.lit(100)), F.pmod(pk, F.lit(100)), pk)


def storage_dir(endpoint: str | Column, pk: Column, root: str = "/data") -> Column:
    endpoint = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    return F.concat(F.lit(root.rstrip("/") + "/"), endpoint, F.lit("/"), shard(pk))


def normalise_separators(c: Column, ignore_case: bool = False) -> Column:
    out = F.translate(c, SEPARATORS, "_" * len(SEPARATORS))
    return F.lower(out) if ignore_case else out


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def dir_name(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def ancestors(path: Column) -> Column:
    """Every proper ancestor directory of an absolute path, shortest first."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    ).alias("ancestors")


def ancestors_nonempty(path: Column) -> Column:
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= 3, ancestors(path)).otherwise(F.array().cast("array<string>"))


def glob_regex(pattern: Column, star: str = "[^/]*") -> Column:
    """A glob as an anchored Java regex: ``*`` becomes ``star``, every other
    character is literal."""
    escaped = F.regexp_replace(pattern, r"([\\^$.|?+()\[\]{}])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(escaped, r"\*", star.replace("\\", "\\\\")), F.lit("$"))


def glob_regex_literal(pattern: str, star: str = "[^/]*") -> str:
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(star)
        elif ch in "\\^$.|?+()[]{}":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "^" + "".join(out) + "$"
