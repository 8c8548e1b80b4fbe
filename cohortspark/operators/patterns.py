"""Checking lists of file and directory patterns against a file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.common import not_true
from cohortspark.operators.storage import analysis_level, declared_results
from cohortspark.sources.catalog import Catalog

LINK_DOUBLINGS = 6  # chains of up to 64 links are followed, more than Linux does


def path_regex(pattern: Column) -> Column:
    """A relative path pattern as a Java regex. ``*`` stands for any characters but a slash;
    at the start of a name it does not match a dot. All else is literal."""
    literal = F.regexp_replace(F.translate(pattern, "*", "\x01"), r"([\\^$.|?+()\[\]{}])", r"\\$1")
    starts = F.regexp_replace(literal, "(^|/)\x01", r"$1(?!\\.)[^/]*")
    return F.concat(F.lit("^"), F.regexp_replace(starts, "\x01", "[^/]*"), F.lit("$"))


def followed_listing(inventory: DataFrame) -> DataFrame:
    """(path, kind, size) of every listed path, links with the kind and size of what they
    lead to. A link to nothing that is listed, or in a circle, has a null kind."""
    links = inventory.where("kind = 'link'").dropDuplicates(["path"]).select("path", F.col("link_target").alias("target")).checkpoint()
    for _ in range(LINK_DOUBLINGS):
        onward = links.select(F.col("path").alias("target"), F.col("target").alias("_next"))
        if links.join(onward, "target", "left_semi").isEmpty():
            break
        links = links.join(onward, "target", "left").select("path", F.coalesce("_next", "target").alias("target")).checkpoint()
    plain = inventory.where("kind != 'link'").dropDuplicates(["path"]).select("path", "kind", "size")
    ends = links.join(plain.withColumnRenamed("path", "target"), "target", "left").select("path", "kind", "size")
    return plain.unionByName(ends)


def match_patterns(patterns: DataFrame, inventory: DataFrame, keys: list[str]) -> DataFrame:
    """Check each row of ``patterns``, named by ``keys``: ``folder`` (literal), ``glob`` below it
    (null for the folder itself) and ``expects`` (files or dirs).

    Adds n_matches and problem: no_match, wrong_kind (a match is not of the expected kind), empty (a
    file has no bytes) or null. A path can only match a pattern with as many names below
    the same literal folder, so both meet on these two and few are tried in vain.
    """
    fixed = F.coalesce(F.regexp_extract("glob", r"^((?:[^*/]+/)*)", 1), F.lit(""))
    tail = F.expr("substring(glob, length(_fixed) + 1)")
    p = patterns.select(*keys, "folder", "glob", "expects").withColumn("_fixed", fixed).withColumns({
        "anchor": F.when(F.col("_fixed") == "", F.col("folder")).otherwise(F.expr("concat(folder, '/', substring(_fixed, 1, length(_fixed) - 1))")),
        "below": F.when(F.col("glob").isNull(), 0).otherwise(F.size(F.split(tail, "/"))), "_regex": path_regex(tail)}).checkpoint()
    deepest = p.agg(F.max("below")).first()[0] or 0
    names = F.split("path", "/")
    near = F.transform(F.sequence(F.lit(0), F.least(F.lit(deepest), F.size(names) - 1)), lambda n: F.struct(
        n.alias("below"), F.array_join(F.slice(names, F.lit(1), F.size(names) - n), "/").alias("anchor"),
        F.array_join(F.slice(names, F.size(names) - n + 1, n), "/").alias("_tail")))
    listed = followed_listing(inventory).select("kind", "size", F.inline(near))
    found = p.select(*keys, "anchor", "below", "expects", "_regex").join(listed, ["anchor", "below"]) \
        .where((F.col("below") == 0) | F.expr("regexp_like(_tail, _regex)"))
    fits = F.col("kind") == F.when(F.col("expects") == "dirs", "dir").otherwise("file")
    totals = found.groupBy(*keys).agg(F.count("*").alias("n_matches"), F.count_if(not_true(fits)).alias("_wrong"),
                                      F.count_if((F.col("kind") == "file") & (F.coalesce("size", F.lit(0)) == 0)).alias("_empty"))
    problem = (F.when(F.col("n_matches").isNull(), "no_match").when(F.col("_wrong") > 0, "wrong_kind").when(F.col("_empty") > 0, "empty"))
    return p.select(*keys, "expects").join(totals, keys, "left").select(
        *keys, "expects", F.coalesce("n_matches", F.lit(0)).alias("n_matches"), problem.alias("problem"))


def check_output_patterns(cat: Catalog) -> DataFrame:
    """The directory of every succeeded analysis, and the required outputs below it."""
    a = cat.current("analyses").where("status = 'SUCCEEDED' and storage_url != ''").select(
        F.col("pk").alias("analysis_pk"), "application_pk", F.col("storage_url").alias("folder"),
        analysis_level(F.col("project_pk"), F.col("individual_pk")).alias("level"))
    required = declared_results(cat).where(not_true(F.col("optional")) & F.col("pattern").isNotNull()) \
        .select("application_pk", "level", F.col("pattern").alias("glob")).distinct()
    files = a.join(F.broadcast(required), ["application_pk", "level"]).select(
        "analysis_pk", F.concat("folder", F.lit("/"), "glob").alias("pattern"), "folder", "glob", F.lit("files").alias("expects"))
    dirs = a.select("analysis_pk", F.col("folder").alias("pattern"), "folder", F.lit(None).cast("string").alias("glob"),
                    F.lit("dirs").alias("expects"))
    return match_patterns(dirs.unionByName(files), cat.raw("file_inventory"), ["analysis_pk", "pattern"]).select(
        "analysis_pk", "pattern", "expects", "n_matches", "problem")
