"""File-system sources: listing directory trees on executors and reading
exported JSON pages with declared schemas."""

from __future__ import annotations

import os
import pwd
import stat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import work_root
from cohortspark.sources.schemas import SCHEMAS

LISTING_SCHEMA = ("path string, size long, modified timestamp, kind string, owner string, readable boolean, "
                  "link_target string, follow string")


def _owner(uid: int) -> str:
    try:
        return pwd.getpwuid(uid).pw_name
    except KeyError:
        return str(uid)


def _list_dirs(batches, follow_links: bool):
    """Entries directly in each directory of the batch: one row per entry,
    with ``follow`` set to the real directory to descend into next."""
    for pdf in batches:
        rows = []
        for d in pdf["dir"]:
            try:
                entries = list(os.scandir(d))
            except OSError:
                continue
            for ent in entries:
                p = os.path.join(d, ent.name)
                try:
                    st = os.lstat(p)
                except OSError:
                    continue
                target, follow = None, None
                if stat.S_ISLNK(st.st_mode):
                    kind, size = "link", None
                    target = os.readlink(p)
                    if follow_links and os.path.isdir(p):
                        follow = p
                elif stat.S_ISDIR(st.st_mode):
                    kind, size, follow = "dir", st.st_size, p
                else:
                    kind, size = "file", st.st_size
                rows.append((p, size, pd.Timestamp(st.st_mtime_ns // 1000, unit="us", tz="UTC"), kind, _owner(st.st_uid),
                             os.access(p, os.R_OK), target, follow))
        yield pd.DataFrame(rows, columns=["path", "size", "modified", "kind", "owner", "readable", "link_target",
                                          "follow"])


def _real_dirs(batches):
    for pdf in batches:
        yield pd.DataFrame({"dir": pdf["dir"], "real": [os.path.realpath(d) for d in pdf["dir"]]})


def scan_files(spark: SparkSession, roots: list[str], skip_root: str | None = None, follow_links: bool = True,
               tasks: int | None = None) -> DataFrame:
    """List everything below ``roots`` into an inventory table.

    The walk goes level by level: each level's directories are spread over
    executors, listed with ``os.scandir``, and the directories found (links
    to directories too, when following links) form the next level. A real
    directory is entered once, which stops link cycles; nothing under
    ``skip_root`` (the managed storage) is entered. Each level is
    checkpointed to the shared folder. Empty files and names starting with
    ``_`` or ``.`` are listed like any other.
    """
    work_root(spark)
    tasks = tasks or spark.sparkContext.defaultParallelism
    skip = os.path.realpath(skip_root) if skip_root else None
    level = spark.createDataFrame([(r,) for r in roots], "dir string")
    level = level.mapInPandas(_real_dirs, "dir string, real string")
    if skip:
        level = level.where(~(F.col("real") == skip) & ~F.col("real").startswith(skip + "/"))
    seen = level.select("real").distinct().checkpoint()
    level = level.checkpoint()
    listed = []
    while not level.isEmpty():
        entries = level.repartition(tasks).mapInPandas(lambda b: _list_dirs(b, follow_links), LISTING_SCHEMA).checkpoint()
        listed.append(entries.drop("follow"))
        nxt = entries.where(F.col("follow").isNotNull()).select(F.col("follow").alias("dir")) \
            .mapInPandas(_real_dirs, "dir string, real string")
        if skip:
            nxt = nxt.where(~(F.col("real") == skip) & ~F.col("real").startswith(skip + "/"))
        nxt = nxt.join(seen, "real", "left_anti").dropDuplicates(["real"]).checkpoint()
        seen = seen.unionByName(nxt.select("real")).checkpoint()
        level = nxt
    if not listed:
        return spark.createDataFrame([], SCHEMAS["file_inventory"])
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    return out


# ISO-8601 with microseconds and offset, as exported pages write timestamps.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_records(spark: SparkSession, paths: list[str] | str, entity: str,
                 timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """(text, record, damaged) of every line: the JSON record with the entity's declared
    schema, and whether the line is no such record."""
    record = F.from_json("value", f"{SCHEMAS[entity]}, _damaged STRING",
                         {"timestampFormat": timestamp_format, "columnNameOfCorruptRecord": "_damaged"})
    lines = spark.read.text(paths).where(F.btrim("value", F.lit(" \t\r")) != "").select(F.col("value").alias("text"), record.alias("record"))
    return lines.select("text", F.col("record").dropFields("_damaged").alias("record"),
                        (F.col("record").isNull() | F.col("record._damaged").isNotNull()).alias("damaged"))


def scan_entities(spark: SparkSession, paths: list[str] | str, entity: str,
                  timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Exported JSON records, one a line; nested records stay structs and lists. Damaged
    lines are left out; ``damaged_lines`` lists them."""
    return read_records(spark, paths, entity, timestamp_format).where("not damaged").select("record.*")


def damaged_lines(spark: SparkSession, paths: list[str] | str, entity: str,
                  timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """The text of every line that is no record of the entity."""
    return read_records(spark, paths, entity, timestamp_format).where("damaged").select("text")
