"""File intake: match landed files to experiments, type them, name their
destinations and build each experiment's raw data list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.filetypes import classify_path
from cohortspark.functions.paths import base_name, dir_name, normalise_separators, storage_dir
from cohortspark.sources.catalog import Catalog


def eligible_experiments(experiments: DataFrame, key: str = "system_id") -> DataFrame:
    """Experiments awaiting data: no raw data, no BAMs, and a non-empty key."""
    ident = F.col(key)
    return experiments.where(
        (F.size(F.coalesce("raw_data", F.array())) == 0) & (F.size(F.coalesce("bam_files", F.array())) == 0)
        & ident.isNotNull() & (ident != "")
    ).select("pk", "system_id", "storage_url", ident.alias("identifier"))


def distinct_files(inventory: DataFrame) -> DataFrame:
    """Entries of kind file, each path once (repeated listing rows are copies)."""
    return inventory.where(F.col("kind") == "file").dropDuplicates(["path"])


def match_paths(files: DataFrame, eligible: DataFrame, ignore_case: bool = False,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Assign each path to the eligible experiment whose identifier occurs
    first in it, followed by a separator.

    A regex per identifier would be a nested loop of files by experiments.
    Instead, since an occurrence must end just before an underscore of the
    normalised path, each path emits, for every underscore and every distinct
    identifier length, the one substring that would end there. That is an
    equi-join on text, so the cost is files x underscores x lengths. The
    smallest start wins, then the lowest key.
    """
    ids = eligible.select(F.col("pk").alias("experiment_pk"), "identifier",
                          normalise_separators(F.col("identifier"), ignore_case).alias("needle"))
    # The identifier lengths, first and last characters: small sets bounded
    # by the longest identifier and the alphabet, used to cut candidates
    # before the join.
    shape = ids.select(F.length("needle").alias("n"), F.substr("needle", F.lit(1), F.lit(1)).alias("f"),
                       F.substr("needle", F.length("needle"), F.lit(1)).alias("l")).distinct().collect()
    lengths = sorted({r["n"] for r in shape if r["n"]})
    firsts = sorted({r["f"] for r in shape if r["f"]})
    lasts = sorted({r["l"] for r in shape if r["l"]})
    if not lengths:
        schema = "path string, experiment_pk bigint, position int, identifier string"
        for c in carry:
            schema += f", {c} {dict(files.dtypes)[c]}"
        return files.sparkSession.createDataFrame([], schema)
    # Positions of the underscores of the normalised path: running sums of
    # the lengths of the parts between them (a path has only a few parts).
    parts = F.split(F.col("_norm"), "_")
    stops = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                        lambda k: F.aggregate(F.slice(parts, 1, k), F.lit(0), lambda acc, x: acc + F.length(x) + 1))
    base = files.select("path", *carry, normalise_separators(F.col("path"), ignore_case).alias("_norm"))
    cand = base.select("path", *carry, "_norm", F.explode(F.when(F.size(parts) > 1, stops)).alias("_stop"))
    cand = cand.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_len"))
    cand = cand.where((F.col("_stop") > F.col("_len"))
                      & F.substr("_norm", F.col("_stop") - 1, F.lit(1)).isin(*lasts)
                      & F.substr("_norm", F.col("_stop") - F.col("_len"), F.lit(1)).isin(*firsts)).select(
        "path", *carry, (F.col("_stop") - F.col("_len")).cast("int").alias("position"),
        F.substr("_norm", F.col("_stop") - F.col("_len"), F.col("_len")).alias("needle"))
    hits = cand.join(ids, "needle")
    best = hits.groupBy("path").agg(F.min(F.struct("position", "experiment_pk", "identifier", *carry)).alias("m"))
    return best.select("path", "m.experiment_pk", "m.position", "m.identifier", *[f"m.{c}" for c in carry])


def match_files(cat: Catalog, key: str = "system_id", ignore_case: bool = False) -> DataFrame:
    files = distinct_files(cat.raw("file_inventory")).select("path")
    return match_paths(files, eligible_experiments(cat.current("experiments"), key), ignore_case)


def classify_files(cat: Catalog) -> DataFrame:
    """Every distinct file path with its raw data type or error."""
    files = distinct_files(cat.raw("file_inventory")).select("path")
    return files.select("path", classify_path(F.col("path")).alias("t")).select("path", "t.file_type", "t.error")


def destination(storage_url, pk, system_id, source_path, endpoint: str = "experiments"):
    """Where an imported file goes: the experiment's directory (or its sharded
    default), then data/, then the base name if it starts with the system id,
    else the id, a digest of the source directory and the base name."""
    root = F.coalesce(storage_url, storage_dir(endpoint, pk))
    name = base_name(source_path)
    digest = F.substr(F.md5(dir_name(source_path)), F.lit(1), F.lit(8))
    file_name = F.when(name.startswith(system_id), name).otherwise(F.concat_ws("_", system_id, digest, name))
    return F.concat(root, F.lit("/data/"), file_name)


def import_rows(cat: Catalog, root: str = "/lab/", key: str = "system_id") -> DataFrame:
    """Files under ``root`` matched to experiments awaiting data and typed;
    untyped files are dropped. Carries owner and readability for checks."""
    exps = cat.current("experiments")
    eligible = eligible_experiments(exps, key)
    files = distinct_files(cat.raw("file_inventory")).where(F.col("path").startswith(root)) \
        .select("path", "size", "readable", "owner")
    matched = match_paths(files, eligible, carry=("size", "readable", "owner"))
    typed = matched.select("*", classify_path(F.col("path")).alias("t")).where(
        F.col("t.file_type").isNotNull() | F.col("t.error").isNotNull())
    info = eligible.select(F.col("pk").alias("experiment_pk"), "system_id", "storage_url")
    rows = typed.join(info, "experiment_pk")
    return rows.select(
        "experiment_pk", F.col("path").alias("source_path"), F.col("t.file_type").alias("file_type"), "size",
        destination(F.col("storage_url"), F.col("experiment_pk"), F.col("system_id"), F.col("path"))
        .alias("destination"),
        (F.coalesce(F.col("readable"), F.lit(False)) & F.col("t.error").isNull()).alias("ok"),
        "owner", "readable", F.col("t.error").alias("error"))


def raw_data_import(cat: Catalog) -> DataFrame:
    return import_rows(cat).select("experiment_pk", "source_path", "file_type", "size", "destination", "ok")


def file_destinations(rows: DataFrame) -> DataFrame:
    """Destinations of matched files, flagging those claimed by two sources."""
    claims = rows.groupBy("destination").agg(F.count_distinct("source_path").alias("_n"))
    return rows.join(claims, "destination").select("source_path", "experiment_pk", "destination",
                                                   (F.col("_n") > 1).alias("collision"))


def import_summary(cat: Catalog, rows: DataFrame) -> DataFrame:
    """Each experiment labelled skipped (has raw data), matched or missing."""
    counts = rows.groupBy("experiment_pk").agg(F.count("*").alias("_n"))
    e = cat.current("experiments").select(F.col("pk").alias("experiment_pk"),
                                          (F.size(F.coalesce("raw_data", F.array())) > 0).alias("_has"))
    j = e.join(counts, "experiment_pk", "left")
    label = F.when(F.col("_has"), "skipped").when(F.col("_n") > 0, "matched").otherwise("missing")
    n = F.when(F.col("_has"), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("long")
    return j.select("experiment_pk", label.alias("label"), n.alias("n_files"))


def register_raw_data(rows: DataFrame) -> DataFrame:
    """The new raw data list of each experiment whose files are all fine,
    ordered by destination then source path.

    The list is one value per experiment, so its size is that experiment's
    file count; the counts and sums are combined map-side.
    """
    per = rows.groupBy("experiment_pk").agg(
        F.bool_and("ok").alias("_ok"),
        F.array_sort(F.collect_list(F.struct("destination", "source_path", "file_type", "size"))).alias("_files"),
        F.count("*").alias("n_files"), F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("total_size"))
    raw = F.transform("_files", lambda f: F.struct(f["destination"].alias("file_url"), f["file_type"].alias("file_type"),
                                                   f["size"].alias("hash_value")))
    return per.where("_ok").select("experiment_pk", raw.alias("raw_data"), "n_files", "total_size")


def check_file_access(rows: DataFrame, move: bool = True, user: str = "svc_import") -> DataFrame:
    """Matched files that cannot be read, or that would be moved but belong
    to someone else."""
    problem = F.when(F.col("readable") == F.lit(False), "unreadable")
    if move:
        problem = problem.when(~F.col("owner").eqNullSafe(F.lit(user)), "not_owner")
    return rows.select("source_path", "experiment_pk", "owner", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def pair_fastq(cat: Catalog) -> DataFrame:
    """Sorted first and second FASTQ reads of each experiment with data."""
    e = cat.current("experiments").where(F.size(F.coalesce("raw_data", F.array())) > 0)

    def reads(kind):
        return F.array_sort(F.array_distinct(F.transform(F.filter("raw_data", lambda r: r["file_type"] == kind),
                                                         lambda r: r["file_url"])))

    e = e.select(F.col("pk").alias("experiment_pk"), reads("FASTQ_R1").alias("r1"), reads("FASTQ_R2").alias("r2"))
    err = F.when((F.size("r2") > 0) & (F.size("r2") != F.size("r1")), F.lit("unequal_reads"))
    return e.select("experiment_pk", "r1", "r2", err.alias("error"))


def identifier_conflicts(cat: Catalog) -> DataFrame:
    e = eligible_experiments(cat.current("experiments"), "identifier")
    return e.select("pk", "identifier", F.lower(normalise_separators(F.col("identifier"))).alias("norm"))


def duplicate_identifiers(cat: Catalog) -> DataFrame:
    """Normalised identifiers held by two or more experiments awaiting data."""
    ids = identifier_conflicts(cat)
    g = ids.groupBy(F.col("norm").alias("identifier")).agg(F.count_distinct("pk").alias("n"),
                                                           F.array_sort(F.collect_set("pk")).alias("pks"))
    return g.where(F.col("n") >= 2)


def identifier_overlaps(cat: Catalog) -> DataFrame:
    """Ordered pairs (a, b) of experiments awaiting data whose normalised
    identifier a occurs inside b's (and differs from it).

    A containment self-join is a nested loop; here every identifier b emits
    its substrings of each distinct identifier length, which then join to
    identifier a by equality. The cost is identifiers x length x lengths.
    """
    ids = identifier_conflicts(cat)
    lengths = sorted(r[0] for r in ids.select(F.length("norm").alias("n")).distinct().collect() if r[0])
    if not lengths:
        return cat.spark.createDataFrame([], "pk_a bigint, pk_b bigint, identifier_a string, identifier_b string")
    b = ids.select(F.col("pk").alias("pk_b"), F.col("identifier").alias("identifier_b"), F.col("norm").alias("norm_b"))
    b = b.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_len")) \
        .where(F.col("_len") < F.length("norm_b"))
    b = b.select("*", F.explode(F.sequence(F.lit(1), F.length("norm_b") - F.col("_len") + 1)).alias("_start"))
    b = b.select("pk_b", "identifier_b", "norm_b", F.substr("norm_b", F.col("_start"), F.col("_len")).alias("norm"))
    a = ids.select(F.col("pk").alias("pk_a"), F.col("identifier").alias("identifier_a"), "norm")
    pairs = a.join(b, "norm").where(F.col("norm") != F.col("norm_b"))
    return pairs.select("pk_a", "pk_b", "identifier_a", "identifier_b").dropDuplicates(["pk_a", "pk_b"])


def landing_backlog(cat: Catalog) -> DataFrame:
    """Per landing run folder: files and bytes waiting, how many match an
    experiment awaiting data, and the oldest file time."""
    files = distinct_files(cat.raw("file_inventory"))
    folder = F.regexp_extract("path", r"^(/lab/landing/[^/]+/[^/]+)/.+", 1)
    files = files.select("path", "size", "modified", folder.alias("folder")).where(F.col("folder") != "")
    matched = match_paths(files.select("path"), eligible_experiments(cat.current("experiments")))
    j = files.join(matched.select("path", "experiment_pk"), "path", "left")
    return j.groupBy("folder").agg(
        F.count("*").alias("n_files"), F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("bytes"),
        F.count("experiment_pk").alias("n_matched"), F.count_distinct("experiment_pk").alias("n_experiments"),
        F.min("modified").alias("oldest"))


def distinct_landing_ids(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """Per landing center: exact file count and estimated distinct matched
    experiments and owners (HyperLogLog++, relative error ``rsd``)."""
    files = distinct_files(cat.raw("file_inventory"))
    center = F.regexp_extract("path", r"^/lab/landing/([^/]+)/", 1)
    files = files.select("path", "owner", center.alias("center")).where(F.col("center") != "")
    matched = match_paths(files.select("path"), eligible_experiments(cat.current("experiments")))
    j = files.join(matched.select("path", "experiment_pk"), "path", "left")
    return j.groupBy("center").agg(F.count("*").alias("n_files"),
                                   F.approx_count_distinct("experiment_pk", rsd).alias("approx_experiments"),
                                   F.approx_count_distinct("owner", rsd).alias("approx_owners"))


def import_snapshot(cat: Catalog, rows: DataFrame | None = None) -> DataFrame:
    """The current experiments after an import: experiments whose files are
    all fine get their new raw data list and, when they had none, their
    sharded storage directory; every other experiment is unchanged."""
    rows = raw_data_import(cat) if rows is None else rows
    new = register_raw_data(rows).select(F.col("experiment_pk").alias("pk"), F.col("raw_data").alias("_new"))
    e = cat.current("experiments").join(new, "pk", "left")
    raw_type = "array<struct<file_url:string,file_type:string,hash_value:bigint,file_data:string>>"
    new_raw = F.transform("_new", lambda r: F.struct(r["file_url"].alias("file_url"), r["file_type"].alias("file_type"),
                                                     r["hash_value"].alias("hash_value"),
                                                     F.lit(None).cast("string").alias("file_data")))
    imported = F.col("_new").isNotNull()
    out = e.withColumn("raw_data", F.when(imported, new_raw.cast(raw_type)).otherwise(F.col("raw_data"))) \
        .withColumn("storage_url", F.when(imported & F.col("storage_url").isNull(),
                                          storage_dir("experiments", F.col("pk"))).otherwise(F.col("storage_url")))
    return out.select(*cat.current("experiments").columns)


def write_import(cat: Catalog, out_dir: str) -> None:
    """Write the experiments snapshot, the rows of experiments that could not
    be imported (quarantine) and the import summary."""
    rows = raw_data_import(cat)
    import_snapshot(cat, rows).write.mode("overwrite").parquet(f"{out_dir}/experiments")
    bad = rows.groupBy("experiment_pk").agg(F.bool_and("ok").alias("_ok")).where(~F.col("_ok")).select("experiment_pk")
    rows.join(bad, "experiment_pk", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    import_summary(cat, rows).write.mode("overwrite").parquet(f"{out_dir}/summary")
