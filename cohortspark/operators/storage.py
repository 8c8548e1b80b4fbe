"""Storage directories: paths, sizes, result files, links and trash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_object
from cohortspark.functions.paths import ancestors_nonempty, base_name, dir_name, glob_regex, glob_regex_literal, shard, storage_dir
from cohortspark.operators.intake import distinct_files
from cohortspark.sources.catalog import Catalog

ENDPOINTS = ("experiments", "analyses")


def assign_storage_paths(cat: Catalog) -> DataFrame:
    """Sharded storage directories for records that lack one."""
    out = None
    for endpoint in ENDPOINTS:
        part = cat.current(endpoint).where(F.col("storage_url").isNull()).select(
            F.lit(endpoint).alias("endpoint"), "pk", storage_dir(endpoint, F.col("pk")).alias("storage_url"))
        out = part if out is None else out.unionByName(part)
    return out


def directory_totals(inventory: DataFrame) -> DataFrame:
    """Bytes and file count below every directory that holds a file.

    Each file is credited to all its ancestor directories and summed per
    directory; the partial sums are combined map-side, so a directory with a
    huge number of files costs no more than a small one after the first stage.
    """
    files = distinct_files(inventory)
    up = files.select(F.explode(ancestors_nonempty(F.col("path"))).alias("dir"), F.coalesce("size", F.lit(0)).alias("size"))
    return up.groupBy("dir").agg(F.sum("size").cast("long").alias("bytes"), F.count("*").alias("n_files"))


# A directory above more files than this is matched with them by broadcast.
BUSY_FILES = 100_000


def files_below(files: DataFrame, dirs: DataFrame, n_files: Column | int = 1) -> DataFrame:
    """Each file (``path``) with every row of ``dirs`` whose directory (``dir``) is above it.

    Directories near the root are above most files, and a join on them would gather
    those in one task. As each is above many files there can only be few, so these
    are sent to the files; all others are joined by directory. A row of ``files`` may also
    be a whole folder, its path ending in a slash, that holds ``n_files``."""
    above = files.withColumn("dir", F.explode(ancestors_nonempty(F.col("path"))))
    held = files.groupBy(F.concat(dir_name(F.col("path")), F.lit("/")).alias("parent")).agg(F.sum(F.lit(n_files)).alias("count"))
    busy = F.broadcast(held.select("count", F.explode(ancestors_nonempty(F.col("parent"))).alias("dir"))
                       .groupBy("dir").agg(F.sum("count").alias("n")).where(F.col("n") > BUSY_FILES).select("dir"))
    near_root = F.broadcast(dirs.join(busy, "dir", "left_semi"))
    return above.join(busy, "dir", "left_anti").join(dirs, "dir").unionByName(above.join(near_root, "dir"))


def record_dirs(cat: Catalog) -> DataFrame:
    out = None
    for endpoint in ENDPOINTS:
        part = cat.current(endpoint).where(F.col("storage_url").isNotNull() & (F.col("storage_url") != "")) \
            .select(F.lit(endpoint).alias("endpoint"), "pk", "storage_url")
        out = part if out is None else out.unionByName(part)
    return out


def storage_usage(cat: Catalog) -> DataFrame:
    """Bytes and files of kind file below each record's storage directory."""
    totals = directory_totals(cat.raw("file_inventory"))
    j = record_dirs(cat).join(totals, record_dirs(cat)["storage_url"] == totals["dir"], "left")
    return j.select("endpoint", "pk", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"))


def orphan_storage(cat: Catalog) -> DataFrame:
    """Storage directories that no current record owns, with their bytes.
    ``pk`` is null for a folder whose number is too large for a key."""
    inv = cat.raw("file_inventory")
    pattern = r"^/data/(experiments|analyses)/[0-9]{2}/[0-9]{2}/([0-9]+)$"
    dirs = inv.where((F.col("kind") == "dir") & F.col("path").rlike(pattern)).select(
        "path", F.regexp_extract("path", pattern, 1).alias("endpoint"),
        F.regexp_extract("path", pattern, 2).try_cast("long").alias("pk")).dropDuplicates(["path"])
    owned = record_dirs(cat).select("endpoint", F.col("storage_url").alias("path"))
    orphans = dirs.join(owned, ["endpoint", "path"], "left_anti")
    totals = directory_totals(inv)
    j = orphans.join(totals, orphans["path"] == totals["dir"], "left")
    return j.select("path", "endpoint", "pk", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"))


def list_paths(cat: Catalog, pattern: str | None = "*.vcf.gz") -> DataFrame:
    """Analysis storage directories, or the entries directly in them whose
    name matches a glob (``*`` does not cross ``/``)."""
    a = cat.current("analyses").where(F.col("storage_url").isNotNull() & (F.col("storage_url") != "")) \
        .select(F.col("pk").alias("analysis_pk"), "storage_url")
    if pattern is None:
        return a.select("analysis_pk", F.col("storage_url").alias("path"), F.lit("dir").alias("kind"))
    inv = cat.raw("file_inventory").dropDuplicates(["path"]).select(
        "path", "kind", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("parent"))
    j = inv.join(a, inv["parent"] == a["storage_url"])
    return j.where(base_name(F.col("path")).rlike(glob_regex_literal(pattern))).select("analysis_pk", "path", "kind")


def analysis_level(project_pk, individual_pk):
    return F.when(project_pk.isNotNull(), "project").when(individual_pk.isNotNull(), "individual").otherwise("analysis")


def declared_results(cat: Catalog) -> DataFrame:
    """Declared result entries per application, one row each."""
    apps = cat.raw("applications")
    return apps.select(F.col("pk").alias("application_pk"), F.explode("results").alias("r")).select(
        "application_pk", "r.*")


def newest_matching_file(cat: Catalog) -> DataFrame:
    """For each declared result pattern of each analysis, the newest file at
    any depth below its directory whose name matches and whose relative path
    lacks the excluded text; ties go to the smallest path."""
    a = cat.current("analyses").where(F.col("storage_url").isNotNull() & (F.col("storage_url") != ""))
    a = a.select(F.col("pk").alias("analysis_pk"), "application_pk", "storage_url",
                 analysis_level(F.col("project_pk"), F.col("individual_pk")).alias("level"))
    specs = F.broadcast(declared_results(cat).where(F.col("pattern").isNotNull())
                        .select("application_pk", "level", "result_key", "pattern", "exclude", "optional"))
    wanted = a.join(specs, ["application_pk", "level"])
    # A few declared patterns: only files with a fitting name are carried up to their directories.
    patterns = [r[0] for r in declared_results(cat).where("pattern is not null").select("pattern").distinct().collect()]
    fits = F.lit(False)
    for p in patterns:
        fits = fits | F.regexp_like(F.substring_index("path", "/", -1), glob_regex(F.lit(p), ".*"))
    files = distinct_files(cat.raw("file_inventory")).where(fits).select("path", "modified")
    j = files_below(files, wanted.withColumn("dir", F.col("storage_url")))
    rel = F.substr("path", F.length("storage_url") + 2)
    ok = F.expr("regexp_like(substring_index(path, '/', -1), _re)") & (
        F.col("exclude").isNull() | ~F.contains(rel, F.coalesce("exclude", F.lit(""))))
    hits = j.withColumn("_re", glob_regex(F.col("pattern"), ".*")).where(ok)
    best = hits.groupBy("analysis_pk", "result_key").agg(
        F.min(F.struct((-F.unix_micros("modified")).alias("age"), "path")).alias("b"))
    out = wanted.join(best, ["analysis_pk", "result_key"], "left")
    err = F.when(F.col("b").isNull() & ~F.coalesce("optional", F.lit(False)), F.lit("missing"))
    return out.select("analysis_pk", "result_key", F.col("b.path").alias("path"), err.alias("error"))


def check_paths(cat: Catalog) -> DataFrame:
    """Path-valued results of succeeded analyses that are missing, a
    directory, a link, or an empty file."""
    a = cat.current("analyses").where(F.col("status") == "SUCCEEDED")
    entries = a.select(F.col("pk").alias("analysis_pk"),
                       F.explode(F.from_json("results", "map<string,string>")).alias("result_key", "path"))
    # Only JSON strings starting with a slash are paths; from_json gives
    # arrays and objects as their JSON text, which never starts with one.
    entries = entries.where(F.col("path").startswith("/"))
    inv = cat.raw("file_inventory").dropDuplicates(["path"]).select("path", "kind", "size")
    j = entries.join(inv, "path", "left")
    problem = (F.when(F.col("kind").isNull(), "missing").when(F.col("kind") == "dir", "directory")
               .when(F.col("kind") == "link", "link")
               .when(F.coalesce("size", F.lit(0)) == 0, "empty"))
    return j.select("analysis_pk", "result_key", "path", problem.alias("problem")).where(F.col("problem").isNotNull())


# Index files that must sit beside a genome sequence, by suffix.
GENOME_INDEX_SUFFIXES = ["fai", "amb", "ann", "bwt", "pac", "sa", "dict"]


def latest_resources(cat: Catalog) -> DataFrame:
    """Resources with one row per (model, owner, data_id): the latest registered."""
    from cohortspark.sources.catalog import latest_per_key
    return latest_per_key(cat.raw("resources"), ["model", "owner", "data_id"], order="registered")


def check_genome_indexes(cat: Catalog) -> DataFrame:
    """Genome sequences whose file or index companions are not on disk."""
    genomes = latest_resources(cat).where((F.col("model") == "assemblies") & (F.col("data_id") == "genome_fasta"))
    wanted = genomes.select(F.col("owner").alias("assembly"), "url",
                            F.explode(F.array(F.lit(""), *[F.lit(s) for s in GENOME_INDEX_SUFFIXES])).alias("suffix"))
    wanted = wanted.select("assembly", "suffix", F.when(F.col("suffix") == "", F.col("url"))
                           .otherwise(F.concat("url", F.lit("."), "suffix")).alias("path"))
    present = cat.raw("file_inventory").where(F.col("kind") == "file").select("path")
    return wanted.join(present, "path", "left_anti").select("assembly", "suffix", "path")


def link_index(cat: Catalog) -> DataFrame:
    """Browse links: project folders to experiments, and targets and owning
    projects to succeeded analyses."""
    projects = cat.raw("projects").where(F.col("storage_url").isNotNull()) \
        .select(F.col("pk").alias("project_pk"), F.col("storage_url").alias("p_url"))
    e = cat.current("experiments").where(F.col("storage_url").isNotNull())
    exp_links = (e.select("system_id", "storage_url", F.explode(F.array_distinct("project_pks")).alias("project_pk"))
                 .join(projects, "project_pk")
                 .select(F.concat("p_url", F.lit("/experiments/"), "system_id").alias("link_path"),
                         F.col("storage_url").alias("target_path"), F.lit("experiment").alias("kind")))
    apps = F.broadcast(cat.raw("applications").select(F.col("pk").alias("application_pk"), "name", "version"))
    a = cat.current("analyses").where((F.col("status") == "SUCCEEDED") & F.col("storage_url").isNotNull())
    a = a.join(apps, "application_pk").withColumn(
        "label", F.regexp_replace(F.lower(F.concat_ws("__", "name", "version", F.col("pk").cast("string"))), " ", "_"))
    targets = a.select("label", F.col("storage_url").alias("a_url"),
                       F.explode(F.array_distinct("targets")).alias("experiment_pk"))
    exp_dirs = e.select(F.col("pk").alias("experiment_pk"), F.col("storage_url").alias("t_url"))
    target_links = targets.join(exp_dirs, "experiment_pk").select(
        F.concat("t_url", F.lit("/analyses/"), "label").alias("link_path"), F.col("a_url").alias("target_path"),
        F.lit("target").alias("kind"))
    project_links = a.join(projects, "project_pk").select(
        F.concat("p_url", F.lit("/analyses/"), "label").alias("link_path"), F.col("storage_url").alias("target_path"),
        F.lit("project").alias("kind"))
    links = exp_links.unionByName(target_links).unionByName(project_links)
    return links.groupBy("link_path").agg(F.min(F.struct("target_path", "kind")).alias("l")).select(
        "link_path", "l.target_path", "l.kind")


def trash_manifest(cat: Catalog, user: str = "analyst01", when: str = "2027-01-01T00:00:00+00:00") -> DataFrame:
    """Output directories of failed analyses and where they go in the user's
    trash. Succeeded analyses are never listed."""
    a = cat.current("analyses").where((F.col("status") == "FAILED") & (F.col("status") != "SUCCEEDED"))
    dirs = cat.raw("file_inventory").where(F.col("kind") == "dir").select(F.col("path").alias("storage_url")).distinct()
    kept = a.join(dirs, "storage_url", "left_semi")
    trash = F.concat(F.lit(f"/data/.analyses_trash/{user}/"), shard(F.col("pk")),
                     F.lit("/primary_key_"), F.col("pk").cast("string"), F.lit(f"__date_{when}"))
    return kept.select("pk", "storage_url", trash.alias("trash_path"))


def file_size_quantiles(cat: Catalog, accuracy: int = 10000) -> DataFrame:
    """Per storage area: exact count and total, and approximate median and
    95th percentile of file sizes (rank error about 1/accuracy)."""
    files = distinct_files(cat.raw("file_inventory")).where(F.col("size").isNotNull())
    area = F.regexp_extract("path", r"^(/[^/]+/[^/]+)", 1)
    g = files.groupBy(area.alias("area")).agg(
        F.count("*").alias("n"), F.sum("size").cast("long").alias("total_bytes"),
        F.percentile_approx("size", [0.5, 0.95], accuracy).alias("q"))
    return g.select("area", "n", "total_bytes", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95"))


def resolve_bams(cat: Catalog, assembly: str = "HGA1") -> DataFrame:
    """Each experiment's alignment for an assembly: one distinct url, or
    ``missing`` / ``ambiguous``."""
    e = cat.current("experiments")
    urls = F.array_distinct(F.transform(F.filter(F.coalesce("bam_files", F.array()), lambda b: b["assembly"] == assembly),
                                        lambda b: b["url"]))
    e = e.select(F.col("pk").alias("experiment_pk"), urls.alias("u"))
    return e.select("experiment_pk", F.when(F.size("u") == 1, F.col("u")[0]).alias("url"),
                    F.when(F.size("u") == 0, "missing").when(F.size("u") > 1, "ambiguous").alias("error"))


BED_TYPES = ["targets", "baits"]


def resolve_beds(cat: Catalog) -> DataFrame:
    """Targets and baits BED files of every technique in use, with no
    assembly named: one registered assembly gives its url."""
    slugs = cat.current("experiments").select(F.col("technique.slug").alias("technique_slug")).distinct() \
        .where(F.col("technique_slug").isNotNull())
    wanted = slugs.select("technique_slug", F.explode(F.array(*[F.lit(b) for b in BED_TYPES])).alias("bed_type"))
    res = latest_resources(cat).where(F.col("model") == "techniques")
    cands = res.select(F.col("owner").alias("technique_slug"), "url", "data_id", F.explode(
        F.array(*[F.lit(b) for b in BED_TYPES])).alias("bed_type")).where(
        F.col("data_id").endswith(F.concat(F.lit("_"), F.col("bed_type"), F.lit("_bedfile"))))
    per = cands.groupBy("technique_slug", "bed_type").agg(F.count("*").alias("n"), F.min("url").alias("u"))
    j = wanted.join(F.broadcast(per), ["technique_slug", "bed_type"], "left")
    return j.select("technique_slug", "bed_type", F.when(F.col("n") == 1, F.col("u")).alias("url"),
                    F.when(F.col("n").isNull(), "missing").when(F.col("n") > 1, "ambiguous").alias("error"))


def resolve_references(cat: Catalog, data_id: str = "genome_fasta") -> DataFrame:
    """The named resource of each assembly used by an application."""
    names = cat.raw("applications").select(F.col("assembly.name").alias("assembly")).distinct() \
        .where(F.col("assembly").isNotNull())
    res = latest_resources(cat).where((F.col("model") == "assemblies") & (F.col("data_id") == data_id)) \
        .select(F.col("owner").alias("assembly"), "url")
    j = names.join(F.broadcast(res), "assembly", "left")
    return j.select("assembly", "url", F.when(F.col("url").isNull(), "missing").alias("error"))


RECLAIMABLE = ["failed", "leftover", "orphan"]


def stored_files(cat: Catalog) -> DataFrame:
    """Every file in analysis storage with its owner, size and class. It belongs to the
    analysis with the longest directory above it (then the lowest key). First that fits:
    in_use (raw data, an alignment or a result), orphan (no analysis), failed, leftover
    (of a succeeded analysis) or active."""
    inventory, in_storage = cat.raw("file_inventory"), F.col("path").startswith("/data/analyses/")
    # Up to its last slash, a path is the same for all files of a folder, and so is their analysis.
    # Folders of more than BUSY_FILES are joined with their files in parts, so that these do not meet in one task.
    folder = F.substr("path", F.lit(1), F.length("path") - F.length(base_name(F.col("path"))))
    files = distinct_files(inventory).where(in_storage).select("path", "owner", "size")
    # A folder is never null, but the joins below would add this filter to some uses only, and Spark would shuffle folders again.
    folders = inventory.where((F.col("kind") == "file") & in_storage & folder.isNotNull()).groupBy(folder.alias("path")).agg(
        F.count("*").alias("n_files"))
    parts = F.ceil(F.col("n_files") / BUSY_FILES)
    crowded = F.broadcast(folders.where(F.col("n_files") > BUSY_FILES).select(F.col("path").alias("folder"), parts.alias("parts")))
    a, e = cat.current("analyses"), cat.current("experiments")
    dirs = a.where("storage_url != ''").groupBy(F.col("storage_url").alias("dir")).agg(F.min(F.struct("pk", "status")).alias("first"))
    owners = files_below(folders, dirs, F.col("n_files")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .groupBy(F.col("path").alias("folder"), "part").agg(
            F.min(F.struct((-F.length("dir")).alias("length"), "first.pk", "first.status")).alias("analysis"))
    results = a.where("status = 'SUCCEEDED'").select(F.explode(json_object(F.col("results"))).alias("key", "path")).select("path")
    used = e.select(F.explode("raw_data.file_url").alias("path")).union(e.select(F.explode("bam_files.url"))).union(results) \
        .where(F.col("path").startswith("/data/analyses/")).distinct().withColumn("used", F.lit(True))
    status = F.col("analysis.status")
    group = (F.when(F.col("used"), "in_use").when(F.col("analysis").isNull(), "orphan")
             .when(status.isin("FAILED", "REJECTED"), "failed").when(status == "SUCCEEDED", "leftover").otherwise("active"))
    dealt = files.join(used, "path", "left").withColumn("folder", folder).join(crowded, "folder", "left") \
        .withColumn("part", F.pmod(F.xxhash64("path"), F.coalesce("parts", F.lit(1))))
    return dealt.join(owners, ["folder", "part"], "left").select("path", "owner", "size", group.alias("class"))


def storage_reclaim(cat: Catalog) -> DataFrame:
    """Files and bytes of each owner by class; every file counts once."""
    return stored_files(cat).groupBy("owner", "class").agg(
        F.count("*").alias("n_files"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes"))


def write_reclaim_list(files: DataFrame, out_dir: str) -> None:
    """The files of ``stored_files`` that could be freed."""
    files.where(F.col("class").isin(RECLAIMABLE)).write.mode("overwrite").partitionBy("class").parquet(out_dir)
