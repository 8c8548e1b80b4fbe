"""User extension points: application logic, validation rules, input
providers, file classifiers and on-demand handlers.

User logic is either a Column/DataFrame function, which stays inside the
JVM plan, or a plain Python function run per row in ``mapInPandas`` with
per-row error capture, so one failure never stops the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.filetypes import classify_path
from cohortspark.operators.common import empty_long_array
from cohortspark.operators.events import retry_signals
from cohortspark.operators.results import application_specs, json_text, named_inputs
from cohortspark.operators.validate import rule_table
from cohortspark.operators.work import classify_work
from cohortspark.sources.catalog import Catalog, latest_per_key

RESULT_SCHEMA = "analysis_pk long, result_key string, value string, status string, error string"


def apply_application(work: DataFrame, logic: Callable[[dict], tuple[dict, str]]) -> DataFrame:
    """Run ``logic(row) -> (results, status)`` on every analysis row; one row
    per result, or a single FAILED row with the error when the logic raises."""

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                try:
                    results, status = logic(rec)
                    for k, v in sorted(results.items()):
                        out.append((rec["analysis_pk"], k, None if v is None else str(v), status, None))
                    if not results:
                        out.append((rec["analysis_pk"], None, None, status, None))
                except Exception as exc:  # the failure is the row's outcome
                    out.append((rec["analysis_pk"], None, None, "FAILED", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["analysis_pk", "result_key", "value", "status", "error"])

    return work.mapInPandas(run, RESULT_SCHEMA)


def builtin_logic(rec: dict) -> tuple[dict, str]:
    """Example application logic: the script and log paths every run has,
    under the analysis directory; an analysis without one cannot run."""
    root = rec.get("storage_url")
    if not root:
        raise ValueError("analysis has no storage directory")
    return ({"command_script": f"{root}/head_job.sh", "command_log": f"{root}/head_job.log",
             "command_err": f"{root}/head_job.err"}, "FINISHED")


def runnable_work(cat: Catalog, commit: bool = True, force: bool = False, restart: bool = False,
                  user: str = "analyst01") -> DataFrame:
    """Analyses a run would execute (run, restage or wipe_and_run)."""
    w = classify_work(cat, commit, force, restart, user).where(F.col("outcome").isin("run", "restage", "wipe_and_run"))
    a = cat.current("analyses").select(F.col("pk").alias("analysis_pk"), "storage_url", "targets")
    return w.join(a, "analysis_pk").select("analysis_pk", "application_pk", "storage_url", "targets")


def custom_validation(cat: Catalog, requests: DataFrame, user_rules: dict[str, Callable[[], Column]]) -> DataFrame:
    """Built-in rules of each application in order, then the user rules in
    the given order; the first failing rule is the reason. A user rule is a
    Column that is true when the request fails, over the request row
    (``targets``, ``references``, ``application_pk``) and the rule table's
    columns."""
    t = rule_table(cat, requests).join(requests.select("request_id", "targets", "references"), "request_id")
    names = list(user_rules)
    user_fail = F.array(*[F.when(F.coalesce(user_rules[n](), F.lit(True)), F.lit(n)) for n in names]) if names else \
        F.array().cast("array<string>")
    failing = F.concat(F.col("failing"), F.array_compact(user_fail))
    return t.select("request_id", "application_pk", F.try_element_at(failing, F.lit(1)).alias("first_rule"),
                    F.size(failing).cast("long").alias("n_failed"))


def custom_inputs(cat: Catalog, requests: DataFrame,
                  provider: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For applications without declared dependencies, ``provider(requests)``
    returns (request_id, input_name, value, upstream_pk) rows; declared
    defaults fill absent inputs and a required input left empty is
    ``missing_input``. A request that is given an input twice, or one without a
    name, gets an error; the others are not affected."""
    apps = application_specs(cat)
    free = [pk for pk, a in apps.items() if not (a["dependencies"] or [])]
    req = requests.where(F.col("application_pk").isin(*free))
    given = provider(req)
    per = given.groupBy("request_id").agg(
        F.collect_list(F.struct("input_name", "value")).alias("kvs"),
        F.array_sort(F.collect_set("upstream_pk")).alias("upstream"))
    specs = cat.raw("applications").select(F.col("pk").alias("application_pk"), "inputs")
    j = req.select("request_id", "application_pk").join(per, "request_id", "left").join(F.broadcast(specs),
                                                                                         "application_pk", "left")
    kvs = F.coalesce("kvs", F.array().cast("array<struct<input_name:string,value:string>>"))
    names = F.transform(kvs, lambda x: x["input_name"])
    spec = F.coalesce("inputs", F.array().cast("array<struct<name:string,required:boolean,default_value:string>>"))
    absent = F.filter(spec, lambda s: ~F.array_contains(names, s["name"]))
    defaults = F.transform(absent, lambda s: F.struct(s["name"].alias("input_name"),
                                                     json_text(s["default_value"]).alias("value")))
    missing = F.exists(absent, lambda s: F.coalesce(s["required"], F.lit(False)) & s["default_value"].isNull())
    inputs, unclear = named_inputs(F.concat(kvs, defaults))
    return j.select(F.col("request_id").alias("request_pk"), F.when(~missing, inputs).alias("inputs"),
                    F.coalesce("upstream", empty_long_array()).alias("upstream"),
                    F.when(unclear.isNotNull(), unclear).when(missing, F.lit("missing_input")).alias("error"))


def first_target_bam(cat: Catalog) -> Callable[[DataFrame], DataFrame]:
    """Example input provider: the first target's registered BAM for the
    application's assembly, as input ``bam`` with the analysis that made it
    as upstream."""
    assemblies = cat.raw("applications").select(F.col("pk").alias("application_pk"),
                                                F.col("assembly.name").alias("assembly"))
    bams = cat.current("experiments").select(F.col("pk").alias("e"), F.explode("bam_files").alias("b")).select(
        "e", F.col("b.assembly").alias("assembly"), F.col("b.url").alias("url"), F.col("b.analysis_pk").alias("up"))

    def provide(req: DataFrame) -> DataFrame:
        r = req.select("request_id", "application_pk", F.try_element_at("targets", F.lit(1)).alias("e")) \
            .join(F.broadcast(assemblies), "application_pk")
        j = r.join(bams, ["e", "assembly"])
        return j.groupBy("request_id").agg(F.min(F.struct("url", "up")).alias("m")).select(
            "request_id", F.lit("bam").alias("input_name"), F.col("m.url").alias("value"), F.col("m.up").alias("upstream_pk"))

    return provide


def inspect_files(paths: DataFrame, inspectors: list[Callable[[Column], Column]]) -> DataFrame:
    """Several classifiers judge each path; one distinct non-null verdict is
    the type, two or more is ``ambiguous_type``."""
    verdicts = F.array_sort(F.array_distinct(F.array_compact(F.array(*[f(F.col("path")) for f in inspectors]))))
    p = paths.select("path", verdicts.alias("verdicts"))
    return p.select("path", F.when(F.size("verdicts") == 1, F.col("verdicts")[0]).alias("file_type"),
                    F.when(F.size("verdicts") > 1, F.lit("ambiguous_type")).alias("error"), "verdicts")


def builtin_inspector(path: Column) -> Column:
    return classify_path(path)["file_type"]


def index_inspector(path: Column) -> Column:
    """Example user classifier: alignment indexes and variant files, plus
    every gzipped FASTQ as plain FASTQ (which conflicts with read types)."""
    return (F.when(path.endswith(".bai"), F.lit("BAI")).when(path.rlike(r"\.vcf(\.gz)?$"), F.lit("VCF"))
            .when(path.endswith(".fastq.gz"), F.lit("FASTQ")))


HANDLER_SCHEMA = "endpoint string, pk long, handler string, outcome string, error string"


def apply_handlers(records: dict[str, DataFrame],
                   handlers: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Run each named handler on the records of its endpoint. A handler maps
    the records to (pk, error) rows, error null on success; outcomes are
    reported, nothing is kept as a dead letter."""
    out = None
    for name, (endpoint, fn) in handlers.items():
        r = fn(records[endpoint]).select(F.lit(endpoint).alias("endpoint"), "pk", F.lit(name).alias("handler"),
                                         F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("outcome"),
                                         "error")
        out = r if out is None else out.unionByName(r)
    return out


def replay_dead_letters(cat: Catalog, dead: DataFrame,
                        handlers: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """The dead letters left after each named handler ran again on the records it failed on.

    Letters whose record is gone are dropped, and so are those whose handler now
    succeeds. One that fails again keeps its place with the new error and one more failure.
    Letters of handlers that aren't named stay as they are, as do those whose handler
    gives no answer for the record.
    """
    retried = retry_signals(cat, dead).where("action = 'retry'").drop("action")
    key = retried.columns

    def failed_on(name: str, endpoint: str) -> DataFrame:
        letters = retried.where((F.col("handler") == name) & (F.col("target_endpoint") == endpoint))
        return cat.current(endpoint).join(letters.select(F.col("target_id").alias("pk")), "pk", "left_semi")

    left = dead.join(retried, key, "left_semi")
    for name, (endpoint, run) in handlers.items():
        answers = apply_handlers({endpoint: failed_on(name, endpoint)}, {name: (endpoint, run)}).select(
            F.col("endpoint").alias("target_endpoint"), F.col("pk").alias("target_id"), "handler", "outcome", F.col("error").alias("_error"))
        left = left.join(answers, key, "left").where("outcome is null or outcome = 'failed'").select(
            *key, F.coalesce("_error", "error").alias("error"), "ts", (F.col("n_failed") + F.col("_error").isNotNull().cast("int")).alias("n_failed"))
    return left


def storage_dir_handler(inventory: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Example handler: the record's storage directory is listed as a directory."""
    dirs = inventory.where(F.col("kind") == "dir").select(F.col("path").alias("storage_url")).distinct() \
        .withColumn("_ok", F.lit(True))

    def handle(records: DataFrame) -> DataFrame:
        j = records.select("pk", "storage_url").join(dirs, "storage_url", "left")
        return j.select("pk", F.when(F.col("storage_url").isNull(), "no storage directory")
                        .when(F.col("_ok").isNull(), "storage directory not on disk").alias("error"))
    return handle


def raw_files_handler(inventory: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Example handler: every registered raw file of an experiment is on disk."""
    files = inventory.where(F.col("kind") == "file").select(F.col("path").alias("file_url")).distinct() \
        .withColumn("_ok", F.lit(True))

    def handle(records: DataFrame) -> DataFrame:
        f = records.select("pk", F.explode("raw_data.file_url").alias("file_url")).join(files, "file_url", "left")
        bad = f.groupBy("pk").agg(F.count_if(F.col("_ok").isNull()).alias("n"))
        j = records.select("pk").join(bad, "pk", "left")
        return j.select("pk", F.when(F.col("n") > 0, F.concat(F.col("n").cast("string"), F.lit(" raw files missing")))
                        .alias("error"))
    return handle


def annotate_files(files: DataFrame, annotations: DataFrame,
                   hook: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Annotations joined by base name (``{}`` when none), then an optional
    hook Column function of (file_url, annotations JSON) giving new JSON.
    Annotations that are no JSON object count as none, with the error
    ``bad_annotations``."""
    base = F.substring_index("file_url", "/", -1)
    j = files.withColumn("base_name", base).join(annotations, "base_name", "left")
    is_object = F.json_object_keys("annotations").isNotNull()
    ann = F.when(is_object, F.col("annotations")).otherwise("{}")
    if hook is not None:
        ann = hook(F.col("file_url"), ann)
    return j.select("experiment_pk", "file_url", "file_type", ann.alias("file_data"),
                    F.when(F.col("annotations").isNotNull() & ~is_object, "bad_annotations").alias("error"))


def latest_annotations(submitted: DataFrame) -> DataFrame:
    """(base_name, annotations): of each file name the row with the largest pk."""
    return latest_per_key(submitted, "file_name", "pk").select(F.col("file_name").alias("base_name"), "annotations")


def lane_hook(file_url: Column, annotations: Column) -> Column:
    """Example hook: add the sequencing lane found in the file name."""
    lane = F.regexp_extract(file_url, r"_(L[0-9]{3})_", 1)
    m = F.from_json(annotations, "map<string,string>")
    return F.to_json(F.when(lane != "", F.map_concat(F.map_filter(m, lambda k, v: k != "lane"),
                                                     F.create_map(F.lit("lane"), lane))).otherwise(m))

