"""Finding the upstream results a request depends on.

A request is a row with ``request_id``, ``application_pk``, ``targets`` and
``references``. Each dependency of its application names upstream
applications and a result key; candidates are analyses of those
applications that have the request's first target among their targets and
whose member sets fit inside the request's.

Applications form a small table of fixed size, so their specifications are
read once on the driver; the allowed upstream applications of a dependency
then become a literal ``IN`` filter that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortspark.functions.jsonfields import json_object
from cohortspark.operators.common import as_set, empty_long_array, first_target
from cohortspark.sources.catalog import Catalog

RESOLVED_SCHEMA = ("request_id bigint, dep_index int, input_name string, linked boolean, upstream_pk bigint, "
                   "upstream_status string, value string, error string")


def application_specs(cat: Catalog) -> dict[int, Row]:
    """All application rows by key (a fixed-size table of a few dozen rows)."""
    return {r["pk"]: r for r in cat.raw("applications").collect()}


def allowed_upstream(apps: dict[int, Row], dep: Row) -> list[int]:
    """Upstream applications a dependency accepts: by key when given, else by
    name and (unless null or ``latest``) version; and by assembly when one is
    named."""
    out = []
    for pk, a in apps.items():
        if dep["app_pk"] is not None:
            ok = pk == dep["app_pk"]
        else:
            ok = a["name"] == dep["app_name"] and (
                dep["app_version"] in (None, "latest") or a["version"] == dep["app_version"])
        if ok and dep["app_assembly"] is not None:
            ok = a["assembly"] is not None and a["assembly"]["name"] == dep["app_assembly"]
        if ok:
            out.append(pk)
    return sorted(out)


def contained(cand_t, cand_r, t, r):
    """Candidate members fit in the request: targets a subset of the
    request's (when it has any), references likewise."""
    return (((F.size(t) == 0) | (F.size(F.array_except(cand_t, t)) == 0))
            & ((F.size(r) == 0) | (F.size(F.array_except(cand_r, r)) == 0)))


def candidates(requests: DataFrame, analyses: DataFrame, upstream_apps: list[int], result_key: str) -> DataFrame:
    """Every (request, candidate) whose application is allowed and whose
    member sets fit in the request's. The join key is the request's first
    target against each distinct target of the candidate. The key
    ``storage_url`` means the candidate's own directory, not a result.
    Where requests have a column ``upstream``, the analyses it lists must all
    be among those the candidate was built from."""
    named = F.col("upstream") if "upstream" in requests.columns else F.lit(None)
    req = requests.select("request_id", first_target(F.col("targets")).alias("e"),
                          as_set(F.col("targets")).alias("T"), as_set(F.col("references")).alias("R"),
                          as_set(named.cast("array<bigint>")).alias("U")).where(F.col("e").isNotNull())
    if result_key == "storage_url":
        value, has_key = F.col("storage_url"), F.col("storage_url").isNotNull()
    else:
        m = json_object(F.col("results"))
        value, has_key = F.try_element_at(m, F.lit(result_key)), F.coalesce(F.map_contains_key(m, F.lit(result_key)), F.lit(False))
    cands = analyses.where(F.col("application_pk").isin(*upstream_apps)).select(
        F.col("pk").alias("candidate_pk"), F.col("status").alias("candidate_status"),
        has_key.alias("has_key"), value.alias("value"),
        as_set(F.col("targets")).alias("cT"), as_set(F.col("references")).alias("cR"), as_set(F.col("upstream")).alias("cU"),
        F.explode(F.array_distinct("targets")).alias("e"))
    j = req.join(cands, "e")
    return j.where(contained(F.col("cT"), F.col("cR"), F.col("T"), F.col("R")) & (F.size(F.array_except("U", "cU")) == 0)).select(
        "request_id", "candidate_pk", "candidate_status", "has_key", "value")


def choose(matches: DataFrame, requests: DataFrame, dep: Row, dep_index: int) -> DataFrame:
    """Reduce a dependency's candidates to one per request.

    With version ``latest`` the highest key wins; otherwise two or more is
    ``ambiguous``. The chosen one must then have the result key
    (``missing_key``) and an allowed status (``bad_status``); an older
    success is never used instead. No candidate gives ``none``.
    """
    per = matches.groupBy("request_id").agg(
        F.max(F.struct("candidate_pk", "candidate_status", "has_key", "value")).alias("c"), F.count("*").alias("n"))
    j = requests.select("request_id").join(per, "request_id", "left")
    latest = dep["app_version"] == "latest"
    statuses = list(dep["statuses"]) if dep["statuses"] is not None else ["SUCCEEDED"]
    ambiguous = F.lit(False) if latest else (F.col("n") > 1)
    error = (F.when(F.col("c").isNull(), "none").when(ambiguous, "ambiguous")
             .when(~F.col("c.has_key"), "missing_key")
             .when(~F.coalesce(F.col("c.candidate_status").isin(*statuses), F.lit(False)), "bad_status"))
    return j.select("request_id", F.lit(dep_index).alias("dep_index"), F.lit(dep["input_name"]).alias("input_name"),
                    F.lit(bool(dep["linked"])).alias("linked"),
                    F.when(~ambiguous, F.col("c.candidate_pk")).alias("upstream_pk"),
                    F.col("c.candidate_status").alias("upstream_status"),
                    F.when(error.isNull(), F.col("c.value")).alias("value"), error.alias("error"))


def resolve(cat: Catalog, requests: DataFrame, application_pk: int, dep_indexes=None,
            apps: dict[int, Row] | None = None) -> DataFrame:
    """Resolve the dependencies of one application's requests: one row per
    (request, dependency)."""
    apps = application_specs(cat) if apps is None else apps
    deps = list(apps[application_pk]["dependencies"] or [])
    out = None
    analyses = cat.current("analyses")
    for i, dep in enumerate(deps):
        if dep_indexes is not None and i not in dep_indexes:
            continue
        m = candidates(requests, analyses, allowed_upstream(apps, dep), dep["result_key"])
        part = choose(m, requests, dep, i)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return cat.spark.createDataFrame([], RESOLVED_SCHEMA)
    return out


def analysis_requests(cat: Catalog, application_pk: int) -> DataFrame:
    a = cat.current("analyses").where((F.col("application_pk") == application_pk)
                                      & (F.size(F.coalesce("targets", empty_long_array())) > 0))
    return a.select(F.col("pk").alias("request_id"), "application_pk", "targets", "references")


def match_results(cat: Catalog, application_pk: int = 6) -> DataFrame:
    """Upstream candidates of each request of an application's first
    dependency, by application, assembly and member-set containment."""
    apps = application_specs(cat)
    dep = apps[application_pk]["dependencies"][0]
    m = candidates(analysis_requests(cat, application_pk), cat.current("analyses"), allowed_upstream(apps, dep),
                   dep["result_key"])
    return m.select(F.col("request_id").alias("request_pk"), "candidate_pk", "candidate_status", "has_key")


def single_result(cat: Catalog, application_pk: int = 6) -> DataFrame:
    """The one upstream result each request will use, or why it cannot."""
    r = resolve(cat, analysis_requests(cat, application_pk), application_pk, dep_indexes={0})
    return r.select(F.col("request_id").alias("request_pk"), "upstream_pk", "value", "error")


def json_text(c):
    """Text of a JSON value: a string's own text, other values compact JSON."""
    return F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string")["v"]


def named_inputs(entries):
    """(JSON object, error) of (input_name, value) entries. An input without a name or with a
    name given twice is its request's error, and gives no object."""
    names = F.transform(entries, lambda x: x["input_name"])
    error = (F.when(F.exists(names, lambda n: n.isNull()), "unnamed_input")
             .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_input"))
    usable = F.when(error.isNull(), F.array_sort(entries)).otherwise(F.slice(entries, 1, 0))
    return F.when(error.isNull(), F.to_json(F.map_from_entries(usable))), error


def assemble_inputs(requests: DataFrame, resolved: DataFrame, app: Row) -> DataFrame:
    """Inputs per request: dependency values, then declared defaults for the
    rest; a required input left without a value is ``missing_input``. Any
    dependency error comes first, in declaration order."""
    per = resolved.groupBy("request_id").agg(
        F.min(F.when(F.col("error").isNotNull(), F.struct("dep_index", "error"))).alias("first_error"),
        F.collect_list(F.when(F.col("error").isNull(), F.struct("input_name", "value"))).alias("kvs"),
        F.array_sort(F.collect_set(F.when(F.col("linked") & F.col("error").isNull(), F.col("upstream_pk"))))
        .alias("upstream"))
    j = requests.select("request_id").join(per, "request_id", "left")
    kvs = F.coalesce(F.col("kvs"), F.array().cast("array<struct<input_name:string,value:string>>"))
    given = F.transform(kvs, lambda x: x["input_name"])
    extra, missing = [], F.lit(False)
    for spec in app["inputs"] or []:
        absent = ~F.array_contains(given, F.lit(spec["name"]))
        value = json_text(F.lit(spec["default_value"])) if spec["default_value"] is not None else F.lit(None)
        extra.append(F.when(absent, F.struct(F.lit(spec["name"]).alias("input_name"),
                                             value.cast("string").alias("value"))))
        if spec["required"] and spec["default_value"] is None:
            missing = missing | absent
    entries = F.concat(kvs, F.array_compact(F.array(*extra))) if extra else kvs
    inputs, unclear = named_inputs(entries)
    error = F.when(F.col("first_error").isNotNull(), F.col("first_error.error")).when(unclear.isNotNull(), unclear) \
        .when(missing, F.lit("missing_input"))
    return j.select("request_id", F.when(error.isNull(), inputs).alias("inputs"),
                    F.when(error.isNull(), F.coalesce("upstream", empty_long_array())).alias("upstream"),
                    error.alias("error"))


def resolve_dependencies(cat: Catalog, application_pks=(6, 7)) -> DataFrame:
    """Named inputs and linked upstream keys of each request, or its error."""
    apps = application_specs(cat)
    out = None
    for pk in application_pks:
        requests = analysis_requests(cat, pk)
        part = assemble_inputs(requests, resolve(cat, requests, pk, apps=apps), apps[pk])
        out = part if out is None else out.unionByName(part)
    return out.select(F.col("request_id").alias("request_pk"), "inputs", "upstream", "error")


def derived_results(cat: Catalog, source: str = "ALIGN_DNA", derived: str = "CALL_SNV") -> DataFrame:
    """Analyses of ``derived`` applications built on each analysis of
    ``source`` ones and run on its first target, with their directory; a run
    that has not succeeded gives ``bad_status`` instead."""
    apps = application_specs(cat)
    a = cat.current("analyses")

    def of(name: str) -> DataFrame:
        return a.where(F.col("application_pk").isin(*[pk for pk, app in apps.items() if app["name"] == name]))

    made = of(source).select(F.col("pk").alias("alignment_pk"), first_target(F.col("targets")).alias("e"))
    runs = of(derived).select(F.col("pk").alias("analysis_pk"), "status", "storage_url", "targets",
                              F.explode(F.array_distinct("upstream")).alias("alignment_pk"))
    ok = F.coalesce(F.col("status") == "SUCCEEDED", F.lit(False))
    return made.join(runs, "alignment_pk").where(F.array_contains("targets", F.col("e"))).select(
        "alignment_pk", "analysis_pk", F.when(ok, F.col("storage_url")).alias("storage_url"),
        F.when(~ok, "bad_status").alias("error"))


def reanalysis_plan(cat: Catalog) -> DataFrame:
    """Whether each succeeded analysis still rests on the upstream analyses
    it would use today: current, replaced by a newer run of the same request,
    to redo, or blocked when an upstream can't be resolved."""
    apps = application_specs(cat)
    a = cat.current("analyses").withColumn("_t", as_set(F.col("targets"))).withColumn("_r", as_set(F.col("references")))
    newer = a.select("application_pk", "_t", "_r", F.explode("upstream").alias("expected_pk")).distinct().withColumn("_again", F.lit(True))
    subjects = a.where((F.col("status") == "SUCCEEDED") & (F.size("_t") > 0)).withColumnRenamed("pk", "request_id")
    requests = subjects.drop("upstream")  # what an analysis rests on is no wish of its request
    found = cat.spark.createDataFrame([], RESOLVED_SCHEMA)
    for pk, app in apps.items():
        linked = {i for i, dep in enumerate(app["dependencies"] or []) if dep["linked"]}
        if linked:
            found = found.unionByName(resolve(cat, requests.where(F.col("application_pk") == pk), pk, linked, apps))
    expected = F.when(F.col("error").isNull(), F.col("upstream_pk"))
    j = found.select("request_id", "input_name", expected.alias("expected_pk")) \
        .join(subjects.select("request_id", "application_pk", "_t", "_r", "upstream"), "request_id") \
        .join(newer, ["application_pk", "_t", "_r", "expected_pk"], "left")
    state = (F.when(F.col("expected_pk").isNull(), "blocked").when(F.array_contains("upstream", F.col("expected_pk")), "current")
             .when(F.col("_again"), "replaced").otherwise("redo"))
    return j.select(F.col("request_id").alias("analysis_pk"), "input_name", "expected_pk", state.alias("state"))
