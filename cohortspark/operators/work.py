"""Work reconciliation: which requested analyses are invalid, already done
or still to run, and the new analyses to create."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.numbering import number_rows
from cohortspark.functions.paths import storage_dir
from cohortspark.operators.common import as_set, empty_long_array, members
from cohortspark.operators.results import resolve
from cohortspark.sources.catalog import Catalog

# Statuses that make a run skip an existing analysis.
SKIP_STATUSES = ["FAILED", "FINISHED", "STARTED", "SUBMITTED", "SUCCEEDED", "REJECTED"]
# Statuses a forced run does not wipe.
FORCE_KEEPS = ["SUCCEEDED", "FINISHED", "REJECTED"]


def existing_matches(requests: DataFrame, analyses: DataFrame) -> DataFrame:
    """Lowest-key analysis answering each request: same application, equal
    target and reference sets (order and repeats ignored) and stored upstream
    containing the request's ``expected_upstream`` (an array).

    The sets are sorted arrays used directly as equi-join keys; the upstream
    test is the residual condition.
    """
    req = requests.select("request_id", "application_pk", as_set(F.col("targets")).alias("T"),
                          as_set(F.col("references")).alias("R"),
                          F.coalesce("expected_upstream", empty_long_array()).alias("want"))
    a = analyses.select(F.col("pk").alias("analysis_pk"), "application_pk", as_set(F.col("targets")).alias("T"),
                        as_set(F.col("references")).alias("R"), F.coalesce("upstream", empty_long_array()).alias("up"),
                        F.col("status").alias("analysis_status"))
    j = req.join(a, ["application_pk", "T", "R"]).where(F.size(F.array_except("want", "up")) == 0)
    return j.groupBy("request_id").agg(F.min(F.struct("analysis_pk", "analysis_status")).alias("m")).select(
        "request_id", "m.analysis_pk", "m.analysis_status")


def call_readiness(cat: Catalog, application_pk: int = 13) -> DataFrame:
    """For each experiment as the sole target of one request of the
    application: invalid (and why), skip (already done) or run (existing or
    new), with the upstream alignment it would use."""
    e = cat.current("experiments")
    requests = e.select(F.col("pk").alias("request_id"), F.lit(application_pk).cast("long").alias("application_pk"),
                        F.array("pk").alias("targets"), empty_long_array().alias("references"))
    up = resolve(cat, requests, application_pk, dep_indexes={0}).select(
        "request_id", "upstream_pk", F.col("error").alias("dep_error"))
    s = cat.current("samples").select(F.col("pk").alias("sample_pk"), F.col("category").alias("sample_category"))
    facts = e.select(F.col("pk").alias("request_id"), "sample_pk", F.col("technique.category").alias("tech_category")) \
        .join(s, "sample_pk", "left").join(up, "request_id", "left")
    invalid = (F.when(F.col("dep_error").isin("none", "ambiguous"), "no_upstream")
               .when(F.col("dep_error") == "missing_key", "missing_result")
               .when(F.col("dep_error") == "bad_status", "upstream_not_succeeded")
               .when(~F.coalesce(F.col("sample_category") == "NORMAL", F.lit(False)), "not_normal")
               .when(~F.coalesce(F.col("tech_category") == "DNA", F.lit(False)), "not_dna"))
    facts = facts.withColumn("invalid", invalid)
    valid = facts.where(F.col("invalid").isNull()).select(
        "request_id", F.lit(application_pk).cast("long").alias("application_pk"), F.array("request_id").alias("targets"),
        empty_long_array().alias("references"), F.array("upstream_pk").alias("expected_upstream"))
    found = existing_matches(valid, cat.current("analyses"))
    j = facts.join(found, "request_id", "left")
    outcome = (F.when(F.col("invalid").isNotNull(), "invalid")
               .when(F.col("analysis_status").isin(*SKIP_STATUSES), "skip").otherwise("run"))
    reason = (F.when(F.col("invalid").isNotNull(), F.col("invalid"))
              .when(F.col("analysis_status").isin(*SKIP_STATUSES), F.col("analysis_status"))
              .when(F.col("analysis_pk").isNotNull(), "existing").otherwise("new"))
    return j.select(F.col("request_id").alias("experiment_pk"), outcome.alias("outcome"), reason.alias("reason"),
                    "upstream_pk", F.when(F.col("invalid").isNull(), F.col("analysis_pk")).alias("analysis_pk"))


def create_analyses(cat: Catalog, readiness: DataFrame | None = None, application_pk: int = 13) -> DataFrame:
    """CREATED analyses for requests that are to run and have no existing
    analysis. Keys continue after the largest stored key, in experiment
    order; numbering is spread over tasks (see ``number_rows``)."""
    readiness = call_readiness(cat, application_pk) if readiness is None else readiness
    new = readiness.where((F.col("outcome") == "run") & (F.col("reason") == "new"))
    # One scalar: the largest key in use.
    top = cat.raw("analyses").agg(F.max("pk")).first()[0] or 0
    numbered = number_rows(new.select("experiment_pk", "upstream_pk"), [], [F.col("experiment_pk")], "_n")
    pk = (F.col("_n") + F.lit(top)).cast("long")
    return numbered.select(pk.alias("pk"), F.lit(application_pk).cast("long").alias("application_pk"),
                           F.array("experiment_pk").alias("targets"), empty_long_array().alias("references"),
                           F.array("upstream_pk").alias("upstream"), F.lit("CREATED").alias("status"),
                           storage_dir("analyses", pk).alias("storage_url"))


def redo_analyses(cat: Catalog, plan: DataFrame) -> DataFrame:
    """CREATED analyses for the requests that a reanalysis plan wants redone.

    Analyses of one request (application, targets and references) give one new
    analysis, linked to all upstream analyses expected today. A request with a
    blocked dependency can't run, so it gives none. The columns are those of ``create_analyses``.
    """
    wanted = plan.groupBy("analysis_pk").agg(
        F.array_sort(F.collect_set("expected_pk")).alias("upstream"), F.count_if(F.col("state") == "redo").alias("_redo"),
        F.count_if(F.col("state") == "blocked").alias("_blocked")).where("_redo > 0 and _blocked = 0")
    a = cat.current("analyses").select(F.col("pk").alias("analysis_pk"), "application_pk", "targets", "references")
    requests = wanted.join(a, "analysis_pk").groupBy("application_pk", as_set(F.col("targets")), as_set(F.col("references"))).agg(
        F.min("analysis_pk").alias("_oldest"), F.min_by(F.struct("targets", "references", "upstream"), "analysis_pk").alias("_like"))
    top = cat.raw("analyses").agg(F.max("pk")).first()[0] or 0
    numbered = number_rows(requests.select("application_pk", "_oldest", "_like.*"), [], ["_oldest"], "_n")
    pk = (F.col("_n") + F.lit(top)).cast("long")
    return numbered.select(pk.alias("pk"), "application_pk", "targets", F.coalesce("references", empty_long_array()).alias("references"),
                           "upstream", F.lit("CREATED").alias("status"), storage_dir("analyses", pk).alias("storage_url"))


def work_outcome(status: Column, protect: Column, ran_by: Column, user: Column, commit, force, restart):
    """The first rule that applies to an existing analysis of a run:
    restage, wipe_and_run, skip (with the status), invalid (other_user) or
    run. ``commit``, ``force`` and ``restart`` may be Columns or booleans;
    force or restart imply commit."""
    commit, force, restart = (F.lit(x) if isinstance(x, bool) else x for x in (commit, force, restart))
    commit = commit | force | restart
    st = F.coalesce(status, F.lit(""))
    rules = [
        (~F.coalesce(protect, F.lit(True)) & commit & (st == "SUCCEEDED"), F.lit("restage"), F.lit(None)),
        (force & ~st.isin(*FORCE_KEEPS), F.lit("wipe_and_run"), F.lit(None)),
        (~(restart & (st == "FAILED")) & st.isin(*SKIP_STATUSES), F.lit("skip"), status),
        (restart & ~F.coalesce(ran_by == user, F.lit(False)), F.lit("invalid"), F.lit("other_user")),
    ]
    outcome, reason = F.when(rules[0][0], rules[0][1]), F.when(rules[0][0], rules[0][2])
    for cond, o, r in rules[1:]:
        outcome, reason = outcome.when(cond, o), reason.when(cond, r)
    return outcome.otherwise(F.lit("run")), reason.otherwise(F.lit(None)).cast("string")


def classify_work(cat: Catalog, commit: bool = True, force: bool = False, restart: bool = True,
                  user: str = "analyst01") -> DataFrame:
    """Label every existing analysis with targets by what a run would do."""
    a = cat.current("analyses").where(F.size(F.coalesce("targets", empty_long_array())) > 0)
    apps = F.broadcast(cat.raw("applications").select(F.col("pk").alias("application_pk"), "protect_results"))
    j = a.join(apps, "application_pk", "left")
    outcome, reason = work_outcome(F.col("status"), F.col("protect_results"), F.col("ran_by"), F.lit(user),
                                   commit, force, restart)
    return j.select(F.col("pk").alias("analysis_pk"), outcome.alias("outcome"), reason.alias("reason"),
                    "application_pk", "status", "protect_results")


def run_summary(cat: Catalog, commit: bool = False, force: bool = False, restart: bool = False,
                user: str = "analyst01") -> DataFrame:
    """Per application: analyses run or staged, skipped and invalid. A dry
    run also counts unprotected successes as runnable."""
    w = classify_work(cat, commit, force, restart, user)
    as_run = F.col("outcome").isin("run", "restage", "wipe_and_run")
    if not (commit or force or restart):
        as_run = as_run | (~F.coalesce("protect_results", F.lit(True)) & (F.col("status") == "SUCCEEDED"))
    w = w.withColumn("_run", as_run)
    return w.groupBy("application_pk").agg(
        F.count_if("_run").alias("n_run"), F.count_if(~F.col("_run") & (F.col("outcome") == "skip")).alias("n_skipped"),
        F.count_if(~F.col("_run") & (F.col("outcome") == "invalid")).alias("n_invalid"), F.count("*").alias("n_total"))


def result_protection(cat: Catalog) -> DataFrame:
    """Outputs are immutable for succeeded, non-merge analyses of
    applications that protect results."""
    apps = F.broadcast(cat.raw("applications").select(F.col("pk").alias("application_pk"), "protect_results"))
    a = cat.current("analyses").join(apps, "application_pk", "left")
    protected = ((F.col("status") == "SUCCEEDED") & F.col("project_pk").isNull() & F.col("individual_pk").isNull()
                 & F.coalesce("protect_results", F.lit(False)))
    return a.select("pk", F.coalesce(protected, F.lit(False)).alias("protected"))


def rerun_queue(cat: Catalog) -> DataFrame:
    """Queued web resume and force requests turned into work decisions."""
    h = cat.raw("hook_attempts").dropDuplicates(["seq"])
    flag = F.when(F.col("handler") == "web.resume_analysis", "restart").when(F.col("handler") == "web.force_analysis",
                                                                            "force")
    q = h.where((F.col("outcome") == "queued") & flag.isNotNull()).select(
        F.col("target_id").alias("analysis_pk"), flag.alias("flag"), "seq", "user")
    q = q.groupBy("analysis_pk", "flag").agg(F.max_by("user", "seq").alias("user"))
    apps = F.broadcast(cat.raw("applications").select(F.col("pk").alias("application_pk"), "protect_results"))
    a = cat.current("analyses").select(F.col("pk").alias("analysis_pk"), "status", "ran_by", "application_pk",
                                       F.lit(True).alias("_found")).join(apps, "application_pk", "left")
    j = q.join(a, "analysis_pk", "left")
    outcome, _ = work_outcome(F.col("status"), F.col("protect_results"), F.col("ran_by"), F.col("user"), True,
                              F.col("flag") == "force", F.col("flag") == "restart")
    return j.select("analysis_pk", "flag", "user",
                    F.when(F.col("_found").isNull(), "gone").otherwise(outcome).alias("outcome"))


def reconcile_individuals(cat: Catalog, application_pk: int = 11) -> DataFrame:
    """One analysis per individual over its DNA tumour experiments: create,
    keep, replace, or error when two are stored."""
    e = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), "sample_pk",
                                          F.col("technique.category").alias("tech_category"))
    s = cat.current("samples").select(F.col("pk").alias("sample_pk"), "individual_pk", "category")
    i = cat.current("individuals").select(F.col("pk").alias("individual_pk"))
    es = e.join(s, "sample_pk", "left")
    wanted = (es.where((F.col("category") == "TUMOR") & (F.col("tech_category") == "DNA"))
              .join(i, "individual_pk", "left_semi")
              .groupBy("individual_pk").agg(F.array_sort(F.collect_set("experiment_pk")).alias("targets")))
    a = cat.current("analyses").where((F.col("application_pk") == application_pk)
                                      & (F.size(F.coalesce("targets", empty_long_array())) > 0))
    links = a.select(F.col("pk").alias("analysis_pk"), F.explode(F.array_distinct("targets")).alias("experiment_pk"))
    owners = links.join(es.select("experiment_pk", "individual_pk"), "experiment_pk", "left").groupBy("analysis_pk") \
        .agg(F.count_distinct("individual_pk").alias("_n"), F.count_if(F.col("individual_pk").isNull()).alias("_miss"),
             F.min("individual_pk").alias("individual_pk"))
    owned = owners.where((F.col("_n") == 1) & (F.col("_miss") == 0)).join(
        a.select(F.col("pk").alias("analysis_pk"), as_set(F.col("targets")).alias("stored_t"),
                 F.size(as_set(F.col("references"))).alias("n_refs")), "analysis_pk")
    stored = owned.groupBy("individual_pk").agg(F.count("*").alias("n_stored"),
                                                F.min(F.struct("analysis_pk", "stored_t", "n_refs")).alias("s"))
    j = wanted.join(stored, "individual_pk", "left")
    action = (F.when(F.col("n_stored") >= 2, "error").when(F.col("s").isNull(), "create")
              .when((F.col("s.stored_t") == F.col("targets")) & (F.col("s.n_refs") == 0), "keep").otherwise("replace"))
    return j.select("individual_pk", action.alias("action"), F.col("s.analysis_pk").alias("analysis_pk"), "targets")


# Experiment keys that one task writes into panel requests.
KEYS_PER_TASK = 50_000_000


def panel_requests(cat: Catalog, project_pks=(1,)) -> DataFrame:
    """Each DNA tumour experiment of the given projects against its
    project's whole set of DNA normals. The set is built once per project and
    sent to every task. As each tumour repeats it, tumours are dealt out by the
    number of keys that they will hold, so no task writes a whole project."""
    e = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), "sample_pk",
                                          F.col("technique.category").alias("tc"),
                                          F.explode(F.array_distinct("project_pks")).alias("project_pk"))
    e = e.where(F.col("project_pk").isin(*project_pks) & (F.col("tc") == "DNA"))
    s = cat.current("samples").where(F.col("category").isin("TUMOR", "NORMAL")).select(F.col("pk").alias("sample_pk"), "category")
    es = e.join(s, "sample_pk").select("experiment_pk", "project_pk", "category").checkpoint()
    normal, tumour = F.col("category") == "NORMAL", F.col("category") == "TUMOR"
    keys = es.groupBy("project_pk").agg((F.count_if(normal) * F.count_if(tumour)).alias("n")).agg(F.sum("n")).first()[0] or 0
    normals = es.where(normal).groupBy("project_pk").agg(F.array_sort(F.collect_set("experiment_pk")).alias("references"))
    tumours = es.where(tumour).repartition(1 + keys // KEYS_PER_TASK, "experiment_pk")
    j = tumours.join(F.broadcast(normals), "project_pk", "left")
    return j.select(F.lit("panel").alias("source"), F.array("experiment_pk").alias("targets"),
                    F.coalesce("references", empty_long_array()).alias("references"))


def build_requests(cat: Catalog, pairs: DataFrame, application_pk: int = 6, project_pk: int = 1) -> DataFrame:
    """UNION ALL of explicit pairs, members of earlier analyses and the panel
    requests of a project."""
    p = pairs.where(F.col("application_pk") == application_pk).select(
        F.lit("pairs").alias("source"), F.array("target_pk").alias("targets"), F.array("reference_pk").alias("references"))
    a = cat.current("analyses").where(F.col("application_pk") == application_pk).select(
        F.lit("earlier").alias("source"), as_set(F.col("targets")).alias("targets"),
        as_set(F.col("references")).alias("references"))
    return p.unionByName(a).unionByName(panel_requests(cat, (project_pk,)))


def target_reference_overlap(cat: Catalog, pairs: DataFrame) -> DataFrame:
    """Requests whose targets are also among their references."""
    p = pairs.select(F.concat_ws(":", F.lit("sheet"), F.col("sheet_id").cast("string"),
                                 F.col("line_no").cast("string")).alias("request_id"),
                     F.array("target_pk").alias("T"), F.array("reference_pk").alias("R"))
    a = cat.current("analyses").select(F.concat(F.lit("analysis:"), F.col("pk").cast("string")).alias("request_id"),
                                       as_set(F.col("targets")).alias("T"), as_set(F.col("references")).alias("R"))
    both = p.unionByName(a)
    return both.select("request_id", F.explode(F.array_intersect("T", "R")).alias("experiment_pk")).distinct()


def analysis_report(cat: Catalog) -> DataFrame:
    """Projects, methods and short member labels of each analysis."""
    a = cat.current("analyses")
    m = members(a.select(F.col("pk").alias("request_id"), "targets", "references"))
    e = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), "system_id", "project_pks",
                                          F.col("technique.method").alias("method"))
    j = m.join(e, "experiment_pk", "left")
    proj = j.select("request_id", F.explode(F.coalesce("project_pks", empty_long_array())).alias("p"))
    projects = proj.groupBy("request_id").agg(F.array_sort(F.collect_set("p")).alias("ps"))
    g = j.groupBy("request_id").agg(
        F.array_sort(F.collect_set("method")).alias("methods"),
        F.count_if(F.col("role") == "target").alias("nt"), F.count_if(F.col("role") == "reference").alias("nr"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "target", F.col("system_id")))).alias("ts"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "reference", F.col("system_id")))).alias("rs"))
    out = a.select(F.col("pk").alias("request_id")).join(g, "request_id", "left").join(projects, "request_id", "left")

    def label(n, ids):
        n = F.coalesce(n, F.lit(0))
        return F.when((n >= 1) & (n <= 2), F.array_join(ids, " ")).otherwise(F.concat(n.cast("string"),
                                                                                      F.lit(" experiments")))

    return out.select(F.col("request_id").alias("analysis_pk"),
                      F.array_join(F.transform(F.coalesce("ps", empty_long_array()), lambda x: x.cast("string")), ",")
                      .alias("projects"),
                      F.array_join(F.coalesce("methods", F.array().cast("array<string>")), ",").alias("methods"),
                      label(F.col("nt"), F.col("ts")).alias("targets_label"),
                      label(F.col("nr"), F.col("rs")).alias("references_label"))


def method_cohorts(cat: Catalog) -> DataFrame:
    """Analyses grouped by the sorted set of their targets' methods, with
    distinct analyses, projects and target experiments per group. Distinct
    counts are computed from exploded rows, never from collected groups."""
    a = cat.current("analyses").where(F.size(F.coalesce("targets", empty_long_array())) > 0)
    t = a.select(F.col("pk").alias("analysis_pk"), "application_pk", F.explode(F.array_distinct("targets")).alias("experiment_pk"))
    e = cat.current("experiments").select(F.col("pk").alias("experiment_pk"), F.col("technique.method").alias("method"),
                                          "project_pks")
    j = t.join(e, "experiment_pk", "left")
    keys = j.groupBy("analysis_pk").agg(F.array_join(F.array_sort(F.collect_set("method")), "|").alias("methods"))
    rows = j.join(keys, "analysis_pk")
    proj = rows.select("application_pk", "methods", F.explode(F.coalesce("project_pks", empty_long_array())).alias("p"))
    base = rows.groupBy("application_pk", "methods").agg(F.count_distinct("analysis_pk").alias("n_analyses"),
                                                         F.count_distinct("experiment_pk").alias("n_targets"))
    projects = proj.groupBy("application_pk", "methods").agg(F.count_distinct("p").alias("n_projects"))
    return base.join(projects, ["application_pk", "methods"], "left").select(
        "application_pk", "methods", "n_analyses", F.coalesce("n_projects", F.lit(0)).alias("n_projects"), "n_targets")


def match_existing_pairs(cat: Catalog) -> DataFrame:
    """Resolved pair lines split into answered (an existing analysis) and
    missing. Applications whose first dependency is linked expect its chosen
    upstream among the stored ones; lines whose dependency fails are left out."""
    from cohortspark.operators.pairs import resolved_pairs
    from cohortspark.operators.results import application_specs
    apps = application_specs(cat)
    ok = resolved_pairs(cat).where(F.col("error").isNull())
    req = ok.select(F.struct("sheet_id", "line_no").alias("request_id"), "application_pk",
                    F.array("target_pk").alias("targets"), F.array("reference_pk").alias("references"))
    parts = []
    app_pks = sorted(r[0] for r in ok.select("application_pk").distinct().collect())
    for pk in app_pks:
        r = req.where(F.col("application_pk") == pk)
        deps = list(apps[pk]["dependencies"] or []) if pk in apps else []
        if deps and deps[0]["linked"]:
            up = resolve(cat, r, pk, dep_indexes={0}, apps=apps).where(F.col("error").isNull()) \
                .select("request_id", F.array("upstream_pk").alias("expected_upstream"))
            r = r.join(up, "request_id")
        else:
            r = r.withColumn("expected_upstream", empty_long_array())
        parts.append(r)
    if not parts:
        return cat.spark.createDataFrame([], "sheet_id bigint, line_no int, analysis_pk bigint")
    all_req = parts[0]
    for p in parts[1:]:
        all_req = all_req.unionByName(p)
    found = existing_matches(all_req, cat.current("analyses"))
    j = all_req.join(found, "request_id", "left")
    return j.select(F.col("request_id.sheet_id").alias("sheet_id"), F.col("request_id.line_no").alias("line_no"),
                    "analysis_pk")


def created_rows(cat: Catalog, created: DataFrame, when: str) -> DataFrame:
    """New analyses as full rows of the analyses table, stamped ``when``
    (UTC), ready to append."""
    columns = cat.raw("analyses").columns
    ts = F.to_timestamp(F.lit(when))
    filled = created.select(
        "pk", "application_pk", "status", F.lit(None).cast("string").alias("ran_by"), "targets", "references",
        "upstream", F.lit(None).cast("bigint").alias("project_pk"), F.lit(None).cast("bigint").alias("individual_pk"),
        "storage_url", F.lit(None).cast("bigint").alias("storage_usage"), F.lit("{}").alias("results"),
        F.lit(None).cast("string").alias("notes"), F.array().cast("array<string>").alias("tags"),
        F.lit(None).cast("string").alias("custom_fields"), ts.alias("created"), ts.alias("modified"))
    return filled.select(*columns)
