"""What jobs write or run after their report: replayed handlers, redone analyses, proposed pair sheets."""

from pyspark.sql import functions as F

from cohortspark.operators import pairs, results, work
from cohortspark.sources.catalog import Catalog


def test_redone_analyses_rest_on_todays_upstream(spark, small_root):
    cat = Catalog(spark, small_root)
    plan = results.reanalysis_plan(cat).cache()
    new = work.redo_analyses(cat, plan).cache()
    rows = new.collect()
    assert rows and len({r.pk for r in rows}) == len(rows) == len(
        {(r.application_pk, frozenset(r.targets), frozenset(r.references)) for r in rows})
    grown = cat.with_table("analyses", cat.raw("analyses").unionByName(work.created_rows(cat, new, "2027-01-01 00:00:00")))
    ready = plan.groupBy("analysis_pk").agg(F.count_if(F.col("state") == "blocked").alias("n")).where("n = 0").select("analysis_pk")
    assert results.reanalysis_plan(grown).join(ready, "analysis_pk").where("state = 'redo'").count() == 0


def test_proposed_pairs_can_be_submitted(spark, small_root, tmp_path):
    cat = Catalog(spark, small_root)
    proposed = pairs.propose_pairs(cat).where("reference_pk is not null").cache()
    pairs.write_pair_sheet(cat, proposed, str(tmp_path / "sheet"))
    lines = spark.read.text(str(tmp_path / "sheet")).select(
        F.lit(1).alias("sheet_id"), F.lit(6).alias("application_pk"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    read = pairs.resolve_pairs(pairs.read_pairs(lines), cat.current("experiments"))
    assert read.where("error is not null").count() == 0
    assert proposed.select("target_pk", "reference_pk").exceptAll(read.select("target_pk", "reference_pk")).count() == 0 < proposed.count()
