"""Known documents followed through all stages of the corpus pipeline. All texts are made up."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_documents_end_where_they_should(spark, tmp_path):
    rng = random.Random(6)

    def text():
        return " ".join(rng.choice(["the", "of"]) if k % 5 == 0 else f"word{rng.randrange(10 ** 6)}" for k in range(120))

    plain, copied, altered, private = text(), text(), text(), text()
    rows = {1: plain, 2: copied, 3: copied.upper().replace("WORD", "word").replace("THE", "The").replace("OF", "of"), 4: altered,
            5: altered + " end", 6: private + " write to jo.doe@site.example", 7: "too short", 8: None, 9: "", 10: "# " * 300}
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows.items()] + [(1, plain, None, "s", len(plain))], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, str(tmp_path)), name)
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert kept["quality_rules"] == [1, 1, 2, 3, 4, 5, 6]
    assert kept["exact_dedup"] == [1, 3, 4, 5, 6]
    assert kept["near_dedup"] == kept["personal_data"] == [1, 3, 4, 6]
    assert sorted(set(kept["packing"])) == [1, 3, 4, 6]


def test_an_empty_table_passes_through(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
