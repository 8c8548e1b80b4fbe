"""Column rules on small hand-made rows: file types, shards, natural order,
globs and numbering."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortspark.functions.filetypes import classify_path
from cohortspark.functions.natural import natural_key
from cohortspark.functions.numbering import number_rows
from cohortspark.functions.paths import ancestors, glob_regex, shard
from cohortspark.operators.intervals import parse_bed


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_file_types(spark):
    cases = {
        "/x/a.bam": "BAM", "/x/a.cram": "CRAM", "/x/a.png": "PNG", "/x/a.jpg": "JPEG", "/x/a.jpeg": "JPEG",
        "/x/a.tiff": "TIFF", "/x/a.dicom": "DICOM", "/x/a.tsv": "TSV", "/x/a.tsv.gz": "TSV", "/x/a.csv.gz": "CSV",
        "/x/a.txt": "TXT", "/x/a.pdf": "PDF", "/x/a.html": "HTML", "/x/a.md5": "MD5", "/x/a.yml": "YAML",
        "/x/a.yaml": "YAML", "/x/a.bam.bai": None, "/x/a.BAM": None, "/x/a.bam.txt": "TXT",
        "/x/s_R1_001.fastq.gz": "FASTQ_R1", "/x/s_R2_001.fastq.gz": "FASTQ_R2", "/x/s_I1_001.fastq.gz": "FASTQ_I1",
        "/x/s_I2_001.fq": "FASTQ_I2", "/x/s_1.fastq": "FASTQ_R1", "/x/s_2.fq.gz": "FASTQ_R2",
        "/x/s.R1.fq": "FASTQ_R1", "/x/s_R1.fastq.gz": "FASTQ_R1", "/x/sR1_001.fastq": None,
        "/x/s_I1_R2_001.fastq": "FASTQ_I1", "/x/plain.fastq": None,
    }
    rows = one_col(spark, list(cases)).select("v", classify_path(F.col("v")).alias("t")).collect()
    got = {r.v: r.t.file_type for r in rows}
    assert got == cases
    errors = {r.v for r in rows if r.t.error == "fastq_unknown"}
    assert errors == {"/x/sR1_001.fastq", "/x/plain.fastq"}


def test_shard(spark):
    got = {r[0]: r[1] for r in spark.createDataFrame([(7,), (12345,), (100,), (1234,)], "pk long")
           .select("pk", shard(F.col("pk"))).collect()}
    assert got == {7: "00/07/7", 12345: "23/45/12345", 100: "01/00/100", 1234: "12/34/1234"}


def test_natural_order(spark):
    names = ["chr10", "chr2", "chrM", "chrUn_ctg1", "chr1", "MT", "10", "9", "chr2_alt", "X", "chr02"]
    df = one_col(spark, names).withColumn("k", natural_key(F.col("v"))).orderBy("k", "v")
    order = [r.v for r in df.collect()]
    assert order.index("chr2") < order.index("chr10") < order.index("chrM") < order.index("chrUn_ctg1")
    assert order.index("9") < order.index("10") < order.index("MT")
    assert order.index("chr2") < order.index("chr2_alt")


def test_glob_does_not_cross_slash_by_default(spark):
    df = spark.createDataFrame([("*.vcf.gz", "a.vcf.gz"), ("*.vcf.gz", "b/a.vcf.gz"), ("*.vcf.gz", "a.vcf"),
                                ("x(1)*", "x(1)y")], "p string, v string")
    got = [r[0] for r in df.withColumn("re", glob_regex(F.col("p"))).select(F.expr("regexp_like(v, re)")).collect()]
    assert got == [True, False, False, True]


def test_ancestors(spark):
    got = one_col(spark, ["/a/b/c/f.txt"]).select(ancestors(F.col("v"))).first()[0]
    assert got == ["/a", "/a/b", "/a/b/c"]


def test_number_rows_is_consecutive_per_group(spark):
    rows = [(g, i) for g in (1, 2) for i in range(500)] + [(3, 1)]
    df = spark.createDataFrame(rows, "g long, v long").repartition(7)
    out = number_rows(df, ["g"], [F.col("v").desc()], "n").collect()
    for g in (1, 2, 3):
        got = sorted((r.v, r.n) for r in out if r.g == g)
        expect = sorted(zip(sorted((v for gg, v in rows if gg == g), reverse=True),
                            range(1, 1 + sum(1 for gg, _ in rows if gg == g))))
        assert got == expect


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_number_rows_keeps_every_row_of_many_partitions(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        n = 500_000
        df = spark.range(n).select(F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("p"))
        out = number_rows(df.repartition(16), [], [F.col("v")], "n")
        w = Window.partitionBy(F.floor(F.col("n") / 1000)).orderBy("n")
        got = out.withColumn("up", F.coalesce(F.lag("v").over(w) < F.col("v"), F.lit(True))).agg(
            F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n"), F.count_distinct("v"), F.bool_and("up")).first()
        assert tuple(got) == (n, n, 1, n, n, True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_position_beyond_64_bits_is_a_bad_line(spark):
    rows = [(1, 1, "chr1\t" + "9" * 20 + "\t5"), (1, 2, "chr1\t1\t5"), (1, 3, "\t \t")]
    df = spark.createDataFrame(rows, "resource_pk long, line_no int, line string")
    assert [(r.line_no, r.reason) for r in parse_bed(df).orderBy("line_no").collect()] == [(1, "bad_start"), (2, None)]


def test_fastq_read_is_a_part_of_the_name(spark):
    want = {"/a/x_R1_001.fastq.gz": "FASTQ_R1", "/a/x.I2.fq": "FASTQ_I2", "/a/x_2.fq.gz": "FASTQ_R2", "/a/xR1.fq": None,
            "/a/x_R1.txt.gz": "TXT", "/a/x.bam.gz": None, "/a/x.yml": "YAML", "/a/bam": None}
    df = spark.createDataFrame([(k,) for k in want], "path string")
    assert {r.path: r.t.file_type for r in df.select("path", classify_path(F.col("path")).alias("t")).collect()} == want
