"""File matching, identifier conflicts and pair parsing on hand-made rows."""

from cohortspark.operators.intake import match_paths
from cohortspark.operators.pairs import read_pairs


def test_match_paths_rules(spark):
    ids = spark.createDataFrame([(1, "ABC-1"), (2, "ABC-12"), (3, "X.Y"), (4, "ABC_1")], "pk long, identifier string")
    files = spark.createDataFrame([
        ("/run/ABC_1_R1.fastq",),        # separators interchangeable; pk 1 and 4 tie, lowest key wins
        ("/run/ABC-12.bam",),            # longer id followed by a separator
        ("/run/zzABC-12_x/f.txt",),      # nothing needed before the id; a directory can claim a file
        ("/run/ABC-1/f.txt",),           # a slash does not separate
        ("/run/X Y_2.bam",),             # space counts as a separator on both sides
        ("/run/none.bam",),
    ], "path string")
    got = {r.path: (r.experiment_pk, r.position) for r in match_paths(files, ids).collect()}
    assert got == {
        "/run/ABC_1_R1.fastq": (1, 6),
        "/run/ABC-12.bam": (2, 6),
        "/run/zzABC-12_x/f.txt": (2, 8),
        "/run/X Y_2.bam": (3, 6),
    }


def test_match_paths_case(spark):
    ids = spark.createDataFrame([(1, "abc")], "pk long, identifier string")
    files = spark.createDataFrame([("/r/ABC_1.bam",)], "path string")
    assert match_paths(files, ids).count() == 0
    assert match_paths(files, ids, ignore_case=True).count() == 1


def test_read_pairs(spark):
    lines = [(1, 6, 1, "#target\treference"), (1, 6, 2, "  A\tB\textra\r"), (1, 6, 3, "   "),
             (1, 6, 4, "ONLY"), (1, 6, 5, "\tA\t\tB"), (1, 6, 6, "a\tb")]
    df = spark.createDataFrame(lines, "sheet_id long, application_pk long, line_no int, line string")
    got = {r.line_no: (r.target_id, r.reference_id, r.error) for r in read_pairs(df).collect()}
    assert got == {2: ("A", "B", None), 4: (None, None, "one_column"), 5: ("A", "B", None), 6: ("a", "b", None)}


def test_lookup_identifiers(spark):
    from cohortspark.operators.lookups import lookup_identifiers
    exps = spark.createDataFrame([(5, "E_5"), (12, "Ab_12")], "pk long, system_id string")
    ids = spark.createDataFrame([("5",), ("Ab_12",), ("ab_12",), ("",), ("0",), ("007",), ("E_5",), ("E_5",)],
                                "identifier string")
    got = {r.identifier: (r.kind, r.pk) for r in lookup_identifiers(exps, ids).collect()}
    assert got == {"5": ("pk", 5), "Ab_12": ("system_id", 12), "ab_12": ("system_id", None), "": ("system_id", None),
                   "0": ("pk", None), "007": ("pk", None), "E_5": ("system_id", 5)}
