import random

from cohortspark.llm import line_dedup
from cohortspark.llm.line_dedup import BANDS, near_lines, repeated_lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = set()
    for _ in range(40):
        base = "".join(rng.choice("abc ") for _ in range(rng.randint(6, 14)))
        for _ in range(5):  # made-up lines, damaged on purpose
            chars = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(chars))
                chars[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            lines.add("".join(chars))
    rows = list(enumerate(sorted(lines)))
    got = {tuple(sorted(r)) for r in near_lines(spark.createDataFrame(rows, "id int, line string"), 2, 4).collect()}
    want = {(i, j) for i, a in rows for j, b in rows if i < j and min(len(a), len(b)) >= 4 and edit_distance(a, b) <= 2}
    assert got == want and want


def test_repeated_lines_and_odd_rows(spark):
    long = "a line that is long enough to match nearly"
    docs = spark.createDataFrame(
        [(1, f"{long}\nother", "x"), (2, f"{long}!\n\n{long}\nother", "x"), (3, None, None), (4, "", "x"), (None, long, "x"),
         (5, "own words only", "x")], "doc_id long, text string, line string")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_lines(docs).collect()}
    assert got == {1: (2, 0, 0, []), 2: (3, 2, 1, [0, 2, 3]), 3: (0, 0, 0, []), 4: (0, 0, 0, []), 5: (1, 0, 0, [])}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_one_changed_word_and_short_lines(spark):
    words = "made up words of a line that is long enough to hold one replacement".split()
    changed = [*words[:6], "incomprehensibilities", *words[7:]]
    twice = ["other", *changed[1:]]
    texts = [" ".join(words), " ".join(changed), " ".join(twice), "All rights reserved.", "All rights reserved", "a", "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in repeated_lines(docs).collect() if r.n_near} == {1, 2, 4}


def test_allowed_edits_grow_with_length(spark):
    rng = random.Random(8)
    rows = []
    for length in (3, 22, 23, 24, 94, 96, 191, 193, 400):
        base = [rng.choice("abcdefgh ") for _ in range(length)]
        for edits in range(8):  # made-up lines, damaged on purpose
            chars = list(base)
            for at in rng.sample(range(length), min(edits, length)):
                chars[at] = rng.choice(["", "X", chars[at] + "Y"])
            rows.append("".join(chars))
    rows = list(enumerate(sorted(set(rows) - {""})))
    allowed = {i: max((e for low, e in BANDS if len(a) >= low), default=0) for i, a in rows}
    want = {(i, j) for i, a in rows for j, b in rows if i < j and abs(len(a) - len(b)) < 8
            and edit_distance(a, b) <= (allowed[i] if len(a) <= len(b) else allowed[j])}
    got = {tuple(sorted(r)) for r in near_lines(spark.createDataFrame(rows, "id int, line string")).collect()}
    assert got == want and want


def test_segments_carry_numbers_and_not_places(spark, monkeypatch):
    written, write = {}, line_dedup.materialise

    def noted(df, label):
        written[label] = dict(df.dtypes)
        return write(df, label)

    monkeypatch.setattr(line_dedup, "materialise", noted)
    docs = spark.createDataFrame([(1, "one made up line"), (2, "one made up lines")], "doc_id long, text string")
    assert {r.doc_id: r.n_near for r in repeated_lines(docs).collect()} == {1: 0, 2: 1}
    assert written["line-pairs"] == {"a": "bigint", "b": "bigint", "edits": "int"}


def test_any_character_may_be_the_one_that_differs(spark):
    base = "made up words"
    rows = [(0, base), *[(code, base + chr(code)) for code in range(33, 127)]]
    got = {tuple(sorted(r)) for r in near_lines(spark.createDataFrame(rows, "id int, line string"), 1).collect()}
    assert got == {(i, j) for i, _ in rows for j, _ in rows if i < j}


def test_lines_of_words_are_found_by_few_keys(spark):
    rng = random.Random(11)
    rows = set()
    for length in (100, 200, 390) * 4:
        base = ""
        while len(base) < length:
            base += "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) + " "
        for edits in (0, 1, 3, 4, 5, 6):  # made-up lines, damaged on purpose, also between words
            chars = list(base)
            for at in rng.sample(range(length), edits):
                chars[at] = rng.choice(["", " ", "X", chars[at] + " "])
            rows.add("".join(chars))
    rows = list(enumerate(sorted(rows)))
    df = spark.createDataFrame(rows, "id int, line string")
    allowed = {i: max(e for low, e in BANDS if len(a) >= low) for i, a in rows}
    want = {(i, j) for i, a in rows for j, b in rows if i < j and abs(len(a) - len(b)) < 8
            and edit_distance(a, b) <= (allowed[i] if len(a) <= len(b) else allowed[j])}
    assert {tuple(sorted(r)) for r in near_lines(df).collect()} == want and want
    # One key for every place where a segment may have moved to would be 8, 13 and 25 a line at least.
    assert line_dedup._segments(line_dedup._described(df), BANDS, False).count() < 11 * len(rows)
