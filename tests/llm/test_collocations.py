"""Set phrases against plain counting. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from cohortspark.llm import collocations
from cohortspark.llm.collocations import collocations as find

SCHEMA = "doc_id long, lang string, text string, phrase string, n int"


def pieces(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [tuple(re.findall("[^ \t]+", piece)) for piece in re.split("[.,;:!?\n-\r]", lowered)]


def expected(rows, min_count, limit):
    counts, totals = {}, Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        for words in pieces(text):
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(words[i:i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_rows(seed=2):
    rng = random.Random(seed)
    phrases = ["New York City", "as well as", "of the", "über alles nun", "a b c d e", "the", "x", "Ⅷ é", "up\tto", "no.1", "\x1c"]
    rows = []
    for i in range(120):
        text = "".join(rng.choice(phrases) + rng.choice([" ", " ", "  ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((i, rng.choice(["en", "en", "de", None, "und"]), text, "clash", 1))
    return rows + [(1000, "en", None, None, None), (1001, None, "", None, None), (1002, "fr", " ..!\n", None, None)] + rows[:3]


def test_phrases_equal_plain_counting(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for min_count, limit in ((30, 2000), (4, 12)):
        want = expected(rows, min_count, limit)
        assert sorted(map(tuple, find(df, min_count, limit).collect())) == sorted(want) and want


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    rows = made_up_rows(3)
    joined = [(0, "en", " ; ".join(r[2] or "" for r in rows), None, None), (1, "en", "word " * 3000, None, None)]
    monkeypatch.setattr(collocations, "PART_BYTES", 500)
    batch = spark.createDataFrame(joined, SCHEMA).selectExpr("lang", "cast(text as binary) text").toArrow().to_batches()
    parts = list(collocations._parts(iter(batch)))
    assert len(parts) > 5
    everything = collocations.FrequentHashes(np.full(collocations.FILTER_BITS // 8, 255, np.uint8))
    counted = Counter()
    for lang, text in parts:
        for row in collocations._windows(lang, text, [everything] * 3).to_pylist():
            counted[tuple(w for w in row["window"].split(" ") if w)] += row["n"]
    assert counted == Counter(words[i:i + 4] for row in joined for words in pieces(row[2]) for i in range(len(words)))


def test_words_are_split_at_ascii_white_space_only():
    rng = random.Random(5)
    signs = [b"a", b"b", b"\xc3\xa9", b"\xc2\xa0", b"\xe2\x80\x83", b"\x00", b"\x1c", b".", b" ", b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"]
    for size in [0, 1, 1, 2, 3] + [40] * 50:
        text = b"".join(rng.choices(signs, k=size))
        coded = collocations.CodedText("en", text, 1)
        assert [coded.words[c] for c in coded.codes] == text.split() + [b"."] * 3
        assert len(set(coded.words)) == len(coded.words)


def test_no_rows(spark):
    assert find(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
