"""Language of texts: phrases against plain search, and held-out texts. All languages are made up."""

import random

import numpy as np
import pytest

from cohortspark.llm import language_id as li

SYLLABLES = {"aa": "the ing ed er on st re nd", "bb": "de la que oir é en ment re", "cc": "ung sch ü ein er zu lich st"}
SCHEMA = "doc_id long, text string, lang string, score int"


def sentence(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words)).capitalize() + ". 12"


def plain_phrases(word, known):
    count, at = 0, 0
    while at < len(word):
        size = 1
        while at + size < len(word) and word[at:at + size + 1] in known:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_equal_plain_search():
    rng = random.Random(4)
    for _ in range(30):
        known = " " + "".join(rng.choice("ab cé") for _ in range(rng.randint(1, 200))) + " "
        keys, states = li.suffix_automaton(known)
        language = li.KnownLanguage("x", keys, states, 1.0)
        words = sorted({"".join(rng.choice("abcéz") for _ in range(rng.randint(1, 12))) for _ in range(50)})
        got = li.count_phrases(np.array(words, object), [language])[:, 0]
        assert got.tolist() == [plain_phrases(f" {w} ", known) for w in words]


def test_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, lang, rng.randint(3, 60)), lang, 1) for i in range(600) for lang in [rng.choice(sorted(SYLLABLES))]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    known = li.learn_languages(df.where("doc_id < 200"))
    got = {r.doc_id: r for r in li.predict_languages(df.where("doc_id >= 200").drop("lang"), known).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows[200:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_texts(spark):
    rng = random.Random(1)
    odd = [(1, None, "aa", 1), (2, "", None, 1), (3, " 12 ²³ !\n", "bb", 1), (4, "日" * 50_000, None, 1), (None, "thingthing", None, 1),
           (5, sentence(rng, "cc", 100_000), None, 1), (5, sentence(rng, "cc", 9), None, 1)]
    rated = spark.createDataFrame([(i, sentence(rng, lang, 80), lang, 1) for i, lang in enumerate(SYLLABLES)] + odd, SCHEMA)
    known = li.learn_languages(rated)
    assert [k.name for k in known] == ["aa", "bb", "cc"]
    df = spark.createDataFrame(odd, SCHEMA)
    got = sorted(map(tuple, li.predict_languages(df, known).collect()), key=repr)
    assert [(i, p) for i, p, _ in got if i in (1, 2, 3)] == [(1, "und"), (2, "und"), (3, "und")]
    assert [(i, p) for i, p, _ in got if i in (5, None)] == [(5, "cc"), (5, "cc"), (None, "aa")] and len(got) == len(odd)


@pytest.mark.parametrize("rated", [[], [(1, "only one", "aa", 1)]])
def test_few_known_languages(spark, rated):
    known = li.learn_languages(spark.createDataFrame(rated, SCHEMA))
    docs = spark.createDataFrame([(7, "some text", None, 1)], SCHEMA)
    assert [tuple(r) for r in li.predict_languages(docs, known).collect()] == [(7, "aa" if rated else "und", float(len(rated)))]
    assert li.predict_languages(docs.limit(0), known).count() == 0
