"""Corpus jobs against brute force, round trips and odd rows. All texts are made up."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from cohortspark.llm import (chat_format, exact_dedup, graded_quality, near_dedup, packing, passage_dedup, personal_data,
                             piece_coding, quality_rules)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, kept boolean, digest string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["the", "of", "and", "corpus", "Straße", "job", "runs", "on", "tables", "daily,", "in", "parts.\n", "42"]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 160))) for _ in range(12)]
    out = [None, "", " \n\t ", "one", base[0], base[0].upper().replace("STRASSE", "Straße"), base[0], "x" * 30_000]
    for b in base:
        w = b.split(" ")
        for _ in range(3):  # damaged copies
            w = list(w)
            w[rng.randrange(len(w))] = "changed"
            out.append(" ".join(w))
        out.append("a # b\nsame line | x\n \nsame line | x\n" + b[:300])
        out.append(b[40:260] + " mail jo.doe@site.example or call +1 (555) 555-0100")
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, False, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_and_a_second_batch(spark, docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[hashlib.sha256((t or "").encode().lower()).hexdigest()].append(i)
    want = {i: (max(g), len(g), i == max(g), h) for h, g in groups.items() for i in g}
    index = exact_dedup.new_index(spark)
    assert {k: tuple(r)[1:] for k, r in by_id(exact_dedup.add_documents(docs, index)).items()} == want
    assert spark.table(index).count() == len(groups)
    other = exact_dedup.new_index(spark)
    verdicts = exact_dedup.add_documents(docs, other)
    assert set(spark.table(other).inputFiles()) <= set(verdicts.inputFiles())  # the index decides
    again = by_id(exact_dedup.add_documents(docs.selectExpr("doc_id + 1000 as doc_id", "text"), index))
    assert {k - 1000: r.keep_id for k, r in again.items()} == {i: w[0] for i, w in want.items()}
    assert spark.table(index).count() == len(groups) and not any(r.kept for r in again.values())
    repeated = docs.union(docs)
    assert exact_dedup.drop_copies(repeated).count() == len(groups)
    assert exact_dedup.drop_copies(repeated).columns == docs.columns


def test_near_copies_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    name[a] = min(name[a], name[b])
    got = by_id(near_dedup.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), name[i], name[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("crowd", [passage_dedup.CROWD, 3])
def test_passages_equal_brute_force(docs, texts, crowd):
    data = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k:k + 50], i)
    got = by_id(passage_dedup.remove_repeats(docs, crowd))
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = sum(gone[k] and not gone[k - 1:k].any() for k in range(len(b)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), gone.sum(), spans, kept)


def test_sequences_hold_every_piece_once(docs, texts):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    odd = "it's  a\n\n test　of  odd \t spaces 12,3 \x1c end "
    marked = "one  <|endoftext|>  two<|endoftext|><|endoftext|>\n<|endoftext| >"  # made up
    for t in [odd, marked, *texts.values()]:
        assert np.frombuffer(packing.token_ids(t, ranks), "<u4").tolist() == exact.encode(t or "", add_special_tokens=False).ids
    rows = packing.pack(packing.cut_documents(docs, ranks, 64), 64, group_rows=40).toPandas()
    lengths = rows.groupby("doc_id").length.sum()
    assert all(lengths[i] == len(packing.token_ids(t, ranks)) // 4 + 1 for i, t in texts.items())
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.sequence_id.nunique() >= packing.fewest_bins(rows.length.to_numpy(), 64)


def test_piece_coding_equals_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library, own, rng = SentencePieceProcessor(model_file=path), piece_coding.coder(path), random.Random(3)
    parts = [" ", "   ", "▁", "the", "ing", "é", "日", "\n", "😀", "12", "\x00", "ﬁ", "st", ".", "².", "m²"]
    for t in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)]:
        ids = library.encode(t)
        assert own.encode(t) == ids and own.decode(ids) == library.decode(ids)
        assert own.code(t) == (len(ids), ",".join(map(str, ids)), library.decode(ids))
    coded = by_id(piece_coding.decode_documents(piece_coding.encode_documents(docs, path), path))
    assert {i: r.text for i, r in coded.items()} == {i: t or "" for i, t in texts.items()}
    digests = by_id(piece_coding.digest_documents(docs, path))
    assert {i: (r.n_tokens, r.decoded_sha256) for i, r in digests.items()} == {
        i: (len(r.ids), hashlib.sha256(r.text.encode()).hexdigest()) for i, r in coded.items()}


def test_quality_measures_equal_brute_force(docs, texts):
    got = by_id(quality_rules.judge(docs))
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\r\v\f")]
        stops = {w for ws in quality_rules.STOP_WORDS.values() for w in ws}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (got[i].n_dup_lines, got[i].n_symbols) == (len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in t or ""))
        assert got[i].n_stop_words == sum(w in stops for w in words)
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_repeats_in_a_very_long_text(spark):
    text = " ".join([f"w{i}" for i in range(400_000)] + ["w5", "w6", "w7"])
    row = quality_rules.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words) == (400_003, 6)


def test_personal_data_is_found_and_redacted(docs):
    text = "Mail a.b@c.example, ip 10.0.0.1 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 555-0100."
    spans = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert spans == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    field = personal_data.train_field(docs)
    clean = docs.select("doc_id", personal_data.redacted("text", field).alias("text"))
    assert not [r for r in clean.collect() if r.text and "@" in r.text]
    assert clean.where("text is null").count() == 1
    # A made-up credential without digits, and its repeat.
    text = 'Set password = "correcthorsebattery" first. Then the others all typed correcthorsebattery once more.'
    (_, added), = personal_data.find_spans([text], field)
    assert [(k, text[a:b]) for a, k, b in added] == [(4, "correcthorsebattery")] * 2


def test_grades_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        grade = rng.randrange(3)
        words += [["$$$junk"] * 3, ["nasty"] * 2, []][grade]
        rows.append((i, " ".join(words), grade))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = graded_quality.train_grades(rated.where("doc_id < 600"))
    got = by_id(graded_quality.grade_texts(rated.where("doc_id >= 600"), model))
    right = [abs(got[i].expected_grade - g) < 0.5 for i, _, g in rows[600:]]
    assert sum(right) > 0.95 * len(right)


def test_preferences_share_one_prompt(spark):
    rows = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "good"), (1, "chosen", 1, "assistant", "good"),
            (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "bad"), (2, "chosen", 0, None, None),
            (None, "chosen", 0, "user", "x")]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    got = {r.pair_id: r for r in chat_format.format_preferences(df).collect()}
    assert set(got) == {1, 2} and got[1].n_common == 1 and got[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [got[1].chosen[s.start:s.end] for s in got[1].chosen_learned] == ["good<|end|>\n"]
    assert [got[1].rejected[s.start:s.end] for s in got[1].rejected_learned] == ["bad<|end|>\n"]
    assert got[2].rejected == "" and got[2].chosen == "<|user|>\n<|end|>\n"


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == 0
    assert passage_dedup.remove_repeats(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
    assert packing.pack(packing.cut_documents(none, f"{TOKENIZERS}/byte_bpe_50k.tiktoken")).count() == 0
    assert personal_data.personal_data(none, personal_data.train_field(none)).count() == 0
    assert quality_rules.judge(none).count() == 0
