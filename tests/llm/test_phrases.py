import random

import pyarrow as pa
import pytest

from cohortspark.llm import passage_dedup
from cohortspark.llm.passage_dedup import LENGTH, TRIGGER, Phrases


@pytest.mark.parametrize("data", [b"a" * 500, b"ab" * 90 + b"an end of its own" * 3, bytes(range(256)) * 2, b"x" * LENGTH])
def test_phrases_hold_every_string_once_and_their_ends_overlap(data):
    p = Phrases(data)
    starts = [s for first, last in zip(p.first, p.last) for s in range(first, last + 1)]
    assert starts == list(range(len(data) - LENGTH + 1))
    assert (p.last - p.first).max() <= LENGTH - TRIGGER


def test_equal_strings_meet_the_same_trigger():
    shared = b"a passage of more than fifty bytes that stands in two texts at once"
    triggers = []
    for data in (b"before it " * 7 + shared, shared + b" and after it" * 9):
        p, at = Phrases(data), data.index(shared)
        triggers.append([p.triggers[(p.first <= s).sum() - 1] for s in range(at, at + len(shared) - LENGTH + 1)])
    assert triggers[0] == triggers[1]


def test_phrases_of_one_key_are_compared_across_suffix_arrays(monkeypatch):
    rng = random.Random(3)
    rows = sorted((key, doc, 100 * doc, rng.choice([b"left", b"l\0ft"]) + b"the core that all have " * 2 + rng.choice([b"right\0", b"right\0\0", b"other"]))
                  for key in range(3) for doc in range(200))
    names = ["key", "doc_id", "place", "bytes"]
    first, want = {}, set()
    for key, doc, place, text in rows:
        for k in range(len(text) - LENGTH + 1):
            if first.setdefault((key, text[k:k + LENGTH]), doc) < doc:
                want.add((doc, place + k))
    # Keys share no strings in real use, so each is judged on its own here.
    for at_once in (100, 5_000, 1 << 20):
        monkeypatch.setattr(passage_dedup, "SORTED_AT_ONCE", at_once)
        got = set()
        for key in range(3):
            mine = [r for r in rows if r[0] == key]
            batches = [pa.record_batch([pa.array(c) for c in zip(*mine[k:k + 7])], names=names) for k in range(0, len(mine), 7)]
            for out in passage_dedup._compare(iter(batches)):
                got |= {(r["doc_id"], s) for r in out.to_pylist() for s in range(r["begin"], r["end"] + 1)}
        assert got == want
