"""Near copies in groups whose members drift apart, against brute force. All texts are made up."""

import random

from cohortspark.llm.near_dedup import near_duplicates


def test_drifting_groups_equal_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(3):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        for _ in range(40):  # each copy alters the one before, so only near neighbours stay similar
            words = list(words)
            for _ in range(rng.randint(1, 6)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(10 ** 6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    near = [[j for j, y in enumerate(sets) if 100 * len(x & y) >= 75 * len(x | y)] for x in sets]
    name, changed = list(range(len(sets))), True
    while changed:
        new = [min(name[j] for j in group) for group in near]
        name, changed = new, new != name
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(name))
    assert 3 < len(set(name)) < len(name)
