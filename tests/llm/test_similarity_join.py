"""The n-gram similarity join against a comparison of all pairs."""

import random

import pytest

from meterlens.llm.similarity_join import light_boundary, ngram_jaccard_components

SCHEMA = "doc_id long, text string, component_id string"


def brute(rows, width, percent):
    sets = []
    for _, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = label[i], label[j]
                label = [y if v == x else v for v in label]
    return sorted((rows[i][0], len(s), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i, s in enumerate(sets))


def near_copies(seed, lengths):
    rng, rows = random.Random(seed), []
    for n in lengths:
        words = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
        for _ in range(rng.randrange(1, 7)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + n // 40 + (n > 4))):
                copy[rng.randrange(len(copy))] = rng.choice("xyz") + str(rng.randrange(5))
            rows.append((" ".join(copy).title() if rng.random() < 0.2 else "\t".join(copy) + "\n"))
    rng.shuffle(rows)
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(rows)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 60)])
def test_equals_all_pairs(spark, width, percent):
    rows = near_copies(width, [*range(1, 40), *range(40, 400, 30)])
    rows += [(5000, None, None), (5001, "", None), (5002, " \n\t", None), (5003, "  Éa b", None), (5004, "long " * 30000, None), (5005, "long " * 20000, None)]
    got = sorted(tuple(r) for r in ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA), width, percent).collect())
    assert got == brute(rows, width, percent)


def test_odd_rows(spark):
    same = "one two three four five six"
    rows = [(None, same, None), (7, same, None), (7, same, None), (3, same, None), (3, "other words that are here now", None)]
    got = ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [(None, 2, None), (7, 2, 3), (7, 2, 3), (3, 2, 3), (3, 2, 3)]))
    # A row without doc_id does not hide its text's links to others.
    words = [f"w{i}" for i in range(200)]
    rows = [(None, " ".join(words), None), (4, " ".join(words), None), (2, " ".join(words[:-1]), None)]
    got = ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(None, None), (4, 2), (2, 2)]
    assert ngram_jaccard_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_boundary_follows_cost():
    assert 10 <= light_boundary(90) < 30 and light_boundary(80) < light_boundary(90)
