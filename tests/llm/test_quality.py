"""The line model: marginals against all labellings, accuracy, odd rows."""

import random
from itertools import product

import numpy as np

from meterlens.llm.quality import marginals, score_quality, train

SCHEMA = "doc_id long, text string, quality int, score string"


def test_marginals_equal_sums_over_labellings():
    rng, lines = np.random.default_rng(1), np.array([1, 4, 3])
    odds, coupling = rng.normal(0, 2, lines.sum()), rng.normal(0, 1, (2, 2))
    chance, pairs = marginals(odds, coupling, lines)
    expected, at, joint = [], 0, np.zeros((2, 2))
    for n in lines:
        weights = {y: np.exp(odds[at : at + n] @ np.array(y) + sum(coupling[a, b] for a, b in zip(y, y[1:], strict=False))) for y in product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        expected += [sum(w for y, w in weights.items() if y[i]) / total for i in range(n)]
        for y, w in weights.items():
            for a, b in zip(y, y[1:], strict=False):
                joint[a, b] += w / total
        at += n
    assert np.allclose(chance[:, 1], expected) and np.allclose(pairs, joint)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)

    def line(good):  # made-up prose, and junk with signs, capitals or repeats
        words = ["".join(rng.choices("aeiorstn", k=rng.randrange(1, 9))) for _ in range(rng.randrange(3, 30))]
        kind = 3 if good else rng.randrange(3)
        return " ".join([[w + "%%%" for w in words], [w.upper() + "!!" for w in words], [words[0]] * len(words), words][kind]) + "."

    rows = [(i, "\n".join(line(i % 3) for _ in range(rng.randrange(1, 9))), int(i % 3 > 0), None) for i in range(600)]
    odd = [(900, None, 1, None), (901, "", 0, None), (902, "\n\n", None, None), (None, "a", None, None), (903, "word " * 50_000, None, None), (904, "x\n" * 20_000, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = score_quality(docs, docs.where("doc_id < 300")).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    answers = {r.doc_id: r.predicted for r in got}
    assert sum(answers[r[0]] == r[2] for r in rows[300:]) > 0.97 * 300
    assert score_quality(docs.limit(0), docs).collect() == []
    assert {r.score for r in score_quality(docs, docs.limit(0)).collect()} == {0.5}
    assert np.isfinite(train(["one line"], [1])[0]).all()
