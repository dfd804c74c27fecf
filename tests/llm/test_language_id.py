"""The language network: gradients, held-out accuracy and odd rows."""

import random

import numpy as np

from meterlens.llm.language_id import identify_languages, initial_parameters, loss_and_gradients

SCHEMA = "doc_id long, text string, lang string, score string"


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in initial_parameters(3, rng).items()}
    windows, language = rng.integers(97, 105, (4, 6), dtype=np.uint8), np.array([0, 1, 2, 1])
    _, grads = loss_and_gradients(p, windows, language)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        moved = [{**p, name: p[name].copy()} for _ in range(2)]
        moved[0][name][at] += 1e-2
        moved[1][name][at] -= 1e-2
        slope = (loss_and_gradients(moved[0], windows, language)[0] - loss_and_gradients(moved[1], windows, language)[0]) / 2e-2
        assert abs(slope - g[at]) < 0.02 * abs(g[at]) + 1e-5, name


def test_held_out_accuracy_and_odd_rows(spark):
    # Invented languages, each with syllables of its own.
    rng, syllables = random.Random(3), {"xa": ["ba", "ko", "mi"], "xb": ["sch", "un", "de"], "xc": ["é", "que", "la"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200)))

    rows = [(i, text(lang), lang, None) for i, lang in enumerate(rng.choices(sorted(syllables), k=240))]
    odd = [(900, None, "xa", None), (901, "", None, None), (902, "12 %% 3", "xb", None), (903, "ba ko " * 40_000, None, None), (None, "é", None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = identify_languages(docs, docs.where("doc_id % 2 = 0")).collect()
    answers = {r.doc_id: r for r in got}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in rows if r[0] % 2]
    assert sum(answers[r[0]].lang_pred == r[2] for r in held) > 0.97 * len(held)
    assert [answers[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xa"]
    assert identify_languages(docs.limit(0), docs).collect() == []
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
