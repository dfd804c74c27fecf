"""Vector search: recall against all cosines, ties and odd vectors."""

import numpy as np

from meterlens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, x, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return {q: [ids[i] for i in np.lexsort((ids, -(unit @ unit[at]))) if ids[i] != q][:k] for at, q in enumerate(ids) if q % 50 == 0}


def test_recall(spark):
    x = np.random.default_rng(1).normal(size=(4000, 48)).astype(np.float32).astype(float)
    got = nearest_vectors(spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], SCHEMA)).collect()
    want = exact(np.arange(4000), x, 5)
    assert len(got) == 5 * len(want)
    assert sum(r.vec_id in want[r.query_id] for r in got) >= 0.95 * len(got)
    for r in got:
        a, b = x[r.query_id], x[r.vec_id]
        assert abs(r.score - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-12


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [-1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (10, [1.0]), (None, [1.0, 0.0]), (50, [0.0, 1e-30])]
    got = nearest_vectors(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(got) if r.query_id == 0] == [(1, 1, 1.0), (2, 2, 1.0), (3, 50, 0.0), (4, 3, -1.0)]
    assert [r.vec_id for r in sorted(got) if r.query_id == 50] == [0, 1, 2, 3]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
