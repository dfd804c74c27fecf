"""Mixing against targets worked out one source at a time."""

import random

import pytest

from meterlens.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight, capped, total = {s: i % 3 + 1 for i, s in enumerate(names)}, set(), sum(sizes.values())
    while True:
        rest = [s for s in names if s not in capped]
        left = total - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[r] for r in rest) for s in names}
        over = {s for s in rest if target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def test_sources_meet_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(1, 60), s, None) for i, s in enumerate(["a"] * 3 + ["B"] * 900 + ["é"] * 200 + [None] * 40 + ["c"] * 10)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df).collect()
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 3 * r.size and r.taken % r.size == 0
    target = expected_targets(sizes)
    assert all(abs(r.target - target[r.source]) < 1e-6 and r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - target[s]) <= 120 for s in target) and abs(sum(taken.values()) - sum(sizes.values())) <= 60
    assert sorted(map(str, mix_sources(df.repartition(7)).collect())) == sorted(map(str, got))
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    words = {s: 0 for s in sizes}
    for r in mixed.collect():
        words[r.source] += r.text.count("w")
    assert words == taken


@pytest.mark.parametrize("sizes", [(2, 4), (1, 2, 3), (4, 1, 1, 9), (5, 0, 2), (1, 1, 1)])
def test_sources_that_reach_their_limit_together(spark, sizes):
    rows = [(i, "w " * n, chr(97 + i), None) for i, n in enumerate(sizes)]
    found = {r.source: r.target for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == pytest.approx(expected_targets({s: t.count("w") for _, t, s, _ in rows}))


def test_odd_rows(spark):
    rows = [(1, None, "a", None), (2, "", "a", None), (None, "x y", None, None), (3, "x", "b", None), (3, "x", "b", None), (3, "x", "b", None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 6 and sum(r.size for r in got) == 5 and sum(r.taken for r in got) in (4, 5, 6)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mix_sources(spark.createDataFrame(rows[:2], SCHEMA)).agg({"taken": "sum"}).first()[0] == 0
