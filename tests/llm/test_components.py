"""Connected components against a search in memory."""

import random

from meterlens.llm.components import connected_components
from meterlens.llm.scratch import Scratch


def test_components(spark):
    rng = random.Random(1)
    path = [(i, i + 1) for i in range(300)]
    star = [(5000, 5000 + i) for i in range(1, 200)]
    loose = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    edges = [e if rng.random() < 0.5 else e[::-1] for e in path + star + loose] * 2 + [(7, 7)]
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in range(400):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(Scratch(spark, "test"), spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == label and len(got) == len(label)
    assert connected_components(Scratch(spark, "test"), spark.createDataFrame([], "a long, b long")).collect() == []
