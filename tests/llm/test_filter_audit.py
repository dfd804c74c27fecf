"""Filter interactions against chains that are run one by one."""

import random
from itertools import permutations
from math import factorial

import pytest

from meterlens.llm.filter_audit import filter_interactions, mark_failures, orders_through


def brute(rows, filters):
    out = []
    for part in {r[0] for r in rows}:
        own = [dict(zip([*filters, "good"], r[1:], strict=True)) for r in rows if r[0] == part]
        total, steps = dict.fromkeys(filters, 0), []
        for order in permutations(filters):
            left = own
            for step, name in enumerate(order, 1):
                removed = [r for r in left if r[name]]
                left = [r for r in left if not r[name]]
                failing = sum(bool(r[name]) for r in own)
                alone = sum(bool(r[name]) and sum(bool(r[f]) for f in filters) == 1 for r in own)
                steps.append((name, [part, "".join(order), step, len(left), len(removed), failing - len(removed), alone, sum(bool(r["good"]) for r in removed)]))
                total[name] += len(removed)
        out += [(*row, total[name]) for name, row in steps]
    return sorted(out)


def test_equals_chains_run_one_by_one(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xy"), *(rng.choice([True, False, False, None]) for _ in range(5))) for _ in range(200)] + [("z", None, None, None, None, None)]
    marked = spark.createDataFrame(rows, "part string, P boolean, Q boolean, R boolean, S boolean, good boolean")
    found = filter_interactions(marked, list("PQRS"), ["good"])
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == brute(rows, "PQRS")
    assert filter_interactions(marked.where("part = 'none'"), list("PQRS"), ["good"]).collect() == []


def test_orders_through_each_set():
    counts = orders_through(4)
    assert sum(counts) == 4 * factorial(4)  # every order takes one way through the lattice
    assert counts[0] == factorial(3) and counts[0b0110 * 4 + 3] == factorial(2)


def test_too_many_filters(spark):
    with pytest.raises(ValueError):
        filter_interactions(spark.range(1), list("ABCDEFGH"), [])


def test_marks(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, long), (2, long), (3, None), (4, ""), (5, "a " * 200), (6, long + " X"), (7, long + " " + "X" * 40), (8, long + " 5%"), (8, long + " 5%"), (None, "one"), (9, long[:-1] + " 9")]
    marked = mark_failures(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' source", "true first", "1 same"))
    found = sorted((str(r.doc_id), "".join(f for f in "ABCDE" if r[f])) for r in marked.collect())
    assert found == [("1", ""), ("2", "E"), ("3", "A"), ("4", "AE"), ("5", "B"), ("6", ""), ("7", "C"), ("8", "D"), ("8", "D"), ("9", ""), ("None", "A")]
