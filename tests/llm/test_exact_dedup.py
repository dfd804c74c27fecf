"""Exact duplicates against groups built in memory."""

import hashlib
import random
import re

from meterlens.llm import exact_dedup
from meterlens.llm.exact_dedup import cut_points, exact_duplicates

SCHEMA = "doc_id long, text string, kept string"


def brute(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = []
    for text, members in groups.items():
        keep = min(members)[1]
        out += [(d, keep, len(members), d == keep, hashlib.sha256(text.encode()).hexdigest()) for _, d in members]
    return sorted(out)


def test_equals_groups(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abé \n") for _ in range(rng.choice([0, 3, 50, 5000, 60000]))) for _ in range(40)]
    rows = [(i, rng.choice(texts).replace(" ", rng.choice([" ", "  ", ""])), None) for i in range(200)] + [(900, None, None), (901, "a" * 200_000, None), (902, "a" * 200_001, None)]
    assert sorted(tuple(r) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()) == brute(rows)


def test_odd_rows(spark):
    rows = [(5, "x", None), (5, "x", None), (None, "x", None)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.keep_id for r in got] == [5] * 3 and sum(r.kept for r in got) == 1
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_cuts_follow_content():
    data = random.Random(2).randbytes(100_000)
    ends = set(cut_points(data))
    assert max(ends) == len(data) and 50 < len(ends) < 200
    moved = {e - 5 for e in cut_points(b"12345" + data)}
    assert len(ends & moved) > 0.9 * len(ends)
    assert max(cut_points(b"a" * 100_000)) == 100_000 and exact_dedup.cut_points(b"") == []
