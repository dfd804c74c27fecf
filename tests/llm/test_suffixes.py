"""Repeated strings against a scan of every string of every text."""

import random

import numpy as np

from meterlens.llm import suffixes
from meterlens.llm.suffixes import Suffixes, remove_repeated_strings

SCHEMA = "doc_id long, text string, kept string"


def brute(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            own = data[i : i + length]
            if own in seen:
                gone[i : i + length] = True
            seen.add(own)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((doc_id, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=False) if not g)))
    return out


def documents(seed, n):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdé \n", k=rng.randrange(60, 400))) for _ in range(20)] + ["a" * 300, "ab" * 200, "\0" * 150]
    return [(i, "".join(rng.choice(pool)[rng.randrange(40) :] if rng.random() < 0.7 else "".join(rng.choices("xyz", k=50)) for _ in range(rng.randrange(0, 6)))) for i in range(n)]


def test_equals_brute_force(spark, monkeypatch):
    rows = documents(1, 150) + [(900, None), (901, ""), (902, "b" * 99), (903, "b" * 30_000)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    expected = brute(rows, 100)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(df).collect()) == expected
    monkeypatch.setattr(suffixes, "CROWDED", 1)
    monkeypatch.setattr(suffixes, "PART_BYTES", 3000)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(df).collect()) == expected


def test_odd_rows(spark):
    long = "".join(random.Random(2).choices("abcdef", k=500))
    got = remove_repeated_strings(spark.createDataFrame([(None, long, None), (3, long, None), (3, long, None), (4, long, None)], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("3", 0), ("3", 0), ("4", 500), ("None", 0)]
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffix_order():
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"aab\0", k=rng.randrange(0, 60))) for _ in range(40)]
    s = Suffixes(strings)
    whole = [x[i:] for x in strings for i in range(len(x) + 1)]
    assert [whole[i] for i in s.sort(100)] == sorted(whole)


def test_short_periodic_runs_repeat_within_themselves(spark):
    rng = random.Random(4)
    runs = ["-" * 101, "-" * 120, "ha " * 40, "-" * 164, "=-" * 55, "." * 100]
    for run in runs:  # each alone, as a second text with the run would also bring it to light
        text = "".join(rng.choices("abcdef", k=300)) + run + "".join(rng.choices("abcdef", k=300))
        got = remove_repeated_strings(spark.createDataFrame([(1, text, None)], SCHEMA)).first()
        assert [(1, got.n_bytes, got.n_removed, got.n_spans, bytes(got.kept))] == brute([(1, text)], 100), run
