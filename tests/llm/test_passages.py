"""Repeated passages: pasted anywhere, removed everywhere but once."""

import random

import numpy as np

from meterlens.llm import passages
from meterlens.llm.passages import repeated_passages, without_passages
from meterlens.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, spans string"


def prose(rng, n):
    return ["".join(rng.choices("aeiounstérl", k=rng.randrange(1, 9))) for _ in range(n)]


def test_pasted_passages_are_found_and_clean_texts_stay(spark):
    rng = random.Random(6)
    passages, rows = [" ".join(prose(rng, 60)) for _ in range(20)], []
    for i in range(200):
        words = prose(rng, 150)
        if i % 2:
            words.insert(rng.randrange(150), passages[i // 2 % 20])
        rows.append((i, ("A line that begins many texts.\n" if i % 3 else "") + " ".join(words), None))
    rows += [(500, rows[7][1], None), (501, rows[8][1] + " end", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in repeated_passages(df).collect()}
    assert len(got) == len(rows)
    first = {i // 2 % 20: i for i in range(199, 0, -2)}
    for i in range(200):
        if i % 2 and i != first[i // 2 % 20]:
            assert got[i].repeats[0] == first[i // 2 % 20] and all(j % 40 == i % 40 for j in got[i].repeats) and 55 <= got[i].removed_words <= 70, i
        else:
            assert got[i].n_removed == 0 and got[i].repeats == [], i
    # Only stretches of a few words at the ends of copies may stay.
    assert got[500].n_removed >= got[500].n_paragraphs - 2 and got[501].n_removed >= got[501].n_paragraphs - 3
    texts = {r.doc_id: r.text for r in without_passages(df).collect()}
    for i, text, _ in rows:
        assert len(texts[i].split()) == len(text.split()) - got[i].removed_words


def test_odd_rows(spark):
    same = " ".join(prose(random.Random(1), 80))
    rows = [(1, None, None), (2, "", None), (3, " \n", None), (None, same, None), (4, "one two", None), (5, "one two", None), (6, "ho " * 50_000, None), (7, same, None), (7, same, None)]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and all(r.n_removed == 0 for r in got if r.doc_id != 7)
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def cuts(words):
    hashes, counts, _ = word_hashes([" ".join(words).encode()])
    return np.flatnonzero(passages._cuts(hashes, counts)).tolist()


def test_near_copies_are_found_among_less_similar_variants(spark, monkeypatch):
    rng = random.Random(8)
    words = prose(rng, 20_000)
    ends = cuts(words)
    before, last = next((a, b) for a, b in zip(ends[5:], ends[6:], strict=False) if 24 <= b - a <= 30)
    words = words[before - 40 : last + 40]
    second, next_to_last = 42, len(words) - 41

    def changed(own, at):
        while True:
            new = [*own[:at], "".join(rng.choices("aeiounst", k=12)), *own[at + 1 :]]
            if cuts(new) == cuts(words):
                return new

    rows = []
    for i in range(40):  # similar within a pair, but not across pairs
        own = changed(changed(words, second), next_to_last)
        rows += [(2 * i, " ".join(own), None), (2 * i + 1, " ".join(changed(own, next_to_last)), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for block in (passages.BLOCK, 7):
        monkeypatch.setattr(passages, "BLOCK", block)
        removed = [r.n_removed for r in sorted(repeated_passages(df).collect())]
        assert removed[2:] == [removed[2], removed[2] + 1] * 39


def test_edited_passages_are_found_to_their_ends(spark):
    """Passages of 60 words pasted with 0, 1 or 2 words replaced; nine tenths of
    their words must go, and at most a few beside them."""
    rng = random.Random(7)
    pool, rows, planted = [prose(rng, 60) for _ in range(150)], [], {}
    for i in range(600):
        words, passage, at = prose(rng, 120), list(pool[i % 150]), rng.randrange(121)
        edits = i // 150 % 3 if i >= 150 else 0
        for place in rng.sample(range(60), edits):
            passage[place] = "".join(rng.choices("aeiounst", k=12))
        before = " ".join(words[:at])
        text = " ".join([*words[:at], *passage, *words[at:]])
        begin = len(before.encode()) + (at > 0)
        rows.append((i, text, None))
        planted[i] = (edits, begin, begin + len(" ".join(passage).encode()))
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    caught, beside = {0: [], 1: [], 2: []}, 0
    for i, (edits, begin, end) in planted.items():
        inside = sum(max(0, min(end, s.end) - max(begin, s.begin)) for s in found[i].spans)
        beside += sum(s.end - s.begin for s in found[i].spans) - inside
        text = rows[i][1].encode()
        assert found[i].removed_words == sum(len(text[s.begin : s.end].split()) for s in found[i].spans)
        if i >= 150:
            caught[edits].append(inside / (end - begin))
        else:
            assert inside == 0
    recall = {edits: sum(shares) / len(shares) for edits, shares in caught.items()}
    assert min(recall.values()) >= 0.9, recall
    assert beside <= 5 * len(rows)


def test_similar_paragraphs_meet_in_a_band():
    rng, met = np.random.default_rng(9), []
    for size in (9, 20, 300):
        for _ in range(1000):  # two sets that share four fifths of their union
            union = rng.integers(0, 1 << 63, size * 10 // 9, dtype=np.uint64)
            apart = len(union) // 5
            a, b = union[apart // 2 :], np.append(union[: apart // 2], union[apart:])
            keys, _ = passages._bands(np.array([0, len(a)]), np.array([len(a), len(b)]), np.concatenate([a, b]))
            met.append(bool((keys[: passages.BANDS] == keys[passages.BANDS :]).any()))
    assert np.mean(met) > 0.98
