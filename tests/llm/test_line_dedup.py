"""Line dedup against a comparison of each line with all earlier ones."""

import random

from meterlens.llm.line_dedup import dedup_lines

SCHEMA = "doc_id long, text string, n_lines string"


def near(a, b):
    """Whether the Levenshtein distance is 1."""
    if abs(len(a) - len(b)) > 1:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] == 1


def brute(rows):
    seen, out = {}, []
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            key = line.strip(" ").lower()
            if not key:
                kept.append(line)
                continue
            if key not in seen:
                if not any(near(key, k) for k in seen):
                    kept.append(line)
                seen[key] = 1
        out.append((doc_id, "\n".join(kept), text.count("\n") + 1 if text else 0))
    return out


def test_equals_brute_force(spark):
    rng, pool = random.Random(4), []
    for n in [*range(1, 30), *range(30, 400, 25), 1100]:
        pool.append("".join(rng.choice("abcdé ") for _ in range(n)).strip() or "x")
    rows = []
    for i in range(90):
        lines = []
        for _ in range(rng.randrange(0, 7)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = rng.choice(["", "a", "Z", "ж", "𝒳"])
            lines.append("".join(line) + " " * rng.randrange(2))
        rows.append((i * 7 % 90, "\n".join(lines)))
    got = dedup_lines(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_lines) for r in got] == brute(rows)


def test_short_and_very_long_lines(spark):
    long = "word " * 40000
    rows = [(1, "ab\nba\nabc\nxbc\nq"), (2, long + "end"), (3, long + "and"), (4, "x" + long + "end"), (5, long + "or end")]
    got = dedup_lines(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["ab\nba\nq", long + "end", "", "", long + "or end"]


def test_odd_rows(spark):
    rows = [(2, None, None), (1, "", None), (None, "a line", None), (3, "a line\n\nb", None), (3, "a line\n\nb", None), (3, "b\nc", None)]
    got = sorted((str(r.doc_id), str(r.text), r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    kept = {(r[0], r[1]) for r in got}
    assert len(got) == 6 and {("2", "None"), ("1", ""), ("None", "a line")} <= kept
    assert sum(r[1].split("\n").count("b") for r in got) in (1, 2) and all("a line" not in r[1] for r in got if r[0] == "3")
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0
