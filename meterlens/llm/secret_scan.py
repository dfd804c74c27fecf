"""Finding credentials in texts with one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from meterlens.llm.automaton import compile_patterns, linked_rows


class Rule(NamedTuple):
    """A kind of secret: what it looks like, and how many characters its last,
    repeated part needs.  A shorter match is dropped, but its text stays used up."""

    kind: str
    pattern: str
    tail: int = 1


RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 12),
    Rule("access", "AKIA[A-Z0-9]+", 14),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    Rule("repository_token", "gh[opsur]_[A-Za-z0-9]+", 36),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud_key", "AIza[A-Za-z0-9_-]+", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
]

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """Finds the matches of all rules in a text.

    One automaton of all rules reads the bytes once, from the end, and so knows
    at each byte which rules match from there on.  From the leftmost such byte
    the rule's own automaton reads to the end of its longest match; the next
    match begins at that end or later.
    """

    def __init__(self, rules: list[Rule] = RULES):
        self.rules = rules
        self.starts = compile_patterns([rule.pattern for rule in rules], backward=True, anywhere=True)
        self.ends = [compile_patterns([rule.pattern]) for rule in rules]

    def prepare(self) -> Scanner:
        """Link the tables into rows, once in each process that scans."""
        self.start_classes, self.start_row = (self.starts[0] + 1).tobytes(), linked_rows(*self.starts[1:])[0]
        self.end_rows = [((classes + 1).tobytes(), linked_rows(table, marks)) for classes, table, marks in self.ends]
        return self

    def _beginnings(self, data: bytes) -> list[tuple[int, int, int]]:
        """Stretches of bytes at which the same rules match, from left to right."""
        row, mark, end = self.start_row, 0, 0
        found = []
        for back, c in enumerate(data.translate(self.start_classes)[::-1], 1):
            row = row[c]
            if row[0] != mark:
                at = len(data) - back
                if mark:
                    found.append((at + 1, end, mark))
                mark, end = row[0], at + 1
        if mark:
            found.append((0, end, mark))
        return found[::-1]

    def _longest(self, rule: int, data: bytes, start: int) -> tuple[int, int]:
        """The end of the longest match from ``start`` and the length of its last part."""
        classes, rows = self.end_rows[rule]
        row, end, tail = rows[0], start, 0
        for at in range(start, len(data)):
            row = row[classes[data[at]]]
            if row[0]:
                end, tail = at + 1, tail + 1
            elif all(following is row for following in row[1:]):
                break
        return end, tail

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, rule and end of each match in bytes, sorted."""
        spans, used = [], [0] * len(self.rules)
        for low, high, mark in self._beginnings(data):
            for rule in range(len(self.rules)):
                if mark >> rule & 1:
                    start = max(low, used[rule])
                    while start < high:
                        end, tail = self._longest(rule, data, start)
                        if tail >= self.rules[rule].tail:
                            spans.append((start, rule, end))
                        start = used[rule] = end
        return sorted(spans)


def _characters(data: bytes, places: list[int]) -> dict[int, int]:
    """How many characters stand before each byte of ``places``."""
    before, at, counts = 0, 0, {}
    for place in sorted(set(places)):
        before += len(data[at:place].decode("utf-8", "replace"))
        counts[place], at = before, place
    return counts


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Find what looks like a credential in the ``text`` of every row.

    Returns ``doc_id`` and ``spans``: kind, start and end of each match in
    characters, the end excluded, by start and then in the order of ``rules``.
    Matches of one rule do not overlap; those of different rules may.  Null and
    empty texts have no spans, repeated rows are returned as often as they come,
    and other columns are not read.
    """
    scanner = Scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = scanner.prepare()
        for batch in batches:
            found = []
            for data in batch.column(1):
                data = data.as_py() or b""
                spans = ready.scan(data)
                at = _characters(data, [place for start, _, end in spans for place in (start, end)])
                found.append([{"kind": rules[rule].kind, "start": at[start], "end": at[end]} for start, rule, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS)], ["doc_id", "spans"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
