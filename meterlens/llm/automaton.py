"""Deterministic automata over bytes, compiled from regular expressions.

The patterns may hold literals, ``\\xHH`` and other escaped characters, classes
``[...]``, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+`` and ``{m}``,
``{m,}``, ``{m,n}``, all in ASCII.
"""

from __future__ import annotations

import numpy as np

QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class Places:
    """The symbols of a pattern and which of them may follow each other.

    ``symbols`` holds the bytes that each place accepts, ``follow`` the places
    after it, ``first`` and ``last`` those where a match may begin and end.
    """

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0
        self.symbols: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        empty, self.first, self.last = self._any_of(False)
        if empty or self.at < len(pattern):
            raise ValueError(f"pattern matches nothing or is malformed at {self.at}: {pattern}")

    def _peek(self, texts: str) -> bool:
        return self.at < len(self.pattern) and self.pattern[self.at] in texts

    def _take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def _join(self, left, right):
        """One part after another; a part is (may be empty, first places, last places)."""
        for place in left[2]:
            self.follow[place] |= right[1]
        return left[0] and right[0], left[1] | right[1] if left[0] else left[1], left[2] | right[2] if right[0] else right[2]

    def _any_of(self, fold: bool):
        empty, first, last = self._sequence(fold)
        while self._peek("|"):
            self.at += 1
            other = self._sequence(fold)
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self, fold: bool):
        whole = (True, set(), set())
        while self.at < len(self.pattern) and not self._peek("|)"):
            start = self.at
            part = self._item(fold)
            least, most = self._count()
            after = self.at
            if least == 0:
                part = (True, *part[1:])
            for n in range(1, max(least, most or 1)):  # a repeated part is read again, as places of its own
                whole, self.at = self._join(whole, part), start
                part = self._item(fold)
                if n >= least:
                    part = (True, *part[1:])
            if most is None:
                self._join(part, part)
            whole, self.at = self._join(whole, part), after
        return whole

    def _count(self) -> tuple[int, int | None]:
        if self._peek("?*+"):
            return QUANTIFIERS[self._take()]
        if not self._peek("{"):
            return 1, 1
        end = self.pattern.index("}", self.at)
        least, comma, most = self.pattern[self.at + 1 : end].partition(",")
        self.at = end + 1
        return int(least), int(most) if most else None if comma else int(least)

    def _item(self, fold: bool):
        if self._peek("("):
            self.at += 1
            if self.pattern.startswith("?i:", self.at):
                self.at, fold = self.at + 3, True
            part = self._any_of(fold)
            self.at += 1
            return part
        if self._peek("["):
            self.at += 1
            chars: set[int] = set()
            while not self._peek("]"):
                low = high = self._char()
                if self._peek("-") and self.pattern[self.at + 1] != "]":
                    self.at += 1
                    high = self._char()
                chars |= set(range(low, high + 1))
            self.at += 1
        else:
            chars = {self._char()}
        if fold:
            chars |= {ord(c) for b in chars for c in (chr(b).lower(), chr(b).upper())}
        self.symbols.append(frozenset(chars))
        self.follow.append(set())
        place = {len(self.symbols) - 1}
        return False, place, place

    def _char(self) -> int:
        char = self._take()
        if char != "\\":
            return ord(char)
        if self._peek("x"):
            self.at += 3
            return int(self.pattern[self.at - 2 : self.at], 16)
        return ord(self._take())


def compile_patterns(patterns: list[str], backward: bool = False, anywhere: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One minimal automaton for all ``patterns``.

    Returns the class of each byte, the next state for each state and class, and
    for each state a number with a bit for every pattern that a match of ends
    there.  The first state is the start.  ``backward`` reads texts from their
    end, so that matches end where they begin in the text; ``anywhere`` lets
    them begin at every byte, not only the first.
    """
    symbols, follow, entry, final = [], [], set(), {}
    for bit, pattern in enumerate(patterns):
        places, shift = Places(pattern), len(symbols)
        ahead = [set() for _ in places.follow] if backward else places.follow
        if backward:
            for place, nexts in enumerate(places.follow):
                for following in nexts:
                    ahead[following].add(place)
        begin, end = (places.last, places.first) if backward else (places.first, places.last)
        symbols += places.symbols
        follow += [{p + shift for p in nexts} for nexts in ahead]
        entry |= {p + shift for p in begin}
        final |= {p + shift: 1 << bit for p in end}

    # Bytes that all places treat alike are one class.
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in symbols), len(kinds)) for b in range(256)], np.uint8)
    accepts = [frozenset(p for p, yes in enumerate(kind) if yes) for kind in kinds]

    # Subset construction: a state is the set of places just read.
    start = frozenset([-1])
    states, table, queue = {start: 0}, [], [start]
    for state in queue:
        reach = set(entry) if anywhere or state is start else set()
        for place in state - start:
            reach |= follow[place]
        row = []
        for accepted in accepts:
            target = frozenset(reach & accepted)
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            row.append(states[target])
        table.append(row)
    marks = np.array([np.bitwise_or.reduce([final.get(p, 0) for p in state] or [0]) for state in queue], np.int64)
    return classes, *_minimal(np.array(table), marks)


def _minimal(table: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text tells apart: split them by their marks, then by
    where they lead, until nothing splits."""
    groups, count = np.unique(marks, return_inverse=True)[1], 0
    while groups.max() + 1 > count:
        count = groups.max() + 1
        groups = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].reshape(-1)
    _, members = np.unique(groups, return_index=True)
    order = np.argsort(members)  # the start state comes first
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    members = members[order]
    return rank[groups[table[members]]], marks[members]


def linked_rows(table: np.ndarray, marks: np.ndarray) -> list[list]:
    """The automaton as rows that hold each other: ``row[0]`` is the state's mark
    and ``row[c + 1]`` the row after a byte of class ``c``."""
    rows: list[list] = [[mark] for mark in marks.tolist()]
    for row, nexts in zip(rows, table.tolist(), strict=True):
        row.extend(rows[n] for n in nexts)
    return rows
