"""Word-shingle sets of whole texts, computed in vectorised batches.

A text is lower-cased over A-Z and cut into words at ASCII white space
(space and the control characters 9 to 13).  Its set holds the distinct
hashes of its runs of ``width`` consecutive words; a shorter, non-empty text
is one shingle.  Null texts and texts without words have an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
BATCH_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES_LOWER = _BYTE_CODES[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    size = max(BATCH_BYTES, 1 << int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    return _POWERS[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches_by_bytes(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``BATCH_BYTES`` at a time, each with
    the position of its first text."""
    start, held, size = 0, [], 0
    for i, t in enumerate(texts):
        b = (t or "").encode("utf-8", "replace")
        if held and size + len(b) > BATCH_BYTES:
            yield start, held
            start, held, size = i, [], 0
        held.append(b)
        size += len(b) + 1
    if held:
        yield start, held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, the number of words of each
    text, and where words start in the texts joined by one byte."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    power, inverse = powers(len(raw))
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES_LOWER[raw] * power[: len(raw)], dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    return words, np.diff(np.searchsorted(starts, bounds)), starts - 1


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in batches_by_bytes(texts):
        words, counts, _ = word_hashes(part)
        n = len(words)
        rolled = np.zeros(max(n - width + 1, 0), np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(BASE) + words[k : k + len(rolled)]
        rolled = mix(rolled)
        at = 0
        for c in counts:
            if c >= width:
                own = np.sort(rolled[at : at + c - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif c:
                whole = np.uint64(c)
                for w in words[at : at + c]:
                    whole = np.uint64((int(whole) * BASE + int(w)) & MASK)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
            at += c
