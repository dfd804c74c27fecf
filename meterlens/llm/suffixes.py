"""Removal of byte strings that occur before, found by sorting suffixes.

A string of ``length`` bytes is sent to where equal strings go by the smallest
hash of the short strings in it.  Neighbouring strings mostly share that hash
and travel as one stretch of text.  A stretch that is equal to an earlier one
repeats it as a whole.  What is left are stretches that agree in part; their
suffixes are sorted in two stages.  Only suffixes that are smaller than their
successors are sorted directly; the others follow from scanning the buckets of
first bytes in order.  Neighbours in the sorted list with a long enough common
prefix are repeats.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.scratch import Scratch, broadcast_if_small
from meterlens.llm.shingles import _BYTE_CODES, BATCH_BYTES, mix, powers

#: Bytes of the short strings whose smallest hash decides where a string goes.
GRAM = 36
#: Stretches whose suffixes one task sorts together, by their bytes.
PART_BYTES = 1_000_000
#: With more distinct stretches under one hash, each string travels alone.
CROWDED = 2_000

STRETCH = "key long, content long, doc_id long, place long, strings int, again boolean"


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _occurs_again(grams: np.ndarray, key: np.ndarray, start: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """Whether each stretch holds its smallest gram at more than one place."""
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    again = np.zeros(len(start), bool)
    for i in range(0, len(start), 4096):
        part = slice(i, i + 4096)
        own, first, last = key[part, None], start[part], (start + count - 1)[part]
        leftmost = first + (windows[first] == own).argmax(axis=1)
        rightmost = last + width - 1 - (windows[last] == own)[:, ::-1].argmax(axis=1)
        again[part] = leftmost < rightmost
    return again


def _stretches(length: int):
    def of(raw: np.ndarray) -> tuple[np.ndarray, ...]:
        power, inverse = powers(len(raw))
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[raw] * power[: len(raw)], dtype=np.uint64))
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(raw) - GRAM + 1])
        low = _smallest_in_windows(grams, length - GRAM + 1)
        start = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        count = np.diff(np.append(start, len(low)))
        content = mix((sums[start + count + length - 1] - sums[start]) * inverse[start] + count.astype(np.uint64))
        return low[start], content, start, count, _occurs_again(grams, low[start], start, count, length - GRAM + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = (text or "").encode()
                if len(data) >= length:
                    key, content, start, count, again = of(np.frombuffer(data, np.uint8))
                    out.append((key, content, np.full(len(key), doc_id), start + (zlib.crc32(data) << 31), count, again))
                    size += len(data)
                if out and size > BATCH_BYTES:
                    yield _rows(out)
                    out, size = [], 0
            if out:
                yield _rows(out)

    return run


def _rows(parts: list[tuple]) -> pa.RecordBatch:
    key, content, doc_id, place, count, again = (np.concatenate(c) for c in zip(*parts, strict=True))
    arrays = [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc_id, pa.int64()), pa.array(place, pa.int64()), pa.array(count, pa.int32()), pa.array(again)]
    return pa.RecordBatch.from_arrays(arrays, ["key", "content", "doc_id", "place", "strings", "again"])


def _fetch(length: int, parts: int):
    """Take the bytes of the stretches listed for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, listed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                for s in listed:
                    start = s["place"] & 0x7FFFFFFF
                    pieces = [(start, s["strings"])] if not s["crowded"] else [(start + i, 1) for i in range(s["strings"])]
                    for at, n in pieces:
                        own = data[at : at + n + length - 1]
                        part = (zlib.crc32(own) if s["crowded"] else s["key"]) % parts
                        rows.append((part, doc_id, s["place"] - start + at, own))
                    if len(rows) > 20_000:
                        yield _listed(rows)
                        rows = []
            yield _listed(rows)

    return run


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "doc_id", "place", "bytes"])


class Suffixes:
    """The suffixes of several strings, compared up to the end of each."""

    SYMBOLS = 7  # of nine bits each, that are compared at once

    def __init__(self, strings: list[bytes]):
        raw = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
        self.ends = np.cumsum([len(s) + 1 for s in strings]) - 1
        raw[self.ends] = 0
        self.text, self.end = raw, np.repeat(self.ends, np.diff(np.append(-1, self.ends)))
        padded, inside = np.append(raw, np.zeros(self.SYMBOLS, np.uint64)), np.ones(len(raw), np.uint64)
        self.packed = np.zeros(len(raw), np.uint64)
        for k in range(self.SYMBOLS):
            symbol = padded[k : k + len(raw)] * inside
            inside *= symbol > 0
            self.packed = (self.packed << np.uint64(9)) | symbol

    def _at(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        return self.packed[np.minimum(suffixes + depth, self.end[suffixes])]

    def _sorted_directly(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Order by the first ``length`` bytes at least, then by place."""
        group, order, tied = np.zeros(len(suffixes), np.int64), np.arange(len(suffixes)), np.arange(len(suffixes))
        for depth in range(0, length, self.SYMBOLS):
            if not len(tied):
                break
            held = order[tied]
            value = self._at(suffixes[held], depth)
            by = np.lexsort((held, value, group[tied]))
            held, value, own = held[by], value[by], group[tied][by]
            order[tied] = held
            new = np.append(True, (own[1:] != own[:-1]) | (value[1:] != value[:-1]))
            group[tied] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
            alone = new & np.append(new[1:], True)
            tied = tied[~alone & (value % 512 > 0)]
        return suffixes[order]

    def sort(self, length: int, least: int = 0) -> np.ndarray:
        """Suffixes in the order of their first ``length`` bytes.

        All that hold ``least`` bytes are there, and at most a few shorter ones.
        """
        text = self.text
        changes = np.flatnonzero(np.append(text[1:] != text[:-1], True))
        run_end = changes[np.searchsorted(changes, np.arange(len(text)))]
        smaller = text[run_end] < text[np.minimum(run_end + 1, len(text) - 1)]
        smaller[self.ends] = True
        # Larger suffixes follow from the next smaller one, so the list ends with that.
        starts, last = np.append(0, self.ends[:-1] + 1), self.ends - least
        places = np.flatnonzero(smaller)
        last = np.where(last >= starts, places[np.searchsorted(places, np.maximum(last, 0))], -1)
        places = places[places <= np.repeat(last, self.ends + 1 - starts)[places]]
        direct = self._sorted_directly(places, length)
        bounds = np.searchsorted(text[direct], np.arange(258, dtype=np.uint64))
        induced: list[list[np.ndarray]] = [[] for _ in range(257)]
        result = []
        for first in range(257):
            # The larger suffixes of a bucket come first; a run of one byte adds to them.
            for found in _growing(induced[first], direct[bounds[first] : bounds[first + 1]]):
                result.append(found)
                before = found[found > 0] - 1
                before = before[~smaller[before]]
                symbol = text[before].astype(np.int64)
                by = np.argsort(symbol, kind="stable")
                before, symbol = before[by], symbol[by]
                cuts = np.flatnonzero(np.diff(symbol)) + 1
                for part in np.split(before, cuts):
                    if len(part):
                        induced[int(text[part[0]])].append(part)
            induced[first] = []
        return np.concatenate(result)

    def equal_neighbours(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Whether each suffix shares ``length`` bytes with the one before it."""
        same = np.arange(1, len(suffixes))
        for depth in [*range(0, length - self.SYMBOLS, self.SYMBOLS), length - self.SYMBOLS]:
            same = same[self._at(suffixes[same], depth) == self._at(suffixes[same - 1], depth)]
        equal = np.zeros(len(suffixes), bool)
        equal[same] = True
        return equal


def _growing(parts: list[np.ndarray], last: np.ndarray) -> Iterator[np.ndarray]:
    """The parts of a list that grows while it is read, and then ``last``."""
    k = 0
    while k < len(parts):
        yield parts[k]
        k += 1
    yield last


def _repeats(length: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "place"], ignore_index=True)
        suffixes = Suffixes(group["bytes"].tolist())
        order = suffixes.sort(length, least=length)
        order = order[suffixes.end[order] - order >= length]
        run_of = np.cumsum(~suffixes.equal_neighbours(order, length))
        # Stretches are in the order of their documents, so the first place is the earliest.
        by = np.lexsort((order, run_of))
        order, run_of = order[by], run_of[by]
        repeat = np.sort(order[1:][run_of[1:] == run_of[:-1]])
        row = np.searchsorted(suffixes.ends, repeat)
        begin = np.append(-1, suffixes.ends)[row] + 1
        opens = np.append(True, (np.diff(repeat) != 1) | (np.diff(row) != 0))[: len(repeat)]
        first = np.flatnonzero(opens)
        strings = np.diff(np.append(first, len(repeat)))
        at = row[first]
        place = group["place"].to_numpy()[at] + (repeat - begin)[first]
        return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[at], "place": place, "strings": strings.astype(np.int32)})

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
                for start, strings in sorted((s["place"] & 0x7FFFFFFF, s["strings"]) for s in spans or ()):
                    end = start + strings + length - 1
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs, removed, at = runs + 1, removed + end - start, end
                    elif end > at:
                        removed, at = removed + end - at, end
                kept.append(data[at:])
                rows.append((doc_id, len(data), removed, runs, b"".join(kept)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier.

    Earlier means in a smaller doc_id, or before it in the same text; all
    strings are judged on the texts as given, and matches never cross texts.
    Returns for each row of ``docs``: ``doc_id``, ``n_bytes`` of the text in
    UTF-8, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the
    remaining bytes.  Null texts are empty.  Rows without a doc_id stay whole
    and remove nothing elsewhere.  Rows that are equal in doc_id and text are
    one document; those with one doc_id and different texts come in the order
    of the texts' checksums.
    """
    scratch = Scratch(docs.sparkSession, "suffixes")
    docs = docs.select("doc_id", "text")
    stretches = docs.where("doc_id is not null").mapInArrow(_stretches(length), STRETCH)
    equal = Window.partitionBy("key", "content")
    by_key = Window.partitionBy("key")
    at = F.struct("doc_id", "place")
    marked = stretches.withColumn("first", F.min(at).over(equal)).withColumn("several", F.min("content").over(by_key) != F.max("content").over(by_key))
    # A stretch that holds its short string twice can repeat strings of its own.
    marked = scratch.save(marked.withColumn("repeat", at != F.col("first")).where("repeat or several or again").drop("first", "several", "again"))

    partly = scratch.save(marked.where("not repeat").drop("repeat").distinct())
    total = partly.agg(F.coalesce(F.sum(F.col("strings") + length), F.lit(0))).first()[0]
    crowded = partly.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    listed = partly.join(crowded, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    checksum = F.shiftright("place", 31).alias("checksum")
    listed = scratch.save(listed.groupBy("doc_id", checksum).agg(F.collect_list(F.struct("key", "place", "strings", "crowded")).alias("stretches")))
    texts = docs.withColumn("checksum", F.crc32(F.encode("text", "utf-8")))
    held = broadcast_if_small(listed, texts, ["doc_id", "checksum"]).dropDuplicates(["doc_id", "checksum"]).select("doc_id", "text", "stretches")
    held = held.mapInArrow(_fetch(length, -(-total // PART_BYTES) or 1), "part long, doc_id long, place long, bytes binary")
    found = held.groupBy("part").applyInPandas(_repeats(length), "doc_id long, place long, strings int")

    spans = marked.where("repeat").select("doc_id", "place", "strings").unionByName(found)
    spans = scratch.save(spans.groupBy("doc_id", checksum).agg(F.collect_set(F.struct("place", "strings")).alias("spans")))
    return texts.join(spans, ["doc_id", "checksum"], "left").select("doc_id", "text", "spans").mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

