"""Set-similarity join of documents on word n-grams, for any Jaccard bound.

The join is size-aware.  Two sets with Jaccard similarity of at least t that
hold a and b elements share at least t(a + b)/(1 + t) of them.

- Light (small) sets list every subset of the sizes that such an overlap can
  have; two linked light sets have a subset in common.
- Heavy (large) sets are found by inverted lists.  Linked sets differ in few
  elements, so when the elements are dealt into more blocks than that, some
  blocks are the same in both.  The lists are keyed by whole blocks, because
  lists of single n-grams become long wherever documents share a passage.
  Blocks that happen to hold few elements are left out as long as the set has
  fewer of them than there are blocks to spare: then a fuller one is shared
  too.  Light sets near the boundary enter these lists as well.

The boundary is the largest size at which listing subsets costs less than the
blocks with the comparisons that they cause.  Both kinds of keys only propose
candidates; each proposed group is then compared exactly.

Below a similarity of ``FULL_BLOCKS`` hundredths, blocks hold so few elements
that documents which merely share a passage have some in common.  There the
members of a list are put in an order that brings similar sets together, each
list by another MinHash value, and neighbours whose MinHash values disagree
are no candidates.  Two linked sets are missed only if they are apart in every
list that they share, or if their values differ far more than their elements.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, floor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.components import connected_components
from meterlens.llm.scratch import Scratch, broadcast_if_small
from meterlens.llm.shingles import BASE, MASK, mix, shingle_sets

#: Sizes of heavy sets fall into classes that grow by this factor.
CLASS_GROWTH = 1.25
#: Blocks beyond those that differences can reach, as a part of the latter.
SPARE_BLOCKS = 0.1
#: Blocks with less than this part of the mean are not listed if enough others are.
THIN_BLOCK = 0.45
#: Cost of the comparisons that one block key causes, in keys written.
COMPARISON_COST = 8
#: From this similarity on, in hundredths, all members of a list are candidates.
FULL_BLOCKS = 85
#: MinHash values of a set, and how many neighbours in a list must share.
SKETCH, AGREEING = 32, 14
#: A group of candidates is compared in blocks of about this many shingles.
BLOCK_SHINGLES = 500_000
#: What a set counts towards a block beside its shingles.
SET_OVERHEAD = 500

_TURNS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
_PART, _SUM = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _overlap_slack(n: int, percent: int) -> int:
    """How many elements of a set of size n may be missing in a linked set."""
    return n - -(-percent * n // 100)


def _subset_count(n: int, percent: int) -> int:
    return sum(comb(n, d) for d in range(_overlap_slack(n, percent) + 1))


def _size_class(n: float) -> int:
    c = 0
    while CLASS_GROWTH**c <= n:
        c += 1
    return c


def _blocks(size_class: int, percent: int) -> tuple[int, int]:
    """Into how many blocks the class's sets are dealt, and how many of them
    linked sets have in common at least, when the smaller is in the class."""
    differences = floor(CLASS_GROWTH**size_class * (100 - percent) / percent)
    spare = 1 + floor(SPARE_BLOCKS * differences)
    return differences + spare, spare


def light_boundary(percent: int) -> int:
    """The largest set size for which subsets are cheaper than blocks."""
    n = 1
    while _subset_count(n + 1, percent) <= COMPARISON_COST * _blocks(_size_class(n + 1), percent)[0]:
        n += 1
    return n


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(mix(shingles ^ _SUM).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def candidate_keys(shingles: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    """Keys of which any linked set has at least one in common."""
    n, keys = len(shingles), []
    spread = mix(shingles ^ _SUM)
    if n <= boundary:
        total = int(spread.sum(dtype=np.uint64))
        for d in range(_overlap_slack(n, percent) + 1):
            sums = [(total - sum(int(spread[i]) for i in left)) & MASK for left in combinations(range(n), d)]
            keys.append(np.array(sums, np.uint64) + np.uint64(n - d))
    if n * 100 >= percent * (boundary + 1):
        dealt = mix(shingles ^ _PART)
        for c in range(_size_class(n * percent / 100), _size_class(n) + 1):
            blocks, common = _blocks(c, percent)
            part = dealt % np.uint64(blocks)
            order = np.argsort(part, kind="stable")
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread[order], dtype=np.uint64)])
            at = np.searchsorted(part[order], np.arange(blocks + 1, dtype=np.uint64))
            key = sums[at[1:]] - sums[at[:-1]] + np.arange(blocks, dtype=np.uint64) * np.uint64(BASE) + np.uint64((c + 1) << 40)
            full = np.diff(at) >= THIN_BLOCK * CLASS_GROWTH ** (c - 1) / blocks
            keys.append(key[full] if blocks - full.sum() < common else key)
    return mix(np.concatenate(keys)).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    low = np.full(SKETCH, ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[i : i + 4096, None] * _TURNS).min(axis=0))
    return (low >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _lists(arrays: list[np.ndarray | None], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *(0 if a is None else len(a) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, kind), *(a for a in arrays if a is not None)])))


def _describe(width: int, percent: int):
    boundary = light_boundary(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys, orders, sketches, seen = [], [], [], [], [], set()
            for doc_id, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), width), strict=True):
                sizes.append(len(own))
                prints.append(fingerprint(own) if len(own) else None)
                new = len(own) and doc_id is not None and prints[-1] not in seen
                keys.append(candidate_keys(own, percent, boundary) if new else None)
                sketches.append(sketch(own) if new and percent < FULL_BLOCKS else None)
                orders.append(None if sketches[-1] is None else sketches[-1][keys[-1] % SKETCH])
                if new:
                    seen.add(prints[-1])
            listed = [_lists(keys, np.int64), _lists(orders, np.int32), _lists(sketches, np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), *listed], ["doc_id", "n_shingles", "print", "keys", "orders", "sketch"])

    return run


def _candidates(scratch: Scratch, described: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of sets that connect every group of candidates."""
    if percent >= FULL_BLOCKS:
        by_key = Window.partitionBy("key").orderBy("print").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        listed = described.select("print", F.explode("keys").alias("key"))
        return listed.select(F.first("print").over(by_key).alias("a"), F.col("print").alias("b")).where("a <> b")
    listed = described.select("print", F.explode(F.arrays_zip("keys", "orders")).alias("k")).select("print", F.col("k.keys").alias("key"), F.col("k.orders").alias("order"))
    before = F.lag("print").over(Window.partitionBy("key").orderBy("order", "print"))
    pairs = scratch.save(listed.select(before.alias("a"), F.col("print").alias("b")).where("a <> b").distinct())
    sketches = described.where(F.size("sketch") > 0).groupBy("print").agg(F.first("sketch").alias("sketch"))
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("print").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    agreeing = F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda same: same))
    return pairs.where(agreeing >= AGREEING).select("a", "b")


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are linked, as a square boolean matrix."""
    n = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), n)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        held[row[lo:hi], column[lo:hi] - start] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    np.fill_diagonal(both, n)
    return 100 * both >= percent * (n[:, None] + n[None, :] - both)


def spanning_pairs(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """The edges of a spanning tree of each component of a square matrix."""
    a, b, left = [], [], np.ones(len(linked), bool)
    for i in range(len(linked)):
        if left[i]:
            left[i], front = False, [i]
            while front:
                x = front.pop()
                near = np.flatnonzero(linked[x] & left).tolist()
                a += [x] * len(near)
                b += near
                front += near
                left &= ~linked[x]
    return a, b


def _compare(width: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        by_print = {fingerprint(s): s for s in shingle_sets(group["text"].tolist(), width) if len(s)}
        prints = np.array(list(by_print), np.int64)
        a, b = spanning_pairs(links(list(by_print.values()), percent))
        return pd.DataFrame({"a": prints[a], "b": prints[b]})

    return run


def ngram_jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets are similar.

    Two documents link when the intersection of their sets of ``width``-word
    shingles holds at least ``percent`` hundredths of the union (50 or more).
    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that is reachable over links.

    Texts that are null or have no words have an empty set and link with
    nothing, and so do rows without a doc_id, whose component_id is null.
    Rows that repeat a doc_id are each measured by their own text.  Other
    columns of ``docs`` are not read.

    Documents with equal sets are one node of the graph.  Groups of nodes that
    share keys are compared by matrix products in blocks of bounded size, from
    which only spanning trees are returned, so large groups of near copies
    never turn into rows of pairs.
    """
    scratch = Scratch(docs.sparkSession, "ngram-jaccard")
    docs = docs.select("doc_id", "text")
    described = scratch.save(docs.mapInArrow(_describe(width, percent), "doc_id long, n_shingles long, print long, keys array<long>, orders array<int>, sketch array<int>"))

    groups = connected_components(scratch, _candidates(scratch, described, percent))

    nodes = described.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = scratch.save(groups.join(nodes, groups.node == nodes.print).select("doc_id", "node", "component", "n"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.col("n") + SET_OVERHEAD) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = scratch.save(placed.select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = broadcast_if_small(placed, docs, "doc_id").groupBy("component", "i", "j").applyInPandas(_compare(width, percent), "a long, b long")
    linked = connected_components(scratch, links)

    labelled = described.select("doc_id", "n_shingles", "print").join(linked, F.col("print") == F.col("node"), "left")
    labelled = labelled.select("doc_id", "n_shingles", F.coalesce("component", "print").alias("label"))
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "label", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id"))
