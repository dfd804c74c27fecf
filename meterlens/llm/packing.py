"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are dealt into partitions that are packed on their own by best-fit
decreasing.  Dual feasible functions give a lower bound on the sequences that
any packing of a partition needs.  A partition that meets its bound is done.
The others keep their full sequences and exchange the documents of the rest,
which are dealt anew and packed again.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlens.llm.scratch import Scratch

#: Pieces that one task packs at once.
PART_PIECES = 20_000
#: Exchanges after the first packing.
MAX_EXCHANGES = 4

#: How the vocabulary's texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space of this length is too much for the fast encoder's stack.
LONG_BLANK = re.compile(r"\s{100000}")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, closed boolean"


def encoder(folder: str, name: str = "byte_bpe_50k"):
    """A function from a text to its token ids, for ``name``.json in ``folder``.

    The same ranks in ``name``.tiktoken encode several times faster and to the
    same ids; texts that spell out the special token or hold very long white
    space take the first way.
    """
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))

    def encode(text: str) -> list[int]:
        if SPECIAL in text or LONG_BLANK.search(text):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def _cut(folder: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), 0], "<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end = end, end + capacity
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Put each length into the fullest bin that has room, longest first.

    Returns the bin and the offset of each length, and the number of bins.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, count = 0, 0  # a bit for each room that some bin has
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, b, count = capacity, count, count + 1
        bins[i], offsets[i] = b, capacity - room
        by_room[room - length].append(b)
        open_rooms |= 1 << (room - length)
    return bins, offsets, count


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for these lengths, from dual feasible functions.

    For each e up to half the capacity, lengths above capacity - e count as the
    whole capacity and lengths below e as nothing; no bin can then hold more
    than its capacity.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    bins, words = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    e = np.arange(0, capacity // 2 + 1)
    below = np.maximum(e - 1, 0)
    value = capacity * (bins[-1] - bins[capacity - e]) + words[capacity - e] - np.where(e > 0, words[below], 0)
    return int(-(-value.max() // capacity))


def _pack(capacity: int, exchange: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets, count = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=count)
        certified = count <= fewest_bins(lengths, capacity)
        group["sequence_id"] = bins + ((exchange << 60) | (int(group["part"].iloc[0]) << 24))
        group["offset"] = offsets
        group["closed"] = certified | (filled[bins] == capacity)
        return group.drop(columns="part")

    return run


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = 2048) -> DataFrame:
    """Place every document of ``docs`` in sequences of ``capacity`` tokens.

    A document is the token ids of its ``text`` and an id 0 at its end; a null
    text counts as empty.  Only documents longer than a sequence are cut, so
    that the first piece takes what the full ones leave.  Returns a row for
    each piece: ``doc_id``, ``piece``, ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``.  Repeated rows are packed as often as they
    come; other columns are not read.

    ``tokenizer_folder`` must be readable on every executor.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_folder, capacity), PIECES))
    packed, closed, bins = pieces, [], None
    for exchange in range(MAX_EXCHANGES + 1):
        parts = -(-packed.count() // PART_PIECES)
        if not parts:
            break
        part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(exchange)), F.lit(parts)).alias("part")
        dealt = packed.select("doc_id", "piece", "start", "length", "ids_crc32", part)
        packed = scratch.save(dealt.groupBy("part").applyInPandas(_pack(capacity, exchange), PLACED))
        still_open = packed.where("not closed").agg(F.countDistinct("sequence_id")).first()[0]
        if parts == 1 or exchange == MAX_EXCHANGES or still_open in (0, bins):
            closed.append(packed)
            break
        bins = still_open
        closed.append(packed.where("closed"))
        packed = packed.where("not closed")
    result = spark.createDataFrame([], PLACED)
    for table in closed:
        result = result.unionByName(table)
    return result.drop("closed")
