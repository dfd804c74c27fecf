"""Exact duplicates found by recipes of content-defined chunks.

A text without its white space is cut where a hash of the last bytes has a
given form, so equal passages are cut alike.  Chunks are deduplicated once, by
their bytes; from then on a document is the ordered list of its chunks'
identifiers, and comparing documents never moves their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.scratch import Scratch

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: A cut depends on this many bytes before it.
WINDOW = 16
#: Mean length of chunks in bytes, a power of two.
MEAN_CHUNK = 1024
#: A stretch without a cut is divided at multiples of this length.
MAX_CHUNK = 16 * MEAN_CHUNK

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``."""
    if len(data) <= WINDOW:
        return [len(data)] if data else []
    value = _GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < WINDOW:  # each step doubles the bytes that a value depends on
        value = value[span:] + (value[:-span] << np.uint32(span))
        span *= 2
    cuts = np.flatnonzero((value >> np.uint32(32 - MEAN_CHUNK.bit_length() + 1)) == 0) + WINDOW
    ends, last = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        ends += range(last + MAX_CHUNK, cut, MAX_CHUNK)
        if cut > last:
            ends.append(cut)
        last = cut
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, chunks, digests, lengths = [], [], [], []
        for text in batch.column(1).to_pylist():
            data = (text or "").encode().translate(None, WHITE_SPACE)
            own, start = [], 0
            for end in cut_points(data):
                own.append(data[start:end])
                start = end
            chunks.append(own)
            names.append([int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True) for c in own])
            digests.append(hashlib.sha256(data).hexdigest())
            lengths.append(len(text or ""))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.array(digests), pa.array(names, pa.list_(pa.int64())), pa.array(chunks, pa.list_(pa.binary()))],
            ["doc_id", "length", "text_sha256", "recipe", "chunks"],
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find texts that are equal but for ASCII white space.

    Of equal texts the longest original stays, then the smallest doc_id (null
    last).  Returns one row for each row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space.  A null text counts as empty.  Of rows that are the same in all of
    this, exactly one is kept.  Other columns are not read.

    A chunk's name is a hash of 64 bits.  Names are verified on the bytes:
    where two chunks share one, the documents that hold it are told apart by
    their whole digest as well.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    recipes = docs.select("doc_id", "text").mapInArrow(_recipes, "doc_id long, length long, text_sha256 string, recipe array<long>, chunks array<binary>")
    recipes = scratch.save(recipes.withColumn("row", F.monotonically_increasing_id()))

    chunk = F.explode(F.arrays_zip(F.col("recipe").alias("name"), F.col("chunks").alias("bytes"))).alias("c")
    contents = recipes.select(chunk).select("c.name", "c.bytes").distinct()
    shared = scratch.save(contents.groupBy("name").count().where("count > 1").select("name"))
    doubtful = recipes.select("row", F.explode("recipe").alias("name")).join(shared, "name").select("row").distinct().withColumn("doubtful", F.lit(True))

    keyed = recipes.select("doc_id", "length", "text_sha256", "recipe", "row").join(doubtful, "row", "left")
    keyed = keyed.withColumn("key", F.struct("recipe", F.when(F.col("doubtful"), F.col("text_sha256")).alias("digest"))).drop("recipe", "doubtful")
    best = F.max(F.struct("length", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row").alias("row"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row")))
    groups = keyed.groupBy("key").agg(best.alias("best"), F.count("*").alias("group_size"))
    joined = keyed.join(groups, "key")
    return joined.select("doc_id", F.col("best.keep_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.keep_row")).alias("kept"), "text_sha256")
