"""Nearest neighbours by cosine, with multi-index hashing of binary codes.

Vectors are turned by several learned rotations, each of which makes the signs
of the coordinates lose as little as possible, and the signs form a code.
Codes are split into substrings, and each substring has an index of its own.
If two codes differ in at most r bits, they differ in at most r / m bits in
one of m substrings, so looking up all near substrings retrieves every code
within radius r.  What is retrieved is ranked by the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.sampling import bounded_sample
from meterlens.llm.scratch import Scratch

#: The rotations and the radius are fitted on about this many vectors at most.
TRAINING_VECTORS = 10_000
#: Codes hold at least this many bits, in substrings of sixteen.
BITS = 256
#: Share of true neighbours in the sample that lie within the radius.
COVERED = 0.98
#: Vectors and queries that one task compares at once.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1_024


def learn_rotations(x: np.ndarray, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Matrices that turn unit vectors to where their signs describe them best."""
    rng, size, found = np.random.default_rng(seed), x.shape[1], []
    for _ in range(-(-BITS // size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.where(x @ turn > 0, 1.0, -1.0))
            turn = u @ v
        found.append(turn)
    return np.concatenate(found, axis=1)


def codes(x: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The signs of the turned vectors, sixteen to a number."""
    signs = x @ rotations > 0
    signs = np.pad(signs, ((0, 0), (0, -signs.shape[1] % 16)))
    return np.packbits(signs, axis=1).view(np.uint16)


def _distances(index: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.bitwise_count(index ^ query).sum(axis=1, dtype=np.int64)


def fit_radius(x: np.ndarray, rotations: np.ndarray, k: int) -> int:
    """The code distance within which ``COVERED`` of the sample's neighbours lie."""
    own, near = codes(x, rotations), []
    for i in range(0, len(x), -(-len(x) // 500)):
        cosine = x @ x[i]
        cosine[i] = -2
        best = np.argsort(-cosine)[: min(k, len(x) - 1)]
        near += _distances(own[best], own[i]).tolist()
    return int(np.quantile(near, COVERED)) if near else 16 * own.shape[1]


class SubstringIndex:
    """Vectors by the values of each substring of their codes."""

    def __init__(self, own: np.ndarray):
        self.codes = own
        self.values = [np.unique(column, return_inverse=True) for column in own.T]

    def within(self, query: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Every vector whose code is within the radius, or as near as the
        ``least``-th if fewer are."""
        reach, hit = radius // len(self.values), np.zeros(len(self.codes), bool)
        for (values, place), bits in zip(self.values, query, strict=True):
            hit |= (np.bitwise_count(values ^ bits) <= reach)[place]
        found = np.flatnonzero(hit)
        distance = _distances(self.codes[found], query)
        near = found[distance <= radius]
        if len(near) < min(least, len(self.codes)):
            distance = _distances(self.codes, query)
            near = np.flatnonzero(distance <= np.partition(distance, min(least, len(distance)) - 1)[min(least, len(distance)) - 1])
        return near


def _unit(x: np.ndarray) -> np.ndarray:
    largest = np.abs(x).max(axis=1, keepdims=True)  # keeps squares within range
    x = x / largest
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _search(rotations: np.ndarray, radius: int, k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["query"].to_numpy(bool)
        ids, x = group["vec_id"].to_numpy(np.int64), np.array(group["embedding"].tolist(), np.float64)
        own_ids, own, queries, out = ids[~asks], x[~asks], x[asks], []
        if len(own) and len(queries):
            index, unit = SubstringIndex(codes(_unit(own), rotations)), _unit(own)
            for query_id, query, code in zip(ids[asks], _unit(queries), codes(_unit(queries), rotations), strict=True):
                near = index.within(code, radius, k + 1)
                near = near[own_ids[near] != query_id]
                score = (unit[near] * query).sum(axis=1)
                best = np.lexsort((own_ids[near], -score))[:k]
                out += zip([int(query_id)] * len(best), own_ids[near][best].tolist(), np.clip(score[best], -1, 1).tolist(), strict=True)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest_vectors(vectors: DataFrame, query_every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest neighbours by cosine of every ``query_every``-th vector.

    Queries are the rows whose vec_id is divisible by ``query_every``; every
    other row of ``vectors`` (``vec_id``, ``embedding``) is a candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; ties go to the smaller vec_id.
    A query with fewer candidates gets all of them.

    Rows without a vec_id, and vectors that are null, empty, zero or hold a
    null or a number that is not finite, take no part, nor do vectors of
    another length than most.  Of rows that repeat a vec_id, the largest
    vector in Spark's order of arrays counts.  Other columns are not read.

    Blocks of queries meet blocks of indexed vectors, so memory is bounded and
    no pair leaves a task unless it is among a query's nearest there.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector-search")
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & usable)
    kept = scratch.save(kept.groupBy("vec_id").agg(F.max("embedding").alias("embedding")))
    length = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    kept = kept.where(F.size("embedding") == length["n"])
    sample = _unit(np.array([r.embedding for r in bounded_sample(kept, "vec_id", TRAINING_VECTORS).orderBy("vec_id").collect()] or [[1.0] * length["n"]]))
    rotations = learn_rotations(sample)
    radius = fit_radius(sample, rotations, k)

    asked = F.col("vec_id") % query_every == 0
    total, queries = kept.agg(F.count("*"), F.count_if(asked)).first()
    blocks, query_blocks = -(-total // BLOCK_VECTORS), -(-queries // BLOCK_QUERIES)

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    place = F.xxhash64("vec_id")
    candidates = kept.select("vec_id", "embedding", F.lit(False).alias("query"), F.pmod(place, F.lit(blocks)).cast("int").alias("i"), everywhere(query_blocks).alias("j"))
    asking = kept.where(asked).select("vec_id", "embedding", F.lit(True).alias("query"), everywhere(blocks).alias("i"), F.pmod(place, F.lit(max(query_blocks, 1))).cast("int").alias("j"))
    found = candidates.unionByName(asking).groupBy("i", "j").applyInPandas(_search(rotations, radius, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
