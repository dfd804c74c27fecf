"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features, and those of the lines before and
after it, speak for one or the other, and neighbouring lines influence each
other.  Forward-backward passes give each line's probability of being good;
their mean, weighted by length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlens.llm.sampling import bounded_sample
from meterlens.llm.shingles import batches_by_bytes, word_hashes

#: The field is fitted on about this many labelled documents at most.
TRAINING_DOCS = 4000
STEPS, RATE, SHRINKAGE = 120, 0.15, 1e-4
#: Documents are taken for good from this score on.
GOOD = 0.3

LOWER, UPPER, DIGIT, SPACE, STOP, CALL, SIGN, BAR, OTHER = range(9)
_KIND = np.full(256, SIGN, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = LOWER, UPPER, DIGIT, OTHER
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[[44, 46]], _KIND[[33, 63]], _KIND[124] = STOP, CALL, BAR


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines in order, their lengths, and the lines of each text."""
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    line = np.cumsum(raw == 10) - (raw == 10)
    lines = np.array([t.count(b"\n") + 1 for t in texts])
    kind, total = _KIND[raw], int(lines.sum())
    count = np.bincount(line * 9 + kind, minlength=total * 9).reshape(total, 9)
    same = np.flatnonzero((kind[1:] == kind[:-1]) & (kind[1:] >= CALL) & (kind[1:] < OTHER))
    hashes, _, starts = word_hashes(texts)
    words = np.maximum(np.bincount(line[starts], minlength=total), 1)
    again = np.bincount(line[starts[1:][hashes[1:] == hashes[:-1]]], minlength=total)
    marks = np.bincount(line[same], minlength=total)
    length = count.sum(1)
    letters = np.maximum(count[:, [LOWER, UPPER, OTHER]].sum(1), 1)
    own = np.column_stack(
        [
            count[:, UPPER] / letters,
            count[:, [DIGIT, STOP, CALL, SIGN, BAR, OTHER]] / np.maximum(length, 1)[:, None] * 4,
            marks / np.maximum(length, 1) * 4,
            again / words * 2,
            np.minimum(length / words, 30) / 10,
            np.log1p(length) / 5,
            np.log1p(words) / 5,
        ]
    )
    first = np.cumsum(lines) - lines
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = after[first + lines - 1] = 0
    return np.column_stack([np.ones(total), own, before, after]), length, lines


def marginals(odds: np.ndarray, coupling: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of bad and good for every line, and expected numbers of
    neighbours by both labels.

    ``odds`` are the lines' log-odds of being good by themselves, ``coupling``
    the scores of neighbouring labels.  All texts advance together, one line
    at a time.
    """
    first = np.cumsum(lines) - lines
    order = np.argsort(-lines, kind="stable")
    first, count = first[order], lines[order]
    own = np.exp(np.column_stack([np.minimum(-odds, 0), np.minimum(odds, 0)]))
    step = np.exp(coupling - coupling.max())
    forward, backward = np.empty_like(own), np.ones_like(own)
    running = [first[: np.searchsorted(-count, -t)] + t for t in range(int(count.max()))]
    for t, at in enumerate(running):
        forward[at] = own[at] * (forward[at - 1] @ step if t else 1)
        forward[at] /= forward[at].sum(1, keepdims=True)
    for at in reversed(running[1:]):
        backward[at - 1] = (own[at] * backward[at]) @ step.T
        backward[at - 1] /= backward[at - 1].sum(1, keepdims=True)
    chance = forward * backward
    chance /= chance.sum(1, keepdims=True)
    at = np.concatenate([np.zeros(0, int), *running[1:]])
    pairs = forward[at - 1][:, :, None] * step * (own[at] * backward[at])[:, None, :]
    return chance, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def train(texts: list[str], good: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and the coupling; each line takes its document's label."""
    parts = [line_features(part) for _, part in batches_by_bytes(texts)]
    features, _, lines = (np.concatenate(x) for x in zip(*parts, strict=True))
    label = np.repeat(np.array(good), lines)
    neighbours = np.array([(lines - 1)[np.array(good) == k].sum() for k in (0, 1)])
    # A document counts as one case, however many lines it has.
    share = np.repeat(1 / lines, lines) / len(lines)
    x = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for n in range(1, STEPS + 1):
        weights, coupling = x[:-4], x[-4:].reshape(2, 2)
        chance, pairs = marginals(features @ weights, coupling, lines)
        slope = np.concatenate([features.T @ ((chance[:, 1] - label) * share), ((pairs - np.diag(neighbours)) / max(len(label), 1)).ravel()]) + SHRINKAGE * x
        slope[-4:] += 0.05 * x[-4:]  # whole documents share a label, which overstates how much lines do
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - RATE * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return x[:-4], x[-4:].reshape(2, 2)


def score_texts(texts: list[str | None], weights: np.ndarray, coupling: np.ndarray) -> Iterator[float]:
    for _, part in batches_by_bytes(texts):
        features, length, lines = line_features(part)
        chance, _ = marginals(features @ weights, coupling, lines)
        first, weight = np.cumsum(lines) - lines, length + 1.0
        yield from np.clip(np.add.reduceat(chance[:, 1] * weight, first) / np.add.reduceat(weight, first), 0, 1).tolist()


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by its quality.

    The field learns from ``text`` and ``quality`` (1 good, 0 bad) of
    ``labelled``, of which about ``TRAINING_DOCS`` rows are used at most;
    nulls are left out.  Returns ``doc_id``, ``score`` (0 to 1, higher for
    better) and ``predicted`` (1 from ``GOOD`` on) for each row of ``docs``.
    Null and empty texts are scored as one line without a character.  If
    nothing was learned, every score is one half.  Only ``doc_id`` and
    ``text`` of ``docs`` are read.
    """
    usable = labelled.where("text is not null and quality in (0, 1)").select("text", "quality")
    sample = sorted(map(tuple, bounded_sample(usable, "text", TRAINING_DOCS).collect()))
    size = line_features([b""])[0].shape[1]
    weights, coupling = train([s[0] for s in sample], [s[1] for s in sample]) if sample else (np.zeros(size), np.zeros((2, 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array(list(score_texts(batch.column(1).to_pylist(), weights, coupling)), float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= GOOD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
