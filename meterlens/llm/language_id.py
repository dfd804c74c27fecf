"""Language identification by a bidirectional gated recurrent network on bytes.

The network reads a text in windows of bytes, forwards and backwards, and
labels every position with a probability for each language.  A document's
probabilities are the means over all of its positions.  It is trained here by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.sampling import bounded_sample
from meterlens.llm.shingles import batches_by_bytes

#: Bytes that the network reads in one go, in training and in use.
WINDOW = 64
HIDDEN = 8
#: The network is fitted on about this many documents at most.
TRAINING_DOCS = 2000
STEPS, BATCH, RATE = 300, 128, 0.02
NO_LANGUAGE = "und"
#: Stands for the bytes after the end of a text.
PAD = 10

Params = dict[str, np.ndarray]


def _read(p: Params, side: str, steps: np.ndarray, keep: list[tuple] | None = None) -> np.ndarray:
    """States of one direction after every step, by step, unit and window.

    ``steps`` holds the bytes by step and window.  What backpropagation needs
    is added to ``keep``.
    """
    table, recurrent, candidate = p[f"{side}_in"], p[f"{side}_gates"], p[f"{side}_new"]
    state = np.zeros((HIDDEN, steps.shape[1]), np.float32)
    states = np.empty((len(steps), *state.shape), np.float32)
    for t, step in enumerate(steps):
        given = table.take(step, axis=1)
        gates = recurrent @ state
        gates += given[: 2 * HIDDEN]
        gates *= 0.5  # the logistic function by way of tanh
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = candidate @ (reset * state)
        new += given[2 * HIDDEN :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((state, update, reset, new.copy()))
        new -= state
        new *= update
        state = np.add(state, new, out=states[t])
    return states


def _backpropagate(p: Params, side: str, steps: np.ndarray, kept: list[tuple], wanted: np.ndarray) -> Params:
    """Gradients of one direction's parameters, given those of its states."""
    table, recurrent, candidate = p[f"{side}_in"], p[f"{side}_gates"], p[f"{side}_new"]
    d_table, d_recurrent, d_candidate = np.zeros_like(table.T), np.zeros_like(recurrent), np.zeros_like(candidate)
    carried = np.zeros_like(wanted[0])
    for t in range(len(steps) - 1, -1, -1):
        state, update, reset, new = kept[t]
        carried = carried + wanted[t]
        d_new = carried * update * (1 - new**2)
        d_held = candidate.T @ d_new
        d_gates = np.concatenate([carried * (new - state) * update * (1 - update), d_held * state * reset * (1 - reset)])
        np.add.at(d_table, steps[t], np.concatenate([d_gates, d_new]).T)
        d_recurrent += d_gates @ state.T
        d_candidate += d_new @ (reset * state).T
        carried = carried * (1 - update) + d_held * reset + recurrent.T @ d_gates
    return {f"{side}_in": d_table.T, f"{side}_gates": d_recurrent, f"{side}_new": d_candidate}


def _label(p: Params, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Probabilities of the languages (rows) after one or all steps."""
    odds = p["out"][:, :HIDDEN] @ forward
    odds += p["out"][:, HIDDEN:] @ backward
    odds += p["bias"][:, None]
    np.exp(np.minimum(odds, 60, out=odds), out=odds)
    odds /= odds.sum(axis=-2, keepdims=True)
    return odds


def window_probabilities(p: Params, windows: np.ndarray) -> np.ndarray:
    """Sums of the positions' probabilities, by window and language."""
    steps = np.ascontiguousarray(windows.T)
    forward, backward = _read(p, "forward", steps), _read(p, "backward", steps[::-1])[::-1]
    return sum(_label(p, f, b) for f, b in zip(forward, backward, strict=True)).T


def loss_and_gradients(p: Params, windows: np.ndarray, language: np.ndarray) -> tuple[float, Params]:
    steps, kept_forward, kept_backward = np.ascontiguousarray(windows.T), [], []
    forward, backward = _read(p, "forward", steps, kept_forward), _read(p, "backward", steps[::-1], kept_backward)[::-1]
    chance = _label(p, forward, backward)
    right = np.zeros_like(chance)
    right[:, language, np.arange(len(language))] = 1
    d_logits = (chance - right) / steps.size
    d_states = p["out"].T @ d_logits
    grads = {"out": np.concatenate([np.einsum("tkb,thb->kh", d_logits, s) for s in (forward, backward)], axis=1), "bias": d_logits.sum((0, 2))}
    grads |= _backpropagate(p, "forward", steps, kept_forward, d_states[:, :HIDDEN])
    grads |= _backpropagate(p, "backward", steps[::-1], kept_backward, d_states[::-1, HIDDEN:])
    return float(-np.log((chance * right).sum(1) + 1e-12).mean()), grads


def initial_parameters(languages: int, rng: np.random.Generator) -> Params:
    shapes = {"out": (languages, 2 * HIDDEN), "bias": (languages,)}
    for side in ("forward", "backward"):
        shapes |= {f"{side}_in": (3 * HIDDEN, 256), f"{side}_gates": (2 * HIDDEN, HIDDEN), f"{side}_new": (HIDDEN, HIDDEN)}
    return {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes, and the rows of each text."""
    rows = np.array([-(-len(t) // WINDOW) for t in texts])
    joined = b"".join(t + bytes([PAD]) * (r * WINDOW - len(t)) for t, r in zip(texts, rows, strict=True))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), rows


def train(texts: list[str], languages: list[str], seed: int = 1) -> tuple[Params, list[str]]:
    """Fit the network by Adam; every language has an equal share of each batch."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    windows, rows = _windows([t.encode("utf-8", "replace") for t in texts])
    label = np.repeat([names.index(x) for x in languages], rows)
    places = [found for k in range(len(names)) if len(found := np.flatnonzero(label == k))]
    p = initial_parameters(len(names), rng)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, STEPS * bool(places) + 1):
        batch = np.concatenate([rng.choice(found, -(-BATCH // len(places))) for found in places])
        _, grads = loss_and_gradients(p, windows[batch], label[batch])
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            p[k] = (p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return p, names


def _predict(p: Params, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels, scores = batch.column(1).to_pylist(), [], []
            for start, part in batches_by_bytes(texts):
                windows, rows = _windows(part)
                sums = np.concatenate([np.zeros((0, len(names))), *(window_probabilities(p, windows[i : i + 2048]) for i in range(0, len(windows) * bool(names), 2048))])
                ends = np.cumsum(rows)
                for text, first, end in zip(texts[start : start + len(part)], ends - rows, ends, strict=True):
                    if names and text and any(map(str.isalpha, text)):
                        pooled = sums[first:end].sum(0) / ((end - first) * WINDOW)
                        labels.append(names[int(pooled.argmax())])
                        scores.append(min(1.0, float(pooled.max())))
                    else:
                        labels.append(NO_LANGUAGE)
                        scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text of ``docs``.

    The network learns from ``text`` and ``lang`` of ``labelled``, of which
    about ``TRAINING_DOCS`` documents are used at most; nulls are left out.
    Returns for each row of ``docs`` its ``doc_id``, ``lang_pred`` and
    ``score``, the mean probability of that language over all positions.  A
    text without a letter, or any text if nothing was learned, gets ``und``
    with score 0.  Only ``doc_id`` and ``text`` of ``docs`` are read.
    """
    usable = labelled.where("text is not null and text <> '' and lang is not null").select("doc_id", "text", "lang")
    sample = sorted(map(tuple, bounded_sample(usable, "text", TRAINING_DOCS).select("text", "lang").collect()))
    model = train([s[0] for s in sample], [s[1] for s in sample]) if sample else ({}, [])
    return docs.select("doc_id", F.col("text")).mapInArrow(_predict(*model), "doc_id long, lang_pred string, score double")
