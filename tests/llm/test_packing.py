"""Packing: round trip of the ids, gapless sequences and the lower bound."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterlens.llm.packing import best_fit_decreasing, encoder, fewest_bins, pack_documents

SCHEMA = "doc_id long, text string, piece string"


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


def test_round_trip(spark, folder):
    texts = {i: ("wörd " if i % 3 else "a  b\n") * (i * 37 % 2000) for i in range(60)} | {100: None, 101: "", 102: "x <|endoftext|> y", 103: "zz%%% " * 5000}
    got = pack_documents(spark.createDataFrame([(k, v, None) for k, v in texts.items()], SCHEMA), folder).collect()
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {k: np.array([*full.encode(v or "", add_special_tokens=False).ids, 0], "<u4") for k, v in texts.items()}
    covered, sequences = dict.fromkeys(texts, 0), {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == covered[r.doc_id] and zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32
        assert r.piece == 0 or r.length == 2048
        covered[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {k: len(v) for k, v in ids.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= fewest_bins(np.array([r.length for r in got]), 2048) + 1


def test_exchange_keeps_all_pieces(spark, folder, monkeypatch):
    monkeypatch.setattr("meterlens.llm.packing.PART_PIECES", 40)
    rows = [(i, "word " * (i * 131 % 1500), None) for i in range(300)] * 2
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert len(got) == 600 and len({(r.sequence_id, r.offset) for r in got}) == 600
    # A certified part may end with one sequence that is not full.
    assert len({r.sequence_id for r in got}) <= fewest_bins(np.array([r.length for r in got]), 2048) + 600 // 40
    assert pack_documents(spark.createDataFrame([], SCHEMA), folder).collect() == []


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 101, 60)
        bins, offsets, count = best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100 and fewest_bins(lengths, 100) <= count
    assert fewest_bins(np.array([60, 60, 60]), 100) == 3


def test_fast_ids_equal_the_full_tokenizer(folder):
    full, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), encoder(folder)
    for text in ("It's  two\n\n words\t!", " É 12345 %%%x 　y ", "\x1f\x85 a'll", "a" * 3000, "a" + " " * 1_000_000 + "b", "\n \u3000" * 200_000):
        assert encode(text) == full.encode(text, add_special_tokens=False).ids
