"""Packed sequences against the tokenizer and the least possible number of them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from countyscope.llm import packing
from countyscope.llm.scratch import Scratch


def test_sequences_hold_every_piece_once(spark):
    """Made-up texts with marks, special tokens and odd white space; some are longer than a sequence."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    rng = random.Random(6)
    bits = ["a", "Né", "don't", "1²", " ", " ", "  ", "\n", "\t", " ", "漢字", "😀", ".", "<|endoftext|>", "é́", "_x"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.choice([3, 20, 60, 300]))) for _ in range(300)]
    rows = [(k, text, 0) for k, text in enumerate([*texts, None, "", "same", "same", "x" * 3000])]
    rows += [rows[2], (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(4)
    pieces = Scratch(spark, "test").save(packing.tokenize_pieces(docs, path, end_id=0, capacity=64))
    packed = packing.pack(pieces, 64)

    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        want += [(doc_id, k, a, b - a, tuple(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = packed.collect()
    assert sorted(want, key=str) == sorted(
        ((*tuple(r)[:4], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found), key=str
    )
    joined = {r["sequence_id"]: r for r in packing.sequences(packed).collect()}
    for row in found:
        whole = joined[row["sequence_id"]]
        assert len(whole["ids"]) <= 4 * 64 and row["offset"] in whole["offsets"]
        assert whole["ids"][4 * row["offset"] :].startswith(bytes(row["ids"]))
    assert sum(len(r["ids"]) for r in joined.values()) == 4 * sum(r["length"] for r in found)
    assert len(joined) <= 1.02 * sum(r["length"] for r in found) / 64 + 1


def least_sequences(lengths: np.ndarray, capacity: int) -> float:
    """A bound for any packing: pieces over half stand apart, and shorter ones need the room that is left."""
    bounds = []
    for short in range(1, capacity // 2 + 1):
        apart = lengths[lengths > capacity // 2]
        open_ = apart[apart <= capacity - short]
        others = lengths[(lengths >= short) & (lengths <= capacity // 2)].sum()
        bounds.append(len(apart) + max(0, others - (capacity - open_).sum()) / capacity)
    return max(bounds)


@pytest.mark.parametrize("low, high, excess", [(1, 2048, 1.002), (500, 1500, 1.01), (600, 760, 1.01), (1100, 1200, 1)])
def test_plans_use_few_sequences(low, high, excess):
    lengths = np.random.default_rng(3).integers(low, high + 1, 50_000)
    counts = np.bincount(lengths, minlength=2049)
    plan = packing.plan_sequences(counts, 2048)
    used = np.zeros_like(counts)
    for bins in plan:
        assert bins.count > 0 and bins.room == 2048 - sum(length * copies for length, copies in bins.runs) >= 0
        for length, copies in bins.runs:
            used[length] += copies * bins.count
    assert (used == counts).all()
    assert sum(bins.count for bins in plan) <= excess * least_sequences(lengths, 2048) + 1


def test_an_empty_table_has_no_sequences(spark):
    empty = spark.createDataFrame([], "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint")
    assert packing.pack(empty, 2048).count() == 0
    assert packing.plan_sequences(np.zeros(9, int), 8) == []
