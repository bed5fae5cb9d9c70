"""Token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from countyscope.llm import token_files
from countyscope.llm.scratch import Scratch


def test_files_hold_the_tokenizer_ids(spark):
    """Made-up texts with marks, special tokens, accents and odd spaces."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [
        "Don't stop, it's 3.14!! (really)", "ÉTÉ été été Straße İstanbul ΣΑΣ", "a<|endoftext|>b <|ENDOFTEXT|>",
        "tab\tand space wide ​", "", None, "漢字 かな 😀😀 x²½", "dogs' 'tis we'll .. ,́", "x" * 5000, "same", "same",
    ]
    rows = [(k // 2 if k > 8 else 20 - k, text) for k, text in enumerate(texts)] + [(None, "no id")]
    out = f"{Scratch(spark, 'test').root}/ids"
    token_files.write_token_table(spark.createDataFrame(rows, "doc_id bigint, text string"), out, path, end_id=2)
    found = sorted(token_files.read_token_table(spark, out).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(want, key=str) == sorted(((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found), key=str)
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
