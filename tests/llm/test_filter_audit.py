"""The filter audit against a plain count over every order, on made-up texts."""

from __future__ import annotations

import collections
import random
import re
from itertools import permutations

import numpy as np

from countyscope.llm import filter_audit

SCHEMA = "doc_id bigint, text string, source string, part string, good boolean"


def failed(text: str, copied: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": copied,
    }
    return "".join(name for name, fails in checks.items() if fails)


def test_every_order_matches_a_plain_count(spark):
    rng = random.Random(4)
    texts = []
    for k in range(60):
        words = [f"é{rng.randrange(900 if k % 3 else 60)}" for _ in range(rng.choice([150, 199, 200, 260]))]
        words += ["CAPITALS"] * (k % 4) + ["#"] * (k % 5 == 0)
        texts.append(" ".join(words))
    texts += texts[:9] + [None, "", None, " \n", "x\x0bx\x85x", "A" * 30000]
    rows = [(k * 7 % 101, text, ["a", "b", "", None][k % 4], "clash", None) for k, text in enumerate(texts)]
    rows += [rows[3], (None, texts[0], "a", None, None)]
    labels = [(k, k % 2, int(k % 3 == 0), "clash") for k in range(0, 101, 2)] + [(2, None, 1, None), (None, 1, 1, None)]

    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    marks = collections.defaultdict(lambda: [False, False])
    for doc_id, quality, toxic, _ in labels:
        if doc_id is not None:
            marks[doc_id] = [marks[doc_id][0] or quality == 1, marks[doc_id][1] or toxic == 1]
    judged = collections.defaultdict(list)
    for doc_id, text, source, *_ in rows:
        copied = doc_id is not None and doc_id != first[text or ""]
        judged[source or ""].append((failed(text or "", copied), *marks.get(doc_id, (False, False))))
    want, shapley = {}, collections.Counter()
    for part, documents in judged.items():
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in d[0] for d in documents) - len(gone),
                    sum(d[0] == name for d in documents),
                    sum(d[1] for d in gone),
                    sum(d[2] for d in gone),
                )
    found = filter_audit.audit_filters(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, part string"),
    ).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in want.items()
    }
    assert len(found) == len(want)


def test_carry_save_counts_equal_bit_sums():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint64).astype(np.uint32)
    for n in (0, 1, 2, 3, 4, 64, 1001):
        want = [int(((words[:n] >> np.uint32(bit)) & 1).sum()) for bit in range(32)]
        assert filter_audit.positional_popcount(words[:n]).tolist() == want


def test_empty_tables_have_no_parts(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
