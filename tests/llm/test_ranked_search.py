"""Ranked search against scores of every document, on made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from countyscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score bigint, item_id string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(rows: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    docs = [(doc_id, collections.Counter(terms(text))) for doc_id, text, *_ in rows if terms(text)]
    total = sum(sum(counts.values()) for _, counts in docs)
    holders = collections.Counter(term for _, counts in docs for term in counts)
    weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in docs:
            m = 75 + 25 * sum(counts.values()) * len(docs) // total
            parts = [weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts]
            if doc_id is not None and sum(parts):
                scores.append((-sum(parts), doc_id))
        out += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables() -> tuple[list, list]:
    rng = random.Random(2)
    word = lambda: f"{'Éa'[rng.random() < 0.5]}{int(rng.paretovariate(0.7)) % 400}"
    rows = [(k, rng.choice(" ,-") .join(word() for _ in range(rng.randint(1, 90))), 1, "clash") for k in range(500)]
    rows += [(900 + k, rows[5][1], None, None) for k in range(40)] + [rows[7], rows[7], (None, rows[5][1], None, None)]
    rows += [(700, None, None, None), (701, " .,", None, None), (702, " ".join(f"a{k % 400}" for k in range(9000)), 0, "")]
    items = [(f"q{k}", " ".join(word() for _ in range(rng.randint(1, 30)))) for k in range(25)]
    items += [items[0], ("q1", "a1 a1 É2"), ("none", None), ("blank", "?!"), ("new", "unseen"), (None, "A3 a3 a4")]
    return rows, items


@pytest.mark.parametrize("limits", [{}, {"LONG": 5}, {"BLOCK": 3, "SEGMENT_ENTRIES": 2000}, {"QUERY_TERMS": 100}])
def test_ranks_match_scoring_every_document(spark, tables, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    rows, items = tables
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    queries = spark.createDataFrame([(*item, 1) for item in items], "item_id string, text string, doc_id int")
    found = ranked_search.rank_documents(docs, queries, best=7).collect()
    assert sorted((tuple(r) for r in found), key=str) == ranked(rows, items, 7)


def test_empty_tables_rank_nothing(spark):
    docs, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert ranked_search.rank_documents(docs, one).count() == 0
    assert ranked_search.rank_documents(one.selectExpr("1L doc_id", "text"), one.where("false")).count() == 0
