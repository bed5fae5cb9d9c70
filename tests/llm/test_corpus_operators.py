"""Corpus operators against plain-Python versions, on small made-up documents."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countyscope.llm import (
    chat,
    decontaminate,
    elias_fano,
    language_model,
    line_crf,
    minhash,
    mixing,
    near_duplicates,
    outliers,
    repeated_passages,
    sharding,
)
from countyscope.llm.components import connected_components
from countyscope.llm.scratch import Scratch

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, shard string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, edited copies, shared passages, and odd rows: nulls, repeats, a long text."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(12)]
    texts = list(base)
    for k, text in enumerate(base[:6]):
        words = text.split()
        for edits in (1, 3, 9):
            edited = list(words)
            for at in rng.sample(range(len(words)), edits):
                edited[at] = "edit" + str(at)
            texts.append(" ".join(edited))
        texts.append(text.upper() if k % 2 else text)
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 20 + k)}" for k in range(3)]
    texts += [prose(rng, 40000), "", " \n\t", None, None, "one", "one", "two words", "x\n" * 50, "a b c d e " * 40]
    out = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, 1, "row", "old") for k, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, base[0], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def union_find(size: int, links) -> list[int]:
    parent = list(range(size))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    return [find(k) for k in range(size)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    frame = spark.createDataFrame(edges, "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in connected_components(frame, Scratch(spark, "test")).collect()}
    assert found == {**{k: 0 for k in range(1, 31)}, **{k: 100 for k in range(101, 140)}, 200: 199}


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    links = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    root = union_find(len(rows), links)
    least = {}
    for k, r in enumerate(root):
        least[r] = min((i for i in (least.get(r), rows[k][0]) if i is not None), default=None)
    want = collections.Counter((rows[k][0], len(sets[k]), least[root[k]]) for k in range(len(rows)))
    found = near_duplicates.near_duplicates(docs, width=4).collect()
    assert collections.Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_document_of_each_group_stays(docs, rows):
    kept = near_duplicates.drop_near_duplicates(docs, width=4)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 3 in ids


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 10)
    rng = random.Random(2)
    words = prose(rng, 200).split()
    copies = [(k, " ".join([*words[:k], f"x{k}", *words[k + 1 :]])) for k in range(70)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(copies, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_similar_pairs_agree_with_each_other():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(40)]
    bounds = np.append(0, np.cumsum([len(s) for s in sets]))
    values = np.concatenate(sets)
    want = {
        (a, b)
        for a in range(40)
        for b in range(a)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 50 * len(np.union1d(sets[a], sets[b]))
    }
    assert set(zip(*minhash.similar_pairs((values, bounds), None, 50))) == want
    assert set(zip(*minhash.similar_in_groups(np.zeros(40, np.int64), values, bounds, 50))) == want


def test_shared_passages_are_found(docs, rows):
    where = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        for k in range(len(words) - 50):
            where[tuple(words[k : k + 51])].add(doc_id)
    shared = {i for ids in where.values() if len(ids - {None}) > 1 for i in ids - {None}}
    found = repeated_passages.find_repeats(docs).collect()
    assert len(found) == len(rows)
    repeated = {r["doc_id"] for r in found if r["n_repeated"]}
    assert shared <= repeated
    assert not repeated & {6, 7, 8, 9, 10, 11}
    assert all(r["n_removed"] == 0 or min(r["kept_by"]) < r["doc_id"] for r in found)


def test_similar_paragraphs_collide():
    assert repeated_passages.BANDING.recall(0.8) >= 0.95


def test_shared_passages_are_marked_to_their_ends(spark):
    """Made-up texts around a shared passage; some copies have a word changed, added or left out."""
    rng = random.Random(11)
    texts, want = [], {}
    for k in range(60):
        passage = [f"w{rng.randrange(10**6)}" for _ in range(51 + k % 10)]
        copy, at = list(passage), rng.randrange(5, len(passage) - 5)
        if k % 4:
            copy[at : at + (k % 4 != 2)] = [["new"], ["new"], []][k % 4 - 1]
        for doc_id, words in ((2 * k, passage), (2 * k + 1, copy)):
            before, after = ([f"{doc_id}x{n}" for n in range(rng.randrange(40))] for _ in range(2))
            texts.append((doc_id, " ".join([*before, *words, *after])))
            want[doc_id] = [len(before), len(before) + len(words)]
    found = repeated_passages.find_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    for r in found:
        first, end = want[r["doc_id"]]
        assert r["n_repeated"] == end - first
        assert r["removed"] == ([[first, end]] if r["doc_id"] % 2 else [])
        assert r["kept_by"] == ([r["doc_id"] - 1] if r["doc_id"] % 2 else [])


def test_paragraphs_are_looked_up_without_sorting_them(spark, monkeypatch):
    plans, save = [], Scratch.save

    def noted(self, df):
        if {"doc_id", "start"} <= set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(self, df)

    monkeypatch.setattr(Scratch, "save", noted)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        text = prose(random.Random(8), 60)
        found = repeated_passages.find_repeats(spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string"))
        assert {r["doc_id"]: (r["n_repeated"], r["n_removed"]) for r in found.collect()} == {1: (60, 0), 2: (60, 60)}
    finally:
        spark.conf.set(name, before)
    joins = [plan for plan in plans if "Join" in plan]
    assert len(joins) >= repeated_passages.BANDING.bands
    assert all("SortMergeJoin" not in plan for plan in joins)


def test_paragraphs_that_collide_within_their_text_are_left_alone(spark, monkeypatch):
    compared, sets_of = [], repeated_passages._sets_of

    def noted(docs, members):
        compared.extend(r["doc_id"] for r in members.collect())
        return sets_of(docs, members)

    monkeypatch.setattr(repeated_passages, "_sets_of", noted)
    texts = [(k, " ".join(f"{k}x{n}" for n in range(400))) for k in range(20)]
    # Two more texts share a passage, but for one word.
    passage = [f"w{n}" for n in range(200)]
    texts += [(20, " ".join(passage)), (21, " ".join([*passage[:90], "new", *passage[91:]]))]
    found = repeated_passages.find_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_repeated"] for r in found if r["n_repeated"]} == {20: 200, 21: 200}
    assert compared and set(compared) <= {20, 21}


def test_paragraphs_lead_out_through_others_of_their_text():
    rng = np.random.default_rng(4)
    for _ in range(50):
        row = np.sort(rng.integers(0, 12, 60))
        keys = rng.integers(0, 400, (60, repeated_passages.BANDING.bands)).astype(np.uint64)
        shared = np.unique(rng.integers(0, 400, 5)).astype(np.uint64)
        equal = [(a, b) for a in range(60) for b in range(a) if set(keys[a]) & set(keys[b])]
        root = union_find(60, [(a, b) for a, b in equal if row[a] == row[b]])
        out = {k for a, b in equal if row[a] != row[b] for k in (a, b)} | {k for k in range(60) if set(keys[k]) & set(shared)}
        want = [root[k] in {root[x] for x in out} for k in range(60)]
        assert repeated_passages._leading_out(row, keys, shared).tolist() == want


def test_passages_are_found_across_blocks_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_PARAGRAPHS", 1)
    monkeypatch.setattr(repeated_passages, "RANGE_KEYS", 20)
    passage = " ".join(f"w{n}" for n in range(60))
    texts = [(k, f"{passage if k % 3 == 0 else ''} " + " ".join(f"{k}x{n}" for n in range(50))) for k in range(30)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    found = repeated_passages.find_repeats(docs).collect()
    assert {r["doc_id"]: r["n_repeated"] for r in found} == {k: 60 * (k % 3 == 0) for k in range(30)}


def test_statistics_match_plain_counts(docs, rows):
    def count(text):
        text = text or ""
        words, lines = SPACE.findall(text), [x for x in text.split("\n") if SPACE.search(x)]
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + m for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for m in range(5)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = outliers.quality_rules(docs).collect()
    assert collections.Counter((r["doc_id"], *[r[n] for n in names]) for r in found) == collections.Counter(
        (r[0], *count(r[1])) for r in rows
    )
    assert all(r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]) for r in found)


def test_outliers_are_rejected(spark):
    """Made-up texts; a few of them have symbols behind every word."""
    rng = random.Random(9)
    texts = [(k, prose(rng, rng.randint(60, 300)), "en", "a") for k in range(200)]
    texts += [(1000 + k, prose(rng, 100).replace(" ", "*** "), "en", "a") for k in range(10)]
    found = outliers.quality_rules(spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in found.collect()}
    assert not any(kept[1000 + k] for k in range(10)) and sum(kept.values()) >= 195


def test_robust_estimate_has_the_smallest_determinant(spark):
    """Made-up features: a wide group with a tight cluster of outliers to one side."""
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 3, (400, 5)), rng.normal(12, 1, (90, 5))])
    names = list(outliers.FEATURES)
    rows = spark.createDataFrame([("g", *map(float, v)) for v in values], ["grp", *names])
    (found,) = outliers.robust_estimate(rows, Scratch(spark, "test")).collect()
    factor = np.array([[found[f"l_{a}_{b}"] if m <= k else 0 for m, b in enumerate(names)] for k, a in enumerate(names)])
    off = np.linalg.solve(factor, (values - [found[f"s_{a}"] for a in names]).T)
    core = values[np.argsort((off**2).sum(0))[: round(outliers.CORE * len(values))]]
    again = np.linalg.slogdet(outliers.CONSISTENCY * np.cov(core.T, bias=True))[1]
    assert found["log_det"] == pytest.approx(2 * np.log(np.diag(factor)).sum())
    assert found["log_det"] == pytest.approx(again, abs=0.02)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(0)
    for count, limit in ((1, 0), (1, 9), (7, 7), (3000, 10**6), (5000, 90), (300, 2**31)):
        offsets = np.sort(rng.integers(0, limit + 1, count))
        read = elias_fano.Offsets(elias_fano.encode(offsets, limit))
        assert (read.all() == offsets).all()
        assert [read.select(k) for k in range(0, count, 13)] == offsets[::13].tolist()


def test_shards_have_equal_bytes(spark, docs, rows, empty):
    root = Scratch(spark, "test").root
    sharded = sharding.add_shard(docs, 4, f"{root}/a")
    assert sharded.columns == docs.columns
    assert sharded.drop("shard").exceptAll(docs.drop("shard")).isEmpty() and sharded.count() == len(rows)
    assert sharding.add_shard(empty, 4, f"{root}/b").count() == 0
    loads = [0] * 4
    for r in sharded.collect():
        loads[r["shard"]] += len((r["text"] or "").encode()) + 1
    # One text is longer than all others together; the rest is dealt out evenly.
    others = sorted(loads)[:-1]
    assert others[-1] - others[0] <= max(len((r[1] or "").encode()) for r in rows if len(r[1] or "") < 9000) + 1


def test_shards_number_their_rows(spark, docs, rows, empty):
    def records(frame):
        size = sharding.text_size(F.col("text")).alias("size")
        return frame.select("doc_id", size, sharding.virtual_slot().alias("virtual_slot"))

    root = Scratch(spark, "test").root
    found = sharding.shard_by_size(records(docs), 4, f"{root}/a").collect()
    assert collections.Counter((r["doc_id"], r["size"]) for r in found) == collections.Counter(
        (r[0], len((r[1] or "").encode()) + 1) for r in rows
    )
    places = collections.defaultdict(list)
    for r in found:
        places[r["shard"]].append(r["slot"])
    assert set(places) <= set(range(4)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    slot_map = sharding.read_slot_map(spark, f"{root}/a").collect()
    assert sorted(r["virtual_slot"] for r in slot_map) == list(range(sharding.SLOTS))
    assert sharding.shard_by_size(records(empty), 4, f"{root}/b").count() == 0


def test_slot_map_moves_only_what_it_must(spark):
    sizes = spark.range(400).selectExpr("cast(id as int) as virtual_slot", "100 + id % 7 as bytes")
    first = sharding.edit_slot_map(sizes, 8, slots=400).cache()
    loads = [r["b"] for r in first.join(sizes, "virtual_slot").groupBy("shard").agg({"bytes": "sum"}).toDF("s", "b").collect()]
    assert len(loads) == 8 and max(loads) - min(loads) <= 106
    grown = sharding.edit_slot_map(sizes, 9, first, slots=400).withColumnRenamed("shard", "new")
    moved = first.join(grown, "virtual_slot").where("shard <> new").count()
    assert 30 <= moved <= 60
    root = Scratch(spark, "test").root
    sharding.publish_slot_map(first, root, 1)
    sharding.publish_slot_map(grown.withColumnRenamed("new", "shard"), root, 2)
    assert sharding.read_slot_map(spark, root).select("shard").distinct().count() == 9


def test_mix_reaches_capped_targets(docs, rows, empty):
    found = mixing.mix_sizes(docs).collect()
    sizes = collections.Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(SPACE.findall(text or ""))
    names = sorted(s for s in sizes if s is not None) + [None]
    weight = {n: (5, 2, 1)[k % 3] for k, n in enumerate(names)}
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[n] for n in full)
        total = sum(weight[n] for n in names if n not in full)
        target = {n: 2 * sizes[n] if n in full else rest * weight[n] / total for n in names}
        over = {n for n in names if n not in full and target[n] > 2 * sizes[n]}
        if not over:
            break
        full |= over
    assert all(r["target"] == pytest.approx(target[r["source"]]) for r in found)
    assert all(r["taken"] == r["size"] * r["copies"] <= 2 * r["size"] for r in found)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)
    assert mixing.mix_sources(empty).count() == 0
    assert max(r["copies"] for r in found if r["target"] == 2 * r["source_size"]) == 2


def test_passages_of_tests_are_found(spark, docs, rows):
    """Test items cut from the documents, one of them shorter than a window."""
    words = rows[2][1].split()
    items = [(5, " ".join(words[10:40])), (41, rows[7][1].upper()), (6, "two words"), (7, "..."), (8, None), (5, "two, words")]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    split = lambda t: decontaminate.split_words((t or "").encode())
    windows = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[k : k + size])].add(str(item))
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        w, hit, names = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    names |= windows[tuple(w[k : k + size])]
                    hit.update(range(k, k + size))
        want[doc_id, len(w), len(hit), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()] += 1
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_hit"], r["items_sha256"]) for r in found) == want


def test_test_items_in_parts_give_the_same(spark, docs, rows, monkeypatch):
    items = spark.createDataFrame([(k, rows[k][1]) for k in range(5)], "item_id bigint, text string")
    whole = decontaminate.find_passages(docs, items).toPandas()
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 500)
    assert decontaminate.find_passages(docs, items).toPandas().astype(str).equals(whole.astype(str))


def test_chat_windows_read_back(spark):
    """Made-up turns, some of which hold the template's own marks."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    marks = ["<s>", "</s>", "<\\s>", "a\\nb", "", None, "</s>[INST] ok [/INST]"]
    turns = [(1, 0, "system", "be brief")]
    turns += [(1, k, "assistant" if k % 2 else "user", f"{marks[k % 7] or ''} turn {k}") for k in range(1, 700)]
    turns += [(2, k, r, t) for k, (r, t) in enumerate([(None, None), ("a\nb\\", "x"), ("assistant", marks[1])])]
    turns += [(3, 0, "user", "same"), (3, 0, "user", "same"), (None, None, "assistant", "lost")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_windows(frame, path, budget=90, history=2).cache()
    encode = Tokenizer.from_file(path).encode
    for r in windows.collect():
        assert len(encode(r["text"], add_special_tokens=False).ids) <= r["n_tokens"] <= 90
    assert windows.agg({"n_repeated": "max"}).first()[0] == 3
    assert chat.digest_windows(chat.format_windows(frame.limit(0), path)).count() == 0
    by = collections.defaultdict(list)
    for turn in turns:
        by[turn[0]].append(turn)
    for r in chat.digest_windows(windows).collect():
        own = by.pop(r["conv_id"])
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r["n_turns"] == len(own) and r["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["loss_chars"] == len(loss) and r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert not by


def labelled(spark):
    """Made-up good prose, and bad texts in capitals with marks behind each word."""
    rng = random.Random(4)
    texts = [(k, "\n".join(prose(rng, 15) for _ in range(rng.randint(1, 9)))) for k in range(240)]
    texts = [(k, t.upper().replace(" ", "!! ") if k % 4 == 0 else t) for k, t in texts] + [(900, None), (901, ""), (None, "a b")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(240)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    return docs, labels


def test_line_classifier_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    model = line_crf.train(docs, labels)
    found = line_crf.score_quality(docs, model).collect()
    assert len(found) == 243 and all(0 <= r["score"] <= 1 for r in found)
    tested = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 240]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found if r["doc_id"] is not None)
    assert np.mean([r["predicted"] == int(r["doc_id"] % 4 != 0) for r in tested]) > 0.95
    assert line_crf.keep_good(docs, model).columns == docs.columns
    neutral = line_crf.train(docs, labels.limit(0))
    assert {r["score"] for r in line_crf.score_quality(docs.where("doc_id < 9"), neutral).collect()} == {0.5}


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    model = line_crf.LineModel(np.zeros(1), np.ones(1), np.ones(1), rng.normal(size=(2, 2)))
    evidence, bounds = rng.normal(size=9), np.array([0, 4, 4, 5, 9])
    forward, backward = model.messages(evidence, bounds)
    for a, b in zip(bounds, bounds[1:]):
        weight = {}
        for code in range(2 ** (b - a)):
            state = [code >> k & 1 for k in range(b - a)]
            moves = sum(model.moves[x, y] for x, y in zip(state, state[1:]))
            weight[tuple(state)] = np.exp(moves + sum(e for e, s in zip(evidence[a:b], state) if s))
        for k in range(b - a):
            good = sum(w for s, w in weight.items() if s[k]) / sum(weight.values())
            assert 1 / (1 + np.exp(-(forward + backward)[a + k])) == pytest.approx(good)


def test_language_models_tell_good_from_bad(spark):
    docs, labels = labelled(spark)
    found = {r["doc_id"]: r for r in language_model.score_by_difference(docs, labels).collect()}
    assert found[900]["target_loss"] is None and found[901]["n_tokens"] == 0
    held = [k for k in range(240) if zlib.crc32(str(k).encode()) % 3 == 1]
    good = [found[k]["loss_difference"] for k in held if k % 4]
    bad = [found[k]["loss_difference"] for k in held if k % 4 == 0]
    assert max(good) < min(bad)
    # Texts that the target model was made from score like held-out ones.
    trained = [found[k]["loss_difference"] for k in range(240) if k % 4 and k not in held]
    noise = np.std(good) / len(good) ** 0.5 + np.std(trained) / len(trained) ** 0.5
    assert abs(np.mean(trained) - np.mean(good)) < 3 * noise


def test_language_model_losses_match_a_plain_version(spark, rows):
    labels = [(k, 1 - k % 3 % 2) for k in range(len(rows))] + [(2, 1), (None, 1)]
    target = {k for k, quality in labels if quality and k is not None and zlib.crc32(str(k).encode()) % 3 != 1}
    texts = {(r[0], r[1]): (r[1] or "").encode().split() for r in rows}
    ngrams = {key: collections.Counter([*words, *zip(words, [*words[1:], None])]) for key, words in texts.items()}
    everything, of_target = collections.Counter(), collections.Counter()
    for key in [(r[0], r[1]) for r in rows]:
        everything.update(ngrams[key])
        of_target.update(ngrams[key] if key[0] in target else {})
    sizes = [sum(n for w, n in counts.items() if isinstance(w, bytes)) for counts in (everything, of_target)]
    vocabulary = sum(isinstance(w, bytes) for w in everything)

    def loss(key: tuple, model: dict, size: float, own: int, scale: float) -> float:
        others = lambda gram: (model[gram] - own * ngrams[key][gram]) * scale
        words, total = texts[key], 0.0
        for word, following in zip(words, [*words[1:], None]):
            total -= np.log2((others(word) + 0.1) / ((size - own * len(words)) * scale + 0.1 * vocabulary))
            total -= np.log2((others((word, following)) + 1) / (others(word) + vocabulary))
        return total / len(words) / 2

    found = language_model.score_by_difference(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int")
    ).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    want = collections.defaultdict(list)
    for key, words in texts.items():
        if words:
            losses = loss(key, of_target, sizes[1], key[0] in target, 1), loss(key, everything, sizes[0], 1, sizes[1] / sizes[0])
            want[key[0]].append((len(words), *losses))
    for r in found:
        if r["n_tokens"]:
            got = (r["n_tokens"], r["target_loss"], r["background_loss"])
            assert any(got == pytest.approx(w, rel=1e-9) for w in want[r["doc_id"]])
        else:
            assert r["target_loss"] is None and r["loss_difference"] is None


def test_counting_ngrams_takes_little_memory():
    """Numbers of made-up texts stay within 14 bytes for each byte of text."""

    class Here:
        """Runs a step on its own rows, in this process."""

        def select(self, *names):
            return self

        def mapInArrow(self, step, schema):
            return list(step(iter(self.batches)))

    words = np.random.default_rng(3).integers(0, 200_000, (4000, 300))
    texts = pa.table({"text": [" ".join(map(str, row)) for row in words], "target": np.arange(4000) % 2})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema) as stream:
        stream.write_table(texts)
    Here.batches = [pa.RecordBatch.from_pydict({"block": [0], "rows": [sink.getvalue().to_pybytes()]})]
    tracemalloc.start()
    try:
        counted = language_model.block_ngrams(Here(), 3)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(counted) == 8
    assert most < 14 * texts.nbytes


def test_language_models_tell_words_apart(spark):
    """Made-up texts that differ in one accent, in digits, in script or in the order of long words only."""
    kinds = [("caf\u00e9", "caf\u00e1"), ("1999", "2024"), ("\u043c\u0438\u0440", "\u043c\u0443\u0440"), ("northern lights", "lights northern")]
    texts = [(100 * k + n, " ".join([pair[n % 2]] * 5)) for k, pair in enumerate(kinds) for n in range(40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in texts], "doc_id bigint, quality int")
    found = language_model.score_by_difference(docs, labels).collect()
    assert len(found) == len(texts)
    for k in range(len(kinds)):
        scores = [[r["loss_difference"] for r in found if r["doc_id"] // 100 == k and r["doc_id"] % 2 == odd] for odd in (0, 1)]
        assert max(scores[0]) < min(scores[1])


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    tests = spark.createDataFrame([], "item_id bigint, text string")
    for found in (
        near_duplicates.near_duplicates(empty),
        repeated_passages.find_repeats(empty),
        outliers.quality_rules(empty),
        mixing.mix_sizes(empty),
        decontaminate.find_passages(empty, tests),
        language_model.score_by_difference(empty, labels),
        line_crf.score_quality(empty, line_crf.train(empty, labels)),
    ):
        assert found.count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    Scratch(spark, "shuffled").save(spark.range(10_000).repartition(4, "id"))
    until = time.monotonic() + 20
    while left := shuffled() - before:
        assert time.monotonic() < until, left
        time.sleep(0.1)
