"""What quality filters remove, in every order in which they could run."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.scratch import Scratch

#: A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2% capitals.
#: D: holds a mark of ``MARKS``.  E: an earlier document has the same text.
FILTERS = "ABCDE"
MARKS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(128, 192))
_SUBSETS = 1 << len(FILTERS)
#: Bit ``s`` of word ``f`` is set if no filter of subset ``s`` is among the failed ones in ``f``.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(_SUBSETS) if not s & f) for f in range(_SUBSETS)], np.uint32)
#: A task hands on its counts when it holds so many parts and labels.
HELD_COUNTS = 10_000


def failed_text_filters(text: bytes) -> int:
    """Filters A to D that a text fails, as bits 0 to 3."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUATION))
    return (
        (len(words) < 200)
        + 2 * (100 * len(set(words)) < 50 * len(words))
        + 4 * (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * characters)
        + 8 * (len(text.translate(None, MARKS)) < len(text))
    )


def _judged(docs: DataFrame) -> DataFrame:
    """Per document: its part, the text filters it fails and a digest of its text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    pa.array([failed_text_filters(text) for text in texts], pa.int32()),
                    pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()),
                ],
                ["doc_id", "part", "failed", "digest"],
            )

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(judge, "doc_id bigint, part string, failed int, digest binary")


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders take three words of equal weight to one of that weight
    and one of twice the weight, for all 32 positions at once.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * ((word >> np.arange(32, dtype=np.uint32)) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset of filters, by part and label, for the rows of one task."""
    held: dict[tuple, np.ndarray] = {}

    def hand_on() -> pa.RecordBatch:
        columns = [pa.array(column) for column in zip(*held)]
        survivors = pa.array([counts.tolist() for counts in held.values()], pa.list_(pa.int64()))
        held.clear()
        return pa.RecordBatch.from_arrays([*columns, survivors], ["part", "good", "toxic", "survivors"])

    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        good, toxic = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("good", "toxic"))
        group = parts.indices.to_numpy() * 4 + good * 2 + toxic
        order = np.argsort(group, kind="stable")
        groups, firsts = np.unique(group[order], return_index=True)
        words = SURVIVAL_WORDS[batch.column("failed").to_numpy()][order]
        for key, part_words in zip(groups.tolist(), np.split(words, firsts[1:])):
            name = (parts.dictionary[key // 4].as_py(), bool(key & 2), bool(key & 1))
            held[name] = held.get(name, 0) + positional_popcount(part_words)
        if len(held) >= HELD_COUNTS:
            yield hand_on()
    if held:
        yield hand_on()


def survivor_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that survive each subset of the filters, per part.

    Returns ``part``, ``subset`` (filters as bits) and the surviving
    documents: ``n``, ``good`` and ``toxic``.  Copies are found by joining the
    first document of every text by its id, so that a text which fills a third
    of the corpus still spreads over all tasks.
    """
    judged = Scratch(docs.sparkSession, "filter-audit").save(_judged(docs))
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))]
    )
    known = judged.join(first.withColumn("is_first", F.lit(True)), ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copied = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    rows = known.select(
        "part",
        *[F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")],
        (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"),
    )
    counted = rows.mapInArrow(_count_survivors, "part string, good boolean, toxic boolean, survivors array<bigint>")
    split = counted.select("part", "good", "toxic", F.posexplode("survivors").alias("subset", "n"))
    return split.groupBy("part", "subset").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m) for m in ("good", "toxic")]
    )


def audit_orders(survivors: DataFrame) -> DataFrame:
    """What every filter removes at its place in each possible order.

    ``survivors`` is the result of ``survivor_counts``.  Returns a row per
    part, ``filter_order`` and ``step`` with counts of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed earlier), ``unique_fails`` (failing its filter alone),
    ``good_lost`` and ``toxic_lost`` (removed ones with that label), and
    ``shapley``, the filter's removals added up over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    table = survivors.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("of")
    )
    steps = table.withColumn("filter_order", F.explode(F.lit(orders))).withColumn(
        "step", F.explode(F.lit(list(range(1, len(FILTERS) + 1))))
    )
    place = {name: F.instr("filter_order", name) for name in FILTERS}

    def filters(chosen) -> Column:
        return sum(F.when(chosen(place[name]), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS))

    def lost(column: str, before: Column | str, after: Column | str) -> Column:
        return F.get("of", before)[column] - F.get("of", after)[column]

    steps = steps.select(
        "*",
        filters(lambda at: at < F.col("step")).alias("before"),
        filters(lambda at: at <= F.col("step")).alias("after"),
        filters(lambda at: at == F.col("step")).alias("own"),
        filters(lambda at: at != F.col("step")).alias("others"),
    )
    removed = lost("n", "before", "after")
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("of", "after")["n"].alias("kept"),
        removed.alias("removed"),
        (lost("n", F.lit(0), "own") - removed).alias("redundant"),
        lost("n", "others", F.lit(_SUBSETS - 1)).alias("unique_fails"),
        lost("good", "before", "after").alias("good_lost"),
        lost("toxic", "before", "after").alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters A to E over all documents, per source and order.

    A null source is the part with an empty name, and a null text is empty.
    A document without an id has no earlier copies; neither do rows that
    repeat one id, since none of them is smaller.  Documents without a label
    are neither good nor toxic; of several labels, the marked one counts.  An
    empty table has no parts and gives no rows.
    """
    return audit_orders(survivor_counts(docs, labels))
