"""Benchmark passages in documents, found by Wu-Manber search over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.scratch import Scratch

WINDOW = 10
#: Bytes of test texts searched for in one pass over the documents.
PASS_BYTES = 32 << 20

_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_LETTERS).split()


@dataclass
class Patterns:
    """Search tables for patterns of one length, in words.

    ``shift`` tells for a block of words how far the end of the search window
    can move without passing an occurrence; a block that it doesn't know can't
    be inside one.  Blocks that end a pattern have no shift: ``tails`` has the
    patterns that end in them, with their items.
    """

    length: int
    block: int
    shift: dict[bytes, int] = field(default_factory=dict)
    tails: dict[bytes, dict[tuple[bytes, ...], set[str]]] = field(default_factory=dict)

    def add(self, pattern: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length):
            key, move = b" ".join(pattern[end - self.block : end]), self.length - end
            if self.shift.get(key, self.length) > move:
                self.shift[key] = move
        found = self.tails.setdefault(b" ".join(pattern[-self.block :]), {}).setdefault(pattern, set())
        if item is not None:
            found.add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence."""
        length, block, shift, tails = self.length, self.block, self.shift, self.tails
        far = length - block + 1
        end, n = length, len(words)
        while end <= n:
            key = words[end - 1] if block == 1 else words[end - 2] + b" " + words[end - 1]
            known = tails.get(key)
            if known is not None:
                items = known.get(tuple(words[end - length : end]))
                if items is not None:
                    yield end - length, items
                end += 1
            else:
                end += shift.get(key, far)


def search_tables(items: Iterable[tuple[object, bytes]], window: int = WINDOW) -> list[Patterns]:
    """Tables for all windows of the test items, one for each pattern length.

    An item with fewer words than ``window`` is one pattern by itself.  Short
    patterns have tables of their own, so they don't shorten the shifts of
    the others.
    """
    tables: dict[int, Patterns] = {}
    for item, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            table = tables.setdefault(size, Patterns(size, min(2, size)))
            table.add(tuple(words[k : k + size]), None if item is None else str(item))
    return list(tables.values())


def mark_hits(words: list[bytes], tables: list[Patterns], hits: list[list[int]], items: set[str]) -> list[list[int]]:
    """Merged word ranges inside occurrences; adds the items found to ``items``."""
    spans = hits + [
        [start, start + table.length] for table in tables for start, found in table.search(words) if not items.update(found)
    ]
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _test_sets(benchmark: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    """The test items in parts of bounded size; a larger item stands alone."""
    part: list[tuple[object, bytes]] = []
    size = 0
    rows = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        if part and size + len(row["text"]) > PASS_BYTES:
            yield part
            part, size = [], 0
        part.append((row["item_id"], bytes(row["text"])))
        size += len(row["text"])
    yield part


_FOUND = "n_words bigint, hits array<array<int>>, items array<string>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that belong to a passage of the test items.

    Every run of ``window`` consecutive words of an item is searched for in
    the whole text.  Returns, per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurrence), ``n_items`` (items with an
    occurrence), ``items`` (their ids as strings, sorted), ``items_sha256``
    (of the ids, joined by commas), ``hits`` (ranges of words: first, end) and
    ``contaminated``.  Null and wordless texts have no hits.  An item without
    an id marks words but isn't listed; ids given twice count once.

    The test items go to the executors in parts of ``PASS_BYTES``; with more
    than one part, each is one more pass over the text, without a shuffle.
    """
    found = docs.select(
        "doc_id",
        F.col("text").cast("binary").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<array<int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    parts = _test_sets(benchmark)
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        found = _search_part(found, part, window, keep_text=following is not None)
        part = following
    size = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    found = found.withColumn("items", F.array_sort("items")).withColumn("n_hit", size)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "hits",
    )


def _search_part(found: DataFrame, part: list[tuple[object, bytes]], window: int, keep_text: bool) -> DataFrame:
    tests = found.sparkSession.sparkContext.broadcast(part)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = search_tables(tests.value, window)
        for batch in batches:
            counts, hits, items = [], [], []
            before = zip(batch.column("text"), batch.column("hits").to_pylist(), batch.column("items").to_pylist())
            for text, old_hits, old_items in before:
                words = split_words(text.as_buffer().to_pybytes()) if text.is_valid else []
                names = set(old_items)
                hits.append(mark_hits(words, tables, old_hits, names))
                items.append(sorted(names))
                counts.append(len(words))
            columns = {
                "doc_id": batch.column("doc_id"),
                **({"text": batch.column("text")} if keep_text else {}),
                "n_words": pa.array(counts, pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.list_(pa.int32()))),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(search, f"doc_id {kind}, {'text binary, ' if keep_text else ''}{_FOUND}")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without a passage of the test items, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    found = find_passages(rows, benchmark, window).where("contaminated").select("doc_id").distinct()
    dirty = Scratch(docs.sparkSession, "contaminated").save(found)
    return rows.join(dirty, "doc_id", "left_anti").select("row.*")

