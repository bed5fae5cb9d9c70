"""Packing of tokenized documents into as few training sequences as possible.

The plan is made on the driver from the number of documents of each length,
which has no more entries than a sequence has tokens, however large the corpus
is.  Documents then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.token_files import byte_characters

#: Lengths above one of these parts of a sequence are large; the part that packs best is taken.
LARGE = (1 / 2, 1 / 3, 1 / 4, 1 / 8)
#: Large lengths are rounded up within so many groups.
GROUPS = 32
_RANK_BITS = 48
KNOWN_WORDS, KNOWN_CHARACTERS = 800_000, 40

BYTE_CHARACTERS = byte_characters()
_SPACES = re.compile(r"\s (?:\s|\Z)")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: All letters at the start of a word, if they are of the Latin blocks before U+0250.
_STEM = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]++(?![^\W\d_])")


class WordIds(dict):
    """Token ids of words that follow a space, as little-endian 32-bit numbers.

    For byte-level BPE tokenizers that part a text into runs of letters, digits,
    marks and white space, each with the space before it: the ids of a text are
    those of its words, one after another.  Letters go straight to the
    vocabulary's merges, everything else through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self._tails: dict[str, bytes] = {}
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or r"(?!)")

    @staticmethod
    def shared(tokenizer_json: str) -> WordIds:
        """One instance per worker process, so that its tasks share known words."""
        import tokenizers

        kept = vars(tokenizers).setdefault("_words_after_spaces", {})
        if tokenizer_json not in kept:
            kept.clear()
            kept[tokenizer_json] = WordIds(tokenizer_json)
        return kept[tokenizer_json]

    def encode(self, text: str) -> bytes:
        if self._special.search(text):
            return self._ids(text)
        # White space that stands next to a space belongs to one word with it.
        first, *words = _SINGLE_SPACE.split(text) if _SPACES.search(text) else text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > KNOWN_CHARACTERS:
            return self._ids(" " + word)
        if len(self) + len(self._tails) >= KNOWN_WORDS:
            self.clear()
            self._tails.clear()
        letters = _STEM.match(word)
        if not letters:
            ids = self._ids(" " + word)
        elif letters.end() == len(word):
            written = (" " + word).encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = np.array([token.id for token in self._merge(written)], "<u4").tobytes()
        else:
            tail = word[letters.end() :]
            if tail not in self._tails:
                self._tails[tail] = self._ids(tail)
            ids = self[letters.group()] + self._tails[tail]
        self[word] = ids
        return ids


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every whole text, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids``, and with ``task`` and ``nth`` the place
    of a piece among those of its length.  All pieces of a cut document are
    full but the first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = WordIds.shared(tokenizer.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = words.encode(text or "") + end
                size = len(ids) // 4
                cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, ids[4 * start : 4 * stop], task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


@dataclass
class Bins:
    """``count`` sequences that are filled alike: ``runs`` of so many pieces of a length."""

    count: int
    room: int
    runs: list[tuple[int, int]] = field(default_factory=list)

    def split(self, count: int) -> Bins:
        """Take ``count`` of these sequences out."""
        self.count -= count
        return Bins(count, self.room, list(self.runs))

    def add(self, length: int, copies: int) -> None:
        self.room -= length * copies
        self.runs.append((length, copies))


def _groups(counts: np.ndarray, first_large: int) -> list[list[list[int]]]:
    """Large lengths with their counts, longest first, in groups of equal cardinality."""
    left = int(counts[first_large:].sum())
    groups: list[list[list[int]]] = []
    room = 0
    for length in range(len(counts) - 1, first_large - 1, -1):
        count = int(counts[length])
        while count:
            if not room:
                room = -(-left // (GROUPS - len(groups)))
                groups.append([])
            taken = min(count, room)
            groups[-1].append([length, taken])
            count, room, left = count - taken, room - taken, left - taken
    return groups


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence with pieces of few sizes, and how often to use each.

    Column generation for the cutting-stock problem: the prices of the
    current ways find a better one as a knapsack problem, until there is none.
    Whole parts of the optimum are returned; some demand is left over.
    """
    k, sizes_, need = len(sizes), np.array(sizes), np.array(demand, float)
    basis = np.diag(capacity // sizes_).astype(float)
    for _ in range(60 * k):
        price = np.linalg.solve(basis.T, np.ones(k))
        worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes_.min()), capacity + 1):
            gain = np.where(sizes_ <= room, worth[room - np.minimum(sizes_, room)] + price, -1)
            best = int(gain.argmax())
            worth[room], choice[room] = worth[room - 1], -1
            if gain[best] > worth[room] + 1e-12:
                worth[room], choice[room] = gain[best], best
        if worth[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
                continue
            column[choice[room]] += 1
            room -= sizes[choice[room]]
        change, used = np.linalg.solve(basis, column), np.linalg.solve(basis, need)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    used = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    return [(basis[:, j].round().astype(int), int(used[j])) for j in range(k) if used[j] > 0]


def _substitute(groups: list[list[list[int]]], ways: list[tuple[np.ndarray, int]], capacity: int) -> list[Bins]:
    """Fill the ways' rounded places with the real lengths of each group."""
    out = []
    for way, count in ways:
        places = []
        for group in np.repeat(np.arange(len(way)), way):
            taken, left = [], count
            while left:
                length, held = groups[group][0]
                part = min(held, left)
                taken.append((length, part))
                left -= part
                groups[group][0][1] -= part
                if held == part:
                    groups[group].pop(0)
            places.append(taken)
        ends = [np.cumsum([part for _, part in taken]) for taken in places]
        edges = np.unique(np.concatenate(ends))
        for first, last in zip([0, *edges[:-1]], edges):
            bins = Bins(int(last - first), capacity)
            for taken, end in zip(places, ends):
                bins.add(taken[int(np.searchsorted(end, first, "right"))][0], 1)
            out.append(bins)
    return out


def _best_fit(bins: list[Bins], counts: np.ndarray, capacity: int) -> list[Bins]:
    """Put the remaining pieces, longest first, where they leave the least room."""
    by_room: list[list[Bins]] = [[] for _ in range(capacity + 1)]
    for some in bins:
        by_room[some.room].append(some)
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room < capacity and not by_room[room]:
                room += 1
            copies = min(left, room // length)
            fits = left // copies
            some = by_room[room].pop() if by_room[room] else Bins(fits, capacity)
            if some.count > fits:
                by_room[room].append(some)
                some = some.split(fits)
            some.add(length, copies)
            by_room[some.room].append(some)
            left -= copies * some.count
    return [some for group in by_room for some in group]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Bins]:
    """Sequences for ``counts[length]`` pieces of each length up to ``capacity``.

    Linear grouping: large lengths are rounded up to the longest of their
    group, the few sizes are combined at best, and real lengths take the
    rounded places.  Small pieces, and large ones that whole combinations
    leave over, go where they fit best.
    """
    plans = [_plan(counts.copy(), capacity, int(capacity * part) + 1) for part in LARGE]
    return min(plans, key=lambda plan: sum(bins.count for bins in plan))


def _plan(counts: np.ndarray, capacity: int, first_large: int) -> list[Bins]:
    groups = _groups(counts, first_large)
    bins = []
    if groups:
        demand = [sum(count for _, count in group) for group in groups]
        bins = _substitute(groups, configurations([g[0][0] for g in groups], demand, capacity), capacity)
        counts[first_large:] = 0
        for length, count in (entry for group in groups for entry in group):
            counts[length] += count
    return _best_fit(bins, counts, capacity)


def _places(plan: list[Bins], capacity: int) -> np.ndarray:
    """Rows of the plan by length and rank: key, sequences, first sequence, offset."""
    rows, ranks, sequence = [], [0] * (capacity + 1), 0
    for bins in plan:
        offset = 0
        for length, copies in bins.runs:
            rows.append((length << _RANK_BITS | ranks[length], bins.count, sequence, offset))
            ranks[length] += copies * bins.count
            offset += length * copies
        sequence += bins.count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of ``tokenize_pieces``.

    Other columns are kept but for ``task`` and ``nth``; where the ids aren't
    needed, drop them first, since pieces are shuffled once.

    Null and empty texts are packed too, as their end id alone; rows that
    repeat a document are packed each.  An empty table gives no sequences.
    """
    found = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.expr("sum(n) over (partition by length order by task rows between unbounded preceding and 1 preceding)")
    earlier = found.select("task", "length", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in found.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity), capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, spread, first, offsets = places.value.T
        key = length.to_numpy() << _RANK_BITS | rank.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        copy, nth = np.divmod(key - keys[at], spread[at])
        return pd.DataFrame({"sequence_id": first[at] + nth, "offset": offsets[at] + copy * length.to_numpy()})

    ranked = pieces.join(earlier, ["task", "length"])
    placed = ranked.withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    kept = [F.col(name) for name in pieces.columns if name not in ("task", "nth")]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, and where its pieces start."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    whole = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return whole.select("sequence_id", joined.alias("ids"), F.col("pieces.offset").alias("offsets"))
