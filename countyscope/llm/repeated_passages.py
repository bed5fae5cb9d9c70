"""Passages that repeat across documents, by MinHash banding of paragraphs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.llm import minhash, wordhash
from countyscope.llm.components import connected_components
from countyscope.llm.near_duplicates import BLOCK_SETS, link_sets
from countyscope.llm.scratch import Scratch, small_side

#: Words of a paragraph, and the run of words that has at least one start of a paragraph.
LENGTH, GAP = 13, 13
#: Shared words that make a passage; so many in a row always hold a whole paragraph.
SHORTEST = LENGTH + GAP - 1
WIDTH = 5
#: A passage goes on behind up to ``EDIT`` changed, added or missing words if ``RESUME`` words agree again.
EDIT, RESUME = 3, 3
#: Words that all open walks compare in one step, together; each takes at least ``STEP`` of its own.
STEP, STEP_WORDS = 16, 1 << 15
_SKIPS = sorted(((x, y) for x in range(EDIT + 1) for y in range(EDIT + 1) if x or y), key=lambda s: (max(s), sum(s)))
#: Equal paragraphs always collide, those at a similarity of 0.8 in 95 of 100 cases.
BANDING = minhash.Banding(bands=3, rows=2)
KEYS = [f"key_{band}" for band in range(BANDING.bands)]
#: Paragraphs of one block and band keys of one range of keys, about.
BLOCK_PARAGRAPHS, RANGE_KEYS = 1 << 18, 1 << 21
_PACKED = ["doc_id", "start", "node", "keys"]


def paragraph_starts(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the paragraphs, chosen by content.

    ``runs`` are the hashes of each text's 5-word runs.  Every ``GAP``
    consecutive places give the one with the smallest hash; so texts that share
    ``GAP + LENGTH - 1`` words in a row have a paragraph in common, wherever
    the shared words stand in a line.
    """
    starts = np.diff(bounds) + WIDTH - LENGTH
    if len(runs) < GAP:
        return np.zeros(0, np.int64)
    least, size = runs, 1
    while 2 * size <= GAP:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(runs) - GAP + 1], least[GAP - size :][: len(runs) - GAP + 1])
    row = np.repeat(np.arange(len(starts)), np.diff(bounds))
    place = np.arange(len(runs)) - bounds[:-1][row]
    whole = place[: len(least)] + GAP <= starts[row[: len(least)]]
    chosen = np.zeros(len(runs), dtype=bool)
    for step in range(GAP):
        ends = len(runs) - GAP + 1
        chosen[step : step + ends] |= whole & (runs[step : step + ends] == least)
    return np.flatnonzero(chosen)


def _paragraph_sets(runs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of the paragraphs that start at the given runs."""
    sets = np.sort(runs[at[:, None] + np.arange(LENGTH - WIDTH + 1)], axis=1)
    keep = np.ones(sets.shape, dtype=bool)
    keep[:, 1:] = sets[:, 1:] != sets[:, :-1]
    return sets[keep], np.append(0, np.cumsum(keep.sum(1)))


def _runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, bounds = wordhash.text_bytes(column)
    for first, last in wordhash.chunks(bounds):
        part = bounds[first : last + 1]
        hashes, _, _, word_bounds = wordhash.words(data[part[0] : part[-1]], part - part[0])
        yield first, *wordhash.shingles(hashes, word_bounds, WIDTH)


def paragraph_blocks(docs: DataFrame) -> DataFrame:
    """Paragraphs of every whole text, many of them to a row.

    Returns ``block`` (its number), ``n`` (paragraphs) and their ``doc_id``,
    ``start`` (word), ``node`` and ``keys`` (one for each band) as the bytes of
    the numbers.  Store the result before using it more than once, since a
    second run may gather other rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            packed = [pa.array([np.concatenate(part).tobytes()], pa.binary()) for part in zip(*held)]
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([size]), *packed], ["block", "n", *_PACKED])

        for batch in batches:
            doc_ids = np.asarray(batch.column("doc_id")).astype(np.int64)
            for first, runs, bounds in _runs(batch.column("text")):
                at = paragraph_starts(runs, bounds)
                if not len(at):
                    continue
                values, edges = _paragraph_sets(runs, at)
                row = np.searchsorted(bounds, at, "right") - 1
                start, node = (at - bounds[row]).astype(np.int32), minhash.set_digest(values, edges)
                held.append((doc_ids[first + row], start, node, BANDING.keys(values, edges)))
                size += len(at)
                if size >= BLOCK_PARAGRAPHS:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    return rows.mapInArrow(cut, "block bigint, n bigint" + "".join(f", {name} binary" for name in _PACKED))


def _short_keys(keys: bytes, range_bits: int) -> np.ndarray:
    """Range of each band key (``range_bits``) and the 32 bits behind it."""
    return np.frombuffer(keys, np.uint64) >> np.uint64(32 - range_bits)


def _keys_of_several_blocks(blocks: DataFrame, range_bits: int) -> DataFrame:
    """Short band keys that other blocks have too: ``block``, ``range`` and ``keys`` (32 bits each, as bytes).

    A block sends each of its keys once, however often its texts hold it.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("block"), batch.column("keys")):
                keys = np.sort(_short_keys(packed.as_buffer(), range_bits))
                keys = keys[np.append(True, keys[1:] != keys[:-1])]
                ranges = (keys >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(ranges, prepend=-1))
                parts = np.split(keys.astype(np.uint32), first[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), number.as_py())),
                        pa.array(ranges[first]),
                        pa.array([part.tobytes() for part in parts], pa.binary()),
                    ],
                    ["block", "range", "keys"],
                )

    def compare(sent: pa.Table) -> pa.Table:
        parts = [np.frombuffer(packed, np.uint32) for packed in sent["keys"].to_pylist()]
        keys = np.sort(np.concatenate(parts))
        again = keys[1:][keys[1:] == keys[:-1]]
        shared = [part[_among(part, again)].tobytes() for part in parts]
        return pa.table({"block": sent["block"], "range": sent["range"], "keys": pa.array(shared, pa.binary())})

    schema = "block bigint, range bigint, keys binary"
    sent = blocks.select("block", "keys").mapInArrow(send, schema)
    return sent.groupBy("range").applyInArrow(compare, schema).where("length(keys) > 0")


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _leading_out(row: np.ndarray, keys: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which paragraphs of a block lead to another text by equal keys, at once or through others of their own text.

    ``row`` numbers the texts, ``keys`` has the short keys of all bands for
    each paragraph, and ``shared`` those of other blocks, sorted.
    """
    order = np.argsort(keys, axis=None, kind="stable")
    at, keys = order // BANDING.bands, keys.ravel()[order]
    out = np.zeros(len(row), dtype=bool)
    out[at[_among(keys, shared)]] = True
    equal = np.flatnonzero(keys[1:] == keys[:-1])
    i, j = at[equal], at[equal + 1]
    within = row[i] == row[j]
    out[i[~within]] = out[j[~within]] = True
    # Links between two that lead out, and those of texts in which none does, tell nothing new.
    within &= (np.bincount(row[out], minlength=row.max(initial=0) + 1) > 0)[row[i]] & ~(out[i] & out[j])
    group = np.arange(len(row))
    node, root = minhash.spanning_links(i[within], j[within], len(row))
    group[node] = root
    leads = np.zeros(len(row), dtype=bool)
    leads[group[out]] = True
    return leads[group]


def connected_paragraphs(blocks: DataFrame) -> DataFrame:
    """Paragraphs that can be in a cluster with another text's: ``doc_id``, ``start``, ``node`` and ``key_0`` and so on.

    All others, most of them in many corpora, have no equal band key outside
    their text, and neither have those that they collide with.  Keys are
    compared by so many bits that few are taken for equal by mistake, at any
    size of the corpus; such paragraphs are only compared in vain.
    """
    n_keys = (blocks.agg(F.sum("n")).first()[0] or 0) * BANDING.bands
    range_bits = (n_keys // RANGE_KEYS).bit_length()

    def choose(block: pa.Table, found: pa.Table) -> pa.Table:
        types = dict(zip(_PACKED, (np.int64, np.int32, np.int64, np.int64)))
        doc_id, start, node, keys = (np.frombuffer(block[name][0].as_buffer(), kind) for name, kind in types.items())
        # Paragraphs of a text ascend.
        row = np.cumsum(np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] <= start[:-1])))
        shared = [
            np.frombuffer(packed, np.uint32) + (np.uint64(k) << np.uint64(32))
            for k, packed in sorted(zip(found["range"].to_pylist(), found["keys"].to_pylist()))
        ]
        short = _short_keys(keys, range_bits).reshape(-1, BANDING.bands)
        kept = _leading_out(row, short, np.concatenate([np.zeros(0, np.uint64), *shared]))
        columns = [doc_id[kept], start[kept], node[kept], *keys.reshape(-1, BANDING.bands)[kept].T]
        return pa.table([pa.array(np.ascontiguousarray(x)) for x in columns], ["doc_id", "start", "node", *KEYS])

    shared = _keys_of_several_blocks(blocks, range_bits)
    return (
        blocks.select("block", *_PACKED)
        .groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(choose, "doc_id bigint, start int, node bigint" + "".join(f", {key} bigint" for key in KEYS))
    )


def _sets_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Shingle sets of the members of buckets, from the whole texts.

    ``members`` has ``root`` (the bucket's key), ``blocks``, ``doc_id`` and
    ``start``.  A text that has another paragraph there, since ids may repeat,
    gives none.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            for first, runs, bounds in _runs(batch.column("text")):
                part = wanted.slice(first, len(bounds) - 1)
                fields = {name: np.asarray(part.flatten().field(name)) for name in ("start", "root", "blocks")}
                sizes = np.asarray(part.value_lengths())
                at = np.repeat(bounds[:-1], sizes) + fields["start"]
                fits = at + LENGTH - WIDTH < np.repeat(bounds[1:], sizes)
                if not fits.any():
                    continue
                values, edges = _paragraph_sets(runs, at[fits])
                root = fields["root"][fits]
                same = (BANDING.keys(values, edges) == root[:, None]).any(1)
                out = pa.RecordBatch.from_arrays(
                    [
                        pa.array(root),
                        pa.array(minhash.set_digest(values, edges)),
                        pa.array(fields["blocks"][fits]),
                        pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values.view(np.int64))),
                    ],
                    ["root", "node", "blocks", "shingles"],
                )
                yield out.filter(pa.array(same))

    wanted = members.groupBy(F.col("doc_id").alias("member_id")).agg(
        F.collect_list(F.struct("start", "root", "blocks")).alias("wanted")
    )
    texts = docs.select("doc_id", "text").join(small_side(wanted, 96, members), F.col("doc_id") == F.col("member_id"))
    return texts.select("text", "wanted").mapInArrow(
        gather, "root bigint, node bigint, blocks int, shingles array<bigint>"
    )


def _reach(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How far the words from ``i`` in ``a`` and from ``j`` in ``b`` agree, edits included.

    Each walk ends where the next one of the same alignment starts, so that
    all of them together pass a shared text once.  The fewer walks are left,
    the longer their steps.
    """
    step, size, base = np.arange(STEP_WORDS), len(a), len(a) + 1
    walks = np.sort((j - i + size) * base + i)

    def stops(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        diagonal = j - i + size
        at = np.searchsorted(walks, diagonal * base + i, "right")
        following = walks[np.minimum(at, len(walks) - 1)]
        return np.where((at < len(walks)) & (following // base == diagonal), following % base, size)

    a, b = (np.append(x, np.zeros(len(step) + EDIT, x.dtype)) for x in (a, b))
    i, j, stop, live = i.copy(), j.copy(), stops(i, j), np.arange(len(i))
    while len(live):
        room = np.minimum(np.minimum(a_ends[live], stop[live]) - i[live], b_ends[live] - j[live])
        width = min(max(STEP, STEP_WORDS // len(live)), max(STEP, int(room.max())))
        ahead = step[:width]
        same = (a[i[live, None] + ahead] == b[j[live, None] + ahead]) & (ahead < room[:, None])
        run = np.where(same.all(1), width, same.argmin(1))
        i[live] += run
        j[live] += run
        going, ended = live[run == width], live[run < width]
        ended = ended[i[ended] < stop[ended]]
        resumed = [going]
        for x, y in _SKIPS:
            if not len(ended):
                break
            fits = (i[ended] + x + RESUME <= a_ends[ended]) & (j[ended] + y + RESUME <= b_ends[ended])
            near = np.flatnonzero(fits)
            at, to = i[ended[near]] + x, j[ended[near]] + y
            agree = near[(a[at[:, None] + step[:RESUME]] == b[to[:, None] + step[:RESUME]]).all(1)]
            if not len(agree):
                continue
            found = ended[agree]
            i[found] += x
            j[found] += y
            stop[found] = stops(i[found], j[found])
            resumed.append(found)
            ended = np.delete(ended, agree)
        live = np.concatenate(resumed)
    return i, j


def _union(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joined ranges, and for each given range the joined one that holds it."""
    order = np.argsort(first, kind="stable")
    top = np.maximum.accumulate(end[order])
    new = np.append(True, first[order][1:] > top[:-1])[: len(first)]
    group = np.empty(len(first), np.int64)
    group[order] = np.cumsum(new) - 1
    return first[order][new], top[np.append(new[1:], True)[: len(first)]], group


def shared_ranges(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], row: np.ndarray, i: np.ndarray, j: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole shared passages around similar paragraphs of two texts per row.

    ``a`` and ``b`` are word hashes with the range per row; ``i`` and ``j``
    are the paragraphs' first words, counted from the start of their text.
    Returns, for each side, the passages' rows, first words and ends.
    """
    (a, a_bounds), (b, b_bounds) = a, b
    i, j = i + a_bounds[row], j + b_bounds[row]
    fits = (i + LENGTH <= a_bounds[row + 1]) & (j + LENGTH <= b_bounds[row + 1])
    row, i, j = row[fits], i[fits], j[fits]
    # Similar paragraphs can be some words apart: take the shift at which most words agree.
    words, most, shift = np.arange(LENGTH), np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    anchor = np.zeros(len(i), np.int64)
    for d in sorted(range(-EDIT, EDIT + 1), key=abs):
        to = j[:, None] + words + d
        inside = (to >= b_bounds[row, None]) & (to < b_bounds[row + 1, None])
        same = inside & (a[i[:, None] + words] == b[np.clip(to, 0, len(b) - 1)])
        runs = np.lib.stride_tricks.sliding_window_view(same, WIDTH, axis=1).all(2)
        better = runs.any(1) & (same.sum(1) > most)
        most[better], shift[better], anchor[better] = same.sum(1)[better], d, runs.argmax(1)[better]
    found = most > 0
    row, i, j = row[found], (i + anchor)[found], (j + anchor + shift)[found]
    if not len(row):
        return [(row, row, row)] * 2
    i, j, row = (x[np.unique(i * (len(b) + 1) + j, return_index=True)[1]] for x in (i, j, row))

    end, other_end = _reach(a, b, i, j, a_bounds[row + 1], b_bounds[row + 1])
    back, other_back = _reach(
        a[::-1], b[::-1], len(a) - i, len(b) - j, len(a) - a_bounds[row], len(b) - b_bounds[row]
    )
    # One place between rows keeps their ranges apart.
    first, last, group = _union(len(a) - back + row, end + row)
    long = (last - first >= SHORTEST)[group]
    out = []
    for bounds, low, high in ((a_bounds, len(a) - back, end), (b_bounds, len(b) - other_back, other_end)):
        first, last, group = _union((low + row)[long], (high + row)[long])
        of = np.empty(len(first), np.int64)
        of[group] = row[long]
        out.append((of, first - of - bounds[of], last - of - bounds[of]))
    return out


def _passages(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Whole passages around pairs of similar paragraphs, for both documents of a pair.

    ``pairs`` has ``doc_id``, ``other`` and their paragraphs' first words in
    ``places``.  ``keeper`` is null where the document itself keeps the passage.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(batch.column(name)) for name in ("doc_id", "other")]
            texts = [wordhash.text_bytes(batch.column(name)) for name in ("text", "other_text")]
            for first, last in wordhash.chunks(texts[0][1] + texts[1][1]):
                sides = []
                for data, bounds in texts:
                    part = bounds[first : last + 1]
                    hashes, _, _, word_bounds = wordhash.words(data[part[0] : part[-1]], part - part[0])
                    sides.append((hashes, word_bounds))
                places = batch.column("places").slice(first, last - first)
                row = np.repeat(np.arange(last - first), np.asarray(places.value_lengths()))
                i, j = (np.asarray(places.flatten().field(name)).astype(np.int64) for name in ("start", "at"))
                for k, (of, start, end) in enumerate(shared_ranges(*sides, row, i, j)):
                    own, other = ids[k][first + of], ids[1 - k][first + of]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own),
                            pa.array(other, mask=own < other),
                            pa.array(start.astype(np.int32)),
                            pa.array(end.astype(np.int32)),
                        ],
                        ["repeat_id", "keeper", "first", "end"],
                    )

    others = docs.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text")).join(pairs, "other")
    both = others.join(docs.select("doc_id", "text"), "doc_id")
    return both.select("doc_id", "other", "text", "other_text", "places").mapInArrow(
        extend, "repeat_id bigint, keeper bigint, first int, end int"
    )


def _merged(ranges: Column) -> Column:
    """Joined ranges of words."""

    def add(spans: Column, span: Column) -> Column:
        last = F.element_at(spans, -1)
        grown = F.concat(
            F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(F.array(last[0], F.greatest(last[1], span["end"])))
        )
        touches = F.get(F.try_element_at(spans, F.lit(-1)), F.lit(1)) >= span["first"]
        return F.when((F.size(spans) > 0) & touches, grown).otherwise(
            F.concat(spans, F.array(F.array(span["first"], span["end"])))
        )

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<array<int>>"), add)


def _words_in(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0), lambda n, span: n + span[1] - span[0])


def find_repeats(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Passages of each document that other documents have too.

    Texts are cut into overlapping paragraphs of ``LENGTH`` words, at places
    that depend on the words alone; line breaks don't matter, since passages
    are often pasted into lines.  Paragraphs with colliding MinHash bands are
    compared by the exact Jaccard similarity of their 5-word shingles, unless
    no collision leads from them to another text, and those at ``percent``
    hundredths or more form clusters.  In a cluster that
    reaches more than one document, the document with the smallest id keeps
    the passage; every other place is compared with it word by word, in both
    directions and across small edits, up to the passage's real ends.  Any
    ``SHORTEST`` words in a row that two documents share are found, and with
    them the whole passage around them.

    Returns, per row of ``docs``: ``doc_id``, ``n_repeated`` (words in
    repeats), ``n_removed`` (those that another document keeps), ``removed``
    (their ranges of words: first, end) and ``kept_by`` (ids of the documents
    that keep them).  Null and short texts have none; neither have documents
    without an id, nor repeats within one document.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    blocks = scratch.save(paragraph_blocks(docs))
    places = scratch.save(connected_paragraphs(blocks))
    scratch.drop(blocks)

    # Every set once, with the first document that has it.
    sets = places.groupBy("node", *KEYS).agg(F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"))
    sets = scratch.save(sets)
    buckets = []
    for key in KEYS:
        keyed = sets.select(F.col(key).alias("root"), "doc_id", "start")
        sizes = keyed.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sizes = sizes.select("root", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
        # Looking keys up in a hash table saves sorting all paragraphs.
        buckets.append(scratch.save(keyed.join(sizes.hint("shuffle_hash"), "root")))
    scratch.drop(sets)
    members = reduce(DataFrame.unionByName, buckets)
    clusters = connected_components(link_sets(_sets_of(docs, members), percent), scratch)
    scratch.drop(*buckets)

    placed = places.select("doc_id", "start", "node").join(clusters.hint("shuffle_hash"), "node", "left")
    placed = scratch.save(placed.select("doc_id", "start", F.coalesce("root", "node").alias("cluster")))
    scratch.drop(places)
    across = placed.groupBy("cluster").agg(
        F.min(F.struct("doc_id", "start")).alias("keeper"), F.max(F.struct("doc_id", "start")).alias("last")
    )
    across = across.where("keeper.doc_id < last.doc_id")
    repeats = placed.join(across.hint("shuffle_hash"), "cluster")
    # The keeper's further places are held against the last document, all others against the keeper.
    other = F.when(F.col("doc_id") == F.col("keeper.doc_id"), F.col("last")).otherwise(F.col("keeper"))
    repeats = repeats.where("doc_id > keeper.doc_id or start > keeper.start").withColumn("found", other)
    pairs = repeats.groupBy("doc_id", F.col("found.doc_id").alias("other")).agg(
        F.collect_set(F.struct("start", F.col("found.start").alias("at"))).alias("places")
    )
    span = F.struct("first", "end")
    spans = _passages(docs, scratch.save(pairs)).groupBy("repeat_id").agg(
        F.collect_set(span).alias("spans"),
        F.collect_set(F.when(F.col("keeper").isNotNull(), span)).alias("copied"),
        F.array_sort(F.collect_set("keeper")).alias("kept_by"),
    )
    spans = spans.select("repeat_id", _merged(F.col("spans")).alias("all"), _merged(F.col("copied")).alias("removed"), "kept_by")
    spans = scratch.save(spans)
    none = F.array().cast("array<array<int>>")
    return docs.select("doc_id").join(spans, F.col("doc_id") == F.col("repeat_id"), "left").select(
        "doc_id",
        F.coalesce(_words_in(F.col("all")), F.lit(0)).alias("n_repeated"),
        F.coalesce(_words_in(F.col("removed")), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", none).alias("removed"),
        F.coalesce("kept_by", F.array().cast("array<bigint>")).alias("kept_by"),
    )
