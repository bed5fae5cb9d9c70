"""Near-duplicate documents by MinHash banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm import minhash, wordhash
from countyscope.llm.components import connected_components
from countyscope.llm.scratch import Scratch, small_side

#: A pair at the similarity threshold of 0.8 is missed about once in 17,000 times.
BANDING = minhash.Banding(bands=32, rows=6)
#: One verifying task holds the sets of two blocks, each of about so many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2_000_000
#: Units of up to so many sets are compared together, about so many paired values at a time.
SMALL_UNIT, PAIRED_VALUES = 64, 8_000_000


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shingle sets of runs of texts: first and last row, values and bounds."""
    data, bounds = wordhash.text_bytes(column)
    for first, last in wordhash.chunks(bounds):
        part = bounds[first : last + 1]
        hashes, _, _, word_bounds = wordhash.words(data[part[0] : part[-1]], part - part[0])
        yield first, last, *wordhash.distinct(*wordhash.shingles(hashes, word_bounds, width))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def shingle_signatures(docs: DataFrame, width: int, banding: minhash.Banding) -> DataFrame:
    """Per text: size and digest of its shingle set, and the set's band keys.

    ``docs`` has ``doc_id``, ``text`` and ``text_hash``.  Texts without words
    have size 0, a null ``node`` and no keys.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, bounds in _sets(batch.column("text"), width):
                sizes = np.diff(bounds)
                full = sizes > 0
                starts = np.append(bounds[:-1][full], len(values))
                nodes = np.zeros(len(sizes), np.int64)
                keys = np.zeros((0, banding.bands), np.int64)
                if full.any():
                    nodes[full] = minhash.set_digest(values, starts)
                    keys = banding.keys(values, starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        batch.column("text_hash").slice(first, last - first),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(nodes, mask=~full),
                        _lists(keys.ravel(), np.concatenate([[0], np.cumsum(full * banding.bands)])),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "node", "keys"],
                )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, keys array<bigint>"
    return docs.select("doc_id", "text", "text_hash").mapInArrow(sign, schema)


def bucket_links(keyed: DataFrame) -> DataFrame:
    """Tie every member of a band's bucket to the bucket's smallest member.

    ``keyed`` has a ``node`` and a ``key`` of it per row.  Linear in the
    members of a bucket: all sets of a bucket end up connected without listing
    its pairs.
    """
    buckets = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top")
    return keyed.join(buckets.select("key", "b"), "key").select(F.col("node").alias("a"), "b")


def with_blocks(members: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` that each candidate group is dealt into.

    ``members`` has ``root`` (the group) and ``n_shingles``.
    """
    sizes = members.groupBy("root").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.lit(1)
        ).cast("int").alias("blocks")
    )
    return members.join(sizes, "root")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each candidate group, by exact Jaccard similarity.

    ``sets`` has ``root`` (the group), ``node``, ``blocks`` and ``shingles``.
    Groups of any size are dealt into blocks of bounded size, and each pair of
    blocks is one unit of work; a unit returns a star for each connected part,
    never its pairs.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                last = _unit_starts(held[-1])[-1]
                if last:
                    yield from _links([*held[:-1], batch.slice(0, last)], percent)
                    held = [batch.slice(last)]
                elif len(held) > 1 and not _same_unit(held[-2], batch):
                    yield from _links(held[:-1], percent)
                    held = [batch]
        if held:
            yield from _links(held, percent)

    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    units = sets.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.expr("blocks - 1"))).alias("other"))
    units = units.select(
        "root",
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        "node",
        "shingles",
    )
    unit = ["root", "first", "second"]
    return units.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(link, "a bigint, b bigint")


def _unit_starts(rows: pa.RecordBatch) -> np.ndarray:
    """First rows of the units of work in sorted rows."""
    new = np.ones(rows.num_rows, dtype=bool)
    new[1:] = False
    for name in ("root", "first", "second"):
        column = np.asarray(rows.column(name))
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _same_unit(a: pa.RecordBatch, b: pa.RecordBatch) -> bool:
    return all(a.column(c)[a.num_rows - 1].as_py() == b.column(c)[0].as_py() for c in ("root", "first", "second"))


def _links(batches: list[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Stars of the similar sets in whole units; small units are compared together."""
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    starts = np.append(_unit_starts(rows), rows.num_rows)
    side, nodes = np.asarray(rows.column("side")), np.asarray(rows.column("node"))
    lists = rows.column("shingles")
    values, bounds = np.asarray(lists.values).view(np.uint64), np.asarray(lists.offsets).astype(np.int64)

    def pick(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(bounds)[which]
        out = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(bounds[:-1][which] - out[:-1], sizes) + np.arange(out[-1])
        return values[at], out

    def stars(which: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
        a, b = minhash.spanning_links(i, j, len(which))
        return pa.RecordBatch.from_arrays([pa.array(nodes[which[a]]), pa.array(nodes[which[b]])], ["a", "b"])

    members = np.diff(starts)
    small = members <= SMALL_UNIT
    for k in np.flatnonzero(~small):
        which = np.arange(starts[k], starts[k + 1])
        left, right = np.flatnonzero(side[which] != 1), np.flatnonzero(side[which] == 1)
        i, j = minhash.similar_pairs(pick(which[left]), pick(which[right]) if len(right) else None, percent)
        yield stars(which, left[i], (right if len(right) else left)[j])
    work = np.cumsum(np.where(small, members * (bounds[starts[1:]] - bounds[starts[:-1]]), 0)) // PAIRED_VALUES
    for part in np.unique(work[small]):
        units = np.flatnonzero(small & (work == part))
        group = np.repeat(units, members[units])
        which = np.repeat(starts[units] - np.append(0, np.cumsum(members[units])[:-1]), members[units]) + np.arange(len(group))
        yield stars(which, *minhash.similar_in_groups(group, *pick(which), percent))


def member_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Full shingle sets of the members of candidate groups, from their texts.

    ``members`` has ``node``, ``root``, ``doc_id`` (a document with that set)
    and ``n_shingles``.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, bounds in _sets(batch.column("text"), width):
                full = np.diff(bounds) > 0
                nodes = np.zeros(len(full), np.int64)
                if full.any():
                    nodes[full] = minhash.set_digest(values, np.append(bounds[:-1][full], len(values)))
                part = batch.slice(first, last - first)
                same = full & (nodes == np.asarray(part.column("node")))
                out = pa.RecordBatch.from_arrays(
                    [part.column("root"), part.column("node"), part.column("blocks"), _lists(values, bounds)],
                    ["root", "node", "blocks", "shingles"],
                )
                yield out.filter(pa.array(same))

    dealt = with_blocks(members).select("root", "node", "blocks", F.col("doc_id").alias("member_id"))
    texts = docs.select("doc_id", "text").join(
        small_side(dealt, 40), F.col("doc_id").eqNullSafe(F.col("member_id"))
    )
    return texts.select("root", "node", "blocks", "text").mapInArrow(
        gather, "root bigint, node bigint, blocks int, shingles array<bigint>"
    )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, banding: minhash.Banding = BANDING
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; a text with fewer words than ``width`` has one shingle of them all.
    Two documents are linked if their sets' exact Jaccard similarity is at
    least ``percent`` hundredths.  Equal sets are one node from the start, so
    any number of copies costs one comparison.

    Returns, per row of ``docs``: ``doc_id``, ``text_hash`` (of the whole
    text), ``n_shingles``, ``component`` (a number for its group, null
    without words), ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (whether the
    document has that id).  Documents without words, or with a null text, are
    linked with nothing and kept.  A null ``doc_id`` takes part in links but
    never names a component unless all its members lack one.  Repeated rows
    stay repeated.  Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signatures = scratch.save(shingle_signatures(docs, width, banding))
    nodes = signatures.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")
    )

    groups = connected_components(bucket_links(signatures.select("node", F.explode("keys").alias("key"))), scratch)
    members = scratch.save(with_roots(groups).join(nodes, "node"))
    components = connected_components(link_sets(member_sets(docs, members, width), percent), scratch)
    linked = with_roots(components).join(members.select("node", "doc_id"), "node")
    linked = scratch.save(
        linked.join(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").drop("doc_id")
    )
    scratch.drop(members)
    named = nodes.join(linked, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("component"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "doc_id")
    return signatures.join(named, "node", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "component",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def with_roots(components: DataFrame) -> DataFrame:
    """Components with a row for each root as well."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    return components.unionByName(roots)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The document with the smallest id stays; of rows that repeat it, one
    stays.  Documents without words stay, one row for each id.
    """
    kept = near_duplicates(docs, width, percent).where("kept")
    chosen = (
        kept.where("component is not null")
        .groupBy("component")
        .agg(F.min("doc_id").alias("id"), F.min("text_hash").alias("hash"))
        .select("id", "hash")
        .unionByName(kept.where("component is null").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash")
    )
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("hash"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["row_id", "row_hash"]).select("row.*")
