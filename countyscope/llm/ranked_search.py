"""The best documents for each of many queries, by exact lexical scores.

An inverted index of the queries' terms is built segment by segment.  Each
posting list is cut into blocks of similar documents, and a block's summary
holds the largest value of every term in it.  A query scores the documents of a
block only if the summary says that one of them could still be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm import wordhash
from countyscope.llm.scratch import Scratch

_SEPARATORS = wordhash.byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Queries are searched together up to so many terms; their vocabulary is what workers hold.
QUERY_TERMS = 1 << 18
#: Documents of a block, if its posting list has more; terms and summary entries of a segment.
BLOCK, SEGMENT_ENTRIES = 32, 1 << 22
#: Documents that have more of the queries' terms are scored outright.
LONG = 600
_IMPACT_BITS, _TERM_BITS = 20, 20
_DIRECTIONS = 16


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the terms of runs of texts: first row, hashes and range per row."""
    data, bounds = wordhash.text_bytes(column)
    for first, last in wordhash.chunks(bounds):
        part = bounds[first : last + 1]
        hashes, _, _, word_bounds = wordhash.words(data[part[0] : part[-1]], part - part[0], _SEPARATORS)
        yield first, hashes, word_bounds


def _query_terms(queries: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _terms(batch.column("text")):
                ids = batch.column("item_id").slice(first, len(bounds) - 1)
                terms = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, terms], ["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(split, f"item_id {kind}, terms array<bigint>")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: ``n`` (all its terms) and how often it has those of the vocabulary.

    ``vocabulary`` holds sorted hashes; ``codes`` are places in it and ``tfs``
    the occurrences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, hashes, bounds in _terms(batch.column("text")):
                rows = len(bounds) - 1
                code = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                row = np.repeat(np.arange(rows), np.diff(bounds))
                hit = known[code] == hashes
                keys, tfs = np.unique(row[hit] * len(known) + code[hit], return_counts=True)
                edges = pa.array(np.searchsorted(keys, np.arange(rows + 1) * len(known)).astype(np.int32))
                codes = pa.array((keys % len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, rows),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(edges, codes),
                        pa.ListArray.from_arrays(edges, pa.array(tfs.astype(np.int32))),
                    ],
                    ["doc_id", "n", "codes", "tfs"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, codes array<int>, tfs array<int>")


class Queries:
    """Terms and weights of queries, rarest term first, with the best documents found so far."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, best: int):
        self.best = best
        counted = [np.unique(t, return_counts=True) for t in terms]
        self.sizes = np.array([len(t) for t, _ in counted])
        self.terms = np.concatenate([t for t, _ in counted])
        self.weights = weights[self.terms] * np.concatenate([n for _, n in counted])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.scores = [np.zeros(0, np.int64) for _ in terms]
        self.ids = [np.zeros(0, np.int64) for _ in terms]

    def needed(self, query: int) -> int:
        """The least score that still ranks."""
        scores = self.scores[query]
        return int(scores[-1]) if len(scores) == self.best else 1

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ranks = scores >= self.needed(query)
        if ranks.any():
            ids = np.concatenate([self.ids[query], ids[ranks]])
            scores = np.concatenate([self.scores[query], scores[ranks]])
            order = np.lexsort((ids, -scores))[: self.best]
            self.ids[query], self.scores[query] = ids[order], scores[order]


class Segment:
    """Inverted index of some documents, given as terms (rarest first) and impacts per document.

    A document is looked for in the list of the rarest term that it shares
    with a query, so the summaries of a list begin at the list's own term.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, axes: np.ndarray):
        self.ids, self.bounds, self.terms, self.impacts = ids, bounds, terms, impacts
        doc = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.argsort(terms, kind="stable")
        cluster = self._clusters(doc[order], terms[order], axes)
        order = order[np.lexsort((cluster, terms[order]))]
        cluster = np.sort(cluster)
        new = np.append(True, cluster[1:] != cluster[:-1])
        self.members, self.member_bounds = doc[order], np.append(np.flatnonzero(new), len(order))
        #: Block ``b`` belongs to the posting list of term ``block_terms[b]``.
        self.block_terms = terms[order][new]
        sizes = bounds[doc[order] + 1] - order
        at = _ranges(order, sizes)
        block = np.repeat(np.cumsum(new) - 1, sizes)
        keys = np.sort(((block << _TERM_BITS | terms[at]) << _IMPACT_BITS) | impacts[at])
        last = np.append(keys[1:] >> _IMPACT_BITS != keys[:-1] >> _IMPACT_BITS, True)
        keys = keys[last]
        self.maxima = keys & ((1 << _IMPACT_BITS) - 1)
        self.summary_terms = keys >> _IMPACT_BITS & ((1 << _TERM_BITS) - 1)
        self.summary_bounds = np.searchsorted(keys >> (_IMPACT_BITS + _TERM_BITS), np.arange(len(self.block_terms) + 1))

    def _clusters(self, doc: np.ndarray, terms: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Cluster of each posting: the nearest of a few documents of its list, by a random projection."""
        places = np.add.reduceat(axes[self.terms] * self.impacts[:, None], self.bounds[:-1])
        places /= np.linalg.norm(places, axis=1, keepdims=True) + 1e-9
        edges = np.append(np.flatnonzero(np.append(True, terms[1:] != terms[:-1])), len(terms))
        clusters, found = np.empty(len(terms), np.int64), 0
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if last - first <= BLOCK:
                clusters[first:last] = found
                found += 1
                continue
            members = places[doc[first:last]]
            centres = members[:: BLOCK]
            clusters[first:last] = found + (members @ centres.T).argmax(1)
            found += len(centres)
        return clusters

    def search(self, queries: Queries, query: int, weights: np.ndarray) -> None:
        """Offer a query every document that can rank; ``weights`` are the query's, by term."""
        own = slice(queries.starts[query], queries.starts[query] + queries.sizes[query])
        first = np.searchsorted(self.block_terms, queries.terms[own])
        blocks = _ranges(first, np.searchsorted(self.block_terms, queries.terms[own], "right") - first)
        if not len(blocks):
            return
        sizes = self.summary_bounds[blocks + 1] - self.summary_bounds[blocks]
        at = _ranges(self.summary_bounds[blocks], sizes)
        bounds = np.add.reduceat(weights[self.summary_terms[at]] * self.maxima[at], np.cumsum(sizes) - sizes)
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        seen, step = np.zeros(len(self.ids), bool), 4
        while len(blocks) and bounds[0] >= queries.needed(query):
            some = blocks[:step][bounds[:step] >= queries.needed(query)]
            docs = self.members[_ranges(self.member_bounds[some], self.member_bounds[some + 1] - self.member_bounds[some])]
            docs = np.unique(docs[~seen[docs]])
            if len(docs):
                seen[docs] = True
                sizes = self.bounds[docs + 1] - self.bounds[docs]
                at = _ranges(self.bounds[docs], sizes)
                scores = np.add.reduceat(weights[self.terms[at]] * self.impacts[at], np.cumsum(sizes) - sizes)
                queries.offer(query, self.ids[docs], scores)
            blocks, bounds, step = blocks[step:], bounds[step:], 2 * step


def _search_block(docs: DataFrame, found: list, best: int, scratch: Scratch) -> DataFrame:
    """The best documents of each task for one block of queries."""
    hashes = [np.array(row["terms"], np.int64).view(np.uint64) for row in found]
    vocabulary = np.unique(np.concatenate(hashes))
    vectors = scratch.save(term_vectors(docs, vocabulary))
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for code, n in vectors.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        holders[code] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()])
    rarest = np.argsort(-weights, kind="stable")
    place = np.empty(len(rarest), np.int64)
    place[rarest] = np.arange(len(rarest))
    terms = [place[np.searchsorted(vocabulary, h)] for h in hashes]
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights[rarest], place))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, place = shared.value
        queries = Queries(terms, weights, best)
        axes = np.random.default_rng(7).standard_normal((len(place), _DIRECTIONS)) * weights[:, None]
        dense = np.zeros(len(place), np.int64)
        limit = LONG if len(place) <= 1 << _TERM_BITS else 0
        for batch in batches:
            sizes = np.asarray(batch.column("codes").value_lengths()).astype(np.int64)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            term = place[np.asarray(batch.column("codes").flatten())]
            tf = np.asarray(batch.column("tfs").flatten()).astype(np.int64)
            length = 75 + 25 * batch.column("n").to_numpy() * n_docs // max(n_terms, 1)
            order = np.lexsort((term, doc))
            term, impact = term[order], (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))[order]
            ids, bounds = batch.column("doc_id").to_numpy(), np.append(0, np.cumsum(sizes))

            for row in np.flatnonzero(sizes > limit).tolist():
                own = slice(bounds[row], bounds[row + 1])
                dense[term[own]] = impact[own]
                scores = np.add.reduceat(queries.weights * dense[queries.terms], queries.starts)
                dense[term[own]] = 0
                for query in np.flatnonzero(scores).tolist():
                    queries.offer(query, ids[row : row + 1], scores[query : query + 1])

            rows = np.flatnonzero((sizes > 0) & (sizes <= limit))
            part = np.cumsum(sizes[rows] * (sizes[rows] + 1) // 2) // SEGMENT_ENTRIES
            for rows in np.split(rows, np.flatnonzero(np.diff(part)) + 1) if len(rows) else ():
                at = _ranges(bounds[rows], sizes[rows])
                segment = Segment(ids[rows], np.append(0, np.cumsum(sizes[rows])), term[at], impact[at], axes)
                for query in range(len(terms)):
                    own = slice(queries.starts[query], queries.starts[query] + queries.sizes[query])
                    dense[queries.terms[own]] = queries.weights[own]
                    segment.search(queries, query, dense)
                    dense[queries.terms[own]] = 0
        for query, (ids, scores) in enumerate(zip(queries.ids, queries.scores)):
            number = pa.array(np.full(len(ids), query))
            yield pa.RecordBatch.from_arrays([number, pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    hits = vectors.where("doc_id is not null").mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= best)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` highest-scoring documents of every query, exactly.

    A term's weight falls with the number of documents that have it; its
    share in a document grows with its occurrences, up to a limit, and falls
    with the document's length (see ``_search_block``).  Equal scores rank by
    ``doc_id``.  Queries are searched together in blocks of bounded size; the
    corpus is read once for each.

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score`` (above 0).  Null
    texts have no terms.  Documents without an id count in the statistics,
    but aren't ranked; repeated rows of documents rank each by itself.
    Repeated rows of queries count once; two texts under one ``item_id`` are
    two queries.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ranked-search")
    items = scratch.save(_query_terms(queries.select("item_id", "text").distinct()).where(F.size("terms") > 0))
    blocks = -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS)
    kind = queries.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        found = items.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        if found:
            names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(found)], f"query bigint, item_id {kind}")
            hits = _search_block(docs, found, best, scratch).join(F.broadcast(names), "query")
            out = out.unionByName(hits.select("item_id", "rank", "doc_id", "score"))
    return out
