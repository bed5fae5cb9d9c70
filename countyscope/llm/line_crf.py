"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.llm import wordhash

#: Labelled documents of each class that the model is fitted to, at most.
TRAINING_DOCS = 1500
#: Documents with more lines are scored like all others, but not fitted to.
TRAINING_LINES = 120
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", bytes(range(128, 256)))
_TABLES = [wordhash.byte_classes(c) for c in _CLASSES]


def _repeats(hashes: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
    """Whether the five words from each word on occur elsewhere in its document."""
    runs, bounds = wordhash.shingles(hashes, word_bounds, 5)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = (row << np.uint64(64 - wordhash.ROW_BITS)) | (runs >> np.uint64(wordhash.ROW_BITS))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(hashes), dtype=np.float32)
    at = np.arange(len(runs)) - bounds[:-1][row.astype(np.int64)] + word_bounds[:-1][row.astype(np.int64)]
    again[at[order[1:][same]]] = 1
    again[at[order[:-1][same]]] = 1
    return again


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and words of every line that has a word, and each text's range of lines.

    A line is described by its own shares of capitals, digits, symbols, marks
    and other characters, its word length, size and repeated words, and by the
    same figures of the lines before and after it.
    """
    hashes, starts, _, word_bounds = wordhash.words(data, bounds, lower_case=False)
    feeds = np.flatnonzero(data == 10) + 1
    edges = np.union1d(bounds[:-1], feeds[feeds < len(data)]).astype(np.int64)
    edges = edges[edges < len(data)]
    first_word = np.append(np.searchsorted(starts, edges), len(starts))
    n_words = np.diff(first_word)
    full = n_words > 0
    text = np.searchsorted(bounds, edges[full], "right") - 1
    line_bounds = np.searchsorted(text, np.arange(len(bounds)))
    if not full.any():
        return np.zeros((0, 28), np.float32), n_words[full], line_bounds
    sizes = np.diff(np.append(edges, len(data)))[full].astype(np.float32)
    words = n_words[full].astype(np.float32)
    counts = [np.add.reduceat(table[data], edges, dtype=np.int64)[full].astype(np.float32) for table in _TABLES]
    again = np.append(0, np.cumsum(_repeats(hashes, word_bounds), dtype=np.float64))
    repeated = (again[first_word[1:]] - again[first_word[:-1]])[full].astype(np.float32)
    own = np.stack(
        [*[np.log1p(10 * c / sizes) for c in counts], np.log(sizes / words), np.log1p(words), repeated / words], axis=1
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[line_bounds[:-1][np.diff(line_bounds) > 0]] = 0
    after[line_bounds[1:][np.diff(line_bounds) > 0] - 1] = 0
    return np.concatenate([np.ones((len(own), 1), np.float32), own, before, after], axis=1), n_words[full], line_bounds


@dataclass
class LineModel:
    """Weights of a chain with the states bad (0) and good (1)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    offset: float = 0.0
    slope: float = 1.0

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def messages(self, evidence: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds of every line, all texts side by side.

        Texts are sorted by length, so each step runs over those that still
        have a line.
        """
        a = self.moves
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, last, sizes = bounds[:-1][order], bounds[1:][order] - 1, sizes[order]
        forward, backward = evidence.copy(), np.zeros_like(evidence)
        for step in range(1, int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -step, "left"))
            at = first[:live] + step
            x = forward[at - 1]
            forward[at] += np.logaddexp(x + a[1, 1], a[0, 1]) - np.logaddexp(x + a[1, 0], a[0, 0])
            at = last[:live] - step
            x = evidence[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(x + a[1, 1], a[1, 0]) - np.logaddexp(x + a[0, 1], a[0, 0])
        return forward, backward

    def mean_marginals(self, features: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Share of each text's words on good lines, by the lines' marginals."""
        forward, backward = self.messages(self.evidence(features), bounds)
        good = np.append(0, np.cumsum(words / (1 + np.exp(-np.clip(forward + backward, -30, 30)))))
        total = np.append(0, np.cumsum(words))
        return (good[bounds[1:]] - good[bounds[:-1]]) / np.maximum(total[bounds[1:]] - total[bounds[:-1]], 1)

    def scores(self, features: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        share = np.clip(self.mean_marginals(features, words, bounds), 1e-6, 1 - 1e-6)
        out = 1 / (1 + np.exp(-(self.offset + self.slope * np.log(share / (1 - share)))))
        return np.where(np.diff(bounds) > 0, out, 0.0)


def _ascend(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Maximise by gradient steps scaled by running moments."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return x


def fit(features: np.ndarray, words: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> LineModel:
    """Maximum-likelihood chain for texts whose lines all have the text's label.

    The share of words on good lines is then mapped to the probability of a
    good text by a logistic curve over the same texts.
    """
    mean, scale = features.mean(0), features.std(0) + 1e-3
    mean[0], scale[0] = 0, 1
    width = features.shape[1]
    label = np.repeat(good.astype(np.float64), np.diff(bounds))
    inner = np.ones(len(label), dtype=bool)
    inner[bounds[:-1]] = False
    inner = np.flatnonzero(inner)
    seen = np.diag([(1 - label[inner]).sum(), label[inner].sum()])
    x = (features - mean) / scale

    def unpack(p: np.ndarray) -> LineModel:
        return LineModel(mean, scale, p[:width], p[width:].reshape(2, 2))

    def gradient(p: np.ndarray) -> np.ndarray:
        model = unpack(p)
        evidence = x @ model.weights
        forward, backward = model.messages(evidence, bounds)
        marginal = 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))
        ahead = (evidence + backward)[inner]
        pair = np.zeros((len(inner), 2, 2)) + model.moves
        pair[:, 1, :] += forward[inner - 1][:, None]
        pair[:, :, 1] += ahead[:, None]
        pair = np.exp(pair - pair.max((1, 2), keepdims=True))
        expected = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        step = np.concatenate([x.T @ (label - marginal), (seen - expected).ravel()])
        return step / len(label) - 1e-3 * p

    model = unpack(_ascend(np.zeros(width + 4), gradient, 120, 0.05))
    share = np.clip(model.mean_marginals(features, words, bounds), 1e-6, 1 - 1e-6)
    odds = np.log(share / (1 - share))

    def curve(p: np.ndarray) -> np.ndarray:
        miss = good - 1 / (1 + np.exp(-(p[0] + p[1] * odds)))
        return np.array([miss.mean(), (miss * odds).mean()]) - 1e-3 * p

    model.offset, model.slope = _ascend(np.array([0.0, 1.0]), curve, 300, 0.05)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing; about one in three."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the model to a bounded sample of the labelled documents.

    The sample is the ``TRAINING_DOCS`` documents of each ``quality`` with the
    smallest hash of their id, without those held out; repeated and null
    labels are ignored.  Without both classes the model is neutral.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("top")).where("good = top")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("good") == k).orderBy(order, "doc_id").limit(TRAINING_DOCS) for k in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]).select("doc_id", "good"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = wordhash.text_bytes(batch.column("text"))
            labels = np.asarray(batch.column("good"))
            for k in range(len(labels)):
                features, words, _ = line_features(data[bounds[k] : bounds[k + 1]], bounds[k : k + 2] - bounds[k])
                if 0 < len(words) <= TRAINING_LINES:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(k, 1),
                            pa.array([int(labels[k])], pa.int32()),
                            pa.array([words], pa.list_(pa.int64())),
                            pa.array([features.ravel()], pa.list_(pa.float32())),
                        ],
                        ["doc_id", "good", "words", "features"],
                    )

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "good", "text")
    found = rows.mapInArrow(describe, "doc_id bigint, good int, words array<bigint>, features array<float>").toArrow()
    found = found.sort_by("doc_id").combine_chunks()
    good = np.asarray(found.column("good"))
    if len(set(good.tolist())) < 2:
        width = line_features(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].shape[1]
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    words = found.column("words").combine_chunks()
    features = np.asarray(found.column("features").combine_chunks().flatten()).reshape(-1, 28)
    bounds = np.append(0, np.cumsum(np.asarray(words.value_lengths()))).astype(np.int64)
    return fit(features.astype(np.float64), np.asarray(words.flatten()), bounds, good.astype(np.float64))


def _score_column(model: LineModel, column: pa.Array) -> np.ndarray:
    data, bounds = wordhash.text_bytes(column)
    out = np.zeros(len(column))
    for first, last in wordhash.chunks(bounds):
        part = bounds[first : last + 1]
        out[first:last] = model.scores(*line_features(data[part[0] : part[-1]], part - part[0]))
    return out


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Quality of every whole text, from 0 to 1; texts without words have 0.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.5 on), per row of ``docs``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(_score_column(model, batch.column("text")))],
                ["doc_id", "held_out", "score"],
            )

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = rows.mapInArrow(score, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, model: LineModel) -> DataFrame:
    """The documents with a score of 0.5 or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_score_column(model, batch.column("text")) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
