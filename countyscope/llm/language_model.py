"""Cross-entropy difference of a target and a background language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm import wordhash
from countyscope.llm.line_crf import held_out
from countyscope.llm.scratch import Scratch, small_side

#: Follows the last word of a text.
_END = np.uint64(0x2545F4914F6CDD1D)
#: Text of one block, and text of the corpus for each range of n-grams (a range is totalled by one task).
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 8 << 20
#: Text that is hashed and scored at once, which bounds the memory of a block beside its n-grams.
HASHED_BYTES = 1 << 19
#: Occurrences that both models add to every word, and to every pair of words.
ADDED, ADDED_PAIRS = 0.1, 1.0


def _text_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a text column, with the row and hash of their words and of their words with what follows.

    Hashes of single words are odd, those of pairs even.  Rows count from the
    first one of their run.
    """
    data, bounds = wordhash.text_bytes(texts)
    for first, last in wordhash.chunks(bounds, HASHED_BYTES):
        part = bounds[first : last + 1]
        hashes, _, _, word_bounds = wordhash.words(data[part[0] : part[-1]], part - part[0], lower_case=False)
        row = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(word_bounds))
        following = np.append(hashes[1:], _END)[: len(hashes)]
        following[word_bounds[1:][np.diff(word_bounds) > 0] - 1] = _END
        pairs = wordhash.mix(hashes * np.uint64(0xD6E8FEB86659FD93) + following)
        values = np.concatenate([hashes | np.uint64(1), pairs & ~np.uint64(1)])
        yield first, last, np.concatenate([row, row]), values


def _ngrams(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and occurrences of each text's different n-grams."""
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return row[first], values[first], np.diff(np.append(first, len(values))).astype(np.int32)


def _occurrences(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes, ascending, and how often each occurs; ``parts`` is emptied to free its memory."""
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    parts.clear()
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(np.append(first, len(values))).astype(np.uint64)


def _count_ngrams(texts: pa.Array, target: np.ndarray) -> list[np.ndarray]:
    """Hashes (ascending) of all texts' n-grams, and their occurrences in all texts and in those of the target."""
    every, chosen = [], []
    for first, _, row, values in _text_hashes(texts):
        every.append(values)
        chosen.append(values[target[first + row] == 1])
    hashes, n = _occurrences(every)
    in_target, times = _occurrences(chosen)
    n_target = np.zeros(len(hashes), np.uint64)
    n_target[np.searchsorted(hashes, in_target)] = times
    return [hashes, n, n_target]


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, all their second bytes and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Numbers written by ``_pack``, for each row."""
    parts = [np.frombuffer(packed, np.uint8).reshape(8, -1) for packed in column.to_pylist()]
    return [np.ascontiguousarray(part.T).view(np.uint64).ravel() for part in parts]


def text_blocks(texts: DataFrame) -> DataFrame:
    """Gather neighbouring rows into blocks of about ``BLOCK_BYTES`` of text.

    ``texts`` has ``doc_id``, ``text`` and ``target``.  Returns a row per
    block: ``block`` (its number), ``n_bytes`` and ``rows`` (a compressed Arrow
    stream).  Store the result before using it more than once, since a second
    run may gather other rows.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for rows in held:
                    stream.write_batch(rows)
            columns = [pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()])]
            return pa.RecordBatch.from_arrays(columns, ["block", "n_bytes", "rows"])

        for batch in batches:
            _, bounds = wordhash.text_bytes(batch.column("text"))
            for first, last in wordhash.chunks(bounds):
                held.append(batch.slice(first, last - first))
                size += int(bounds[last] - bounds[first])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return texts.select("doc_id", "text", "target").mapInArrow(gather, "block bigint, n_bytes bigint, rows binary")


def _block_rows(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all().combine_chunks()


def block_ngrams(blocks: DataFrame, range_bits: int) -> DataFrame:
    """Occurrences of each block's n-grams, in all its texts and in those of the target.

    One row per block and range of n-grams; ``hashes`` (ascending), ``n`` and
    ``n_target`` are packed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                texts = _block_rows(rows.as_py())
                hashes, *sums = _count_ngrams(_one_array(texts, "text"), np.asarray(texts["target"]))
                ranges = (hashes >> np.uint64(63 - range_bits) >> np.uint64(1)).astype(np.int64)
                first = np.flatnonzero(np.diff(ranges, prepend=-1))
                for a, b in zip(first, np.append(first[1:], len(hashes))):
                    packed = [pa.array([_pack(x[a:b])]) for x in (hashes, *sums)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ranges[a : a + 1]), pa.array([number]), *packed],
                        ["range", "block", "hashes", "n", "n_target"],
                    )

    return blocks.select("block", "rows").mapInArrow(
        count, "range bigint, block bigint, hashes binary, n binary, n_target binary"
    )


def _one_array(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks)


def total_ngrams(counted: DataFrame) -> DataFrame:
    """What the whole corpus has of each block's n-grams, in the order of ``block_ngrams``.

    A range of n-grams is one group.  It has one entry per n-gram and block,
    however often the block's texts hold it.  One row of each range also has
    the range's number of different words (``vocabulary``) and of their
    occurrences (``size`` and ``target_size``).
    """

    def add_up(table: pa.Table) -> pa.Table:
        parts = _unpack(table["hashes"])
        hashes, place = np.unique(np.concatenate(parts), return_inverse=True)
        sums = [
            np.bincount(place, np.concatenate(_unpack(table[name])), len(hashes)).astype(np.uint64)
            for name in ("n", "n_target")
        ]
        words = (hashes & np.uint64(1)) == 1
        ends = np.cumsum([len(part) for part in parts])[:-1]
        once = np.arange(len(parts)) == 0
        return pa.table(
            {
                "block": table["block"],
                "range": table["range"],
                **{
                    name: pa.array([_pack(x) for x in np.split(total[place], ends)], pa.binary())
                    for name, total in zip(("background", "in_target"), sums)
                },
                "vocabulary": pa.array(once * int(words.sum())),
                "size": pa.array(once * int(sums[0][words].sum())),
                "target_size": pa.array(once * int(sums[1][words].sum())),
            }
        )

    return counted.groupBy("range").applyInArrow(
        add_up,
        "block bigint, range bigint, background binary, in_target binary, "
        "vocabulary bigint, size bigint, target_size bigint",
    )


def text_losses(texts: DataFrame) -> DataFrame:
    """Each text's bits per word in the target model and in the background model.

    ``texts`` has ``doc_id``, ``text`` and ``target`` (1 or 0).

    Each model predicts a word by how often it occurs, and again by how often
    it follows the word before it; a prediction's loss is the mean of both.
    ``ADDED`` occurrences go to every word of the vocabulary, which both
    models share, and ``ADDED_PAIRS`` to every pair.  A text's own words are
    taken out of the counts first, so that a text which a model was made from
    scores like any other; a row that repeats a text is another text.  The
    background's counts are scaled to the target's size, so that both models
    are smoothed alike.

    Blocks of texts send each of their n-grams once, and get its totals back.
    """
    scratch = Scratch(texts.sparkSession, "language-model")
    blocks = scratch.save(text_blocks(texts))
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    totals = scratch.save(total_ngrams(block_ngrams(blocks, (n_bytes // RANGE_BYTES).bit_length())))
    vocabulary, size, target_size = totals.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("vocabulary", "size", "target_size")]
    ).first()
    scale = target_size / size if size else 0.0

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = _block_rows(block["rows"][0].as_py())
        target, found = np.asarray(rows["target"]), found.sort_by("range")
        parts = [(first, last, *_ngrams(*part)) for first, last, *part in _text_hashes(_one_array(rows, "text"))]
        hashes, _ = _occurrences([ngram for *_, ngram, _ in parts])
        in_target, background = (
            np.concatenate([np.zeros(0, np.uint64), *_unpack(found[name])]) for name in ("in_target", "background")
        )

        def losses(first: int, last: int, row: np.ndarray, ngram: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            word = (ngram & np.uint64(1)) == 1
            words = np.bincount(row[word], n[word], last - first)
            place = np.searchsorted(hashes, ngram)

            def loss(total: np.ndarray, own: np.ndarray, scale: float, size: int) -> pa.Array:
                """Mean bits per word, with the ``own`` share of a text's words taken out."""
                if not len(row):
                    return pa.nulls(last - first, pa.float64())
                others = (total[place].astype(np.int64) - n * own[row]) * scale
                bits = -np.log2(others + np.where(word, ADDED, ADDED_PAIRS))
                # A word also stands before the next one.
                bits[word] += np.log2(others[word] + ADDED_PAIRS * vocabulary)
                whole = np.log2((size - words * own) * scale + ADDED * vocabulary)
                mean = np.bincount(row, n * bits, last - first) / np.maximum(words, 1)
                return pa.array((mean + whole) / 2, mask=words == 0)

            own = target[first:last]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(words.astype(np.int64)),
                    loss(in_target, own, 1.0, target_size),
                    loss(background, np.ones_like(own), scale, size),
                ],
                ["n_tokens", "target_loss", "background_loss"],
            )

        scored = pa.Table.from_batches([losses(*part) for part in parts])
        return scored.add_column(0, "doc_id", rows["doc_id"])

    sent = totals.select("block", "range", "background", "in_target")
    return (
        blocks.select("block", "rows")
        .groupBy("block")
        .cogroup(sent.groupBy("block"))
        .applyInArrow(score, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double")
    )


def score_by_difference(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each whole text by how much better the target model predicts it.

    The target corpus is the documents labelled with ``quality`` 1, without
    those held out for testing; the background is all documents.  Words count
    as they are written.  The counts stay in tables that grow with the corpus.

    Returns, per row of ``docs``: ``doc_id``, ``n_tokens`` (words),
    ``target_loss`` and ``background_loss`` (mean bits per word) and
    ``loss_difference`` (target minus background; below 0 the text is closer
    to the target).  Null texts and those without words have no tokens and
    null losses.
    """
    target = labels.where("quality = 1 and doc_id is not null").where(~held_out()).select("doc_id").distinct()
    marked = docs.select("doc_id", "text").join(
        small_side(target.select("doc_id", F.lit(1).alias("target")), 16), "doc_id", "left"
    )
    scored = text_losses(marked.withColumn("target", F.coalesce("target", F.lit(0))))
    return scored.withColumn("loss_difference", F.col("target_loss") - F.col("background_loss"))
