"""Token ids of documents as binary segments with Elias-Fano boundaries.

A token table is a Parquet dataset with one row per segment:

``shard``, ``segment``  place of the segment; documents ascend by id through
                        shards, and through the segments of a shard
``ids_before``          ids in earlier segments of the shard
``n_ids``, ``id_bytes`` number of ids and bytes of each (2 or 4)
``ids``                 all ids of the segment's documents, one after another,
                        as little-endian unsigned numbers
``bounds``              where each document ends in ``ids``, Elias-Fano coded
``doc_ids``             the documents' ids, in order

Parquet gives the files an atomic commit, any file system that Spark can
write, and recovery from lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm import elias_fano, wordhash

SEGMENT_IDS = 1 << 20
CACHED_WORDS = 1_000_000
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_SCHEMA = (
    "shard int, segment int, ids_before bigint, n_ids bigint, id_bytes int, ids binary, bounds binary, "
    "doc_ids array<bigint>"
)


def byte_characters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the others are numbered
    from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {**{b: b for b in plain}, **{b: 256 + k for k, b in enumerate(others)}}


def _is_letters(word: bytes) -> bool:
    """Whether a word has only letters, of the Latin blocks before U+0250."""
    text = word.decode("utf-8", "replace")
    return text.isalpha() and max(text) < "\u0250" and "\u0130" not in text


class WordTokens(dict):
    """Ids of words between white space, as bytes; each is encoded when first asked for.

    For byte-level BPE tokenizers that drop white space and never join what it
    separates: the ids of a text are those of its words, one after another.
    Words of Latin letters, with or without punctuation behind them, go
    straight to the vocabulary's merges; all others through the whole
    tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self.id_bytes = 2 if self._tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self._characters = byte_characters()
        self._stems: dict[bytes, bytes] = {}

    @staticmethod
    def shared(tokenizer_json: str) -> WordTokens:
        """One instance per worker process, so that its tasks share known words."""
        import tokenizers

        kept = vars(tokenizers).setdefault("_known_words", {})
        if tokenizer_json not in kept:
            kept.clear()
            kept[tokenizer_json] = WordTokens(tokenizer_json)
        return kept[tokenizer_json]

    def encode(self, text: bytes) -> bytes:
        """Ids of a text, as little-endian unsigned numbers of ``id_bytes`` each."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self._stems.clear()
        stem = word.rstrip(_MARKS)
        if stem and (stem.isalpha() or _is_letters(stem)):
            ids = self._letters(stem.decode().lower().encode())
            if len(stem) < len(word):
                ids += self[word[len(stem) :]]
        else:
            ids = self._coded(self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _letters(self, stem: bytes) -> bytes:
        ids = self._stems.get(stem)
        if ids is None:
            written = stem.decode("latin-1").translate(self._characters)
            ids = self._stems[stem] = self._coded([token.id for token in self._merge(written)])
        return ids

    def _coded(self, ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(self.id_bytes, "little") for i in ids])


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and write the token table to ``path``.

    Documents are sorted by ``doc_id``, null first, repeated ids by text hash.
    Each gets ``end_id`` behind its ids, so a null or empty text has one id.
    The tokenizer file is read on the driver and sent along (1 to 2 MB); it
    must treat white space as ``WordTokens`` says.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def segment(place: tuple[int, int, int], ids: list[bytes], doc_ids: list, id_bytes: int) -> pa.RecordBatch:
        ends = np.cumsum([len(x) // id_bytes for x in ids])
        values = [*place, int(ends[-1]), id_bytes, b"".join(ids), elias_fano.encode(ends, int(ends[-1]))]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        names = ["shard", "segment", "ids_before", "n_ids", "id_bytes", "ids", "bounds", "doc_ids"]
        columns = [pa.array([v], t) for v, t in zip(values, types)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([doc_ids], pa.list_(pa.int64()))], names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.shared(tokenizer.value)
        width = tokens.id_bytes
        end = end_id.to_bytes(width, "little")
        shard, number, before, size = TaskContext.get().partitionId(), 0, 0, 0
        ids: list[bytes] = []
        doc_ids: list = []
        for batch in batches:
            data, bounds = wordhash.text_bytes(batch.column("text"))
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                ids.append(tokens.encode(data[first:last].tobytes()) + end)
                doc_ids.append(doc_id)
                size += len(ids[-1]) // width
                if size >= SEGMENT_IDS:
                    yield segment((shard, number, before), ids, doc_ids, width)
                    number, before, size, ids, doc_ids = number + 1, before + size, 0, [], []
        if ids:
            yield segment((shard, number, before), ids, doc_ids, width)

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id")
    rows = rows.sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(encode, _SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table, from its files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers).
    """
    segments = spark.read.schema(_SCHEMA).parquet(path)
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = F.expr("sum(n) over (order by shard rows between unbounded preceding and 1 preceding)")
    starts = totals.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                ends = elias_fano.Offsets(row["bounds"]).all()
                starts = np.append(0, ends[:-1])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = segments.join(starts, "shard").select(
        (F.col("shard_start") + F.col("ids_before")).alias("start"), "id_bytes", "ids", "bounds", "doc_ids"
    )
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
