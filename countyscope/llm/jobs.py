"""Runnable corpus jobs: each takes a session and the folder of the input tables.

Every function reads the tables it needs from ``source_dir`` (Parquet, see
the README for their columns), applies one operator of this package with
production settings to the whole table, and returns one row per document or
conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm import (
    chat,
    decontaminate,
    filter_audit,
    language_model,
    line_crf,
    mixing,
    outliers,
    packing,
    ranked_search,
    sharding,
    token_files,
)
from countyscope.llm import near_duplicates as near
from countyscope.llm import repeated_passages as passages
from countyscope.llm.scratch import Scratch
from countyscope.sources.tables import read_raw

SHARDS = 16


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of documents over four-word shingles."""
    return near.near_duplicates(read_raw(spark, source_dir, "documents"), width=4)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes."""
    scratch = Scratch(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    records = scratch.save(
        read_raw(spark, source_dir, "documents").select(
            "doc_id",
            sharding.text_size(F.col("text")).alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            sharding.virtual_slot().alias("virtual_slot"),
        )
    )
    return sharding.shard_by_size(records, SHARDS, f"{scratch.root}/slot_map").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents to the target weights of their sources."""
    return mixing.mix_sizes(read_raw(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents, benchmark = (read_raw(spark, source_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.find_passages(documents, benchmark).drop("items", "hits")


def tokenize_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, ending each with id 2; read them back.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default, the environment
    variable TOKENIZER_DIR names it.
    """
    path = f"{Scratch(spark, 'tokens').root}/ids"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_table(read_raw(spark, source_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_table(spark, path)


def format_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations into windows, store them and digest what was stored.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``, which counts the windows'
    tokens; by default, the environment variable TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    windows = Scratch(conversations.sparkSession, "chat").save(chat.format_windows(conversations, tokenizer))
    return chat.digest_windows(windows)


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the quality rules' verdict for every document."""
    return outliers.quality_rules(read_raw(spark, source_dir, "documents"))


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted to the labels."""
    documents, labels = (read_raw(spark, source_dir, t) for t in ("documents", "labels"))
    return line_crf.score_quality(documents, line_crf.train(documents, labels))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that each document shares with others."""
    return passages.find_repeats(read_raw(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much closer each document is to the good ones than to all."""
    documents, labels = (read_raw(spark, source_dir, t) for t in ("documents", "labels"))
    return language_model.score_by_difference(documents, labels)


def filter_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    documents, labels = (read_raw(spark, source_dir, t) for t in ("documents", "labels"))
    return filter_audit.audit_filters(documents, labels)


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest-scoring documents for each benchmark item."""
    documents, benchmark = (read_raw(spark, source_dir, t) for t in ("documents", "benchmark"))
    return ranked_search.rank_documents(documents, benchmark, best=20)


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, each ended by id 0, into sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default, the environment
    variable TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenize_pieces(read_raw(spark, source_dir, "documents"), tokenizer, end_id=0, capacity=2048)
    digests = Scratch(spark, "packing").save(pieces).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack(digests, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
