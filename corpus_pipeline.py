"""From raw documents to shards of a training corpus, stage by stage.

Every stage takes a session, the documents that the stage before it kept, and
the folder of the input tables.  Its result is written as Parquet and reread
before the next stage, so a lost executor or a failed stage costs that stage
alone.  All stages but the last return the columns of the input documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyscope.llm import decontaminate, line_crf, mixing, near_duplicates, sharding
from countyscope.llm.scratch import Scratch
from countyscope.sources.tables import read_raw

SHARDS = 16


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line classifier rejects.

    The model is fitted to the labelled documents among the raw input.
    """
    model = line_crf.train(read_raw(spark, sf_dir, "documents"), read_raw(spark, sf_dir, "labels"))
    return line_crf.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_raw(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the output shard of every document."""
    return sharding.add_shard(docs, SHARDS, f"{Scratch(spark, 'pipeline-shards').root}/slot_map")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
