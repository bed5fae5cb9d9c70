"""Balanced output shards by fixed virtual slots and an editable slot map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and one end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record: fixed by its ``doc_id`` and text for good."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def edit_slot_map(
    slot_sizes: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS
) -> DataFrame:
    """Map every slot below ``slots`` to a shard so that shards hold nearly equal bytes.

    ``slot_sizes`` has ``virtual_slot`` and ``bytes``, one row per used slot;
    ``current`` is the map to edit, if there is one.  A shard keeps its
    largest slots up to the mean load; only the slots beyond that, and new
    ones, move: largest first, each to the shard with the least bytes so far.
    Unused slots count as one byte, so that records which come later find a
    shard too, and not all the same one.
    Both tables have a row per slot, so they have a fixed size at any scale.
    """
    every = slot_sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sizes = every.join(slot_sizes.select("virtual_slot", "bytes"), "virtual_slot", "left").fillna(1, "bytes")
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        old = current.where(F.col("shard") < shards).select("virtual_slot", "shard")
        placed = sizes.join(old, "virtual_slot", "left")
    mean = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    before = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    stays = F.col("shard").isNotNull() & (F.sum("bytes").over(before) <= mean)
    placed = placed.select("virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("shard"))

    everything = placed.agg(
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("virtual_slot", "bytes", "shard"))).alias("kept"),
        F.sort_array(
            F.collect_list(F.when(F.col("shard").isNull(), F.struct("bytes", "virtual_slot"))), asc=False
        ).alias("moving"),
    )
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda k: F.aggregate(
            F.filter("kept", lambda x: x["shard"] == k), F.lit(0).cast("bigint"), lambda total, x: total + x["bytes"]
        ),
    )

    def place(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, k: F.when(k == least, load + slot["bytes"]).otherwise(load)).alias(
                "loads"
            ),
            F.concat(state["shards"], F.array(least)).alias("shards"),
        )

    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))
    moved = everything.select(
        "kept", "moving", F.aggregate("moving", start, place, lambda state: state["shards"]).alias("shards")
    )
    rows = F.concat(
        F.transform("kept", lambda x: F.struct(x["virtual_slot"].alias("virtual_slot"), x["shard"].alias("shard"))),
        F.transform(
            "moving",
            lambda x, k: F.struct(
                x["virtual_slot"].alias("virtual_slot"), F.get(F.col("shards"), k).alias("shard")
            ),
        ),
    )
    return moved.select(F.inline(rows))


def publish_slot_map(slot_map: DataFrame, root: str, version: int) -> DataFrame:
    """Store a version of the map under ``root`` and return it as stored."""
    path = f"{root}/version={version:08d}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def read_slot_map(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the map stored under ``root``, with its number."""
    maps = spark.read.parquet(root)
    return maps.join(maps.agg(F.max("version").alias("version")), "version")


def shard_by_size(records: DataFrame, shards: int, root: str, slots: int = SLOTS) -> DataFrame:
    """Deal records into shards of nearly equal bytes, with a place in the shard.

    ``records`` has ``doc_id``, ``size`` and ``virtual_slot``; the slot map is
    stored under ``root``.  Adds ``shard`` and ``slot``, the record's place in
    its shard from 0 without gaps, in the order of virtual slots.  Records
    that agree in id and text share a virtual slot; so only rows repeated as a
    whole could make one slot large.  An empty table gives an empty result.
    """
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    slot_map = publish_slot_map(edit_slot_map(sizes, shards, slots=slots), root, 1)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")
    )
    order = [c for c in ("doc_id", "text_crc32", "size") if c in records.columns]
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (
        records.withColumn("place", within)
        .join(places, "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("place"))
        .drop("first", "place")
    )


def add_shard(docs: DataFrame, shards: int, root: str, slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs`` with the ``shard`` they belong to.

    A column of that name is replaced.  The text is read twice and never
    shuffled: the slot map has at most ``slots`` rows and is broadcast.
    """
    sizes = docs.groupBy(virtual_slot(slots).alias("virtual_slot")).agg(F.sum(text_size(F.col("text"))).alias("bytes"))
    slot_map = publish_slot_map(edit_slot_map(sizes, shards, slots=slots), root, 1)
    slot_map = slot_map.select(F.col("virtual_slot").alias("mapped"), F.col("shard").alias("to_shard"))
    rows = docs.select(F.struct(docs.drop("shard").columns).alias("row"), virtual_slot(slots).alias("at"))
    return rows.join(F.broadcast(slot_map), F.col("at") == F.col("mapped")).select(
        "row.*", F.col("to_shard").alias("shard")
    )
