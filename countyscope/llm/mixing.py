"""Mixing of sources to target weights, with a limit on repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.scratch import Scratch

WEIGHTS = (5, 2, 1)
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text, as runs between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def draw(seed: int) -> Column:
    """A number from 0 to 2**63 - 1 fixed by a document's id, text and the seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Words that each source should give, by capped water-filling.

    ``sources`` has ``source`` and ``source_size``.  Sources in code-point
    order, null last, take ``weights`` in turn.  They share ``share`` times
    the total size by weight, but none exceeds ``max_epochs`` times its own
    size; what is cut off goes to the others by weight until none is above.
    In the order of size per weight, the full sources come first, so the
    common level of the others is the highest that any cut between the two
    groups gives.  Adds ``weight`` and ``target``.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    filling = sources.withColumn("weight", F.get(cycle, (turn % len(weights)).cast("int"))).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    order = every.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(every) * F.lit(float(share))
    filling = filling.withColumn("level", (total - full) / rest)
    target = F.least("cap", F.col("weight") * F.max("level").over(every))
    return filling.withColumn("target", target).drop("cap", "level")


def plan_mix(
    records: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """How often to take the documents of each source.

    ``records`` has ``source``, ``size`` and ``draw``.  A source is taken
    ``whole`` times, and once more are its documents with a draw of at most
    ``cut``.  The cut comes from sizes summed per source and range of draws,
    and from an exact running sum within the one range where the target is
    reached, so the words taken miss the target by half a document at most.
    Rows that agree in id and text are taken or left together.
    """
    ranged = records.withColumn("range", F.shiftright("draw", 63 - _BUCKET_BITS))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sources = source_targets(
        ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(epochs).cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    same = F.col("source").eqNullSafe(F.col("name"))
    named = sources.select(F.col("source").alias("name"), "rest")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    edge = (
        ranges.withColumn("reached", running)
        .join(named, same)
        .where("reached > rest")
        .groupBy("source")
        .agg(F.min("range").alias("range"), F.min_by(F.col("reached") - F.col("size"), "range").alias("before"), F.first("rest").alias("rest"))
        .select(F.col("source").alias("name"), F.col("range").alias("at"), "before", "rest")
    )
    within = ranged.join(edge, same & (F.col("range") == F.col("at")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    middle = F.col("before") + F.col("so_far") - F.col("size") / 2
    cuts = (
        within.groupBy("source", "at", "before", "rest", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("so_far", so_far)
        .groupBy("source")
        .agg(
            F.max(F.when(middle <= F.col("rest"), F.col("draw"))).alias("last"),
            F.first(F.shiftleft(F.col("at").cast("bigint"), 63 - _BUCKET_BITS) - 1).alias("below"),
        )
        .select(F.col("source").alias("name"), F.coalesce("last", "below").alias("cut"))
    )
    # Where whole repetitions reach the target, no document is taken once more, not even one without words.
    cut = F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(-1))).otherwise(-1)
    return sources.join(cuts, same, "left").select(
        "source", "source_size", "weight", "target", "whole", cut.cast("bigint").alias("cut")
    )


def copies() -> Column:
    """Times a document is taken, from its source's plan and its own draw."""
    return F.col("whole") + (F.col("draw") <= F.col("cut")).cast("int")


def mix_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """What the mix takes of every document, by size.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    document's source, in words), ``taken`` (words, repeats counted),
    ``source`` and ``copies``.  A null text has size 0; documents without a
    source form one source of their own.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    records = scratch.save(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    )
    plan = scratch.save(plan_mix(records)).withColumnRenamed("source", "name")
    return records.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), "source", copies().alias("copies")
    )


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it.

    Columns stay as they are.  The text is read once to plan and once to copy.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    records = docs.select("source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    records = scratch.save(records)
    plan = scratch.save(plan_mix(records)).select(F.col("source").alias("name"), "whole", "cut")
    scratch.drop(records)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("row_source"), draw(seed).alias("draw"))
    taken = rows.join(plan, F.col("row_source").eqNullSafe(F.col("name"))).where(copies() > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), copies()))).select("row.*")
