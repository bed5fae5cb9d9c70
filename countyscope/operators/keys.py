"""Deterministic, gap-free surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.sources import store


def with_sequential_id(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Number the rows 1, 2, 3, ... in ascending order of ``order_by``.

    The rows are range-partitioned and sorted within each partition, so the
    sort runs in parallel.  Each row's position inside its partition comes
    from ``monotonically_increasing_id`` (partition index in the high bits,
    row position in the low bits).  The tagged rows are written once to the
    shared checkpoint folder: the positions and the per-partition counts are
    then read from the same written rows, so they cannot disagree even if
    range boundaries would be sampled differently on a recomputation.  The
    per-partition counts, one row per partition and therefore bounded by the
    partition count, give each partition its starting offset and are
    broadcast back.

    ``order_by`` must order the rows totally (include every column when the
    table has no key), otherwise tied rows that differ elsewhere could swap
    ids between runs.  Nulls sort first, in binary order for text.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = store.materialize(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        ),
        "sequential-id",
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_pos") - F.col("_first") + F.col("_offset") + F.lit(1)).alias(id_col),
        *df.columns,
    )
