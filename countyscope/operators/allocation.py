"""Allocation of regional totals to overlapping areas through weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_weights(
    df: DataFrame, group_col: str, weight_col: str, out_col: str
) -> DataFrame:
    """Divide each row's weight by the sum of its group's weights.

    The result is null when the group key is null or the group's weights sum
    to zero.  The group sums are computed with a partially aggregated
    ``groupBy`` and joined back many-to-one, rather than a window over each
    group, so a group holding a large share of the rows is summed map-side
    instead of being sorted in one task.
    """
    totals = (
        df.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.sum(F.col(weight_col).cast("double")).alias("_group_total"))
    )
    return df.join(totals, group_col, "left").withColumn(
        out_col, F.try_divide(F.col(weight_col), F.col("_group_total"))
    ).drop("_group_total")


def keep_known(df: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Keep rows whose key appears in each given dimension (semi joins).

    Each entry is ``(dimension, column)``; the column has the same name on
    both sides.  A null key never matches.
    """
    out = df
    for dim, col in dims:
        out = out.join(dim.select(col).distinct(), col, "left_semi")
    return out


def allocate(
    weights: DataFrame,
    totals: DataFrame,
    region_col: str,
    area_col: str,
    weight_col: str,
    total_col: str,
    by: Sequence[str],
    out_col: str,
) -> DataFrame:
    """Spread each region's totals over its areas and sum per area.

    Every weight row is paired with every total row of the same region;
    each pair contributes ``total * weight`` and pairs with a null factor
    contribute nothing.  The result has one row per ``(area_col, *by)`` with
    the exact, unrounded sum (null when all pairs are null).

    Because the sum over pairs factorises as ``weight * sum(totals)``, the
    totals are first reduced to one row per ``(region, *by)`` (null when all
    of them are null, so the area still appears); the join is then
    many-to-one and never multiplies repeated rows.
    """
    reduced = totals.groupBy(region_col, *by).agg(
        F.sum(F.col(total_col).cast("decimal(20,0)")).alias("_region_total")
    )
    pairs = weights.select(region_col, area_col, weight_col).join(
        reduced, region_col, "inner"
    )
    return pairs.groupBy(area_col, *by).agg(
        F.sum(F.col("_region_total") * F.col(weight_col)).alias(out_col)
    )
