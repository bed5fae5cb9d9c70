"""Reshaping operators: annual resampling and long-to-wide pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.functions.numbers import exact_mean


def resample_annual(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    out_col: str = "value",
) -> DataFrame:
    """Mean of the non-null values per key and calendar year of ``date_col``.

    Years without any value do not appear.  The aggregate is algebraic, so Spark combines it map-side before the shuffle
    and a series holding most of the observations does not pile up in one
    task.
    """
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.year(date_col).alias("year"))
        .agg(F.avg(value_col).alias(out_col))
    )


def pivot_mean(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
    scale: int,
) -> DataFrame:
    """Pivot long rows to one row per ``index`` with one column per pivot value.

    ``columns`` maps a pivot value (matched exactly) to its output column.
    Each cell is the exact mean of the values of that pivot value, rounded
    half away from zero to ``scale`` places; a cell with no values is null.
    Every index group appears, including groups that hold only other pivot
    values.  The pivot values are listed explicitly, so no discovery job runs,
    and the whole pivot is one partially aggregated ``groupBy``.
    """
    aggs: list[Column] = []
    for pivot_value, name in columns.items():
        cell = F.when(F.col(pivot_col) == F.lit(pivot_value), F.col(value_col))
        aggs.append(exact_mean(cell, scale).alias(name))
    return df.groupBy(*index).agg(*aggs)
