"""Table constraint checks that return the violating values.

Parquet tables enforce no primary keys, foreign keys, NOT NULL or column
widths, so each constraint is a function returning the rows that break it.
Every check reads each table once and returns a small DataFrame, so several
checks can be combined into one action.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values held by two or more rows, per table.

    ``tables`` maps a table name to ``(frame, key columns)``.  Rows with a
    null key part are ignored.  Output: ``table_name``, ``key_value`` (the key
    parts as text joined by ``|``) and ``occurrences``.
    """
    frames = []
    for name, (df, keys) in tables.items():
        not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        frames.append(
            df.where(not_null)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[_as_text(F.col(k)) for k in keys]).alias("key_value"),
                "occurrences",
            )
        )
    return _union_all(frames)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.column`` must appear in ``parent.parent_column``."""

    table_name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str


def missing_parents(references: Sequence[Reference]) -> DataFrame:
    """Child values with no parent row, with how many child rows need them.

    A null child value passes.  The child side is reduced to one row per
    value before the anti join, so the join moves distinct values only.
    Output: ``table_name``, ``column_name``, ``missing_value`` (text) and
    ``child_rows``.
    """
    frames = []
    for ref in references:
        counts = (
            ref.child.where(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).alias("_value"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parents = ref.parent.select(F.col(ref.parent_column).alias("_value")).distinct()
        frames.append(
            counts.join(parents, "_value", "left_anti").select(
                F.lit(ref.table_name).alias("table_name"),
                F.lit(ref.column).alias("column_name"),
                _as_text(F.col("_value")).alias("missing_value"),
                "child_rows",
            )
        )
    return _union_all(frames)


def _counts_to_rows(
    df: DataFrame, name: str, counts: Mapping[str, Column], out_col: str
) -> DataFrame:
    """One aggregation over the table, then one row per column with a count > 0."""
    if not counts:
        raise ValueError(f"no columns to check in {name}")
    aliases = {col: f"_n{i}" for i, col in enumerate(counts)}
    agg = df.agg(*[expr.alias(aliases[col]) for col, expr in counts.items()])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), F.col(alias).alias(out_col))
                for col, alias in aliases.items()
            ]
        )
    ).alias("_cell")
    return (
        agg.select(stacked)
        .select(F.lit(name).alias("table_name"), "_cell.column_name", f"_cell.{out_col}")
        .where(F.col(out_col) > 0)
    )


def null_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Number of nulls per required column, for columns holding any.

    ``tables`` maps a table name to ``(frame, required columns)``.  Output:
    ``table_name``, ``column_name``, ``null_rows``.
    """
    frames = [
        _counts_to_rows(
            df, name, {c: F.count_if(F.col(c).isNull()) for c in cols}, "null_rows"
        )
        for name, (df, cols) in tables.items()
    ]
    return _union_all(frames)


@dataclass(frozen=True)
class MaxLength:
    """Text must be at most ``chars`` characters long."""

    chars: int

    def violates(self, c: Column) -> Column:
        return F.length(c) > self.chars


@dataclass(frozen=True)
class AbsBelow:
    """A number, rounded to ``scale`` places, must be below ``limit`` in size."""

    limit: float
    scale: int

    def violates(self, c: Column) -> Column:
        return F.abs(F.round(c, self.scale)) >= F.lit(self.limit)


def width_violations(tables: Mapping[str, tuple[DataFrame, Mapping[str, object]]]) -> DataFrame:
    """Values that would not fit their declared column type; nulls pass.

    ``tables`` maps a table name to ``(frame, {column: rule})`` where a rule
    is ``MaxLength`` or ``AbsBelow``.  Output: ``table_name``,
    ``column_name``, ``bad_rows``.
    """
    frames = [
        _counts_to_rows(
            df,
            name,
            {c: F.count_if(F.coalesce(rule.violates(F.col(c)), F.lit(False))) for c, rule in rules.items()},
            "bad_rows",
        )
        for name, (df, rules) in tables.items()
    ]
    return _union_all(frames)
