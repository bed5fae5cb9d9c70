"""Two-way effects of unbalanced panels: one lasting effect per unit, one per period.

Units can be many; periods are few, such as years.  Taking out the units'
means leaves a small system of equations, one per period, whose coefficients
Spark adds up in one pass and which is then solved exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def period_moments(panel: DataFrame, groups: Sequence[str], unit: str, period: str, values: Sequence[str]) -> DataFrame:
    """Sums that determine the period effects of each group of a panel.

    ``panel`` has one row per group, unit and period.  Returns a row per pair
    of periods that some unit has both of: ``shared`` (one over the unit's
    periods, added up), and where both are the same, ``n`` (rows) and per value
    its sum of differences to the unit's mean.
    """
    units = panel.groupBy(*groups, unit).agg(
        F.collect_list(F.struct(period, *values)).alias("of"), *[F.avg(v).alias(f"mean_{v}") for v in values]
    )
    at = units.withColumn("at", F.explode("of")).withColumn("other", F.explode(f"of.{period}"))
    same = F.col(f"at.{period}") == F.col("other")
    return at.groupBy(*groups, F.col(f"at.{period}").alias(period), "other").agg(
        F.sum(1 / F.size("of")).alias("shared"),
        F.count_if(same).alias("n"),
        *[F.sum(F.when(same, F.col(f"at.{v}") - F.col(f"mean_{v}")).otherwise(0.0)).alias(v) for v in values],
    )


def period_effects(moments: Iterable[Row], period: str, values: Sequence[str]) -> dict[int, tuple[float, ...]]:
    """Least-squares effects of each period on the values, from the moments of one panel.

    Rows of several panels add up to those of all their units together.
    Effects add up to zero over periods that units connect; a period without
    rows has none.
    """
    rows = list(moments)
    periods = sorted({r[period] for r in rows})
    place = {p: k for k, p in enumerate(periods)}
    system, right = np.zeros((len(periods),) * 2), np.zeros((len(periods), len(values)))
    for r in rows:
        system[place[r[period]], place[r["other"]]] += r["n"] - r["shared"]
        right[place[r[period]]] += [r[v] for v in values]
    if not periods:
        return {}
    solved = np.linalg.lstsq(system, right, rcond=1e-10)[0]
    return {p: tuple(map(float, solved[k])) for p, k in place.items()}


def by_group(moments: Iterable[Row], groups: Sequence[str]) -> dict[tuple, list[Row]]:
    """Collected moments, by the values of their groups."""
    out: dict[tuple, list[Row]] = defaultdict(list)
    for r in moments:
        out[tuple(r[g] for g in groups)].append(r)
    return out
