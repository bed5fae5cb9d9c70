"""Load a warehouse that meets every constraint from extracts that don't.

Rows leave a table in a fixed order: those with a bad value first, then all
but one row of each key, then those whose parent is gone.  Dimensions are
settled before the tables that refer to them, so what stays conforms as a
whole.  Rows set aside are written beside the tables they come from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.plans.refresh import write_warehouse
from countyscope.plans.warehouse import (
    FOREIGN_KEYS,
    REQUIRED,
    TABLES,
    UNIQUE_KEYS,
    WIDTHS,
    Warehouse,
    build_warehouse,
    county_names_by_rows,
    health_grain,
)
from countyscope.sources import store

SET_ASIDE = "set_aside"
BAD_VALUE, DUPLICATE, ORPHAN = "bad_value", "duplicate", "orphan"


def _bad_columns(name: str) -> Column:
    """Columns of a row that are null against the rules, or too wide."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[name]]
    checks += [F.when(rule.violates(F.col(c)), F.lit(c)) for c, rule in WIDTHS.get(name, {}).items()]
    return F.array_compact(F.array(*checks))


def distinct_rows(name: str, rows: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """The different rows of a built table, with what decides between them.

    ``copies`` is how often the table holds the row, ``given`` how many staged
    rows give it, and ``bad`` its columns with a bad value.  ``staged`` has
    ``given`` for tables that are distinct already; otherwise each copy comes
    from one staged row.  Equal rows are counted before the shuffle, so one
    that fills much of a table costs no more than others.
    """
    out = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    if staged is None:
        out = out.withColumn("given", F.col("copies"))
    else:
        same = reduce(lambda a, b: a & b, [out[c].eqNullSafe(staged[c]) for c in rows.columns])
        out = out.join(staged, same).select(*[out[c] for c in out.columns], "given")
    return out.withColumn("bad", _bad_columns(name))


def _one_per_key(name: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """The row of each key that most staged rows give; of equals, the first in column order."""
    order = [part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = F.min(F.struct((-F.col("given")).alias("less"), *order)).alias("first")
    keys = [F.col(k).alias(f"key_{k}") for k in UNIQUE_KEYS[name]]
    return rows.groupBy(*keys).agg(first).select(*[F.col(f"first.{c}") for c in columns])


def _aside(name: str, reason: str, rows: DataFrame, columns: list[str], why: Column, copies: Column) -> DataFrame:
    return rows.select(
        F.lit(name).alias("table_name"),
        F.lit(reason).alias("reason"),
        why.alias("columns"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
        copies.cast("bigint").alias("copies"),
    )


@dataclass
class Conforming:
    """A warehouse that meets its constraints, and the rows that kept it from doing so."""

    warehouse: Warehouse
    set_aside: DataFrame


def conform(tables: dict[str, DataFrame]) -> Conforming:
    """Split the tables, given as stored ``distinct_rows``, into what stays and what goes.

    ``set_aside`` has ``table_name``, ``reason``, the ``columns`` at fault, the
    ``row`` as JSON and its ``copies``.
    """
    kept: dict[str, DataFrame] = {}
    aside = []
    for name in TABLES:
        rows = tables[name]
        columns = [c for c in rows.columns if c not in ("copies", "given", "bad")]
        keys = UNIQUE_KEYS[name]
        good = rows.where(F.size("bad") == 0)
        single = _one_per_key(name, good, columns)
        aside.append(_aside(name, BAD_VALUE, rows.where(F.size("bad") > 0), columns, F.col("bad"), F.col("copies")))

        chosen = single.select(*[F.col(c).alias(f"chosen_{c}") for c in columns])
        at = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"chosen_{k}")) for k in keys])
        equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"chosen_{c}")) for c in columns])
        surplus = F.col("copies") - F.when(equal, 1).otherwise(0)
        more = good.join(chosen, at).withColumn("copies", surplus).where("copies > 0")
        aside.append(_aside(name, DUPLICATE, more, columns, F.array(*map(F.lit, keys)), F.col("copies")))

        references = [(c, parent, key) for child, c, parent, key in FOREIGN_KEYS if child == name]
        for c, parent, key in references:
            known = kept[parent].select(F.col(key).alias(f"known_{c}"))
            single = single.join(known, F.col(c) == F.col(f"known_{c}"), "left")
        lost = [F.when(F.col(c).isNotNull() & F.col(f"known_{c}").isNull(), F.lit(c)) for c, _, _ in references]
        if references:
            single = single.withColumn("lost", F.array_compact(F.array(*lost)))
            gone = single.where(F.size("lost") > 0)
            aside.append(_aside(name, ORPHAN, gone, columns, F.col("lost"), F.lit(1)))
            single = single.where(F.size("lost") == 0).select(*columns)
        kept[name] = single
    return Conforming(Warehouse(**kept), reduce(DataFrame.unionByName, aside))


def publish_conforming(
    spark: SparkSession,
    health: DataFrame,
    housing: DataFrame,
    counts: DataFrame,
    crosswalk: DataFrame,
    root: str,
) -> DataFrame:
    """Build the warehouse from staging, set offending rows aside and publish the rest.

    The seven tables and ``set_aside`` are published together at ``root``; a
    run that fails before leaves the previous warehouse in place.  Returns
    one row per table that accounts for all of its built rows, and fails
    without publishing if that doesn't add up.
    """
    grain = store.materialize(health_grain(health), "health_grain")
    built = build_warehouse(health, housing, counts, crosswalk, grain=grain)
    staged = {
        "dim_county": county_names_by_rows(grain),
        "dim_coc": counts.groupBy("coc_code", "coc_name").agg(F.count(F.lit(1)).alias("given")),
    }
    tables = store.run_together(
        {
            name: (lambda n=name, df=df: store.materialize(distinct_rows(n, df, staged.get(n)), f"distinct-{n}"))
            for name, df in built.tables().items()
        }
    )
    found = conform(tables)
    totals = [df.agg(F.sum("copies").alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    built_rows = {r["name"]: r["n"] or 0 for r in reduce(DataFrame.unionByName, totals).collect()}
    report: list[tuple] = []

    def account(written: dict[str, DataFrame]) -> None:
        gone = written[SET_ASIDE].groupBy("table_name", "reason").agg(F.sum("copies").alias("n")).collect()
        by_reason = {(r["table_name"], r["reason"]): r["n"] for r in gone}
        for name in TABLES:
            parts = [by_reason.get((name, reason), 0) for reason in (BAD_VALUE, DUPLICATE, ORPHAN)]
            parts.append(written[name].count())
            if sum(parts) != built_rows[name]:
                raise RuntimeError(f"{name}: {built_rows[name]} rows were built, but {sum(parts)} are accounted for")
            report.append((name, built_rows[name], *parts))

    write_warehouse(found.warehouse, root, beside={SET_ASIDE: found.set_aside}, before_publishing=account)
    columns = ("built_rows", "bad_value_rows", "duplicate_rows", "orphan_rows", "published_rows")
    return spark.createDataFrame(report, "table_name string, " + ", ".join(f"{c} bigint" for c in columns))
