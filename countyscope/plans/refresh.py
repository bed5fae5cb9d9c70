"""Full warehouse refresh: build, validate, then publish all seven tables.

Parquet has no multi-table transaction, so the refresh never touches the
published warehouse until everything is known to be good:

1. The seven tables are built from staging in dependency order, each
   written once to a scratch folder under the shared checkpoint root, facts
   with fresh sequential ids (cutting lineage, so a lost executor rereads them
   rather than recomputing from the raw extracts).
2. The four constraint checks run on those written tables; their counts
   per table are one small collected result (seven rows).
3. Only when no table has a violation are the tables written, facts
   partitioned by year, into a new version folder,
   and then published together by one manifest.  Readers keep seeing the
   previous version until the manifest exists, so a failed or interrupted
   refresh leaves the old warehouse untouched and can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyscope.operators.keys import with_sequential_id
from countyscope.plans.staging import COUNT_YEAR
from countyscope.plans.warehouse import (
    FACT_ID_ORDER,
    REFRESH_SCHEMA,
    STORED_TYPES,
    TABLES,
    Warehouse,
    build_bridge,
    build_dim_coc,
    build_fact_homelessness,
    build_fact_housing,
    dim_county_from_grain,
    dim_year_from_grain,
    fact_mental_health_from_grain,
    health_grain,
    violations_by_table,
)
from countyscope.sources import store

#: Columns of the stored tables; a fact without rows has no file that would tell them.
STORED_COLUMNS = {
    "dim_county": "county_fips string, county_name string, state_abbr string",
    "dim_year": "year int",
    "dim_coc": "coc_code string, coc_name string",
    "bridge_coc_county": "coc_code string, county_fips string, overlap_ratio decimal(5,4)",
    "fact_mental_health": (
        "id bigint, county_fips string, year int, poor_mental_health_pct decimal(5,2), "
        "poor_sleep_pct decimal(5,2), data_value_type string"
    ),
    "fact_housing": (
        "id bigint, county_fips string, year int, rate_geography_level string, "
        "housing_price_index decimal(10,2), mortgage_rate_30yr decimal(5,2), average_rent decimal(10,2)"
    ),
    "fact_homelessness": (
        "id bigint, coc_code string, year int, total_homeless_count int, sheltered_count int"
    ),
}


def _stored_names(table: str) -> list[str]:
    return T.StructType.fromDDL(STORED_COLUMNS[table]).names


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored warehouse table, with its columns in their declared order."""
    return spark.read.schema(STORED_COLUMNS[table]).parquet(f"{folder}/{table}").select(*_stored_names(table))


def _row_counts(wh: Warehouse) -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in wh.tables().items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_warehouse(
    wh: Warehouse,
    root: str,
    beside: Mapping[str, DataFrame] | None = None,
    before_publishing: Callable[[dict[str, DataFrame]], None] | None = None,
) -> str:
    """Write the seven tables as a new version under ``root`` and publish it.

    Rounded columns are narrowed to their declared types; a value that doesn't
    fit fails the write, and nothing is published.  Tables ``beside`` them
    become part of the version.  ``before_publishing`` gets all tables as
    written, by name; if it fails, nothing is published either.
    """
    spark = wh.dim_county.sparkSession
    version = store.new_version()

    def write(name: str, df: DataFrame) -> None:
        path = f"{root}/{version}/{name}"
        df = df.withColumns({c: F.col(c).cast(kind) for c, kind in STORED_TYPES.get(name, {}).items()})
        if name in FACT_ID_ORDER:
            numbered = df if "id" in df.columns else with_sequential_id(df, FACT_ID_ORDER[name])
            numbered.select(*_stored_names(name)).write.mode("errorifexists").partitionBy(
                "year"
            ).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)

    tables = {**wh.tables(), **(beside or {})}
    store.run_together({name: (lambda n=name, df=df: write(n, df)) for name, df in tables.items()})
    if before_publishing:
        written = {name: read_stored(spark, f"{root}/{version}", name) for name in wh.tables()}
        written |= {name: spark.read.schema(df.schema).parquet(f"{root}/{version}/{name}") for name, df in (beside or {}).items()}
        before_publishing(written)
    store.publish(spark, root, version, list(tables))
    return version


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the newest published warehouse under ``root``."""
    folder = f"{root}/{store.latest_version(spark, root)}"
    return Warehouse(**{name: read_stored(spark, folder, name) for name in TABLES})


def build_materialized(
    health: DataFrame, housing: DataFrame, counts: DataFrame, crosswalk: DataFrame
) -> Warehouse:
    """Build the seven tables in dependency order, materialising each once.

    The health grain is written first and the dimensions are written before
    the bridge and facts that filter on them, so no input is scanned twice
    and every check and write below reads small written tables.  Tables of
    the same step do not depend on each other and are written together.
    """

    def keep_one(name: str, df: DataFrame) -> DataFrame:
        # Numbering a fact stores it too.
        order = FACT_ID_ORDER.get(name)
        return with_sequential_id(df, order) if order else store.materialize(df, f"refresh-{name}")

    def keep(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return store.run_together({name: (lambda n=name, df=df: keep_one(n, df)) for name, df in frames.items()})

    first = keep({"grain": health_grain(health), "dim_coc": build_dim_coc(counts)})
    grain, dim_coc = first["grain"], first["dim_coc"]
    second = keep(
        {
            "dim_county": dim_county_from_grain(grain),
            "dim_year": dim_year_from_grain(grain, (COUNT_YEAR,)),
            "fact_mental_health": fact_mental_health_from_grain(grain),
            "fact_homelessness": build_fact_homelessness(counts, dim_coc),
        }
    )
    dim_county = second["dim_county"]
    third = keep(
        {
            "bridge_coc_county": build_bridge(crosswalk, dim_county, dim_coc),
            "fact_housing": build_fact_housing(housing, dim_county),
        }
    )
    return Warehouse(
        dim_county=dim_county,
        dim_year=second["dim_year"],
        dim_coc=dim_coc,
        bridge_coc_county=third["bridge_coc_county"],
        fact_mental_health=second["fact_mental_health"],
        fact_housing=third["fact_housing"],
        fact_homelessness=second["fact_homelessness"],
    )


def refresh(
    spark: SparkSession,
    health: DataFrame,
    housing: DataFrame,
    counts: DataFrame,
    crosswalk: DataFrame,
    root: str,
) -> DataFrame:
    """Rebuild, validate and (only if valid) publish the warehouse at ``root``.

    Returns one row per table: ``table_name``, ``rows``, ``violations`` and
    ``written`` (the same on every row).
    """
    wh = build_materialized(health, housing, counts, crosswalk)
    found = violations_by_table(wh).join(_row_counts(wh), "table_name").orderBy("ord").collect()
    ok = all(r["violations"] == 0 for r in found)
    if ok:
        write_warehouse(wh, root)
    rows = [(r["table_name"], int(r["rows"]), int(r["violations"]), ok) for r in found]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
