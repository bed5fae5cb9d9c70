"""Warehouse jobs: dimensions, bridge and facts built from staging, and checks.

The warehouse is a star schema of seven tables:

* ``dim_county`` (county_fips, county_name, state_abbr)
* ``dim_year`` (year)
* ``dim_coc`` (coc_code, coc_name)
* ``bridge_coc_county`` (coc_code, county_fips, overlap_ratio): the weighted
  many-to-many link between regions and counties
* ``fact_mental_health`` per county, year and value type
* ``fact_housing`` per county and year
* ``fact_homelessness`` per region and year

Dimensions are taken as distinct rows over all their columns, never
deduplicated by key: a code delivered with two names gives two rows and the
uniqueness check reports it, instead of a row being chosen arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyscope.functions.numbers import add_sums, exact_mean, exact_sum, rounded_quotient, to_fixed
from countyscope.functions.text import same_text
from countyscope.operators.allocation import keep_known
from countyscope.operators.keys import with_sequential_id
from countyscope.operators.quality import (
    AbsBelow,
    MaxLength,
    Reference,
    duplicate_keys,
    missing_parents,
    null_counts,
    width_violations,
)
from countyscope.operators.reshape import pivot_mean
from countyscope.plans.staging import COUNT_YEAR, COUNTY_INDEX_MEASURE

NATIONAL_STATE = "US"
STUDY_YEARS = (2022, 2023)

# Health measures kept in the mental-health fact and their columns.
HEALTH_MEASURES = {"MHLTH": "poor_mental_health_pct", "SLEEP": "poor_sleep_pct"}

TABLES = (
    "dim_county",
    "dim_year",
    "dim_coc",
    "bridge_coc_county",
    "fact_mental_health",
    "fact_housing",
    "fact_homelessness",
)


def county_rows(health: DataFrame) -> DataFrame:
    """Staged health rows that describe counties: national rows removed.

    The comparison is null-safe, so a row with a missing state is kept (and
    later reported as a missing required value) rather than silently lost.
    """
    return health.where(~same_text("state_abbr", NATIONAL_STATE))


def health_grain(health: DataFrame) -> DataFrame:
    """County health rows reduced to one row per county triple, year and type.

    Holds the exact sum and count of each warehouse measure.  The county
    dimension, the year dimension and the mental-health fact are all derived
    from this one partially aggregated shuffle, so the large health extract
    is scanned and shuffled once per warehouse build, and a county delivered
    many times is collapsed map-side before anything moves.
    """
    sums = []
    for measure, name in HEALTH_MEASURES.items():
        value = F.when(F.col("measure_id") == F.lit(measure), F.col("data_value"))
        sums.append(exact_sum(value).alias(f"{name}_sum"))
        sums.append(F.count(value).alias(f"{name}_n"))
    return county_rows(health).groupBy(
        "county_fips", "county_name", "state_abbr", "year", "data_value_type"
    ).agg(F.count(F.lit(1)).alias("rows"), *sums)


def county_names_by_rows(grain: DataFrame) -> DataFrame:
    """The county dimension with the number of staged rows that give each triple."""
    return grain.groupBy("county_fips", "county_name", "state_abbr").agg(F.sum("rows").alias("given"))


def dim_county_from_grain(grain: DataFrame) -> DataFrame:
    """Distinct (county_fips, county_name, state_abbr) triples of the grain."""
    return grain.select("county_fips", "county_name", "state_abbr").distinct()


def dim_year_from_grain(grain: DataFrame, extra_years: Sequence[int]) -> DataFrame:
    """Distinct years of the grain plus the fixed extra years."""
    spark = grain.sparkSession
    extra = spark.createDataFrame([(int(y),) for y in extra_years], "year int")
    return grain.select("year").unionByName(extra).distinct()


def fact_mental_health_from_grain(grain: DataFrame) -> DataFrame:
    """Mental-health fact from the grain: exact means rounded to 2 places.

    The grain's per-name sums and counts are added up per county, year and
    value type, so a county delivered under two names still gets one mean
    over all of its rows.
    """
    means = []
    for name in HEALTH_MEASURES.values():
        means.append(rounded_quotient(add_sums(f"{name}_sum"), F.sum(f"{name}_n"), 2).alias(name))
    return (
        grain.where(F.col("county_fips").isNotNull())
        .groupBy("county_fips", "year", "data_value_type")
        .agg(*means)
        .select("county_fips", "year", *HEALTH_MEASURES.values(), "data_value_type")
    )


def build_dim_county(health: DataFrame) -> DataFrame:
    """Distinct (county_fips, county_name, state_abbr) of county health rows."""
    return dim_county_from_grain(health_grain(health))


def build_dim_year(health: DataFrame, extra_years: Sequence[int] = (COUNT_YEAR,)) -> DataFrame:
    """Years of county health rows plus the fixed extra years."""
    return dim_year_from_grain(county_rows(health), extra_years)


def in_counties_of(health: DataFrame, state: str) -> DataFrame:
    """Health rows of every county that has a row under ``state``.

    A county delivered under two states keeps the rows of both.
    """
    codes = health.where(same_text("state_abbr", state)).select("county_fips")
    return health.join(codes.distinct(), "county_fips", "left_semi")


def build_dim_coc(counts: DataFrame) -> DataFrame:
    """Distinct (coc_code, coc_name) of staged point-in-time counts."""
    return counts.select("coc_code", "coc_name").distinct()


def build_bridge(crosswalk: DataFrame, dim_county: DataFrame, dim_coc: DataFrame) -> DataFrame:
    """Staged pairs whose region and county are both known.

    Ratios are rounded half away from zero to 4 places and deliberately not
    renormalised, so a region that lost unknown counties keeps the weights
    it had, adding up to less than one.
    """
    known = keep_known(crosswalk, [(dim_county, "county_fips"), (dim_coc, "coc_code")])
    return known.select(
        "coc_code", "county_fips", to_fixed("overlap_ratio", 4).alias("overlap_ratio")
    )


def build_fact_mental_health(health: DataFrame) -> DataFrame:
    """One row per (county, year, value type) with the two health measures.

    Each measure is the exact mean of its values in the group (repeated and
    re-delivered estimates are averaged), rounded half away from zero to 2
    places; groups that hold only other measures stay, with nulls.
    """
    return fact_mental_health_from_grain(health_grain(health))


def build_fact_housing(
    housing: DataFrame, dim_county: DataFrame, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """County price index per county-year with that year's national values.

    The national side has at most one row per study year, so it is
    broadcast; the county side stays partitioned.
    """
    rows = housing.where(F.col("year").isin(list(years)) & F.col("value").isNotNull())
    county = (
        rows.where(
            (F.col("rate_geography_level") == F.lit("county"))
            & F.col("county_fips").isNotNull()
            & (F.col("measure_name") == F.lit(COUNTY_INDEX_MEASURE))
        )
        .groupBy("county_fips", "year")
        .agg(exact_mean("value", 2).alias("housing_price_index"))
    )
    national = pivot_mean(
        rows.where(F.col("rate_geography_level") == F.lit("national")),
        ["year"],
        "measure_name",
        "value",
        {"mortgage_rate_30yr": "mortgage_rate_30yr", "average_rent": "average_rent"},
        scale=2,
    )
    joined = county.join(F.broadcast(national), "year", "left")
    known = keep_known(joined, [(dim_county, "county_fips")])
    return known.select(
        "county_fips",
        "year",
        F.lit("county").alias("rate_geography_level"),
        "housing_price_index",
        "mortgage_rate_30yr",
        "average_rent",
    )


def build_fact_homelessness(counts: DataFrame, dim_coc: DataFrame) -> DataFrame:
    """Staged counts of known regions; the count type is dropped."""
    return keep_known(counts, [(dim_coc, "coc_code")]).select(
        "coc_code", "year", "total_homeless_count", "sheltered_count"
    )


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames."""

    dim_county: DataFrame
    dim_year: DataFrame
    dim_coc: DataFrame
    bridge_coc_county: DataFrame
    fact_mental_health: DataFrame
    fact_housing: DataFrame
    fact_homelessness: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def map(self, fn) -> Warehouse:
        return Warehouse(**{name: fn(name, df) for name, df in self.tables().items()})


def build_warehouse(
    health: DataFrame,
    housing: DataFrame,
    counts: DataFrame,
    crosswalk: DataFrame,
    extra_years: Sequence[int] = (COUNT_YEAR,),
    study_years: Sequence[int] = STUDY_YEARS,
    grain: DataFrame | None = None,
) -> Warehouse:
    """Build all seven tables from the four staging tables (lazily).

    ``grain`` may be a materialised ``health_grain(health)``; the county
    dimension, year dimension and mental-health fact are all derived from it.
    """
    grain = health_grain(health) if grain is None else grain
    dim_county = dim_county_from_grain(grain)
    dim_coc = build_dim_coc(counts)
    return Warehouse(
        dim_county=dim_county,
        dim_year=dim_year_from_grain(grain, extra_years),
        dim_coc=dim_coc,
        bridge_coc_county=build_bridge(crosswalk, dim_county, dim_coc),
        fact_mental_health=fact_mental_health_from_grain(grain),
        fact_housing=build_fact_housing(housing, dim_county, study_years),
        fact_homelessness=build_fact_homelessness(counts, dim_coc),
    )


# Key of each table, checked for uniqueness.
UNIQUE_KEYS = {
    "dim_county": ("county_fips",),
    "dim_year": ("year",),
    "dim_coc": ("coc_code",),
    "bridge_coc_county": ("coc_code", "county_fips"),
    "fact_mental_health": ("county_fips", "year"),
    "fact_housing": ("county_fips", "year"),
    "fact_homelessness": ("coc_code", "year"),
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("bridge_coc_county", "coc_code", "dim_coc", "coc_code"),
    ("fact_homelessness", "coc_code", "dim_coc", "coc_code"),
    ("bridge_coc_county", "county_fips", "dim_county", "county_fips"),
    ("fact_mental_health", "county_fips", "dim_county", "county_fips"),
    ("fact_housing", "county_fips", "dim_county", "county_fips"),
    ("fact_mental_health", "year", "dim_year", "year"),
    ("fact_housing", "year", "dim_year", "year"),
    ("fact_homelessness", "year", "dim_year", "year"),
)

# Columns that must not be null.
REQUIRED = {
    "dim_county": ("county_fips", "county_name", "state_abbr"),
    "dim_year": ("year",),
    "dim_coc": ("coc_code", "coc_name"),
    "bridge_coc_county": ("coc_code", "county_fips", "overlap_ratio"),
    "fact_mental_health": ("county_fips", "year"),
    "fact_housing": ("year", "rate_geography_level"),
    "fact_homelessness": ("coc_code", "year"),
}

# Types of the rounded columns in a stored warehouse, which has passed the checks.
STORED_TYPES = {
    "bridge_coc_county": {"overlap_ratio": "decimal(5,4)"},
    "fact_mental_health": {"poor_mental_health_pct": "decimal(5,2)", "poor_sleep_pct": "decimal(5,2)"},
    "fact_housing": {
        "housing_price_index": "decimal(10,2)",
        "mortgage_rate_30yr": "decimal(5,2)",
        "average_rent": "decimal(10,2)",
    },
}

# Declared widths: characters for text, magnitude for numbers.
WIDTHS = {
    "dim_county": {"county_fips": MaxLength(5), "county_name": MaxLength(100), "state_abbr": MaxLength(2)},
    "dim_coc": {"coc_code": MaxLength(10), "coc_name": MaxLength(150)},
    "bridge_coc_county": {
        "coc_code": MaxLength(10),
        "county_fips": MaxLength(5),
        "overlap_ratio": AbsBelow(10, 4),
    },
    "fact_mental_health": {
        "county_fips": MaxLength(5),
        "poor_mental_health_pct": AbsBelow(1000, 2),
        "poor_sleep_pct": AbsBelow(1000, 2),
        "data_value_type": MaxLength(30),
    },
    "fact_housing": {
        "county_fips": MaxLength(5),
        "rate_geography_level": MaxLength(10),
        "housing_price_index": AbsBelow(100_000_000, 2),
        "mortgage_rate_30yr": AbsBelow(1000, 2),
        "average_rent": AbsBelow(100_000_000, 2),
    },
    "fact_homelessness": {"coc_code": MaxLength(10)},
}


def check_unique(wh: Warehouse) -> DataFrame:
    """Key values held by more than one row, per warehouse table."""
    t = wh.tables()
    return duplicate_keys({name: (t[name], keys) for name, keys in UNIQUE_KEYS.items()})


def check_foreign_key(wh: Warehouse) -> DataFrame:
    """Child values with no parent, for the eight foreign keys."""
    t = wh.tables()
    refs = [Reference(child, t[child], col, t[parent], pcol) for child, col, parent, pcol in FOREIGN_KEYS]
    return missing_parents(refs)


def check_not_null(wh: Warehouse) -> DataFrame:
    """Null counts of required columns that hold nulls."""
    t = wh.tables()
    return null_counts({name: (t[name], cols) for name, cols in REQUIRED.items()})


def check_width(wh: Warehouse) -> DataFrame:
    """Counts of values that do not fit their declared column type."""
    t = wh.tables()
    return width_violations({name: (t[name], rules) for name, rules in WIDTHS.items()})


def violations_by_table(wh: Warehouse) -> DataFrame:
    """Total violations of the four checks per table (one row per table)."""
    spark: SparkSession = wh.dim_county.sparkSession
    parts = [
        check_unique(wh).select("table_name", F.col("occurrences").alias("n")),
        check_foreign_key(wh).select("table_name", F.col("child_rows").alias("n")),
        check_not_null(wh).select("table_name", F.col("null_rows").alias("n")),
        check_width(wh).select("table_name", F.col("bad_rows").alias("n")),
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    names = spark.createDataFrame([(n, i) for i, n in enumerate(TABLES)], "table_name string, ord int")
    summed = found.groupBy("table_name").agg(F.sum("n").cast("long").alias("violations"))
    return (
        names.join(F.broadcast(summed), "table_name", "left")
        .select("table_name", "ord", F.coalesce("violations", F.lit(0).cast("long")).alias("violations"))
    )


# Order that numbers each fact's rows; includes every column where the table
# has no key, so that the numbering is the same on every run.
FACT_ID_ORDER = {
    "fact_mental_health": ("year", "county_fips", "data_value_type"),
    "fact_housing": ("year", "county_fips"),
    "fact_homelessness": ("year", "coc_code", "total_homeless_count", "sheltered_count"),
}


def surrogate_key(fact_mental_health: DataFrame) -> DataFrame:
    """Mental-health facts numbered 1, 2, 3, ... by year, county and value type."""
    out = with_sequential_id(fact_mental_health, FACT_ID_ORDER["fact_mental_health"])
    return out.select(
        "id",
        "county_fips",
        "year",
        "data_value_type",
        "poor_mental_health_pct",
        "poor_sleep_pct",
    )


REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)
