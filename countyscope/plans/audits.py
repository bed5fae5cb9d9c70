"""Profiles and data-quality audits of staging and warehouse tables.

Each returns a small DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions.numbers import parse_number
from countyscope.functions.text import is_valid_fips, normalize_fips
from countyscope.plans.staging import OBSERVATION_START

SHELTERED_ONLY = "Sheltered-Only Count"


def profile(df: DataFrame, table_name: str, key: str, year: str | None) -> DataFrame:
    """Row count, distinct non-null keys and the sorted distinct years as text."""
    years = (
        F.array_join(F.sort_array(F.collect_set(F.col(year))), ",")
        if year
        else F.lit(None).cast("string")
    )
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_keys"),
        years.alias("years"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_keys", "years")


def staging_profile(
    health: DataFrame, housing: DataFrame, counts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """One profile row per staging table."""
    parts = [
        profile(health, "cdc_places_raw", "county_fips", "year"),
        profile(housing, "fred_housing_raw", "county_fips", "year"),
        profile(counts, "hud_pit_raw", "coc_code", "year"),
        profile(crosswalk, "bridge_coc_county_raw", "coc_code", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def health_profile(health: DataFrame) -> DataFrame:
    """Per measure: rows, distinct counties and year range (national included)."""
    return (
        health.groupBy("measure_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("county_fips").alias("counties"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
        )
        .orderBy(F.asc_nulls_last("measure_id"))
    )


def health_profile_approx(health: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``health_profile`` with a HyperLogLog++ distinct county estimate.

    The estimate keeps a fixed-size sketch per measure instead of a set of
    codes, so it needs no second shuffle however many counties there are.
    """
    return (
        health.groupBy("measure_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("county_fips", rsd).alias("approx_counties"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
        )
        .orderBy(F.asc_nulls_last("measure_id"))
    )


def county_preview(health: DataFrame, limit: int = 5) -> DataFrame:
    """First distinct county triples in code order, national row included."""
    return (
        health.select("county_fips", "county_name", "state_abbr")
        .distinct()
        .orderBy(
            F.asc_nulls_last("county_fips"),
            F.asc_nulls_last("county_name"),
            F.asc_nulls_last("state_abbr"),
        )
        .limit(limit)
    )


def housing_profile(housing: DataFrame) -> DataFrame:
    """Per measure and geography level: rows and year range."""
    return (
        housing.groupBy("measure_name", "rate_geography_level")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
        )
        .orderBy(F.asc_nulls_last("measure_name"), F.asc_nulls_last("rate_geography_level"))
    )


def weight_audit(crosswalk: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Regions whose staged weights do not sum to one within ``tolerance``.

    Null ratios count as 0, so a region whose percentages are all 0 appears
    with a sum of 0.
    """
    sums = (
        crosswalk.where(F.col("coc_code").isNotNull())
        .groupBy("coc_code")
        .agg(F.sum(F.coalesce("overlap_ratio", F.lit(0.0))).alias("weight_sum"))
    )
    return sums.where(
        (F.col("weight_sum") < F.lit(1 - tolerance)) | (F.col("weight_sum") > F.lit(1 + tolerance))
    )


def region_totals(counts: DataFrame) -> DataFrame:
    """One row: count rows, year range and the national total."""
    return counts.agg(
        F.count(F.lit(1)).alias("cocs"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sum("total_homeless_count").cast("long").alias("national_total"),
    )


def unmatched_regions(counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count rows whose region code has no crosswalk row (exact text)."""
    codes = crosswalk.select("coc_code").where(F.col("coc_code").isNotNull()).distinct()
    return counts.join(codes, "coc_code", "left_anti").select("coc_code", "coc_name")


def match_coverage(counts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row: distinct count regions and how many the crosswalk covers."""
    regions = counts.select("coc_code").where(F.col("coc_code").isNotNull()).distinct()
    covered = crosswalk.select(F.col("coc_code").alias("_matched")).distinct()
    joined = regions.join(covered, F.col("coc_code") == F.col("_matched"), "left")
    return joined.agg(
        F.count("coc_code").alias("total_cocs"),
        F.count("_matched").alias("matched_cocs"),
    )


def crosswalk_sample(counts: DataFrame, crosswalk: DataFrame, limit: int = 10) -> DataFrame:
    """First count-crosswalk pairs ordered by region, county, ratio and count.

    Sheltered count and region name break the remaining ties, so the sample
    is the same on every run.  A crosswalk row of a counted region gives at
    least one pair, so only the first ``limit`` of them are paired.
    """
    first = (
        crosswalk.join(counts.select("coc_code"), "coc_code", "left_semi")
        .orderBy(*[F.asc_nulls_last(c) for c in ("coc_code", "county_fips", "overlap_ratio")])
        .limit(limit)
    )
    return (
        counts.join(first, "coc_code", "inner")
        .select(
            "coc_code",
            "coc_name",
            "county_fips",
            "overlap_ratio",
            "total_homeless_count",
            "sheltered_count",
        )
        .orderBy(
            F.asc_nulls_last("coc_code"),
            F.asc_nulls_last("county_fips"),
            F.asc_nulls_last("overlap_ratio"),
            F.asc_nulls_last("total_homeless_count"),
            F.asc_nulls_last("sheltered_count"),
            F.asc_nulls_last("coc_name"),
        )
        .limit(limit)
    )


def bridge_retention(crosswalk: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row: staged crosswalk pairs before and after the known-key filter."""
    tagged = crosswalk.select(F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        bridge.select(F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    return tagged.agg(
        F.coalesce(F.sum("_before"), F.lit(0)).cast("long").alias("pairs_before"),
        F.coalesce(F.sum("_after"), F.lit(0)).cast("long").alias("pairs_after"),
    )


def parse_rejects_by_value(rejects: DataFrame) -> DataFrame:
    """Rejected health rows grouped by their raw value text."""
    return rejects.groupBy("data_value").agg(F.count(F.lit(1)).alias("rows"))


def fips_normalization(sources: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw county code per source, normalised and validated.

    ``sources`` maps a source name to a one-column frame of raw codes.
    """
    frames = []
    for name, df in sources.items():
        raw = df.select(F.col(df.columns[0]).alias("raw_code")).where(
            F.col("raw_code").isNotNull()
        ).distinct()
        fips = normalize_fips("raw_code")
        frames.append(
            raw.select(
                F.lit(name).alias("source"),
                "raw_code",
                fips.alias("county_fips"),
                is_valid_fips(fips).alias("valid"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def health_duplicate_keys(health: DataFrame) -> DataFrame:
    """Staged health keys delivered more than once and how their values differ."""
    return (
        health.where(F.col("county_fips").isNotNull())
        .groupBy("county_fips", "year", "measure_id", "data_value_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("data_value").alias("distinct_values"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
        )
        .where(F.col("rows") > 1)
    )


def county_name_conflicts(dim_county: DataFrame) -> DataFrame:
    """County codes held with more than one name or state in the dimension."""
    return (
        dim_county.where(F.col("county_fips").isNotNull())
        .groupBy("county_fips")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_set("county_name")).alias("names"),
            F.sort_array(F.collect_set("state_abbr")).alias("states"),
        )
        .where(F.col("variants") > 1)
    )


def measure_coverage(fact_mental_health: DataFrame) -> DataFrame:
    """Per year: fact rows with both measures, only one, or neither."""
    mh = F.col("poor_mental_health_pct").isNotNull()
    sl = F.col("poor_sleep_pct").isNotNull()
    return fact_mental_health.groupBy("year").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(mh & sl).alias("both"),
        F.count_if(mh & ~sl).alias("mental_only"),
        F.count_if(~mh & sl).alias("sleep_only"),
        F.count_if(~mh & ~sl).alias("neither"),
    )


def sheltered_only_regions(counts: DataFrame) -> DataFrame:
    """Staged regions whose count covers sheltered people only."""
    return counts.where(F.col("count_type_flag") == F.lit(SHELTERED_ONLY)).select(
        "coc_code", "coc_name", "total_homeless_count", "sheltered_count"
    )


def series_observation_audit(documents: DataFrame, start: str = OBSERVATION_START) -> DataFrame:
    """Per landed document: observations, missing values, repeats and range.

    Works on each document's array in place with higher-order functions, so
    documents are audited row by row without exploding and regrouping.
    ``repeated_dates`` is the observation count minus the number of distinct
    non-null dates.
    """
    obs = F.col("observations")
    dates = F.transform(obs, lambda o: o["date"])
    return documents.select(
        "series_id",
        "last_updated",
        F.size(obs).cast("long").alias("observations"),
        F.size(F.filter(obs, lambda o: parse_number(o["value"]).isNull())).cast("long").alias(
            "missing_values"
        ),
        (F.size(obs) - F.size(F.array_distinct(F.filter(dates, lambda d: d.isNotNull()))))
        .cast("long")
        .alias("repeated_dates"),
        F.size(F.filter(dates, lambda d: d < F.lit(start))).cast("long").alias("before_start"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
    )


def hpi_placeholder_audit(sheet: DataFrame) -> DataFrame:
    """Non-null index texts that do not parse, with rows and counties."""
    return (
        sheet.where(F.col("hpi").isNotNull() & parse_number("hpi").isNull())
        .groupBy("hpi")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("fips_code").alias("counties"),
        )
    )


def bridge_fanout(bridge: DataFrame) -> DataFrame:
    """Per region: bridge pairs, distinct counties and stored weight sum."""
    return bridge.groupBy("coc_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("county_fips").alias("counties"),
        F.sum("overlap_ratio").cast("decimal(15,4)").alias("weight_sum"),
    )


def health_release_revisions(candidates: DataFrame) -> DataFrame:
    """How much later deliveries revised each staged health estimate.

    ``candidates`` has the health key, ``data_value`` and ``extracted_at``.
    One row per key delivered at two or more distinct landing times:
    ``releases`` (distinct landing times), ``first_value`` (value of the
    earliest landing, the smaller value on a tie), ``latest_value`` (value of
    the latest landing, the larger on a tie) and ``revision`` (latest minus
    first, exact).  Only aggregates are used, so a key re-delivered very
    many times is reduced map-side rather than sorted in one task.
    """
    key = ("county_fips", "year", "measure_id", "data_value_type")
    agg = candidates.groupBy(*key).agg(
        F.countDistinct("extracted_at").alias("releases"),
        F.min(F.struct("extracted_at", "data_value")).alias("_first"),
        F.max(F.struct("extracted_at", "data_value")).alias("_latest"),
    )
    first = F.col("_first.data_value")
    latest = F.col("_latest.data_value")
    # Differences of decimals have no rounding noise; larger values are whole numbers.
    written = latest.cast("decimal(35,17)") - first.cast("decimal(35,17)")
    usual = (F.abs(latest) < 1e17) & (F.abs(first) < 1e17)
    return agg.where(F.col("releases") > 1).select(
        *key,
        "releases",
        first.alias("first_value"),
        latest.alias("latest_value"),
        F.when(usual, written.cast("double")).otherwise(latest - first).alias("revision"),
    )
