"""Extract jobs: clean each landed source into a typed staging table.

Each function is a narrow transformation (filters and projections only),
except the annual resample and the weight normalisation, which are one
partially aggregated shuffle each.  All of them work on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions.numbers import parse_count, parse_number
from countyscope.functions.text import is_region_code, normalize_fips, repair_cp1252
from countyscope.operators.allocation import normalize_weights
from countyscope.operators.reshape import resample_annual

CRUDE = "Crude prevalence"
AGE_ADJUSTED = "Age-adjusted prevalence"

# National series kept for the warehouse and the measure each one feeds.
NATIONAL_MEASURES = {
    "MORTGAGE30US": "mortgage_rate_30yr",
    "CUSR0000SEHA": "average_rent",
}
OBSERVATION_START = "2015-01-01"

# Series id and measure name given to the county price index rows.
COUNTY_INDEX_SERIES = "FHFA_HPI_COUNTY_BULK"
COUNTY_INDEX_MEASURE = "housing_price_index"

COUNT_YEAR = 2023

HEALTH_COLUMNS = (
    "county_fips",
    "county_name",
    "state_abbr",
    "year",
    "measure_id",
    "data_value",
    "data_value_type",
)
HOUSING_COLUMNS = (
    "series_id",
    "measure_name",
    "value",
    "year",
    "county_fips",
    "rate_geography_level",
)


def health_rows(
    places: DataFrame, value_type: str = CRUDE, extra: Sequence[str] = ()
) -> DataFrame:
    """Rows of one value type with the health columns typed, before dropping.

    The value type is matched exactly (case and spaces count); the equality
    filter reaches the Parquet scan.  ``extra`` raw columns are carried along.
    """
    return places.where(F.col("data_value_type") == F.lit(value_type)).select(
        normalize_fips("location_id").alias("county_fips"),
        F.col("location_name").alias("county_name"),
        F.col("state_abbr"),
        F.col("year").try_cast("int").alias("year"),
        F.col("measure_id"),
        parse_number("data_value").alias("data_value"),
        F.col("data_value_type"),
        *extra,
    )


def stage_health(places: DataFrame, value_type: str = CRUDE) -> DataFrame:
    """Stage county health estimates of one value type.

    Keeps rows of ``value_type`` whose value parses as a number; rows stay
    one-to-one (repeats stay repeated, national ``US`` rows stay).  County
    codes are normalised; names, states and measure ids are kept as
    delivered.
    """
    return health_rows(places, value_type).where(F.col("data_value").isNotNull())


def health_rejects(places: DataFrame, value_type: str = CRUDE) -> DataFrame:
    """Raw rows of ``value_type`` that staging drops because the value is junk."""
    return places.where(
        (F.col("data_value_type") == F.lit(value_type))
        & parse_number("data_value").isNull()
    )


def _observations(documents: DataFrame) -> DataFrame:
    return documents.select("series_id", F.inline("observations")).select(
        "series_id", "date", "value"
    )


def _checked_date(c: str) -> F.Column:
    """Parse ``YYYY-MM-DD``; anything else fails the job with a clear error."""
    parsed = F.try_to_date(F.col(c), "yyyy-MM-dd")
    ok = F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & parsed.isNotNull()
    return F.when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid observation date: "), F.coalesce(F.col(c), F.lit("null"))))
    )


def series_observations(
    documents: DataFrame,
    measures: Mapping[str, str] = NATIONAL_MEASURES,
    start: str = OBSERVATION_START,
) -> DataFrame:
    """Observations of the mapped series, parsed and dated on or after ``start``.

    Every observation of every document counts, including repeated dates and
    revised re-deliveries.  Missing values (``.``, blank, junk) are dropped.
    """
    ids = list(measures)
    names = F.create_map(*[F.lit(x) for kv in measures.items() for x in kv])
    obs = _observations(documents.where(F.col("series_id").isin(ids)))
    return (
        obs.select(
            "series_id",
            F.element_at(names, F.col("series_id")).alias("measure_name"),
            _checked_date("date").alias("date"),
            parse_number("value").alias("value"),
        )
        .where(F.col("date") >= F.to_date(F.lit(start)))
        .where(F.col("value").isNotNull())
    )


def annualize_series(
    documents: DataFrame,
    measures: Mapping[str, str] = NATIONAL_MEASURES,
    start: str = OBSERVATION_START,
) -> DataFrame:
    """Collapse national series to one annual mean per series and year.

    The rows are tagged ``national`` with a null county.  Part years count;
    years left without values do not appear.
    """
    obs = series_observations(documents, measures, start)
    annual = resample_annual(obs, ["series_id", "measure_name"], "date", "value")
    return annual.select(
        "series_id",
        "measure_name",
        "value",
        F.col("year").cast("int").alias("year"),
        F.lit(None).cast("string").alias("county_fips"),
        F.lit("national").alias("rate_geography_level"),
    )


def stage_county_index(sheet: DataFrame) -> DataFrame:
    """Stage the county price index sheet as long county housing rows.

    Rows whose index does not parse are dropped; repeats stay.  The index is
    kept as delivered (each county is based at 100 in its own first year).
    """
    return (
        sheet.select(
            normalize_fips("fips_code").alias("county_fips"),
            F.col("state").alias("state_abbr"),
            F.col("county").alias("county_name"),
            F.col("year").try_cast("int").alias("year"),
            parse_number("hpi").alias("value"),
        )
        .where(F.col("value").isNotNull())
        .withColumns(
            {
                "series_id": F.lit(COUNTY_INDEX_SERIES),
                "measure_name": F.lit(COUNTY_INDEX_MEASURE),
                "rate_geography_level": F.lit("county"),
            }
        )
    )


def stage_housing(national: DataFrame, county: DataFrame) -> DataFrame:
    """National annual rows and county index rows as one long table."""
    return national.select(*HOUSING_COLUMNS).unionByName(county.select(*HOUSING_COLUMNS))


def stage_region_counts(pit: DataFrame, year: int = COUNT_YEAR) -> DataFrame:
    """Stage point-in-time counts of well-formed region codes.

    Totals, notes, blank rows and malformed codes are dropped by the code
    pattern (untrimmed, case-sensitive; a lower-case suffix letter is kept).
    Names get their Windows-1252 punctuation back.  Counts drop thousands
    separators; a count that is not a whole number becomes null and the row
    stays.
    """
    return pit.where(is_region_code("coc_number")).select(
        F.col("coc_number").alias("coc_code"),
        repair_cp1252("coc_name").alias("coc_name"),
        F.col("count_types").alias("count_type_flag"),
        parse_count("overall_homeless").alias("total_homeless_count"),
        parse_count("sheltered_total_homeless").alias("sheltered_count"),
        F.lit(year).cast("int").alias("year"),
    )


def region_count_rejects(pit: DataFrame) -> DataFrame:
    """Point-in-time rows the region code pattern drops."""
    return pit.where(~is_region_code("coc_number")).select(
        "coc_number", "coc_name", "overall_homeless"
    )


def crosswalk_rows(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows with the county code normalised and the percentage parsed."""
    return crosswalk.select(
        F.col("coc_number").alias("coc_code"),
        normalize_fips("county_fips").alias("county_fips"),
        parse_number("pct_cnty_pop_coc").alias("pct"),
    )


def stage_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Turn county percentages into allocation weights within each region.

    Rows missing a county or a usable percentage are dropped; repeated pairs
    stay.  ``overlap_ratio`` is the row's percentage over the sum of its
    region's percentages: null when the region is null or sums to 0.
    """
    rows = crosswalk_rows(crosswalk).where(
        F.col("county_fips").isNotNull() & F.col("pct").isNotNull()
    )
    return normalize_weights(rows, "coc_code", "pct", "overlap_ratio").select(
        "coc_code", "county_fips", "overlap_ratio"
    )


def crosswalk_rejects(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows dropped before weighting, with the reason."""
    return crosswalk.where(
        F.col("county_fips").isNull() | parse_number("pct_cnty_pop_coc").isNull()
    ).select(
        "coc_number",
        "county_fips",
        "pct_cnty_pop_coc",
        F.when(F.col("county_fips").isNull(), F.lit("county"))
        .otherwise(F.lit("percentage"))
        .alias("reason"),
    )
