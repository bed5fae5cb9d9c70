"""Runnable jobs: each takes a session and the folder of landed extracts.

Every function here reads the raw extracts it needs from ``source_dir``
(one Parquet dataset per source, see ``countyscope.sources.tables``), runs
one job of the pipeline and returns its result as a DataFrame.  Jobs that
write tables publish a new version of the staging, quarantine or warehouse
table kept for that source under the session's shared
``spark.checkpoint.dir`` (replacing the previous version for readers) and
return what they wrote, read back.

The pipeline, end to end::

    places_extract ──── stage_health ────────┬─ dim_county, dim_year
                                             └─ fact_mental_health ─────┐
    series_documents ── annualize_series ─┬─ stage_housing ─ fact_housing ┤
    county_hpi_sheet ── stage_county_index ┘                              ├─ state_summary
    pit_counts ──────── stage_region_counts ─ dim_coc, fact_homelessness ─┤
    coc_county_crosswalk ─ stage_crosswalk ─ bridge_coc_county ───────────┘
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.numbers import narrowed
from countyscope.plans import affordability, audits, estimates, reports, staging, warehouse
from countyscope.plans.conforming import publish_conforming
from countyscope.plans.refresh import read_warehouse, refresh
from countyscope.plans.warehouse import Warehouse
from countyscope.sources import store
from countyscope.sources.landed import LandedSources
from countyscope.sources.sinks import read_report_json, write_report_json
from countyscope.sources.tables import (
    COC_COUNTY_CROSSWALK,
    COUNTY_HPI_SHEET,
    PLACES_EXTRACT,
    RawSources,
)
from countyscope.streaming.incremental import latest_candidates


class Pipeline:
    """Lazily built staging frames and warehouse for one source folder.

    With a ``state``, health rows are those of its counties alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        value_type: str = staging.CRUDE,
        state: str | None = None,
        raw: RawSources | LandedSources | None = None,
    ):
        self.spark = spark
        self.raw = raw or RawSources(spark, source_dir)
        self.value_type = value_type
        self.state = state

    @cached_property
    def health(self) -> DataFrame:
        staged = staging.stage_health(self.raw.places, self.value_type)
        return staged if self.state is None else warehouse.in_counties_of(staged, self.state)

    @cached_property
    def national(self) -> DataFrame:
        return staging.annualize_series(self.raw.series)

    @cached_property
    def county_index(self) -> DataFrame:
        return staging.stage_county_index(self.raw.hpi_sheet)

    @cached_property
    def housing(self) -> DataFrame:
        return staging.stage_housing(self.national, self.county_index)

    @cached_property
    def counts(self) -> DataFrame:
        return staging.stage_region_counts(self.raw.pit)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return staging.stage_crosswalk(self.raw.crosswalk)

    @cached_property
    def health_grain(self) -> DataFrame:
        """Health rows pre-aggregated per county, year and type, materialised.

        The dimensions and the fact all read this small table, so the large
        extract is scanned and shuffled once.  It is written to the shared
        checkpoint folder, which also cuts the lineage back to the extract.
        """
        return store.materialize(warehouse.health_grain(self.health), "health_grain")

    @cached_property
    def warehouse(self) -> Warehouse:
        """Warehouse tables over the materialised health grain.

        For jobs that combine several tables derived from the health extract
        (the county-year panel, the checks), so the extract is read once.
        """
        return warehouse.build_warehouse(
            self.health, self.housing, self.counts, self.crosswalk, grain=self.health_grain
        )

    @cached_property
    def direct_warehouse(self) -> Warehouse:
        """Warehouse tables as plain lazy plans over the extracts.

        For jobs that use the health grain once: the plan reads the extract
        once anyway, so writing the grain first would only add work.
        """
        return warehouse.build_warehouse(self.health, self.housing, self.counts, self.crosswalk)

    @cached_property
    def homeless(self) -> DataFrame:
        wh = self.warehouse
        return reports.county_homelessness(wh.bridge_coc_county, wh.fact_homelessness)

    @cached_property
    def panel(self) -> DataFrame:
        return reports.county_year_panel(self.warehouse, self.homeless)


def staging_root(spark: SparkSession, source_dir: str) -> str:
    """Where the staging tables built from ``source_dir`` are published."""
    return f"{store.source_root(spark, source_dir)}/staging"


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the warehouse built from ``source_dir`` is published."""
    return f"{store.source_root(spark, source_dir)}/warehouse"


#: Types of the rounded columns that the jobs return.
ROUNDED = {
    "overlap_ratio": "decimal(5,4)",
    "poor_mental_health_pct": "decimal(7,2)",
    "poor_sleep_pct": "decimal(7,2)",
    "housing_price_index": "decimal(10,2)",
    "mortgage_rate_30yr": "decimal(5,2)",
    "average_rent": "decimal(10,2)",
}


def _rounded(df: DataFrame) -> DataFrame:
    """The table in its declared types; a value that doesn't fit fails the job."""
    return df.withColumns({c: narrowed(c, kind) for c, kind in ROUNDED.items() if c in df.columns})


def _write_staging(spark: SparkSession, source_dir: str, df: DataFrame, table: str) -> DataFrame:
    """Publish a new version of a staging table and read back that version."""
    path = store.write_table(df, f"{staging_root(spark, source_dir)}/{table}")
    return spark.read.parquet(path)


# Extract and stage ----------------------------------------------------------


def stage_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage crude-prevalence health estimates and write ``cdc_places_raw``."""
    return _write_staging(spark, source_dir, Pipeline(spark, source_dir).health, "cdc_places_raw")


def stage_health_age_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage age-adjusted health estimates and write ``cdc_places_raw``."""
    p = Pipeline(spark, source_dir, staging.AGE_ADJUSTED)
    return _write_staging(spark, source_dir, p.health, "cdc_places_raw")


def annualize_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual means of the national mortgage-rate and rent series."""
    return Pipeline(spark, source_dir).national


def stage_county_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """County price index rows in the long housing shape."""
    return Pipeline(spark, source_dir).county_index


def stage_housing(spark: SparkSession, source_dir: str) -> DataFrame:
    """National and county housing rows; writes ``fred_housing_raw``."""
    return _write_staging(spark, source_dir, Pipeline(spark, source_dir).housing, "fred_housing_raw")


def stage_region_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-in-time counts of valid regions; writes ``hud_pit_raw``."""
    return _write_staging(spark, source_dir, Pipeline(spark, source_dir).counts, "hud_pit_raw")


def stage_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-county allocation weights; writes ``bridge_coc_county_raw``."""
    p = Pipeline(spark, source_dir)
    return _write_staging(spark, source_dir, p.crosswalk, "bridge_coc_county_raw")


STAGING_TABLES = ("cdc_places_raw", "fred_housing_raw", "hud_pit_raw", "bridge_coc_county_raw")


def stage_all(
    spark: SparkSession, source_dir: str, raw: RawSources | LandedSources | None = None
) -> dict[str, str]:
    """Run the four extract jobs and publish a new version of each table.

    Returns the folder of the version written for each staging table.  The
    extracts are independent; none reads another's staging table.  ``raw``
    replaces the extract tables of ``source_dir``.
    """
    p = Pipeline(spark, source_dir, raw=raw)
    frames = dict(zip(STAGING_TABLES, (p.health, p.housing, p.counts, p.crosswalk)))
    root = staging_root(spark, source_dir)
    return store.run_together(
        {name: (lambda n=name, df=df: store.write_table(df, f"{root}/{n}")) for name, df in frames.items()}
    )


def stage_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all four staging tables and report their row counts."""
    written = stage_all(spark, source_dir)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, path in written.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Warehouse -----------------------------------------------------------------


def build_dim_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """County dimension from staged health rows."""
    return warehouse.build_dim_county(Pipeline(spark, source_dir).health)


def build_dim_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year dimension: county health years plus the count year."""
    return warehouse.build_dim_year(Pipeline(spark, source_dir).health)


def build_dim_coc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension from staged counts."""
    return warehouse.build_dim_coc(Pipeline(spark, source_dir).counts)


def build_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted region-county bridge of known regions and counties."""
    return _rounded(Pipeline(spark, source_dir).direct_warehouse.bridge_coc_county)


def build_fact_mental_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mental-health and sleep means per county, year and value type."""
    return _rounded(warehouse.build_fact_mental_health(Pipeline(spark, source_dir).health))


def build_fact_housing(spark: SparkSession, source_dir: str) -> DataFrame:
    """County price index with national values for the study years."""
    return _rounded(Pipeline(spark, source_dir).direct_warehouse.fact_housing)


def build_fact_homelessness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region counts of known regions."""
    return Pipeline(spark, source_dir).direct_warehouse.fact_homelessness


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mental-health facts with sequential ids by year, county and type."""
    return _rounded(warehouse.surrogate_key(Pipeline(spark, source_dir).direct_warehouse.fact_mental_health))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate key values across the seven built tables."""
    return warehouse.check_unique(Pipeline(spark, source_dir).warehouse)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing parent values of the eight foreign keys."""
    return warehouse.check_foreign_key(Pipeline(spark, source_dir).warehouse)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts in required columns."""
    return warehouse.check_not_null(Pipeline(spark, source_dir).warehouse)


def check_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values too wide for their declared column types."""
    return warehouse.check_width(Pipeline(spark, source_dir).warehouse)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build, validate and publish the warehouse; report per table."""
    staged = {name: spark.read.parquet(path) for name, path in stage_all(spark, source_dir).items()}
    return refresh(
        spark,
        staged["cdc_places_raw"],
        staged["fred_housing_raw"],
        staged["hud_pit_raw"],
        staged["bridge_coc_county_raw"],
        warehouse_root(spark, source_dir),
    )


def publish_conforming_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the rows that meet every constraint; account for all others."""
    staged = stage_all(spark, source_dir)
    frames = [spark.read.parquet(staged[name]) for name in STAGING_TABLES]
    return publish_conforming(spark, *frames, warehouse_root(spark, source_dir))


# Reports -------------------------------------------------------------------


def county_homelessness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homeless counts allocated to counties per year."""
    wh = Pipeline(spark, source_dir).direct_warehouse
    return reports.county_homelessness(wh.bridge_coc_county, wh.fact_homelessness)


def county_year_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined county-year rows behind the state summary."""
    return Pipeline(spark, source_dir).panel


def state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and year summary of health, housing and homelessness."""
    return reports.summarize_panel(Pipeline(spark, source_dir).panel)


def state_summary_for(
    spark: SparkSession, source_dir: str, state: str | None, year: str | None
) -> DataFrame:
    """The state summary restricted by text arguments, validated first.

    Only the counties of the state are aggregated.
    """
    only, _ = reports.parse_filters(state, year)
    return reports.state_summary(Pipeline(spark, source_dir, state=only).warehouse, state, year)


def landed_state_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The state summary from source files as they land.

    ``landing_dir`` is laid out as ``countyscope.sources.landed`` says.  The
    files are read once, into the four staging tables; the warehouse tables
    and the report are built from those.
    """
    paths = stage_all(spark, landing_dir, LandedSources(spark, landing_dir))
    health, *others = [spark.read.parquet(paths[name]) for name in STAGING_TABLES]
    grain = store.materialize(warehouse.health_grain(health), "health_grain")
    return reports.state_summary(warehouse.build_warehouse(health, *others, grain=grain))


def stored_state_summary(
    spark: SparkSession, root: str, state: str | None = None, year: str | None = None
) -> DataFrame:
    """The state summary over the newest warehouse published under ``root``."""
    reports.parse_filters(state, year)
    return reports.state_summary(read_warehouse(spark, root), state, year)


def warehouse_state_report(
    spark: SparkSession, source_dir: str, state: str | None = None, year: str | None = None
) -> DataFrame:
    """The state summary from the warehouse last published for ``source_dir``.

    The extracts are read only if no warehouse has been published for them
    yet; new ones change nothing until the next publication.
    """
    reports.parse_filters(state, year)
    root = warehouse_root(spark, source_dir)
    if store.find_latest_version(spark, root) is None:
        publish_conforming_warehouse(spark, source_dir)
    return stored_state_summary(spark, root, state, year)


def state_summary_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state summary for state ``tq`` and year ``2023``."""
    return state_summary_for(spark, source_dir, "tq", "2023")


def state_summary_age_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state summary over age-adjusted health facts."""
    return reports.summarize_panel(Pipeline(spark, source_dir, staging.AGE_ADJUSTED).panel)


def state_summary_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the state summary as JSON with its envelope; read the records back."""
    path = store.run_folder(spark, "state_summary_json")
    report = reports.summarize_panel(Pipeline(spark, source_dir).panel)
    write_report_json(report, path, {"state": None, "year": None})
    return read_report_json(spark, path, reports.SUMMARY_SCHEMA).orderBy(
        F.asc_nulls_last("state"), F.asc_nulls_last("year")
    )


def county_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 15 joined county rows ordered by state and county name."""
    return _rounded(reports.county_detail(Pipeline(spark, source_dir).warehouse))


def allocation_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year: allocated and lost homeless counts."""
    wh = Pipeline(spark, source_dir).direct_warehouse
    return reports.allocation_leakage(wh.bridge_coc_county, wh.fact_homelessness)


def health_housing_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year correlation of poor mental health with the price index."""
    return reports.health_housing_correlation(Pipeline(spark, source_dir).panel)


# Profiles and audits -------------------------------------------------------


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct keys and years of each staging table."""
    p = Pipeline(spark, source_dir)
    return audits.staging_profile(p.health, p.housing, p.counts, p.crosswalk)


def health_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, counties and year range per health measure."""
    return audits.health_profile(Pipeline(spark, source_dir).health)


def health_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health measure profile with an approximate county count."""
    return audits.health_profile_approx(Pipeline(spark, source_dir).health)


def county_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five distinct staged counties in code order."""
    return audits.county_preview(Pipeline(spark, source_dir).health)


def housing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and year range per housing measure and level."""
    return audits.housing_profile(Pipeline(spark, source_dir).housing)


def weight_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions whose staged weights do not sum to one."""
    return audits.weight_audit(Pipeline(spark, source_dir).crosswalk)


def region_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of staged counts."""
    return audits.region_totals(Pipeline(spark, source_dir).counts)


def unmatched_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged regions missing from the staged crosswalk."""
    p = Pipeline(spark, source_dir)
    return audits.unmatched_regions(p.counts, p.crosswalk)


def match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many staged regions the crosswalk covers."""
    p = Pipeline(spark, source_dir)
    return audits.match_coverage(p.counts, p.crosswalk)


def crosswalk_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten count-crosswalk pairs by region."""
    p = Pipeline(spark, source_dir)
    return audits.crosswalk_sample(p.counts, p.crosswalk)


def bridge_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk pairs before and after the known-key filter."""
    p = Pipeline(spark, source_dir)
    return audits.bridge_retention(p.crosswalk, p.direct_warehouse.bridge_coc_county)


def health_parse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rows whose health value does not parse; group by raw value."""
    rejects = staging.health_rejects(RawSources(spark, source_dir).places)
    root = f"{store.source_root(spark, source_dir)}/quarantine/cdc_places_rejects"
    return audits.parse_rejects_by_value(spark.read.parquet(store.write_table(rejects, root)))


def region_count_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-in-time rows dropped by the region code pattern."""
    return staging.region_count_rejects(RawSources(spark, source_dir).pit)


def crosswalk_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk rows dropped before weighting, with the reason."""
    return staging.crosswalk_rejects(RawSources(spark, source_dir).crosswalk)


def fips_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw county code spelling per source, normalised and validated."""
    raw = RawSources(spark, source_dir)
    return audits.fips_normalization(
        {
            PLACES_EXTRACT: raw.places.select("location_id"),
            COUNTY_HPI_SHEET: raw.hpi_sheet.select("fips_code"),
            COC_COUNTY_CROSSWALK: raw.crosswalk.select("county_fips"),
        }
    )


def health_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged health keys delivered more than once."""
    return audits.health_duplicate_keys(Pipeline(spark, source_dir).health)


def county_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """County codes with more than one name or state in the dimension."""
    return audits.county_name_conflicts(Pipeline(spark, source_dir).direct_warehouse.dim_county)


def measure_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, mental-health fact rows by which measures they carry."""
    return audits.measure_coverage(Pipeline(spark, source_dir).direct_warehouse.fact_mental_health)


def sheltered_only_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged regions that counted sheltered people only."""
    return audits.sheltered_only_regions(Pipeline(spark, source_dir).counts)


def series_observation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed series document: counts, gaps, repeats and date range."""
    return audits.series_observation_audit(RawSources(spark, source_dir).series)


def hpi_placeholder_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text placeholders in the county price index column."""
    return audits.hpi_placeholder_audit(RawSources(spark, source_dir).hpi_sheet)


def bridge_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counties per region and stored weight sums in the bridge."""
    return audits.bridge_fanout(Pipeline(spark, source_dir).direct_warehouse.bridge_coc_county)


def county_homelessness_population_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homeless counts allocated to counties by their share of each region's people."""
    p = Pipeline(spark, source_dir)
    wh = p.warehouse
    bridge = reports.population_weighted_bridge(p.raw.crosswalk, wh.dim_county, wh.dim_coc)
    return reports.county_homelessness(bridge, wh.fact_homelessness)


def health_release_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged health estimate delivered more than once: how it was revised."""
    return audits.health_release_revisions(latest_candidates(RawSources(spark, source_dir).places))


def state_allocation_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and year: regional homeless counts against county estimates."""
    p = Pipeline(spark, source_dir)
    return reports.state_allocation_reconciliation(
        p.warehouse.dim_county, p.warehouse.fact_homelessness, p.homeless
    )


def county_people_affected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adults in poor mental health or short of sleep, and the rate of homeless people."""
    p = Pipeline(spark, source_dir)
    return reports.county_people_affected(
        p.warehouse.fact_mental_health, p.homeless, reports.latest_population(p.raw.places)
    )


def county_mortgage_payment_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """How house prices and the monthly payments on them have moved in each county."""
    p = Pipeline(spark, source_dir)
    return affordability.mortgage_payment_index(p.county_index, p.national)


# Estimates -----------------------------------------------------------------


def region_homelessness_and_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homeless people per resident of each region, against what its house prices suggest.

    The line behind the expected rates, with its standard error and the number
    of regions fitted, is stored as the source's table ``region_price_line``.
    """
    p = Pipeline(spark, source_dir)
    population = reports.latest_population(p.raw.places)
    rates = affordability.region_rates(p.counts, p.raw.crosswalk, population, p.county_index)
    rates = store.materialize(rates, "region-rates")
    root = f"{store.source_root(spark, source_dir)}/reports/region_price_line"
    line = spark.read.parquet(store.write_table(affordability.price_line(rates), root))
    return affordability.expected_rates(rates, line)


def housing_health_panel_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether mental health and sleep worsen in a county as its house prices rise."""
    p = Pipeline(spark, source_dir)
    return estimates.housing_health_regression(p.health, p.county_index)


def fill_missing_health_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates for percentages that are suppressed or not released, and for known ones."""
    p = Pipeline(spark, source_dir)
    return estimates.fill_measures(p.health, p.warehouse.dim_county, p.warehouse.dim_year)
