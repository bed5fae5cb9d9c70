"""Every job with a reference query agrees with it on the sample extracts."""

from __future__ import annotations

import pytest

from compare import compare, duck
from countyscope import jobs
from countyscope.plans import audits_sql, reports_sql, staging_sql, warehouse_sql

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "stage_health": (jobs.stage_health, staging_sql.STAGE_HEALTH_SQL, False),
    "stage_health_age_adjusted": (
        jobs.stage_health_age_adjusted,
        staging_sql.STAGE_HEALTH_AGE_ADJUSTED_SQL,
        False,
    ),
    "annualize_series": (jobs.annualize_series, staging_sql.ANNUALIZE_SERIES_SQL, False),
    "stage_county_index": (jobs.stage_county_index, staging_sql.STAGE_COUNTY_INDEX_SQL, False),
    "stage_housing": (jobs.stage_housing, staging_sql.STAGE_HOUSING_SQL, False),
    "stage_region_counts": (jobs.stage_region_counts, staging_sql.STAGE_REGION_COUNTS_SQL, False),
    "stage_crosswalk": (jobs.stage_crosswalk, staging_sql.STAGE_CROSSWALK_SQL, False),
    "stage_all_sources": (jobs.stage_all_sources, staging_sql.STAGE_ALL_SOURCES_SQL, False),
    "health_parse_rejects": (jobs.health_parse_rejects, staging_sql.HEALTH_PARSE_REJECTS_SQL, False),
    "region_count_rejects": (jobs.region_count_rejects, staging_sql.REGION_COUNT_REJECTS_SQL, False),
    "crosswalk_rejects": (jobs.crosswalk_rejects, staging_sql.CROSSWALK_REJECTS_SQL, False),
    "fips_normalization": (jobs.fips_normalization, staging_sql.FIPS_NORMALIZATION_SQL, False),
    "build_dim_county": (jobs.build_dim_county, warehouse_sql.BUILD_DIM_COUNTY_SQL, False),
    "build_dim_year": (jobs.build_dim_year, warehouse_sql.BUILD_DIM_YEAR_SQL, False),
    "build_dim_coc": (jobs.build_dim_coc, warehouse_sql.BUILD_DIM_COC_SQL, False),
    "build_bridge": (jobs.build_bridge, warehouse_sql.BUILD_BRIDGE_SQL, False),
    "build_fact_mental_health": (
        jobs.build_fact_mental_health,
        warehouse_sql.BUILD_FACT_MENTAL_HEALTH_SQL,
        False,
    ),
    "build_fact_housing": (jobs.build_fact_housing, warehouse_sql.BUILD_FACT_HOUSING_SQL, False),
    "build_fact_homelessness": (
        jobs.build_fact_homelessness,
        warehouse_sql.BUILD_FACT_HOMELESSNESS_SQL,
        False,
    ),
    "surrogate_key": (jobs.surrogate_key, warehouse_sql.SURROGATE_KEY_SQL, False),
    "check_unique": (jobs.check_unique, warehouse_sql.CHECK_UNIQUE_SQL, False),
    "check_foreign_key": (jobs.check_foreign_key, warehouse_sql.CHECK_FOREIGN_KEY_SQL, False),
    "check_not_null": (jobs.check_not_null, warehouse_sql.CHECK_NOT_NULL_SQL, False),
    "check_width": (jobs.check_width, warehouse_sql.CHECK_WIDTH_SQL, False),
    "refresh_warehouse": (jobs.refresh_warehouse, warehouse_sql.REFRESH_WAREHOUSE_SQL, False),
    "county_homelessness": (jobs.county_homelessness, reports_sql.COUNTY_HOMELESSNESS_SQL, False),
    "county_year_panel": (jobs.county_year_panel, reports_sql.COUNTY_YEAR_PANEL_SQL, False),
    "state_summary": (jobs.state_summary, reports_sql.STATE_SUMMARY_SQL, True),
    "state_summary_filtered": (
        jobs.state_summary_filtered,
        reports_sql.STATE_SUMMARY_FILTERED_SQL,
        True,
    ),
    "state_summary_age_adjusted": (
        jobs.state_summary_age_adjusted,
        reports_sql.STATE_SUMMARY_AGE_ADJUSTED_SQL,
        True,
    ),
    "state_summary_json": (jobs.state_summary_json, reports_sql.STATE_SUMMARY_SQL, True),
    "allocation_leakage": (jobs.allocation_leakage, reports_sql.ALLOCATION_LEAKAGE_SQL, False),
    "health_housing_correlation": (
        jobs.health_housing_correlation,
        reports_sql.HEALTH_HOUSING_CORRELATION_SQL,
        False,
    ),
    "staging_profile": (jobs.staging_profile, audits_sql.STAGING_PROFILE_SQL, False),
    "health_profile": (jobs.health_profile, audits_sql.HEALTH_PROFILE_SQL, True),
    "county_preview": (jobs.county_preview, audits_sql.COUNTY_PREVIEW_SQL, True),
    "housing_profile": (jobs.housing_profile, audits_sql.HOUSING_PROFILE_SQL, True),
    "weight_audit": (jobs.weight_audit, audits_sql.WEIGHT_AUDIT_SQL, False),
    "region_totals": (jobs.region_totals, audits_sql.REGION_TOTALS_SQL, False),
    "bridge_retention": (jobs.bridge_retention, audits_sql.BRIDGE_RETENTION_SQL, False),
    "health_duplicate_keys": (
        jobs.health_duplicate_keys,
        audits_sql.HEALTH_DUPLICATE_KEYS_SQL,
        False,
    ),
    "county_name_conflicts": (
        jobs.county_name_conflicts,
        audits_sql.COUNTY_NAME_CONFLICTS_SQL,
        False,
    ),
    "measure_coverage": (jobs.measure_coverage, audits_sql.MEASURE_COVERAGE_SQL, False),
    "sheltered_only_regions": (
        jobs.sheltered_only_regions,
        audits_sql.SHELTERED_ONLY_REGIONS_SQL,
        False,
    ),
    "series_observation_audit": (
        jobs.series_observation_audit,
        audits_sql.SERIES_OBSERVATION_AUDIT_SQL,
        False,
    ),
    "hpi_placeholder_audit": (
        jobs.hpi_placeholder_audit,
        audits_sql.HPI_PLACEHOLDER_AUDIT_SQL,
        False,
    ),
    "bridge_fanout": (jobs.bridge_fanout, audits_sql.BRIDGE_FANOUT_SQL, False),
    "county_homelessness_population_weighted": (
        jobs.county_homelessness_population_weighted,
        reports_sql.COUNTY_HOMELESSNESS_POPULATION_WEIGHTED_SQL,
        False,
    ),
    "health_release_revisions": (
        jobs.health_release_revisions,
        audits_sql.HEALTH_RELEASE_REVISIONS_SQL,
        False,
    ),
    "state_allocation_reconciliation": (
        jobs.state_allocation_reconciliation,
        reports_sql.STATE_ALLOCATION_RECONCILIATION_SQL,
        False,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["medium_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, scale):
    source_dir = request.getfixturevalue(scale)
    job, sql, ordered = CASES[name]
    compare(job(spark, source_dir), duck(source_dir), sql, ordered=ordered)


def _incremental_cases():
    from countyscope.plans import staging_sql
    from countyscope.streaming import incremental_sql
    from countyscope.streaming import jobs as stream_jobs

    return {
        "health_stream_stage": (stream_jobs.health_stream_stage, staging_sql.STAGE_HEALTH_SQL),
        "series_stream_annualize": (
            stream_jobs.series_stream_annualize,
            staging_sql.ANNUALIZE_SERIES_SQL,
        ),
        "health_upsert_latest": (
            stream_jobs.health_upsert_latest,
            incremental_sql.HEALTH_UPSERT_LATEST_SQL,
        ),
    }


@pytest.mark.parametrize(
    "name", ["health_stream_stage", "series_stream_annualize", "health_upsert_latest"]
)
def test_incremental_job_ends_equal_to_batch(spark, medium_dir, name):
    job, sql = _incremental_cases()[name]
    compare(job(spark, medium_dir), duck(medium_dir), sql)
