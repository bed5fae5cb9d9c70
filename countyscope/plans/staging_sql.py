"""Reference SQL (DuckDB) for the staging jobs, over the landed extracts."""

from countyscope.plans.sql_fragments import (
    cp1252,
    fips,
    health_staged,
    number,
    staging_ctes,
)

_CTES = "WITH " + staging_ctes()

STAGE_HEALTH_SQL = f"""{_CTES}
SELECT county_fips, county_name, state_abbr, year, measure_id, data_value, data_value_type
FROM staged_health"""

STAGE_HEALTH_AGE_ADJUSTED_SQL = f"""
SELECT county_fips, county_name, state_abbr, year, measure_id, data_value, data_value_type
FROM ({health_staged('Age-adjusted prevalence')})"""

ANNUALIZE_SERIES_SQL = f"""{_CTES}
SELECT series_id, measure_name, value, year, county_fips, rate_geography_level FROM national"""

STAGE_COUNTY_INDEX_SQL = f"""{_CTES}
SELECT county_fips, state_abbr, county_name, year, value, series_id, measure_name,
       rate_geography_level
FROM county_index"""

STAGE_HOUSING_SQL = f"""{_CTES}
SELECT series_id, measure_name, value, year, county_fips, rate_geography_level
FROM staged_housing"""

STAGE_REGION_COUNTS_SQL = f"""{_CTES}
SELECT coc_code, coc_name, count_type_flag, total_homeless_count, sheltered_count, year
FROM staged_counts"""

STAGE_CROSSWALK_SQL = f"""{_CTES}
SELECT coc_code, county_fips, overlap_ratio FROM staged_crosswalk"""

STAGE_ALL_SOURCES_SQL = f"""{_CTES}
SELECT 'cdc_places_raw' AS table_name, count(*)::BIGINT AS rows FROM staged_health
UNION ALL SELECT 'fred_housing_raw', count(*)::BIGINT FROM staged_housing
UNION ALL SELECT 'hud_pit_raw', count(*)::BIGINT FROM staged_counts
UNION ALL SELECT 'bridge_coc_county_raw', count(*)::BIGINT FROM staged_crosswalk"""

HEALTH_PARSE_REJECTS_SQL = f"""
SELECT data_value, count(*)::BIGINT AS rows
FROM places_extract
WHERE data_value_type = 'Crude prevalence' AND {number('data_value')} IS NULL
GROUP BY data_value"""

REGION_COUNT_REJECTS_SQL = """
SELECT coc_number, coc_name, overall_homeless
FROM pit_counts
WHERE coc_number IS NULL OR NOT regexp_full_match(coc_number, '[A-Z]{2}-[0-9]{3}[a-z]?')"""

CROSSWALK_REJECTS_SQL = f"""
SELECT coc_number, county_fips, pct_cnty_pop_coc,
       CASE WHEN county_fips IS NULL THEN 'county' ELSE 'percentage' END AS reason
FROM coc_county_crosswalk
WHERE county_fips IS NULL OR {number('pct_cnty_pop_coc')} IS NULL"""

HEALTH_CSV_SCAN_SQL = """
SELECT nullif(year, '') AS year, nullif(state_abbr, '') AS state_abbr,
       nullif(state_desc, '') AS state_desc, nullif(location_name, '') AS location_name,
       nullif(data_source, '') AS data_source, nullif(category, '') AS category,
       nullif(measure, '') AS measure, nullif(data_value_unit, '') AS data_value_unit,
       nullif(data_value_type, '') AS data_value_type, nullif(data_value, '') AS data_value,
       nullif(data_value_footnote_symbol, '') AS data_value_footnote_symbol,
       nullif(data_value_footnote, '') AS data_value_footnote,
       nullif(low_confidence_limit, '') AS low_confidence_limit,
       nullif(high_confidence_limit, '') AS high_confidence_limit,
       nullif(total_population, '') AS total_population,
       nullif(total_pop18plus, '') AS total_pop18plus,
       nullif(location_id, '') AS location_id, nullif(category_id, '') AS category_id,
       nullif(measure_id, '') AS measure_id, nullif(data_value_type_id, '') AS data_value_type_id,
       nullif(short_question_text, '') AS short_question_text,
       nullif(geolocation, '') AS geolocation
FROM places_extract"""

REGION_COUNTS_CP1252_SCAN_SQL = f"""
SELECT nullif(coc_number, '') AS coc_number, nullif({cp1252('coc_name')}, '') AS coc_name,
       nullif(count_types, '') AS count_types, nullif(overall_homeless, '') AS overall_homeless,
       nullif(sheltered_total_homeless, '') AS sheltered_total_homeless,
       nullif(sheltered_es_homeless, '') AS sheltered_es_homeless,
       nullif(sheltered_th_homeless, '') AS sheltered_th_homeless,
       nullif(unsheltered_homeless, '') AS unsheltered_homeless
FROM pit_counts"""

SERIES_JSON_SCAN_SQL = """
SELECT d.series_id, o.date, o.value
FROM series_documents d, unnest(d.observations) AS u(o)"""

COUNTY_INDEX_WORKBOOK_SCAN_SQL = """
SELECT nullif(state, '') AS state, nullif(county, '') AS county,
       nullif(fips_code, '') AS fips_code, nullif(year, '') AS year, nullif(hpi, '') AS hpi
FROM county_hpi_sheet"""

FIPS_NORMALIZATION_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'places_extract' AS source, location_id AS raw_code FROM places_extract
  UNION ALL
  SELECT DISTINCT 'county_hpi_sheet', fips_code FROM county_hpi_sheet
  UNION ALL
  SELECT DISTINCT 'coc_county_crosswalk', county_fips FROM coc_county_crosswalk
)
SELECT source, raw_code, {fips('raw_code')} AS county_fips,
       coalesce(regexp_full_match({fips('raw_code')}, '[0-9]{{5}}'), false) AS valid
FROM raw WHERE raw_code IS NOT NULL"""
