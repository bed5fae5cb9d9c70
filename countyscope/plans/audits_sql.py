"""Reference SQL (DuckDB) for the profiles and audits."""

from countyscope.plans.sql_fragments import fips, number, staging_ctes

_CTES = "WITH " + staging_ctes()

STAGING_PROFILE_SQL = f"""{_CTES}
SELECT 'cdc_places_raw' AS table_name, count(*)::BIGINT AS rows,
       count(DISTINCT county_fips)::BIGINT AS distinct_keys,
       (SELECT string_agg(CAST(y AS VARCHAR), ',' ORDER BY y)
          FROM (SELECT DISTINCT year AS y FROM staged_health WHERE year IS NOT NULL)) AS years
FROM staged_health
UNION ALL
SELECT 'fred_housing_raw', count(*), count(DISTINCT county_fips),
       (SELECT string_agg(CAST(y AS VARCHAR), ',' ORDER BY y)
          FROM (SELECT DISTINCT year AS y FROM staged_housing WHERE year IS NOT NULL))
FROM staged_housing
UNION ALL
SELECT 'hud_pit_raw', count(*), count(DISTINCT coc_code),
       (SELECT string_agg(CAST(y AS VARCHAR), ',' ORDER BY y)
          FROM (SELECT DISTINCT year AS y FROM staged_counts WHERE year IS NOT NULL))
FROM staged_counts
UNION ALL
SELECT 'bridge_coc_county_raw', count(*), count(DISTINCT coc_code), CAST(NULL AS VARCHAR)
FROM staged_crosswalk"""

HEALTH_PROFILE_SQL = f"""{_CTES}
SELECT measure_id, count(*)::BIGINT AS rows, count(DISTINCT county_fips)::BIGINT AS counties,
       min(year) AS min_year, max(year) AS max_year
FROM staged_health GROUP BY measure_id ORDER BY measure_id NULLS LAST"""

COUNTY_PREVIEW_SQL = f"""{_CTES}
SELECT DISTINCT county_fips, county_name, state_abbr FROM staged_health
ORDER BY county_fips NULLS LAST, county_name NULLS LAST, state_abbr NULLS LAST
LIMIT 5"""

HOUSING_PROFILE_SQL = f"""{_CTES}
SELECT measure_name, rate_geography_level, count(*)::BIGINT AS rows,
       min(year) AS min_year, max(year) AS max_year
FROM staged_housing GROUP BY measure_name, rate_geography_level
ORDER BY measure_name NULLS LAST, rate_geography_level NULLS LAST"""

WEIGHT_AUDIT_SQL = f"""{_CTES},
sums AS (
  SELECT coc_code, sum(coalesce(overlap_ratio, 0.0)) AS weight_sum
  FROM staged_crosswalk WHERE coc_code IS NOT NULL GROUP BY coc_code
)
SELECT coc_code, weight_sum FROM sums WHERE weight_sum < 0.999 OR weight_sum > 1.001"""

REGION_TOTALS_SQL = f"""{_CTES}
SELECT count(*)::BIGINT AS cocs, min(year) AS min_year, max(year) AS max_year,
       sum(total_homeless_count)::BIGINT AS national_total
FROM staged_counts"""

BRIDGE_RETENTION_SQL = f"""{_CTES}
SELECT (SELECT count(*) FROM staged_crosswalk)::BIGINT AS pairs_before,
       (SELECT count(*) FROM bridge)::BIGINT AS pairs_after"""

HEALTH_DUPLICATE_KEYS_SQL = f"""{_CTES}
SELECT county_fips, year, measure_id, data_value_type, count(*)::BIGINT AS rows,
       count(DISTINCT data_value)::BIGINT AS distinct_values,
       min(data_value) AS min_value, max(data_value) AS max_value
FROM staged_health WHERE county_fips IS NOT NULL
GROUP BY county_fips, year, measure_id, data_value_type
HAVING count(*) > 1"""

COUNTY_NAME_CONFLICTS_SQL = f"""{_CTES}
SELECT county_fips, count(*)::BIGINT AS variants,
       list_sort(list_distinct(list(county_name))) AS names,
       list_sort(list_distinct(list(state_abbr))) AS states
FROM dim_county WHERE county_fips IS NOT NULL
GROUP BY county_fips HAVING count(*) > 1"""

MEASURE_COVERAGE_SQL = f"""{_CTES}
SELECT year, count(*)::BIGINT AS fact_rows,
       count(*) FILTER (WHERE poor_mental_health_pct IS NOT NULL AND poor_sleep_pct IS NOT NULL)::BIGINT AS both,
       count(*) FILTER (WHERE poor_mental_health_pct IS NOT NULL AND poor_sleep_pct IS NULL)::BIGINT AS mental_only,
       count(*) FILTER (WHERE poor_mental_health_pct IS NULL AND poor_sleep_pct IS NOT NULL)::BIGINT AS sleep_only,
       count(*) FILTER (WHERE poor_mental_health_pct IS NULL AND poor_sleep_pct IS NULL)::BIGINT AS neither
FROM fact_mental_health GROUP BY year"""

SHELTERED_ONLY_REGIONS_SQL = f"""{_CTES}
SELECT coc_code, coc_name, total_homeless_count, sheltered_count
FROM staged_counts WHERE count_type_flag = 'Sheltered-Only Count'"""

SERIES_OBSERVATION_AUDIT_SQL = f"""
SELECT d.series_id, d.last_updated,
       len(d.observations)::BIGINT AS observations,
       len(list_filter(d.observations, lambda o: {number('o.value')} IS NULL))::BIGINT
         AS missing_values,
       (len(d.observations) - len(list_distinct(list_transform(d.observations, lambda o: o.date))))::BIGINT
         AS repeated_dates,
       len(list_filter(d.observations, lambda o: o.date < '2015-01-01'))::BIGINT AS before_start,
       list_min(list_transform(d.observations, lambda o: o.date)) AS first_date,
       list_max(list_transform(d.observations, lambda o: o.date)) AS last_date
FROM series_documents d"""

HPI_PLACEHOLDER_AUDIT_SQL = f"""
SELECT hpi, count(*)::BIGINT AS rows, count(DISTINCT fips_code)::BIGINT AS counties
FROM county_hpi_sheet
WHERE hpi IS NOT NULL AND {number('hpi')} IS NULL
GROUP BY hpi"""

BRIDGE_FANOUT_SQL = f"""{_CTES}
SELECT coc_code, count(*)::BIGINT AS pairs, count(DISTINCT county_fips)::BIGINT AS counties,
       CAST(sum(overlap_ratio) AS DECIMAL(15,4)) AS weight_sum
FROM bridge GROUP BY coc_code"""

HEALTH_RELEASE_REVISIONS_SQL = f"""
WITH candidates AS (
  SELECT {fips('location_id')} AS county_fips, TRY_CAST(year AS INTEGER) AS year, measure_id,
         data_value_type, {number('data_value')} AS data_value, extracted_at
  FROM places_extract
  WHERE data_value_type = 'Crude prevalence' AND {number('data_value')} IS NOT NULL
    AND location_id IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY county_fips, year, measure_id, data_value_type
                            ORDER BY extracted_at, data_value) AS first_rank,
         row_number() OVER (PARTITION BY county_fips, year, measure_id, data_value_type
                            ORDER BY extracted_at DESC, data_value DESC) AS last_rank,
         count(DISTINCT extracted_at) OVER (PARTITION BY county_fips, year, measure_id, data_value_type)
           AS releases
  FROM candidates
),
firsts AS (SELECT * FROM ranked WHERE first_rank = 1),
lasts AS (SELECT * FROM ranked WHERE last_rank = 1)
SELECT f.county_fips, f.year, f.measure_id, f.data_value_type, f.releases::BIGINT AS releases,
       f.data_value AS first_value, l.data_value AS latest_value,
       CAST(CAST(l.data_value AS DECIMAL(24,6)) - CAST(f.data_value AS DECIMAL(24,6)) AS DOUBLE) AS revision
FROM firsts f JOIN lasts l
  ON f.county_fips = l.county_fips AND f.year = l.year AND f.measure_id = l.measure_id
 AND f.data_value_type = l.data_value_type
WHERE f.releases > 1"""
