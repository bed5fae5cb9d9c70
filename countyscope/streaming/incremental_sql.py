"""Reference SQL (DuckDB) for the incremental jobs' final results."""

from countyscope.plans.sql_fragments import fips, number

HEALTH_UPSERT_LATEST_SQL = f"""
WITH candidates AS (
  SELECT {fips('location_id')} AS county_fips, TRY_CAST(year AS INTEGER) AS year, measure_id,
         data_value_type, {number('data_value')} AS data_value, extracted_at
  FROM places_extract
  WHERE data_value_type = 'Crude prevalence' AND {number('data_value')} IS NOT NULL
    AND location_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY county_fips, year, measure_id, data_value_type
      ORDER BY extracted_at DESC, data_value DESC) AS rn
  FROM candidates
)
SELECT county_fips, year, measure_id, data_value_type, data_value, extracted_at
FROM ranked WHERE rn = 1"""
