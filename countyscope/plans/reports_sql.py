"""Reference SQL (DuckDB) for the reports."""

from countyscope.plans.sql_fragments import fips, number, staging_ctes, summary_select

_CTES = "WITH " + staging_ctes()
_CTES_AGE_ADJUSTED = "WITH " + staging_ctes("Age-adjusted prevalence")

COUNTY_HOMELESSNESS_SQL = f"""{_CTES}
SELECT county_fips, year, estimated_homeless_count FROM county_homeless"""

COUNTY_YEAR_PANEL_SQL = f"""{_CTES}
SELECT county_fips, county_name, state_abbr, year, data_value_type, poor_mental_health_pct,
       poor_sleep_pct, housing_price_index, mortgage_rate_30yr, average_rent,
       estimated_homeless_count
FROM panel"""

STATE_SUMMARY_SQL = _CTES + summary_select()

STATE_SUMMARY_FILTERED_SQL = _CTES + summary_select("WHERE state_abbr = 'TQ' AND year = 2023")

STATE_SUMMARY_AGE_ADJUSTED_SQL = _CTES_AGE_ADJUSTED + summary_select()

ALLOCATION_LEAKAGE_SQL = f"""{_CTES},
totals AS (
  SELECT coc_code, year, sum(total_homeless_count)::BIGINT AS total_homeless_count
  FROM fact_homelessness GROUP BY coc_code, year
),
pairs AS (
  SELECT h.coc_code, h.year, sum(h.total_homeless_count * b.overlap_ratio) AS allocated
  FROM fact_homelessness h JOIN bridge b ON h.coc_code = b.coc_code
  GROUP BY h.coc_code, h.year
)
SELECT t.coc_code, t.year, t.total_homeless_count,
       CAST(coalesce(p.allocated, 0) AS DECIMAL(25,4)) AS allocated,
       CAST(t.total_homeless_count - coalesce(p.allocated, 0) AS DECIMAL(25,4)) AS unallocated
FROM totals t LEFT JOIN pairs p ON t.coc_code IS NOT DISTINCT FROM p.coc_code AND t.year = p.year"""

HEALTH_HOUSING_CORRELATION_SQL = f"""{_CTES},
pairs AS (
  SELECT year, CAST(poor_mental_health_pct AS DOUBLE) AS x, CAST(housing_price_index AS DOUBLE) AS y
  FROM panel WHERE poor_mental_health_pct IS NOT NULL AND housing_price_index IS NOT NULL
)
SELECT year, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
         AS correlation
FROM pairs GROUP BY year"""

COUNTY_HOMELESSNESS_POPULATION_WEIGHTED_SQL = f"""{_CTES},
shares AS (
  SELECT coc_number AS coc_code, {fips('county_fips')} AS county_fips,
         {number('pct_coc_pop_cnty')} AS share
  FROM coc_county_crosswalk
),
shares_kept AS (
  SELECT * FROM shares WHERE county_fips IS NOT NULL AND share IS NOT NULL
),
share_totals AS (
  SELECT coc_code, sum(CAST(share AS DECIMAL(24,6)))::DOUBLE AS total
  FROM shares_kept WHERE coc_code IS NOT NULL GROUP BY coc_code
),
pop_bridge AS (
  SELECT k.coc_code, k.county_fips,
         TRY_CAST(CAST(CASE WHEN t.total <> 0 THEN k.share / t.total END AS VARCHAR) AS DECIMAL(5,4))
           AS overlap_ratio
  FROM shares_kept k LEFT JOIN share_totals t ON k.coc_code = t.coc_code
  WHERE k.county_fips IN (SELECT county_fips FROM dim_county)
    AND k.coc_code IN (SELECT coc_code FROM dim_coc)
)
SELECT b.county_fips, h.year,
       CAST(sum(h.total_homeless_count * b.overlap_ratio) AS DECIMAL(25,4)) AS estimated_homeless_count
FROM pop_bridge b JOIN fact_homelessness h ON b.coc_code = h.coc_code
GROUP BY b.county_fips, h.year"""

STATE_ALLOCATION_RECONCILIATION_SQL = f"""{_CTES},
regions AS (
  SELECT substr(coc_code, 1, 2) AS state, year,
         CAST(sum(total_homeless_count) AS DECIMAL(25,4)) AS region_total
  FROM fact_homelessness WHERE coc_code IS NOT NULL
  GROUP BY substr(coc_code, 1, 2), year
),
county_states AS (SELECT DISTINCT county_fips, state_abbr AS state FROM dim_county),
counties AS (
  SELECT s.state, h.year, CAST(sum(h.estimated_homeless_count) AS DECIMAL(25,4)) AS county_estimate
  FROM county_homeless h JOIN county_states s ON h.county_fips = s.county_fips
  GROUP BY s.state, h.year
)
SELECT coalesce(r.state, c.state) AS state, coalesce(r.year, c.year) AS year,
       r.region_total, c.county_estimate,
       CAST(coalesce(r.region_total, 0) - coalesce(c.county_estimate, 0) AS DECIMAL(25,4)) AS difference
FROM regions r FULL OUTER JOIN counties c
  ON r.state IS NOT DISTINCT FROM c.state AND r.year = c.year"""
