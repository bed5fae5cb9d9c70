"""DuckDB SQL text shared by the reference queries of the jobs.

The reference queries restate each job independently in DuckDB SQL over
the landed extracts (registered as views under their table names).  The
tests run them next to the Spark jobs and compare the results.  They use
integer arithmetic wherever a rounding rule matters, because DuckDB's
decimal averages and divisions return doubles.
"""

from __future__ import annotations

from countyscope.functions.numbers import NUMBER_PATTERN, WHITESPACE
from countyscope.functions.text import CP1252_CONTROLS, CP1252_PRINTED


def trimmed(expr: str) -> str:
    return f"trim({expr}, {_chr_list(WHITESPACE)})"


def number(expr: str) -> str:
    """Lenient number parse: the same shape rule as the Spark jobs."""
    t = trimmed(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN[1:-1]}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def head_count(expr: str) -> str:
    v = number(f"replace({expr}, ',', '')")
    return f"(CASE WHEN {v} = floor({v}) AND abs({v}) <= 2147483647 THEN CAST({v} AS INTEGER) END)"


def fips(expr: str) -> str:
    code = f"regexp_replace({expr}, '\\.0$', '')"
    return f"lpad({code}, CAST(greatest(length({code}), 5) AS INTEGER), '0')"


def _chr_list(text: str) -> str:
    return " || ".join(f"chr({ord(ch)})" for ch in text)


def cp1252(expr: str) -> str:
    return f"translate({expr}, {_chr_list(CP1252_CONTROLS)}, {_chr_list(CP1252_PRINTED)})"


def micros(expr: str) -> str:
    """A number as an exact integer count of millionths."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"


def rounded_mean(expr: str, out_type: str = "DECIMAL(18,2)") -> str:
    """Aggregate: exact mean of ``expr`` rounded half away from zero to 2 places."""
    s = f"sum({micros(expr)})"
    n = f"count({expr})"
    cents = f"((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000))"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * {cents} AS DECIMAL(38,0)) * 0.01 "
        f"AS {out_type}) END)"
    )


def rounded_sum(expr: str) -> str:
    """Aggregate: sum of a 4-place decimal rounded half away from zero to 2 places."""
    s = f"sum(CAST(CAST({expr} AS DECIMAL(38,4)) * 10000 AS HUGEINT))"
    return f"CAST(CAST(sign({s}) * ((abs({s}) + 50) // 100) AS DECIMAL(38,0)) * 0.01 AS DOUBLE)"


def exact_mean_double(expr: str) -> str:
    return f"avg({expr})"


def health_staged(value_type: str) -> str:
    return f"""
  SELECT {fips('location_id')} AS county_fips, location_name AS county_name, state_abbr,
         TRY_CAST(year AS INTEGER) AS year, measure_id,
         {number('data_value')} AS data_value, data_value_type
  FROM places_extract
  WHERE data_value_type = '{value_type}' AND {number('data_value')} IS NOT NULL"""


def staging_ctes(value_type: str = "Crude prevalence") -> str:
    """CTEs for the four staging tables and the seven warehouse tables."""
    return f"""
staged_health AS ({health_staged(value_type)}
),
series_obs AS (
  SELECT d.series_id,
         CASE d.series_id WHEN 'MORTGAGE30US' THEN 'mortgage_rate_30yr'
                          WHEN 'CUSR0000SEHA' THEN 'average_rent' END AS measure_name,
         CAST(o.date AS DATE) AS date, {number('o.value')} AS value
  FROM series_documents d, unnest(d.observations) AS u(o)
  WHERE d.series_id IN ('MORTGAGE30US', 'CUSR0000SEHA')
),
national AS (
  SELECT series_id, measure_name, {exact_mean_double('value')} AS value,
         CAST(year(date) AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS county_fips,
         'national' AS rate_geography_level
  FROM series_obs
  WHERE date >= DATE '2015-01-01' AND value IS NOT NULL
  GROUP BY series_id, measure_name, year(date)
),
county_index AS (
  SELECT {fips('fips_code')} AS county_fips, state AS state_abbr, county AS county_name,
         TRY_CAST(year AS INTEGER) AS year, {number('hpi')} AS value,
         'FHFA_HPI_COUNTY_BULK' AS series_id, 'housing_price_index' AS measure_name,
         'county' AS rate_geography_level
  FROM county_hpi_sheet
  WHERE {number('hpi')} IS NOT NULL
),
staged_housing AS (
  SELECT series_id, measure_name, value, year, county_fips, rate_geography_level FROM national
  UNION ALL
  SELECT series_id, measure_name, value, year, county_fips, rate_geography_level FROM county_index
),
staged_counts AS (
  SELECT coc_number AS coc_code, {cp1252('coc_name')} AS coc_name, count_types AS count_type_flag,
         {head_count('overall_homeless')} AS total_homeless_count,
         {head_count('sheltered_total_homeless')} AS sheltered_count,
         2023 AS year
  FROM pit_counts
  WHERE regexp_full_match(coc_number, '[A-Z]{{2}}-[0-9]{{3}}[a-z]?')
),
crosswalk_rows AS (
  SELECT coc_number AS coc_code, {fips('county_fips')} AS county_fips,
         {number('pct_cnty_pop_coc')} AS pct
  FROM coc_county_crosswalk
),
crosswalk_kept AS (
  SELECT * FROM crosswalk_rows WHERE county_fips IS NOT NULL AND pct IS NOT NULL
),
crosswalk_totals AS (
  SELECT coc_code, sum(pct) AS total
  FROM crosswalk_kept WHERE coc_code IS NOT NULL GROUP BY coc_code
),
staged_crosswalk AS (
  SELECT k.coc_code, k.county_fips,
         CASE WHEN t.total <> 0 THEN k.pct / t.total END AS overlap_ratio
  FROM crosswalk_kept k LEFT JOIN crosswalk_totals t ON k.coc_code = t.coc_code
),
county_health AS (
  SELECT * FROM staged_health WHERE state_abbr IS DISTINCT FROM 'US'
),
dim_county AS (
  SELECT DISTINCT county_fips, county_name, state_abbr FROM county_health
),
dim_year AS (
  SELECT DISTINCT year FROM (SELECT year FROM county_health UNION ALL SELECT 2023)
),
dim_coc AS (
  SELECT DISTINCT coc_code, coc_name FROM staged_counts
),
bridge AS (
  SELECT coc_code, county_fips,
         TRY_CAST(CAST(overlap_ratio AS VARCHAR) AS DECIMAL(24,4)) AS overlap_ratio
  FROM staged_crosswalk
  WHERE county_fips IN (SELECT county_fips FROM dim_county)
    AND coc_code IN (SELECT coc_code FROM dim_coc)
),
fact_mental_health AS (
  SELECT county_fips, year,
         {rounded_mean("CASE WHEN measure_id = 'MHLTH' THEN data_value END", 'DECIMAL(24,2)')}
           AS poor_mental_health_pct,
         {rounded_mean("CASE WHEN measure_id = 'SLEEP' THEN data_value END", 'DECIMAL(24,2)')}
           AS poor_sleep_pct,
         data_value_type
  FROM county_health WHERE county_fips IS NOT NULL
  GROUP BY county_fips, year, data_value_type
),
housing_years AS (
  SELECT * FROM staged_housing WHERE year IN (2022, 2023) AND value IS NOT NULL
),
county_hpi AS (
  SELECT county_fips, year, {rounded_mean('value', 'DECIMAL(24,2)')} AS housing_price_index
  FROM housing_years
  WHERE rate_geography_level = 'county' AND county_fips IS NOT NULL
    AND measure_name = 'housing_price_index'
  GROUP BY county_fips, year
),
national_values AS (
  SELECT year,
         {rounded_mean("CASE WHEN measure_name = 'mortgage_rate_30yr' THEN value END", 'DECIMAL(24,2)')}
           AS mortgage_rate_30yr,
         {rounded_mean("CASE WHEN measure_name = 'average_rent' THEN value END", 'DECIMAL(24,2)')}
           AS average_rent
  FROM housing_years WHERE rate_geography_level = 'national'
  GROUP BY year
),
fact_housing AS (
  SELECT c.county_fips, c.year, 'county' AS rate_geography_level,
         c.housing_price_index,
         n.mortgage_rate_30yr,
         n.average_rent
  FROM county_hpi c LEFT JOIN national_values n ON c.year = n.year
  WHERE c.county_fips IN (SELECT county_fips FROM dim_county)
),
fact_homelessness AS (
  SELECT coc_code, year, total_homeless_count, sheltered_count
  FROM staged_counts WHERE coc_code IN (SELECT coc_code FROM dim_coc)
),
region_people AS (
  SELECT coc_code, year, CAST(sum(total_homeless_count) AS DECIMAL(14,0)) AS people
  FROM fact_homelessness GROUP BY ALL
),
county_homeless AS (
  SELECT county_fips, year, CAST(sum(people * overlap_ratio) AS DECIMAL(25,4)) AS estimated_homeless_count
  FROM region_people JOIN bridge USING (coc_code)
  GROUP BY ALL
),
panel AS (
  SELECT county_fips, county_name, state_abbr, year, data_value_type, poor_mental_health_pct, poor_sleep_pct,
         housing_price_index, mortgage_rate_30yr, average_rent, estimated_homeless_count
  FROM fact_mental_health
  LEFT JOIN fact_housing USING (county_fips, year)
  LEFT JOIN county_homeless USING (county_fips, year)
  JOIN dim_county USING (county_fips)
)"""


def summary_select(where: str = "") -> str:
    """State summary over the ``panel`` CTE."""

    def mean(c: str) -> str:
        return f"CAST({rounded_mean(c)} AS DOUBLE)"

    return f"""
SELECT state_abbr AS state, year,
       count(DISTINCT county_fips) AS county_count,
       {mean('poor_mental_health_pct')} AS average_poor_mental_health_pct,
       {mean('poor_sleep_pct')} AS average_poor_sleep_pct,
       {mean('housing_price_index')} AS average_housing_price_index,
       {mean('mortgage_rate_30yr')} AS mortgage_rate_30yr,
       {mean('average_rent')} AS average_rent,
       {rounded_sum('estimated_homeless_count')} AS estimated_homeless_count
FROM panel {where}
GROUP BY state_abbr, year
ORDER BY state_abbr NULLS LAST, year NULLS LAST"""
