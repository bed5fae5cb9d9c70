"""Reference SQL (DuckDB) for the warehouse builds and checks."""

from countyscope.plans.sql_fragments import staging_ctes

_CTES = "WITH " + staging_ctes()

BUILD_DIM_COUNTY_SQL = f"""{_CTES}
SELECT county_fips, county_name, state_abbr FROM dim_county"""

BUILD_DIM_YEAR_SQL = f"""{_CTES}
SELECT CAST(year AS INTEGER) AS year FROM dim_year"""

BUILD_DIM_COC_SQL = f"""{_CTES}
SELECT coc_code, coc_name FROM dim_coc"""

BUILD_BRIDGE_SQL = f"""{_CTES}
SELECT coc_code, county_fips, overlap_ratio::DECIMAL(5,4) AS overlap_ratio FROM bridge"""

BUILD_FACT_MENTAL_HEALTH_SQL = f"""{_CTES}
SELECT county_fips, year, poor_mental_health_pct::DECIMAL(7,2) AS poor_mental_health_pct, poor_sleep_pct::DECIMAL(7,2) AS poor_sleep_pct, data_value_type
FROM fact_mental_health"""

BUILD_FACT_HOUSING_SQL = f"""{_CTES}
SELECT county_fips, year, rate_geography_level, housing_price_index::DECIMAL(10,2) AS housing_price_index, mortgage_rate_30yr::DECIMAL(5,2) AS mortgage_rate_30yr,
       average_rent::DECIMAL(10,2) AS average_rent
FROM fact_housing"""

BUILD_FACT_HOMELESSNESS_SQL = f"""{_CTES}
SELECT coc_code, year, total_homeless_count, sheltered_count FROM fact_homelessness"""

SURROGATE_KEY_SQL = f"""{_CTES}
SELECT row_number() OVER (ORDER BY year, county_fips, data_value_type)::BIGINT AS id,
       county_fips, year, data_value_type, poor_mental_health_pct::DECIMAL(7,2) AS poor_mental_health_pct, poor_sleep_pct::DECIMAL(7,2) AS poor_sleep_pct
FROM fact_mental_health"""

_UNIQUE = """
  SELECT 'dim_county' AS table_name, county_fips AS key_value, count(*) AS n
  FROM dim_county WHERE county_fips IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'dim_year', CAST(year AS VARCHAR), count(*) FROM dim_year
  WHERE year IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'dim_coc', coc_code, count(*) FROM dim_coc
  WHERE coc_code IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'bridge_coc_county', coc_code || '|' || county_fips, count(*) FROM bridge
  WHERE coc_code IS NOT NULL AND county_fips IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'fact_mental_health', county_fips || '|' || CAST(year AS VARCHAR), count(*)
  FROM fact_mental_health WHERE county_fips IS NOT NULL AND year IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'fact_housing', county_fips || '|' || CAST(year AS VARCHAR), count(*)
  FROM fact_housing WHERE county_fips IS NOT NULL AND year IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'fact_homelessness', coc_code || '|' || CAST(year AS VARCHAR), count(*)
  FROM fact_homelessness WHERE coc_code IS NOT NULL AND year IS NOT NULL GROUP BY 2"""

CHECK_UNIQUE_SQL = f"""{_CTES},
keyed AS ({_UNIQUE}
)
SELECT table_name, key_value, n::BIGINT AS occurrences FROM keyed WHERE n > 1"""


def _fk(child: str, col: str, parent: str, pcol: str, table_name: str) -> str:
    return f"""
  SELECT '{table_name}' AS table_name, '{col}' AS column_name,
         CAST(c.{col} AS VARCHAR) AS missing_value, count(*)::BIGINT AS child_rows
  FROM {child} c
  WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
  GROUP BY c.{col}"""


CHECK_FOREIGN_KEY_SQL = f"""{_CTES}
{' UNION ALL '.join([
    _fk('bridge', 'coc_code', 'dim_coc', 'coc_code', 'bridge_coc_county'),
    _fk('fact_homelessness', 'coc_code', 'dim_coc', 'coc_code', 'fact_homelessness'),
    _fk('bridge', 'county_fips', 'dim_county', 'county_fips', 'bridge_coc_county'),
    _fk('fact_mental_health', 'county_fips', 'dim_county', 'county_fips', 'fact_mental_health'),
    _fk('fact_housing', 'county_fips', 'dim_county', 'county_fips', 'fact_housing'),
    _fk('fact_mental_health', 'year', 'dim_year', 'year', 'fact_mental_health'),
    _fk('fact_housing', 'year', 'dim_year', 'year', 'fact_housing'),
    _fk('fact_homelessness', 'year', 'dim_year', 'year', 'fact_homelessness'),
])}"""

_REQUIRED = [
    ("dim_county", "dim_county", ["county_fips", "county_name", "state_abbr"]),
    ("dim_year", "dim_year", ["year"]),
    ("dim_coc", "dim_coc", ["coc_code", "coc_name"]),
    ("bridge_coc_county", "bridge", ["coc_code", "county_fips", "overlap_ratio"]),
    ("fact_mental_health", "fact_mental_health", ["county_fips", "year"]),
    ("fact_housing", "fact_housing", ["year", "rate_geography_level"]),
    ("fact_homelessness", "fact_homelessness", ["coc_code", "year"]),
]

CHECK_NOT_NULL_SQL = f"""{_CTES},
counted AS (
{' UNION ALL '.join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {cte}"
    for name, cte, cols in _REQUIRED for c in cols
)}
)
SELECT table_name, column_name, null_rows FROM counted WHERE null_rows > 0"""

_WIDTHS = [
    ("dim_county", "dim_county", "county_fips", "length(county_fips) > 5"),
    ("dim_county", "dim_county", "county_name", "length(county_name) > 100"),
    ("dim_county", "dim_county", "state_abbr", "length(state_abbr) > 2"),
    ("dim_coc", "dim_coc", "coc_code", "length(coc_code) > 10"),
    ("dim_coc", "dim_coc", "coc_name", "length(coc_name) > 150"),
    ("bridge_coc_county", "bridge", "coc_code", "length(coc_code) > 10"),
    ("bridge_coc_county", "bridge", "county_fips", "length(county_fips) > 5"),
    ("bridge_coc_county", "bridge", "overlap_ratio", "abs(overlap_ratio) >= 10"),
    ("fact_mental_health", "fact_mental_health", "county_fips", "length(county_fips) > 5"),
    ("fact_mental_health", "fact_mental_health", "poor_mental_health_pct",
     "abs(poor_mental_health_pct) >= 1000"),
    ("fact_mental_health", "fact_mental_health", "poor_sleep_pct", "abs(poor_sleep_pct) >= 1000"),
    ("fact_mental_health", "fact_mental_health", "data_value_type", "length(data_value_type) > 30"),
    ("fact_housing", "fact_housing", "county_fips", "length(county_fips) > 5"),
    ("fact_housing", "fact_housing", "rate_geography_level", "length(rate_geography_level) > 10"),
    ("fact_housing", "fact_housing", "housing_price_index", "abs(housing_price_index) >= 100000000"),
    ("fact_housing", "fact_housing", "mortgage_rate_30yr", "abs(mortgage_rate_30yr) >= 1000"),
    ("fact_housing", "fact_housing", "average_rent", "abs(average_rent) >= 100000000"),
    ("fact_homelessness", "fact_homelessness", "coc_code", "length(coc_code) > 10"),
]

CHECK_WIDTH_SQL = f"""{_CTES},
counted AS (
{' UNION ALL '.join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE coalesce({cond}, false))::BIGINT AS bad_rows FROM {cte}"
    for name, cte, c, cond in _WIDTHS
)}
)
SELECT table_name, column_name, bad_rows FROM counted WHERE bad_rows > 0"""

_TABLE_ROWS = """
  SELECT 'dim_county' AS table_name, count(*) AS rows FROM dim_county
  UNION ALL SELECT 'dim_year', count(*) FROM dim_year
  UNION ALL SELECT 'dim_coc', count(*) FROM dim_coc
  UNION ALL SELECT 'bridge_coc_county', count(*) FROM bridge
  UNION ALL SELECT 'fact_mental_health', count(*) FROM fact_mental_health
  UNION ALL SELECT 'fact_housing', count(*) FROM fact_housing
  UNION ALL SELECT 'fact_homelessness', count(*) FROM fact_homelessness"""

REFRESH_WAREHOUSE_SQL = f"""{_CTES},
keyed AS ({_UNIQUE}
),
unique_v AS (SELECT table_name, n AS v FROM keyed WHERE n > 1),
fk_v AS ({' UNION ALL '.join([
    _fk('bridge', 'coc_code', 'dim_coc', 'coc_code', 'bridge_coc_county'),
    _fk('fact_homelessness', 'coc_code', 'dim_coc', 'coc_code', 'fact_homelessness'),
    _fk('bridge', 'county_fips', 'dim_county', 'county_fips', 'bridge_coc_county'),
    _fk('fact_mental_health', 'county_fips', 'dim_county', 'county_fips', 'fact_mental_health'),
    _fk('fact_housing', 'county_fips', 'dim_county', 'county_fips', 'fact_housing'),
    _fk('fact_mental_health', 'year', 'dim_year', 'year', 'fact_mental_health'),
    _fk('fact_housing', 'year', 'dim_year', 'year', 'fact_housing'),
    _fk('fact_homelessness', 'year', 'dim_year', 'year', 'fact_homelessness'),
])}),
null_v AS ({' UNION ALL '.join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {c} IS NULL) AS v FROM {cte}"
    for name, cte, cols in _REQUIRED for c in cols
)}),
width_v AS ({' UNION ALL '.join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE coalesce({cond}, false)) AS v FROM {cte}"
    for name, cte, c, cond in _WIDTHS
)}),
all_v AS (
  SELECT table_name, v FROM unique_v
  UNION ALL SELECT table_name, child_rows FROM fk_v
  UNION ALL SELECT table_name, v FROM null_v
  UNION ALL SELECT table_name, v FROM width_v
),
per_table AS (SELECT table_name, sum(v) AS violations FROM all_v GROUP BY table_name),
table_rows AS ({_TABLE_ROWS}
)
SELECT r.table_name, r.rows::BIGINT AS rows,
       coalesce(p.violations, 0)::BIGINT AS violations,
       (SELECT coalesce(sum(violations), 0) = 0 FROM per_table) AS written
FROM table_rows r LEFT JOIN per_table p ON r.table_name = p.table_name"""
