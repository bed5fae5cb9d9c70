"""Small raw extracts built in the tests, in the landed table shapes.

All rows are invented for the tests.  ``golden`` returns the fixture whose
results were derived by hand; the other builders let a test change one
thing at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from countyscope.sources.tables import PIT_COLUMNS, places_schema, series_schema

HPI_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in (
            "sheet_note", "state", "county", "fips_code", "year",
            "annual_change_pct", "hpi", "hpi_1990_base", "hpi_2000_base",
        )
    ]
)
PIT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PIT_COLUMNS])
CROSSWALK_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in (
            "coc_number", "county_fips", "county_name", "state_abbr",
            "pct_cnty_pop_coc", "pct_coc_pop_cnty",
        )
    ]
)

LANDED = dt.datetime(2024, 3, 1, 12, 0, 0)

# (year, state, name, location id, measure, value type, value)
GOLDEN_HEALTH = [
    ("2023", "AL", "Alpha", "1001", "MHLTH", "Crude prevalence", "17.0"),
    ("2023", "AL", "Alpha", "1001", "MHLTH", "Crude prevalence", "18.0"),
    ("2023", "AL", "Alpha", "1001", "MHLTH", "Age-adjusted prevalence", "99.0"),
    ("2022", "AL", "Alpha", "1001", "SLEEP", "Crude prevalence", "36.0"),
    ("2023", "AL", "Beta", "1003", "MHLTH", "Crude prevalence", "16.15"),
    ("2022", "AL", "Beta", "1003", "SLEEP", "Crude prevalence", "*"),
    ("2023", "TX", "Gamma", "48001", "MHLTH", "Crude prevalence", "20.0"),
    ("2022", "TX", "Delta", "48003", "SLEEP", "Crude prevalence", "33.3"),
    ("2023", "US", "United States", "59", "MHLTH", "Crude prevalence", "15.0"),
]

GOLDEN_SERIES = {
    "MORTGAGE30US": [
        ("2014-12-25", "3.83"), ("2022-01-06", "3.0"), ("2022-07-07", "5.0"),
        ("2023-01-05", "6.5"), ("2023-06-01", "."), ("2023-07-06", "7.0"),
    ],
    "CUSR0000SEHA": [("2022-01-01", "360.0"), ("2023-01-01", "390.0"), ("2023-02-01", "400.5")],
}

# (state, county, fips, year, hpi)
GOLDEN_HPI = [
    ("AL", "Alpha", "1001", "2021", "180.0"),
    ("AL", "Alpha", "1001", "2022", "200.0"),
    ("AL", "Alpha", "1001", "2023", "220.0"),
    ("AL", "Beta", "1003", "2023", "301.0"),
    ("TX", "Gamma", "48001", "2023", None),
    ("TX", "Delta", "48003", "2022", "150.0"),
    ("WY", "Omega", "56001", "2023", "400.0"),
]

# (code, name, count type, total, sheltered); the first name holds the C1
# control character that a Windows-1252 en dash becomes when misdecoded.
GOLDEN_PIT = [
    ("AL-500", "Alpha\u0096Beta CoC", "Sheltered and Unsheltered Count", "1,000", "600"),
    ("TX-600", "Gamma CoC", "Sheltered-Only Count", "400", "400"),
    ("MO-604a", "Footnote CoC", "Sheltered and Unsheltered Count", "50", None),
    (None, "Total", None, "1,450", "1,000"),
]

# (code, county, percent)
GOLDEN_CROSSWALK = [
    ("AL-500", "1001", "50"),
    ("AL-500", "1003", "50"),
    ("AL-500", "1999", "50"),
    ("TX-600", "48001", "100"),
    ("TX-600", "48003", "50"),
    ("TX-600", "1003", "50"),
    ("TX-600", None, "10"),
    ("MO-604", "29095", "100"),
    (None, "48001", "5"),
]


def places(spark: SparkSession, rows, landed=LANDED) -> DataFrame:
    schema = places_schema()
    out = []
    for r in rows:
        year, state, name, loc, measure, vtype, value = r[:7]
        rec = {f.name: None for f in schema.fields}
        rec.update(
            year=year, state_abbr=state, location_name=name, location_id=loc,
            measure_id=measure, data_value_type=vtype, data_value=value,
            extracted_at=r[7] if len(r) > 7 else landed,
        )
        out.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def series(spark: SparkSession, docs) -> DataFrame:
    schema = series_schema()
    out = []
    for i, (sid, obs) in enumerate(docs):
        out.append(
            (sid, None, None, None, None, None, LANDED + dt.timedelta(days=i),
             [{"date": d, "value": v} for d, v in obs])
        )
    return spark.createDataFrame(out, schema)


def hpi(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [("note", s, c, f, y, None, h, None, None) for s, c, f, y, h in rows], HPI_SCHEMA
    )


def pit(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(*r, None, None, None) for r in rows], PIT_SCHEMA)


def crosswalk(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(c, f, None, None, p, None) for c, f, p in rows], CROSSWALK_SCHEMA)


class Raw:
    """Raw extracts as DataFrames, defaulting to the golden fixture."""

    def __init__(self, spark, health=None, series_docs=None, hpi_rows=None, pit_rows=None, xw=None):
        self.places = places(spark, GOLDEN_HEALTH if health is None else health)
        self.series = series(
            spark, list(GOLDEN_SERIES.items()) if series_docs is None else series_docs
        )
        self.hpi_sheet = hpi(spark, GOLDEN_HPI if hpi_rows is None else hpi_rows)
        self.pit = pit(spark, GOLDEN_PIT if pit_rows is None else pit_rows)
        self.crosswalk = crosswalk(spark, GOLDEN_CROSSWALK if xw is None else xw)


def write_raw(raw: Raw, folder: str) -> str:
    """Write the raw extracts as a source folder of Parquet tables."""
    for name, df in (
        ("places_extract", raw.places),
        ("series_documents", raw.series),
        ("county_hpi_sheet", raw.hpi_sheet),
        ("pit_counts", raw.pit),
        ("coc_county_crosswalk", raw.crosswalk),
    ):
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
