"""Landed raw extracts, one Parquet dataset per source.

Every raw column is text (the extracts keep what the source delivered) and is
cast by the staging jobs.  Each reader selects only the columns its callers
need by name, so a scan reads no other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLACES_EXTRACT = "places_extract"
SERIES_DOCUMENTS = "series_documents"
COUNTY_HPI_SHEET = "county_hpi_sheet"
PIT_COUNTS = "pit_counts"
COC_COUNTY_CROSSWALK = "coc_county_crosswalk"

RAW_TABLES = (
    PLACES_EXTRACT,
    SERIES_DOCUMENTS,
    COUNTY_HPI_SHEET,
    PIT_COUNTS,
    COC_COUNTY_CROSSWALK,
)


def raw_path(source_dir: str, name: str) -> str:
    """Location of a landed extract inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed extract; a missing or unreadable source fails."""
    return spark.read.parquet(raw_path(source_dir, name))


class RawSources:
    """The five landed extracts of one source folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def places(self) -> DataFrame:
        return self._read(PLACES_EXTRACT)

    @property
    def series(self) -> DataFrame:
        return self._read(SERIES_DOCUMENTS)

    @property
    def hpi_sheet(self) -> DataFrame:
        return self._read(COUNTY_HPI_SHEET)

    @property
    def pit(self) -> DataFrame:
        return self._read(PIT_COUNTS)

    @property
    def crosswalk(self) -> DataFrame:
        return self._read(COC_COUNTY_CROSSWALK)


def _text_schema(names: str) -> list:
    from pyspark.sql import types as T

    return [T.StructField(n, T.StringType()) for n in names.split()]


def places_schema():
    """Schema of the landed health extract (declared for streaming reads)."""
    from pyspark.sql import types as T

    return T.StructType(
        _text_schema(
            "year state_abbr state_desc location_name data_source category measure "
            "data_value_unit data_value_type data_value data_value_footnote_symbol "
            "data_value_footnote low_confidence_limit high_confidence_limit total_population "
            "total_pop18plus location_id category_id measure_id data_value_type_id "
            "short_question_text geolocation"
        )
        + [T.StructField("extracted_at", T.TimestampType())]
    )


def series_schema():
    """Schema of the landed series documents (declared for streaming reads)."""
    from pyspark.sql import types as T

    obs = T.ArrayType(
        T.StructType([T.StructField("date", T.StringType()), T.StructField("value", T.StringType())])
    )
    return T.StructType(
        _text_schema("series_id title frequency units seasonal_adjustment observation_start")
        + [T.StructField("last_updated", T.TimestampType()), T.StructField("observations", obs)]
    )


PLACES_TEXT_COLUMNS = tuple(f.name for f in places_schema().fields if f.name != "extracted_at")
PIT_COLUMNS = (
    "coc_number",
    "coc_name",
    "count_types",
    "overall_homeless",
    "sheltered_total_homeless",
    "sheltered_es_homeless",
    "sheltered_th_homeless",
    "unsheltered_homeless",
)
