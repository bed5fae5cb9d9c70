"""Source files as their publishers name and format them.

A landing folder has one folder for each source:

``health``        UTF-8 CSV files of county health estimates
``counts``        Windows-1252 CSV files of point-in-time counts
``crosswalk``     Windows-1252 CSV files that link regions to counties
``series``        one JSON document per national series, named by its id
``county_index``  workbooks with the county house price index

Columns are found by their header; further columns are ignored, and a missing
one fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.sources.scans import read_cp1252_csv, read_csv_by_header, read_series_json
from countyscope.sources.workbook import read_workbooks

# Header of each needed column, and its name in the extract tables.
HEALTH_HEADERS = {
    "Year": "year",
    "StateAbbr": "state_abbr",
    "LocationName": "location_name",
    "LocationID": "location_id",
    "MeasureId": "measure_id",
    "Data_Value": "data_value",
    "Data_Value_Type": "data_value_type",
}
COUNT_HEADERS = {
    "CoC Number": "coc_number",
    "CoC Name": "coc_name",
    "Count Types": "count_types",
    "Overall Homeless": "overall_homeless",
    "Sheltered Total Homeless": "sheltered_total_homeless",
}
CROSSWALK_HEADERS = ("coc_number", "county_fips", "pct_cnty_pop_coc")
INDEX_HEADERS = {"State": "state", "County": "county", "FIPS code": "fips_code", "Year": "year", "HPI": "hpi"}
INDEX_SHEET, INDEX_HEADER_ROW = "county", 6


class LandedSources:
    """The five sources of one landing folder, read from their files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def places(self) -> DataFrame:
        return read_csv_by_header(self.spark, f"{self.folder}/health", HEALTH_HEADERS)

    @property
    def series(self) -> DataFrame:
        """Documents of one observation each."""
        rows = read_series_json(self.spark, f"{self.folder}/series")
        return rows.select("series_id", F.array(F.struct("date", "value")).alias("observations"))

    @property
    def hpi_sheet(self) -> DataFrame:
        headers, names = list(INDEX_HEADERS), list(INDEX_HEADERS.values())
        folder = f"{self.folder}/county_index"
        return read_workbooks(self.spark, folder, INDEX_SHEET, INDEX_HEADER_ROW, headers, names)

    @property
    def pit(self) -> DataFrame:
        return read_cp1252_csv(self.spark, f"{self.folder}/counts", COUNT_HEADERS)

    @property
    def crosswalk(self) -> DataFrame:
        return read_cp1252_csv(self.spark, f"{self.folder}/crosswalk", CROSSWALK_HEADERS)
