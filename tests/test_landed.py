"""From landed source files to the report, and reports over a stored warehouse."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from countyscope import jobs
from countyscope.plans.refresh import refresh
from fixtures import Raw
from test_refresh import staged
from xlsx_writer import workbook

# All values are made up for the test.
HEALTH = {
    "one.csv": "Year,Extra,StateAbbr,LocationName,LocationID,MeasureId,Data_Value,Data_Value_Type\n"
    '2023,"a,b",AL,Alpha,1001,MHLTH,17.0,Crude prevalence\n'
    "2023,,AL,Alpha,1001,MHLTH,99,Age-adjusted prevalence\n",
    "two.csv": "LocationID,Data_Value,MeasureId,Data_Value_Type,LocationName,StateAbbr,Year\n"
    "1001,18.0,MHLTH,Crude prevalence,Alpha,AL,2023\n"
    "1003,20.5,MHLTH,Crude prevalence,Beta,AL,2023\n",
}
COUNTS = (
    "CoC Number,CoC Name,Count Types,Overall Homeless,Sheltered Total Homeless\n"
    'AL-500,Alpha – Beta,Full,"1,000",400\n'
    "Total,,,1000,400\n"
)
CROSSWALK = "county_fips,coc_number,pct_cnty_pop_coc\n1001,AL-500,75\n1003,AL-500,25\n"


def land(folder: Path, health: dict[str, str]) -> str:
    for name in ("health", "counts", "crosswalk", "series", "county_index"):
        (folder / name).mkdir(parents=True)
    for name, text in health.items():
        (folder / "health" / name).write_text(text)
    (folder / "counts" / "counts.csv").write_text(COUNTS, encoding="cp1252")
    (folder / "crosswalk" / "crosswalk.csv").write_text(CROSSWALK)
    observations = [{"date": "2023-01-05", "value": "6.0"}, {"date": "2023-02-02", "value": "7.0"}]
    (folder / "series" / "MORTGAGE30US.json").write_text(json.dumps({"observations": observations}))
    rows = [["Title"], [None], [None], [None], [None], [None, "State", "County", "FIPS code", "Year", "HPI"]]
    rows += [[None, "AL", "Alpha", "01001", "2023", "150"], [None, "AL", "Beta", "01003", "2023", "."]]
    (folder / "county_index" / "index.xlsx").write_bytes(workbook([("county", rows)]))
    return str(folder)


def test_landed_files_give_the_state_report(spark, tmp_path):
    report = jobs.landed_state_summary(spark, land(tmp_path / "landed", HEALTH)).collect()
    # Alpha 17.5 and Beta 20.5; only Alpha has an index and so a mortgage rate.
    assert [tuple(row) for row in report] == [("AL", 2023, 2, 19.0, None, 150.0, 6.5, None, 1000.0)]


def test_a_missing_header_fails_the_report(spark, tmp_path):
    health = {"one.csv": HEALTH["one.csv"].replace("MeasureId", "Measure")}
    with pytest.raises(Exception, match="CSV header lacks column 'MeasureId'"):
        jobs.landed_state_summary(spark, land(tmp_path / "landed", health)).collect()


def test_stored_report_reads_the_published_warehouse(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    refresh(spark, *staged(Raw(spark)), root).collect()
    full = jobs.stored_state_summary(spark, root).collect()
    assert {row["state"] for row in full} == {"AL", "TX"}
    part = jobs.stored_state_summary(spark, root, "al", "2023").collect()
    assert part == [row for row in full if (row["state"], row["year"]) == ("AL", 2023)]
    with pytest.raises(ValueError):
        jobs.stored_state_summary(spark, root, "Alabama")
