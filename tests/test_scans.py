"""File scans on small files the tests write."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from countyscope.sources.scans import read_cp1252_csv, read_csv_by_header, read_series_json
from countyscope.sources.workbook import read_workbooks
from xlsx_writer import workbook


def write(path: str, data: bytes | str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    mode = "wb" if isinstance(data, bytes) else "w"
    with open(path, mode) as fh:
        fh.write(data)


def test_csv_binds_each_file_by_its_own_header(spark, scratch):
    write(f"{scratch}/a.csv", "name,code,value\nAlpha,1001, 12.5 \n")
    write(f"{scratch}/b.csv", ',value,code,name\nx,"1,5",1003,"Beta\nCounty"\nz,,1005,""\n')
    df = read_csv_by_header(spark, scratch, ["code", "name", "value"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("1001", "Alpha", " 12.5 "),
        ("1003", "Beta\nCounty", "1,5"),
        ("1005", None, None),
    ]


def test_csv_missing_header_fails(spark, scratch):
    write(f"{scratch}/a.csv", "name,code\nAlpha,1001\n")
    with pytest.raises(Exception, match="lacks column 'value'"):
        read_csv_by_header(spark, scratch, ["code", "value"]).collect()


def test_cp1252_names_are_restored(spark, scratch):
    # Made-up region names; the dash is byte 0x96 in Windows-1252.
    text = 'coc_number,coc_name\nXX-101,"North\x96South, CoC"\nXX-102,Caf\xe9 \x93One\x94\n'
    write(f"{scratch}/pit.csv", text.encode("latin-1"))
    df = read_cp1252_csv(spark, scratch, ["coc_number", "coc_name"])
    assert sorted(tuple(r) for r in df.collect()) == [
        ("XX-101", "North–South, CoC"),
        ("XX-102", "Café “One”"),
    ]


def test_series_json_documents(spark, scratch):
    write(f"{scratch}/MORTGAGE30US.1.json", '{\n "title": "t",\n "observations": [\n  {"date": "2022-01-06", "value": "3.0"},\n  {"date": "2022-01-06", "value": "."}\n ]\n}')
    write(f"{scratch}/CUSR0000SEHA.2.json", '{"observations": [{"date": "2023-01-01", "value": "390.0"}]}')
    got = sorted(tuple(r) for r in read_series_json(spark, scratch).collect())
    assert got == [
        ("CUSR0000SEHA", "2023-01-01", "390.0"),
        ("MORTGAGE30US", "2022-01-06", "."),
        ("MORTGAGE30US", "2022-01-06", "3.0"),
    ]


def test_series_json_invalid_file_fails(spark, scratch):
    write(f"{scratch}/BROKEN.1.json", '{"observations": [')
    with pytest.raises(Exception):
        read_series_json(spark, scratch).collect()


@pytest.mark.parametrize("shared", [False, True])
def test_workbooks_read_named_sheet_below_title_rows(spark, scratch, shared):
    title = [["Title"], [None], ["Notes"], [None], [None]]
    header = [None, "State", "County", "FIPS code", "Year", "HPI"]
    one = title + [header, ["stale note", "AL", "Alpha", "1001", "2022", "200.0"], ["stale", "AL", "Alpha", "1001", "2023", None]]
    two = title + [[None, "HPI", "Year", "FIPS code", "County", "State"], [None, " ", "2022", "48001", "Gamma", "TX"]]
    write(f"{scratch}/a.xlsx", workbook([("other", [["x"]]), ("county", one)], shared=shared))
    write(f"{scratch}/b.xlsx", workbook([("county", two), ("other", [["y"]])], shared=shared))
    df = read_workbooks(
        spark, scratch, "county", 6,
        ["State", "County", "FIPS code", "Year", "HPI"],
        ["state", "county", "fips_code", "year", "hpi"],
    )
    assert sorted(tuple(r) for r in df.collect()) == [
        ("AL", "Alpha", "1001", "2022", "200.0"),
        ("AL", "Alpha", "1001", "2023", None),
        ("TX", "Gamma", "48001", "2022", " "),
    ]


def test_csv_header_with_byte_order_mark(spark, scratch):
    write(f"{scratch}/a.csv", "\ufeffcode,name\n1001,Alpha\n".encode("utf-8"))
    df = read_csv_by_header(spark, scratch, ["name", "code"])
    assert [tuple(r) for r in df.collect()] == [("Alpha", "1001")]


def test_wide_csv_with_renamed_header(spark, scratch):
    """Columns far to the right are found, and named as asked."""
    header = [f"c{k}" for k in range(300)]
    header[200] = "LocationID"
    with open(f"{scratch}/wide.csv", "w", encoding="utf-8") as file:
        file.write(",".join(header) + "\n" + ",".join(str(k) for k in range(300)) + "\n")
    found = read_csv_by_header(spark, scratch, {"LocationID": "location_id", "c3": "c3"})
    assert [r.asDict() for r in found.collect()] == [{"location_id": "200", "c3": "3"}]


def test_csv_fields_of_any_shape(spark, scratch):
    """Many commas in a field, quoted line breaks in a header, odd file names, empty and packed files."""
    commas = "," * 25_000
    write(f"{scratch}/a b%20,.csv", f'code,"long\nname"\n1,"{commas}"\n2,"say ""hi"""\n')
    write(f"{scratch}/more.csv", '\n"long\nname",other,code\nx,y,3\n,,4\n')
    write(f"{scratch}/none.csv", "")
    write(f"{scratch}/packed.csv.gz", gzip.compress(b'code,"long\nname"\n5,z\n'))
    found = read_csv_by_header(spark, scratch, {"code": "code", "long\nname": "name"})
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", commas), ("2", 'say "hi"'), ("3", "x"), ("4", None), ("5", "z")
    ]


def test_csv_files_are_scanned_once_per_layout(spark, scratch):
    for k, header in enumerate(["a,b,c", "b,c,a", "a,b,c", "a,b,c"]):
        write(f"{scratch}/{k}.csv", f"{header}\n1,2,3\n")
    found = read_csv_by_header(spark, scratch, ["b"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 2 and "ReadSchema: struct<_c0:string>" in plan
    assert sorted(r["b"] for r in found.collect()) == ["1", "2", "2", "2"]


@pytest.mark.parametrize("quoted", ["plain, text", "broken\nline"])
def test_large_csv_files_are_split(spark, scratch, quoted):
    """Made-up rows in one file of many splits; only a line break in a field keeps it whole."""
    rows = [(str(k), quoted if k == 700 else f'say "{k}", é') for k in range(2000)]
    text = "".join('{},"{}"\n'.format(k, name.replace('"', '""')) for k, name in [("code", "name"), *rows])
    write(f"{scratch}/large file.csv", text.encode("latin-1"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv_by_header(spark, scratch, ["code", "name"], "ISO-8859-1")
        largest = max(df.groupBy(F.spark_partition_id()).count().toPandas()["count"])
        assert sorted(tuple(r) for r in df.collect()) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert largest == 2000 if "\n" in quoted else largest < 400
