"""Compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

RAW_TABLES = (
    "places_extract",
    "series_documents",
    "county_hpi_sheet",
    "pit_counts",
    "coc_county_crosswalk",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_type(t) -> str:
    s = t.simpleString()
    return {
        "string": "VARCHAR",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "double": "DOUBLE",
        "boolean": "BOOLEAN",
        "timestamp": "TIMESTAMP WITH TIME ZONE",
        "array<string>": "VARCHAR[]",
        "date": "DATE",
    }.get(s, s.upper())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def compare(df, con, sql: str, ordered: bool = False, check_types: bool = True) -> None:
    """Assert the Spark DataFrame equals the DuckDB result of ``sql``."""
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    s_cols = df.columns
    assert s_cols == d_cols, f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    if check_types:
        s_types = [_spark_type(f.dataType) for f in df.schema.fields]
        d_types = [str(t) for t in rel.types]
        assert s_types == d_types, f"types differ: spark {s_types} vs duckdb {d_types}"
    s_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(s_rows) == len(d_rows), f"row count: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    if not ordered:
        s_rows.sort(key=_key)
        d_rows.sort(key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
