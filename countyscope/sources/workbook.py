"""Spreadsheet (XLSX) scan: one named sheet from a folder of workbooks.

Spark has no spreadsheet source, so workbooks are loaded with the
``binaryFile`` source and decoded inside ``mapInPandas``: each workbook is
decoded on the executor that reads it, workbooks are decoded in parallel,
and nothing passes through the driver.  A workbook is a zip archive of XML
parts; only the parts needed for the requested sheet are parsed, with a
streaming XML parser.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ship this module's decoding functions with each task by value, so
# executors decode workbooks without needing this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _sheet_part(archive: zipfile.ZipFile, sheet: str) -> str:
    """Zip member holding the worksheet called ``sheet``."""
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for node in book.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            rel_id = node.get(f"{_REL}id")
            break
    if rel_id is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for node in rels.iter(f"{_PKG_REL}Relationship"):
        if node.get("Id") == rel_id:
            target = node.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet!r} has no worksheet part")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as fh:
        for _, node in ElementTree.iterparse(fh):
            if node.tag == f"{_MAIN}si":
                out.append("".join(t.text or "" for t in node.iter(f"{_MAIN}t")))
                node.clear()
    return out


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        text = "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    else:
        v = cell.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        text = shared[int(v.text)] if kind == "s" else v.text
    return text if text != "" else None


def sheet_rows(
    content: bytes, sheet: str, header_row: int, columns: Sequence[str]
) -> Iterator[tuple[str | None, ...]]:
    """Data rows of one sheet, bound to ``columns`` by the header row's text.

    Rows above ``header_row`` (1-based) are skipped, the header row maps
    header text to column letters, and every later row yields the text of the
    requested columns (empty cells give None).  A requested header that is
    missing raises ``ValueError``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        part = _sheet_part(archive, sheet)
        positions: list[int] | None = None
        with archive.open(part) as fh:
            for _, node in ElementTree.iterparse(fh):
                if node.tag != f"{_MAIN}row":
                    continue
                number = int(node.get("r"))
                if number < header_row:
                    node.clear()
                    continue
                cells: dict[int, str | None] = {}
                for cell in node.iter(f"{_MAIN}c"):
                    m = _CELL_REF.match(cell.get("r", ""))
                    if m:
                        cells[_column_index(m.group(1))] = _cell_text(cell, shared)
                node.clear()
                if number == header_row:
                    by_text = {}
                    for idx, text in sorted(cells.items()):
                        if text is not None and text not in by_text:
                            by_text[text] = idx
                    missing = [c for c in columns if c not in by_text]
                    if missing:
                        raise ValueError(f"sheet {sheet!r} lacks headers {missing}")
                    positions = [by_text[c] for c in columns]
                    continue
                if positions is not None:
                    yield tuple(cells.get(p) for p in positions)
        if positions is None:
            raise ValueError(f"sheet {sheet!r} has no header on row {header_row}")


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str,
    header_row: int,
    headers: Sequence[str],
    names: Sequence[str] | None = None,
    glob: str = "*.xlsx",
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Read one named sheet from every workbook under ``path``.

    ``headers`` are the header texts to bind, ``names`` the output column
    names (default: the headers).  Output columns are text; each data row of
    each workbook gives one row, in sheet order within a workbook.  Rows are
    handed to Spark in Arrow batches of at most ``chunk_rows``, so a large
    sheet is streamed rather than held whole in Python memory.
    """
    names = list(names or headers)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    headers = list(headers)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple[str | None, ...]] = []
                for row in sheet_rows(bytes(content), sheet, header_row, headers):
                    rows.append(row)
                    if len(rows) == chunk_rows:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("content")
    )
    return files.mapInPandas(decode, schema)
