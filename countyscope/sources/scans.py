"""Scans of landed files: header CSV, Windows-1252 CSV and series JSON.

All scans return text columns; the staging jobs parse them.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyscope.functions.text import repair_cp1252


def _first_record(spark: SparkSession, file: str, encoding: str) -> tuple[str, ...]:
    """Fields of the first CSV record of a file; none if the file has no text."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = stream if codec is None else codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
    lines: list[str] = []
    try:
        while (line := reader.readLine()) is not None:
            lines.append(f"{line}\n")
            # A quoted field may go on in the next line.
            if line.strip() and sum(part.count('"') for part in lines) % 2 == 0:
                break
    finally:
        reader.close()
    record = next((r for r in csv.reader(lines) if r), [])
    return tuple(name.removeprefix("\ufeff") for name in record)


def _one_line_records(spark: SparkSession, path: str) -> set[str]:
    """Files under ``path`` in which every record stands on one line.

    A line with an odd number of quotes opens or closes a field that holds a
    line break.  Lines of white space alone count as well, since only a scan of
    whole files returns them as records.
    """
    lines = spark.read.text(path).select("value", F.input_file_name().alias("file"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    spread = (quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$")
    files = lines.groupBy("file").agg(F.max(spread).alias("spread")).where("not spread")
    return {unquote(row["file"]) for row in files.collect()}


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | Mapping[str, str],
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read header CSV files, binding every file's columns by its own header.

    Spark binds CSV columns by position to the first file's header, so files
    whose columns come in different orders would be mixed up.  Here the
    headers are read first, one record per file; then all files of one layout
    are scanned together, once, for the requested columns alone.  Quoted line
    breaks stay inside their field: a file that has any is read by one task,
    while all others are split, however large they are.

    ``columns`` are header texts, or a mapping from header text to the name
    of the output column.  Empty and missing fields read as null; spaces
    inside values are kept.  Fails when a file's header lacks one of
    ``columns``; files without any text are left out.
    """
    names = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda file: _first_record(spark, file, encoding), files))
    split = _one_line_records(spark, path)
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for file, header in zip(files, headers):
        missing = [c for c in names if c not in header]
        if header and missing:
            raise ValueError(f"CSV header lacks column {missing[0]!r}: {file}")
        if header:
            layouts[header, file not in split].append(file)

    out = spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in names.values()]))
    for (header, whole), same in layouts.items():
        rows = (
            spark.read.schema(T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))]))
            .option("header", True)
            .option("multiLine", whole)
            .option("escape", '"')
            .option("encoding", encoding)
            .option("maxColumns", max(20480, 2 * len(header)))
            .csv(same)
        )
        picked = [F.nullif(F.col(f"_c{header.index(c)}"), F.lit("")).alias(name) for c, name in names.items()]
        out = out.unionByName(rows.select(*picked))
    return out


def read_cp1252_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Read Windows-1252 header CSV files into text columns.

    Spark 4 does not accept the Windows-1252 charset name by default, so the
    bytes are decoded as ISO-8859-1, which maps every byte to one character,
    and the 27 characters Windows-1252 assigns to bytes 0x80-0x9F are then
    restored.
    """
    df = read_csv_by_header(spark, path, columns, "ISO-8859-1")
    return df.select(*[repair_cp1252(c).alias(c) for c in df.columns])


OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField(
            "observations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                )
            ),
        )
    ]
)


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per observation of landed series documents.

    Each file holds one (possibly pretty-printed) JSON document with an
    ``observations`` list of ``{date, value}`` objects; other keys are
    ignored.  The series id is the file name up to its first ``.``.  Files
    are parsed in parallel; a file that is not valid JSON fails the scan.
    Output: ``series_id``, ``date``, ``value`` as text.
    """
    docs = (
        spark.read.schema(OBSERVATIONS_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select(
            F.substring_index(F.col("_metadata.file_name"), ".", 1).alias("series_id"),
            "observations",
        )
    )
    return docs.select("series_id", F.inline("observations")).select(
        "series_id", "date", "value"
    )
