"""Report sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report_json(
    report: DataFrame, path: str, filters: dict[str, object]
) -> int:
    """Write a report as JSON: records plus an envelope with filters and count.

    ``path/records`` holds one JSON object per report row with every field
    present (nulls written as JSON null, numbers in full with two decimals,
    never with an exponent).  ``path/envelope`` holds one object
    ``{"filters": {...}, "result_count": n}`` where ``n`` is the number of
    records written, counted from the written files.  Returns ``n``.
    """
    spark = report.sparkSession
    records = f"{path}/records"
    numbers = {f.name: F.col(f.name).cast("decimal(38,2)") for f in report.schema if f.dataType == T.DoubleType()}
    report.withColumns(numbers).write.mode("errorifexists").option("ignoreNullFields", False).json(records)
    written = spark.read.schema(report.schema).json(records).count()
    filter_fields = [T.StructField(k, T.StringType()) for k in filters]
    envelope_schema = T.StructType(
        [
            T.StructField("filters", T.StructType(filter_fields)),
            T.StructField("result_count", T.LongType()),
        ]
    )
    values = tuple(None if v is None else str(v) for v in filters.values())
    spark.createDataFrame([(values, written)], envelope_schema).coalesce(1).write.mode(
        "errorifexists"
    ).option("ignoreNullFields", False).json(f"{path}/envelope")
    return written


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the records of a report written by ``write_report_json``."""
    return spark.read.schema(schema).json(f"{path}/records")


def read_report_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Read the envelope (filters and result count) of a written report."""
    return spark.read.json(f"{path}/envelope").select(
        F.col("filters"), F.col("result_count").cast("long")
    )
