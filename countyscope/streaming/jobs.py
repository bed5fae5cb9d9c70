"""Runnable incremental jobs over a landing folder of extracts.

Each job treats ``source_dir`` as the landing folder, processes every file
landed so far (``availableNow``), stops, and returns what it has published for
that folder.  Output and progress are kept per landing folder, so a later run
processes only the files that are new.  If a file that was processed has been
replaced or removed since, the job starts afresh from all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.sources import store
from countyscope.sources.tables import PLACES_EXTRACT, SERIES_DOCUMENTS, raw_path
from countyscope.streaming import incremental


# Part of the folder names; a change of what the streams store needs a new one.
STATE_VERSION = "v2"


def landing(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """Folder to stream and file pattern for one extract of ``source_dir``.

    An extract is either a single Parquet file or a folder of Parquet part
    files; Spark's own listing of the path tells which.
    """
    path = raw_path(source_dir, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rsplit("/", 1)[-1]):
        return source_dir, f"{table}*.parquet"
    return path, "*.parquet"


def stream_folder(spark: SparkSession, source_dir: str, job: str, folder: str, pattern: str) -> str:
    """Where a job keeps its output and progress for the files landed so far.

    Streams know files by name alone.  So size and time of the files are kept
    with each run, and a folder is used again only if all of its files are
    still the same.
    """
    root = f"{store.source_root(spark, source_dir)}/streams/{job}-{STATE_VERSION}"
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    files = listing.select("path", "length", "modificationTime")
    current = store.new_version()
    if store.find_latest_version(spark, f"{root}/files") is not None:
        known = store.read_table(spark, f"{root}/files")
        if known.join(files, files.columns, "left_anti").isEmpty():
            current = known.agg(F.max("run")).first()[0] or current
    store.write_table(files.withColumn("run", F.lit(current)), f"{root}/files")
    return f"{root}/{current}"


def health_stream_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage landed health extracts incrementally; returns the staged rows."""
    folder, pattern = landing(spark, source_dir, PLACES_EXTRACT)
    run = stream_folder(spark, source_dir, "health_staging", folder, pattern)
    queries = incremental.stage_health_stream(
        spark,
        folder,
        f"{run}/cdc_places_raw",
        f"{run}/cdc_places_rejects",
        f"{run}/_checkpoints",
        glob=pattern,
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{run}/cdc_places_raw")


def series_stream_annualize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running annual means of the national series; returns the current means."""
    folder, pattern = landing(spark, source_dir, SERIES_DOCUMENTS)
    run = stream_folder(spark, source_dir, "annual_series", folder, pattern)
    q = incremental.annualize_series_stream(
        spark, folder, f"{run}/annual_updates", f"{run}/_checkpoint", glob=pattern
    )
    q.awaitTermination()
    return incremental.read_annual_means(spark, f"{run}/annual_updates")


def health_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge landed health deliveries into the latest-estimate keyed table."""
    folder, pattern = landing(spark, source_dir, PLACES_EXTRACT)
    run = stream_folder(spark, source_dir, "latest_health", folder, pattern)
    q = incremental.upsert_latest_stream(
        spark, folder, f"{run}/health_latest", f"{run}/_checkpoint", glob=pattern
    )
    q.awaitTermination()
    return store.read_table(spark, f"{run}/health_latest")
