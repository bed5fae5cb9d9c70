"""Incremental staging with Structured Streaming.

Landed extracts arrive as files in a landing folder.  These jobs read the
folder as a file stream, so each trigger picks up only the files that
arrived since the last one, and they record their progress in a checkpoint
folder: stopped and restarted, a job resumes where it left off, losing and
repeating no row.

* ``stage_health_stream`` stages health rows one by one with the batch
  rules.  Kept rows go to the staging table and unparseable rows to a
  quarantine table, both through Spark's exactly-once file sink.
* ``annualize_series_stream`` keeps a running sum and count per series
  and year in the streaming state store and, after each trigger, publishes
  the years whose mean changed.
* ``merge_latest`` / ``upsert_latest_stream`` merge landed health
  deliveries into a keyed table that keeps the most recently landed estimate
  per key.  The merge is a maximum, so it does not depend on the order or
  grouping of deliveries, and merging a delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.plans.staging import (
    CRUDE,
    NATIONAL_MEASURES,
    OBSERVATION_START,
    health_rejects,
    health_rows,
    series_observations,
)
from countyscope.sources import store
from countyscope.sources.tables import places_schema, series_schema

HEALTH_KEY = ("county_fips", "year", "measure_id", "data_value_type")


def _landing(spark: SparkSession, landing_dir: str, glob: str, schema, max_files: int | None):
    """Stream of the files that land in a folder, whatever their date.

    Spark by default skips files a week older than the newest one it has seen.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def stage_health_stream(
    spark: SparkSession,
    landing_dir: str,
    staging_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    value_type: str = CRUDE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list:
    """Start the health staging streams; returns the two streaming queries.

    With ``available_now`` the queries process every file landed so far and
    stop; otherwise they keep running and pick up new files as they land.
    """
    src = _landing(spark, landing_dir, glob, places_schema(), max_files_per_trigger)
    staged = health_rows(src, value_type).where(F.col("data_value").isNotNull())
    rejected = health_rejects(src, value_type)
    queries = []
    for name, df, path in (("staged", staged, staging_path), ("rejected", rejected, quarantine_path)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def annualize_series_stream(
    spark: SparkSession,
    landing_dir: str,
    updates_path: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the running annual mean of the national series.

    The state per (series, year) is a sum and a count, kept
    by Spark's state store.  After each trigger the changed (series, year)
    rows are appended to ``updates_path`` tagged with the trigger's batch id;
    ``read_annual_means`` reads the newest row per key.  A replayed trigger
    appends the same rows again, which the reader ignores.
    """
    src = _landing(spark, landing_dir, glob, series_schema(), max_files_per_trigger)
    obs = series_observations(src, NATIONAL_MEASURES, OBSERVATION_START)
    running = obs.groupBy("series_id", "measure_name", F.year("date").alias("year")).agg(
        F.sum("value").alias("value_sum"), F.count("value").alias("value_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            updates_path
        )

    writer = (
        running.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_annual_means(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current annual means from the published updates: newest row per key."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("series_id", "measure_name", "year").agg(
        F.max_by(F.struct("value_sum", "value_count"), "batch_id").alias("s")
    )
    return latest.select(
        "series_id",
        "measure_name",
        F.try_divide("s.value_sum", "s.value_count").alias("value"),
        F.col("year").cast("int").alias("year"),
        F.lit(None).cast("string").alias("county_fips"),
        F.lit("national").alias("rate_geography_level"),
    )


def latest_candidates(places: DataFrame, value_type: str = CRUDE) -> DataFrame:
    """Rows staging keeps that have a county code: key, value and landing time."""
    staged = health_rows(places, value_type, extra=("extracted_at",))
    return staged.where(
        F.col("data_value").isNotNull() & F.col("county_fips").isNotNull()
    ).select(*HEALTH_KEY, "data_value", "extracted_at")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge keyed rows, keeping the latest landing per key (ties: larger value).

    Both inputs have the key columns, ``data_value`` and ``extracted_at``.
    The merge is ``max`` of (extracted_at, data_value) per key, computed with
    partial aggregation, so a key delivered many times is reduced map-side.
    """
    rows = batch if current is None else current.unionByName(batch)
    best = rows.groupBy(*HEALTH_KEY).agg(
        F.max(F.struct("extracted_at", "data_value")).alias("_best")
    )
    return best.select(
        *HEALTH_KEY,
        F.col("_best.data_value").alias("data_value"),
        F.col("_best.extracted_at").alias("extracted_at"),
    )


def upsert_latest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    value_type: str = CRUDE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merge each landed delivery into the keyed table at ``table_root``.

    Every trigger merges its rows with the newest published version of the
    table and publishes the result as a new version (see
    ``countyscope.sources.store``), so readers never see a half-merged table
    and a trigger replayed after a failure merges to the same result.
    """
    src = _landing(spark, landing_dir, glob, places_schema(), max_files_per_trigger)
    rows = latest_candidates(src, value_type)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        version = store.find_latest_version(session, table_root)
        current = None if version is None else session.read.parquet(f"{table_root}/{version}")
        store.write_table(merge_latest(current, batch), table_root)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
