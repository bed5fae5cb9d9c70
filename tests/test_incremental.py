"""Incremental jobs: restart from checkpoints and end equal to the batch jobs."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from countyscope.plans import staging
from countyscope.sources import store
from countyscope.sources.tables import RawSources
from countyscope.streaming import incremental
from countyscope.streaming import jobs as stream_jobs


def land(df, folder: str, name: str) -> None:
    """Write one Parquet file elsewhere, then move it into the landing folder.

    The move is atomic, so the stream never sees a half-written file.
    """
    staging_dir = tempfile.mkdtemp(prefix="landing-")
    df.coalesce(1).write.parquet(f"{staging_dir}/out")
    (part,) = glob.glob(f"{staging_dir}/out/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    os.replace(part, f"{folder}/{name}.parquet")


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_health_stream_resumes_and_matches_batch(spark, small_dir):
    places = RawSources(spark, small_dir).places
    parts = places.withColumn("_p", F.abs(F.xxhash64("location_id", "year", "measure_id")) % 4)
    base = tempfile.mkdtemp(prefix="stream-health-")
    landing, out = f"{base}/landing", f"{base}/out"
    piece = lambda i: parts.where(F.col("_p") == i).drop("_p")
    for i in (0, 1):
        land(piece(i), landing, f"places-{i}")
    args = (spark, landing, f"{out}/staged", f"{out}/rejected", f"{out}/ckpt")
    run(incremental.stage_health_stream(*args, max_files_per_trigger=1))
    first = spark.read.parquet(f"{out}/staged").count()
    for i in (2, 3):
        land(piece(i), landing, f"places-{i}")
    run(incremental.stage_health_stream(*args, max_files_per_trigger=1))
    # A restart with nothing new lands nothing twice.
    run(incremental.stage_health_stream(*args))
    staged = spark.read.parquet(f"{out}/staged")
    assert 0 < first < staged.count()
    assert multiset(staged) == multiset(staging.stage_health(places))
    assert multiset(spark.read.parquet(f"{out}/rejected")) == multiset(staging.health_rejects(places))


def test_series_stream_keeps_running_means(spark, small_dir):
    docs = RawSources(spark, small_dir).series.withColumn(
        "_n", F.row_number().over(Window.orderBy("series_id", "last_updated"))
    )
    base = tempfile.mkdtemp(prefix="stream-series-")
    landing = f"{base}/landing"
    total = docs.count()
    for i in range(1, total + 1):
        land(docs.where(F.col("_n") == i).drop("_n"), landing, f"doc-{i}")
        if i in (2, total):
            run(incremental.annualize_series_stream(spark, landing, f"{base}/updates", f"{base}/ckpt"))
    means = incremental.read_annual_means(spark, f"{base}/updates")
    expected = staging.annualize_series(docs.drop("_n"))
    key = ["series_id", "year"]
    got = {tuple(r[k] for k in key): r["value"] for r in means.collect()}
    want = {tuple(r[k] for k in key): r["value"] for r in expected.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_latest_merge_is_order_free_and_idempotent(spark, small_dir):
    places = RawSources(spark, small_dir).places
    rows = incremental.latest_candidates(places)
    a = rows.where(F.col("year") < 2018)
    b = rows.where(F.col("year") >= 2018)
    one_go = multiset(incremental.merge_latest(None, rows))
    assert multiset(incremental.merge_latest(incremental.merge_latest(None, b), a)) == one_go
    twice = incremental.merge_latest(incremental.merge_latest(None, rows), rows)
    assert multiset(twice) == one_go


def test_upsert_stream_publishes_latest_per_key(spark, small_dir):
    places = RawSources(spark, small_dir).places
    base = tempfile.mkdtemp(prefix="stream-latest-")
    landing = f"{base}/landing"
    land(places.where(F.col("year") >= "2018"), landing, "late")
    run(incremental.upsert_latest_stream(spark, landing, f"{base}/table", f"{base}/ckpt"))
    land(places.where(F.col("year") < "2018"), landing, "early")
    land(places.where(F.col("year") >= "2018"), landing, "late-again")
    run(incremental.upsert_latest_stream(spark, landing, f"{base}/table", f"{base}/ckpt"))
    got = store.read_table(spark, f"{base}/table")
    assert multiset(got) == multiset(incremental.merge_latest(None, incremental.latest_candidates(places)))


def test_stream_jobs_accept_extracts_stored_as_folders(spark, small_dir):
    places = RawSources(spark, small_dir).places
    source = tempfile.mkdtemp(prefix="folder-source-")
    places.repartition(3).write.parquet(f"{source}/places_extract.parquet")
    assert len(spark.read.parquet(f"{source}/places_extract.parquet").inputFiles()) > 1
    staged = stream_jobs.health_stream_stage(spark, source)
    assert multiset(staged) == multiset(staging.stage_health(places))
    latest = stream_jobs.health_upsert_latest(spark, source)
    assert multiset(latest) == multiset(incremental.merge_latest(None, incremental.latest_candidates(places)))


def test_stream_jobs_start_afresh_when_a_landed_file_was_replaced(spark, small_dir):
    places = RawSources(spark, small_dir).places.where("location_id is not null")
    source = tempfile.mkdtemp(prefix="replaced-source-")
    some = [places.where(F.col("year") == year) for year in ("2019", "2020", "2021")]
    land(some[0], source, "places_extract")
    land(some[1], source, "places_extract_more")
    table = f"{source}/places_extract.parquet"
    first = stream_jobs.health_stream_stage(spark, source)
    assert multiset(first) == multiset(staging.stage_health(some[0].union(some[1])))
    again = stream_jobs.health_stream_stage(spark, source)
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
    os.remove(table)
    land(some[2], source, "places_extract")
    spark.catalog.refreshByPath(source)
    replaced = stream_jobs.health_stream_stage(spark, source)
    assert multiset(replaced) == multiset(staging.stage_health(some[2].union(some[1])))
