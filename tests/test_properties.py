"""Laws the jobs must satisfy on the sample extracts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.operators.keys import with_sequential_id
from countyscope.plans import staging, warehouse
from countyscope.sources.tables import RawSources


def test_staged_weights_sum_to_one(spark, medium_dir):
    xw = staging.stage_crosswalk(RawSources(spark, medium_dir).crosswalk)
    sums = (
        xw.where(F.col("coc_code").isNotNull() & F.col("overlap_ratio").isNotNull())
        .groupBy("coc_code")
        .agg(F.sum("overlap_ratio").alias("s"))
        .collect()
    )
    assert sums and all(abs(r["s"] - 1) < 1e-9 for r in sums)


def test_sequential_ids_match_a_global_numbering(spark, medium_dir):
    fact = jobs.Pipeline(spark, medium_dir).warehouse.fact_mental_health
    order = ["year", "county_fips", "data_value_type"]
    ours = with_sequential_id(fact.repartition(7), order)
    brute = fact.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("long"))
    cols = ["id", *order]
    assert sorted(ours.select(cols).collect()) == sorted(brute.select(cols).collect())
    ids = [r[0] for r in ours.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_approximate_county_count_within_tolerance(spark, medium_dir):
    health = staging.stage_health(RawSources(spark, medium_dir).places)
    from countyscope.plans import audits

    exact = {r["measure_id"]: r["counties"] for r in audits.health_profile(health).collect()}
    approx = {r["measure_id"]: r["approx_counties"] for r in audits.health_profile_approx(health).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_rejects_and_staging_account_for_every_row(spark, medium_dir):
    raw = RawSources(spark, medium_dir)
    crude = raw.places.where(F.col("data_value_type") == staging.CRUDE).count()
    assert staging.stage_health(raw.places).count() + staging.health_rejects(raw.places).count() == crude
    pit_total = raw.pit.count()
    assert staging.stage_region_counts(raw.pit).count() + staging.region_count_rejects(raw.pit).count() == pit_total
