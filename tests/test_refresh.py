"""Warehouse refresh: validate first, publish all tables together or nothing."""

from __future__ import annotations

import tempfile

from countyscope.plans import staging
from countyscope.plans.refresh import read_warehouse, refresh
from countyscope.sources import store
from fixtures import GOLDEN_HEALTH, Raw


def staged(raw: Raw):
    return (
        staging.stage_health(raw.places),
        staging.stage_housing(
            staging.annualize_series(raw.series), staging.stage_county_index(raw.hpi_sheet)
        ),
        staging.stage_region_counts(raw.pit),
        staging.stage_crosswalk(raw.crosswalk),
    )


def snapshot(spark, root):
    wh = read_warehouse(spark, root)
    return {name: sorted(tuple(r) for r in df.collect()) for name, df in wh.tables().items()}


def test_refresh_publishes_valid_warehouse_and_reruns_identically(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    report = {r["table_name"]: r for r in refresh(spark, *staged(Raw(spark)), root).collect()}
    assert all(r["written"] and r["violations"] == 0 for r in report.values())
    assert report["fact_mental_health"]["rows"] == 5
    first = snapshot(spark, root)
    ids = [row[0] for row in first["fact_mental_health"]]
    assert sorted(ids) == [1, 2, 3, 4, 5]
    refresh(spark, *staged(Raw(spark)), root).collect()
    assert snapshot(spark, root) == first


def test_refresh_with_violations_leaves_the_warehouse_untouched(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    refresh(spark, *staged(Raw(spark)), root).collect()
    before_version = store.latest_version(spark, root)
    before = snapshot(spark, root)
    # A second spelling of a county name breaks the county key.
    bad = GOLDEN_HEALTH + [("2023", "AL", "Alpha County", "1001", "MHLTH", "Crude prevalence", "17.0")]
    report = {r["table_name"]: r for r in refresh(spark, *staged(Raw(spark, health=bad)), root).collect()}
    assert not any(r["written"] for r in report.values())
    assert report["dim_county"]["violations"] > 0
    assert store.latest_version(spark, root) == before_version
    assert snapshot(spark, root) == before
