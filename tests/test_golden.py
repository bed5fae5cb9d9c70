"""Golden pipeline: tiny invented extracts with results derived by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from countyscope import jobs
from fixtures import Raw, write_raw


@pytest.fixture(scope="module")
def golden(spark) -> str:
    return write_raw(Raw(spark), tempfile.mkdtemp(prefix="golden-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staged_health(spark, golden):
    df = jobs.stage_health(spark, golden)
    got = rows(df, "county_fips", "year", "measure_id", "data_value")
    assert got == [
        ("00059", 2023, "MHLTH", 15.0),
        ("01001", 2022, "SLEEP", 36.0),
        ("01001", 2023, "MHLTH", 17.0),
        ("01001", 2023, "MHLTH", 18.0),
        ("01003", 2023, "MHLTH", 16.15),
        ("48001", 2023, "MHLTH", 20.0),
        ("48003", 2022, "SLEEP", 33.3),
    ]


def test_staged_housing(spark, golden):
    df = jobs.stage_housing(spark, golden)
    national = rows(df.where("rate_geography_level = 'national'"), "measure_name", "year", "value")
    assert national == [
        ("average_rent", 2022, 360.0),
        ("average_rent", 2023, 395.25),
        ("mortgage_rate_30yr", 2022, 4.0),
        ("mortgage_rate_30yr", 2023, 6.75),
    ]
    county = df.where("rate_geography_level = 'county'")
    assert county.count() == 6
    assert county.where("county_fips IS NULL").count() == 0


def test_staged_counts(spark, golden):
    df = jobs.stage_region_counts(spark, golden)
    got = rows(df, "coc_code", "coc_name", "total_homeless_count", "sheltered_count", "year")
    assert got == [
        ("AL-500", "Alpha–Beta CoC", 1000, 600, 2023),
        ("MO-604a", "Footnote CoC", 50, None, 2023),
        ("TX-600", "Gamma CoC", 400, 400, 2023),
    ]


def test_staged_crosswalk(spark, golden):
    df = jobs.stage_crosswalk(spark, golden)
    got = sorted(
        (r["coc_code"] or "", r["county_fips"], None if r["overlap_ratio"] is None else round(r["overlap_ratio"], 6))
        for r in df.collect()
    )
    third = round(1 / 3, 6)
    assert got == [
        ("", "48001", None),
        ("AL-500", "01001", third),
        ("AL-500", "01003", third),
        ("AL-500", "01999", third),
        ("MO-604", "29095", 1.0),
        ("TX-600", "01003", 0.25),
        ("TX-600", "48001", 0.5),
        ("TX-600", "48003", 0.25),
    ]


def test_dimensions_and_bridge(spark, golden):
    assert rows(jobs.build_dim_county(spark, golden), "county_fips") == [
        ("01001",), ("01003",), ("48001",), ("48003",)
    ]
    assert rows(jobs.build_dim_year(spark, golden), "year") == [(2022,), (2023,)]
    assert rows(jobs.build_dim_coc(spark, golden), "coc_code") == [
        ("AL-500",), ("MO-604a",), ("TX-600",)
    ]
    assert rows(jobs.build_bridge(spark, golden), "coc_code", "county_fips", "overlap_ratio") == [
        ("AL-500", "01001", Decimal("0.3333")),
        ("AL-500", "01003", Decimal("0.3333")),
        ("TX-600", "01003", Decimal("0.2500")),
        ("TX-600", "48001", Decimal("0.5000")),
        ("TX-600", "48003", Decimal("0.2500")),
    ]


def test_facts(spark, golden):
    mh = rows(
        jobs.build_fact_mental_health(spark, golden),
        "county_fips", "year", "poor_mental_health_pct", "poor_sleep_pct",
    )
    assert mh == [
        ("01001", 2022, None, Decimal("36.00")),
        ("01001", 2023, Decimal("17.50"), None),
        ("01003", 2023, Decimal("16.15"), None),
        ("48001", 2023, Decimal("20.00"), None),
        ("48003", 2022, None, Decimal("33.30")),
    ]
    housing = rows(
        jobs.build_fact_housing(spark, golden),
        "county_fips", "year", "housing_price_index", "mortgage_rate_30yr", "average_rent",
    )
    assert housing == [
        ("01001", 2022, Decimal("200.00"), Decimal("4.00"), Decimal("360.00")),
        ("01001", 2023, Decimal("220.00"), Decimal("6.75"), Decimal("395.25")),
        ("01003", 2023, Decimal("301.00"), Decimal("6.75"), Decimal("395.25")),
        ("48003", 2022, Decimal("150.00"), Decimal("4.00"), Decimal("360.00")),
    ]
    homeless = rows(jobs.build_fact_homelessness(spark, golden), "coc_code", "total_homeless_count")
    assert homeless == [("AL-500", 1000), ("MO-604a", 50), ("TX-600", 400)]


def test_allocation(spark, golden):
    got = rows(jobs.county_homelessness(spark, golden), "county_fips", "year", "estimated_homeless_count")
    assert got == [
        ("01001", 2023, Decimal("333.3000")),
        ("01003", 2023, Decimal("433.3000")),
        ("48001", 2023, Decimal("200.0000")),
        ("48003", 2023, Decimal("100.0000")),
    ]


SUMMARY = [
    ("AL", 2022, 1, None, 36.00, 200.00, 4.00, 360.00, None),
    ("AL", 2023, 2, 16.83, None, 260.50, 6.75, 395.25, 766.60),
    ("TX", 2022, 1, None, 33.30, 150.00, 4.00, 360.00, None),
    ("TX", 2023, 1, 20.00, None, None, None, None, 200.00),
]


def test_state_summary(spark, golden):
    got = [tuple(r) for r in jobs.state_summary(spark, golden).collect()]
    assert got == SUMMARY


def test_county_detail(spark, golden):
    got = [
        (r["county_name"], r["year"], r["total_homeless_count"])
        for r in jobs.county_detail(spark, golden).collect()
    ]
    assert got == [
        ("Alpha", 2022, None),
        ("Alpha", 2023, 1000),
        ("Beta", 2023, 1000),
        ("Beta", 2023, 400),
        ("Delta", 2022, None),
    ]


def test_profiles_and_audits(spark, golden):
    prof = {r["table_name"]: r for r in jobs.staging_profile(spark, golden).collect()}
    assert (prof["cdc_places_raw"]["rows"], prof["cdc_places_raw"]["distinct_keys"]) == (7, 5)
    assert prof["cdc_places_raw"]["years"] == "2022,2023"
    assert prof["bridge_coc_county_raw"]["years"] is None
    assert [tuple(r) for r in jobs.health_profile(spark, golden).collect()] == [
        ("MHLTH", 5, 4, 2023, 2023),
        ("SLEEP", 2, 2, 2022, 2022),
    ]
    preview = jobs.county_preview(spark, golden).collect()
    assert len(preview) == 5 and preview[0]["county_fips"] == "00059"
    assert [tuple(r) for r in jobs.housing_profile(spark, golden).collect()] == [
        ("average_rent", "national", 2, 2022, 2023),
        ("housing_price_index", "county", 6, 2021, 2023),
        ("mortgage_rate_30yr", "national", 2, 2022, 2023),
    ]
    assert jobs.weight_audit(spark, golden).count() == 0
    assert tuple(jobs.region_totals(spark, golden).first()) == (3, 2023, 2023, 1450)
    assert rows(jobs.unmatched_regions(spark, golden), "coc_code") == [("MO-604a",)]
    assert tuple(jobs.match_coverage(spark, golden).first()) == (3, 2)
    assert jobs.crosswalk_sample(spark, golden).count() == 6
    assert tuple(jobs.bridge_retention(spark, golden).first()) == (8, 5)
    for check in (jobs.check_unique, jobs.check_foreign_key, jobs.check_not_null, jobs.check_width):
        assert check(spark, golden).count() == 0


def test_state_allocation_reconciliation(spark, golden):
    got = rows(
        jobs.state_allocation_reconciliation(spark, golden),
        "state", "year", "region_total", "county_estimate", "difference",
    )
    assert got == [
        ("AL", 2023, Decimal("1000.0000"), Decimal("766.6000"), Decimal("233.4000")),
        ("MO", 2023, Decimal("50.0000"), None, Decimal("50.0000")),
        ("TX", 2023, Decimal("400.0000"), Decimal("300.0000"), Decimal("100.0000")),
    ]
