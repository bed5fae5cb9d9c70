"""Edge cases: each changes one thing in the golden fixture."""

from __future__ import annotations

import glob
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from countyscope.functions import normalize_fips, parse_count, parse_number
from countyscope.functions.numbers import exact_mean, narrowed
from countyscope.operators import normalize_weights
from countyscope.plans import audits, staging, warehouse
from countyscope.sources.sinks import write_report_json
from fixtures import GOLDEN_CROSSWALK, GOLDEN_HEALTH, GOLDEN_PIT, Raw


def build(raw: Raw):
    health = staging.stage_health(raw.places)
    housing = staging.stage_housing(
        staging.annualize_series(raw.series), staging.stage_county_index(raw.hpi_sheet)
    )
    counts = staging.stage_region_counts(raw.pit)
    xw = staging.stage_crosswalk(raw.crosswalk)
    return health, housing, counts, xw, warehouse.build_warehouse(health, housing, counts, xw)


def violations(check, wh):
    return sorted(tuple(r) for r in check(wh).collect())


def test_number_parsing(spark):
    # Junk value spellings as found in delivered extracts.
    values = ["NaN", "N/A", "NA", "null", "1d", "-", "12,5", "", None, " 12.5", "1e1", "1000", "+.5", "1e400"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [None] * 9 + [12.5, 10.0, 1000.0, 0.5, None]


def test_count_parsing(spark):
    values = ["1,234", "12.0", "12.5", "1 234", "n/a", "*", "", None, "3e9"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_count("v")).collect()]
    assert got == [1234, 12, None, None, None, None, None, None, None]


def test_county_code_normalisation(spark):
    df = spark.createDataFrame([("1001",), ("1001.0",), ("01001",), ("123456",), (None,), ("59",)], "c string")
    got = [r[0] for r in df.select(normalize_fips("c")).collect()]
    assert got == ["01001", "01001", "01001", "123456", None, "00059"]


def test_long_code_reported_by_width_check(spark):
    health = GOLDEN_HEALTH + [("2023", "AL", "Long", "123456", "MHLTH", "Crude prevalence", "10.0")]
    *_, wh = build(Raw(spark, health=health))
    found = violations(warehouse.check_width, wh)
    assert ("dim_county", "county_fips", 1) in found
    assert ("fact_mental_health", "county_fips", 1) in found


def test_out_of_range_value_reported(spark):
    health = GOLDEN_HEALTH + [("2021", "AL", "Alpha", "1001", "SLEEP", "Crude prevalence", "1000")]
    *_, wh = build(Raw(spark, health=health))
    assert ("fact_mental_health", "poor_sleep_pct", 1) in violations(warehouse.check_width, wh)


def test_null_state_kept_and_reported(spark):
    health = GOLDEN_HEALTH + [("2023", None, "Nowhere", "2001", "MHLTH", "Crude prevalence", "10.0")]
    *_, wh = build(Raw(spark, health=health))
    assert ("dim_county", "state_abbr", 1) in violations(warehouse.check_not_null, wh)


def test_other_measures_only_and_missing_measure(spark):
    health = [r for r in GOLDEN_HEALTH if r[4] != "SLEEP"] + [
        ("2021", "AL", "Alpha", "1001", "OTHER", "Crude prevalence", "5.0")
    ]
    *_, wh = build(Raw(spark, health=health))
    fact = {(r["county_fips"], r["year"]): r for r in wh.fact_mental_health.collect()}
    assert fact[("01001", 2021)]["poor_mental_health_pct"] is None
    assert fact[("01001", 2021)]["poor_sleep_pct"] is None
    assert all(r["poor_sleep_pct"] is None for r in fact.values())


def test_zero_percentages(spark):
    xw = [(c, f, "0" if c == "TX-600" else p) for c, f, p in GOLDEN_CROSSWALK]
    _, _, _, staged, wh = build(Raw(spark, xw=xw))
    ratios = [r["overlap_ratio"] for r in staged.where("coc_code = 'TX-600'").collect()]
    assert ratios == [None, None, None]
    assert [tuple(r) for r in audits.weight_audit(staged).collect()] == [("TX-600", 0.0)]
    assert ("bridge_coc_county", "overlap_ratio", 3) in violations(warehouse.check_not_null, wh)


@pytest.mark.parametrize("code", ["al-500", "AL-5000", "AL-500 ", "AL-500\n"])
def test_malformed_region_codes_dropped(spark, code):
    rows = [(code, *r[1:]) if r[0] == "AL-500" else r for r in GOLDEN_PIT]
    counts = staging.stage_region_counts(Raw(spark, pit_rows=rows).pit)
    assert counts.where(F.col("coc_name").startswith("Alpha")).count() == 0


def test_duplicates_fail_uniqueness(spark):
    health = GOLDEN_HEALTH + [("2023", "AL", "Alpha County", "1001", "MHLTH", "Crude prevalence", "17.0")]
    xw = GOLDEN_CROSSWALK + [("AL-500", "1001", "50")]
    pit_rows = GOLDEN_PIT + [GOLDEN_PIT[1]]
    *_, wh = build(Raw(spark, health=health, xw=xw, pit_rows=pit_rows))
    found = violations(warehouse.check_unique, wh)
    assert ("dim_county", "01001", 2) in found
    assert ("bridge_coc_county", "AL-500|01001", 2) in found
    assert ("fact_homelessness", "TX-600|2023", 2) in found


def test_exact_mean_avoids_double_rounding(spark):
    df = spark.createDataFrame([(0.01,)] * 10000 + [(0.0,)] * 10001, "v double")
    assert df.agg(exact_mean("v", 2)).first()[0] == Decimal("0.00")
    assert df.agg(exact_mean(F.col("v").cast("decimal(5,2)"), 2)).first()[0] == Decimal("0.00")


def test_ties_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(16.82,), (16.83,)], "v double")
    assert df.agg(exact_mean("v", 2)).first()[0] == Decimal("16.83")
    neg = spark.createDataFrame([(-16.82,), (-16.83,)], "v double")
    assert neg.agg(exact_mean("v", 2)).first()[0] == Decimal("-16.83")


def test_missing_study_year_fails_foreign_key(spark):
    health = [r for r in GOLDEN_HEALTH if r[0] != "2022"]
    *_, wh = build(Raw(spark, health=health))
    found = violations(warehouse.check_foreign_key, wh)
    assert any(t == "fact_housing" and c == "year" and v == "2022" for t, c, v, _ in found)


def test_invalid_observation_date_fails(spark):
    docs = [("MORTGAGE30US", [("junk", "3.0"), ("2022-01-06", "3.0")])]
    with pytest.raises(Exception, match="invalid observation date"):
        staging.annualize_series(Raw(spark, series_docs=docs).series).collect()


def test_value_type_matched_exactly(spark):
    health = GOLDEN_HEALTH + [
        ("2023", "AL", "Alpha", "1001", "MHLTH", "crude prevalence", "90.0"),
        ("2023", "AL", "Alpha", "1001", "MHLTH", "Crude Prevalence ", "90.0"),
    ]
    staged = staging.stage_health(Raw(spark, health=health).places)
    assert staged.count() == 7


def test_repeated_sheet_rows_stay(spark):
    raw = Raw(spark, hpi_rows=[("AL", "Alpha", "1001", "2022", "200.0")] * 2 + [("AL", "Alpha", "1001.0", "2023", "n/a")])
    staged = staging.stage_county_index(raw.hpi_sheet)
    assert [tuple(r) for r in staged.select("county_fips", "year", "value").collect()] == [
        ("01001", 2022, 200.0),
        ("01001", 2022, 200.0),
    ]
    audit = [tuple(r) for r in audits.hpi_placeholder_audit(raw.hpi_sheet).collect()]
    assert audit == [("n/a", 1, 1)]


def test_observations_from_json_text(spark):
    from countyscope.functions import observations_from_json

    docs = spark.createDataFrame(
        [
            ("MORTGAGE30US", '{"observations": [{"date": "2022-01-06", "value": "3.0"}], "units": "pct"}'),
            ("BROKEN", '{"observations": ['),
        ],
        "series_id string, payload string",
    )
    rows = docs.select("series_id", F.inline(observations_from_json("payload"))).collect()
    assert [tuple(r) for r in rows] == [("MORTGAGE30US", "2022-01-06", "3.0")]


def test_oversized_values_are_reported(spark):
    health = GOLDEN_HEALTH + [
        ("2021", "AL", "Alpha", "1001", "MHLTH", "Crude prevalence", "250000"),
        ("2020", "AL", "Alpha", "1001", "SLEEP", "Crude prevalence", "1e20"),
    ]
    *_, wh = build(Raw(spark, health=health))
    fact = {(r["county_fips"], r["year"]): r for r in wh.fact_mental_health.collect()}
    assert fact[("01001", 2021)]["poor_mental_health_pct"] == Decimal("250000.00")
    assert fact[("01001", 2023)]["poor_mental_health_pct"] == Decimal("17.50")
    found = {(r["table_name"], r["column_name"]): r["bad_rows"] for r in warehouse.check_width(wh).collect()}
    assert found[("fact_mental_health", "poor_mental_health_pct")] == 1
    assert found[("fact_mental_health", "poor_sleep_pct")] == 1


def test_tiny_percentages_give_weights_that_add_up(spark):
    rows = spark.createDataFrame([("A", 0.0000004), ("A", 0.0000012)], "g string, pct double")
    weights = [r["w"] for r in normalize_weights(rows, "g", "pct", "w").collect()]
    assert sorted(weights) == pytest.approx([0.25, 0.75])


def test_series_audit_counts_repeats_missing_and_early_dates(spark):
    docs = [("MORTGAGE30US", [("2014-12-25", "3.8"), ("2022-01-06", "."), ("2022-01-06", "3.0"), (None, "4.0")])]
    row = audits.series_observation_audit(Raw(spark, series_docs=docs).series).first()
    assert (row["observations"], row["missing_values"], row["repeated_dates"], row["before_start"]) == (4, 1, 2, 1)
    assert (row["first_date"], row["last_date"]) == ("2014-12-25", "2022-01-06")


def test_means_keep_every_written_digit(spark):
    df = spark.createDataFrame([(1, 12.34499999999999), (2, 5e18), (3, -1.005), (3, 1.0)], "k int, v double")
    found = dict(df.groupBy("k").agg(exact_mean("v", 2)).collect())
    assert found == {1: Decimal("12.34"), 2: Decimal("5000000000000000000.00"), 3: Decimal("0.00")}


def test_report_numbers_are_written_in_full(spark, scratch):
    report = spark.createDataFrame([("AA", 12345678.91, None), ("BB", 0.5, 1e9)], "state string, a double, b double")
    write_report_json(report, f"{scratch}/report", {"state": None})
    lines = sorted(r["value"] for r in spark.read.text(f"{scratch}/report/records").collect())
    assert lines == ['{"state":"AA","a":12345678.91,"b":null}', '{"state":"BB","a":0.50,"b":1000000000.00}']


def test_values_beyond_a_declared_type_fail(spark):
    df = spark.createDataFrame([("123.45",), (None,)], "v string").select(F.col("v").cast("decimal(24,2)").alias("v"))
    assert [r["v"] for r in df.select(narrowed("v", "decimal(5,2)").alias("v")).collect()] == [Decimal("123.45"), None]
    with pytest.raises(Exception, match="does not fit"):
        df.select(narrowed("v", "decimal(4,2)").alias("v")).collect()


def test_revisions_are_exact_at_any_size(spark):
    landings = {"a": (0.1, 0.30000001), "b": (1e20, 3e20), "c": (5.0, 1e20)}
    rows = [(k, 2020, "M", "T", v, day) for k, values in landings.items() for day, v in enumerate(values)]
    schema = "county_fips string, year int, measure_id string, data_value_type string, data_value double, extracted_at int"
    found = audits.health_release_revisions(spark.createDataFrame(rows, schema)).collect()
    assert {r["county_fips"]: r["revision"] for r in found} == {"a": 0.20000001, "b": 2e20, "c": 1e20}
