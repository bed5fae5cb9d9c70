"""The conforming load against a plain-Python version, and what a failed load leaves behind."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.plans import conforming, warehouse
from countyscope.plans.refresh import read_warehouse
from countyscope.sources import store

CHECKS = (warehouse.check_unique, warehouse.check_not_null, warehouse.check_foreign_key, warehouse.check_width)
LIMITS = {
    "dim_county": {"county_fips": 5, "county_name": 100, "state_abbr": 2},
    "dim_coc": {"coc_code": 10, "coc_name": 150},
    "bridge_coc_county": {"coc_code": 10, "county_fips": 5},
    "fact_mental_health": {"county_fips": 5, "data_value_type": 30},
    "fact_housing": {"county_fips": 5, "rate_geography_level": 10},
    "fact_homelessness": {"coc_code": 10},
}
BELOW = {
    "overlap_ratio": 10, "poor_mental_health_pct": 1000, "poor_sleep_pct": 1000, "mortgage_rate_30yr": 1000,
    "housing_price_index": 10**8, "average_rent": 10**8,
}


def plain_load(tables: dict[str, list[dict]], given: dict[str, Counter]) -> tuple[dict, dict]:
    """Rows that stay, and per table the counts of rows that leave, step by step."""
    kept, counts = {}, {}
    for name, rows in tables.items():
        def is_bad(row: dict) -> bool:
            wide = [c for c, n in LIMITS.get(name, {}).items() if row[c] is not None and len(row[c]) > n]
            large = [c for c, v in row.items() if c in BELOW and v is not None and abs(v) >= BELOW[c]]
            return bool(wide or large or [c for c in warehouse.REQUIRED[name] if row[c] is None])

        good = [row for row in rows if not is_bad(row)]
        times = given.get(name) or Counter(tuple(row.values()) for row in good)
        best: dict[tuple, tuple] = {}
        for row in good:
            key = tuple(row[c] for c in warehouse.UNIQUE_KEYS[name])
            rank = (-times[tuple(row.values())], *[(v is None, v) for v in row.values()])
            if key not in best or rank < best[key][0]:
                best[key] = (rank, row)
        single = [row for _, row in best.values()]
        stay = [
            row
            for row in single
            if all(
                row[c] is None or row[c] in {p[k] for p in kept[parent]}
                for child, c, parent, k in warehouse.FOREIGN_KEYS
                if child == name
            )
        ]
        kept[name] = stay
        counts[name] = (len(rows), len(rows) - len(good), len(good) - len(single), len(single) - len(stay), len(stay))
    return kept, counts


@pytest.fixture(scope="module")
def report(spark, odd_dir):
    return {r["table_name"]: tuple(r)[1:] for r in jobs.publish_conforming_warehouse(spark, odd_dir).collect()}


def test_every_built_row_is_published_or_set_aside(spark, odd_dir, report):
    p = jobs.Pipeline(spark, odd_dir)
    tables = {name: [r.asDict() for r in df.collect()] for name, df in p.warehouse.tables().items()}
    named = p.health.where("state_abbr is null or state_abbr <> 'US'").select("county_fips", "county_name", "state_abbr")
    given = {
        "dim_county": Counter(tuple(r) for r in named.collect()),
        "dim_coc": Counter(tuple(r) for r in p.counts.select("coc_code", "coc_name").collect()),
    }
    kept, counts = plain_load(tables, given)
    assert report == counts
    root = jobs.warehouse_root(spark, odd_dir)
    stored = read_warehouse(spark, root)
    for name, df in stored.tables().items():
        found = Counter(tuple(r[c] for c in tables[name][0]) for r in df.collect())
        assert found == Counter(tuple(row.values()) for row in kept[name]), name
        if "id" in df.columns:
            assert sorted(r["id"] for r in df.select("id").collect()) == list(range(1, df.count() + 1))
    assert all(check(stored).count() == 0 for check in CHECKS)

    aside = spark.read.parquet(f"{root}/{store.latest_version(spark, root)}/{conforming.SET_ASIDE}").collect()
    gone = Counter()
    for r in aside:
        gone[r["table_name"]] += r["copies"]
        assert set(r["columns"]) <= set(json.loads(r["row"])) and r["columns"]
    assert gone == Counter({name: sum(c[1:4]) for name, c in counts.items() if sum(c[1:4])})


def test_the_stored_report_equals_the_report_of_the_published_tables(spark, odd_dir, report):
    full = jobs.warehouse_state_report(spark, odd_dir)
    rows = full.collect()
    assert rows and None not in {r["state"] for r in rows}
    assert rows == sorted(rows, key=lambda r: (r["state"], r["year"]))
    state, year = rows[-1]["state"], rows[-1]["year"]
    only = jobs.warehouse_state_report(spark, odd_dir, state.lower(), str(year)).collect()
    assert only == [r for r in rows if (r["state"], r["year"]) == (state, year)]
    with pytest.raises(ValueError):
        jobs.warehouse_state_report(spark, odd_dir, "Texas")


def test_a_failed_load_leaves_the_old_warehouse(spark, odd_dir, report, monkeypatch):
    root = jobs.warehouse_root(spark, odd_dir)
    before = store.latest_version(spark, root)
    lose_rows = conforming.conform

    def losing(tables):
        found = lose_rows(tables)
        found.warehouse.fact_housing = found.warehouse.fact_housing.where(F.lit(False))
        return found

    monkeypatch.setattr(conforming, "conform", losing)
    with pytest.raises(RuntimeError, match="fact_housing"):
        jobs.publish_conforming_warehouse(spark, odd_dir)
    assert store.latest_version(spark, root) == before
