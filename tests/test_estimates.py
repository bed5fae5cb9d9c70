"""Panel regressions and filled gaps against dense solutions, on made-up panels."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from countyscope.plans import estimates

HEALTH = "county_fips string, county_name string, state_abbr string, year int, measure_id string, data_value double"
PRICES = "county_fips string, year int, value double"


@pytest.fixture(scope="module")
def panel():
    """Counties with a level, years with a trend, prices that matter; a third of the figures is missing."""
    rng = random.Random(8)
    health, prices = [], []
    for k in range(40):
        code, level, base = f"{k:05d}", rng.uniform(10, 25), rng.uniform(80, 300)
        for year in range(2012, 2024):
            price = base * math.exp(0.04 * (year - 2012) + rng.gauss(0, 0.1))
            if rng.random() < 0.8:
                prices.append((code, year, price))
            for measure, effect in (("MHLTH", 2.0), ("SLEEP", -1.0)):
                if rng.random() < (0.9 if k % 3 or year > 2017 else 0.2):
                    value = level + 0.4 * (year - 2012) + effect * math.log(price / base) + rng.gauss(0, 0.2)
                    health += [(code, "n", "AA", year, measure, value)] * rng.randint(1, 2)
    odd = [
        ("00001", "n", None, 2015, "MHLTH", 101.0), ("00001", "n", "US", 2015, "MHLTH", 50.0),
        (None, "n", "AA", 2015, "MHLTH", 9.0), ("00001", "n", "AA", 2015, "OTHER", 9.0), ("99999", "n", None, 2016, "SLEEP", 30.0),
    ]
    return health + odd, prices + [("00001", 2015, -5.0), ("00002", 2015, None), (None, 2015, 3.0)]


def means(health: list[tuple]) -> dict[tuple, float]:
    values: dict[tuple, list[float]] = {}
    for code, _, state, year, measure, value in health:
        if code and state != "US" and measure in ("MHLTH", "SLEEP") and 0 <= value <= 100:
            values.setdefault((measure, code, year), []).append(value)
    return {key: sum(v) / len(v) for key, v in values.items()}


def test_regression_equals_dense_least_squares(spark, panel):
    health, prices = panel
    found = estimates.housing_health_regression(spark.createDataFrame(health, HEALTH), spark.createDataFrame(prices, PRICES))
    found = {r["outcome"]: r for r in found.collect()}
    known = {(code, year): value for code, year, value in prices if code and value and value > 0}
    for measure, name in (("MHLTH", "poor_mental_health_pct"), ("SLEEP", "poor_sleep_pct")):
        rows = [(c, y, math.log(known[c, y]), v) for (m, c, y), v in means(health).items() if m == measure and (c, y) in known]
        codes, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
        county = np.array([codes.index(r[0]) for r in rows])
        effects = np.hstack([np.eye(len(codes))[county], np.eye(len(years))[[years.index(r[1]) for r in rows]]])
        x, y = (np.array([r[k] for r in rows]) for k in (2, 3))
        x, y = (v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0] for v in (x, y))
        slope = x @ y / (x @ x)
        error = math.sqrt((np.bincount(county, x * (y - slope * x)) ** 2).sum()) / (x @ x)
        got = found[name]
        assert (got["observations"], got["counties"]) == (len(rows), len(codes))
        assert got["coefficient"] == pytest.approx(slope, rel=1e-9) and got["standard_error"] == pytest.approx(error, rel=1e-9)


def test_regression_without_price_changes_has_no_coefficient(spark, panel):
    health = spark.createDataFrame(panel[0], HEALTH)
    steady = spark.createDataFrame([(f"{k:05d}", year, 90.0 + k) for k in range(40) for year in range(2012, 2024)], PRICES)
    for prices, some in ((steady, True), (steady.where("false"), False)):
        rows = estimates.housing_health_regression(health, prices).collect()
        assert len(rows) == 2 and all((r["observations"] > 0) == some and r["coefficient"] is None for r in rows)
        assert all(r["standard_error"] is None for r in rows)


def filled(spark, health: list[tuple]) -> dict[tuple, tuple]:
    codes = spark.createDataFrame([(c,) for c in {r[0] for r in health} | {"77777", None}], "county_fips string")
    years = spark.createDataFrame([(y,) for y in range(2011, 2025)], "year int")
    rows = estimates.fill_measures(spark.createDataFrame(health, HEALTH), codes, years).collect()
    out = {(r["measure_id"], r["county_fips"], r["year"]): (r["actual"], r["estimate"]) for r in rows}
    assert len(out) == len(rows) == 2 * 14 * (len({r[0] for r in health if r[0]} | {"77777"}))
    return out


def test_estimates_beat_the_counties_own_means_and_never_see_their_own_figure(spark, panel):
    health = panel[0]
    found, known = filled(spark, health), means(health)
    assert {key: pytest.approx(actual) for key, (actual, _) in found.items() if actual is not None} == known
    assert all(estimate is not None and 0 <= estimate <= 100 for _, estimate in found.values())
    for measure in ("MHLTH", "SLEEP"):
        errors, plain = [], []
        for (m, code, year), value in known.items():
            others = [v for (n, c, y), v in known.items() if (n, c) == (measure, code) and y != year]
            if m == measure and others:
                errors.append(abs(found[m, code, year][1] - value))
                plain.append(abs(sum(others) / len(others) - value))
        assert np.median(errors) < 0.6 * np.median(plain)
    for key in (("MHLTH", "00004", 2020), ("SLEEP", "99999", 2016)):
        changed = [(*r[:5], 77.0) if (r[4], r[0], r[3]) == key else r for r in health]
        assert filled(spark, changed)[key] == (77.0, found[key][1])


def test_a_single_figure_fills_all_rows_but_its_own(spark):
    found = filled(spark, [("00001", "n", "AA", 2015, "MHLTH", 20.0)])
    assert found["MHLTH", "00001", 2015] == (20.0, None)
    assert {estimate for key, (_, estimate) in found.items() if key[0] == "MHLTH" and key != ("MHLTH", "00001", 2015)} == {20.0}
    assert {estimate for key, (_, estimate) in found.items() if key[0] == "SLEEP"} == {None}
