"""Payments and regional rates against plain-Python versions; rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from countyscope.plans import affordability

INDEX = "county_fips string, year int, value double"


def test_payments_repay_the_loan_and_start_at_100(spark):
    prices = [("01001", 2019, 80.0), ("01001", 2020, 90.0), ("01001", 2020, 110.0), ("01001", 2021, 150.0), ("01001", 2022, 120.0)]
    prices += [("01003", 2021, 7.0), ("01003", 2021, 0.0), (None, 2021, 5.0), ("01005", 2019, 3.0), ("01001", None, 9.0)]
    rates = [("mortgage_rate_30yr", 2020, 3.0), ("mortgage_rate_30yr", 2021, 6.0), ("mortgage_rate_30yr", 2022, 3.0)]
    rates += [("mortgage_rate_30yr", 2019, 0.0), ("average_rent", 2019, 4.0)]
    found = affordability.mortgage_payment_index(
        spark.createDataFrame(prices, INDEX), spark.createDataFrame(rates, "measure_name string, year int, value double")
    )

    def repaid(rate: float) -> float:
        """The instalment that leaves no debt, since debt falls in proportion to it."""
        debt, paid = 1.0, 0.0
        for _ in range(360):
            debt, paid = debt * (1 + rate / 1200), paid * (1 + rate / 1200) + 1
        return debt / paid

    rows = {(r["county_fips"], r["year"]): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        ("01001", 2020): (2020, 100.0, 100.0),
        ("01001", 2021): (2020, 150.0, pytest.approx(150 * repaid(6.0) / repaid(3.0))),
        ("01001", 2022): (2020, pytest.approx(120.0), pytest.approx(120.0)),
        ("01003", 2021): (2021, 100.0, 100.0),
    }


def region_inputs(spark, changes: list[float]):
    """Regions of one county each, with the given price changes, and a few odd ones."""
    names = [f"AL-{k:03d}" for k in range(len(changes))]
    counts = [(name, None, 10 * k * k + 5) for k, name in enumerate(names)]
    counts += [(names[0], "Sheltered-Only Count", 999), (names[0], None, 1), ("AL-900", "Sheltered-Only Count", 7), ("AL-901", None, 8)]
    counties = [f"{k:05d}" for k in range(len(changes))]
    shares = [(name, county, "50") for name, county in zip(names, counties)]
    shares += [(names[0], counties[0], "20"), ("AL-900", counties[1], "100"), ("AL-900", counties[2], "25"), ("AL-901", "77777", "1")]
    shares += [("AL-901", counties[0], "9"), (names[1], counties[2], "0"), (None, counties[0], "3")]
    people = [(county, 2023, 1000 * (k + 1)) for k, county in enumerate(counties)] + [(counties[0], 2022, 5)]
    prices = [(county, 2015, 50.0) for county in counties] + [(c, 2023, 50 * (1 + x / 100)) for c, x in zip(counties, changes)]
    return affordability.region_rates(
        spark.createDataFrame(counts, "coc_code string, count_type_flag string, total_homeless_count int"),
        spark.createDataFrame(shares, "coc_number string, county_fips string, pct_cnty_pop_coc string"),
        spark.createDataFrame(people, "county_fips string, year int, residents bigint"),
        spark.createDataFrame(prices, INDEX),
    )


def test_regional_rates_follow_the_line(spark):
    changes = [10.0, 25.0, 70.0, 40.0, 90.0]
    rates = region_inputs(spark, changes).cache()
    line = affordability.price_line(rates)
    found = {r["coc_code"]: r for r in affordability.expected_rates(rates, line).collect()}
    y = [10000 * (10 * k * k + 5) / (500 * (k + 1)) for k in range(5)]
    (slope, start), cov = np.polyfit(changes, y, 1, cov=True)
    for k, change in enumerate(changes):
        r = found[f"AL-{k:03d}"]
        assert (r["homeless"], r["residents"]) == (10 * k * k + 5, 500 * (k + 1))
        assert r["homeless_per_10000"] == pytest.approx(y[k]) and r["price_change_pct"] == pytest.approx(change)
        assert r["expected_per_10000"] == pytest.approx(start + slope * change)
    fitted = line.first()
    assert (fitted["regions"], fitted["slope"]) == (5, pytest.approx(slope))
    assert fitted["standard_error"] == pytest.approx(cov[0, 0] ** 0.5)
    # Only sheltered people were counted: no rate, but a price change weighted by people.
    sheltered = found["AL-900"]
    assert sheltered["homeless"] is None and sheltered["homeless_per_10000"] is None
    assert sheltered["price_change_pct"] == pytest.approx((2000 * 25 + 750 * 70) / 2750)
    assert sheltered["expected_per_10000"] == pytest.approx(start + slope * sheltered["price_change_pct"])
    # One county's residents are unknown.
    assert tuple(found["AL-901"]) == ("AL-901", 8, None, None, None, None)


def test_equal_price_changes_give_the_mean_rate(spark):
    rates = region_inputs(spark, [30.0, 30.0, 30.0]).cache()
    line = affordability.price_line(rates)
    known = [r["homeless_per_10000"] for r in rates.collect() if r["homeless_per_10000"] is not None]
    expected = {r["expected_per_10000"] for r in affordability.expected_rates(rates, line).collect()} - {None}
    assert line.first()["slope"] is None and all(e == pytest.approx(np.mean(known)) for e in expected)
    nothing = rates.limit(0)
    assert affordability.expected_rates(nothing, affordability.price_line(nothing)).count() == 0
