"""What a home costs to pay for, and how homelessness goes with house prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.text import same_text
from countyscope.plans.audits import SHELTERED_ONLY
from countyscope.plans.staging import COUNT_YEAR, crosswalk_rows

#: Monthly instalments of a mortgage.
INSTALMENTS = 360
#: Price changes are taken from this year to the year of the homeless counts.
FIRST_YEAR = 2015


def yearly_prices(county_index: DataFrame) -> DataFrame:
    """Mean price index above 0 per county and year."""
    rows = county_index.where("value > 0 and county_fips is not null and year is not null")
    return rows.groupBy("county_fips", "year").agg(F.avg("value").alias("price"))


def instalment(rate: Column) -> Column:
    """Monthly instalment that repays a loan of 1, at a yearly rate in percent."""
    monthly = rate / 1200
    return monthly / -F.expm1(-INSTALMENTS * F.log1p(monthly))


def mortgage_payment_index(county_index: DataFrame, national: DataFrame) -> DataFrame:
    """House prices and monthly mortgage payments per county, as indexes.

    The payment is that of a 30-year loan over the full price at the year's
    mean mortgage rate.  Both indexes are 100 in the county's first year that
    has a price and a rate.  ``national`` has a row per series and year.
    """
    rates = national.where("measure_name = 'mortgage_rate_30yr' and value > 0").select(
        "year", instalment(F.col("value")).alias("instalment")
    )
    rows = yearly_prices(county_index).join(F.broadcast(rates), "year")
    # A county has a row per year, so its window is small.
    base = F.first(F.struct("year", "price", "instalment")).over(Window.partitionBy("county_fips").orderBy("year"))
    price_index = 100 * (F.col("price") / F.col("base.price"))
    return rows.withColumn("base", base).select(
        "county_fips",
        "year",
        F.col("base.year").alias("base_year"),
        price_index.alias("price_index"),
        (price_index * (F.col("instalment") / F.col("base.instalment"))).alias("payment_index"),
    )


def region_rates(
    counts: DataFrame, crosswalk: DataFrame, population: DataFrame, county_index: DataFrame
) -> DataFrame:
    """Homeless people per 10,000 residents of each region, and how far its house prices rose.

    A region's residents are those of its counties, each by the share of its
    people who live in the region; they are unknown if those of any county
    are.  The price change is the mean of its counties' changes, weighted by
    these people.  Counts of sheltered people only are left out.
    """
    everyone = F.when(~same_text("count_type_flag", SHELTERED_ONLY), F.col("total_homeless_count"))
    regions = counts.groupBy("coc_code").agg(F.max(everyone).alias("homeless"))
    prices = yearly_prices(county_index).groupBy("county_fips").agg(
        *[F.max(F.when(F.col("year") == y, F.col("price"))).alias(name) for y, name in ((FIRST_YEAR, "first"), (COUNT_YEAR, "last"))]
    )
    shares = (
        crosswalk_rows(crosswalk)
        .where("pct > 0 and county_fips is not null")
        .groupBy("coc_code", "county_fips")
        .agg(F.max("pct").alias("pct"))
        .join(population.where(F.col("year") == COUNT_YEAR).select("county_fips", "residents"), "county_fips", "left")
        .join(prices, "county_fips", "left")
    )
    people = F.col("residents") * F.col("pct") / 100
    change = 100 * (F.col("last") / F.col("first") - 1)
    known = F.count(F.lit(1)) == F.count("residents")
    areas = shares.groupBy("coc_code").agg(
        F.when(known, F.sum(people)).alias("residents"),
        F.when(known, F.try_divide(F.sum(people * change), F.sum(F.when(change.isNotNull(), people)))).alias(
            "price_change_pct"
        ),
    )
    rate = 10000 * F.col("homeless") / F.col("residents")
    return regions.join(areas, "coc_code", "left").select(
        "coc_code", "homeless", "residents", rate.alias("homeless_per_10000"), "price_change_pct"
    )


def price_line(rates: DataFrame) -> DataFrame:
    """Least-squares line of homeless people per 10,000 on the price change, as one row.

    ``regions`` (those fitted), ``slope`` and ``standard_error`` (null if the
    price change doesn't vary; the error also below three regions), and the
    means that the line runs through.
    """
    x, y = F.col("price_change_pct"), F.col("homeless_per_10000")
    # Equal changes can differ in their last digits, as they are weighted means.
    varies = F.max(x) - F.min(x) > 1e-9 * (100 + F.max(F.abs(x)))
    sums = rates.where(x.isNotNull() & y.isNotNull()).agg(
        F.count(F.lit(1)).alias("regions"),
        F.avg(x).alias("mean_change"),
        F.avg(y).alias("mean_rate"),
        F.when(varies, F.regr_sxx(y, x)).alias("xx"),
        F.regr_sxy(y, x).alias("xy"),
        F.regr_syy(y, x).alias("yy"),
    )
    slope = F.col("xy") / F.col("xx")
    rest = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when(F.col("regions") > 2, F.sqrt(rest / (F.col("regions") - 2) / F.col("xx")))
    return sums.select("regions", slope.alias("slope"), error.alias("standard_error"), "mean_change", "mean_rate")


def expected_rates(rates: DataFrame, line: DataFrame) -> DataFrame:
    """Add what the line gives for each region's price change (``expected_per_10000``)."""
    fitted = line.first()
    away = F.col("price_change_pct") - F.lit(fitted["mean_change"])
    expected = F.lit(fitted["mean_rate"]) + F.lit(fitted["slope"] or 0.0) * away
    return rates.withColumn("expected_per_10000", expected.cast("double"))
