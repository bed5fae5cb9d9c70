"""Estimates that go beyond the delivered figures: regressions and filled gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.operators.panel import by_group, period_effects, period_moments
from countyscope.plans.warehouse import HEALTH_MEASURES, county_rows
from countyscope.sources import store

#: Counties are dealt into so many folds; each is estimated by what the others show.
FOLDS = 5


def yearly_measures(health: DataFrame) -> DataFrame:
    """Mean percentage per measure, county and year, of staged county rows from 0 to 100."""
    rows = county_rows(health).where(
        F.col("measure_id").isin(list(HEALTH_MEASURES)) & F.col("county_fips").isNotNull() & F.col("data_value").between(0, 100)
    )
    return rows.groupBy("measure_id", "county_fips", "year").agg(F.avg("data_value").alias("actual"))


def housing_health_regression(health: DataFrame, county_index: DataFrame) -> DataFrame:
    """How far health outcomes move with house prices within a county.

    Least squares of each measure on the logarithm of the price index, with
    one effect per county and one per year, so that lasting differences
    between counties and nationwide changes don't count.  Standard errors are
    clustered by county.  Both are null if no price moves beyond those effects.
    """
    spark = health.sparkSession
    prices = (
        county_index.where("value > 0 and county_fips is not null")
        .groupBy("county_fips", "year")
        .agg(F.log(F.avg("value")).alias("price"))
    )
    panel = yearly_measures(health).join(prices, ["county_fips", "year"]).withColumnRenamed("actual", "outcome")
    panel = store.materialize(panel, "price-panel")
    moments = period_moments(panel, ["measure_id"], "county_fips", "year", ["price", "outcome"]).collect()
    effects = [
        (measure, year, *effect)
        for (measure,), rows in by_group(moments, ["measure_id"]).items()
        for year, effect in period_effects(rows, "year", ["price", "outcome"]).items()
    ]
    years = spark.createDataFrame(effects, "measure_id string, year int, price_effect double, outcome_effect double")

    # What neither effect explains: differences to the county's mean, after taking out the years.
    rest = panel.join(F.broadcast(years), ["measure_id", "year"]).select(
        "measure_id",
        "county_fips",
        (F.col("price") - F.col("price_effect")).alias("x"),
        (F.col("outcome") - F.col("outcome_effect")).alias("y"),
    )
    x, y = F.col("row.x") - F.col("mean_x"), F.col("row.y") - F.col("mean_y")
    counties = (
        rest.groupBy("measure_id", "county_fips")
        .agg(F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), F.collect_list(F.struct("x", "y")).alias("rows"))
        .withColumn("row", F.explode("rows"))
        .groupBy("measure_id", "county_fips")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.sum(F.pow("row.x", F.lit(2))).alias("size"))
    )
    totals = counties.groupBy("measure_id").agg(
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("counties"),
        F.when(F.sum("xx") > 1e-18 * F.sum("size"), F.sum("xx")).alias("all_xx"),
        F.sum("xy").alias("all_xy"),
    )
    totals = totals.withColumn("coefficient", F.col("all_xy") / F.col("all_xx"))
    # A county's sum of price rest times residual.
    score = F.col("xy") - F.col("coefficient") * F.col("xx")
    errors = (
        counties.join(F.broadcast(totals.select("measure_id", "coefficient", "all_xx")), "measure_id")
        .groupBy("measure_id")
        .agg((F.sqrt(F.sum(score * score)) / F.first("all_xx")).alias("standard_error"))
    )
    outcomes = spark.createDataFrame(list(HEALTH_MEASURES.items()), "measure_id string, outcome string")
    return outcomes.join(totals, "measure_id", "left").join(errors, "measure_id", "left").select(
        "outcome",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("observations", "counties")],
        "coefficient",
        "standard_error",
    )


def fill_measures(health: DataFrame, dim_county: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Known and estimated percentages for every county, year and measure.

    An estimate is the county's level in its other years, moved by the
    nationwide change between the years.  The changes are learned from the
    counties of other folds, so that an estimate never draws on the figure
    that it stands for; comparing the two shows how good estimates are.  A
    county without other years gets the level of all other counties.

    Returns ``county_fips``, ``year``, ``measure_id``, ``actual`` (null if not
    delivered) and ``estimate`` (from 0 to 100; null only if the measure has
    no other figure at all).
    """
    spark = health.sparkSession
    fold = F.pmod(F.xxhash64("county_fips"), F.lit(FOLDS)).cast("int").alias("fold")
    known = store.materialize(yearly_measures(health).select("*", fold), "yearly-measures")
    moments = by_group(
        period_moments(known, ["measure_id", "fold"], "county_fips", "year", ["actual"]).collect(), ["measure_id", "fold"]
    )
    effects = []
    for measure in HEALTH_MEASURES:
        for k in range(FOLDS):
            others = [r for (m, f), rows in moments.items() if m == measure and f != k for r in rows]
            effects += [(measure, k, year, *e) for year, e in period_effects(others, "year", ["actual"]).items()]
    changes = F.broadcast(spark.createDataFrame(effects, "measure_id string, fold int, year int, change double"))
    change = F.coalesce("change", F.lit(0.0))

    at = ["measure_id", "fold", "year"]
    level = known.join(changes, at, "left").withColumn("level", F.col("actual") - change)
    counties = level.groupBy("measure_id", "county_fips").agg(F.sum("level").alias("own"), F.count(F.lit(1)).alias("n"))
    # The level of all counties, as each fold's changes see it.
    yearly = known.groupBy("measure_id", "year").agg(F.sum("actual").alias("sum"), F.count(F.lit(1)).alias("n"))
    overall = (
        yearly.withColumn("fold", F.explode(F.lit(list(range(FOLDS)))))
        .join(changes, at, "left")
        .groupBy("measure_id", "fold")
        .agg(F.sum(F.col("sum") - F.col("n") * change).alias("all"), F.sum("n").alias("all_n"))
    )

    codes = dim_county.where("county_fips is not null").select("county_fips").distinct()
    years = [r["year"] for r in dim_year.where("year is not null").distinct().collect()]
    grid = codes.select("county_fips", F.explode(F.lit(years)).alias("year"))
    grid = grid.select("*", F.explode(F.lit(list(HEALTH_MEASURES))).alias("measure_id"), fold)
    rows = (
        grid.join(known.drop("fold"), ["measure_id", "county_fips", "year"], "left")
        .join(counties, ["measure_id", "county_fips"], "left")
        .join(F.broadcast(overall), ["measure_id", "fold"], "left")
        .join(changes, at, "left")
    )
    own, n = F.coalesce("own", F.lit(0.0)), F.coalesce("n", F.lit(0))
    is_known = F.col("actual").isNotNull()
    other_years = F.try_divide(own - F.when(is_known, F.col("actual") - change).otherwise(0.0), n - is_known.cast("int"))
    other_counties = F.try_divide(F.col("all") - own, F.col("all_n") - n)
    estimate = F.coalesce(F.when(n > is_known.cast("int"), other_years), other_counties) + change
    # Rounded, since sums of doubles differ in their last digits from run to run.
    within = F.when(estimate < 0, 0.0).when(estimate > 100, 100.0).otherwise(F.round(estimate, 6))
    return rows.select("county_fips", "year", "measure_id", "actual", within.alias("estimate"))
