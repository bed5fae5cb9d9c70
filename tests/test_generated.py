"""Generated inputs: Spark expressions agree with plain-Python models.

Each example is a whole list of inputs checked in one Spark job, so the
number of Spark jobs stays small.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyscope.functions import normalize_fips, parse_count, parse_number
from countyscope.functions.numbers import exact_mean

SHAPE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

number_like = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ ]?\Z"),
    st.sampled_from(["NA", "N/A", "NaN", "null", "-", "1d", "12,5", "", " ", ".", "1e400", "--", "+"]),
    st.text(alphabet="0123456789.,eE+- ", max_size=6),
)


def model_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if not SHAPE.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def model_count(text):
    v = model_number(None if text is None else text.replace(",", ""))
    if v is None or v != math.floor(v) or abs(v) > 2147483647:
        return None
    return int(v)


def model_fips(text):
    if text is None:
        return None
    code = text[:-2] if text.endswith(".0") else text
    return code.rjust(5, "0")


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_like), min_size=1, max_size=150))
def test_number_parsing_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: (r["n"], r["c"]) for r in df.select("i", parse_number("v").alias("n"), parse_count("v").alias("c")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (model_number(v), model_count(v)), v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,7}(\.0)?\Z")), min_size=1, max_size=150))
def test_county_codes_match_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["f"] for r in df.select("i", normalize_fips("v").alias("f")).collect()}
    assert all(got[i] == model_fips(v) for i, v in enumerate(values))


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=4),
            st.decimals(min_value=-1000, max_value=1000, places=3, allow_nan=False, allow_infinity=False),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_exact_mean_rounds_like_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame([(k, float(v)) for k, v in rows], "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(exact_mean("v", 2).alias("m")).collect()}
    groups: dict[int, list[Decimal]] = {}
    for k, v in rows:
        groups.setdefault(k, []).append(Decimal(str(float(v))))
    for k, vals in groups.items():
        want = (sum(vals) / Decimal(len(vals))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[k] == want, (k, vals)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=2, max_size=60))
def test_weights_sum_to_one_per_region(spark, percents):
    from countyscope.operators.allocation import normalize_weights

    rows = [(f"R{i % 3}", float(p)) for i, p in enumerate(percents)]
    df = spark.createDataFrame(rows, "region string, pct double")
    out = normalize_weights(df, "region", "pct", "w")
    sums = out.groupBy("region").agg(F.sum("w").alias("s"), F.sum("pct").alias("p")).collect()
    for r in sums:
        if r["p"] > 0:
            assert abs(r["s"] - 1.0) < 1e-9
        else:
            assert r["s"] is None
