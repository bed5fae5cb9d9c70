"""Lenient number parsing and exact decimal means.

Landed extracts carry numbers as text with junk mixed in (``NA``, ``1d``,
``12,5``, blanks).  A value counts as a number only when, trimmed of white
space, it is an optional sign, digits with at most one decimal point and an
optional exponent.  Spark's own ``try_cast`` is more permissive (it accepts
``1d``, ``NaN`` and ``Infinity``), so the shape is checked first.

Means that end up in a rounded decimal column are computed exactly: values are
summed as decimals and divided once, which makes the answer independent of
how rows are split across partitions and avoids the double rounding of
``avg(decimal)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space trimmed from both ends of a number: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"

# Digits of rounded values until the width checks have passed.
WIDE_DIGITS = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_number(c: Column | str) -> Column:
    """True when the text is a well-formed number; null input gives false."""
    return F.coalesce(_trimmed(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Parse text as a double; malformed, blank, null or infinite gives null."""
    t = _trimmed(c)
    v = t.try_cast("double")
    finite = (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, v)


def parse_count(c: Column | str) -> Column:
    """Parse a head count: thousands separators dropped, whole numbers only.

    ``'1,234'`` gives 1234 and ``'12.0'`` gives 12; ``'12.5'``, ``'n/a'`` or
    ``'1 234'`` give null.
    """
    v = parse_number(F.translate(_col(c), ",", ""))
    whole = (v == F.floor(v)) & (F.abs(v) <= F.lit(2147483647))
    return F.when(whole, v.cast("long").cast("int"))


def _fixed_or_largest(c: Column, precision: int, scale: int) -> Column:
    """The value as a decimal; one that doesn't fit becomes the largest that does."""
    largest = "9" * (precision - scale)
    kind = f"decimal({precision},{scale})"
    return F.coalesce(
        c.try_cast(kind), F.when(c > 0, F.lit(largest).cast(kind)).when(c < 0, F.lit(f"-{largest}").cast(kind))
    )


def to_fixed(c: Column | str, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and store as a wide decimal.

    The decimal has 24 digits, far more than any declared column, so a value
    that is too large for its column reaches the width checks as it is.
    """
    return _fixed_or_largest(F.round(_col(c), scale), WIDE_DIGITS, scale)


def _summed(whole: Column, part: Column) -> Column:
    """Sums of whole numbers and of the parts from 0 to 1 above them."""
    return F.struct(F.sum(whole.cast("decimal(28,0)")).alias("whole"), F.sum(part.cast("decimal(28,20)")).alias("part"))


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a column of measured values, as whole numbers and parts.

    Values count as they are written, to 20 places; those of 10**17 and more
    are whole numbers anyway.
    """
    v = _col(c)
    written, usual = v.cast("decimal(38,20)"), F.abs(v) < F.lit(1e17)
    whole = F.when(usual, F.floor(written).cast("decimal(28,0)")).otherwise(_fixed_or_largest(v, 28, 0))
    return _summed(whole, F.when(usual, F.pmod(written, F.lit(1))).when(v.isNotNull(), F.lit(0)))


def add_sums(c: Column | str) -> Column:
    """Aggregate: the sum of several results of ``exact_sum``."""
    sums = _col(c)
    carried = F.floor(sums["part"])
    return _summed(sums["whole"] + carried, F.pmod(sums["part"], F.lit(1)))


# Long division of an exact sum ``of`` (whole, part) by n, in steps that each name what the next one
# needs.  Written as SQL, since building so many column objects would take longer than most queries.
_DIVISION = """of -> transform(array(struct(
    of.n AS n, of.whole + floor(of.part) AS whole, pmod(of.part, 1) * {unit} AS part
)), a -> transform(array(struct(
    a.n AS n, a.whole AS whole, CAST(pmod(a.whole, a.n) AS BIGINT) AS rest, a.part AS part
)), b -> transform(array(struct(
    b.n AS n, b.whole AS whole, b.rest AS rest,
    b.rest * {unit} + CAST(floor(b.part) AS BIGINT) AS places, pmod(b.part, 1) AS below
)), c -> transform(array(struct(
    c.n AS n, c.whole AS whole, c.rest AS rest, c.places AS places, c.below AS below, pmod(c.places, c.n) AS left
)), d -> transform(array(
    CAST((d.whole - d.rest) / d.n AS DECIMAL(30, 0)) + (
        CAST((d.places - d.left) / d.n AS DECIMAL(19, 0)) + CASE
            WHEN (2 * d.left = d.n AND d.below = 0) OR (2 * d.left = d.n - 1 AND d.below = 0.5)
            THEN CAST(d.whole >= 0 AS INT)
            ELSE CAST(2 * d.left >= d.n OR (2 * d.left = d.n - 1 AND d.below > 0.5) AS INT)
        END
    ) / {unit}
), mean -> coalesce(
    try_cast(mean AS DECIMAL({digits}, {scale})), CAST(sign(mean) AS INT) * CAST('{largest}' AS DECIMAL({digits}, {scale}))
))[0])[0])[0])[0])[0]"""


def rounded_quotient(total: Column, count: Column, scale: int) -> Column:
    """An exact sum divided by a count and rounded once, half away from zero.

    Long division in whole numbers: no digit is lost before the rounding.
    """
    largest = "9" * (WIDE_DIGITS - scale)
    division = _DIVISION.format(unit=10**scale, digits=WIDE_DIGITS, scale=scale, largest=largest)
    sums = F.struct(total["whole"].alias("whole"), total["part"].alias("part"), F.nullif(count, F.lit(0)).alias("n"))
    mean = F.get(F.call_function("transform", F.array(sums), F.expr(division)), F.lit(0))
    return mean.cast(f"decimal({WIDE_DIGITS},{scale})")


def exact_mean(c: Column | str, scale: int) -> Column:
    """Aggregate: mean of the non-null values, null when there are none.

    The values are summed exactly, so the mean is rounded once, half away
    from zero, however the rows are partitioned.
    """
    return rounded_quotient(exact_sum(c), F.count(_col(c)), scale)


def narrowed(c: Column | str, kind: str) -> Column:
    """The value in a narrower type; one that doesn't fit fails the job."""
    value = _col(c)
    fits = value.isNull() | value.try_cast(kind).isNotNull()
    problem = F.concat(value.cast("string"), F.lit(f" does not fit {kind}"))
    return F.when(fits, value.try_cast(kind)).otherwise(F.raise_error(problem).cast(kind))
