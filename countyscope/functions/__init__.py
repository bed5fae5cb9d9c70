"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it stays inside whole-stage code generation and works
unchanged on batch and streaming DataFrames.
"""

from countyscope.functions.numbers import (
    NUMBER_PATTERN,
    exact_mean,
    exact_sum,
    is_number,
    parse_count,
    parse_number,
    to_fixed,
)
from countyscope.functions.text import (
    REGION_CODE_PATTERN,
    is_region_code,
    is_valid_fips,
    normalize_fips,
    observations_from_json,
    repair_cp1252,
    same_text,
)

__all__ = [
    "NUMBER_PATTERN",
    "REGION_CODE_PATTERN",
    "exact_mean",
    "exact_sum",
    "is_number",
    "is_region_code",
    "is_valid_fips",
    "normalize_fips",
    "observations_from_json",
    "parse_count",
    "parse_number",
    "repair_cp1252",
    "same_text",
    "to_fixed",
]
