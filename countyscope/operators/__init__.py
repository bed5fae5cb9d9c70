"""Generic DataFrame operators that know nothing about the domain."""

from countyscope.operators.allocation import allocate, keep_known, normalize_weights
from countyscope.operators.keys import with_sequential_id
from countyscope.operators.quality import (
    AbsBelow,
    MaxLength,
    Reference,
    duplicate_keys,
    missing_parents,
    null_counts,
    width_violations,
)
from countyscope.operators.reshape import pivot_mean, resample_annual

__all__ = [
    "AbsBelow",
    "MaxLength",
    "Reference",
    "allocate",
    "duplicate_keys",
    "keep_known",
    "missing_parents",
    "normalize_weights",
    "null_counts",
    "pivot_mean",
    "resample_annual",
    "width_violations",
    "with_sequential_id",
]
