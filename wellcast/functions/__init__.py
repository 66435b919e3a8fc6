"""Column expressions shared by the operators (all built-in Spark functions)."""

from wellcast.functions.columns import (
    MONTH_ABBREVIATIONS,
    MONTH_NAMES,
    month_abbreviation,
    month_code,
    nan_to_null,
    pearson,
    round_half_even,
    strip_edges,
    strip_whitespace,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "MONTH_NAMES",
    "month_abbreviation",
    "month_code",
    "nan_to_null",
    "pearson",
    "round_half_even",
    "strip_edges",
    "strip_whitespace",
]
