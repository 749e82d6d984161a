"""Column expressions and distributed statistics helpers."""

from lavoura.functions.columns import (
    all_of,
    decimal_comma,
    direction_from_sums,
    first_by,
    month_index,
    safe_corr,
    sum0,
    without_sentinel,
)

__all__ = [
    "all_of",
    "decimal_comma",
    "direction_from_sums",
    "first_by",
    "month_index",
    "safe_corr",
    "sum0",
    "without_sentinel",
]
