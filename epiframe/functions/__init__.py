"""Column expressions shared by the operators."""

from epiframe.functions.columns import (
    DATE_FORMAT,
    coerce_date,
    inf_to_null,
    is_missing_token,
    nan_to_null,
    not_after_day,
    parse_number,
    rate_per,
    ratio_ieee,
    round_half_even,
)

__all__ = [
    "DATE_FORMAT",
    "coerce_date",
    "inf_to_null",
    "is_missing_token",
    "nan_to_null",
    "not_after_day",
    "parse_number",
    "rate_per",
    "ratio_ieee",
    "round_half_even",
]
