"""Scalar column expressions built only from Spark's built-in functions, so
they stay inside whole-stage code generation and never raise under ANSI mode.
"""

from starloom.functions.columns import (
    hyphen_count,
    model_category,
    model_name,
    normalize_name,
    parse_whole_number,
    revenue_decimal,
    revenue_per_unit,
    safe_ratio,
    sale_date,
)
from starloom.functions.time import (
    instant_of_date,
    month_label,
    utc_date,
    utc_month_start,
    utc_year,
)

__all__ = [
    "hyphen_count", "model_category", "model_name", "normalize_name",
    "parse_whole_number", "revenue_decimal", "revenue_per_unit", "safe_ratio",
    "sale_date", "instant_of_date", "month_label", "utc_date",
    "utc_month_start", "utc_year",
]
