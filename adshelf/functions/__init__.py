"""Column expressions shared by the operators. All are built-in Spark SQL functions,
so they run inside whole-stage code generation with no Python in the row path."""

from adshelf.functions.scalar import (
    click_flag,
    has_long_id,
    is_long,
    next_day_label,
    parse_date,
    parse_metric,
    parse_staged_date,
    round_metric,
    untrimmed,
)

__all__ = [
    "click_flag",
    "has_long_id",
    "is_long",
    "next_day_label",
    "parse_date",
    "parse_metric",
    "parse_staged_date",
    "round_metric",
    "untrimmed",
]
