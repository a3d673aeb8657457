"""Column expressions shared by the operators (all built-in Spark SQL)."""

from clickpulse.functions.parsing import (
    blank_to_null,
    category_root,
    count_text_value,
    event_timestamp,
    parse_long,
    parse_price,
)

__all__ = [
    "blank_to_null",
    "category_root",
    "count_text_value",
    "event_timestamp",
    "parse_long",
    "parse_price",
]
