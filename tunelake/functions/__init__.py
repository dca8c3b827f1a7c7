"""Column expressions shared by the operators; all are built-in Spark functions."""

from tunelake.functions.columns import (
    blank_to_null,
    calendar_parts,
    epoch_ms_to_timestamp,
    has_like_wildcard,
    like_literal_backslash,
    to_int,
    to_number,
    weekday_number,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "has_like_wildcard",
    "like_literal_backslash",
    "to_int",
    "to_number",
    "weekday_number",
]
