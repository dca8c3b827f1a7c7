"""Scalar column expressions.

Everything here composes built-in ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def blank_to_null(c: Column | str) -> Column:
    """Text that is empty or only white space (spaces, tabs, line breaks) becomes null."""
    c = _c(c)
    return F.when(~c.rlike(r"^\s*$"), c)


def to_int(c: Column | str) -> Column:
    """Decimal text as an integer; empty or non-numeric text gives null instead of an error."""
    return _c(c).try_cast(T.IntegerType())


def to_number(c: Column | str, data_type: T.DataType) -> Column:
    """Convert text to a numeric type; integral types also accept a float's integer value.

    Only decimal notation counts as a number: ``7f``, ``0x1`` and ``NaN`` give null.
    """
    c = F.when(_c(c).rlike(NUMBER), _c(c))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.coalesce(c.try_cast(data_type), c.try_cast(T.DoubleType()).try_cast(data_type))
    return c.try_cast(data_type)


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_c(c))


# Weekday numbering conventions: Monday 0 .. Sunday 6, Sunday 0 .. Saturday 6,
# and Sunday 1 .. Saturday 7.
WEEKDAY_CONVENTIONS = ("mon0", "sun0", "sun1")


def weekday_number(ts: Column | str, convention: str = "mon0") -> Column:
    ts = _c(ts)
    if convention == "mon0":
        return F.weekday(ts)
    if convention == "sun0":
        return F.dayofweek(ts) - 1
    if convention == "sun1":
        return F.dayofweek(ts)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(ts: Column | str, convention: str = "mon0") -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp, as ints.

    The ISO week sits beside the calendar year, so 2018-12-31 is week 1 of year 2018.
    """
    ts = _c(ts)
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday_number(ts, convention).cast("int").alias("weekday"),
    ]


def has_like_wildcard(c: Column | str) -> Column:
    """True when the text contains a LIKE wildcard ('%' or '_')."""
    c = _c(c)
    return (F.instr(c, "%") > 0) | (F.instr(c, "_") > 0)


def like_literal_backslash(c: Column | str) -> Column:
    """Rewrite a value so that, used as a LIKE pattern, only '%' and '_' are special.

    Spark's LIKE treats backslash as its escape character; doubling each backslash makes
    it match itself, so catalogue text such as a title ending in a backslash stays valid.
    """
    return F.regexp_replace(_c(c), r"\\", r"\\\\")
