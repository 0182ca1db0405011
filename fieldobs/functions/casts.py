"""Strict conversion of record text to typed values.

Each rule accepts exactly the written forms below, ignoring surrounding white space, and gives NULL for anything
else, so a failed conversion is a non-NULL input with a NULL output. Spark's plain casts are more lenient (``1``
is a boolean, ``2024`` a timestamp, ``NaN`` a double), so each rule checks the text's form first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import col_of, strip_ws

# Accepted forms: a date, or a date with hours and minutes and optional seconds (read as UTC).
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
# An optional sign and ASCII digits.
INTEGER_FORM = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def timestamp_of_stripped(t: Column) -> Column:
    """Timestamp of already-stripped date or date-time text, read as UTC whatever the session's time zone.

    The accepted forms are completed to ``yyyy-MM-dd HH:mm:ss`` with an explicit ``Z`` offset, so the parse
    never consults the session zone; impossible dates (February 30th) give NULL.
    """
    full = (
        F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00Z")))
        .when(F.length(t) == 16, F.concat(t, F.lit(":00Z")))
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(DATE_FORM), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ssX")))


def long_of_stripped(t: Column) -> Column:
    return F.when(t.rlike(INTEGER_FORM), t.try_cast("bigint"))


def double_of_stripped(t: Column) -> Column:
    return F.when(t.rlike(DECIMAL_FORM), t.try_cast("double"))


def boolean_of_stripped(t: Column) -> Column:
    low = F.lower(t)
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def utc_timestamp(year: int, month: int, day: int) -> Column:
    """Midnight UTC of a calendar date, as a timestamp literal independent of the session's time zone."""
    return F.make_timestamp(F.lit(year), F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def cast_stripped(t: Column, data_type: T.DataType) -> Column:
    """Typed value of text whose surrounding white space is already removed; NULL when it does not convert."""
    if isinstance(data_type, T.StringType):
        return t
    if isinstance(data_type, T.TimestampType):
        return timestamp_of_stripped(t)
    if isinstance(data_type, T.LongType):
        return long_of_stripped(t)
    if isinstance(data_type, T.DoubleType):
        return double_of_stripped(t)
    if isinstance(data_type, T.BooleanType):
        return boolean_of_stripped(t)
    raise ValueError(f"no cast rule for {data_type.simpleString()}")


def cast_strict(c: str | Column, data_type: T.DataType) -> Column:
    """Typed value of a text column by the rule for ``data_type``; NULL when it does not convert."""
    if isinstance(data_type, T.StringType):
        return col_of(c)
    return cast_stripped(strip_ws(col_of(c)), data_type)
