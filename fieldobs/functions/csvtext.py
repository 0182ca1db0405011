"""CSV text as column expressions: parse a line by position, and format fields into a line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, null_if_empty

# Reader options shared by every CSV parse here: a doubled quote inside a quoted field stands for one quote, and
# values keep their white space.
CSV_READ_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Options for reading whole files: quoted fields may hold line breaks, which stay as they are, and quoted empty text
# differs from an empty field, which is NULL.
CSV_FILE_OPTIONS = {**CSV_READ_OPTIONS, "multiLine": "true", "lineSep": "\n", "nullValue": "\x00"}

# Writer options: values are not trimmed, quotes are doubled, NULL is an empty field.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def parse_fields(line: str | Column, names: Sequence[str]) -> Column:
    """Parse one CSV record into ``struct<names... string>``, binding fields by position.

    A quoted field may hold commas and doubled quotes; a quote that never closes runs to the end of the text; a
    quote inside an unquoted field is an ordinary character. Fewer fields leave NULLs and surplus fields are
    dropped. Empty fields are NULL.
    """
    ddl = ", ".join(f"`{n}` string" for n in names)
    # A quote that opens a field at the very end leaves it empty.
    whole = F.regexp_replace(col_of(line), '(^|,)"$', "$1")
    parsed = F.from_csv(whole, ddl, CSV_READ_OPTIONS)
    return F.struct(*[null_if_empty(parsed[n]).alias(n) for n in names])


def quote_if_needed(c: str | Column) -> Column:
    """A field as written in a CSV line: quoted, with inner quotes doubled, exactly when it holds a comma, quote or
    line break; NULL becomes an empty field."""
    x = col_of(c)
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.isNull(), F.lit("")).when(x.rlike('[,"\r\n]'), quoted).otherwise(x)


def quote_always(c: str | Column) -> Column:
    """A field in double quotes with inner quotes doubled; NULL becomes an empty field."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')))


def format_line(cols: Sequence[str | Column], always_quote: bool = False) -> Column:
    """Join fields into one CSV line (no line break), quoting as a CSV writer would."""
    q = quote_always if always_quote else quote_if_needed
    return F.concat_ws(",", *[q(c) for c in cols])
