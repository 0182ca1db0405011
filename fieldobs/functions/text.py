"""Text helpers: the null rule and Unicode-aware stripping, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character as Python's str.isspace() sees it: ASCII tab to carriage return, the file, group,
# record and unit separators, next-line, and every Unicode space, line and paragraph separator.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

# The same characters listed out, for trimming without a regular expression.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c: str | Column) -> Column:
    """Empty text and NULL are alike: both become NULL. Other values, white space included, are kept."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included (as Python's str.strip())."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def strip_bom_cr(c: str | Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return from a line."""
    return F.regexp_replace(F.regexp_replace(col_of(c), "^﻿", ""), "\r$", "")


def drop_trailing_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return, as left by files with CRLF line ends."""
    return F.regexp_replace(col_of(c), "\r$", "")
