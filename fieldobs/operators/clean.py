"""Cleaning and typing of observation records.

The chain is: conform the columns to the record, apply the null rule, recover missing coordinates from the
place name, then convert text to typed values. Every step is a projection, so the whole chain runs inside one
stage with no shuffle, and Catalyst prunes any column a later step does not need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import cast_stripped
from ..functions.location import backfill_stages
from ..functions.text import null_if_empty, strip_ws
from ..schema import CAST_COLUMNS, RECORD_COLUMNS, TYPED_TYPES


def conform_schema(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Fit records of any column set to ``columns`` in order, as text.

    A column that is not listed is dropped (unless named in ``keep``, which is carried after the record); a
    listed column the input lacks is NULL; empty text becomes NULL; other values are unchanged.
    """
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(null_if_empty(F.col(f"`{c}`").cast("string")).alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return df.select(*out, *[F.col(f"`{k}`") for k in keep])


def backfill_coords(df: DataFrame) -> DataFrame:
    """Recover missing coordinates from the place name; values stay text.

    Expects the null rule to have been applied. All three outputs come from one projection, so the coordinates
    are parsed from the name as it was before it lost its suffix.
    """
    stages = backfill_stages("locName", "lat", "lng")
    out = df
    for stage in stages:
        out = out.withColumns(stage)
    return out.drop(*[c for stage in stages[:-1] for c in stage])


def _to_convert(types: Mapping[str, T.DataType]) -> list[str]:
    return [c for c, t in types.items() if not isinstance(t, T.StringType)]


def with_converted(df: DataFrame, types: Mapping[str, T.DataType] = TYPED_TYPES) -> DataFrame:
    """Add ``_v_<column>``, the typed value of every column that needs converting.

    Stripping and conversion are separate projections, so each column's text is stripped once and every later
    test refers to the converted value by name instead of repeating the expression.
    """
    cols = _to_convert(types)
    stripped = df.withColumns({f"_s_{c}": strip_ws(F.col(c)) for c in cols})
    return stripped.withColumns({f"_v_{c}": cast_stripped(F.col(f"_s_{c}"), types[c]) for c in cols}).drop(
        *[f"_s_{c}" for c in cols]
    )


def typed_columns(types: Mapping[str, T.DataType] = TYPED_TYPES) -> dict[str, Column]:
    """Output columns after :func:`with_converted`: converted values, and text columns as they are."""
    conv = set(_to_convert(types))
    return {c: (F.col(f"_v_{c}") if c in conv else F.col(c)) for c in types}


def _fail_checks(types: Mapping[str, T.DataType]) -> list[Column]:
    return [F.when(F.col(c).isNotNull() & F.col(f"_v_{c}").isNull(), F.lit(c)) for c in _to_convert(types)]


def failed_columns(types: Mapping[str, T.DataType] = TYPED_TYPES) -> Column:
    """Array of the names of the columns whose non-NULL text does not convert, in column order."""
    checks = _fail_checks(types)
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def first_failed_column(types: Mapping[str, T.DataType] = TYPED_TYPES) -> Column:
    """Name of the first column whose non-NULL text does not convert; NULL when the row types."""
    checks = _fail_checks(types)
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def with_typing(df: DataFrame, types: Mapping[str, T.DataType] = TYPED_TYPES, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns plus ``failed_column``, the first column that does not convert (NULL when the row types).

    ``keep`` names extra columns to carry through after the typed ones.
    """
    return with_converted(df, types).select(
        *[v.alias(c) for c, v in typed_columns(types).items()],
        *[F.col(f"`{k}`") for k in keep],
        first_failed_column(types).alias("failed_column"),
    )


def expression_fence(df: DataFrame, open_columns: Sequence[str] = ()) -> DataFrame:
    """Pass rows through a one-element ``inline``, a generator that filters cannot be pushed below.

    Filter pushdown substitutes each derived column's full expression for every reference to it. After the
    cleaning chain (regex match, backfill, strip, convert, point) a radius filter referring to the point ten
    times would otherwise copy that chain ten times at each level, and the plan grows exponentially. Behind the
    fence later filters see plain columns. Generated code handles the one-element array with no extra copy.

    Everything inside the fence is read whether it is used or not. ``open_columns``, which are cheap to compute, stay
    outside: unused ones are pruned, and filters on them reach the scan.
    """
    fenced = [F.col(f"`{c}`") for c in df.columns if c not in open_columns]
    passed = [F.col(f"`{c}`") for c in df.columns if c in open_columns]
    return df.select(*passed, F.inline(F.array(F.struct(*fenced)))).select(*[F.col(f"`{c}`") for c in df.columns])


def clean_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Null rule, backfill and typing of raw records; one row per input row with ``failed_column``."""
    conformed = conform_schema(df, RECORD_COLUMNS, keep)
    plain = [c for c in RECORD_COLUMNS if c not in (*_to_convert(TYPED_TYPES), "locName")]
    return expression_fence(with_typing(backfill_coords(conformed), TYPED_TYPES, keep), [*plain, *keep])


def clean_observations(df: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Clean and type raw records.

    Returns ``(typed, rejects)``: typed rows whose every non-NULL value converts, and the rows set aside, each with
    the name of its first failing column and that column's text.
    """
    cleaned = clean_records(df, keep)
    typed = cleaned.filter(F.col("failed_column").isNull()).drop("failed_column")
    return typed, rejects_of(df, keep)


def rejects_of(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rows that fail typing after the null rule and backfill, with the first failing column and its text."""
    staged = with_converted(backfill_coords(conform_schema(df, RECORD_COLUMNS, keep)))
    flagged = expression_fence(
        staged.select(*RECORD_COLUMNS, *[F.col(f"`{k}`") for k in keep], first_failed_column().alias("failed_column"))
    )
    return (
        flagged.filter(F.col("failed_column").isNotNull())
        .select(*RECORD_COLUMNS, *[F.col(f"`{k}`") for k in keep], "failed_column", _value_of("failed_column").alias("value"))
    )


def clean_once(df: DataFrame, path: str, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The same as :func:`clean_observations` in one pass, for callers that need both results.

    Every row is written to ``path`` with its typed values, or with its text and failing column; both results read from
    there. The filter on ``failed_column`` reaches that scan, so rejects are found without reading files that have none.
    """
    staged = with_converted(backfill_coords(conform_schema(df, RECORD_COLUMNS, keep))).withColumn("failed_column", first_failed_column())
    text = F.struct(*RECORD_COLUMNS, _value_of("failed_column").alias("value"))
    extra = [F.col(f"`{k}`") for k in keep]
    return store_outcomes(
        staged.select(
            *(v.alias(c) for c, v in typed_columns().items()), *extra, "failed_column",
            F.when(F.col("failed_column").isNotNull(), text).alias("rejected"),
        ),
        path,
        [*RECORD_COLUMNS, *keep],
        [*(F.col("rejected")[c].alias(c) for c in RECORD_COLUMNS), *extra, "failed_column", F.col("rejected.value").alias("value")],
    )


def store_outcomes(
    checked: DataFrame, path: str, typed: Sequence[str | Column], rejects: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame]:
    """Write ``checked`` once and read it back as the rows without a ``failed_column`` and those with one."""
    checked.write.parquet(path)
    stored = checked.sparkSession.read.schema(checked.schema).parquet(path)
    failed = F.col("failed_column")
    return stored.filter(failed.isNull()).select(*typed), stored.filter(failed.isNotNull()).select(*rejects)


def _value_of(name_col: str) -> Column:
    """Text of the column named in ``name_col``, one of those that need converting."""
    branches = None
    for c in CAST_COLUMNS:
        cond = F.col(name_col) == F.lit(c)
        branches = F.when(cond, F.col(c)) if branches is None else branches.when(cond, F.col(c))
    return branches


def typed_observations(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Only the typed rows of :func:`clean_observations`."""
    return clean_observations(df, keep)[0]


def cast_typed(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typing without backfill, one row per input row and failing column.

    A row that types gives one row with ``failed_column`` NULL and its typed values; a row that fails gives one
    row for each failing column, with all typed columns NULL and ``value`` holding that column's text.
    """
    staged = with_converted(conform_schema(df, RECORD_COLUMNS, keep))
    fails = failed_columns()
    exploded = staged.select(
        "*",
        F.explode_outer(F.when(F.size(fails) > 0, fails)).alias("failed_column"),
    )
    ok = F.col("failed_column").isNull()
    typed = typed_columns()
    return exploded.select(
        *[F.when(ok, typed[c]).alias(c) for c in RECORD_COLUMNS],
        *[F.col(f"`{k}`") for k in keep],
        "failed_column",
        _value_of("failed_column").alias("value"),
    )


def rejected_values(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every failing (column, text) of rows after the null rule and backfill, one row per failing column."""
    staged = with_converted(backfill_coords(conform_schema(df, RECORD_COLUMNS, keep)))
    return staged.select(
        *RECORD_COLUMNS, *[F.col(f"`{k}`") for k in keep], F.explode(failed_columns()).alias("failed_column")
    ).withColumn("value", _value_of("failed_column"))


class RejectedRowsError(ValueError):
    """Raised by strict loads when some values do not convert."""


def raise_on_rejects(rejects: DataFrame, sample: int = 5) -> None:
    """Fail when ``rejects`` holds any row; the message names up to ``sample`` failing columns and values.

    Only the first few rejected rows are fetched, so the check costs no more than finding them.
    """
    found = rejects.select("failed_column", "value").limit(sample).collect()
    if found:
        shown = ", ".join(f"{r.failed_column}={r.value!r}" for r in found)
        raise RejectedRowsError(f"values that do not convert, for example: {shown}")
