"""User transforms plugged into a job: one-to-one row maps and one-to-many row expansions.

A transform is a Python function that builds Column expressions, not a function called on each row, so the work
stays in the JVM and Catalyst can still prune and push down through it. :func:`expand_rows` takes what cannot be written
that way: any Python function of a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions.location import backfill_columns
from ..functions.text import null_if_empty
from ..schema import RECORD_COLUMNS
from ..session import ship_package

# A one-to-one transform: given the input columns by name, returns the output columns by name.
RowTransform = Callable[[Mapping[str, Column]], Mapping[str, Column]]
# A one-to-many transform: given the input columns, returns an array of structs, one per output row.
FlatTransform = Callable[[Mapping[str, Column]], Column]
# Most rows that an expansion holds before it sends them on.
_ROWS_SENT = 10_000


def row_map(df: DataFrame, fn: RowTransform, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to every row; columns in ``keep`` pass through unchanged after the transform's outputs."""
    cols = {c: F.col(f"`{c}`") for c in df.columns}
    out = fn(cols)
    return df.select(*[v.alias(k) for k, v in out.items()], *[F.col(f"`{k}`") for k in keep])


def row_flat_map(df: DataFrame, fn: FlatTransform, keep: Sequence[str] = ()) -> DataFrame:
    """Expand every row into zero or more rows: ``fn`` returns an array of structs, which is inlined."""
    cols = {c: F.col(f"`{c}`") for c in df.columns}
    return df.select(*[F.col(f"`{k}`") for k in keep], F.inline(fn(cols)))


def backfill_transform(cols: Mapping[str, Column]) -> dict[str, Column]:
    """The record's null rule and coordinate recovery as a row transform."""
    nulled = {c: null_if_empty(cols[c]) if c in cols else F.lit(None).cast("string") for c in RECORD_COLUMNS}
    recovered = backfill_columns(nulled["locName"], nulled["lat"], nulled["lng"])
    return {c: recovered.get(c, nulled[c]) for c in RECORD_COLUMNS}


def expand_rows(df: DataFrame, function: Callable[[dict[str, Any]], Iterable[tuple]], schema: str) -> DataFrame:
    """Call a Python ``function`` on every row, a dict by column name; it may return any number of tuples.

    Each tuple gives one row: its values, as columns of ``schema``, and then the columns of the row it came from. Rows travel
    to Python and back in Arrow batches, and a batch's results are sent on in parts, however many there are.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(schema)
    arrow = to_arrow_schema(new)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sources = [], []
            for i, row in enumerate(batch.to_pylist()):
                for values in function(row):
                    found.append(values)
                    sources.append(i)
                    if len(found) == _ROWS_SENT:
                        yield joined(batch, found, sources)
                        found, sources = [], []
            yield joined(batch, found, sources)

    def joined(batch: pa.RecordBatch, found: list[tuple], sources: list[int]) -> pa.RecordBatch:
        columns = [pa.array([values[i] for values in found], field.type) for i, field in enumerate(arrow)]
        source = batch.take(pa.array(sources, pa.int64()))
        return pa.RecordBatch.from_arrays([*columns, *source.columns], names=[*arrow.names, *batch.schema.names])

    return df.mapInArrow(expand, StructType([*new.fields, *df.schema.fields]))
