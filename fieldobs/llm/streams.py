"""Groups of a stream of Arrow batches that Spark has sorted by group, read without holding a whole group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        group, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if len(group):
            cuts = np.flatnonzero((group[1:] != group[:-1]) | (part[1:] != part[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
                yield int(group[start]), int(part[start]), batch.slice(start, end - start)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[int, Iterator[pa.RecordBatch]]]]]:
    """Each group of rows with its parts in turn: ``(group, (part, batches)...)``.

    The first two columns, both integers, tell group and part; the stream must be sorted by them. Batches are read as
    the caller goes on, and a part that it leaves unread is skipped.
    """
    for group, parts in groupby(_runs(batches), lambda run: run[0]):
        yield group, ((part, (run[2] for run in runs)) for part, runs in groupby(parts, lambda run: run[1]))
