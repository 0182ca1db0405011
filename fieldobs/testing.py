"""Helpers to check a Spark result against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

TABLES = (
    "raw_observations",
    "feed_responses",
    "snapshot_lines",
    "upload_events",
    "map_centres",
    "schema_fields",
    "events",
)


def duckdb_rows(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a fresh in-process DuckDB with each table registered as a view over its Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, digits: int = 6, tables: Iterable[str] = TABLES) -> int:
    """Assert that ``df`` and ``sql`` give the same bag of rows, with the same column names in order.

    Rows are matched after sorting on a coarse key (floats to 3 places); matched floats must agree to 1e-9
    relative or 1e-6 absolute, so engines that add in different orders still compare equal. Timestamps are
    compared in UTC. Returns the row count.
    """
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir, tables)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs reference {len(d_rows)}"
    fine_s = [tuple(_norm(v, 12) for v in r) for r in s_rows]
    fine_d = [tuple(_norm(v, 12) for v in r) for r in d_rows]

    def key(r):
        return repr(tuple(_norm(v, 3) if isinstance(v, float) else v for v in r)), repr(r)

    fine_s.sort(key=key)
    fine_d.sort(key=key)
    bad = [(a, b) for a, b in zip(fine_s, fine_d) if not _close(a, b)]
    if bad:
        s_bag = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
        d_bag = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
        only_s = list((s_bag - d_bag).items())[:5]
        only_d = list((d_bag - s_bag).items())[:5]
        raise AssertionError(f"rows differ ({len(bad)} of {len(s_rows)})\nonly spark: {only_s}\nonly reference: {only_d}")
    return len(s_rows)
