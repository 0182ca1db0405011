"""fieldobs: Spark jobs for geotagged bird observations.

The package turns landed feed responses and CSV snapshot files into a typed observation table, recovers missing
coordinates from place names, keeps a map table with longitude-first points, and answers radius and summary
queries. Every step is a DataFrame-to-DataFrame function built from Spark's own expressions, so Catalyst plans it
and the work spreads over the cluster.

Layout:

- ``functions``: Column expressions (null rule, place-name parsing, casts, geography, CSV text).
- ``sources``: readers for landed tables, feed bodies, snapshot lines and upload notices.
- ``operators``: table-level steps (conform, backfill, typing with rejects, radius joins, dedup, sketches).
- ``sinks``: writers for snapshots, tables and CSV exports.
- ``plans``: the jobs and reports, each a function of ``(spark, data_dir)`` that reads the landed tables.
- ``streaming``: incremental loads and running aggregates with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "schema", "session", "sinks", "sources", "streaming"]
