"""Readers for the landed tables, one Parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables this package reads.
RAW_OBSERVATIONS = "raw_observations"
FEED_RESPONSES = "feed_responses"
SNAPSHOT_LINES = "snapshot_lines"
UPLOAD_EVENTS = "upload_events"
MAP_CENTRES = "map_centres"
SCHEMA_FIELDS = "schema_fields"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Session setting under which scans are spread; see spread_if_asked.
SPREAD_SCANS = "spark.fieldobs.spreadScans"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name``; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spread_if_asked(spark.read.parquet(table_path(data_dir, name)))


def spread_if_asked(scan: DataFrame) -> DataFrame:
    """``scan`` as it is, or dealt out to all cores where the session sets ``spark.fieldobs.spreadScans`` to ``true``.

    A file with a single row group is read, and all that follows computed, in one task. The setting is for tables landed that
    way; it costs a shuffle of every scan.
    """
    spark = scan.sparkSession
    return scan.repartition(spark.sparkContext.defaultParallelism) if spark.conf.get(SPREAD_SCANS, "false") == "true" else scan
