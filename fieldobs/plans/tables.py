"""Jobs that write and maintain the typed observation table, the map table and CSV exports.

Each job writes under a fresh folder of the shared checkpoint folder (never a machine-local one) and returns the
written data read back, so the result reflects what landed in storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..functions.csvtext import format_line
from ..functions.casts import utc_timestamp
from ..operators import clean as C
from ..operators import geo as G
from ..operators.dedup import dedup_observations, merge_batch, read_keyed
from ..schema import GEOGRAPHY_TYPE, RECORD_COLUMNS, RECORD_HEADER, TYPED_SCHEMA
from ..session import work_path
from ..sinks.files import read_csv_lines, read_csv_text, write_csv_lines, write_quoted_csv, write_table
from .observations import backfill_coords as backfilled_raw
from .observations import raw, typed_raw

MAP_SCHEMA = StructType([*TYPED_SCHEMA.fields, StructField("geography", GEOGRAPHY_TYPE)])


def _read_typed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_SCHEMA).parquet(path)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed observation table written by the cleaning job, read back in full."""
    path = work_path(spark, "observations")
    write_table(typed_raw(spark, data_dir), path, "overwrite")
    return _read_typed(spark, path)


def _batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    typed = typed_raw(spark, data_dir, keep=("loaded_at",))
    cut = utc_timestamp(2025, 1, 1)
    first = typed.filter(F.col("loaded_at") < cut).select(*RECORD_COLUMNS)
    second = typed.filter(F.col("loaded_at") >= cut).select(*RECORD_COLUMNS)
    return first, second


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append typed rows in batches (before 2025, from 2025 on, and the second batch again); duplicates stay."""
    path = work_path(spark, "observations")
    first, second = _batches(spark, data_dir)
    for batch in (first, second, second):
        write_table(batch, path, "append")
    return _read_typed(spark, path)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the table with rows loaded before 2025, then replace it with the rows loaded from 2025 on."""
    path = work_path(spark, "observations")
    first, second = _batches(spark, data_dir)
    write_table(first, path, "overwrite")
    write_table(second, path, "overwrite")
    return _read_typed(spark, path)


def write_map_table(typed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store every row of the stored table ``typed`` with its point, in map order; ``overwrite`` recomputes the whole table."""
    write_table(G.in_map_order(G.with_geography(typed)), path, mode)


def _map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_path(spark, "map")
    write_table(typed_raw(spark, data_dir), f"{base}/observations", "overwrite")
    write_map_table(_read_typed(spark, f"{base}/observations"), f"{base}/map_table")
    return spark.read.schema(MAP_SCHEMA).parquet(f"{base}/map_table")


def geo_update_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map table rewritten in full, every row with its recomputed point (running twice gives the same)."""
    return _map_table(spark, data_dir)


def radius_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map table, then return its rows within 10 km of the map centre with their distance.

    The radius query reads the stored table, so its bounding box reaches the Parquet scan as pushed filters and
    row groups outside the box are skipped; rows lie in map order, so most are.
    """
    return G.within_distance(_map_table(spark, data_dir))


def map_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add points only for newly appended rows, batch by batch, never rewriting earlier rows."""
    path = work_path(spark, "map_table")
    typed = typed_raw(spark, data_dir, keep=("loaded_at",))
    cuts = [utc_timestamp(2025, 1, 1), utc_timestamp(2025, 7, 1)]
    lo = None
    for hi in [*cuts, None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("loaded_at") < hi)
        batch = typed.filter(cond)
        write_table(G.with_geography(batch).select(*RECORD_COLUMNS, "geography", "loaded_at"), path, "append")
        lo = hi
    return spark.read.parquet(path).select(*RECORD_COLUMNS, "geography", "loaded_at")


def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated appends of the same typed observation folded into one, with copies and first load time."""
    return dedup_observations(typed_raw(spark, data_dir, keep=("loaded_at",)))


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge typed rows, in three load-time batches, into a table keyed by checklist and species.

    The last batch is merged a second time to show that a repeated merge changes nothing.
    """
    path = work_path(spark, "keyed")
    typed = typed_raw(spark, data_dir, keep=("loaded_at",))
    cuts = [utc_timestamp(2025, 1, 1), utc_timestamp(2025, 7, 1)]
    batches = {
        "loaded-before-2025": F.col("loaded_at") < cuts[0],
        "loaded-2025-h1": (F.col("loaded_at") >= cuts[0]) & (F.col("loaded_at") < cuts[1]),
        "loaded-2025-h2-on": F.col("loaded_at") >= cuts[1],
    }
    for batch_id, cond in [*batches.items(), ("loaded-2025-h2-on", batches["loaded-2025-h2-on"])]:
        merge_batch(spark, path, typed.filter(cond), batch_id)
    return read_keyed(spark, path)


def csv_export_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered records exported as CSV, 13 columns in order, every value quoted; returned read back."""
    path = work_path(spark, "export")
    write_quoted_csv(backfilled_raw(spark, data_dir), path)
    return read_csv_text(spark, path)


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered records written as CSV text lines in ``*.csv`` shards; returns the text of each record as written."""
    path = work_path(spark, "lines")
    write_csv_lines(backfilled_raw(spark, data_dir), path)
    return read_csv_lines(spark, path)


def csv_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV text per source file: the header, then the file's record lines in code-point order, CRLF-joined.

    The text of one file is one value, so each file's lines meet in one task; that is the product asked for.
    ``collect_list`` aggregates partially, so lines are gathered on each executor before the shuffle.
    """
    df = C.backfill_coords(C.conform_schema(raw(spark, data_dir), RECORD_COLUMNS, keep=("source_file",)))
    lines = df.select("source_file", format_line(RECORD_COLUMNS).alias("line"))
    grouped = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("line")).alias("_lines")
    )
    return grouped.select(
        "source_file",
        "n_rows",
        F.concat_ws("\r\n", F.lit(RECORD_HEADER), F.array_join("_lines", "\r\n")).alias("csv"),
    )
