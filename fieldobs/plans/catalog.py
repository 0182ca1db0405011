"""Loads of snapshot files into named catalog tables: one table per feed, current sightings, and loads through a caller's own
row function."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rows import expand_rows
from ..schema import FEED_NOTABLE, RECORD_COLUMNS
from ..sinks.catalog import append_table, replace_table, work_database
from ..sources.snapshots import FILE_KEY, headers
from .snapshots import lines, load_into_table, load_lines


def feed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files of the notable feed into one table and all others into another; returns both with their names."""
    database, landed = work_database(spark), lines(spark, data_dir)
    notable = F.coalesce(F.col("object_name") == f"{FEED_NOTABLE}.csv", F.lit(False))
    for table, chosen in (("notable_sightings", notable), ("recent_sightings", ~notable)):
        load_into_table(load_lines(landed.filter(chosen)), f"{database}.{table}")
    tables = (spark.table(f"{database}.{t}").select(F.lit(t).alias("target_table"), "*") for t in ("notable_sightings", "recent_sightings"))
    return next(tables).unionByName(next(tables))


def refresh_current(landed: DataFrame, table: str) -> None:
    """Let the newest usable upload of each name replace the rows that ``table`` held of that name.

    ``landed`` is the line table of any number of uploads, in any order: an upload older than the one held replaces nothing,
    and a repeated refresh changes nothing. An upload with a wrong header or without a record that loads is refused; it goes
    to ``<table>_refused`` with the reason, and rows that do not convert go to ``<table>_rejects``.
    """
    spark, result = landed.sparkSession, load_lines(landed)
    rows = result.typed.select(*FILE_KEY, *RECORD_COLUMNS)
    files = rows.select(*FILE_KEY).distinct()
    reason = F.when(F.col("header_ok"), F.lit("no record loads")).otherwise(F.lit("wrong header"))
    refused = headers(landed).join(files, FILE_KEY, "left_anti").select(*FILE_KEY, reason.alias("reason"))
    append_table(refused, f"{table}_refused")
    append_table(result.rejects, f"{table}_rejects")
    if spark.catalog.tableExists(table):
        held = spark.table(table)
        held_files = held.select(*FILE_KEY).distinct()
        rows = rows.join(held_files, FILE_KEY, "left_anti").unionByName(held)
        files = files.union(held_files)
    # One row per name, which adaptive execution broadcasts when small.
    newest = files.groupBy("object_name").agg(F.max("generation").alias("generation"))
    replace_table(rows.join(newest, FILE_KEY, "left_semi").select(*FILE_KEY, *RECORD_COLUMNS), table)
    result.discard()


def current_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of current sightings after all landed files, which arrive in two parts and in no order."""
    table, landed = f"{work_database(spark)}.current_sightings", lines(spark, data_dir)
    early = F.pmod(F.xxhash64(*FILE_KEY), F.lit(2)) == 0
    for part in (early, ~early):
        refresh_current(landed.filter(part), table)
    return spark.table(table)


def site_levels(row: dict[str, Any]) -> Iterator[tuple[str, int]]:
    """The site of a public sighting and the places within it: ``A--B`` gives ``A`` (level 1) and ``A--B`` (level 2)."""
    if row["locationPrivate"] or row["locName"] is None:
        return
    parts = [part for part in map(str.strip, row["locName"].split("--")) if part]
    for level in range(1, len(parts) + 1):
        yield "--".join(parts[:level]), level


def custom_transform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshot files through a row function, here one that files each sighting under its site and the places in it."""
    table = f"{work_database(spark)}.sightings_by_place"
    by_place = partial(expand_rows, function=site_levels, schema="place string, level int")
    load_into_table(load_lines(lines(spark, data_dir)), table, by_place)
    return spark.table(table)
