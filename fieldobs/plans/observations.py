"""Queries over the landed observation records: cleaning steps, map points and radius searches.

Each public function takes ``(spark, data_dir)``, reads the landed tables under ``data_dir`` and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.location import location_matches, parse_location as parse_location_expr
from ..operators import clean as C
from ..operators import geo as G
from ..schema import RECORD_COLUMNS
from ..session import work_path
from ..sources.tables import MAP_CENTRES, RAW_OBSERVATIONS, read_table

LANDING_COLUMNS = ["source_file", "loaded_at"]


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_OBSERVATIONS)


def typed_raw(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observations (rejects excluded), with any landing columns named in ``keep``."""
    return C.typed_observations(raw(spark, data_dir), keep)


def mapped_raw(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observations with their longitude-first point."""
    return G.with_geography(typed_raw(spark, data_dir, keep))


def clean_to(raw_records: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Clean and type raw observations in one pass, stored under ``base``; returns the typed rows and the rejects.

    Rejects are stored as a table of their own, ``<base>/rejects``, with their landing columns, first failing column and its text.
    """
    typed, rejects = C.clean_once(raw_records, f"{base}/outcomes", LANDING_COLUMNS)
    rejects.write.parquet(f"{base}/rejects")
    return typed, raw_records.sparkSession.read.schema(rejects.schema).parquet(f"{base}/rejects")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw observation cleaned and typed; rows with a value that does not convert are set aside in a rejects table."""
    return clean_to(raw(spark, data_dir), work_path(spark, "cleaned"))[0].select(*RECORD_COLUMNS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records fitted to the 13 record columns; landing columns act as unknown extras and are dropped."""
    return C.conform_schema(raw(spark, data_dir))


def missing_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, rows missing a coordinate, and those whose place name carries coordinates."""
    df = raw(spark, data_dir)
    missing = F.coalesce(F.col("lat"), F.lit("")).eqNullSafe("") | F.coalesce(F.col("lng"), F.lit("")).eqNullSafe("")
    suffix = missing & F.coalesce(location_matches("locName"), F.lit(False))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(suffix, 1)).alias("with_suffix"),
    )


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct place name split into name and trailing coordinates."""
    names = raw(spark, data_dir).select("locName").filter(F.col("locName").isNotNull()).distinct()
    p = parse_location_expr("locName")
    return names.select("locName", p["location_name"].alias("location_name"), p["lat"].alias("lat"), p["lng"].alias("lng"))


def backfill_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records after the null rule and the coordinate recovery, still text."""
    return C.backfill_coords(C.conform_schema(raw(spark, data_dir)))


def row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-to-one row transform (here the coordinate recovery) applied to every raw record."""
    from ..operators.rows import backfill_transform, row_map as apply_row_map

    return apply_row_map(raw(spark, data_dir), backfill_transform, keep=LANDING_COLUMNS)


def cast_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typing without recovery: one row per raw row and failing column."""
    return C.cast_typed(raw(spark, data_dir))


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed observation with its longitude-first point, or none where coordinates are unusable."""
    df = G.with_geography(C.typed_observations(raw(spark, data_dir)))
    return df.select("subId", "speciesCode", "lat", "lng", "geography")


def geo_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations within 10 km of the map centre, with their distance in metres."""
    df = G.within_distance(mapped_raw(spark, data_dir))
    return df.select("subId", "speciesCode", "locId", "lat", "lng", "distance_m")


def radius_search_all_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every map centre, the observations within its own radius."""
    centres = read_table(spark, data_dir, MAP_CENTRES).select("centre_id", "lat", "lng", "radius_m")
    pairs = G.radius_search_centres(mapped_raw(spark, data_dir), centres)
    return pairs.select("centre_id", "subId", "speciesCode", "locId", "lat", "lng", "distance_m")


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the coordinate recovery treated rows: present, recovered, partial, unmatched or no_name."""
    from ..functions.location import backfill_outcome

    df = C.conform_schema(raw(spark, data_dir))
    return (
        df.withColumn("outcome", backfill_outcome("locName", "lat", "lng"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("locId").alias("locations"))
    )


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that fail typing, by failing column and exact offending text."""
    vals = C.rejected_values(raw(spark, data_dir), keep=("source_file",))
    return vals.groupBy("failed_column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    )


def rejects_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by the cleaning, per source file, UTC load day and first failing column.

    A feed whose format drifts shows up as a jump in one file's rejects on the days it changed.
    """
    from ..functions.casts import utc_date

    rejects = C.rejects_of(raw(spark, data_dir), tuple(LANDING_COLUMNS))
    return (
        rejects.withColumn("load_date", utc_date("loaded_at"))
        .groupBy("source_file", "load_date", "failed_column")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("value").alias("values"))
    )
