"""Summary reports over typed observations: checklists, locations, species, days, cells and data quality.

Aggregates use Spark's partial (map-side) aggregation, so a hot key such as one very busy location is reduced on
every executor before the shuffle; distinct counts are planned as a two-level aggregation whose first level is
keyed by (group, value) and so spreads a hot group over many tasks. Top-k and arg-max steps use ``min``/``max``
of a struct, which also aggregate partially, rather than sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import utc_date
from ..operators import geo as G
from ..operators.ranking import global_rank
from ..schema import RECORD_COLUMNS
from .observations import mapped_raw, raw, typed_raw


def _any_true(c: str):
    return F.coalesce(F.max(F.col(c) == F.lit(True)), F.lit(False))


def checklist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per checklist: place, start time, species, rows, individuals, uncounted rows and review flag.

    Exact repeats of a typed row fold into one before counting.
    """
    # Partitioning by checklist once serves both the fold of exact repeats (its keys include subId) and the
    # per-checklist aggregate, so the plan has one shuffle instead of two.
    rows = typed_raw(spark, data_dir).repartition("subId").dropDuplicates(RECORD_COLUMNS)
    return rows.groupBy("subId").agg(
        F.min("locId").alias("locId"),
        F.min("obsDt").alias("obs_start"),
        F.countDistinct("speciesCode").alias("species"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("howMany").alias("individuals"),
        F.count(F.when(F.col("howMany").isNull(), 1)).alias("uncounted"),
        _any_true("obsReviewed").alias("reviewed"),
    )


def location_summary_of(typed: DataFrame) -> DataFrame:
    both = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    return typed.groupBy("locId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("subId").alias("checklists"),
        F.countDistinct("speciesCode").alias("species"),
        F.min("obsDt").alias("first_obs"),
        F.max("obsDt").alias("last_obs"),
        F.avg(F.when(both, F.col("lat"))).alias("lat"),
        F.avg(F.when(both, F.col("lng"))).alias("lng"),
        _any_true("locationPrivate").alias("private"),
    )


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspot table: activity, richness, first and last sighting, average position and privacy per location."""
    return location_summary_of(typed_raw(spark, data_dir))


def daily_species_counts_of(typed: DataFrame) -> DataFrame:
    return (
        typed.filter(F.col("obsDt").isNotNull())
        .withColumn("obs_date", utc_date("obsDt"))
        .groupBy("obs_date", "speciesCode")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("subId").alias("checklists"),
            F.countDistinct("locId").alias("locations"),
            F.sum("howMany").alias("individuals"),
        )
    )


def daily_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and species: rows, checklists, locations and individuals counted."""
    return daily_species_counts_of(typed_raw(spark, data_dir))


def top_species_per_location(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` species reported on most checklists at each location, ties by species code."""
    per_species = (
        typed_raw(spark, data_dir)
        .groupBy("locId", "speciesCode")
        .agg(F.countDistinct("subId").alias("checklists"))
    )
    w = Window.partitionBy("locId").orderBy(F.col("checklists").desc(), F.col("speciesCode").asc())
    return (
        per_species.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("locId", "rank", "speciesCode", "checklists")
    )


def grid_cell_heatmap(spark: SparkSession, data_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Rows, species and checklists per grid cell of 1/``cells_per_degree`` degree (wrapped longitude)."""
    df = mapped_raw(spark, data_dir).filter(F.col("geography").isNotNull())
    k = F.lit(float(cells_per_degree))
    return (
        df.withColumns(
            {
                "cell_lat": F.floor(F.col("geography.lat") * k).cast("int"),
                "cell_lng": F.floor(F.col("geography.lng") * k).cast("int"),
            }
        )
        .groupBy("cell_lat", "cell_lng")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("speciesCode").alias("species"),
            F.countDistinct("subId").alias("checklists"),
        )
    )


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year list: first sighting of each species in each UTC year, ties by checklist then location."""
    df = typed_raw(spark, data_dir).filter(
        F.col("obsDt").isNotNull() & F.coalesce(F.col("obsValid"), F.lit(True))
    )
    first = F.min(F.struct("obsDt", "subId", "locId")).alias("first")
    return (
        df.withColumn("year", F.year(utc_date("obsDt")))
        .groupBy("year", "speciesCode")
        .agg(first)
        .select(
            "year",
            "speciesCode",
            F.col("first.obsDt").alias("first_obs"),
            F.col("first.subId").alias("subId"),
            F.col("first.locId").alias("locId"),
        )
    )


def latest_sighting_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent sighting of each species; ties by checklist, location, then count with NULL last.

    Rows still tied may differ in position or name; the one with coordinates (then the smallest values) wins, so
    the result does not depend on row order.
    """
    df = typed_raw(spark, data_dir).filter(F.col("obsDt").isNotNull())
    key = F.struct(
        (-F.unix_micros("obsDt")).alias("k0"),
        F.col("subId").alias("k1"),
        F.col("locId").alias("k2"),
        F.col("howMany").isNull().alias("k3"),
        F.col("howMany").alias("k4"),
        # Rows still tied: prefer one with coordinates and a name, then the smallest values.
        F.col("lat").isNull().alias("k5"),
        F.col("lat").alias("k6"),
        F.col("lng").isNull().alias("k7"),
        F.col("lng").alias("k8"),
        F.col("locName").isNull().alias("k9"),
        F.col("locName").alias("k10"),
        F.col("obsDt"),
    )
    return (
        df.groupBy("speciesCode")
        .agg(F.min(key).alias("best"))
        .select(
            "speciesCode",
            F.col("best.obsDt").alias("obsDt"),
            F.col("best.k2").alias("locId"),
            F.col("best.k10").alias("locName"),
            F.col("best.k6").alias("lat"),
            F.col("best.k8").alias("lng"),
            F.col("best.k4").alias("howMany"),
            F.col("best.k1").alias("subId"),
        )
    )


def species_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species codes reported under more than one common or scientific name (names compared exactly)."""
    df = raw(spark, data_dir)
    return (
        df.groupBy("speciesCode")
        .agg(
            F.countDistinct("comName").alias("com_names"),
            F.countDistinct("sciName").alias("sci_names"),
            F.count(F.when(F.col("comName").isNull() | F.col("sciName").isNull(), 1)).alias("null_names"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter((F.col("com_names") > 1) | (F.col("sci_names") > 1))
    )


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag from observation to load, in day bands, per source file."""
    df = typed_raw(spark, data_dir, keep=("source_file", "loaded_at")).filter(F.col("obsDt").isNotNull())
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros("obsDt")) / F.lit(86_400_000_000.0)).cast("bigint")
    band = (
        F.when(F.col("lag_days") < 0, F.lit("early"))
        .when(F.col("lag_days") <= 2, F.lit("0-2"))
        .when(F.col("lag_days") <= 29, F.lit("3-29"))
        .otherwise(F.lit("30+"))
    )
    return (
        df.withColumn("lag_days", lag)
        .withColumn("band", band)
        .groupBy("source_file", "band")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("lag_days").alias("max_lag_days"))
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, distinct 13-field records (NULL equal to NULL) and repeats."""
    per_record = raw(spark, data_dir).groupBy("source_file", *RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_record.groupBy("source_file")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_records"))
        .withColumn("repeats", F.col("rows") - F.col("distinct_records"))
    )


def species_within_radius_of(near: DataFrame) -> DataFrame:
    return near.groupBy("speciesCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("subId").alias("checklists"),
        F.sum("howMany").alias("individuals"),
        F.min("obsDt").alias("first_seen"),
        F.max("obsDt").alias("last_seen"),
        F.min("distance_m").alias("nearest_m"),
    )


def species_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legend: each species seen within 10 km of the map centre, with counts, dates and nearest distance."""
    return species_within_radius_of(G.within_distance(mapped_raw(spark, data_dir)))


def hotspots_near_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations within 10 km of the map centre, ranked by species seen, then nearest distance, then id."""
    near = G.within_distance(mapped_raw(spark, data_dir))
    per_loc = near.groupBy("locId").agg(
        F.countDistinct("speciesCode").alias("species"),
        F.countDistinct("subId").alias("checklists"),
        F.count(F.lit(1)).alias("rows"),
        F.min("distance_m").alias("nearest_m"),
    )
    ranked = global_rank(per_loc, [F.col("species").desc(), F.col("nearest_m").asc(), F.col("locId").asc()])
    return ranked.select("locId", "species", "checklists", "rows", "nearest_m", "rank")


def species_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each species' points (wrapped longitude, no antimeridian handling) and its locations."""
    df = mapped_raw(spark, data_dir).filter(F.col("geography").isNotNull())
    return df.groupBy("speciesCode").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("geography.lat").alias("min_lat"),
        F.max("geography.lat").alias("max_lat"),
        F.min("geography.lng").alias("min_lng"),
        F.max("geography.lng").alias("max_lng"),
        F.countDistinct("locId").alias("locations"),
    )


def location_coordinate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows still without a point get the usual point of their location id (most frequent, ties smallest)."""
    df = mapped_raw(spark, data_dir)
    usual = (
        df.filter(F.col("geography").isNotNull())
        .groupBy("locId", "lat", "lng")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("locId")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "lat", "lng")).alias("u"))
        .select("locId", F.col("u.lat").alias("u_lat"), F.col("u.lng").alias("u_lng"))
    )
    missing = df.filter(F.col("geography").isNull()).select("subId", "speciesCode", "locId")
    return missing.join(usual, "locId", "inner").select(
        "subId", "speciesCode", "locId", F.col("u_lat").alias("lat"), F.col("u_lng").alias("lng")
    )


def sampled_map_points(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About one in a hundred mapped observations, each kept independently, for drawing dense maps quickly."""
    df = mapped_raw(spark, data_dir).filter(F.col("geography").isNotNull())
    return df.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "subId", "speciesCode", F.col("geography.lng").alias("lng"), F.col("geography.lat").alias("lat")
    )
