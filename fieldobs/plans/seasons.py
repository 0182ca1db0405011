"""Seasonal views around the map centres: first spring arrivals, and how often a species is reported in each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import utc_date
from ..operators import geo as G
from ..session import broadcast_if_small
from ..sources.tables import MAP_CENTRES, read_table
from .observations import mapped_raw


def _dated_near(mapped: DataFrame, centres: DataFrame) -> DataFrame:
    """Valid, dated sightings of known species, once for every centre whose circle holds them, with their UTC ``day``."""
    known = F.col("obsDt").isNotNull() & F.col("speciesCode").isNotNull() & F.coalesce("obsValid", F.lit(True))
    near = G.radius_search_centres(mapped.filter(known), centres.select("centre_id", "lat", "lng", "radius_m"))
    return near.withColumn("day", utc_date("obsDt"))


def first_arrivals(mapped: DataFrame, centres: DataFrame) -> DataFrame:
    """First spring sighting of each species per centre and year, with its checklist, place and distance.

    Spring is March to May, and September to November for centres south of the equator. Of sightings at the same time
    the smallest checklist id, place id and distance decide, missing ids last.
    """
    south = broadcast_if_small(centres.select("centre_id", (F.col("lat") < 0).alias("south")))
    month = F.month("day")
    spring = F.when(F.col("south"), month.between(9, 11)).otherwise(month.between(3, 5))
    order = ["obsDt", F.isnull("subId").alias("no_sub"), "subId", F.isnull("locId").alias("no_loc"), "locId", "distance_m"]
    seen = _dated_near(mapped, centres).join(south, "centre_id").filter(spring)
    first = seen.groupBy("centre_id", F.year("day").alias("year"), "speciesCode").agg(F.min(F.struct(*order)).alias("f"))
    return first.select(
        "centre_id", "year", "speciesCode", F.col("f.obsDt").alias("first_obs"), "f.subId", "f.locId", "f.distance_m"
    )


def weekly_frequency(mapped: DataFrame, centres: DataFrame) -> DataFrame:
    """Share of a centre's checklists in each ISO week, all years together, that report each species."""
    near = _dated_near(mapped, centres).filter(F.col("subId").isNotNull())
    lists = near.select("centre_id", F.weekofyear("day").alias("week"), "speciesCode", "subId").distinct()
    per_species = lists.groupBy("centre_id", "week", "speciesCode").agg(F.count(F.lit(1)).alias("checklists"))
    per_week = lists.groupBy("centre_id", "week").agg(F.countDistinct("subId").alias("all_checklists"))
    share = (F.col("checklists") / F.col("all_checklists")).alias("frequency")
    return per_species.join(per_week, ["centre_id", "week"]).select(
        "centre_id", "week", "speciesCode", "checklists", "all_checklists", share
    )


def species_first_arrival_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """First spring sighting of each species per year near each map centre, for a migration view."""
    return first_arrivals(mapped_raw(spark, data_dir), read_table(spark, data_dir, MAP_CENTRES))


def seasonal_bar_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which weeks of the year each species is reported near each map centre, as a share of checklists."""
    return weekly_frequency(mapped_raw(spark, data_dir), read_table(spark, data_dir, MAP_CENTRES))
