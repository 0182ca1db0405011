"""Map points and radius searches over observation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, bounding_box, curve_key, geo_point, haversine_m
from ..session import broadcast_if_small

# Centre of the map the observations are drawn around, and its search radius in metres.
MAP_CENTRE_LNG = -73.968285
MAP_CENTRE_LAT = 40.785091
MAP_RADIUS_M = 10000.0


def with_geography(df: DataFrame, lat: str = "lat", lng: str = "lng", name: str = "geography") -> DataFrame:
    """Add the longitude-first point of each row (NULL where the coordinates are unusable)."""
    return df.withColumn(name, geo_point(lat, lng))


def within_distance(
    df: DataFrame,
    lat0: float = MAP_CENTRE_LAT,
    lng0: float = MAP_CENTRE_LNG,
    radius_m: float = MAP_RADIUS_M,
    point: str = "geography",
    distance: str = "distance_m",
) -> DataFrame:
    """Rows whose point lies within ``radius_m`` metres of the centre, bound included, with their distance.

    A bounding box on the point's coordinates runs first; on a stored table it reaches the scan as pushed
    filters, and the exact great-circle test only sees the rows inside the box. Rows without a point never pass.
    """
    p = F.col(point)
    box = bounding_box(p["lat"], p["lng"], lat0, lng0, radius_m)
    d = haversine_m(p["lat"], p["lng"], lat0, lng0)
    return df.filter(p.isNotNull() & box).withColumn(distance, d).filter(F.col(distance) <= F.lit(float(radius_m)))


def in_map_order(df: DataFrame, point: str = "geography") -> DataFrame:
    """Rows range-partitioned and sorted along a curve over the map, so that each stored file covers a small area.

    A radius search then skips the files and row groups whose coordinate ranges lie outside its box. One place can have a
    large share of all rows; a second key lets the ranges divide it. Choosing the ranges reads the input once more, so it
    should be a stored table.
    """
    p = F.col(point)
    keyed = df.withColumns({"_cell": curve_key(p["lat"], p["lng"]), "_spread": F.xxhash64("subId", "speciesCode")})
    return keyed.repartitionByRange("_cell", "_spread").sortWithinPartitions("_cell").drop("_cell", "_spread")


def _centre_cells(centres: DataFrame, cell_deg: float) -> DataFrame:
    """Every grid cell that a centre's circle can touch, one row per (centre, cell)."""
    r = F.col("radius_m")
    lat0 = F.col("lat")
    lng0 = F.col("lng") - F.lit(360.0) * F.floor((F.col("lng") + F.lit(180.0)) / F.lit(360.0))
    cs = F.lit(float(cell_deg))
    ang = r / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(ang) * F.lit(1 + 1e-9) + F.lit(1e-9)
    ratio = F.sin(ang) / F.cos(F.radians(lat0))
    dlng_raw = F.degrees(F.asin(F.least(F.lit(1.0), ratio))) * F.lit(1 + 1e-9) + F.lit(1e-9)
    spans_all = (F.abs(lat0) + dlat >= F.lit(90.0)) | (ratio >= F.lit(1.0)) | (dlng_raw >= F.lit(180.0))
    lat_min = int(-90.0 // cell_deg)
    lat_max = int(90.0 // cell_deg)
    lng_base = int(-180.0 // cell_deg)
    n_lng = int(round(360.0 / cell_deg))
    lat_lo = F.greatest(F.floor((lat0 - dlat) / cs), F.lit(lat_min)).cast("int")
    lat_hi = F.least(F.floor((lat0 + dlat) / cs), F.lit(lat_max)).cast("int")
    lng_lo = F.floor((lng0 - dlng_raw) / cs).cast("int")
    lng_hi = F.floor((lng0 + dlng_raw) / cs).cast("int")
    all_lng = F.sequence(F.lit(lng_base), F.lit(lng_base + n_lng - 1))
    some_lng = F.array_distinct(
        F.transform(F.sequence(lng_lo, lng_hi), lambda i: F.pmod(i - F.lit(lng_base), F.lit(n_lng)) + F.lit(lng_base))
    )
    return centres.select(
        "centre_id",
        F.col("lat").alias("c_lat"),
        lng0.alias("c_lng"),
        F.col("radius_m").alias("c_radius_m"),
        F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"),
        F.when(spans_all, all_lng).otherwise(some_lng).alias("lng_cells"),
    ).select("*", F.explode("lng_cells").alias("cell_lng")).drop("lng_cells")


def radius_search_centres(
    points: DataFrame,
    centres: DataFrame,
    point: str = "geography",
    cell_deg: float = 0.5,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Pair every row of ``points`` with every centre whose circle holds its point (bound included).

    ``centres`` needs ``centre_id``, ``lat``, ``lng`` (degrees) and ``radius_m``. This is a range join expressed as
    an equi-join: each centre is expanded to the grid cells its circle can touch (all longitudes near a pole,
    wrapped across the antimeridian), each point falls in one cell, and the exact distance test runs on the
    matched pairs only. The expanded centre side is broadcast when its size is checked to be small; otherwise the
    join shuffles on the cell key, and adaptive execution splits hot cells.
    """
    cells = broadcast_if_small(_centre_cells(centres, cell_deg), broadcast_rows)
    p = F.col(point)
    cs = F.lit(float(cell_deg))
    located = points.filter(p.isNotNull()).withColumns(
        {
            "cell_lat": F.floor(p["lat"] / cs).cast("int"),
            "cell_lng": F.floor(p["lng"] / cs).cast("int"),
        }
    )
    joined = located.join(cells, ["cell_lat", "cell_lng"], "inner")
    d = haversine_m(p["lat"], p["lng"], F.col("c_lat"), F.col("c_lng"))
    return (
        joined.withColumn("distance_m", d)
        .filter(F.col("distance_m") <= F.col("c_radius_m"))
        .drop("cell_lat", "cell_lng", "c_lat", "c_lng", "c_radius_m")
    )
