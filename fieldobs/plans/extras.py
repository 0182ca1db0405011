"""Approximate layers, place clustering, coordinate conflicts and the end-to-end feed-to-map flow."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine_m, point_valid, wrap_lng
from ..operators import geo as G
from ..operators.components import connected_components
from ..schema import RECORD_COLUMNS
from ..session import ship_package, work_path
from ..sinks.files import write_table
from ..sources import snapshots as SN
from .feeds import responses, write_extract
from .observations import mapped_raw, typed_raw
from .reports import location_summary_of
from .snapshots import load_lines


def approx_species_richness_by_cell(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and a HyperLogLog estimate of distinct species per 0.1-degree cell.

    The sketch is merged partially on each executor, so a cell's state is a few kilobytes however many rows
    it holds.
    """
    df = mapped_raw(spark, data_dir).filter(F.col("geography").isNotNull())
    return (
        df.withColumns(
            {
                "cell_lat": F.floor(F.col("geography.lat") * F.lit(10.0)).cast("int"),
                "cell_lng": F.floor(F.col("geography.lng") * F.lit(10.0)).cast("int"),
            }
        )
        .groupBy("cell_lat", "cell_lng")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.greatest(F.lit(1), F.approx_count_distinct("speciesCode", rsd)).cast("bigint").alias("species_est"),
        )
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of reported counts per species.

    ``percentile_approx`` keeps a mergeable quantile summary per species whose rank error is at most n /
    ``accuracy``; every value it returns is one of the species' counts.
    """
    df = typed_raw(spark, data_dir).filter(F.col("howMany").isNotNull())
    q = F.percentile_approx("howMany", [0.5, 0.9], accuracy)
    return df.groupBy("speciesCode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "speciesCode", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def _diameter_m(lat: np.ndarray, lng: np.ndarray) -> float:
    """Largest great-circle distance between any two of the points, exactly, with pruning.

    On the unit sphere the largest chord gives the largest arc. With c the mean direction and d_i = |p_i - c|,
    any pair is at most d_i + d_j apart, so once the best pair found beats 2 d_i no later point can improve it.
    """
    la, ln = np.radians(lat), np.radians(lng)
    p = np.stack([np.cos(la) * np.cos(ln), np.cos(la) * np.sin(ln), np.sin(la)], axis=1)
    c = p.mean(axis=0)
    d = np.linalg.norm(p - c, axis=1)
    order = np.argsort(-d)
    p, d = p[order], d[order]
    best = 0.0
    for i in range(len(p)):
        if 2 * d[i] <= best:
            break
        cand = np.nonzero(d[i + 1 :] > best - d[i])[0] + i + 1
        if len(cand):
            best = max(best, float(np.linalg.norm(p[cand] - p[i], axis=1).max()))
    chord = min(best, 2.0)
    return 2 * EARTH_RADIUS_M * math.asin(chord / 2)


def location_coordinate_conflicts(spark: SparkSession, data_dir: str, min_spread_m: float = 1000.0) -> DataFrame:
    """Locations whose distinct points lie more than ``min_spread_m`` apart at the farthest pair.

    Spark folds rows to distinct points per location first. A bound from each location's latitude and longitude
    ranges (meridian arc plus parallel arc) clears every location that cannot reach the threshold, so only the
    few spread-out locations go to the exact farthest-pair step, one location per pandas group.
    """
    ship_package(spark)
    df = mapped_raw(spark, data_dir).filter(F.col("geography").isNotNull())
    pts = df.select("locId", F.col("geography.lat").alias("plat"), F.col("geography.lng").alias("plng"))
    per_point = pts.groupBy("locId", "plat", "plng").agg(F.count(F.lit(1)).alias("n"))
    per_loc = per_point.groupBy("locId").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("n").alias("rows"),
        F.min("plat").alias("lat0"),
        F.max("plat").alias("lat1"),
        F.min("plng").alias("lng0"),
        F.max("plng").alias("lng1"),
    )
    cos_max = F.when((F.col("lat0") <= 0) & (F.col("lat1") >= 0), F.lit(1.0)).otherwise(
        F.greatest(F.cos(F.radians("lat0")), F.cos(F.radians("lat1")))
    )
    bound = F.lit(EARTH_RADIUS_M) * (
        F.radians(F.col("lat1") - F.col("lat0")) + F.radians(F.col("lng1") - F.col("lng0")) * cos_max
    )
    candidates = per_loc.filter(bound > F.lit(min_spread_m)).select("locId", "points", "rows")
    cand_points = per_point.join(candidates.select("locId"), "locId", "left_semi")

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"locId": [pdf["locId"].iloc[0]], "max_spread_m": [_diameter_m(pdf["plat"].to_numpy(), pdf["plng"].to_numpy())]}
        )

    spreads = cand_points.groupBy("locId").applyInPandas(spread, "locId string, max_spread_m double")
    return (
        spreads.filter(F.col("max_spread_m") > F.lit(min_spread_m))
        .join(candidates, "locId")
        .select("locId", F.col("points").cast("bigint"), "max_spread_m", F.col("rows").cast("bigint"))
    )


# Grid used to find pairs of places within the link distance: cells at least CELL_M wide everywhere.
LINK_M = 200.0
CELL_M = 250.0


def _cells_in_band(band):
    """Number of longitude cells in a latitude band so that each is at least CELL_M wide across the band."""
    h = math.degrees(CELL_M / EARTH_RADIUS_M)
    lo, hi = band * F.lit(h), (band + 1) * F.lit(h)
    polemost = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
    width = F.lit(CELL_M) / (F.lit(EARTH_RADIUS_M) * F.cos(F.radians(polemost)))
    n = F.floor(F.lit(2 * math.pi) / width)
    return F.when(F.cos(F.radians(polemost)) <= F.lit(1e-12), F.lit(1)).otherwise(F.greatest(F.lit(1), n)).cast("long")


def _link_pairs(points: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """Pairs ``(src, dst)`` of point ids no more than ``link_m`` apart, each pair once, found by a grid join.

    Every point sits in one cell and probes the cells its ``link_m`` circle can reach (three latitude bands,
    a few cells in each, all cells of a band near a pole), so the join only compares nearby points.
    """
    h = math.degrees(CELL_M / EARTH_RADIUS_M)
    band = F.floor(F.col("plat") / F.lit(h)).cast("long")
    home = points.withColumn("band", band).withColumn("n_cells", _cells_in_band(F.col("band")))
    home = home.withColumn(
        "cell", F.floor((F.col("plng") + F.lit(180.0)) / (F.lit(360.0) / F.col("n_cells"))).cast("long")
    )
    ang = link_m / EARTH_RADIUS_M
    lat_pm = F.least(F.abs(F.col("plat")) + F.lit(math.degrees(ang)), F.lit(90.0))
    ratio = F.lit(math.sin(ang)) / F.cos(F.radians(lat_pm))
    dlng = F.when(ratio >= 1, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), ratio))))
    probes = points.withColumn("dlng", dlng).withColumn(
        "pband", F.explode(F.sequence(band - 1, band + 1))
    ).withColumn("pn", _cells_in_band(F.col("pband")))
    width = F.lit(360.0) / F.col("pn")
    lo = F.floor((F.col("plng") - F.col("dlng") + F.lit(180.0)) / width).cast("long")
    hi = F.floor((F.col("plng") + F.col("dlng") + F.lit(180.0)) / width).cast("long")
    all_cells = (F.col("dlng") >= F.lit(180.0)) | (hi - lo + 1 >= F.col("pn"))
    cells = F.when(all_cells, F.sequence(F.lit(0).cast("long"), F.col("pn") - 1)).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi), lambda j: F.pmod(j, F.col("pn"))))
    )
    probes = probes.select(
        F.col("id").alias("src"), F.col("plat").alias("slat"), F.col("plng").alias("slng"),
        F.col("pband").alias("band"), F.explode(cells).alias("cell"),
    )
    cand = probes.join(home.select(F.col("id").alias("dst"), "plat", "plng", "band", "cell"), ["band", "cell"])
    d = haversine_m(F.col("slat"), F.col("slng"), F.col("plat"), F.col("plng"))
    return cand.filter((F.col("src") < F.col("dst")) & (d <= F.lit(link_m))).select("src", "dst").distinct()


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations grouped into clusters: chains of locations whose average points lie within 200 m.

    Locations sharing an identical point are linked directly (a star on the smallest id), pairs of distinct
    points come from the grid join, and the clusters are the connected components of those links.
    """
    summary = location_summary_of(typed_raw(spark, data_dir))
    valid = summary.filter(point_valid(F.col("lat"), F.col("lng"))).select(
        "locId", F.col("lat").alias("plat"), wrap_lng(F.col("lng")).alias("plng")
    )
    by_point = valid.groupBy("plat", "plng").agg(F.min("locId").alias("id"))
    star = valid.join(by_point, ["plat", "plng"]).select(F.col("locId").alias("src"), F.col("id").alias("dst"))
    links = _link_pairs(by_point).unionByName(star)
    labels = connected_components(valid.select(F.col("locId").alias("id")), links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("locId"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def feed_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses through per-feed snapshots, the load rules and the map table to the rows near the
    map centre, each with the feed it came through."""
    base = work_path(spark, "feed_to_map")
    write_extract(spark, responses(spark, data_dir), base)
    lines = SN.lines_of_files(spark, f"{base}/snapshots", keep=("feed",))
    loaded = load_lines(lines, keep=("feed",))
    write_table(loaded.typed.select("feed", *RECORD_COLUMNS), f"{base}/observations", "append")
    write_table(loaded.rejects, f"{base}/rejects", "append")
    loaded.discard()
    table = spark.read.parquet(f"{base}/observations")
    write_table(G.in_map_order(G.with_geography(table)), f"{base}/map_table", "overwrite")
    near = G.within_distance(spark.read.parquet(f"{base}/map_table"))
    return near.select("feed", *RECORD_COLUMNS, "distance_m")
