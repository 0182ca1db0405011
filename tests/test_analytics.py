"""Approximate layers and clustering checked against exact or brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fieldobs.functions.geo import EARTH_RADIUS_M
from fieldobs.operators.components import connected_components
from fieldobs.plans import extras, observations, reports


def test_species_richness_estimate_within_tolerance(spark, sf_mid):
    est = {(r.cell_lat, r.cell_lng): (r.rows, r.species_est) for r in extras.approx_species_richness_by_cell(spark, sf_mid).collect()}
    mapped = observations.mapped_raw(spark, sf_mid).filter(F.col("geography").isNotNull())
    exact = (
        mapped.groupBy(
            F.floor(F.col("geography.lat") * 10.0).cast("int").alias("a"), F.floor(F.col("geography.lng") * 10.0).cast("int").alias("b")
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("speciesCode").alias("species"))
        .collect()
    )
    assert est.keys() == {(r.a, r.b) for r in exact}
    close = 0
    for r in exact:
        rows, s = est[(r.a, r.b)]
        assert rows == r.rows and s >= 1
        close += abs(s - r.species) <= 0.05 * r.species
    assert close >= 0.95 * len(exact)


def test_count_quantiles_are_counts_at_the_right_rank(spark, sf_mid):
    got = {r.speciesCode: r for r in extras.approx_count_quantiles(spark, sf_mid).collect()}
    typed = observations.typed_raw(spark, sf_mid).filter(F.col("howMany").isNotNull())
    counts: dict = {}
    for r in typed.select("speciesCode", "howMany").collect():
        counts.setdefault(r.speciesCode, []).append(r.howMany)
    assert got.keys() == counts.keys()
    for sp, vals in counts.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.floor(0.01 * n))
        assert got[sp].n == n
        for q, p in ((got[sp].p50, 0.5), (got[sp].p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol, (sp, p)


def test_sample_size_and_hot_location_share(spark, sf_mid):
    sample = reports.sampled_map_points(spark, sf_mid)
    mapped = observations.mapped_raw(spark, sf_mid).filter(F.col("geography").isNotNull())
    n = mapped.count()
    k = sample.count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(k - 0.01 * n) <= 4 * sd
    hot_in = mapped.filter(F.col("locId") == "L4162083").count() / n
    hot_sample = sample.join(mapped.select("subId", "speciesCode", "locId").distinct(), ["subId", "speciesCode"]).filter(
        F.col("locId") == "L4162083"
    ).select("subId", "speciesCode").distinct().count()
    share_sd = math.sqrt(hot_in * (1 - hot_in) / max(k, 1))
    assert abs(hot_sample / max(k, 1) - hot_in) <= 4 * share_sd + 0.05


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _brute_clusters(points: dict) -> dict:
    ids = sorted(points)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if _haversine(points[a], points[b]) <= 200.0:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    label = {}
    for i in ids:
        label.setdefault(comp[i], i)
    return {i: label[comp[i]] for i in ids}


def test_hotspot_clusters_match_brute_force(spark, sf_mid):
    summary = reports.location_summary(spark, sf_mid).collect()
    pts = {}
    for r in summary:
        if r.lat is not None and r.lng is not None and -90 <= r.lat <= 90:
            pts[r.locId] = (r.lat, r.lng - 360.0 * math.floor((r.lng + 180.0) / 360.0))
    want = _brute_clusters(pts)
    got = {r.locId: r.cluster_id for r in extras.hotspot_clusters(spark, sf_mid).collect()}
    assert got == want


def test_link_pairs_chain_near_pole_and_antimeridian(spark):
    # Made-up places: a chain of points 150 m apart (links only through neighbours), a pair across the
    # antimeridian, a pair near the pole, a duplicate point and a loner.
    step = math.degrees(150.0 / EARTH_RADIUS_M)
    pts = {f"C{i}": (10.0 + i * step, 20.0) for i in range(6)}
    pts.update({"E1": (-16.5, 179.9995), "E2": (-16.5, -179.9995), "P1": (89.9995, 0.0), "P2": (89.9995, 170.0)})
    pts.update({"D1": (5.0, 5.0), "D2": (5.0, 5.0), "Z": (-40.0, 100.0)})
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()], "id string, plat double, plng double")
    links = extras._link_pairs(df.groupBy("plat", "plng").agg(F.min("id").alias("id")))
    by_point = df.groupBy("plat", "plng").agg(F.min("id").alias("rep"))
    star = df.join(by_point, ["plat", "plng"]).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    labels = {r.id: r.label for r in connected_components(df.select("id"), links.unionByName(star)).collect()}
    assert labels == _brute_clusters(pts)
    assert {labels[f"C{i}"] for i in range(6)} == {"C0"}
    assert labels["E2"] == "E1" and labels["P2"] == "P1" and labels["D2"] == "D1" and labels["Z"] == "Z"


@pytest.mark.parametrize("n", [1, 2, 40])
def test_farthest_pair_is_exact(n):
    import numpy as np

    rng = np.random.default_rng(n)
    lat = 40 + rng.normal(0, 0.01, n)
    lng = -73 + rng.normal(0, 0.01, n)
    if n > 2:
        lat[3], lng[3] = -73.0, 40.0
    want = max(_haversine((lat[i], lng[i]), (lat[j], lng[j])) for i in range(n) for j in range(n))
    assert extras._diameter_m(lat, lng) == pytest.approx(want, rel=1e-9, abs=1e-6)
