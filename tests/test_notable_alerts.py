"""Alerts for notable sightings, on made-up feed responses, against plain distances."""

from __future__ import annotations

import json
import math

from fieldobs.functions.geo import EARTH_RADIUS_M
from fieldobs.streaming import observations

SCHEMA = "response_id long, notable boolean, status_code int, body string"
CENTRES = [(1, 40.0, -74.0, 5000.0), (2, 40.02, -74.0, 5000.0), (3, -10.0, 179.99, 9000.0)]


def sighting(sub, species, lat, lng, **more):
    return {"speciesCode": species, "locId": f"L{lat}", "obsDt": "2024-05-01 10:00", "lat": lat, "lng": lng, "subId": sub} | more


def metres(lat, lng, lat0, lng0):
    a, b, c, d = map(math.radians, (lat, lng, lat0, lng0))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


RESPONSES = [
    (1, True, 200, [sighting("S1", "owl", 40.0, -74.0), sighting("S1", "hawk", 40.01, -74.0), sighting(None, "owl", 40.0, -74.0)]),
    (2, True, 200, [sighting("S1", "owl", 40.001, -74.0), sighting("S2", "owl", 41.0, -74.0), sighting("S2", "", 40.0, -74.0)]),
    (3, False, 200, [sighting("S3", "owl", 40.0, -74.0)]),
    (4, True, 500, [sighting("S4", "owl", 40.0, -74.0)]),
    (5, True, 200, [sighting("S2", "owl", 40.0, -74.0), sighting("S5", "tern", -10.0, -179.99), sighting("S6", "owl", 40.0, -74.0, howMany="many")]),
    (6, None, 200, [sighting("S7", "owl", 40.0, -74.0)]),
]


def plain_alerts():
    """Distances of all reports in range, by centre and sighting."""
    found = {}
    for _, notable, status, records in RESPONSES:
        for r in records if notable and status == 200 else ():
            for centre, lat, lng, radius in CENTRES:
                d = metres(r["lat"], r["lng"], lat, lng)
                if d <= radius and r["subId"] and r["speciesCode"] and r.get("howMany") != "many":
                    found.setdefault((centre, r["subId"], r["speciesCode"]), {})[r["locId"]] = d
    return found


def test_each_sighting_alerts_once_in_any_order(spark, tmp_path):
    centres = spark.createDataFrame(CENTRES, "centre_id long, lat double, lng double, radius_m double")
    want = plain_alerts()
    for order in (RESPONSES, RESPONSES[::-1]):
        base = tmp_path / str(order[0][0])
        for part in (order[:3], order[3:], order[:2]):  # stopped, started again, and sent again
            rows = [(*r[:3], json.dumps(r[3])) for r in part]
            spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(str(base / "landing"))
            paths = (str(base / name) for name in ("sink", "checkpoint"))
            observations.start_notable_alerts(spark, str(base / "landing"), SCHEMA, centres, *paths, 1).awaitTermination()
        alerts = spark.read.parquet(str(base / "sink")).collect()
        assert sorted((a.centre_id, a.subId, a.speciesCode) for a in alerts) == sorted(want)
        assert all(math.isclose(a.distance_m, want[a.centre_id, a.subId, a.speciesCode][a.locId], abs_tol=1e-6) for a in alerts)
