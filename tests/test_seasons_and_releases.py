"""Seasonal views, the public map export and repairs, on made-up records."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldobs.operators import clean as C
from fieldobs.operators import geo as G
from fieldobs.plans import releases, seasons
from fieldobs.schema import RECORD_COLUMNS


def _raw(spark, *records):
    base = {"speciesCode": "robin", "locId": "L1", "locName": "Pond", "lat": "10.0", "lng": "20.0", "subId": "S1", "obsDt": "2024-03-05"}
    rows = [tuple({**base, **r}.get(c) for c in RECORD_COLUMNS) for r in records]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RECORD_COLUMNS))


@pytest.fixture(scope="module")
def centres(spark):
    rows = [(1, "north", 20.0, 10.0, 5000.0), (2, "south", 20.0, -10.0, 5000.0)]
    return spark.createDataFrame(rows, "centre_id bigint, label string, lng double, lat double, radius_m double")


def test_first_arrivals_by_hemisphere_with_ties(spark, centres):
    df = _raw(
        spark,
        {"obsDt": "2024-02-29"}, {"obsDt": "2024-03-05", "subId": None}, {"subId": "S9"}, {"subId": "S2", "locId": None},
        {"subId": "S2", "locId": "L7"}, {"subId": "S2", "locId": "L7"}, {"obsDt": "2024-03-01", "obsValid": "False"},
        {"obsDt": "2025-05-31 23:59"}, {"lat": "-10.0"}, {"lat": "-10.0", "obsDt": "2024-09-01 07:00"}, {"lat": "50"}, {"obsDt": None},
    )
    got = seasons.first_arrivals(G.with_geography(C.typed_observations(df)), centres).collect()
    assert sorted((r.centre_id, r.year, r.first_obs, r.subId, r.locId, r.distance_m) for r in got) == [
        (1, 2024, dt.datetime(2024, 3, 5), "S2", "L7", 0.0),
        (1, 2025, dt.datetime(2025, 5, 31, 23, 59), "S1", "L1", 0.0),
        (2, 2024, dt.datetime(2024, 9, 1, 7), "S1", "L1", 0.0),
    ]


def test_weekly_frequency_counts_checklists_once(spark, centres):
    df = _raw(spark, {}, {}, {"speciesCode": "wren"}, {"subId": "S2"}, {"subId": None}, {"obsDt": "2024-12-30", "speciesCode": "wren"})
    got = seasons.weekly_frequency(G.with_geography(C.typed_observations(df)), centres).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "wren", 1, 1, 1.0), (1, 10, "robin", 2, 2, 1.0), (1, 10, "wren", 1, 2, 0.5)]


def test_public_rows_hide_private_places(spark):
    df = _raw(
        spark,
        {"lat": "-10.01", "lng": "200.06"}, {"howMany": "?", "locationPrivate": " TRUE "}, {"locId": "L2", "locationPrivate": "False"},
        {"locId": "", "locationPrivate": "True"}, {"locId": None}, {"locId": "L3", "locName": "Hill", "lat": None},
    )
    got = [(r.locId, r.locName, r.lat, round(r.lng, 9), r.private) for r in releases.public_rows(df).collect()]
    assert sorted(got, key=repr) == sorted(
        [(None, None, -10.1, -160.0, True), ("L2", "Pond", 10.0, 20.0, False), (None, None, 10.0, 20.0, True), (None, "Pond", 10.0, 20.0, False)],
        key=repr,
    )


def test_repairs_known_spellings_only(spark):
    df = _raw(
        spark,
        {"subId": "ok"}, {"subId": "a", "obsDt": " 07/28/2024 06:05", "howMany": "x "}, {"subId": "b", "howMany": "4.0"},
        {"subId": "c", "obsDt": "02/30/2024"}, {"subId": "d", "howMany": "4.5"}, {"subId": "e", "howMany": "X", "lat": "north"},
    )
    repaired, left = releases.repair_rejects(C.rejects_of(df))
    assert sorted((r.subId, r.obsDt, r.howMany) for r in repaired.collect()) == [
        ("a", dt.datetime(2024, 7, 28, 6, 5), None), ("b", dt.datetime(2024, 3, 5), 4)
    ]
    assert sorted((r.subId, r.failed_column, r.value) for r in left.collect()) == [
        ("c", "obsDt", "02/30/2024"), ("d", "howMany", "4.5"), ("e", "howMany", "X")
    ]
