"""Cleaning, recovery, typing, point and CSV rules on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fieldobs.functions.geo import EARTH_RADIUS_M, bounding_box, geo_point, haversine_m, wrap_lng
from fieldobs.operators import clean as C
from fieldobs.operators import geo as G
from fieldobs.plans.snapshots import load_lines
from fieldobs.schema import RECORD_COLUMNS, RECORD_HEADER
from fieldobs.sources import snapshots as SN

# (case, [locName, lat, lng] in, [locName, lat, lng] out after typing)
RECOVERY_CASES = [
    ("both present: no parse, no trim", [" Pond, 1.5, 2.5", "40.7", "-73.9"], [" Pond, 1.5, 2.5", 40.7, -73.9]),
    ("both missing", ["Pond, 40.78, -73.96", "", ""], ["Pond", 40.78, -73.96]),
    ("one missing: both are replaced", ["Pond, 40.78, -73.96", "10.0", ""], ["Pond", 40.78, -73.96]),
    ("no match: name is still trimmed", ["\t Pond ", "10.0", ""], ["Pond", 10.0, None]),
    ("parsed zero is discarded", ["Equator, 0.0, 32.5", "", ""], ["Equator", None, 32.5]),
    ("parsed zero keeps the old value", ["Equator, -0.0, 32.5", "7.5", ""], ["Equator", 7.5, 32.5]),
    ("the string 0 counts as present", ["Pond, 1.5, 2.5", "0", "0.0"], ["Pond, 1.5, 2.5", 0.0, 0.0]),
    ("commas in the name, plus sign", ["Pond, N side ,+40.50,-73.96", "", ""], ["Pond, N side", 40.5, -73.96]),
    ("the last two numbers win", ["A, 1.5, 2.5, 3.5", "", ""], ["A, 1.5", 2.5, 3.5]),
    ("integers do not match", ["A, 40, -73", "", ""], ["A, 40, -73", None, None]),
    ("a bare pair does not match", ["40.7, -73.9", "", ""], ["40.7, -73.9", None, None]),
    ("parentheses do not match", ["A (40.7, -73.9)", "", ""], ["A (40.7, -73.9)", None, None]),
    ("a trailing space defeats the match", ["A, 1.5, 2.5 ", "", ""], ["A, 1.5, 2.5", None, None]),
    ("empty name", [", 1.5,2.5", "", ""], ["", 1.5, 2.5]),
    ("no range check", ["A, 123.4, 567.8", "", ""], ["A", 123.4, 567.8]),
    ("null name: row survives", [None, None, None], [None, None, None]),
    ("no-break spaces around numbers", ["Pond, 40.5, -73.9", "", ""], ["Pond", 40.5, -73.9]),
    ("non-ASCII digits do not match", ["Pond, ٤٠.5, -73.9", "", ""], ["Pond, ٤٠.5, -73.9", None, None]),
]


def _raw_rows(spark, triples):
    rows = []
    for i, (name, lat, lng) in enumerate(triples):
        rec = {c: None for c in RECORD_COLUMNS}
        rec.update(speciesCode="amerob", locId="L1", subId=f"S{i}", locName=name, lat=lat, lng=lng)
        rows.append(tuple(rec[c] for c in RECORD_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RECORD_COLUMNS))


def test_recovery_cases(spark):
    df = _raw_rows(spark, [c[1] for c in RECOVERY_CASES])
    typed = {r.subId: r for r in C.typed_observations(df).collect()}
    assert len(typed) == len(RECOVERY_CASES)
    for i, (case, _, (name, lat, lng)) in enumerate(RECOVERY_CASES):
        r = typed[f"S{i}"]
        assert (r.locName, r.lat, r.lng) == (name, lat, lng), case


def test_recovery_keeps_matched_text(spark):
    df = _raw_rows(spark, [["Pond, +40.500, -0.0", "", "7"], ["Pond, 0.0005, 2.5", "", ""]])
    out = {r.subId: r for r in C.backfill_coords(C.conform_schema(df)).collect()}
    assert (out["S0"].lat, out["S0"].lng, out["S0"].locName) == ("+40.500", "7", "Pond")
    assert out["S1"].lat == "0.0005"


def test_cast_rules(spark):
    # Each row makes one column fail or pass; made-up values covering the accepted forms.
    cases = [
        ({"obsDt": "2024-07-28 07:15"}, None),
        ({"obsDt": " 2024-07-28 "}, None),
        ({"obsDt": "2024-07-28 07:15:09"}, None),
        ({"obsDt": "07/28/2024 07:15"}, "obsDt"),
        ({"obsDt": "2024-02-30"}, "obsDt"),
        ({"howMany": " 7"}, None),
        ({"howMany": "-1"}, None),
        ({"howMany": "4.0"}, "howMany"),
        ({"howMany": "X"}, "howMany"),
        ({"howMany": ""}, None),
        ({"lat": "NaN"}, "lat"),
        ({"lat": "1e5"}, "lat"),
        ({"lat": "+40.5"}, None),
        ({"obsValid": "TRUE"}, None),
        ({"obsValid": "1"}, "obsValid"),
        ({"obsValid": "yes"}, "obsValid"),
        ({"howMany": "X", "obsDt": "bad"}, "obsDt"),
    ]
    rows = []
    for i, (vals, _) in enumerate(cases):
        rec = {c: None for c in RECORD_COLUMNS}
        rec.update(speciesCode="x", locId="L", subId=f"S{i}", **vals)
        rows.append(tuple(rec[c] for c in RECORD_COLUMNS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RECORD_COLUMNS))
    got = {r.subId: r.failed_column for r in C.clean_records(df).collect()}
    for i, (vals, want) in enumerate(cases):
        assert got[f"S{i}"] == want, vals
    typed = {r.subId: r for r in C.typed_observations(df).collect()}
    assert typed["S1"].obsDt.isoformat().startswith("2024-07-28T00:00")
    assert typed["S5"].howMany == 7
    assert typed["S13"].obsValid is True


def test_timestamps_are_utc_in_any_session_zone(spark):
    df = _raw_rows(spark, [["x", "1.0", "2.0"]]).withColumn("obsDt", F.lit("2024-07-28 07:15"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = C.typed_observations(df).select(F.unix_micros("obsDt")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == 1722150900 * 1_000_000


POINT_CASES = [
    ("centre", 40.785091, -73.968285, 0.0, True),
    ("just inside", 40.8749, -73.968285, 9986.3, True),
    ("just outside", 40.8752, -73.968285, 10019.7, False),
    ("in the box, outside the circle", 40.865, -73.862, 12606.8, False),
    ("extract centre", 40.939999, -73.826111, 20967.8, False),
    ("arguments swapped", -73.968285, 40.785091, 15086269.6, False),
    ("longitude plus 360", 40.785091, 286.031715, 0.0, True),
    ("missing coordinate", None, -73.9, None, False),
    ("latitude out of range", 123.4, -73.9, None, False),
]


def test_radius_cases(spark):
    rows = [(name, lat, lng) for name, lat, lng, _, _ in POINT_CASES]
    df = G.with_geography(spark.createDataFrame(rows, "name string, lat double, lng double"))
    near = {r.name: r.distance_m for r in G.within_distance(df).collect()}
    dist = {
        r.name: r.d
        for r in df.select("name", haversine_m(F.col("geography.lat"), F.col("geography.lng"), 40.785091, -73.968285).alias("d")).collect()
    }
    for name, _, _, want_d, kept in POINT_CASES:
        assert (name in near) == kept, name
        if want_d is None:
            assert dist[name] is None, name
        else:
            assert round(dist[name], 1) == pytest.approx(want_d, abs=0.11), name


def test_point_wrapping_and_validity(spark):
    rows = [(1.0, 181.0), (1.0, -180.0), (1.0, 180.0), (1.0, 540.5), (90.0, 10.0), (-90.5, 10.0), (1.0, float("nan")), (float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "lat double, lng double").select(geo_point("lat", "lng").alias("p"))
    got = [r.p for r in df.collect()]
    assert got[0].lng == pytest.approx(-179.0)
    assert got[1].lng == -180.0 and got[2].lng == -180.0
    assert got[3].lng == pytest.approx(-179.5)
    assert got[4].lat == 90.0
    assert got[5] is None and got[6] is None and got[7] is None


@pytest.mark.parametrize(
    "lat0,lng0,radius",
    [(40.78, -73.97, 10000.0), (89.95, 12.0, 20000.0), (-16.8, 179.95, 30000.0), (-16.5, -179.9, 30000.0), (0.0, -30.0, 1000.0), (78.2, 15.6, 50000.0)],
)
def test_bounding_box_loses_no_point(spark, lat0, lng0, radius):
    rnd = random.Random(7)
    pts = []
    ang = radius / EARTH_RADIUS_M
    for _ in range(4000):
        # Random points at up to 1.2 radii from the centre, by bearing and distance on the sphere.
        d = ang * 1.2 * math.sqrt(rnd.random())
        b = rnd.uniform(0, 2 * math.pi)
        la0, lo0 = math.radians(lat0), math.radians(lng0)
        la = math.asin(math.sin(la0) * math.cos(d) + math.cos(la0) * math.sin(d) * math.cos(b))
        lo = lo0 + math.atan2(math.sin(b) * math.sin(d) * math.cos(la0), math.cos(d) - math.sin(la0) * math.sin(la))
        pts.append((math.degrees(la), math.degrees(lo)))
    df = spark.createDataFrame(pts, "lat double, lng double").withColumn("w", wrap_lng("lng"))
    d = haversine_m("lat", "w", lat0, lng0)
    inside = df.filter(d <= radius)
    boxed = inside.filter(bounding_box("lat", "w", lat0, lng0, radius))
    assert inside.count() == boxed.count() > 0


def _lines(spark, files):
    rows = []
    for (name, gen), text_lines in files.items():
        for i, line in enumerate(text_lines, start=1):
            rows.append((name, gen, i, line))
    return spark.createDataFrame(rows, "object_name string, generation bigint, line_no int, line string")


# A landed snapshot with the edge cases of the load rules (made-up rows).
EDGE_FILE = [
    RECORD_HEADER,
    "amerob,American Robin,Turdus migratorius,L100,North Pond,2024-07-28 07:15,3,40.7851,-73.9683,True,False,False,S1",
    'blujay,Blue Jay,Cyanocitta cristata,L101,"Yard, 40.80, -73.95",2024-07-28 08:00,1,,,True,False,True,S2',
    'norcar,Northern Cardinal,Cardinalis cardinalis,L102,"The ""Point"", Café side",2024-07-28,2,40.94,-73.8261,True,True,False,S3',
    "mallar,Mallard,Anas platyrhynchos,L100,North Pond,2024-07-28 09:00,,40.7851,-73.9683,True,False,False,S4",
    "cangoo,Canada Goose,Branta canadensis,L100,North Pond,2024-07-28 09:05,X,40.7851,-73.9683,True,False,False,S5",
    "",
    "houspa,House Sparrow,Passer domesticus,L100,North Pond,2024-07-28 09:10,9,40.7851,-73.9683,True,False,False,S6,extra",
    "osprey,Osprey,Pandion haliaetus,L103",
]


def test_load_rules_on_edge_file(spark):
    crlf = [line + "\r" for line in EDGE_FILE]
    bom = ["﻿" + EDGE_FILE[0]] + EDGE_FILE[1:]
    no_count = [EDGE_FILE[0].replace("howMany,", "")] + EDGE_FILE[1:3]
    files = {("a.csv", 1): EDGE_FILE, ("a.csv", 2): crlf, ("b.csv", 1): bom, ("c.csv", 1): no_count, ("d.csv", 1): [RECORD_HEADER]}
    result = load_lines(_lines(spark, files))
    typed = result.typed.collect()
    per_file = {}
    for r in typed:
        per_file.setdefault((r.object_name, r.generation), []).append(r)
    for key in [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]:
        rows = {r.subId: r for r in per_file[key]}
        # Six records load: the short osprey row has no checklist id; the goose with count X is rejected.
        assert sorted(map(str, rows)) == ["None", "S1", "S2", "S3", "S4", "S6"]
        assert (rows["S2"].locName, rows["S2"].lat, rows["S2"].lng) == ("Yard", 40.8, -73.95)
        assert rows["S3"].locName == 'The "Point", Café side'
        assert rows["S3"].obsDt.isoformat().startswith("2024-07-28T00:00")
        assert rows["S4"].howMany is None
    assert ("c.csv", 1) not in per_file and ("d.csv", 1) not in per_file
    rejects = result.rejects.collect()
    assert sorted((r.object_name, r.generation, r.failed_column, r.value) for r in rejects) == sorted(
        [("a.csv", 1, "howMany", "X"), ("a.csv", 2, "howMany", "X"), ("b.csv", 1, "howMany", "X")]
    )
    assert sorted(r.object_name for r in result.bad_files.collect()) == ["c.csv"]


@pytest.mark.parametrize("chunk", [1, 2, 3, 100_000])
def test_multi_line_records_by_header(spark, chunk):
    files = {
        ("m.csv", 1): [
            "speciesCode,comName,locName,lng,lat,subId\r",
            'a,A,"North\r',
            'Pond, 1.5, 2.5",7.0,8.0,S1\r',
            "\r",
            'b,"B ""x"", y",Place,3.0,4.0,S2\r',
            'c,C,"open',
            "",
            'still open",5.0,6.0,S3',
        ],
    }
    ln = _lines(spark, files)
    got = {r.subId: r for r in SN.bind_by_header(SN.assemble_records(ln, chunk_lines=chunk), ln).collect()}
    assert sorted(got) == ["S1", "S2", "S3"]
    assert got["S1"].locName == "North\nPond, 1.5, 2.5"
    assert (got["S1"].lat, got["S1"].lng) == ("8.0", "7.0")
    assert got["S2"].comName == 'B "x", y'
    assert got["S3"].locName == "open\n\nstill open"
    assert got["S1"].howMany is None


def _random_field(rnd):
    # Made-up field text: plain words, commas, quotes and line breaks inside quoted fields.
    kind = rnd.random()
    word = rnd.choice(["Pond", "Marsh", "a b", "Café", "x", ""])
    if kind < 0.5:
        return word, word
    text = rnd.choice([word + ", side", 'The "Point"', word + "\nnext line", "\n", "two\n\nbreaks", word])
    return text, '"' + text.replace('"', '""') + '"'


@pytest.mark.parametrize("chunk", [1, 4, 100_000])
def test_random_multi_line_files_match_python_csv(spark, chunk):
    import csv
    import io

    rnd = random.Random(11 + chunk)
    header = ["speciesCode", "locName", "comName", "subId"]
    files, want = {}, []
    for f in range(6):
        text_lines = [",".join(header)]
        for r in range(rnd.randint(0, 12)):
            if rnd.random() < 0.15:
                text_lines.append("")
            values, cells = zip(*[_random_field(rnd) for _ in header])
            text_lines.extend(",".join(cells).split("\n"))
        files[(f"f{f}.csv", 1)] = text_lines
        for rec in csv.reader(io.StringIO("\n".join(text_lines[1:]))):
            if rec:
                d = dict(zip(header, rec))
                want.append((f"f{f}.csv", *[(d.get(c) or None) for c in RECORD_COLUMNS]))
    ln = _lines(spark, files)
    got = SN.bind_by_header(SN.assemble_records(ln, chunk_lines=chunk), ln).select("object_name", *RECORD_COLUMNS)
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))


def test_strict_load_fails_on_values_that_do_not_convert(spark):
    from fieldobs.operators.clean import RejectedRowsError
    from fieldobs.plans.snapshots import run_load
    from fieldobs.session import work_path

    base = work_path(spark, "strict_test")
    result = load_lines(_lines(spark, {("a.csv", 1): EDGE_FILE}))
    with pytest.raises(RejectedRowsError, match="howMany='X'"):
        run_load(result, f"{base}/t", f"{base}/r", f"{base}/b", strict=True)
    clean = load_lines(_lines(spark, {("a.csv", 1): EDGE_FILE[:2]}))
    run_load(clean, f"{base}/t", f"{base}/r", f"{base}/b", strict=True)
    assert spark.read.parquet(f"{base}/t").count() == 1


def test_compact_descriptor_drives_a_load(spark):
    from fieldobs.plans.snapshots import descriptor_load_lines, parse_compact_descriptor

    fields = parse_compact_descriptor("speciesCode:STRING:REQUIRED, obsDt:TIMESTAMP, howMany:INTEGER, lat:FLOAT, subId:STRING")
    assert fields[0] == ("speciesCode", "STRING", "REQUIRED") and fields[2] == ("howMany", "INTEGER", "NULLABLE")
    with pytest.raises(ValueError):
        parse_compact_descriptor("speciesCode:TEXT")
    result = descriptor_load_lines(_lines(spark, {("a.csv", 1): EDGE_FILE}), fields, C.backfill_coords)
    got = {r.subId: r for r in result.typed.collect()}
    assert result.typed.columns == ["speciesCode", "obsDt", "howMany", "lat", "subId"]
    assert got["S2"].lat == 40.8 and got["S4"].howMany is None and "S5" not in got
    assert {(r.failed_column) for r in result.rejects.collect()} == {"howMany"}


def test_rejects_are_stored_beside_the_cleaned_rows(spark, sf_small):
    from fieldobs.plans import observations
    from fieldobs.session import work_path

    raw, base = observations.raw(spark, sf_small), work_path(spark, "clean_test")
    typed, rejects = observations.clean_to(raw, base)
    assert typed.count() + rejects.count() == raw.count() and rejects.columns[-2:] == ["failed_column", "value"]
    stored = spark.read.parquet(f"{base}/rejects").collect()
    assert stored and sorted(map(str, stored)) == sorted(map(str, C.rejects_of(raw, observations.LANDING_COLUMNS).collect()))
