"""Records bound to names by their own file's header."""

from __future__ import annotations

from fieldobs.sources.snapshots import file_facts, records_by_header

LINES = "object_name string, generation bigint, line_no int, line string"
NAMES = ["speciesCode", "lat", "lng"]


def test_fields_follow_the_names_of_each_header(spark):
    # Made-up files with odd headers and records.
    lines = [
        ("swapped", 1, 1, "﻿lng,lat,speciesCode\r"),
        ("swapped", 1, 2, "-73.5,40.5,robin\r"),
        ("swapped", 1, 3, '"",40.5'),
        ("absent", 1, 1, "obsId,speciesCode"),
        ("absent", 1, 2, "O1,wren,surplus"),
        ("twice", 1, 1, "lat,speciesCode,lat"),
        ("twice", 1, 2, "1.5,crow,2.5"),
        ("empty", 1, 1, ""),
        ("empty", 1, 2, "x"),
        ("headless", 1, 2, "jay,1.5,2.5"),
    ]
    bound = records_by_header(spark.createDataFrame(lines, LINES), NAMES)
    assert sorted((r.object_name, r.line_no, *(r[c] for c in NAMES)) for r in bound.collect()) == [
        ("absent", 2, "wren", None, None),
        ("empty", 2, None, None, None),
        ("swapped", 2, "robin", "40.5", "-73.5"),
        ("swapped", 3, None, "40.5", None),
        ("twice", 2, "crow", "1.5", None),
    ]
    # A name is looked up in the header once per file, not in every record.
    assert bound._jdf.queryExecution().optimizedPlan().toString().count("array_position(") == len(NAMES)


def test_only_headers_and_open_quotes_tell_about_a_file(spark):
    # Made-up files; the quoted fields close on the same line but for one.
    lines = [
        ("plain", 1, 1, "\ufefflat,lng\r"),
        ("plain", 1, 2, '"1.5",2.5\r'),
        ("spanning", 1, 1, "lat,lng"),
        ("spanning", 1, 2, '1.5,"2'),
        ("spanning", 1, 3, '.5"'),
        ("headless", 1, 2, "1.5,2.5"),
        ("headless", 1, None, '"'),
        ("headless", 1, 3, None),
    ]
    found = file_facts(spark.createDataFrame(lines, LINES)).select("object_name", "header", "spans_lines")
    assert sorted(map(tuple, found.collect())) == [("plain", "lat,lng", False), ("spanning", "lat,lng", True)]
