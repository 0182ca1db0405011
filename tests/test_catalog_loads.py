"""Loads into named catalog tables, on made-up snapshot files and on the landed ones."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldobs.operators.rows import expand_rows
from fieldobs.plans import catalog, snapshots
from fieldobs.schema import RECORD_COLUMNS, RECORD_HEADER
from fieldobs.sinks.catalog import append_table, replace_table, work_database


def made_up_lines(spark, files):
    """A line table of files given as ``{(name, generation): [place, ...]}``, one good record for each place."""
    rows = []
    for (name, generation), places in files.items():
        header = RECORD_HEADER if places is not None else "wrong,header"
        records = [f"owl,Owl,Strix,L1,{p},2024-01-01,{'X' if p == 'bad' else 1},1.0,2.0,True,False,False,S1" for p in (["x"] if places is None else places)]
        rows += [(name, generation, i, text) for i, text in enumerate([header, *records], 1)]
    return spark.createDataFrame(rows, "object_name string, generation bigint, line_no int, line string")


def test_a_failed_replacement_leaves_the_earlier_rows(spark):
    table = f"{work_database(spark)}.numbers"
    replace_table(spark.range(5), table)
    replace_table(spark.table(table).filter("id > 2"), table)  # computed from the table itself
    assert sorted(r.id for r in spark.table(table).collect()) == [3, 4]
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, table)
    with pytest.raises(ValueError, match="columns"):
        replace_table(spark.range(5).selectExpr("id AS other"), table)
    append_table(spark.range(1), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 3, 4]


def test_newest_usable_upload_is_current_in_any_order(spark):
    files = {
        ("a.csv", 1): ["a1", "a1"], ("a.csv", 3): ["a3", "a3", "bad"], ("a.csv", 2): ["a2"], ("a.csv", 4): None, ("a.csv", 5): ["bad"],
        ("b.csv", 9): ["b9"], ("b.csv", 10): [], ("c.csv", 1): None,
    }
    lines = made_up_lines(spark, files)
    want = [("a.csv", 3, "a3"), ("a.csv", 3, "a3"), ("b.csv", 9, "b9")]
    for order in ([1, 3, 9, 2, 4, 5, 10], [10, 5, 4, 3, 2, 1, 9, 3]):
        table = f"{work_database(spark)}.current"
        for generations in (order[:3], order[3:], order):
            catalog.refresh_current(lines.filter(F.col("generation").isin(generations)), table)
            held = [tuple(r) for r in spark.table(table).select("object_name", "generation", "locName").collect()]
        assert sorted(held) == want
        refused = {tuple(r) for r in spark.table(f"{table}_refused").collect()}
        assert refused == {("a.csv", 4, "wrong header"), ("a.csv", 5, "no record loads"), ("b.csv", 10, "no record loads"), ("c.csv", 1, "wrong header")}


def test_each_feed_fills_its_own_table(spark, sf_small):
    loaded = snapshots.load_lines(snapshots.lines(spark, sf_small)).typed
    name = F.when(F.col("object_name") == "recent_notable_observations.csv", "notable_sightings").otherwise("recent_sightings")
    want = Counter(map(tuple, loaded.select(name, *RECORD_COLUMNS).collect()))
    assert Counter(map(tuple, catalog.feed_tables_load(spark, sf_small).collect())) == want


def test_load_through_a_row_function(spark, sf_small):
    got = Counter(map(tuple, catalog.custom_transform_load(spark, sf_small).collect()))
    want = Counter()
    for r in snapshots.load_job(spark, sf_small).collect():
        parts = [] if r.locationPrivate or r.locName is None else [p.strip() for p in r.locName.split("--") if p.strip()]
        want.update(("--".join(parts[: i + 1]), i + 1, *r) for i in range(len(parts)))
    assert got == want and len(got) > 50


def test_a_row_function_may_return_many_rows_or_none(spark):
    rows = spark.createDataFrame([(25_000, "a"), (0, None), (3, "c")], "n int, name string")
    got = expand_rows(rows, lambda row: ((i, [row["name"]]) for i in range(row["n"])), "i long, names array<string>")
    assert got.columns == ["i", "names", "n", "name"]
    assert got.groupBy("name").agg(F.count("*"), F.max("i"), F.first("names")).orderBy("name").collect() == [("a", 25_000, 24_999, ["a"]), ("c", 3, 2, ["c"])]
    assert expand_rows(rows.limit(0), lambda row: [(1,)], "i long").count() == 0


def test_records_are_cleaned_once(spark, sf_small):
    """Typed rows and rejects are both read from what one pass has written."""
    result = snapshots.load_lines(snapshots.lines(spark, sf_small))
    for outcome in (result.typed, result.rejects):
        plan = outcome._jdf.queryExecution().executedPlan().toString()
        assert "load-outcomes" in plan and "snapshot_lines" not in plan and "PushedFilters" in plan
