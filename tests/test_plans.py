"""Physical plans keep their intended shape: no shuffle or Python in cleaning, filters pushed to the scan."""

from __future__ import annotations

from fieldobs.operators import geo as G
from fieldobs.plans import observations, reports, snapshots, tables
from fieldobs.session import work_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_cleaning_has_no_keyed_shuffle_and_no_python(spark, sf_mid):
    plan = _plan(observations.typed_raw(spark, sf_mid))
    assert "hashpartitioning" not in plan.lower()
    assert not any(node in plan for node in PYTHON_NODES)


def test_load_job_runs_without_python(spark, sf_mid):
    result = snapshots.load_lines(snapshots.lines(spark, sf_mid))
    plan = _plan(result.typed)
    assert not any(node in plan for node in PYTHON_NODES)


def test_map_table_radius_filter_reaches_the_scan(spark, sf_mid):
    path = work_path(spark, "plan_map")
    tables.write_map_table(observations.typed_raw(spark, sf_mid), path)
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        near = G.within_distance(spark.read.schema(tables.MAP_SCHEMA).parquet(path))
        plan = _plan(near)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(geography.lat" in plan and "LessThanOrEqual(geography.lng" in plan


def test_reports_scan_only_needed_columns(spark, sf_mid):
    plan = _plan(reports.species_name_conflicts(spark, sf_mid))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "comName" in read and "loaded_at" not in read and "locName" not in read


def test_typed_reports_leave_unused_text_unread(spark, sf_mid):
    plan = _plan(reports.daily_species_counts(spark, sf_mid))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "speciesCode" in read and "comName" not in read and "sciName" not in read


def test_load_time_filter_reaches_the_scan(spark, sf_mid):
    for batch in tables._batches(spark, sf_mid):
        plan = _plan(batch)
        pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
        assert "loaded_at" in pushed.split("ReadSchema")[0]


def test_checklist_summary_shuffles_once_by_checklist(spark, sf_mid):
    plan = _final_plan(reports.checklist_summary(spark, sf_mid))
    assert plan.count("hashpartitioning(subId") == 1


def test_command_line_runner_writes_a_query_result(spark, sf_small):
    from fieldobs.__main__ import main

    out = work_path(spark, "cli_test")
    main(["uploads.upload_event_dedup", sf_small, out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["id", "type"] and written.count() > 0


def test_radius_search_skips_most_of_the_map_table(spark, sf_mid, tmp_path):
    """Rows are stored in map order, so few row groups have coordinate ranges that touch the search box."""
    import pyarrow.parquet as pq

    path = tmp_path / "map"
    typed = observations.typed_raw(spark, sf_mid)
    G.in_map_order(G.with_geography(typed)).write.option("parquet.block.size", 30_000).parquet(str(path))
    assert spark.read.parquet(str(path)).count() == typed.count()
    groups = touched = 0
    for file in path.glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            columns = [meta.row_group(g).column(i) for i in range(meta.num_columns)]
            of = {c.path_in_schema: c.statistics for c in columns}
            lat, lng = of["geography.lat"], of["geography.lng"]
            groups += 1
            touched += lat.has_min_max and lat.min < 40.88 and lat.max > 40.69 and lng.min < -73.84 and lng.max > -74.09
    assert groups >= 20 and touched <= groups / 3, (touched, groups)


def test_merges_shuffle_only_the_batch(spark, sf_small):
    from fieldobs.operators.dedup import bucketed_version, merge_batch, upsert

    path = work_path(spark, "bucketed")
    typed = observations.typed_raw(spark, sf_small, keep=("loaded_at",))
    assert merge_batch(spark, path, typed, "first", buckets=6) and not merge_batch(spark, path, typed, "first")
    merged = upsert(bucketed_version(spark, f"{path}/v0", 6), typed.limit(50), buckets=6)
    plan = _plan(merged)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(subId") == 1, plan
