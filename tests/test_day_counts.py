"""Running day counts equal a count over all rows, and known checklists and locations add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldobs.operators.clean import typed_observations
from fieldobs.plans.reports import daily_species_counts_of
from fieldobs.streaming import observations


def test_repeated_rows_add_no_checklists(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/raw_observations.parquet").limit(300)
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    raw.coalesce(1).write.parquet(landing)
    for batch in range(2):
        observations.start_daily_species_counts(spark, landing, raw.schema, sink, checkpoint).awaitTermination()
        landed = spark.read.parquet(landing).localCheckpoint()
        want = daily_species_counts_of(typed_observations(landed))
        got = observations.latest_day_counts(spark, sink)
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
        if batch == 0:
            landed.coalesce(1).write.mode("append").parquet(landing)
    second = spark.read.parquet(sink).filter(F.col("ingest_batch") == 1)
    assert second.agg(F.sum("rows") > 0, F.sum("checklists"), F.sum("locations")).first()[:] == (True, 0, 0)


def test_batches_save_only_the_state_they_changed(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/raw_observations.parquet").limit(300)
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    raw.write.parquet(landing)
    observations.start_daily_species_counts(spark, landing, raw.schema, sink, checkpoint).awaitTermination()
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
