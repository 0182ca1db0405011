"""Streams over appended observations and upload notices: the near-centre feed, running day counts, and
notice deduplication.

Inputs are folders of Parquet files that grow as rows are appended. Each query keeps its progress (and any
per-key state) in its checkpoint folder, so stopping and restarting neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.casts import utc_date
from ..operators import clean as C
from ..operators import geo as G
from ..session import keep_state_on_disk
from ..sources.feeds import explode_records
from .ingest import write_batch


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def start_radius_feed(
    spark: SparkSession,
    source_dir: str,
    schema,
    sink_path: str,
    checkpoint_path: str,
    lat0: float = G.MAP_CENTRE_LAT,
    lng0: float = G.MAP_CENTRE_LNG,
    radius_m: float = G.MAP_RADIUS_M,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the near-centre observation list current: each appended raw row is cleaned, typed and, when its
    point is within ``radius_m`` of the centre, appended to the Parquet sink with its distance.

    The query is stateless and the file sink commits each batch once, so late rows (old ``obsDt``) pass like
    any other and a restart resumes exactly after the last committed batch.
    """
    raw = _reader(spark, schema, max_files_per_trigger).parquet(source_dir)
    typed = C.typed_observations(raw, keep=("loaded_at",))
    near = G.within_distance(G.with_geography(typed), lat0, lng0, radius_m)
    out = near.select("subId", "speciesCode", "locId", "lat", "lng", "distance_m", "loaded_at")
    return (
        out.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


_DAY_KEY = ("obs_date", "speciesCode")


def start_daily_species_counts(
    spark: SparkSession,
    source_dir: str,
    schema,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-day, per-species counts over appended raw rows, late rows included.

    The state store keeps one small entry for each checklist and location of a (day, species), spread over all tasks, so
    a frequent species needs no large value; no watermark, so a row that arrives long after its day still counts. Every
    batch writes what it adds to each key; :func:`latest_day_counts` sums that up. Sinks and checkpoints of versions that
    wrote totals cannot be continued.
    """
    keep_state_on_disk(spark)
    raw = _reader(spark, schema, max_files_per_trigger).parquet(source_dir)
    typed = C.typed_observations(raw).filter(F.col("obsDt").isNotNull())
    keyed = typed.select(
        utc_date("obsDt").alias("obs_date"), "speciesCode", "subId", "locId", "howMany"
    )
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = keyed.select(
        *_DAY_KEY, one.alias("rows"), none.alias("checklists"), none.alias("locations"), F.col("howMany").cast("long").alias("individuals")
    )
    ids = F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("subId", "locId")))
    new = keyed.select(*_DAY_KEY, F.inline(ids)).filter(F.col("id").isNotNull()).dropDuplicates([*_DAY_KEY, "kind", "id"])
    new = new.select(
        *_DAY_KEY,
        none.alias("rows"),
        (F.col("kind") == "subId").cast("long").alias("checklists"),
        (F.col("kind") == "locId").cast("long").alias("locations"),
        F.lit(None).cast("long").alias("individuals"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_summed(batch), sink_path, batch_id)

    return (
        rows.unionByName(new).writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAY_KEY).agg(*(F.sum(c).alias(c) for c in ("rows", "checklists", "locations", "individuals")))


def latest_day_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current totals from the sink of :func:`start_daily_species_counts`: the sum of what all batches added."""
    return _summed(spark.read.parquet(sink_path))


def start_notice_dedup(
    spark: SparkSession,
    source_dir: str,
    schema,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Pass each upload notice on once as notices stream in, dropping redeliveries however late they come.

    The state store keeps one small entry per id: its earliest notice, and the times of the first and latest batch that
    held it. An id is new if both are the same, so the check never scans earlier output; within a batch the earliest
    delivery wins. A batch keeps its time when it runs again. Read the sink with
    :func:`fieldobs.streaming.ingest.read_batches`. Checkpoints of versions that kept only the ids cannot be continued.
    """
    keep_state_on_disk(spark)
    stream = _reader(spark, schema, max_files_per_trigger).parquet(source_dir)
    notice = F.struct(
        F.col("received_at").isNull().alias("undated"),
        "received_at",
        "type",
        F.col("data.bucket").alias("bucket"),
        F.col("data.name").alias("name"),
        F.col("data.generation").alias("generation"),
    )
    seen = stream.select("id", notice.alias("notice"), F.current_timestamp().alias("batch_time")).groupBy("id").agg(
        F.min("notice").alias("notice"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("latest_batch")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("first_batch = latest_batch")
        columns = ("type", "bucket", "name", "generation", "received_at")
        write_batch(new.select("id", *(F.col("notice")[c].alias(c) for c in columns)), sink_path, batch_id)

    return (
        seen.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


ALERT_KEY = ["centre_id", "subId", "speciesCode"]


def start_notable_alerts(
    spark: SparkSession,
    source_dir: str,
    schema,
    centres: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert once for each notable sighting within a centre's radius as feed responses land in ``source_dir``.

    A sighting is a checklist and species; records without either are passed over. The feed repeats a sighting for days, so
    the keys of all alerts given are remembered: neither a repeat, in whatever order responses arrive, nor a restart alerts
    again. ``centres`` has ``centre_id``, ``lat``, ``lng`` and ``radius_m``.
    """
    keep_state_on_disk(spark)
    responses = _reader(spark, schema, max_files_per_trigger).parquet(source_dir).filter("notable")
    sightings = C.typed_observations(explode_records(responses)).filter("subId IS NOT NULL AND speciesCode IS NOT NULL")
    near = G.radius_search_centres(G.with_geography(sightings), centres.select("centre_id", "lat", "lng", "radius_m"))
    alerts = near.select(*ALERT_KEY, "locId", "obsDt", "distance_m").dropDuplicates(ALERT_KEY)
    return (
        alerts.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
