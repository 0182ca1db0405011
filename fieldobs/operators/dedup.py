"""Folding repeated observations, and merging loads into a table keyed by checklist and species."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RECORD_COLUMNS
from ..session import path_exists

UPSERT_KEY = ["subId", "speciesCode"]


def dedup_observations(typed: DataFrame, loaded_at: str = "loaded_at") -> DataFrame:
    """One row per distinct typed observation (NULLs equal), with ``copies`` and ``first_loaded_at``.

    A grouping on all 13 values: Spark aggregates partially on each executor, so the shuffle carries one row
    per distinct observation per task rather than every copy.
    """
    return typed.groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min(loaded_at).alias("first_loaded_at")
    )


def _winner() -> F.Column:
    # Greatest load time wins; among equal load times the greatest 13 values in column order, NULL lowest.
    return F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in RECORD_COLUMNS])).alias("_w")


def upsert(table: DataFrame | None, batch: DataFrame, loaded_at: str = "loaded_at", buckets: int | None = None) -> DataFrame:
    """Merge ``batch`` (typed rows with ``loaded_at``) into a table keyed by (subId, speciesCode).

    Matching keys are updated to the row with the latest load (ties by the greatest values), new keys are
    inserted, and ``versions`` counts the rows merged for each key. The merge is one grouping of the table and
    the batch on the key; the winner is a ``max`` of a struct, which aggregates partially. If ``table`` is stored in so many
    ``buckets`` by the key, only the batch is shuffled, to the same buckets.
    """
    incoming = batch.select(*RECORD_COLUMNS, F.col(loaded_at).alias("updated_at"), F.lit(1).cast("bigint").alias("versions"))
    if buckets:
        incoming = incoming.repartition(buckets, *UPSERT_KEY)
    both = incoming if table is None else table.select(*RECORD_COLUMNS, "updated_at", "versions").unionByName(incoming)
    merged = both.groupBy(*UPSERT_KEY).agg(_winner(), F.sum("versions").alias("versions"))
    record = [F.col(c) if c in UPSERT_KEY else F.col(f"_w.{c}").alias(c) for c in RECORD_COLUMNS]
    return merged.select(*record, F.col("_w.updated_at").alias("updated_at"), "versions")


def _catalog_name(path: str) -> str:
    return f"keyed_{md5(path.encode()).hexdigest()}"


def bucketed_version(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """A stored version of the keyed table, read so that Spark knows its buckets.

    Spark keeps buckets in its catalog only, so the files get an entry there if this session has none.
    """
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        keys = ", ".join(UPSERT_KEY)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)


def merge_batch(
    spark: SparkSession, table_path: str, batch: DataFrame, batch_id: str, loaded_at: str = "loaded_at", buckets: int | None = None
) -> bool:
    """Merge ``batch`` into the keyed table at ``table_path`` once; a batch id already merged changes nothing.

    The table is versioned: each merge writes ``v<n>`` and records the batch id in a small merge log beside it
    (one row per merge, read to the driver), so a retried or repeated merge of the same input is skipped and a
    failed merge leaves the previous version in place. Versions are stored in buckets by the key, so a merge shuffles its
    batch and never the table. The first merge sets how many: ``buckets``, or else the session's shuffle partitions. Returns
    True when the batch was merged.
    """
    log_path = f"{table_path}/_merges"
    log = spark.read.parquet(log_path).collect() if path_exists(spark, log_path) else []
    if any(r.batch_id == batch_id for r in log):
        return False
    version = len(log)
    buckets = log[0].buckets if log else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    before, path = f"{table_path}/v{version - 1}", f"{table_path}/v{version}"
    merged = upsert(bucketed_version(spark, before, buckets) if version else None, batch, loaded_at, buckets)
    writer = merged.write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, *UPSERT_KEY).sortBy(*UPSERT_KEY).saveAsTable(_catalog_name(path))
    spark.createDataFrame([(batch_id, version, buckets)], "batch_id string, version int, buckets int").write.mode("append").parquet(log_path)
    if version:
        spark.sql(f"DROP TABLE {_catalog_name(before)}")  # the entry only; its files stay
    return True


def read_keyed(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of a keyed table written by :func:`merge_batch`."""
    version = spark.read.parquet(f"{table_path}/_merges").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table_path}/v{version}")
