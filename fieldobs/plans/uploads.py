"""Queries over upload notices from the object store: object paths and redelivery folding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import UPLOAD_EVENTS, read_table

# Scheme of the object store that uploaded snapshots land in.
OBJECT_SCHEME = "gs://"
FINALIZED = "object.v1.finalized"


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_EVENTS)


def object_path(bucket: str | Column = "data.bucket", name: str | Column = "data.name") -> Column:
    """Path of the uploaded object: scheme, bucket, '/', name; NULL when bucket or name is NULL."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(OBJECT_SCHEME), b, F.lit("/"), n)


def upload_event_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every notice (redeliveries included) with the path of the object to load."""
    return notices(spark, data_dir).select("id", "type", "received_at", object_path().alias("path"))


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per notice id: the first arrival's fields and the number of deliveries.

    ``min`` of a struct led by the arrival time picks the first delivery and aggregates partially, so a notice
    delivered many times is folded on each executor before the shuffle.
    """
    first = F.min(
        F.struct(
            "received_at",
            "type",
            F.col("data.bucket").alias("bucket"),
            F.col("data.name").alias("name"),
            F.col("data.generation").alias("generation"),
        )
    ).alias("f")
    return df.groupBy("id").agg(first, F.count(F.lit(1)).alias("deliveries"))


def upload_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered notices folded to one per id, keeping the first arrival."""
    return first_deliveries(notices(spark, data_dir)).select(
        "id",
        F.col("f.type").alias("type"),
        F.col("f.bucket").alias("bucket"),
        F.col("f.name").alias("name"),
        F.col("f.generation").alias("generation"),
        F.col("f.received_at").alias("first_received"),
        "deliveries",
    )
