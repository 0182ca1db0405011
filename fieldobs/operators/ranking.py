"""Ranking over a whole table without moving it into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order) across the whole frame.

    A window with no partition would pull every row into one task. Here a range-partitioned sort spreads the
    rows, each partition numbers its own rows, and a small table of per-partition counts (one row per partition)
    gives each partition its offset. The sorted rows are checkpointed with their partition id, so the numbering
    and the counts read the same partitions even if a stage is recomputed after a lost executor.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
