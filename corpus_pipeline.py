"""Prepare a document corpus for training: drop junk, near-duplicates, repeated passages and leaked tests, then pack.

Each stage takes the Spark session, the documents its predecessor kept and the folder of the other tables, and returns
what it keeps; :func:`run` stores every result as Parquet and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm import decontamination, packing, passages, quality, simhash
from fieldobs.session import work_path
from fieldobs.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighted quality votes accept."""
    return quality.keep_good(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing is left go."""
    return passages.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packing.pack_pieces(docs, ["doc_id"])


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_leaked_tests),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; the result is the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
