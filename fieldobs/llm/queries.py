"""Corpus jobs over the tables of a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm import decontamination, licenses, neighbours, packing, pages, passages, quality, simhash, tokens, urls, whitening
from fieldobs.session import work_path
from fieldobs.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside a benchmark passage, and a digest of the items found."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: host, path, the site rule that fits, and whether to allow or block the address."""
    return urls.judge_urls(_table(spark, data_dir, "pages"), urls.example_urls(spark), ["page_id"])


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the license names and notices found in its text."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.notice_table(spark), ["doc_id"])
    at = F.transform("places", lambda p: p["at"])
    named = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    noticed = F.transform("spans", lambda s: s["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)))
        .alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the text signals, the base rules' verdict, and whether the weighted votes keep it."""
    path = work_path(spark, "quality-signals")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    quality.with_signals(documents, "signals").drop("text").write.parquet(path)
    signals = spark.read.parquet(path)
    model, s = quality.fit_votes(signals, "signals"), F.col("signals")
    failed = quality.base_failed(s)
    good = model.probability(s)
    return signals.select(
        "doc_id",
        *(s[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (good >= 0.5)).alias("kept"),
        good.alias("quality"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words and how many longest-match tokens they make."""
    return tokens.longest_match_counts(_table(spark, data_dir, "documents"), ["doc_id"])


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed sequences of token ids, with segment lengths and positions."""
    return packing.pack_token_ids(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: the sequence and offset where its tokens go."""
    return packing.pack_pieces(_table(spark, data_dir, "documents"), ["doc_id"])


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and how many characters it has."""
    texts = pages.extract_main_text(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it repeats passages of earlier documents, and a digest of what is left."""
    left = passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select(
        "doc.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and main component: the whitened value, the component's share of the variance, and how well it fits."""
    rows = whitening.whiten(_table(spark, data_dir, "embeddings"), ["vec_id"])
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return rows.select("*", each).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"),
        "identity_error",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows nearest to every twentieth vector by inner product."""
    vectors = neighbours.usable_vectors(_table(spark, data_dir, "embeddings"))
    return neighbours.nearest(neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20)
