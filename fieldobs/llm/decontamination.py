"""Benchmark decontamination: find documents that hold passages of test items, and take out those or the passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldobs.llm.words import SEPARATORS, match_windows, phrase_windows, text_words

WINDOW_WORDS = 10


def _with_merged_spans(found: DataFrame) -> DataFrame:
    """Replace ``spans`` (structs of start and end) by sorted, disjoint ones that cover the same words.

    The covered words are listed once each, in order; a span begins and ends where the list has a gap. So the time grows
    with the number of spans, not its square.
    """
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    found = found.withColumn("_hit", F.sort_array(F.array_distinct(covered)))
    first = F.filter("_hit", lambda x, i: (i == 0) | (F.get("_hit", i - 1) < x - 1))
    last = F.filter("_hit", lambda x, i: (i == F.size("_hit") - 1) | (F.get("_hit", i + 1) > x + 1))
    spans = F.zip_with(first, last, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")))
    return found.withColumns({"spans": spans, "n_hit": F.size("_hit").cast("long")})


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, keep: list[str], window_words: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document with the words that stand in a window of a benchmark item.

    A window is ``window_words`` consecutive words of an item (``item_id``, ``text``), or a whole shorter item. The
    windows form a broadcast hash set; documents are scanned in place and only their hits and one row each are
    grouped. Result: the ``keep`` columns of ``documents``, ``n_words``, ``n_hit`` (words inside a hit), ``items``
    (ids found, sorted as strings) and ``spans`` (disjoint word ranges, end exclusive).

    NULL and word-less texts have no words and no hits; so has every document if the benchmark is empty. Repeated
    document rows each get their own row; repeated items count once; items without an id are found but not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("words"))
    grams, sizes = phrase_windows(items, window_words, ["item_id"])
    # One row for each window and item: a phrase that many items share must not carry all their ids in one value.
    grams = grams.select("gram_hash", "gram", "size", "item_id").distinct()

    docs = documents.select(
        F.struct(*keep).alias("_doc"), F.monotonically_increasing_id().alias("_row"), text_words(F.col("text")).alias("words")
    ).withColumn("n_words", F.size("words").cast("long"))
    hits = match_windows(docs, grams, sizes, ["_row", "_doc", "n_words"])
    span = F.when(F.col("at").isNotNull(), F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end")))
    found = hits.groupBy("_row").agg(
        F.first("_doc").alias("_doc"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.collect_set(span).alias("spans"),
    )
    return _with_merged_spans(found).select("_doc.*", "n_words", "n_hit", "items", "spans")


def _with_key(df: DataFrame) -> DataFrame:
    """All columns of ``df`` as the struct ``doc``, which no other name can clash with, beside a key and the text."""
    return df.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text", F.length("text")).alias("text_hash"), "text"
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, remove: str = "documents", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``documents`` without benchmark passages, with their columns unchanged.

    ``remove="documents"`` drops each document with a hit; ``remove="spans"`` cuts the words of its hits, with what
    separates them from the words before, and keeps the rest. Documents without a hit stay as they are.
    """
    keyed = _with_key(documents)
    found = find_contamination(keyed, benchmark, ["id", "text_hash"], window_words)
    found = found.filter("n_hit > 0").dropDuplicates(["id", "text_hash"])
    found = found.select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "spans")
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    if remove == "documents":
        return keyed.join(found, same, "left_anti").select("doc.*")
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    word = SEPARATORS.replace("[", "[^", 1)
    joined = keyed.join(found, same, "left").select(
        "doc",
        "text",
        "spans",
        F.when(F.col("spans").isNotNull(), F.regexp_extract_all("text", F.lit(f"(?:{SEPARATORS})?{word}"), F.lit(0))).alias("parts"),
    )

    def between(end: Column, start: Column) -> Column:
        return F.array_join(F.slice("parts", end + 1, start - end), "")

    # What stands before the first span and between spans, then what follows the last one.
    last = F.element_at("spans", -1)["end"]
    before = F.transform("spans", lambda s, i: between(F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end"]), s["start"]))
    tail = F.regexp_extract("text", f"(?:{SEPARATORS})?$", 0)
    cut = F.concat(F.array_join(before, ""), between(last, F.size("parts")), tail)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut)
    return joined.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in documents.columns))
