"""Words of a text and matches of word windows against a bounded phrase table, with built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Whatever is neither an ASCII letter or digit nor a character beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrase windows sent to every executor at once; a larger table is matched in slices of this size.
MAX_BROADCAST_WINDOWS = 200_000


def text_words(text: Column) -> Column:
    """Words of ``text`` in order, A-Z lower-cased; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _windows_of(df: DataFrame, words: str, sizes: list[int]) -> DataFrame:
    """Add ``_w<size>``: the hash of every run of ``size`` consecutive words, by start.

    Hashes of runs of 1, 2, 4, ... words are joined pairwise, so a window costs a few steps whatever its size.
    """

    def joined(a: str, b: str, shift: int) -> Column:
        rest = F.slice(F.col(b), shift + 1, F.greatest(F.size(b) - shift, F.lit(0)))
        return F.zip_with(F.col(a), rest, lambda x, y: F.xxhash64(x, y))

    df = df.withColumn("_h1", F.transform(words, lambda w: F.xxhash64(w)))
    for power in (2**i for i in range(1, max(sizes).bit_length())):
        df = df.withColumn(f"_h{power}", joined(f"_h{power // 2}", f"_h{power // 2}", power // 2))
    for size in sizes:
        powers = [2**i for i in reversed(range(size.bit_length())) if size & 2**i]
        df, done = df.withColumn(f"_w{size}", F.col(f"_h{powers[0]}")), powers[0]
        for power in powers[1:]:
            df, done = df.withColumn(f"_w{size}", joined(f"_w{size}", f"_h{power}", done)), done + power
        count = F.greatest(F.size(words) - size + 1, F.lit(0))
        df = df.withColumn(f"_w{size}", F.slice(f"_w{size}", 1, count))
    return df


def phrase_windows(phrases: DataFrame, size: int, keep: list[str]) -> tuple[DataFrame, list[int]]:
    """Windows of ``size`` words of each row's ``words``, and the window sizes that occur.

    Returned columns: ``keep``, ``size``, ``start``, ``gram`` (its words) and ``gram_hash``. A phrase of fewer words
    is one window of its own length; one without words has none.
    """
    phrases = phrases.filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(size)))
    sizes = sorted(r[0] for r in phrases.select("size").distinct().collect())  # at most `size` numbers
    if not sizes:
        sizes = [size]
    df = _windows_of(phrases, "words", sizes)
    hashes = reduce(lambda rest, s: F.when(F.col("size") == s, F.col(f"_w{s}")).otherwise(rest), sizes, F.lit(None))
    df = df.select(*keep, "size", "words", F.posexplode(hashes).alias("start", "gram_hash"))
    return df.withColumn("gram", F.slice("words", F.col("start") + 1, F.col("size"))).drop("words"), sizes


def match_windows(docs: DataFrame, grams: DataFrame, sizes: list[int], keep: list[str]) -> DataFrame:
    """Every place in ``docs.words`` where a window of ``grams`` stands, without a shuffle of the documents.

    ``grams`` has a ``gram_hash`` and ``gram``, its ``size``, and payload columns; a window may have several rows. They are
    broadcast in slices of at most :data:`MAX_BROADCAST_WINDOWS`; each hash hit is verified word by word. The result
    has ``keep``, ``at`` (the first word's position) and the payload; each document also gets one row whose ``at`` is
    NULL, so that documents without a hit stay.
    """
    slices = max(1, -(-grams.count() // MAX_BROADCAST_WINDOWS))
    df = _windows_of(docs.select(*keep, "words"), "words", sizes)
    mark = F.array(F.lit(None).cast("bigint"))
    df = df.select(*keep, "words", F.posexplode(F.concat(mark, *(F.col(f"_w{s}") for s in sizes))).alias("_p", "_hash"))

    before, offset = F.lit(1), F.lit(None).cast("int")
    for size in sizes:  # where the windows of each size begin in the concatenated array
        offset = F.when(F.col("size") == size, before).otherwise(offset)
        before = before + F.greatest(F.size("words") - size + 1, F.lit(0))

    payload = [c for c in grams.columns if c not in ("gram_hash", "gram", "size")]
    # Rows are dealt to slices by all plain values, so that those of one window spread too.
    plain = [c for c, kind in grams.dtypes if kind in ("bigint", "int", "string")]
    parts = []
    for i in range(slices):
        part = grams if slices == 1 else grams.filter(F.pmod(F.xxhash64(*plain), F.lit(slices)) == i)
        hits = df.join(F.broadcast(part), F.col("_hash") == F.col("gram_hash"), "left")
        hits = hits.filter(F.col("gram_hash").isNotNull() | ((F.col("_p") == 0) & F.lit(i == 0)))
        at = F.col("_p") - offset
        same = (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, F.col("size")) == F.col("gram"))
        parts.append(hits.filter((F.col("_p") == 0) | same).select(*keep, at.alias("at"), "size", *payload))
    return reduce(DataFrame.unionByName, parts)
