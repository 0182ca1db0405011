"""Spelling variants: words one letter apart, found in a trie of letter counts, and the frequent form each one stands for.

Letters are dealt to groups, and a word is its number of letters in each group. A trie holds the words by these counts, one
group after the other. Inserting, deleting or replacing a letter adds at most one to one group (the surplus) and takes at most
one from another (the deficit), so a search walks down the trie depth first and may leave a word's own counts once in either
direction. Words at the leaves it reaches are verified letter by letter.

The upper levels of the trie are spread over the cluster: a shard holds the words of one length with the same first counts, and
each word is sent to the shards that its surplus and deficit can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldobs.llm.streams import grouped
from fieldobs.llm.words import LOWER, UPPER
from fieldobs.session import ship_package, work_path

MIN_LETTERS = 7
MIN_COUNT = 2
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
GROUPS = 12
# The first counts, which tell shards apart.
SHARD_GROUPS = 4
# Words of a shard that one task holds at once; a larger shard is cut into pieces.
SHARD_WORDS = 200_000
_ENCODING = "ISO-8859-1"  # one byte for each letter from A to y with diaeresis
_STATES = 1 << 18
_LETTERS = 1 << 24
# Odd numbers that mix a length and counts into one shard number.
_MIX = np.random.default_rng(12).integers(1 << 61, 1 << 62, SHARD_GROUPS + 2).astype(np.int64) * 2 + 1

INDEXED, SAME_LENGTH, LONGER = 0, 1, 2


def letter_counts(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Letters in each group, one row per word; ``letters`` are the bytes of all words, one after the other."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(word * GROUPS + letters % GROUPS, minlength=len(lengths) * GROUPS).reshape(-1, GROUPS)


class CountTrie:
    """Words of one length by their letter counts. Level g maps a node and the count of group g to a node below."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        self.span = int(counts.max(initial=0)) + 3
        self.levels = []
        node = np.zeros(len(counts), np.int64)
        for count in counts[self.order].T:
            key = node * self.span + count + 1
            new = np.diff(key, prepend=-1) != 0
            self.levels.append(key[new])
            node = np.cumsum(new) - 1
        self.starts = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(node))

    def search(self, counts: np.ndarray, surplus: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of ``(query, word, moved)``: words whose counts differ from the query's by at most one deficit, after at
        most one surplus if ``surplus``; ``moved`` tells which differ at all.

        The surplus comes first, so that of two words with different counts only one finds the other. The walk is depth
        first over blocks of states, so memory stays bounded.
        """
        fresh, owing, done = 0, 1, 2  # nothing spent; the deficit is left; all spent
        queries = np.arange(len(counts))
        stack = [(0, queries, np.zeros(len(counts), np.int64), np.full(len(counts), fresh if surplus else owing, np.int8))]
        while stack:
            level, query, node, spent = stack.pop()
            if len(query) > _STATES:
                half = len(query) // 2
                stack += [(level, query[half:], node[half:], spent[half:]), (level, query[:half], node[:half], spent[:half])]
                continue
            if level == len(self.levels):
                sizes = self.starts[node + 1] - self.starts[node]
                for rows in np.split(np.arange(len(query)), np.flatnonzero(np.diff(np.cumsum(sizes) // _STATES)) + 1):
                    many = sizes[rows]
                    at = np.arange(many.sum()) + np.repeat(self.starts[node[rows]] - np.cumsum(many) + many, many)
                    yield np.repeat(query[rows], many), self.order[at], np.repeat(spent[rows] == done, many)
                continue
            keys = self.levels[level]
            key = node * self.span + counts[query, level] + 1
            found = []
            for step, before, after in ((0, None, None), (1, fresh, owing), (-1, owing, done)):
                rows = np.arange(len(query)) if before is None else np.flatnonzero(spent == before)
                wanted = key[rows] + step
                below = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[below] == wanted
                rows, below = rows[hit], below[hit]
                found.append((query[rows], below, spent[rows] if after is None else np.full(len(rows), after, np.int8)))
            query, node, spent = map(np.concatenate, zip(*found))
            if len(query):
                stack.append((level + 1, query, node, spent))


def one_replaced(a: np.ndarray, b: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Which rows of letters differ in one place. Where counts have not ``moved``, both words find each other; the one with
    the smaller letter there counts."""
    differs = a != b
    at, rows = differs.argmax(axis=1), np.arange(len(a))
    return (differs.sum(axis=1) == 1) & (moved | (a[rows, at] < b[rows, at]))


def one_deleted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a``, one letter longer, become those of ``b`` when a letter is deleted."""
    before, after = a[:, :-1] != b, a[:, 1:] != b
    first = np.where(before.any(axis=1), before.argmax(axis=1), b.shape[1])
    last = np.where(after.any(axis=1), b.shape[1] - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8), np.fromiter((len(x) for x in column.to_pylist()), np.int64, len(column))


def _shards(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return lengths * _MIX[-2] + (counts[:, :SHARD_GROUPS] * _MIX[:SHARD_GROUPS]).sum(axis=1)


def _with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, lengths = _letters(batch.column("letters"))
        yield pa.RecordBatch.from_arrays([pa.array(_shards(letter_counts(letters, lengths), lengths))], names=["shard"])


def _route(batches: Iterator[pa.RecordBatch], pieces: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Send each word to its own shard, and as a query to every shard that can hold a near word it has to find."""
    with np.errstate(over="ignore"):
        swaps = [(None, 0)] + [(None, _MIX[i]) for i in range(SHARD_GROUPS)]
        swaps += [(j, _MIX[i] - _MIX[j]) for j in range(SHARD_GROUPS) for i in range(j)]
        drops = [(None, -_MIX[-2])] + [(j, -_MIX[-2] - _MIX[j]) for j in range(SHARD_GROUPS)]
        for batch in batches:
            letters, lengths = _letters(batch.column("letters"))
            counts = letter_counts(letters, lengths)
            own = _shards(counts, lengths)
            for part, moves in ((INDEXED, [(None, 0)]), (SAME_LENGTH, swaps), (LONGER, drops)):
                for taken, move in moves:
                    rows = np.arange(len(own)) if taken is None else np.flatnonzero(counts[:, taken])
                    shard = own[rows] + move
                    many = np.array([pieces.get(s, 1) for s in shard.tolist()], np.int64) if pieces else np.ones(len(rows), np.int64)
                    if part == INDEXED:
                        piece = rows % many
                    else:
                        piece = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                        rows, shard = np.repeat(rows, many), np.repeat(shard, many)
                    words = batch.select(["letters", "n"]).take(pa.array(rows))
                    shard = pa.array(shard + piece * _MIX[-1])
                    yield pa.RecordBatch.from_arrays([shard, pa.array(np.full(len(rows), part, np.int8)), *words.columns], names=["shard", "part", "letters", "n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words, in a stream sorted by shard where the indexed words come first."""
    for _, parts in grouped(batches):
        trie = None
        for part, rows in parts:
            if part == INDEXED:
                table = pa.Table.from_batches(list(rows))
                words, n = table.column("letters").combine_chunks(), table.column("n").combine_chunks()
                letters, lengths = _letters(words)
                trie, held = CountTrie(letter_counts(letters, lengths)), letters.reshape(len(lengths), -1)
                continue
            for batch in rows if trie else ():
                letters, lengths = _letters(batch.column("letters"))
                asked = letters.reshape(len(lengths), -1)
                for query, word, moved in trie.search(letter_counts(letters, lengths), part == SAME_LENGTH):
                    step = max(1, _LETTERS // asked.shape[1])
                    for i in range(0, len(query), step):
                        q, w = query[i : i + step], word[i : i + step]
                        near = one_deleted(asked[q], held[w]) if part == LONGER else one_replaced(asked[q], held[w], moved[i : i + step])
                        q, w = pa.array(q[near]), pa.array(w[near])
                        a, b = (batch.column("letters").take(q), batch.column("n").take(q)), (words.take(w), n.take(w))
                        if len(q):
                            yield pa.RecordBatch.from_arrays([a[0], *b[::-1]], names=["letters", "near_n", "near"])
                            yield pa.RecordBatch.from_arrays([b[0], *a[::-1]], names=["letters", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near_n`` and ``near`` for every two of ``words`` (distinct ``word``, ``n``) that are one letter apart, in both
    directions. Letters are those of :func:`letter_runs`."""
    ship_package(words.sparkSession)
    coded = words.select(F.encode("word", _ENCODING).alias("letters"), "n")
    # Only shards with more words than one task should hold are named, so at most one for each SHARD_WORDS words.
    crowded = coded.select("letters").mapInArrow(_with_shard, "shard long").groupBy("shard").count().filter(F.col("count") > SHARD_WORDS)
    pieces = {r["shard"]: -(-r["count"] // SHARD_WORDS) for r in crowded.collect()}
    routed = coded.mapInArrow(partial(_route, pieces=pieces), "shard long, part byte, letters binary, n long")
    sorted_shards = routed.repartition("shard").sortWithinPartitions("shard", "part")
    pairs = sorted_shards.mapInArrow(_near_words, "letters binary, near_n long, near binary")
    return pairs.select(F.decode("letters", _ENCODING).alias("word"), "near_n", F.decode("near", _ENCODING).alias("near"))


def letter_runs(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` and ``run``, one row per word of its whole texts with enough letters, A-Z lower-cased.

    A word is an unbroken run of letters from A to z and from U+00C0 to U+00FF. A NULL text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00c0-\u00ff]{{{MIN_LETTERS},}}"), F.lit(0))
    return documents.select("*", F.explode(runs).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def count_words(runs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every ``run`` with enough letters and occurrences."""
    counted = runs.filter(F.length("run") >= MIN_LETTERS).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(F.col("n") >= MIN_COUNT)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from each row of ``forms`` (``word``, ``form``).

    Each round lets every word take its root's root, which halves what is left of a chain. Counts rise at least
    :data:`FORM_RATIO`-fold along a chain, so there are few rounds.
    """
    spark = forms.sparkSession
    roots, further = forms.select("word", F.col("form").alias("root")), True
    while further:
        path = work_path(spark, "spelling-roots")
        roots.write.parquet(path)
        roots = spark.read.parquet(path)
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = not roots.join(beyond, "root", "left_semi").isEmpty()
        if further:
            roots = roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The frequent form and the root of each of ``words`` (distinct ``word``, ``n``), a stored table.

    A word's ``form`` is the most frequent word one letter apart (ties: the first in code-point order) if it is at least
    :data:`FORM_RATIO` times as frequent, with its count ``form_n``; else both are NULL. ``root`` is where the forms lead, the
    word itself without a form; ``n_near`` counts the words one letter apart.
    """
    spark = words.sparkSession
    path = work_path(spark, "spelling-words")  # read three times below
    words.write.parquet(path)
    words = spark.read.parquet(path)
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= FORM_RATIO * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    path = work_path(spark, "spelling-forms")
    joined.write.parquet(path)
    formed = spark.read.parquet(path)
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
