"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked through the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldobs.operators.components import connected_components
from fieldobs.session import ship_package, work_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Most fingerprints of one anchor that one task compares; those of a more crowded anchor are dealt out in blocks.
CROWDED = 1 << 16
_HALF = 32
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words.

    A bit is set if more than half of the shingles' hashes have it; a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[i : i + _HASHES_AT_ONCE], ends[i : i + _HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` columns and ``fingerprint`` (its 64 bits as a long) of every row's whole ``text``."""
    ship_package(documents.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["kept", "fingerprint"])

    df = documents.select(F.struct(*keep).alias("kept"), "text")
    schema = df.select("kept", F.lit(0).cast("long").alias("fingerprint")).schema
    return df.mapInArrow(add, schema).select("kept.*", "fingerprint")


def _masks(radius: int) -> list[list[int]]:
    """For each syndrome of the covering code, the bit flips of at most ``radius`` that lead to an anchor.

    The code covers half a fingerprint: bit i has column i + 1 of a Hamming parity check (the last bit has none), so
    one flip reaches an anchor from anywhere, and one point in 32 is an anchor.
    """
    columns = [*range(1, _HALF), 0]
    masks: list[list[int]] = [[] for _ in range(_HALF)]
    for weight in range(radius + 1):
        for bits in combinations(range(_HALF), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= columns[i]
            masks[syndrome].append(sum(1 << i for i in bits))
    return masks


def with_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` near one of its halves.

    Of two fingerprints at most ``max_distance`` bits apart, one half differs in at most half as many, t. A point
    midway between these halves is within (t + 1) / 2 of both, and an anchor within the covering radius, 1, of it; so
    both fingerprints meet at an anchor within 1 + (t + 1) / 2 of their halves.
    """
    flips = F.array(*(F.array(*(F.lit(m).cast("long") for m in masks)) for masks in _masks(1 + (max_distance // 2 + 1) // 2)))

    def anchors(half: int) -> Column:
        bits = F.shiftrightunsigned("fingerprint", half * _HALF).bitwiseAND(F.lit((1 << _HALF) - 1))
        syndrome = F.lit(1)
        for row in range(5):
            check = sum(1 << i for i in range(_HALF - 1) if (i + 1) >> row & 1)
            syndrome = syndrome + (F.bit_count(bits.bitwiseAND(F.lit(check))) % 2) * (1 << row)
        tag = F.lit(half << _HALF).cast("long")
        return F.transform(F.element_at(flips, syndrome.cast("int")), lambda m: bits.bitwiseXOR(m).bitwiseOR(tag))

    return fingerprints.select("fingerprint", F.explode(F.concat(anchors(0), anchors(1))).alias("anchor"))


def _group_links(marks: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one anchor which are connected, fewer than there are fingerprints.

    Each fingerprint is compared with those not reached yet, so a dense group takes few comparisons.
    """
    rest = marks
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for mark in reached.pop():
                near = np.bitwise_count(rest ^ mark) <= max_distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    reached.append(found)
                    yield np.full(len(found), mark), found


def _passed_on(groups: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    marks = marks.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(marks), pa.array(marks), pa.array(groups)], names=["src", "dst", "crowded"])


def _links(batches: Iterator[pa.RecordBatch], max_distance: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each group, in a stream sorted by group.

    Groups of more than ``limit`` fingerprints are not compared: their rows are passed on with the group as ``crowded``.
    So a task holds few more than ``limit`` rows, however many share a group.
    """

    def compare(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        groups, marks = (np.concatenate(x) for x in zip(*held))
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sizes = np.diff(np.append(starts, len(groups)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= max_distance]
        found = [(marks[two], marks[two + 1])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if size > limit:
                yield _passed_on(groups[start : start + size], marks[start : start + size])
            else:
                found.extend(_group_links(marks[start : start + size], max_distance))
        src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
        none = pa.nulls(len(src), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), none], names=["src", "dst", "crowded"])

    held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of one group, which may go on in the next batch
    crowded = None
    for batch in batches:
        groups, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if crowded is not None:
            more = int(np.searchsorted(groups, crowded, side="right"))
            yield _passed_on(groups[:more], marks[:more])
            groups, marks = groups[more:], marks[more:]
        if not len(groups):
            continue
        held.append((groups, marks))
        if held[0][0][0] == groups[-1]:
            if sum(len(x) for x, _ in held) > limit:
                yield from (_passed_on(*x) for x in held)
                held, crowded = [], groups[-1]
            continue
        cut = int(np.searchsorted(groups, groups[-1]))
        held[-1] = (groups[:cut], marks[:cut])
        yield from compare(held)
        held = [(groups[cut:], marks[cut:])]
    if held:
        yield from compare(held)


def _store_links(groups: DataFrame, max_distance: int, limit: int) -> DataFrame:
    """Compare ``fingerprint`` within each ``anchor``, and store what :func:`_links` finds."""
    rows = groups.select("anchor", "fingerprint").repartition("anchor").sortWithinPartitions("anchor")
    links = rows.mapInArrow(lambda batches: _links(batches, max_distance, limit), "src long, dst long, crowded long")
    path = work_path(groups.sparkSession, "simhash-links")
    links.distinct().write.parquet(path)
    return groups.sparkSession.read.parquet(path)


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Deal the fingerprints of each crowded ``anchor`` to blocks, and repeat them for every pair of blocks.

    Any two fingerprints of the anchor meet in some pair, and each pair is a group of its own, of about two ``block`` rows.
    """
    sizes = rows.groupBy("anchor").agg((F.floor(F.count("*") / block) + 2).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    rows = rows.join(sizes, "anchor").withColumn("own", own)
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)))
    other = (F.col("own") + F.col("step")) % F.col("blocks")
    pair = F.least("own", other) * F.col("blocks") + F.greatest("own", other)
    return rows.select(F.shiftleft(pair, _HALF + 1).bitwiseOR(F.col("anchor")).alias("anchor"), "fingerprint")


def similar_groups(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """``fingerprint`` and ``group`` (the lowest fingerprint linked to it) of all that have a link to another one.

    ``fingerprints`` may repeat a value; each is compared once. Links hold from ``max_distance`` differing bits down.
    An anchor with more than ``crowded`` fingerprints is compared by many tasks, pair by pair of blocks.
    """
    ship_package(fingerprints.sparkSession)
    found = _store_links(with_anchors(fingerprints.select("fingerprint").distinct(), max_distance), max_distance, crowded)
    links = found.filter("crowded IS NULL").select("src", "dst")
    rest = found.filter("crowded IS NOT NULL").select(F.col("crowded").alias("anchor"), F.col("src").alias("fingerprint"))
    if not rest.isEmpty():
        dealt = _store_links(_in_blocks(rest, max(1, crowded // 2)), max_distance, np.iinfo(np.int64).max)
        links = links.union(dealt.select("src", "dst"))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return connected_components(nodes, links).toDF("fingerprint", "group")


def _grouped(documents: DataFrame, keep: list[str], shingle_words: int, max_distance: int, first: Column) -> DataFrame:
    """Fingerprinted rows and ``first``'s minimum over each row's group, as ``least``."""
    path = work_path(documents.sparkSession, "fingerprints")
    with_fingerprints(documents, keep, shingle_words).write.parquet(path)
    marked = documents.sparkSession.read.parquet(path)
    least = marked.groupBy("fingerprint").agg(F.min(first).alias("least"))
    groups = similar_groups(marked, max_distance)
    joined = least.join(groups, "fingerprint", "left")
    lowest = joined.filter(F.col("group").isNotNull()).groupBy("group").agg(F.min("least").alias("lowest"))
    joined = joined.join(lowest, "group", "left")
    joined = joined.select("fingerprint", F.coalesce("lowest", "least").alias("least"))
    return marked.join(joined, "fingerprint")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest ``doc_id`` reachable over links, the document's own included; NULL ids are passed
    over. NULL, empty and word-less texts have fingerprint 0 and are linked to each other like any other text.
    """
    rows = _grouped(documents, ["doc_id"], shingle_words, max_distance, F.col("doc_id"))
    return rows.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: that of the smallest ``doc_id``.

    ``documents`` is a stored table: its rows are told apart by their position in it, so repeated rows and ids leave
    exactly one row too. A NULL id counts as the largest.
    """
    row = "_row"
    while row in documents.columns:
        row += "_"
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    rows = _grouped(numbered, ["doc_id", row], shingle_words, max_distance, order)
    dropped = rows.filter(F.col("least")[row] != F.col(row)).select(row)
    return numbered.join(dropped, row, "left_anti").select(*documents.columns)
