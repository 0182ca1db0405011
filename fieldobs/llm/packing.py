"""Packing documents into training sequences: first-fit and best-fit decreasing over bounded groups."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldobs.llm.tokens import document_ids, vocabulary_path
from fieldobs.session import ship_package

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 20_000
# Tokens that one task holds while it fills sequences.
TOKENS_AT_ONCE = 1 << 22


class FirstFit:
    """Bins of equal capacity in a tournament tree: each node knows the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room for it; its number and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            node += room[node] < size
        found, before = node - self.leaves, room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, before


class BestFit:
    """Open bins by the room they have left, with a segment tree over the room sizes that occur."""

    def __init__(self, capacity: int):
        self.capacity, self.leaves = capacity, 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node //= 2

    def _least_room(self, size: int) -> int:
        """The smallest room of at least ``size`` that an open bin has, or -1."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.leaves
            node //= 2
        return -1

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the fullest bin with room for it, or a new one; its number and the room it had."""
        room = self._least_room(size)
        if room < 0:
            found, room = self.opened, self.capacity
            self.opened += 1
        else:
            found = self.bins[room].pop()
            self._add(room, -1)
        if room > size:
            self.bins[room - size].append(found)
            self._add(room - size, 1)
        return found, room


def _pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces a document of ``length`` tokens is cut into."""
    return [(i, min(capacity, length - i)) for i in range(0, length, capacity)]


def document_pieces(documents: DataFrame, keep: list[str], capacity: int, folder: str | None = None) -> DataFrame:
    """Each document's tokens, the separator included, cut at multiples of ``capacity``: one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary_path(folder)
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1)):
                ids = document_ids(text.as_py(), path)
                for start, length in _pieces(len(ids), capacity):
                    rows.append(i)
                    found.append((start, length, zlib.crc32(ids[start : start + length].astype("<u4").tobytes()), len(ids)))
            columns = [pa.array(x) for x in np.array(found, np.int64).reshape(-1, 4).T]
            names = ["kept", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=names)

    ship_package(documents.sparkSession)
    df = documents.select(F.struct(*keep).alias("kept"), "text")
    schema = df.selectExpr("kept", "0L AS start", "0L AS length", "0L AS ids_crc32", "0L AS doc_tokens").schema
    return df.mapInArrow(cut, schema)


def pack_pieces(
    documents: DataFrame, keep: list[str], capacity: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS,
    folder: str | None = None,
) -> DataFrame:
    """Place every document's tokens into sequences of at most ``capacity`` tokens: one row per piece.

    Documents are dealt at random into groups of about ``group_documents``; each group is packed on its own, longest
    piece first, into the first sequence with room. Only piece lengths are shuffled, never tokens. Result: ``keep``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``. A NULL or empty text is its
    separator alone; repeated rows are packed each for itself; an empty table gives no rows.
    """
    groups = max(1, -(-documents.count() // group_documents))
    pieces = document_pieces(documents, keep, capacity, folder)
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id(), "ids_crc32"), F.lit(groups))
    schema = pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema

    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        order = np.lexsort([table.column(c).to_numpy() for c in ("start", "ids_crc32", "doc_tokens")] + [-sizes])
        bins = FirstFit(len(sizes), capacity)
        placed = np.array([bins.place(size) for size in sizes[order].tolist()], np.int64)
        sequence = (int(table.column("pack").to_numpy()[0]) << 32) + placed[:, 0]
        table = table.drop_columns("pack").take(pa.array(order))
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(capacity - placed[:, 1]))

    packed = pieces.withColumn("pack", dealt).groupBy("pack").applyInArrow(pack, schema)
    return packed.select("kept.*", *packed.columns[1:])


def pack_token_ids(
    documents: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS, folder: str | None = None
) -> DataFrame:
    """Packed training sequences with their token ids, ready to be written as files.

    Each task fills sequences from the documents it reads, about :data:`TOKENS_AT_ONCE` tokens at a time, longest
    piece first into the fullest sequence with room; tokens are not shuffled. Documents longer than a sequence go on
    in others. One row per sequence: ``ids`` (``capacity`` little-endian unsigned 32-bit ids, filled up with 0),
    ``segment_ends`` (cumulative lengths, from 0), ``positions`` (each token's place in its segment, 32-bit like
    ``ids``), ``n_tokens``, and for each segment ``keys`` (the document's ``key``) and ``starts`` (its tokens before).
    NULL and empty texts are their separator alone; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    names = ["ids", "segment_ends", "positions", "n_tokens", "keys", "starts"]

    def fill(held: list[tuple[object, np.ndarray]]) -> pa.RecordBatch:
        pieces = [(length, i, start) for i, (_, ids) in enumerate(held) for start, length in _pieces(len(ids), capacity)]
        pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
        fit, sequences = BestFit(capacity), []
        for length, i, start in pieces:
            number, _ = fit.place(length)
            if number == len(sequences):
                sequences.append([])
            sequences[number].append((i, start, length))
        matrix, positions = np.zeros((2, len(sequences), capacity), "<u4")
        ends, keys, starts = [], [], []
        for row, segments in enumerate(sequences):
            end = [0]
            for i, start, length in segments:
                matrix[row, end[-1] : end[-1] + length] = held[i][1][start : start + length]
                positions[row, end[-1] : end[-1] + length] = np.arange(length)
                end.append(end[-1] + length)
            ends.append(end)
            keys.append([held[i][0] for i, _, _ in segments])
            starts.append([start for _, start, _ in segments])
        columns = [
            pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
            pa.array([x.tobytes() for x in positions], pa.binary()), pa.array([e[-1] for e in ends], pa.int32()),
            pa.array(keys, pa.list_(key_type)), pa.array(starts, pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal key_type
        path, held, tokens = vocabulary_path(folder), [], 0
        for batch in batches:
            key_type = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                held.append((name.as_py(), document_ids(text.as_py(), path)))
                tokens += len(held[-1][1])
                if tokens >= TOKENS_AT_ONCE:
                    yield fill(held)
                    held, tokens = [], 0
        if held:
            yield fill(held)

    key_type = pa.int64()
    kind = documents.select(key).schema[0].dataType.simpleString()
    schema = (
        f"ids binary, segment_ends array<int>, positions binary, n_tokens int, keys array<{kind}>, starts array<bigint>"
    )
    return documents.select(key, "text").mapInArrow(pack, schema)
