"""Removal of passages that repeat across documents, found in a suffix order built column by column.

Texts are compared as UTF-8 bytes. Every string of ``length`` bytes (a window) that also starts in a document with a
smaller id is removed from the later document. The work goes in three steps, each a Spark shuffle:

1. *Filter.* Consecutive windows whose smallest hashed byte group is the same form a fragment. Equal windows have the
   same smallest group, so only fragments whose group occurs in two rows go on.
2. *Suffix order.* The bytes of those fragments are dealt out by that group, so equal windows meet. Equal fragments
   are folded into one. For the distinct ones the collection's Burrows-Wheeler transform is built, inserting one
   symbol of each fragment per round; windows that share their whole length then stand side by side.
3. *Cut.* The found spans join their documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldobs.session import ship_package

PASSAGE_BYTES = 50
# Bytes in a group: long enough to recur in little but repeated passages.
_GROUP = 20
# Most windows in a fragment, which bounds the rounds of the suffix order; longer runs go on in the next fragment.
_WINDOWS = 64
# Text dealt to one bucket, text a task works on at a time, and fragments ordered at once.
BUCKET_BYTES = 8 << 20
_TEXT_AT_ONCE = 8 << 20
_ORDERED_AT_ONCE = 1 << 11
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_NO_ID = (1 << 63) - 1


def _hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place of ``text`` on."""
    count = len(text) - size + 1
    found = np.zeros(count, np.uint64)
    for at in [*range(0, size - 8, 8), size - 8]:
        found ^= np.ndarray(count, "<u8", text, at, strides=(1,))
        found *= _M1
        found ^= found >> np.uint64(32)
    found *= _M2
    found ^= found >> np.uint64(29)
    return found


def fragments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest group, first window and number of windows of each fragment of ``text``; every window is in one."""
    windows = len(text) - length + 1
    if windows < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    low = _hashes(text, _GROUP)
    span, width = length - _GROUP + 1, 1
    while 2 * width <= span:  # the minimum over 1, 2, 4, ... groups, then over all of a window
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: windows], low[span - width : span - width + windows])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    counts = np.diff(np.append(starts, windows))
    if counts.max() > _WINDOWS:
        parts = -(-counts // _WINDOWS)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, rest = np.repeat(starts, parts) + step * _WINDOWS, np.repeat(counts, parts) - step * _WINDOWS
        counts = np.minimum(rest, _WINDOWS)
    return low[starts], starts, counts


def suffix_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All non-empty suffixes of ``strings`` in lexical order, as (string, start).

    The transform of the collection grows by one column per round: each string's next symbol, from its end, is written
    where its last suffix stands, and counting symbols gives the row where the longer suffix belongs. Rows are only
    read and written in sequence.
    """
    count = len(strings)
    sizes = np.fromiter(map(len, strings), np.int32, count)
    ends = np.cumsum(sizes, dtype=np.int32)
    symbols = np.frombuffer(b"".join(strings), np.uint8) + np.uint8(1)  # UTF-8 has no byte above 0xF4; 0 marks the start
    transform, suffix = np.zeros(count, np.uint8), ends.copy()
    active, rows = np.arange(count, dtype=np.int32), np.arange(count)
    for taken in range(1, int(sizes.max(initial=0)) + 1):
        going = sizes[active] >= taken
        active, rows = active[going], rows[going]
        transform[rows] = symbols[ends[active] - taken]
        # The row of a suffix is that of its first symbol among all symbols in order, below the empty suffixes.
        place = np.empty(len(transform), np.int32)
        place[np.argsort(transform, kind="stable")] = np.arange(len(transform), dtype=np.int32)
        inserted = place[rows] + (count - np.count_nonzero(transform == 0))
        order = np.argsort(inserted)
        active, rows = active[order], inserted[order]
        old = np.ones(len(transform) + len(active), bool)
        old[rows] = False
        grown = np.zeros(len(old), np.uint8), np.empty(len(old), np.int32)
        grown[0][old], grown[1][old] = transform, suffix
        grown[1][rows] = ends[active] - taken
        transform, suffix = grown
    suffix = suffix[count:]
    owner = np.searchsorted(ends, suffix, side="right")
    return owner, suffix - (ends - sizes)[owner]


def earlier_windows(strings: list[bytes], first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``strings`` that also stand in one with a smaller ``first``, as (string, start)."""
    owner, start = suffix_order(strings)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    whole = sizes[owner] - start >= length
    owner, start = owner[whole], start[whole]
    if not len(owner):
        return owner, start
    text = b"".join(strings) + bytes(8)
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    at = np.cumsum(sizes)[owner] - sizes[owner] + start
    same = np.ones(len(at) - 1, bool)  # whether a window's common prefix with the one before is its whole length
    for step in [*range(0, length - 8, 8), length - 8]:
        part = eights[at + step]
        same &= part[1:] == part[:-1]
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    lowest = np.minimum.reduceat(first[owner], heads)
    lowest = np.repeat(lowest, np.diff(np.append(heads, len(owner))))
    later = first[owner] > lowest
    return owner[later], start[later]


def overlapping(strings: list[bytes], length: int) -> np.ndarray:
    """Whether each of ``strings`` may share a window with another one, judged by hashes."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    owner = np.repeat(np.arange(len(strings)), sizes - length + 1)
    windows = np.arange(len(owner)) + owner * (length - 1)  # each string has `length - 1` places that start none
    hashes = _hashes(b"".join(strings), length)[windows]
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    shared = np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads)
    found = np.zeros(len(strings), bool)
    found[owner[np.repeat(shared, np.diff(np.append(heads, len(owner))))]] = True
    return found


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of about :data:`_TEXT_AT_ONCE` bytes of text."""
    for batch in batches:
        sizes = np.fromiter((len(x.as_buffer() or b"") for x in batch.column("bytes")), np.int64, len(batch))
        part = np.cumsum(sizes) // _TEXT_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def _packed(numbers: np.ndarray, rising: bool = True) -> bytes:
    """Whole ``numbers`` by their lowest bytes, then the next ones and so on: Spark's compression all but removes the upper,
    mostly equal bytes. Numbers that mostly rise are stored as steps, which are small."""
    if rising:
        numbers = np.diff(numbers, prepend=numbers.dtype.type(0))
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(packed: bytes, kind: type, rising: bool = True) -> np.ndarray:
    size = np.dtype(kind).itemsize
    numbers = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(numbers, dtype=kind) if rising else numbers


def _batch_bucket(rows: np.ndarray, buckets: int) -> int:
    """A bucket for what a batch has settled itself; batches are dealt evenly."""
    return int((rows[:1].astype(np.uint64) * _M1 >> np.uint64(20))[0] % np.uint64(buckets))


def _merged(spans: np.ndarray) -> np.ndarray:
    """``spans`` (row, start, end) sorted, those of a row that overlap or touch made one."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    if not len(spans):
        return spans
    # Rows are laid end to end, so that one running maximum finds how far earlier spans reach.
    row = np.cumsum(np.diff(spans[:, 0], prepend=spans[0, 0]) != 0)
    base = row * (int(spans[:, 2].max()) + 1)
    reach = np.maximum.accumulate(base + spans[:, 2])
    heads = np.flatnonzero(np.concatenate([[True], (base + spans[:, 1])[1:] > reach[:-1]]))
    last = np.append(heads[1:], len(spans)) - 1
    return np.column_stack([spans[heads, :2], reach[last] - base[last]])


def _shared_fragments(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``row`` and ``wanted`` (numbers of its fragments) for fragments whose group stands in two rows.

    Groups are compared by half of their hash within a bucket; a chance match only lets a fragment through. Where two rows of a
    batch share a group, only the group's first and last fragment are sent to its bucket; the others are settled and go to the
    bucket of their batch, so a group that most rows hold does not fill one task.
    """

    def packed(bucket: int, groups: np.ndarray, owner: np.ndarray, number: np.ndarray, rows: np.ndarray) -> list:
        used, index = np.unique(owner, return_inverse=True)
        half = (groups >> np.uint64(32)).astype(np.uint32).tobytes()
        return [bucket, half, _packed(index.astype(np.uint32)), _packed(number), _packed(rows[used])]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [fragments(x.as_py() or b"", length)[0] for x in batch.column("bytes")]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            if not sizes.sum():
                continue
            groups = np.concatenate(found)
            owner = np.repeat(np.arange(len(found), dtype=np.uint32), sizes)
            number = (np.arange(len(groups)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint32)
            order = np.argsort(groups, kind="stable")
            ends = np.append(np.flatnonzero(np.diff(groups[order])), len(order) - 1)
            heads = np.append(0, ends[:-1] + 1)
            settled = np.repeat(owner[order[heads]] != owner[order[ends]], ends - heads + 1)
            settled[heads] = settled[ends] = False
            # In the order of the texts, numbers rise evenly and compress well.
            rows, known, order = batch.column("row").to_numpy(), np.sort(order[settled]), np.sort(order[~settled])
            bucket = (groups[order] % np.uint64(buckets)).astype(np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            order, bucket = order[by_bucket], bucket[by_bucket]
            cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket) > 0, [True]])).tolist()
            parts = [packed(int(bucket[a]), groups[t], owner[t], number[t], rows) for a, b in zip(cuts[:-1], cuts[1:]) for t in [order[a:b]]]
            if len(known):
                parts.append(packed(_batch_bucket(rows, buckets), groups[:0], owner[known], number[known], rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in parts], pa.int64()), *(pa.array([p[i] for p in parts], pa.binary()) for i in range(1, 5))],
                names=["bucket", "groups", "index", "number", "rows"],
            )

    def meet(table: pa.Table) -> pa.Table:
        none = np.empty(0, np.int64)
        groups, rows, number, known = [none.astype(np.uint32)], [none], [none.astype(np.uint32)], [(none, none)]
        for g, i, n, r in zip(*(table.column(c).to_pylist() for c in ("groups", "index", "number", "rows")), strict=True):
            of, n = _unpacked(r, np.int64)[_unpacked(i, np.uint32)], _unpacked(n, np.uint32)
            if not g:
                known.append((of, n))
                continue
            groups.append(np.frombuffer(g, np.uint32))
            rows.append(of)
            number.append(n)
        groups, rows, number = map(np.concatenate, (groups, rows, number))
        order = np.argsort(groups)
        heads = np.flatnonzero(np.concatenate([[True], np.diff(groups[order]) > 0])[: len(order)])
        sorted_rows = rows[order]
        shared = np.minimum.reduceat(sorted_rows, heads) != np.maximum.reduceat(sorted_rows, heads) if len(order) else heads
        take = order[np.repeat(shared, np.diff(np.append(heads, len(order))))]
        rows, number = (np.concatenate([x[take], *(k[i] for k in known)]) for i, x in enumerate((rows, number)))
        return pa.table({"row": rows, "number": number.astype(np.int32)})

    blobs = docs.select("row", "bytes").mapInArrow(
        spread, "bucket long, groups binary, index binary, number binary, rows binary"
    )
    shared = blobs.groupBy("bucket").applyInArrow(meet, "row long, number int")
    return shared.groupBy("row").agg(F.collect_list("number").alias("wanted"))


def repeated_spans(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of the parts to remove; ``docs`` has ``row``, ``id``, ``bytes`` and ``doc``.

    All columns of ``docs`` go through the join, as they do where the spans are applied: Spark then shuffles the texts
    once for both. What a batch settles itself goes to the bucket of the batch, as in :func:`_shared_fragments`.
    """
    names = ("groups", "strings", "sizes", "index", "starts", "ids", "rows", "gone")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            # Equal fragments of a batch are sent on once, for the smallest id; later ones are settled here.
            held: dict[tuple[int, bytes], list[tuple[int, int, int]]] = defaultdict(list)
            rows = zip(*(batch.column(c).to_pylist() for c in ("row", "id", "bytes", "wanted")), strict=True)
            for row, number, text, wanted in rows:
                take = np.array(wanted)
                groups, starts, counts = (x[take] for x in fragments(text, length))
                ends = starts + counts + length - 1
                for group, start, end in zip(groups.tolist(), starts.tolist(), ends.tolist(), strict=True):
                    held[group, text[start:end]].append((number, row, start))
            sent, gone = defaultdict(list), []
            at = {row: i for i, row in enumerate(batch.column("row").to_pylist())}
            for (group, string), places in held.items():
                first = min(places)[0]
                for number, row, start in places:
                    if number > first:
                        gone.append((row, start, start + len(string)))
                    else:
                        sent[group % buckets].append((group >> 32, string, len(string), at[row], start))
            ids, rows = (batch.column(c).to_numpy() for c in ("id", "row"))
            parts = []
            for bucket, items in sent.items():
                groups, strings, *numbers = zip(*items)
                sizes, index, starts = (np.array(x, np.uint32) for x in numbers)
                used, index = np.unique(index, return_inverse=True)
                places = [_packed(index.astype(np.uint32)), _packed(starts), _packed(ids[used]), _packed(rows[used])]
                parts.append([bucket, np.array(groups, np.uint32).tobytes(), b"".join(strings), _packed(sizes, rising=False), *places, b""])
            if gone:
                parts.append([_batch_bucket(rows, buckets), *[b""] * 7, _merged(np.array(gone, np.int64)).tobytes()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in parts], pa.int64()), *(pa.array([p[i] for p in parts], pa.binary()) for i in range(1, 9))],
                names=["bucket", *names],
            )

    def meet(table: pa.Table) -> pa.Table:
        spans = [np.frombuffer(x, np.int64).reshape(-1, 3) for x in table.column("gone").to_pylist()]
        held: dict[int, dict[bytes, list[tuple[int, int, int]]]] = defaultdict(lambda: defaultdict(list))
        for groups, strings, sizes, index, starts, ids, rows in zip(*(table.column(c).to_pylist() for c in names[:-1]), strict=True):
            index, at = _unpacked(index, np.uint32), 0
            place = (_unpacked(ids, np.int64)[index], _unpacked(rows, np.int64)[index], _unpacked(starts, np.uint32))
            for group, size, *of in zip(np.frombuffer(groups, np.uint32).tolist(), _unpacked(sizes, np.uint32, rising=False).tolist(), *(x.tolist() for x in place), strict=True):
                held[group][strings[at : at + size]].append(tuple(of))
                at += size
        gone, several = [], []
        for of_group in held.values():
            for string, places in of_group.items():
                first = min(places)[0]
                gone.extend((row, start, start + len(string)) for number, row, start in places if number > first)
            if len(of_group) > 1:
                several.append([*of_group.items()])
        waiting: list[tuple[bytes, list[tuple[int, int, int]]]] = []
        for i, items in enumerate(several):
            waiting += items
            if len(waiting) < _ORDERED_AT_ONCE and i + 1 < len(several):
                continue
            near = overlapping([s for s, _ in waiting], length)
            waiting = [item for item, is_near in zip(waiting, near.tolist(), strict=True) if is_near]
            strings = [s for s, _ in waiting]
            first = np.array([min(p)[0] for _, p in waiting], np.int64)
            for owner, start in zip(*(x.tolist() for x in earlier_windows(strings, first, length)), strict=True):
                gone.extend(
                    (row, at + start, at + start + length) for number, row, at in waiting[owner][1] if number == first[owner]
                )
            waiting = []
        spans = np.concatenate([*spans, np.array(gone, np.int64).reshape(-1, 3)])
        spans = _merged(spans)
        return pa.table({"row": spans[:, 0], "start": spans[:, 1], "end": spans[:, 2]})

    wanted = docs.join(_shared_fragments(docs, length, buckets), "row").select(*docs.columns, "wanted")
    blobs = wanted.mapInArrow(spread, "bucket long, " + ", ".join(f"{name} binary" for name in names))
    return blobs.groupBy("bucket").applyInArrow(meet, "row long, start long, end long")


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without ``spans``, which may overlap, and the number of separate runs removed."""
    kept, at, runs, end = [], 0, 0, -1
    for start, stop in sorted(spans):
        if start > end:
            runs += 1
        if start > at:
            kept.append(text[at:start])
        at = end = max(at, stop)
    return b"".join([*kept, text[at:]]), runs


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """What is left of each document: ``doc`` (its columns but ``text``), ``kept`` (bytes), ``n_bytes``, ``n_spans``.

    ``n_bytes`` is the text's length before, and ``n_spans`` the number of separate runs removed.

    ``documents`` is a stored table: its rows are told apart by their position in it. Rows with the same ``doc_id`` do
    not remove from each other; a NULL id counts as the largest. NULL texts are empty, and texts shorter than
    ``length`` keep all bytes. ``length`` is more than 20.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    docs = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
        F.struct(*(c for c in documents.columns if c != "text")).alias("doc"),
    )
    spans = repeated_spans(docs, length, buckets)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans, "row", "left").select("doc", "bytes", "spans", "row", "id")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = batch.column("bytes").to_pylist()
            spans = [[(s["start"], s["end"]) for s in x.as_py() or ()] for x in batch.column("spans")]
            done = [cut(*x) for x in zip(texts, spans, strict=True)]
            columns = [pa.array([d[0] for d in done], pa.binary()), pa.array(map(len, texts), pa.int64()), pa.array([d[1] for d in done], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "kept", "n_bytes", "n_spans"])

    schema = joined.select("doc", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans")).schema
    return joined.mapInArrow(apply, schema)


def _whole_characters(kept: Column) -> Column:
    """``kept`` as text, without what a cut left of characters of several bytes."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))


def without_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all else as it was.

    Documents of which no more than white space is left are dropped, unless nothing was removed. Where a cut splits a
    character of several bytes, the rest of that character goes too.
    """
    left = remove_repeated_passages(documents, length)
    text = F.when(F.col("n_spans") == 0, F.col("kept").cast("string")).otherwise(_whole_characters(F.col("kept")))
    left = left.withColumn("text", text).filter((F.col("n_spans") == 0) | (F.trim("text") != ""))
    return left.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns))
