"""Removal of repeated passages against a brute-force version on made-up bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from fieldobs.llm import passages, queries
from fieldobs.session import work_path


def plain(docs, length):
    """(bytes, removed, runs, digest) per document, from all windows of all documents."""
    first, out = {}, []
    texts = [(i if i is not None else 1 << 63, (t or "").encode()) for i, t in docs]
    for i, t in texts:
        for p in range(len(t) - length + 1):
            first[t[p : p + length]] = min(i, first.get(t[p : p + length], i))
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < i:
                gone[p : p + length] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        runs = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        out.append((len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_suffix_order_is_lexical():
    rng = random.Random(6)
    for _ in range(30):
        strings = ["".join(rng.choices("abé\0", k=rng.randrange(12))).encode() for _ in range(rng.randrange(1, 20))]
        owner, start = passages.suffix_order(strings)
        got = [strings[i][p:] for i, p in zip(owner, start, strict=True)]
        assert got == sorted(s[p:] for s in strings for p in range(len(s)))


def test_fragments_hold_every_window_once():
    rng = random.Random(7)
    for text in [b"", b"x" * 49, b"x" * 50, b"x" * 1000, bytes(rng.choices(b"ab c", k=3000))]:
        _, starts, counts = passages.fragments(text, 50)
        windows = [p for s, c in zip(starts, counts, strict=True) for p in range(s, s + c)]
        assert windows == list(range(max(0, len(text) - 49)))


def removed(spark, docs, length):
    path = work_path(spark, "test-passages")
    df = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(docs)], "doc_id long, text string, row long, kept string")
    df.repartition(3).write.parquet(path)
    left = passages.remove_repeated_passages(spark.read.parquet(path), length).collect()
    rows = {r.doc.row: (r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in left}
    assert len(left) == len(docs)
    return [rows[n] for n in range(len(docs))]


def test_removal_matches_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    words = ["owl ", "heron ", "née ", "a ", "kingfisher ", "x"]
    make = lambda n: "".join(rng.choices(words, k=n))
    shared = [make(n) for n in (4, 12, 30, 80)]
    docs = [(i, make(rng.randrange(60)) + rng.choice(shared) + make(rng.randrange(30)) + rng.choice(shared)) for i in range(60)]
    docs += [(70, docs[3][1]), (70, docs[3][1]), (2, docs[3][1]), (None, docs[3][1]), (None, make(50)), (71, None), (72, ""), (73, " " * 900), (74, " " * 400 + "b")]
    rng.shuffle(docs)
    monkeypatch.setattr(passages, "_ORDERED_AT_ONCE", 50)
    for length in (50, 24):
        assert removed(spark, docs, length) == plain(docs, length)


def test_query(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r[1:]) for r in queries.repeated_passages(spark, sf_small).collect()}
    assert [got[i] for i, _ in docs] == plain(docs, 50)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated_passages(df).count() == 0


def test_texts_without_passages(spark):
    # Made-up texts: a long shared passage, and one that begins inside a character.
    shared = "é" * 40 + " the same passage stands in both of these documents, word for word"
    rows = [(1, f"one {shared} ends", 5), (2, f"two {shared} stops", 5), (3, shared, 5), (4, None, 5), (5, "è" + shared[:20], 5)]
    path = work_path(spark, "test-passages")
    spark.createDataFrame(rows, "doc_id long, text string, kept int").write.parquet(path)
    docs = spark.read.parquet(path)
    left = passages.without_repeated_passages(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts == {1: rows[0][1], 2: "twostops", 4: "", 5: rows[4][1]}
