"""Whitening and nearest neighbours of made-up vectors against numpy and plain Python."""

from __future__ import annotations

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from fieldobs.llm import neighbours, queries, whitening

SCHEMA = "vec_id long, embedding array<float>, kept int, x string"


def store(spark, vectors, schema=SCHEMA):
    """A data folder with an ``embeddings`` table whose extra columns share names with those the library uses."""
    folder = whitening.work_path(spark, "test-embeddings")
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x") for i, v in vectors]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def plain_whitening(vectors):
    """Distinct whole vectors, their exact sums, and numpy's eigenvalues (falling) and eigenvectors (columns)."""
    distinct = sorted({tuple(floor(64 * float(np.float32(c))) for c in v) for v in vectors})
    sums = [sum(c) for c in zip(*distinct)]
    away = np.array([[float(Fraction(c) - Fraction(s, len(distinct))) for c, s in zip(v, sums)] for v in distinct])
    values, components = np.linalg.eigh(away.T @ away / len(distinct))
    return distinct, sums, values[::-1], components[:, ::-1]


def test_whitened_values(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) + 5
    vectors = [*enumerate(mixed.tolist()), (300, mixed[0].tolist()), (None, mixed[1].tolist()), (2, mixed[5].tolist())]
    odd = [(400, None), (401, []), (402, [nan] * 20), (403, [1.0] * 19 + [None]), (404, [inf] * 20), (405, [1.0] * 3)]
    rows = queries.whitened_embeddings(spark, store(spark, vectors + odd)).collect()
    assert len(rows) == 16 * len(vectors)
    distinct, sums, values, components = plain_whitening([v for _, v in vectors])
    n = len(distinct)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    signs = None
    for i, v in vectors[3:300]:
        x = [floor(64 * float(np.float32(c))) for c in v]
        assert by_id[i][1].deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        want = ((np.array(x) - np.array(sums) / n) @ components[:, :16]) / np.sqrt(values[:16])
        got = np.array([by_id[i][c].whitened for c in range(1, 17)])
        signs = np.sign(got * want) if signs is None else signs
        assert np.allclose(got, signs * want, atol=1e-8)


def test_whitening_of_few_and_of_no_vectors(spark):
    # Two distinct vectors vary along one component only; the others have no whitened value.
    rows = queries.whitened_embeddings(spark, store(spark, [(1, [1, 2, 3]), (2, [2, 2, 3]), (3, [2, 2, 3])])).collect()
    got = {(r.vec_id, r.component): (r.n, r.whitened, r.explained, r.identity_error) for r in rows}
    assert got[1, 1] == (2, -1.0, 1.0, 0.0) and got[2, 1] == got[3, 1] == (2, 1.0, 1.0, 0.0)
    assert got[1, 2] == (2, None, 0.0, 0.0) and len(got) == 9
    same = queries.whitened_embeddings(spark, store(spark, [(1, [1, 2]), (2, [1, 2])])).collect()
    assert {(r.n, r.deviation, r.whitened, r.explained) for r in same} == {(1, 0, None, None)}
    assert queries.whitened_embeddings(spark, store(spark, [])).count() == 0
    assert queries.whitened_embeddings(spark, store(spark, [(1, None)])).count() == 0


def test_equal_variances_get_separate_components(spark):
    corners = [(i, [(i >> b & 1) * 2.0 for b in range(4)]) for i in range(16)]
    rows = queries.whitened_embeddings(spark, store(spark, corners)).collect()
    assert {r.explained for r in rows} == {0.25} and max(r.identity_error for r in rows) < 1e-12


def test_exact_polynomial(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-9, 9, (6, 4)).astype(object)
    matrix = (a @ a.T).tolist()  # rank 4, so 0 is a double root
    got = whitening.polynomial(spark, matrix)
    assert got[:2] == [0, 0] and got[-1] == 1
    assert np.allclose(np.array(got[::-1], float), np.poly(np.array(matrix, float)), rtol=1e-6, atol=1e-3)


def plain_nearest(vectors, k):
    """The ``k`` nearest of every twentieth id, comparing all rows."""
    real = {i: np.array(v, np.float32).astype(float) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    for q in (i for i in real if i % 20 == 0):
        scores = sorted((-float(real[q] @ v), i) for i, v in real.items() if i != q)
        for rank, (score, i) in enumerate(scores[:k], 1):
            yield q, rank, i, -score


def test_nearest_in_a_small_table(spark):
    rng = np.random.default_rng(5)
    vectors = [*enumerate(rng.integers(-3, 4, (90, 6)).tolist())]  # many ties
    vectors += [(i, [2, 1, 0, 0, 0, 3]) for i in range(100, 170)]  # equal vectors
    odd = [(180, None), (200, []), (220, [0] * 6), (240, [nan] * 6), (260, [None] * 6), (280, [inf] * 6), (300, [1] * 2), (None, [1] * 6)]
    found = queries.nearest_embeddings(spark, store(spark, vectors + odd)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_nearest(vectors, 20))


def test_few_rows_and_none(spark):
    found = queries.nearest_embeddings(spark, store(spark, [(20, [1, 2]), (40, [3, 4]), (41, [0, 1])])).collect()
    assert sorted(map(tuple, found)) == [(20, 1, 40, 11.0), (20, 2, 41, 2.0), (40, 1, 20, 11.0), (40, 2, 41, 4.0)]
    assert queries.nearest_embeddings(spark, store(spark, [(20, [1, 2])])).count() == 0
    assert queries.nearest_embeddings(spark, store(spark, [])).count() == 0


def test_recall_over_several_shards(spark, data_root):
    """At least nine of ten true neighbours are found, with exact scores, also when the index has many shards."""
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    vectors = neighbours.usable_vectors(table)
    rows = [(r.vec_id, r.vector) for r in vectors.collect()]
    want = {}
    for q, _, i, score in plain_nearest(rows, 20):
        want.setdefault(q, {})[i] = score
    for shard_rows in (300, 8192):
        found = neighbours.nearest(neighbours.build_index(vectors, shard_rows), vectors.filter("vec_id % 20 = 0"), 20).collect()
        hits = [(r.score, want[r.query_id][r.vec_id]) for r in found if r.vec_id in want[r.query_id]]
        assert len(hits) >= 0.9 * sum(map(len, want.values()))
        assert all(a == pytest.approx(b, rel=1e-12) for a, b in hits)
