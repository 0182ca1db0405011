"""Embedding whitening with exact components: eigenvalues are isolated roots of the covariance's exact polynomial.

Entries are whole numbers (``floor(SCALE * c)``), so Spark adds up the covariance without rounding. Its characteristic
polynomial is computed modulo many primes, each by reduction to Hessenberg form, and put together by the Chinese remainder
theorem. All its roots are real, so the number of sign changes after a shift is the number of roots beyond it; halving
intervals by that count isolates every root to far more digits than a double holds. Each component is the null vector of the
covariance less its root, found by inverse iteration with as many digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import partial, reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fieldobs.session import ship_package, work_path

SCALE = 64
# Entries beyond this count as this, so that sums over any table stay exact.
LARGEST = 1 << 40
COMPONENTS = 16
# Roots are located to this fraction of the covariance's trace, a power of two, and solved for with so many digits.
ROOT_BITS = 200
DIGITS = 75


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers without rounding: in doubles while every sum fits them, else in Python integers."""
    limit = (1 << 53) // max(1, int(np.abs(x).max(initial=0)) ** 2)
    if limit < 64:
        x = x.astype(object)
        return x.T @ x
    blocks = (x[i : i + limit].astype(np.float64) for i in range(0, len(x), limit))
    return reduce(np.add, ((b.T @ b).astype(np.int64).astype(object) for b in blocks))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's exact sums: per pair of dimensions of products, per dimension (column -1), and of rows (both -1)."""
    total = None
    for batch in batches:
        if len(batch):
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            x = np.column_stack([x, np.ones(len(x), np.int64)])
            total = _exact_products(x) + (0 if total is None else total)
    if total is not None:
        row, column = np.triu_indices(len(total))
        last = len(total) - 1
        sums = pa.array(total[row, column].tolist(), pa.decimal128(38, 0))
        row, column = (pa.array(np.where(i == last, -1, i).astype(np.int32)) for i in (row, column))
        yield pa.RecordBatch.from_arrays([row, column, sums], names=["i", "j", "total"])


def polynomial_modulo(matrix: list[list[int]], p: int) -> np.ndarray:
    """Coefficients modulo the prime ``p`` of det(xI - matrix), lowest power first, through the matrix's Hessenberg form."""
    h = np.array([[v % p for v in row] for row in matrix], np.int64)
    size = len(h)
    for m in range(1, size - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        pivot = m + int(pivots[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        ratio = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - ratio[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * ratio % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    minors[0, 0] = 1
    below = np.zeros(0, np.int64)  # products of the entries below the diagonal, from each row to the current one
    for k in range(size):
        if k:
            below = np.append(below, 1) * h[k, k - 1] % p
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] -= h[k, k] * minors[k] % p
        minors[k + 1] -= ((h[:k, k] * below % p)[:, None] * minors[:k] % p).sum(axis=0)
        minors[k + 1] %= p
    return minors[size]


def _is_prime(n: int) -> bool:
    """Whether odd ``n`` below 3,215,031,751 is prime; these four bases decide it."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product is more than ``bound``."""
    primes, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(xI - matrix), lowest power first, for a matrix without negative eigenvalues.

    The residues of different primes are computed in parallel. The signs alternate and no coefficient is larger than
    (1 + trace / size) ^ size, which says how many primes are needed.
    """
    size = len(matrix)
    primes = primes_beyond((2 + sum(matrix[i][i] for i in range(size)) // size) ** size)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    found = rows.mapInArrow(residues, "p long, residues array<long>").collect()
    product = prod(primes)
    parts = [(product // r.p) * pow(product // r.p, -1, r.p) for r in found]
    sizes = [sum(part * (r.residues[k] * (-1) ** (size - k) % r.p) for part, r in zip(parts, found)) % product for k in range(size + 1)]
    return [c * (-1) ** (size - k) for k, c in enumerate(sizes)]


def _roots_beyond(coefficients: list[int], at: int) -> int:
    """How many roots of a polynomial with real roots only lie beyond ``at``: its sign changes, once shifted there."""
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], trace: int, count: int) -> list[tuple[int, int, int]]:
    """The ``count`` largest positive roots, as ``(numerator, bits, how many)`` for ``numerator / 2^bits``, largest first.

    Roots are told apart down to 2^-ROOT_BITS of the trace; closer ones are one entry.
    """
    zeros = next(i for i, c in enumerate(coefficients) if c)
    bits = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << bits * (len(coefficients) - 1 - i) for i, c in enumerate(coefficients)][zeros:]

    def value(at: int) -> int:
        return reduce(lambda total, c: total * at + c, reversed(scaled), 0)

    found: list[tuple[int, int, int]] = []
    stack = [(0, (trace << bits) + 1, 0, len(scaled) - 1)] if len(scaled) > 1 else []
    while stack and sum(f[2] for f in found) < count:
        low, high, above, beyond = stack.pop()  # roots in (low, high]; those beyond high and beyond low
        if beyond - above == 1:
            while high - low > 1:  # the sign changes at each root, and is positive beyond them all
                middle = (low + high) // 2
                low, high = (middle, high) if value(middle) * (-1) ** above < 0 else (low, middle)
        if high - low == 1:
            found.append((high, bits, beyond - above))
            continue
        middle = (low + high) // 2
        between = _roots_beyond(scaled, middle)
        if beyond > between:
            stack.append((low, middle, between, beyond))
        if between > above:
            stack.append((middle, high, above, between))
    return found


def null_vectors(matrix: list[list[int]], numerator: int, bits: int, count: int) -> np.ndarray:
    """``count`` orthonormal rows that span the eigenvectors of the root ``numerator / 2^bits``, by inverse iteration."""
    with localcontext() as context:
        context.prec = DIGITS
        a = np.array([[Decimal(v) for v in row] for row in matrix], object)
        size = len(a)
        a[np.diag_indices(size)] -= Decimal(numerator) / Decimal(1 << bits)
        tiny = max(abs(a).max(), Decimal(1)) * Decimal(10) ** (5 - DIGITS)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(abs(a[k:, k]).argmax())
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        start = np.random.default_rng(size).integers(1, 1000, (size, count))
        v = np.array([[Decimal(int(x)) for x in row] for row in start], object)
        for _ in range(3):
            v = v[order]
            for k in range(size):
                v[k + 1 :] -= np.outer(a[k + 1 :, k], v[k])
            for k in reversed(range(size)):
                v[k] /= a[k, k]
                v[:k] -= np.outer(a[:k, k], v[k])
            for i in range(count):
                for _ in range(2):
                    for j in range(i):
                        v[:, i] -= (v[:, i] * v[:, j]).sum() * v[:, j]
                    v[:, i] /= (v[:, i] * v[:, i]).sum().sqrt()
        return v.T.astype(np.float64)


@dataclass
class Whitening:
    """A fitted whitening of vectors of ``len(sums)`` whole numbers.

    ``rows`` vectors were fitted, with ``sums`` per dimension. Row i of ``components`` is the unit eigenvector of the i-th
    largest ``variance``; ``explained`` is its share of the total. A component without variance has variance 0.
    """

    rows: int
    sums: list[int]
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact deviation (``rows * x - sums``) of each row of ``x``, and its whitened values (NaN without variance)."""
        bound = self.rows * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if bound < 1 << 62 else object
        away = x.astype(kind) * self.rows - np.array(self.sums, kind)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variance > 0, 1 / np.sqrt(self.variance), np.nan)
        return away, (away / self.rows).astype(np.float64) @ (self.components.T * scale)


def whole_vectors(table: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """``keep`` columns (as the struct ``kept``) and ``x``, the vector as whole numbers.

    Rows are left out whose vector is NULL or empty, holds a NULL or non-finite entry, or differs in length from most
    others.
    """
    v = F.col(column)
    real = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))) & (F.size(v) > 0)
    whole = F.transform(v, lambda c: F.least(F.greatest(F.floor(c.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)))
    rows = table.filter(real).select(F.struct(*keep).alias("kept"), whole.alias("x"))
    usual = table.filter(real).groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("x") == (usual["length"] if usual else 0))


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the vectors ``x`` of ``distinct``, each row once; None for an empty table.

    What reaches the driver is one number for each pair of dimensions, whatever the table's size.
    """
    spark = distinct.sparkSession
    ship_package(spark)
    totals = distinct.select("x").mapInArrow(_sums, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total"))
    totals = {(i, j): int(total) for i, j, total in totals.collect()}
    if not totals:
        return None
    n = totals.pop((-1, -1))
    size = 1 + max(i for i, _ in totals)
    sums = [totals[i, -1] for i in range(size)]
    # n times the sum of products less the product of sums: n^2 times the covariance, in whole numbers.
    scatter = [[n * totals[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    count = min(components, size)
    roots = largest_roots(polynomial(spark, scatter), trace, count) if trace else []

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = null_vectors(scatter, int(row["numerator"]), row["bits"], row["many"]).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([row["at"]], pa.int32()), pa.array([vectors])], names=["at", "vectors"])

    rows = [(i, str(numerator), bits, many) for i, (numerator, bits, many) in enumerate(roots)]
    asked = spark.createDataFrame(rows, "at int, numerator string, bits int, many int").repartition(max(1, len(rows)))
    solved = sorted(asked.mapInArrow(solve, "at int, vectors array<array<double>>").collect()) if rows else []
    found, values = np.zeros((count, size)), np.zeros(count)
    shares = np.zeros(count) if trace else np.full(count, np.nan)
    at = 0
    for (numerator, bits, _), row in zip(roots, solved):
        for vector in row.vectors[: count - at]:
            vector = np.array(vector)
            found[at] = vector * np.sign(vector[np.abs(vector).argmax()])
            values[at] = numerator / (n * n << bits)
            shares[at] = numerator / (trace << bits)
            at += 1
    return Whitening(n, sums, found, values, shares)


def _apply(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(model.sums))
        away, white = model.apply(x)
        fits = len(model.sums) * int(np.abs(away).max(initial=0)) ** 2 < 1 << 63
        squares = (away.astype(np.int64 if fits else object) ** 2).sum(axis=1).tolist()
        squares = pa.array([s if s < 1 << 63 else None for s in squares], pa.int64())
        values = pa.array(white.ravel(), from_pandas=True)  # NaN, a component without variance, becomes NULL
        starts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
        yield pa.RecordBatch.from_arrays([batch.column(0), squares, pa.ListArray.from_arrays(starts, values)], names=["kept", "deviation", "whitened"])


def _white_products(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """One task's sums of products of whitened values, which are centred, as one array."""
    size = int((model.variance > 0).sum())
    total = np.zeros((size, size))
    for batch in batches:
        _, white = model.apply(batch.column(0).flatten().to_numpy().reshape(len(batch), len(model.sums)))
        total += white[:, :size].T @ white[:, :size]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], names=["at", "total"])


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened ``distinct`` vectors differs from the identity."""
    size = int((model.variance > 0).sum())
    sums = distinct.select("x").mapInArrow(partial(_white_products, model=model), "at int, total double")
    totals = dict(map(tuple, sums.groupBy("at").agg(F.sum("total")).collect()))  # one number per pair of components
    covariance = np.array([totals[i] for i in range(size * size)]).reshape(size, size) / model.rows
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(table: DataFrame, keep: list[str], column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the main components of all distinct vectors, each scaled to variance 1.

    Returns ``keep`` and, per row, ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, times ``n``
    squared; NULL beyond a long), ``whitened`` and ``explained`` (arrays with one entry per component, the strongest first)
    and ``identity_error``. A component without variance has NULL in ``whitened``; so few distinct vectors that fewer
    components vary are no error. See :func:`whole_vectors` for the rows left out.
    """
    spark = table.sparkSession
    rows = whole_vectors(table, column, keep)
    path = work_path(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit(distinct, components)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    error = identity_error(distinct, model) if model.rows else 0.0
    schema = StructType([rows.schema["kept"]]).add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    explained = F.array(*(F.lit(None if np.isnan(e) else float(e)).cast("double") for e in model.explained)).cast("array<double>")
    return rows.mapInArrow(partial(_apply, model=model), schema).select(
        "kept.*", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )
