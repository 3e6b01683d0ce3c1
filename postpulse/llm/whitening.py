"""Whitening of embeddings with components found exactly.

Vectors become integers, so their scatter matrix is exact. Its characteristic
polynomial is computed modulo many primes, one Hessenberg reduction for each
prime in the tasks of one job, and put together by the Chinese remainder
theorem. All its roots are real, so sign changes of the shifted polynomial count
them, and bisection isolates each variance to any precision. Inverse iteration
on the almost singular matrix then gives its component.
"""

from __future__ import annotations

import decimal
from decimal import Decimal
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, read_corpus, rows_of, stored

SCALE = 64               # steps of a component's unit
OFFSET = 1_000_000
LARGEST = 1 << 53        # components beyond it, after scaling, count as this
COMPONENTS = 16
ROOT_BITS = 96           # binary digits of a variance
DIGITS = 60              # decimal digits of the inverse iteration
_WIDTHS = (np.int8, np.int16, np.int32, np.int64)
_SUM = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """Whitening of the vectors of one length."""

    n: int
    sums: np.ndarray         # of the fitted vectors, without the offset
    components: np.ndarray   # unit columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray


def as_integers(vectors: DataFrame) -> DataFrame:
    """``vec_id, size, packed``: ``floor(64 * x)`` in the narrowest integers that hold the vector.

    ``vectors`` has ``vec_id`` and ``embedding``. A vector that is null, or has a
    null or non-finite component, is left out; others keep all their rows.
    """
    schema = pa.schema([("vec_id", pa.int64()), ("size", pa.int32()), ("packed", pa.binary())])

    def pack(batches):
        for b in batches:
            kept, sizes, packed = [], [], []
            for i, x in enumerate(b.column(1)):
                if not x.is_valid or x.values.null_count:
                    continue
                x = x.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(x).all():
                    x = np.clip(np.floor(SCALE * x), -LARGEST, LARGEST).astype(np.int64)
                    width = next(w for w in _WIDTHS if not len(x) or np.iinfo(w).min <= x.min() and x.max() <= np.iinfo(w).max)
                    kept.append(i), sizes.append(len(x)), packed.append(x.astype(width).tobytes())
            yield from rows_of(schema, [b.column(0).take(pa.array(kept, pa.int64())), sizes, packed])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").transform(in_batches, pack, "vec_id long, size int, packed binary")


def _matrices(sizes: pa.Array, packed: pa.Array, rows: int = 4096):
    """Row numbers and matrix of the vectors of equal length and width, at most ``rows`` at once."""
    sizes, each = sizes.to_numpy(zero_copy_only=False), packed.to_pylist()
    widths = np.fromiter(map(len, each), np.int64, len(each))
    for size, width in sorted(set(zip(sizes.tolist(), widths.tolist()))):
        if size:
            alike = np.flatnonzero((sizes == size) & (widths == width))
            for at in np.split(alike, range(rows, len(alike), rows)):
                kind = _WIDTHS[(width // size).bit_length() - 1]
                yield size, at, np.frombuffer(b"".join([each[i] for i in at]), kind).reshape(-1, size).astype(np.int64)


def _exact_scatter(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in integers of any size; doubles hold it while no sum can reach 2 ** 53."""
    if int(np.abs(x).max(initial=0)) ** 2 * len(x) < 1 << 53:
        x = x.astype(np.float64)
        return (x.T @ x).astype(np.int64).astype(object)
    x = x.astype(object)
    return x.T @ x


def _total_scatter(fitted: DataFrame) -> dict[int, np.ndarray]:
    """For each length, the sums of the products of all components, and of a last one that is always 1."""
    schema = pa.schema([("size", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("total", _SUM)])

    def add_up(batches):
        totals = {}
        for b in batches:
            for size, _, x in _matrices(*b.columns):
                part = _exact_scatter(np.c_[x, np.ones(len(x), np.int64)])
                totals[size] = totals[size] + part if size in totals else part
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            yield from rows_of(schema, [[size] * len(i), i, j, [Decimal(int(v)) for v in total[i, j]]])

    found = {}
    for size, i, j, total in (fitted.select("size", "packed").transform(in_batches, add_up, "size int, i int, j int, total decimal(38,0)")
                              .groupBy("size", "i", "j").agg(F.sum("total")).collect()):
        matrix = found.setdefault(size, np.zeros((size + 1, size + 1), object))
        matrix[i, j] = matrix[j, i] = int(total)
    return found


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3 * 10 ** 9."""
    odd = n - 1
    while odd % 2 == 0:
        odd //= 2
    for base in (2, 3, 5, 7):
        x, e = pow(base, odd, n), odd
        while e != n - 1 and x not in (1, n - 1):
            x, e = x * x % n, e * 2
        if x != n - 1 and e % 2 == 0:
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(t - matrix)`` modulo a prime below 2 ** 31, the constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]], h[:, [k, pivot]] = h[[pivot, k]], h[:, [pivot, k]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(axis=1)) % p
    smaller = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading square blocks
    smaller[0, 0] = 1
    for k in range(1, d + 1):
        smaller[k, 1:] = smaller[k - 1, :-1]
        smaller[k] -= h[k - 1, k - 1] * smaller[k - 1] % p
        along = 1
        for i in range(k - 1, 0, -1):
            along = along * int(h[i, i - 1]) % p
            smaller[k] -= along * int(h[i - 1, k - 1]) % p * smaller[i - 1] % p
        smaller[k] %= p
    return smaller[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of ``det(t - matrix)``, the constant first, for a symmetric matrix without negative roots."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The mean of the products of k roots is at most that of all with the mean root.
    limit = 2 * max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)) + 1
    primes, product, p = [], 1, (1 << 31) - 1
    while product <= limit:
        if _is_prime(p):
            primes.append(p)
            product *= p
        p -= 2
    schema = pa.schema([("p", pa.int64()), ("coefficients", pa.list_(pa.int64()))])

    def reduce(batches):
        for b in batches:
            own = b.column(0).to_pylist()
            yield from rows_of(schema, [own, [polynomial_modulo(matrix, p) for p in own]])

    parts = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(parts)
             .transform(in_batches, reduce, "p long, coefficients array<long>").collect())
    total = [0] * (d + 1)
    for p, coefficients in found:
        others = product // p
        unit = others * pow(others, -1, p)
        total = [t + c * unit for t, c in zip(total, coefficients)]
    return [(t + product // 2) % product - product // 2 for t in total]


def roots_above(polynomial: list[int], at: int, bits: int) -> int:
    """How many roots of a polynomial with real roots only lie above ``at / 2 ** bits``, repeated ones included."""
    d = len(polynomial) - 1
    c = [x << bits * (d - k) for k, x in enumerate(polynomial)]
    for i in range(d):
        for k in range(d - 1, i - 1, -1):
            c[k] += at * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, wanted: int) -> list[Decimal]:
    """The largest positive roots up to ``most``, in falling order, to ``ROOT_BITS`` binary digits.

    Intervals are halved until each holds one root, or one repeated; from there
    on the polynomial's sign alone says which half to keep.
    """
    d = len(polynomial) - 1

    def sign(at, bits):
        value = 0
        for k in range(d, -1, -1):
            value = value * at + (polynomial[k] << bits * (d - k))
        return (value > 0) - (value < 0)

    found, open_intervals = [], [(0, most + 1, 0, roots_above(polynomial, 0, 0), 0)]  # lower and upper end, bits, roots above each
    while open_intervals and len(found) < wanted:
        low, high, bits, above_low, above_high = open_intervals.pop()
        held = above_low - above_high
        if not held:
            continue
        if held > 1 and low < (high - low) << ROOT_BITS:
            middle = low + high
            above = roots_above(polynomial, middle, bits + 1)
            open_intervals += [(2 * low, middle, bits + 1, above_low, above), (middle, 2 * high, bits + 1, above, above_high)]
            continue
        if held == 1:
            at_high = sign(high, bits)
            if not at_high:
                low = high
            while low < (high - low) << ROOT_BITS:
                middle, bits = low + high, bits + 1
                low, high = 2 * low, 2 * high
                now = sign(middle, bits)
                low, high = (middle, middle) if not now else (low, middle) if now == at_high else (middle, high)
        found += [Decimal(low + high) / (Decimal(2) ** (bits + 1))] * held
    return found[:wanted]


def null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix for its falling eigenvalues, as columns, by inverse iteration.

    Each one is kept at right angles to those before it, so a repeated
    eigenvalue gets as many components as it has roots.
    """
    d, found = len(matrix), []
    whole = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    random = np.random.default_rng(1)

    def unit(v):
        for u in found:
            v = v - u * (u @ v)
        return v / (v @ v).sqrt()

    for root in roots:
        left = whole.copy()
        left[range(d), range(d)] -= root
        order, tiny = np.arange(d), max(root, Decimal(1)).scaleb(-DIGITS + 5)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
            if abs(left[k, k]) < tiny:
                left[k, k] = tiny
            left[k + 1:, k] = left[k + 1:, k] / left[k, k]
            left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:])
        v = unit(np.array([Decimal(x) for x in random.normal(size=d).tolist()], object))
        for _ in range(4):
            v = v[order]
            for k in range(1, d):
                v[k] -= left[k, :k] @ v[:k]
            for k in range(d - 1, -1, -1):
                v[k] = (v[k] - left[k, k + 1:] @ v[k + 1:]) / left[k, k]
            v = unit(v)
        found.append(v)
    return np.array(found, object).reshape(-1, d).T.astype(np.float64)


def fitted_whitening(spark: SparkSession, scatter: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Whitening from the sums of products that ``_total_scatter`` gives."""
    n, sums = int(scatter[-1, -1]), scatter[:-1, -1]
    matrix = n * scatter[:-1, :-1] - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(matrix))
    with decimal.localcontext(prec=DIGITS):
        roots = largest_roots(characteristic_polynomial(spark, matrix), trace, components) if trace else []
        return Whitening(n, sums, null_vectors(matrix, roots), np.array([float(r / n / n) for r in roots]),
                         np.array([float(r / trace) for r in roots]))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact."""
    if n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 61:
        return n * x - sums.astype(np.int64)
    return n * x.astype(object) - sums


def _whitened(centred: np.ndarray, w: Whitening) -> np.ndarray:
    return (centred / w.n).astype(np.float64) @ w.components / np.sqrt(w.variances)


def _identity_error(fitted: DataFrame, models) -> dict[int, float]:
    """For each length, the largest difference of the whitened vectors' covariance from the identity, as measured."""
    schema = pa.schema([("size", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("total", pa.float64())])

    def add_up(batches):
        totals = {}
        for b in batches:
            for size, _, x in _matrices(*b.columns):
                w = models.value[size]
                z = np.c_[_whitened(_centred(x, w.n, w.sums), w), np.ones(len(x))]
                totals[size] = totals.get(size, 0) + z.T @ z / w.n
        for size, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield from rows_of(schema, [[size] * len(i), i, j, total[i, j]])

    found = {}
    for size, i, j, total in (fitted.select("size", "packed").transform(in_batches, add_up, "size int, i int, j int, total double")
                              .groupBy("size", "i", "j").agg(F.sum("total")).collect()):
        k = len(models.value[size].variances)
        matrix = found.setdefault(size, np.zeros((k + 1, k + 1)))
        matrix[i, j] = matrix[j, i] = total
    return {size: float(np.abs(m[:-1, :-1] - np.outer(m[-1, :-1], m[-1, :-1]) - np.eye(len(m) - 1)).max(initial=0)) for size, m in found.items()}


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector projected on the largest components, scaled to variance 1.

    Columns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``. The fit takes each different vector once, ``n`` in all;
    repeated rows are still all returned. ``deviation`` is the exact sum of the
    squares of ``n`` times a component less its sum. Vectors of different length are fitted apart. Directions
    without variance are no components, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    integers = stored(as_integers(vectors), "integer-vectors")
    fitted = stored(integers.select("size", "packed").distinct(), "different-vectors")
    models = spark.sparkContext.broadcast({size: fitted_whitening(spark, total, components) for size, total in _total_scatter(fitted).items()})
    errors = _identity_error(fitted, models)
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", _SUM), ("whitened", pa.float64()),
                        ("explained", pa.float64()), ("identity_error", pa.float64())])

    def project(batches):
        for b in batches:
            for size, at, x in _matrices(*b.columns[1:]):
                w = models.value[size]
                k, centred = len(w.variances), _centred(x, w.n, w.sums)
                if size * int(np.abs(centred).max(initial=0)) ** 2 < 1 << 63:
                    deviation = pa.array((centred * centred).sum(axis=1)).cast(_SUM)
                else:
                    deviation = pa.array([Decimal(int(v)) for v in (centred.astype(object) ** 2).sum(axis=1)], _SUM)
                each = np.repeat(np.arange(len(at)), k)
                yield from rows_of(schema, [
                    b.column(0).take(pa.array(at[each])), np.tile(np.arange(1, k + 1), len(at)), np.full(len(each), w.n), deviation.take(pa.array(each)),
                    _whitened(centred, w).ravel(), np.tile(w.explained, len(at)), np.full(len(each), errors[size])])

    return integers.transform(in_batches, project, "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                              "explained double, identity_error double")


def whitened_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``embeddings`` table on its sixteen largest components."""
    return whitened(read_corpus(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
