"""Whitening of embeddings by components that come from an exact characteristic polynomial.

1. Vectors become integers, and each distinct one counts once. One pass sums their
   products exactly, which gives the integer scatter matrix n * sum(x x') - S S', n^2
   times the covariance.
2. Spark tasks reduce the matrix to Hessenberg form modulo primes and return its
   characteristic polynomial; the Chinese remainder theorem joins the residues.
3. All roots are real, so Descartes' rule counts those above any point exactly. Bisection
   isolates the largest ones, however close they lie or how often they repeat.
4. Inverse iteration near a root in long fixed-point numbers finds its component, so close
   roots lose no digits.

Only sums and residues whose number depends on the dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import cut_lineage, fresh

SCALE = 256
COMPONENTS = 4
#: Integers are multiplied as digits of so many bits; sums over a block of rows are then exact in doubles.
DIGIT_BITS = 20
BLOCK_ROWS = 1 << 12
PRIMES_AT_ONCE = 16
#: Bits behind the point in roots and components, relative to the largest entry.
FRACTION_BITS = 128


def quantized(embedding: Column) -> Column:
    """Entries as integers in steps of 1/256, rounded down; null for a vector that is null or not finite throughout."""
    bad = F.exists(embedding, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE)))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of integers, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out[:, :width]


# The scatter matrix ----------------------------------------------------------------

def _digits(values: np.ndarray) -> list[np.ndarray]:
    """Signed digits of integers, lowest first; one digit unless entries are very large."""
    out = []
    while not out or values.any():
        low = values & ((1 << DIGIT_BITS) - 1)
        high = low >> (DIGIT_BITS - 1)
        out.append((low - (high << DIGIT_BITS)).astype(np.float64))
        values = (values >> DIGIT_BITS) + high
    return out


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of each two entries, a leading 1 being entry 0, by power of the digit's base."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        whole = _matrix(batch.column(0))
        for first in range(0, len(whole), BLOCK_ROWS):
            block = np.insert(whole[first:first + BLOCK_ROWS], 0, 1, axis=1)
            digits = _digits(block)
            for i, a in enumerate(digits):
                for j, b in enumerate(digits):
                    found = (a.T @ b).astype(np.int64)
                    old = sums.get(i + j, found[:0, :0])
                    size = max(len(old), len(found))
                    sums[i + j] = np.pad(old, (0, size - len(old))) + np.pad(found, (0, size - len(found)))
    for power, total in sums.items():
        row, column = np.nonzero(np.triu(total))
        yield pa.record_batch({"row": row, "col": column, "power": np.full(len(row), power), "total": total[row, column]})


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number n of vectors, their sums S, and the exact matrix n * sum(x x') - S S'."""
    sums = vectors.mapInArrow(_products, "row bigint, col bigint, power bigint, total bigint").groupBy(
        "row", "col", "power").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    size = max((r.col for r in sums), default=0) + 1
    products = np.zeros((size, size), dtype=object)
    for r in sums:
        products[r.row, r.col] += int(r.total) << DIGIT_BITS * r.power
    products += np.triu(products, 1).T
    n, totals = products[0, 0], products[0, 1:]
    return n, totals, n * products[1:, 1:] - np.outer(totals, totals)


# Its characteristic polynomial -----------------------------------------------------

def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2^32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(any([pow(a, odd, n) == 1, *(pow(a, odd << k, n) == n - 1 for k in range(twos))]) for a in (2, 7, 61))


def primes_beyond(bits: int) -> list[int]:
    """The largest primes below 2^31 whose product has more than so many bits."""
    out, candidate, size = [], (1 << 31) - 1, 0.0
    while size <= bits:
        if _is_prime(candidate):
            out.append(candidate)
            size += np.log2(candidate) - 1e-9
        candidate -= 2
    return out


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes)], dtype=np.int64)


def polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomial modulo each prime, lowest coefficient first, by reduction to Hessenberg form."""
    d, p1 = len(matrix), np.array(primes, dtype=np.int64)
    p2, p3 = p1[:, None], p1[:, None, None]
    h = np.stack([(matrix % p).astype(np.int64) for p in primes]).reshape(len(primes), d, d)
    every = np.arange(len(primes))
    for k in range(d - 2):
        # A row with an entry below the diagonal becomes the next one; without any, nothing is left to clear.
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[every, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[every, pivot].copy()
        h[every, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[every, :, pivot].copy()
        factors = h[:, k + 2:, k] * _inverse(h[:, k + 1, k], p1)[:, None] % p2
        h[:, k + 2:] = (h[:, k + 2:] - factors[:, :, None] * h[:, k + 1, None] % p3) % p3
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factors[:, None] % p3).sum(axis=2)) % p2
    # Polynomials of the leading blocks, each from those before it.
    found = np.zeros((len(primes), d + 1, d + 1), dtype=np.int64)
    found[:, 0, 0] = 1
    below = np.ones((len(primes), d), dtype=np.int64)
    for m in range(d):
        if m:
            below[:, :m] = below[:, :m] * h[:, m, m - 1, None] % p2
        terms = h[:, :m + 1, m] * np.concatenate([below[:, :m], np.ones_like(p2)], axis=1) % p2
        found[:, m + 1, 1:] = found[:, m, :-1]
        found[:, m + 1] = (found[:, m + 1] - (found[:, :m + 1] * terms[:, :, None] % p3).sum(axis=1)) % p2
    return found[:, d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients, lowest first; Spark spreads the primes over its tasks."""
    d = len(matrix)
    # No coefficient exceeds the product of (1 + root), and so (1 + mean root)^d; one bit is for the sign.
    primes = primes_beyond(d * (int(np.trace(matrix)) // d + 2).bit_length() + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.column(0).to_pylist()
            for first in range(0, len(some), PRIMES_AT_ONCE):
                part = some[first:first + PRIMES_AT_ONCE]
                yield pa.record_batch({"prime": part, "residues": pa.array(list(polynomials(matrix, part)), pa.list_(pa.int64()))})

    tasks = -(-len(primes) // PRIMES_AT_ONCE)
    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks).mapInArrow(
        residues, "prime bigint, residues array<bigint>").collect()
    modulus = prod(primes)
    total = np.zeros(d + 1, dtype=object)
    for r in rows:
        rest = modulus // r.prime
        total += np.array(r.residues, dtype=object) * (rest * pow(rest, -1, r.prime))
    return [int(c) - modulus * (2 * int(c) > modulus) for c in total % modulus]


# Its largest roots and their components --------------------------------------------

def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed the point, for a polynomial with real roots only: the sign changes after a shift by it."""
    shifted = np.array(polynomial, dtype=object)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], count: int, bits: int = FRACTION_BITS) -> list[int]:
    """The largest positive roots times 2^bits, less than 1 off, repeated ones as often as they occur."""
    d = len(polynomial) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(polynomial)]
    top = 1 << max(0, -polynomial[d - 1]).bit_length() + bits
    out: list[int] = []
    known = {0: roots_above(polynomial, 0), top: 0}
    while len(out) < min(count, known[0]):
        wanted = len(out) + 1
        low = max(point for point, above in known.items() if above >= wanted)
        high = min(point for point, above in known.items() if above < wanted)
        while high - low > 1 and known[low] - known[high] > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] >= wanted else (low, middle)
        if known[low] - known[high] == 1:
            # A single root changes the sign, which is quicker to see than to count.
            above = _value(scaled, high)
            while above and high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                if not value:
                    low = high = middle
                else:
                    low, high = (low, middle) if (value > 0) == (above > 0) else (middle, high)
            out.append(low if above else high)
        else:
            out += [low] * (known[low] - known[high])
    return out[:count]


def _solve(matrix: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """The solution of a linear system in fixed-point numbers; a pivot of 0 counts as the smallest number."""
    a = np.column_stack([matrix, right])
    d = len(a)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k:] -= np.outer(factors, a[k, k:]) >> bits
    out = np.zeros(d, dtype=object)
    for k in reversed(range(d)):
        out[k] = ((a[k, d] - ((a[k, k + 1:d] * out[k + 1:]).sum() >> bits)) << bits) // a[k, k]
    return out


def _unit(vector: np.ndarray, others: list[np.ndarray], bits: int) -> np.ndarray:
    """The part of a vector that is orthogonal to the others, at length 1."""
    for _ in range(2):
        longest = max(int(np.abs(vector).max()), 1)
        vector = (vector << 2 * bits) // (longest << bits)
        for other in others:
            vector = vector - ((int((vector * other).sum()) >> bits) * other >> bits)
    return (vector << bits) // max(isqrt(int((vector * vector).sum())), 1)


def eigenvectors(matrix: np.ndarray, roots: list[int], bits: int = FRACTION_BITS) -> list[np.ndarray]:
    """Unit vectors, times 2^(2 bits), that the matrix stretches by each root; orthogonal for equal roots too."""
    fine = 2 * bits
    out: list[np.ndarray] = []
    for root in roots:
        shifted = (matrix << fine) - (np.eye(len(matrix), dtype=int).astype(object) * (root << fine - bits))
        # Any start will do that is not orthogonal to the component; this one has no pattern.
        vector = np.array([pow(3, 5 + i, 1_000_003) - 500_000 << fine for i in range(len(matrix))], dtype=object)
        for _ in range(3):
            vector = _unit(_solve(shifted, _unit(vector, out, fine), fine), out, fine)
        out.append(vector)
    return out


# Whitening -------------------------------------------------------------------------

@dataclass(frozen=True)
class Whitener:
    """What whitening needs: the fit list's size and sums, and each component with its variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self) -> Callable[..., Column]:
        """A function from integer vectors to their squared distance from the mean, times n^2, and their coordinates."""
        mean = np.array([int(s) / self.n for s in self.sums])
        axes = self.components / np.sqrt(self.variances)[:, None]
        square = int((self.sums * self.sums).sum())

        @F.arrow_udf("struct<deviation: decimal(38,0), coordinates: array<double>>")
        def whitened(vectors: pa.Array) -> pa.Array:
            x = _matrix(vectors, len(mean))
            widest = max(int(np.abs(self.sums).max(initial=0)), int(np.abs(x.astype(np.float64)).max(initial=0)))
            # Sums that could pass 63 bits are made with integers of any length.
            number = np.int64 if widest ** 2 * len(mean) < 1 << 62 else object
            exact, sums = x.astype(number), self.sums.astype(number)
            squares, shared = ((v.astype(object)) for v in ((exact * exact).sum(axis=1), exact @ sums))
            deviation = self.n ** 2 * squares - 2 * self.n * shared + square
            fits = [int(v) if v < 10 ** 38 else None for v in deviation]
            return pa.StructArray.from_arrays([
                pa.array(fits, pa.decimal128(38, 0)), pa.array(list((x - mean) @ axes.T), pa.list_(pa.float64()))],
                ["deviation", "coordinates"])

        return whitened.asNondeterministic()


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitener:
    """The leading components of distinct integer vectors (the only column); directions without variance give none."""
    n, sums, matrix = scatter(vectors)
    polynomial = characteristic_polynomial(vectors.sparkSession, matrix) if len(matrix) else [1]
    roots = largest_roots(polynomial, components)
    vectors_found = eigenvectors(matrix, roots)
    trace = int(np.trace(matrix)) if len(matrix) else 0
    exact = lambda value, bits: float(value / (1 << bits))
    return Whitener(
        n, sums, np.array([[exact(v, 2 * FRACTION_BITS) for v in one] for one in vectors_found]).reshape(len(roots), len(sums)),
        np.array([root / (n * n << FRACTION_BITS) for root in roots]), np.array([root / (trace << FRACTION_BITS) for root in roots]))


def whiten(embeddings: DataFrame, embedding: str = "embedding", whitened: str = "whitened",
           components: int = COMPONENTS) -> DataFrame:
    """Every usable row with its place along the leading components, each scaled to variance 1.

    Vectors that are null or hold a null or non-finite entry are left out. The struct
    ``whitened`` has ``n`` (distinct vectors), ``deviation`` (squared distance from the mean in
    steps of 1/(256 n), null from 10^38 on), ``identity_error`` (how far the covariance of the
    coordinates is from the identity at most) and ``components``, an array of structs of
    ``value`` and ``explained`` share of variance, largest first. Repeated vectors count once in
    the fit and keep their rows. Shorter vectors are filled up with zeros. Directions without
    variance give no component, so a single vector has none. A column named like ``whitened``
    is replaced, others pass through.
    """
    vector, spot = fresh(embeddings, "vector"), fresh(embeddings, "spot")
    usable = embeddings.withColumn(vector, quantized(F.col(embedding))).where(F.col(vector).isNotNull())
    distinct = cut_lineage(usable.select(F.col(vector).alias("vector")).distinct())
    model = fit(distinct, components)
    place, count = model.whiten(), len(model.variances)
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    values = distinct.select(place(F.col("vector")).coordinates.alias("at"))
    covariance = values.agg(*(F.covar_pop(values.at[i], values.at[j]) for i, j in pairs)).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs)), default=0.0)
    parts = F.array(*(F.struct(F.col(spot).coordinates[i].alias("value"), F.lit(float(share)).alias("explained"))
                      for i, share in enumerate(model.explained))).cast("array<struct<value: double, explained: double>>")
    return usable.withColumn(spot, place(F.col(vector))).withColumn(whitened, F.struct(
        F.lit(model.n).cast("long").alias("n"), F.col(spot).deviation.alias("deviation"),
        F.lit(float(error)).alias("identity_error"), parts.alias("components"))).drop(vector, spot)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each usable vector and leading component, with the vector's whitened coordinate."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(embeddings).select("vec_id", "whitened.*").select(
        "vec_id", F.posexplode("components").alias("position", "part"), "n", "deviation", "identity_error").select(
        "vec_id", (F.col("position") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("part.value").alias("whitened"), "part.explained", "identity_error")
