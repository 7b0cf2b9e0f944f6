"""Whitening against NumPy's eigenvectors, and its exact steps against plain integer arithmetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import whitening


def usable(embedding):
    return embedding is not None and all(c is not None and math.isfinite(c) for c in embedding)


def check(rows, found, components=4):
    """Rows are (id, embedding); found has one row for each id and component."""
    x = {key: [math.floor(256 * c) for c in e] for key, e in rows if usable(e)}
    fit = np.array(sorted(set(map(tuple, x.values()))), dtype=float)
    n = len(fit)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert {(r.vec_id, r.component) for r in found} == {(key, i + 1) for key in x for i in range(components)}
    sums = [int(s) for s in fit.sum(axis=0)]
    for i in range(components):
        own = sorted((r for r in found if r.component == i + 1), key=lambda r: r.vec_id)
        want = (np.array([x[r.vec_id] for r in own]) - fit.mean(axis=0)) @ vectors[:, -1 - i] / math.sqrt(values[-1 - i])
        got = np.array([r.whitened for r in own])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-8)
        for r in own:
            assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
            assert math.isclose(r.explained, values[-1 - i] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-10


def test_embeddings(spark, tables_odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables_odd}/embeddings.parquet").collect()]
    check(rows, whitening.whitened_embeddings(spark, tables_odd).collect())


def table(spark, folder, rows, kind="double"):
    spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(folder)).collect()


def test_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, [float(c) for c in rng.normal(size=5)]) for i in range(200)]
    rows += [(200 + i, rows[7][1]) for i in range(50)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [1.0, math.nan, 0.0, 0.0, 0.0]), (303, [math.inf] * 5), (304, [-0.0] * 5)]
    check(rows, table(spark, tmp_path, rows))


def test_very_large_entries(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, [float(c) for c in rng.integers(-9, 9, size=4) * 2.0 ** 40]) for i in range(30)]
    found = table(spark, tmp_path, rows)
    x = {key: [math.floor(256 * c) for c in e] for key, e in rows}
    fit = set(map(tuple, x.values()))
    for r in found:
        exact = sum((len(fit) * a - sum(column)) ** 2 for a, column in zip(x[r.vec_id], zip(*fit)))
        assert r.deviation == (exact if exact < 1 << 63 else None) and r.identity_error < 1e-10


def test_equal_variances_and_none(spark, tmp_path):
    """A cross has the same variance in all directions; one vector, also repeated, has none."""
    cross = [[s * float(i == k) for i in range(6)] for k in range(6) for s in (1, -1)]
    found = table(spark, tmp_path / "cross", list(enumerate(cross)))
    assert len(found) == 48 and all(r.identity_error < 1e-10 and math.isclose(r.explained, 1 / 6) for r in found)
    assert table(spark, tmp_path / "same", [(i, [1.0, 2.0]) for i in range(3)]) == []
    assert table(spark, tmp_path / "none", []) == []


def test_other_columns_stay(spark):
    frame = spark.createDataFrame([(1, [1.0], "a"), (2, [2.0], "b"), (3, [], "c")], "vector int, embedding array<float>, spot string")
    found = whitening.whiten(frame)
    assert found.columns == [*frame.columns, "whitened"]
    assert sorted((r.vector, r.spot, r.whitened.n, len(r.whitened.components)) for r in found.collect()) == [
        (1, "a", 3, 1), (2, "b", 3, 1), (3, "c", 3, 1)]


def determinant(matrix):
    if not matrix:
        return 1
    return sum((-1) ** i * row[0] * determinant([r[1:] for j, r in enumerate(matrix) if j != i]) for i, row in enumerate(matrix) if row[0])


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5).flatmap(lambda d: st.lists(st.lists(st.integers(-3, 3), min_size=d, max_size=d), min_size=d, max_size=d)))
def test_polynomials(rows):
    """The polynomial's value at any point is the determinant there."""
    primes = [2_147_483_647, 101]
    for prime, found in zip(primes, whitening.polynomials(np.array(rows, dtype=object), primes)):
        for point in range(-3, 4):
            shifted = [[(point if i == j else 0) - v for j, v in enumerate(row)] for i, row in enumerate(rows)]
            assert (sum(int(c) * point ** i for i, c in enumerate(found)) - determinant(shifted)) % prime == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-5, 60), min_size=1, max_size=7))
def test_roots(roots):
    polynomial = [1]
    for root in roots:
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert all(whitening.roots_above(polynomial, p) == sum(r > p for r in roots) for p in range(-6, 62))
    positive = sorted((r for r in roots if r > 0), reverse=True)
    if min(roots) >= 0:
        assert [round(r / 2 ** 20) for r in whitening.largest_roots(polynomial, 3, 20)] == positive[:3]


@pytest.mark.parametrize("value", [0, 1, -1, 1 << 19, (1 << 63) - 1, -(1 << 63), 123456789012345678])
def test_digits(value):
    digits = whitening._digits(np.array([value]))
    assert sum(int(d[0]) << whitening.DIGIT_BITS * i for i, d in enumerate(digits)) == value
    assert all(abs(d[0]) <= 1 << whitening.DIGIT_BITS - 1 for d in digits)
