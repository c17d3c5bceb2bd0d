"""Distributions and association measures against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import stats


def _upper_gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma by series / continued fraction."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        term = total = 1.0 / a
        k = a
        for _ in range(100000):
            k += 1
            term *= x / k
            total += term
            if term < total * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b, c, d = x + 1 - a, 1e300, 1 / (x + 1 - a)
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def test_histogram_unit_bins(spark):
    df = spark.createDataFrame([(i,) for i in range(30)], "v int")
    rows = stats.histogram(df, ["v"], 30).collect()
    assert len(rows) == 30
    assert rows[0].lo == pytest.approx(-0.5) and rows[0].hi == pytest.approx(0.5)
    assert all(r.n == 1 for r in rows)


def test_histogram_counts_sum_and_empty_bins(spark):
    vals = [-60, -3, 0, 0, 1, 5, 17, 300, 1900, 1900]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    rows = stats.histogram(df, ["v"], 30).collect()
    assert sum(r.n for r in rows) == len(vals)
    assert [r.bin for r in rows] == list(range(len(rows)))
    w = (1900 + 60) / 29
    o = w / 2 + math.floor((-60 - w / 2) / w) * w
    for v in vals:
        b = max(math.ceil((v - o) / w) - 1, 0)
        assert rows[b].lo < v <= rows[b].hi or (b == 0 and v <= rows[0].hi)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(7,), (7,)], "v int")
    rows = stats.histogram(df, ["v"], 30).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(0, 7.0, 7.0, 2)]


def _numpy_density(delays):
    x = np.log(np.array([d for d in delays if d and d > 0], dtype=float))
    n = len(x)
    s = x.std(ddof=1)
    q1, q3 = np.percentile(x, [25, 75])
    spread = min(s, (q3 - q1) / 1.34) or s or abs(x[0]) or 1.0
    h = 0.9 * spread * n ** (-0.2)
    g = np.linspace(x.min(), x.max(), 512)
    dens = np.exp(-0.5 * ((g[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return g, dens


DELAYS = [1, 2, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 0, -4, None, 7, 7, 7, 60, 61, 62, 1900]


def test_kernel_density_matches_numpy(spark):
    df = spark.createDataFrame([(d, d) for d in DELAYS], "DepDelay int, ArrDelay int")
    rows = stats.kernel_density(df, ["DepDelay"]).collect()
    g, dens = _numpy_density(DELAYS)
    assert [r.i for r in rows] == list(range(512))
    assert np.allclose([r.x for r in rows], g, rtol=0, atol=1e-12)
    assert np.allclose([r.density for r in rows], dens, rtol=1e-9, atol=1e-12)


def test_kernel_density_binned_within_error(spark):
    rng = np.random.default_rng(7)
    delays = [int(v) for v in rng.integers(-30, 600, 3000)]
    df = spark.createDataFrame([(d, d) for d in delays], "DepDelay int, ArrDelay int")
    exact = [r.density for r in stats.kernel_density(df, ["ArrDelay"]).collect()]
    approx = [r.density for r in stats.kernel_density_binned(df, ["ArrDelay"]).collect()]
    top = max(exact)
    assert all(a >= 0 for a in approx)
    assert all(abs(a - e) <= max(0.01 * e, 0.001 * top) for a, e in zip(approx, exact))


def test_kernel_density_needs_two_values(spark):
    df = spark.createDataFrame([(5, -1)], "DepDelay int, ArrDelay int")
    assert stats.kernel_density(df, ["DepDelay", "ArrDelay"]).count() == 0


def _table(spark, counts):
    rows = [(i, j) for i, row in enumerate(counts) for j, c in enumerate(row) for _ in range(c)]
    return spark.createDataFrame(rows, "x int, y int")


def test_chi_square_two_by_two(spark):
    df = _table(spark, [[10, 20], [30, 40]])
    corrected = stats.chi_square(df, ["x"], "y").first()
    assert corrected.dof == 1
    assert corrected.statistic == pytest.approx(0.446429, abs=1e-6)
    assert corrected.p_value == pytest.approx(0.504036, abs=1e-6)
    plain = stats.chi_square(df, ["x"], "y", correct=False).first()
    assert plain.statistic == pytest.approx(0.793651, abs=1e-6)
    assert plain.p_value == pytest.approx(0.372998, abs=1e-6)


def test_chi_square_sparse_table_matches_numpy(spark):
    counts = np.array([[5, 0, 3, 9], [1, 7, 0, 2], [4, 4, 4, 0]])
    df = _table(spark, counts.tolist())
    got = stats.chi_square(df, ["x"], "y").first()
    n = counts.sum()
    e = counts.sum(1)[:, None] * counts.sum(0)[None, :] / n
    want = ((counts - e) ** 2 / e).sum()
    assert got.statistic == pytest.approx(want, rel=1e-12)
    assert got.dof == 6
    assert got.p_value == pytest.approx(_upper_gamma_q(3, want / 2), rel=1e-9)


def test_chi_square_one_level_is_null(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "x int, y int")
    row = stats.chi_square(df, ["x"], "y").first()
    assert row.statistic is None and row.dof is None and row.p_value is None


def test_chi_square_p_value_of_recorded_result(spark):
    q = spark.range(1).select(stats.upper_gamma_q(F.lit(1002.0), F.lit(2224.9 / 2)).alias("q")).first().q
    assert q == pytest.approx(0.00036357, rel=1e-3)


def test_gk_tau_small(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b")], "x int, y string")
    got = {(r.x, r.y): (r.tau, r.x_levels) for r in stats.gk_tau_matrix(df, ["x", "y"]).collect()}
    assert got[("x", "y")][0] == pytest.approx(1.0)
    assert got[("y", "x")][0] == pytest.approx(1 / 3)
    assert got[("x", "x")][0] == pytest.approx(1.0)
    assert got[("x", "y")][1] == 4 and got[("y", "x")][1] == 2


def test_gk_tau_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 4, 400)
    b = (a + rng.integers(0, 3, 400)) % 5
    df = spark.createDataFrame([(int(u), int(v)) for u, v in zip(a, b)], "a int, b int")
    got = {(r.x, r.y): r.tau for r in stats.gk_tau_matrix(df, ["a", "b"]).collect()}

    def tau(x, y):
        n = len(x)
        tab = np.zeros((x.max() + 1, y.max() + 1))
        np.add.at(tab, (x, y), 1)
        r = tab.sum(1)
        c = tab.sum(0)
        A = (tab ** 2 / r[:, None]).sum() / n
        B = ((c / n) ** 2).sum()
        return (A - B) / (1 - B)

    assert got[("a", "b")] == pytest.approx(tau(a, b), rel=1e-12)
    assert got[("b", "a")] == pytest.approx(tau(b, a), rel=1e-12)
    assert 0 <= got[("a", "b")] <= 1


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = rng.integers(-60, 1900, 5000)
    df = spark.createDataFrame([(int(v), None) for v in vals], "DepDelay int, ArrDelay int")
    rows = stats.approx_quantiles(df, ["DepDelay", "ArrDelay"]).collect()
    s = np.sort(vals)
    n = len(s)
    dep = [r for r in rows if r.col_name == "DepDelay"]
    assert [r.q for r in dep] == sorted(r.q for r in dep)
    for r in dep:
        ranks = np.nonzero(s == r.q)[0] + 1
        assert np.min(np.abs(ranks - r.p * n)) <= 0.01 * n
    assert all(r.q is None for r in rows if r.col_name == "ArrDelay")


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return [tuple(norm(v) for v in r) for r in df.collect()]


def test_association_tests_equal_separate_tests(spark):
    rng = np.random.default_rng(11)
    n = 500
    t = rng.integers(0, 3, n)
    a = (t + rng.integers(0, 2, n)) % 4
    b = (2 * t + rng.integers(0, 3, n)) % 5
    z = rng.integers(0, 2, n)
    rows = [(int(x), int(y), int(w), int(v)) for x, y, w, v in zip(a, t, b, z)]
    # Made-up odd rows: NULLs on either side of a pair and a repeated row.
    rows += [(None, 1, 2, 0), (3, None, None, 1), (0, 2, None, None), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "a int, t int, b int, z int")
    # b follows the target in the tau columns, so its pair is stored swapped;
    # z is not a tau column and gets a pair of its own.
    chi, tau = stats.association_tests(df, ["a", "b", "z"], "t", ["a", "t", "b"])
    assert _rows(chi) == _rows(stats.chi_square(df, ["a", "b", "z"], "t"))
    assert _rows(tau) == _rows(stats.gk_tau_matrix(df, ["a", "t", "b"]))
    assert chi.columns == ["col_name", "statistic", "dof", "p_value"]
