import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from firescope.functions.distributions import chi2_upper_p, t_quantile, t_two_sided_p
from firescope.operators.stats import (box_summary, chi2_phi_2x2, correlation_matrix, describe,
                                       gaussian_kde, histogram, simple_ols)


def test_known_tail_values(spark):
    row = spark.range(1).select(
        t_two_sided_p(F.lit(2.228138851986), F.lit(10)).alias("p_t"),
        chi2_upper_p(F.lit(3.841458820694), F.lit(1)).alias("p_chi"),
        t_quantile(0.975, F.lit(10)).alias("q10"),
        t_quantile(0.975, F.lit(1290)).alias("q1290")).first()
    assert row.p_t == pytest.approx(0.05, abs=1e-9)
    assert row.p_chi == pytest.approx(0.05, abs=1e-9)
    assert row.q10 == pytest.approx(2.228138851986, abs=1e-7)
    assert row.q1290 == pytest.approx(1.9618046, abs=1e-6)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 4, 300).astype(float)
    y = 2.0 + 0.7 * x + rng.normal(0, 1.5, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    rows = {r.term: r for r in simple_ols(df, "y", "x").collect()}
    X = np.column_stack([np.ones_like(x), x])
    beta, ssr, *_ = np.linalg.lstsq(X, y, rcond=None)
    sigma2 = ssr[0] / (len(x) - 2)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    assert rows["const"].coef == pytest.approx(beta[0]) and rows["x"].coef == pytest.approx(beta[1])
    assert rows["const"].std_err == pytest.approx(se[0]) and rows["x"].std_err == pytest.approx(se[1])
    llf = -len(x) / 2 * (math.log(2 * math.pi) + math.log(ssr[0] / len(x)) + 1)
    assert rows["x"].aic == pytest.approx(-2 * llf + 4)
    assert rows["x"].r_squared == pytest.approx(1 - ssr[0] / np.sum((y - y.mean()) ** 2))


def test_chi2_yates_and_phi(spark):
    # Made-up 2x2 table: a=(0,0) 10, (0,1) 20, (1,0) 30, (1,1) 5.
    rows = [(0, 0)] * 10 + [(0, 1)] * 20 + [(1, 0)] * 30 + [(1, 1)] * 5
    df = spark.createDataFrame(rows, "a int, b int")
    r = chi2_phi_2x2(df, F.col("a") == 1, F.col("b") == 1).first()
    obs = np.array([[10, 20], [30, 5]], dtype=float)
    exp = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    chi = (np.maximum(np.abs(obs - exp) - 0.5, 0) ** 2 / exp).sum()
    assert r.chi2 == pytest.approx(chi)
    assert (r.n_ll, r.n_lh, r.n_hl, r.n_hh) == (10, 20, 30, 5)
    a = np.array([x for x, _ in rows]); b = np.array([y for _, y in rows])
    assert r.phi == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert r.p == pytest.approx(math.erfc(math.sqrt(chi / 2)))


def test_describe_box_histogram_kde(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 10.0, 50.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    d = describe(df, ["v"]).first()
    assert d.p25 == pytest.approx(np.percentile(vals, 25)) and d.std == pytest.approx(np.std(vals, ddof=1))
    b = box_summary(df, "v", []).first()
    q1, q3 = np.percentile(vals, [25, 75])
    hi = q3 + 1.5 * (q3 - q1)
    assert b.whisker_high == max(v for v in vals if v <= hi) and b.n_outside == 1
    h = {r.bin: r.n for r in histogram(df, "v", [], 30).collect()}
    want, _ = np.histogram(vals, bins=30)
    assert [h[i] for i in range(30)] == list(want)
    k = sorted(gaussian_kde(df, "v", 200).collect(), key=lambda r: r.point)
    n, s = len(vals), np.std(vals, ddof=1)
    bw = s * n ** -0.2
    grid = np.linspace(min(vals), max(vals), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - np.array(vals)[None, :]) / bw) ** 2).sum(1) / (n * bw * math.sqrt(2 * math.pi))
    assert [r.density for r in k] == pytest.approx(list(dens))


def test_correlation_matrix_pairwise(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, 6.3, 1.0), (4.0, 7.9, 1.0)],
                               "a double, b double, c double")
    m = {(r.var_a, r.var_b): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "a")] == 1.0 and m[("a", "c")] is None
    assert m[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4.1, 6.3, 7.9])[0, 1])
