"""Distribution tails and quantiles as column expressions.

Spark ships Apache Commons Math, whose static special functions are reachable
with ``try_reflect``; the regularized incomplete beta and gamma functions give
the Student t, F and chi-square tails.  ``try_reflect`` returns text (null on
error), so results are cast back to double; null inputs give null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    expr = F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    ok = None
    for a in args:
        ok = a.isNotNull() if ok is None else ok & a.isNotNull()
    return F.when(ok, expr)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def log_gamma(x: Column) -> Column:
    return _call(_GAMMA, "logGamma", x)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of a Student t statistic."""
    dof = dof.cast("double")
    return F.when(F.isnan(t), F.lit(None)).otherwise(
        regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)))


def chi2_upper_p(stat: Column, dof: Column) -> Column:
    """Upper-tail p-value of a chi-square statistic."""
    return regularized_gamma_q(dof.cast("double") / 2.0, stat / 2.0)


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p-value of an F statistic with (d1, d2) degrees."""
    d1, d2 = d1.cast("double"), d2.cast("double")
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def normal_quantile(p: float) -> Column:
    """Standard normal quantile of a constant probability."""
    return F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", F.lit(2.0 * p - 1.0))


def t_quantile(p: float, dof: Column) -> Column:
    """Student t quantile for upper probability 1 - p (p > 0.5) as one
    expression; prefer :func:`with_t_quantile`, which keeps each refinement
    step in its own projection."""
    t = _t_start(p, dof.cast("double"))
    for _ in range(3):
        t = _newton_step(t, p, dof.cast("double"))
    return t


def _t_start(p: float, nu: Column) -> Column:
    """Cornish-Fisher expansion of the t quantile around the normal one."""
    z = normal_quantile(p)
    return (z + (z ** 3 + z) / (4 * nu) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * nu ** 2)
            + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384 * nu ** 3))


def _newton_step(t: Column, p: float, nu: Column) -> Column:
    log_c = log_gamma((nu + 1) / 2.0) - log_gamma(nu / 2.0) - 0.5 * F.log(nu * math.pi)
    upper = 0.5 * regularized_beta(nu / (nu + t * t), nu / 2.0, F.lit(0.5))
    pdf = F.exp(log_c - (nu + 1) / 2.0 * F.log(1 + t * t / nu))
    return t + (upper - F.lit(1.0 - p)) / pdf


def with_t_quantile(df, p: float, dof_col: str, out: str, steps: int = 3):
    """Add the Student t quantile for upper probability 1 - p: a
    Cornish-Fisher start refined by Newton steps on the exact tail, each step
    a separate projection so expressions are not duplicated."""
    nu = F.col(dof_col).cast("double")
    df = df.withColumn(out, _t_start(p, nu))
    for _ in range(steps):
        df = df.withColumn(out, _newton_step(F.col(out), p, nu))
    return df
