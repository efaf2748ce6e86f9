"""Statistics as DataFrame aggregations.

Every statistic is computed from grouped aggregates (sums, counts, exact
percentiles) and closed forms on the aggregated rows; p-values come from
:mod:`firescope.functions.distributions`.  Only one row per group or per model
term ever exists at the end, and nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.functions.distributions import (chi2_upper_p, f_upper_p, t_two_sided_p,
                                               with_t_quantile)
from firescope.operators.quantiles import quantiles, value_counts
from firescope.operators.scalars import broadcast_if_small, with_scalars
from firescope.session import durable


# ---------------------------------------------------------------- correlation

def moment_aggs(x: Column, y: Column, prefix: str = "") -> list[Column]:
    """Aggregates for Pearson correlation over rows where both are non-null."""
    both = x.isNotNull() & y.isNotNull()
    xv, yv = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return [F.count_if(both).alias(prefix + "n"),
            F.covar_pop(xv, yv).alias(prefix + "cxy"),
            F.var_pop(xv).alias(prefix + "vx"),
            F.var_pop(yv).alias(prefix + "vy")]


def pearson_from_moments(n: Column, cxy: Column, vx: Column, vy: Column) -> Column:
    """r from population moments; null when either side is constant or n < 2."""
    r = cxy / F.sqrt(vx * vy)
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), r)


def pearson_p(r: Column, n: Column) -> Column:
    """Two-sided p of r with n - 2 degrees; 0 when |r| = 1."""
    dof = n - 2
    t = r * F.sqrt(dof / (1 - r * r))
    return (F.when(r.isNull() | (dof <= 0), F.lit(None))
            .when(F.abs(r) >= 1.0, F.lit(0.0))
            .otherwise(t_two_sided_p(t, dof)))


def correlation_matrix(df: DataFrame, cols: list[str], with_n: bool = False) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` on pairwise complete rows.
    Long form: var_a, var_b, [n,] r.

    Each row emits one (pair, x, y) entry per pair where both values exist;
    a grouped aggregate over the pair index then combines map-side, so only
    one row per pair and partition is shuffled."""
    pairs = [(a, b) for a in cols for b in cols]
    entries = F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
        F.lit(i).alias("i"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")))
        for i, (a, b) in enumerate(pairs)])
    long = df.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    stats = long.groupBy(F.col("e.i").alias("i")).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("e.x", "e.y").alias("cxy"),
        F.var_pop("e.x").alias("vx"), F.var_pop("e.y").alias("vy"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, var_a string, var_b string")
    out = names.join(stats, "i", "left")
    r = pearson_from_moments(F.coalesce(F.col("n"), F.lit(0)), F.col("cxy"), F.col("vx"), F.col("vy"))
    r = F.when(F.col("var_a") == F.col("var_b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    fields = ["var_a", "var_b"]
    if with_n:
        fields.append(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    return out.select(*fields, r.alias("r"))


# ---------------------------------------------------------------- quantiles

QUARTERS = [0.25, 0.5, 0.75]


def _with_group(counts: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """``counts`` with the figures of its group, which has one row in ``groups``."""
    return counts.join(broadcast_if_small(groups), by) if by else with_scalars(counts, groups)


def box_summary(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation), whiskers at the extreme
    values within 1.5 IQR of the quartiles, and the number of values beyond them.
    Equal values are counted first, so rows are never shuffled by group alone."""
    counts = durable(value_counts(df, by, value).withColumnRenamed(value, "__v"))
    reach = 1.5 * (F.col("qs")[2] - F.col("qs")[0])
    q = quantiles(counts, by, "__v", QUARTERS).select(
        "*", (F.col("qs")[0] - reach).alias("__lo"), (F.col("qs")[2] + reach).alias("__hi"))
    low, high = F.col("__v") >= F.col("__lo"), F.col("__v") <= F.col("__hi")
    return _with_group(counts, q, by).groupBy(*by, "qs").agg(
        F.sum("n").alias("n"), F.min(F.when(low, F.col("__v"))).cast("double").alias("whisker_low"),
        F.max(F.when(high, F.col("__v"))).cast("double").alias("whisker_high"),
        F.sum(F.when(low & high, 0).otherwise(F.col("n"))).alias("n_outside")
    ).select(*by, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"),
             "whisker_low", "whisker_high", "n_outside")


def describe(df: DataFrame, measures: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max of each
    measure's non-null values, one row per measure."""
    values = df.select(*[F.col(m).cast("double").alias(m) for m in measures])
    stats = values.agg(*[F.struct(
        F.lit(m).alias("measure"), F.count(m).alias("count"), F.avg(m).alias("mean"),
        F.when(F.count(m) >= 2, F.stddev_samp(m)).alias("std"), F.min(m).alias("min"), F.max(m).alias("max")
    ).alias(m) for m in measures]).select(F.inline(F.array(*measures)))
    q = quantiles(value_counts(values.unpivot([], measures, "measure", "value"), ["measure"], "value"),
                  ["measure"], "value", QUARTERS)
    return stats.join(q, "measure", "left").select(
        "measure", "count", "mean", "std", "min", F.col("qs")[0].alias("p25"), F.col("qs")[1].alias("p50"),
        F.col("qs")[2].alias("p75"), "max")


# ---------------------------------------------------------------- histograms

def histogram(df: DataFrame, value: str, by: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins between each group's min and max, empty bins listed,
    last bin closed.  A constant group gives one bin holding all values.
    Columns: by..., bin, bin_start, bin_end, n."""
    vals = durable(value_counts(df.select(*by, F.col(value).cast("double").alias("__v")), by, "__v"))
    rng = vals.groupBy(*by).agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    keyed = _with_group(vals, rng, by)
    # Bin by division, then settle values that rounding put on the wrong side
    # of a computed edge lo + k * width.
    raw = F.floor((F.col("__v") - F.col("lo")) / width)
    raw = (F.when(F.col("__v") >= F.col("lo") + (raw + 1) * width, raw + 1)
           .when(F.col("__v") < F.col("lo") + raw * width, raw - 1).otherwise(raw))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")
    counts = keyed.groupBy(*by, b.alias("bin")).agg(F.sum("n").alias("n"))
    nb = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    frame = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    w = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    out = frame.join(counts, [*by, "bin"], "left")
    return out.select(*by, "bin", (F.col("lo") + F.col("bin") * w).alias("bin_start"),
                      F.when(F.col("bin") == nb - 1, F.col("hi"))
                      .otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def gaussian_kde(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points from min
    to max, bandwidth s * n^(-1/5).  Equal values are collapsed to weights
    first; each different value then adds to every grid point.  Empty when
    s = 0 or n < 2."""
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count(F.lit(1)).alias("w"))
    stats = vals.agg(F.sum("w").alias("n"),
                     F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.sum(F.col("w") * F.col("x")).alias("sx"),
                     F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"))
    stats = stats.withColumn("s", F.sqrt(F.greatest(
        (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")) / (F.col("n") - 1), F.lit(0.0))))
    stats = (stats.where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
             .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
             .select("n", "h", "lo", "step"))
    keyed = with_scalars(vals, stats)
    spread = keyed.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    z = (F.col("lo") + F.col("point") * F.col("step") - F.col("x")) / F.col("h")
    contrib = spread.groupBy("point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
    grid = stats.select("n", "h", "lo", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(contrib, "point", "left")
    return out.select("point", (F.col("lo") + F.col("point") * F.col("step")).alias("value"),
                      (F.coalesce(F.col("k"), F.lit(0.0))
                       / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


# ---------------------------------------------------------------- tests

def chi2_phi_2x2(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """2x2 contingency counts of two boolean flags (a first), Yates-corrected
    chi-square with its p-value (1 degree) and phi.  Null statistics when a
    margin is zero.  Columns: n, n_ll, n_lh, n_hl, n_hh, chi2, dof, p, phi."""
    ai, bi = a.cast("int"), b.cast("int")
    c = df.agg(F.count(F.lit(1)).alias("n"),
               F.count_if((ai == 0) & (bi == 0)).alias("n_ll"),
               F.count_if((ai == 0) & (bi == 1)).alias("n_lh"),
               F.count_if((ai == 1) & (bi == 0)).alias("n_hl"),
               F.count_if((ai == 1) & (bi == 1)).alias("n_hh"))
    n = F.col("n").cast("double")
    cells = {"n_ll": ("r0", "c0"), "n_lh": ("r0", "c1"), "n_hl": ("r1", "c0"), "n_hh": ("r1", "c1")}
    c = (c.withColumn("r0", F.col("n_ll") + F.col("n_lh")).withColumn("r1", F.col("n_hl") + F.col("n_hh"))
         .withColumn("c0", F.col("n_ll") + F.col("n_hl")).withColumn("c1", F.col("n_lh") + F.col("n_hh")))
    chi = None
    for cell, (r, col) in cells.items():
        e = F.col(r).cast("double") * F.col(col).cast("double") / n
        term = F.pow(F.greatest(F.abs(F.col(cell) - e) - 0.5, F.lit(0.0)), 2) / e
        chi = term if chi is None else chi + term
    ok = (F.col("r0") > 0) & (F.col("r1") > 0) & (F.col("c0") > 0) & (F.col("c1") > 0)
    phi = ((F.col("n_hh") * F.col("n_ll") - F.col("n_hl") * F.col("n_lh")).cast("double")
           / F.sqrt(F.col("r0").cast("double") * F.col("r1") * F.col("c0") * F.col("c1")))
    chi2 = F.when(ok, chi)
    return c.select("n", "n_ll", "n_lh", "n_hl", "n_hh", chi2.alias("chi2"),
                    F.lit(1).alias("dof"), F.when(ok, chi2_upper_p(chi, F.lit(1))).alias("p"),
                    F.when(ok, phi).alias("phi"))


def contingency_test(df: DataFrame, row: str, col: str) -> DataFrame:
    """Chi-square test of independence over every value of two columns; rows
    with a null in either play no part.  One row per cell, empty ones included:
    row, col, observed, expected; chi2, dof and p repeat on each.  A single
    degree of freedom takes Yates' correction; with none, chi2 is 0 and p is 1."""
    seen = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(
        F.count(F.lit(1)).alias("observed"))
    rows = seen.groupBy(row).agg(F.sum("observed").alias("__row_n"))
    cols = seen.groupBy(col).agg(F.sum("observed").alias("__col_n")).agg(
        F.collect_list(F.struct(col, "__col_n")).alias("__cols"), F.sum("__col_n").alias("__n"),
        F.count(F.lit(1)).alias("__n_cols"))
    frame = with_scalars(rows, cols).select(row, "__row_n", "__n", "__n_cols", F.inline("__cols"))
    cells = frame.join(seen, [row, col], "left").select(
        row, col, F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
        (F.col("__row_n").cast("double") * F.col("__col_n") / F.col("__n")).alias("expected"), "__n_cols")
    off = F.abs(F.col("observed") - F.col("expected"))
    model = cells.agg(
        F.sum(off * off / F.col("expected")).alias("plain"),
        F.sum(F.pow(F.greatest(off - 0.5, F.lit(0.0)), 2) / F.col("expected")).alias("corrected"),
        ((F.count(F.lit(1)) / F.max("__n_cols") - 1) * (F.max("__n_cols") - 1)).cast("int").alias("dof"))
    model = model.select("dof", F.when(F.col("dof") == 0, 0.0).when(F.col("dof") == 1, F.col("corrected"))
                         .otherwise(F.col("plain")).alias("chi2"))
    model = model.select("chi2", "dof", F.when(F.col("dof") == 0, 1.0).otherwise(
        chi2_upper_p(F.col("chi2"), F.col("dof"))).alias("p"))
    return with_scalars(cells.drop("__n_cols"), model)


def simple_ols(df: DataFrame, y: str, x: str, const_name: str = "const",
               x_name: str | None = None) -> DataFrame:
    """OLS of y on an intercept and x.  One row per term with coef, std_err, t,
    p, 95% interval; model columns n, r_squared, f_stat, f_p, aic, bic,
    pearson_r and pearson_p repeat on both rows."""
    x_name = x_name or x
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    both = df.where(xv.isNotNull() & yv.isNotNull())
    s = both.agg(F.count(F.lit(1)).alias("n"), F.avg(xv).alias("mx"), F.avg(yv).alias("my"),
                 (F.var_pop(xv) * F.count(F.lit(1))).alias("sxx"),
                 (F.var_pop(yv) * F.count(F.lit(1))).alias("syy"),
                 (F.covar_pop(xv, yv) * F.count(F.lit(1))).alias("sxy"))
    n = F.col("n").cast("double")
    b1 = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    b0 = F.col("my") - b1 * F.col("mx")
    # greatest() skips nulls, and without a slope there is no residual either.
    ssr = F.when(b1.isNotNull(), F.greatest(F.col("syy") - b1 * F.col("sxy"), F.lit(0.0)))
    dof = F.col("n") - 2
    sigma2 = F.when(dof > 0, ssr / dof)
    se1 = F.sqrt(F.try_divide(sigma2, F.col("sxx")))
    se0 = F.sqrt(sigma2 * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.col("mx") * F.col("mx"), F.col("sxx"))))
    llf = -n / 2.0 * (F.lit(math.log(2 * math.pi)) + F.log(F.try_divide(ssr, n)) + 1.0)
    r2 = F.when(F.col("syy") > 0, 1.0 - ssr / F.col("syy"))
    f_stat = F.try_divide(F.col("syy") - ssr, F.try_divide(ssr, dof.cast("double")))
    model = s.select(
        "*", b0.alias("b0"), b1.alias("b1"), se0.alias("se0"), se1.alias("se1"),
        r2.alias("r_squared"), f_stat.alias("f_stat"), llf.alias("llf"),
        dof.alias("dof"))
    model = with_t_quantile(model, 0.975, "dof", "tq")
    model = model.withColumn("f_p", f_upper_p(F.col("f_stat"), F.lit(1), F.col("dof"))) \
        .withColumn("pearson_r", F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                                        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    model = model.withColumn("pearson_p", pearson_p(F.col("pearson_r"), F.col("n")))

    def term(name, coef, se):
        t = F.try_divide(coef, se)
        return F.struct(F.lit(name).alias("term"), coef.alias("coef"), se.alias("std_err"),
                        t.alias("t"), t_two_sided_p(t, F.col("dof")).alias("p"),
                        (coef - F.col("tq") * se).alias("ci_low"),
                        (coef + F.col("tq") * se).alias("ci_high"))

    terms = model.select(F.inline(F.array(term(const_name, F.col("b0"), F.col("se0")),
                                          term(x_name, F.col("b1"), F.col("se1")))),
                         "n", "r_squared", "f_stat", "f_p",
                         (-2 * F.col("llf") + 4).alias("aic"),
                         (-2 * F.col("llf") + 2 * F.log(F.col("n").cast("double"))).alias("bic"),
                         "pearson_r", "pearson_p")
    return terms


def pooled_t_test(a_n: Column, a_mean: Column, a_var: Column,
                  b_n: Column, b_mean: Column, b_var: Column) -> tuple[Column, Column, Column]:
    """Two-sample t (a minus b) with pooled variance: (t, dof, p)."""
    dof = a_n + b_n - 2
    pooled = ((a_n - 1) * a_var + (b_n - 1) * b_var) / dof
    se = F.sqrt(pooled * (1.0 / a_n + 1.0 / b_n))
    ok = (a_n >= 2) & (b_n >= 2) & (pooled > 0)
    t = F.when(ok, (a_mean - b_mean) / se)
    return t, dof, F.when(ok, t_two_sided_p(t, dof))


# ---------------------------------------------------------------- robust

def median_abs_deviation_outliers(df: DataFrame, value: str, by: list[str],
                                  threshold: float = 3.5) -> DataFrame:
    """Rows whose modified z-score 0.6745 (v - median) / MAD exceeds the
    threshold in absolute value, per group.  When MAD is 0 every value off the
    median is an outlier with null z.  Adds median, mad and z."""
    v = F.col(value)
    vals = df.where(v.isNotNull())
    med = vals.groupBy(*by).agg(F.median(v).alias("median"))
    dev = vals.join(med, by)
    mad = dev.groupBy(*by).agg(F.median(F.abs(v - F.col("median"))).alias("mad"))
    scored = dev.join(mad, by).withColumn(
        "z", F.when(F.col("mad") > 0, 0.6745 * (v - F.col("median")) / F.col("mad")))
    return scored.where(F.when(F.col("mad") > 0, F.abs(F.col("z")) > threshold)
                        .otherwise(v != F.col("median")))
