"""Normality diagnostics of residuals: Jarque–Bera, D'Agostino–Pearson,
Shapiro–Wilk and normal Q-Q points.

Moment tests are one aggregate. Shapiro–Wilk and Q-Q points need each
value's rank; ranks come from the range-partitioned numbering in
`ordering.global_row_number`, so no group is sorted in a single task and no
group is sampled.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.functions.distributions import chi2_sf, normal_quantile
from domusflow.operators.ordering import global_row_number


def moment_stats(df: DataFrame, col: str) -> DataFrame:
    """n, population skewness m3/m2^1.5 and excess kurtosis m4/m2² − 3."""
    x = F.col(col).cast("double")
    return df.agg(
        F.count(x).alias("n"), F.skewness(x).alias("skewness"), F.kurtosis(x).alias("excess_kurtosis")
    )


def jarque_bera(df: DataFrame, col: str) -> DataFrame:
    m = moment_stats(df, col)
    jb = F.col("n") / 6.0 * (F.pow("skewness", 2) + F.pow("excess_kurtosis", 2) / 4.0)
    return m.select("n", "skewness", "excess_kurtosis", jb.alias("jb")).withColumn(
        "p_value", F.exp(-F.col("jb") / 2.0)
    )


def _skewness_score(skewness: Column, n: Column) -> Column:
    """D'Agostino (1970): a normal sample's skewness follows Johnson's S_U
    curve, whose shape comes from its variance and excess kurtosis."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    excess = 36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w = F.sqrt(F.sqrt(2 * excess + 4) - 1)
    return F.asinh(skewness * F.sqrt((w * w - 1) / (2 * variance))) / F.sqrt(F.log(w))


def _kurtosis_score(excess: Column, n: Column) -> Column:
    """Anscombe and Glynn (1983): the cube root of a sample's standardized
    kurtosis is nearly normal, by the skewness of its distribution."""
    mean = -6 / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / skew * (2 / skew + F.sqrt(1 + 4 / (skew * skew)))
    scaled = 1 + (excess - mean) / F.sqrt(variance) * F.sqrt(2 / (shape - 4))
    root = F.cbrt(F.try_divide(1 - 2 / shape, scaled))
    return (1 - 2 / (9 * shape) - root) * F.sqrt(9 * shape / 2)


def omnibus(df: DataFrame, col: str) -> DataFrame:
    """The squared scores of skewness and kurtosis, summed, with the
    chi-square tail of 2 degrees of freedom. Null for fewer than 8 values."""
    m = moment_stats(df, col)
    n = F.when(F.col("n") >= 8, F.col("n").cast("double"))
    scores = m.select("n", _skewness_score(F.col("skewness"), n).alias("z_skew"), _kurtosis_score(F.col("excess_kurtosis"), n).alias("z_kurt"))
    out = scores.withColumn("statistic", F.pow("z_skew", 2) + F.pow("z_kurt", 2))
    return out.withColumn("p_value", F.exp(-F.col("statistic") / 2.0))


def qq_points(df: DataFrame, col: str) -> DataFrame:
    """Sorted values against Φ⁻¹((i − a)/(n + 1 − 2a)); a = 3/8 when n ≤ 10."""
    vals = df.select(F.col(col).cast("double").alias("sample")).filter(F.col("sample").isNotNull())
    ranked = global_row_number(vals, "sample", name="i")
    n = vals.agg(F.count(F.lit(1)).alias("_n"))
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    p = F.try_divide(F.col("i") - a, F.col("_n") + 1 - 2 * a)
    return ranked.crossJoin(F.broadcast(n)).select("i", "sample", normal_quantile(p).alias("theoretical"))


# Royston (1995) polynomial coefficients, lowest order first: the last two
# weights (c1, c2) and the p-value's mean and log-sd for n ≥ 12 (mu, sigma)
# and for 4 ≤ n ≤ 11 (gamma, mu, sigma).
_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_MU_LARGE = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SIGMA_LARGE = (-0.4803, -0.082676, 0.0030302)
_GAMMA_SMALL = (-2.273, 0.459)
_MU_SMALL = (0.5440, -0.39978, 0.025054, -0.0006714)
_SIGMA_SMALL = (1.3822, -0.77857, 0.062767, -0.0020322)


def _poly(coefs, x):
    expr = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        expr = expr * x + F.lit(c)
    return expr


def shapiro_wilk(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Shapiro–Wilk W and p-value per group (Royston's 1995 approximation).

    All values of every group are used: ranks are distributed, the normal
    scores m_i are a Column expression of the rank, and W is a ratio of two
    group sums. The approximation is published for 3 ≤ n ≤ 5000; larger
    groups are still computed and flagged by `in_range`.
    """
    by = list(by)
    vals = df.select(*by, F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    ranked = global_row_number(vals, "_x", by=by, name="_i")
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("_mean"))
    scored = ranked.join(stats, by) if by else ranked.crossJoin(F.broadcast(stats))
    n = F.col("n").cast("double")
    m = normal_quantile(F.try_divide(F.col("_i") - 0.375, n + 0.25))
    scored = scored.withColumn("_m", m)
    sums = scored.groupBy(*by, "n").agg(
        F.sum(F.col("_m") * F.col("_m")).alias("_ssm"),
        F.max(F.when(F.col("_i") == F.col("n"), F.col("_m"))).alias("_mn"),
        F.max(F.when(F.col("_i") == F.col("n") - 1, F.col("_m"))).alias("_mn1"),
        F.sum(F.pow(F.col("_x") - F.col("_mean"), 2)).alias("_ss"),
    )
    u = F.try_divide(F.lit(1.0), F.sqrt(n))
    rsm = F.sqrt(F.col("_ssm"))
    an = _poly(_C1, u) + F.try_divide(F.col("_mn"), rsm)
    an1 = _poly(_C2, u) + F.try_divide(F.col("_mn1"), rsm)
    big = F.col("n") > 5
    phi = F.when(
        big,
        F.try_divide(
            F.col("_ssm") - 2 * F.col("_mn") * F.col("_mn") - 2 * F.col("_mn1") * F.col("_mn1"),
            1 - 2 * an * an - 2 * an1 * an1,
        ),
    ).otherwise(F.try_divide(F.col("_ssm") - 2 * F.col("_mn") * F.col("_mn"), 1 - 2 * an * an))
    coeffs = sums.withColumn("_an", an).withColumn("_an1", F.when(big, an1)).withColumn("_phi", phi)
    keys = [*by, "n"]
    # a_i: the extreme weights from the polynomials, the rest m_i/√phi.
    joined = scored.join(coeffs.select(*keys, "_an", "_an1", "_phi", "_ss"), keys)
    i, nn = F.col("_i"), F.col("n")
    weight = (
        F.when(nn == 3, F.when(i == 1, -math.sqrt(0.5)).when(i == 3, math.sqrt(0.5)).otherwise(0.0))
        .when(i == nn, F.col("_an"))
        .when(i == 1, -F.col("_an"))
        .when(big & (i == nn - 1), F.col("_an1"))
        .when(big & (i == 2), -F.col("_an1"))
        .otherwise(F.try_divide(F.col("_m"), F.sqrt(F.col("_phi"))))
    )
    w = joined.groupBy(*keys, "_ss").agg(F.sum(weight * F.col("_x")).alias("_num"))
    stat = F.least(F.try_divide(F.pow(F.col("_num"), 2), F.col("_ss")), F.lit(1.0))
    out = w.withColumn("w", F.when(F.col("_ss") > 0, stat))
    # p-value (Royston 1995).
    lw = F.log(1 - F.col("w"))
    ln_n = F.log(n)
    z_large = F.try_divide(lw - _poly(_MU_LARGE, ln_n), F.exp(_poly(_SIGMA_LARGE, ln_n)))
    gamma = _poly(_GAMMA_SMALL, n)
    z_small = F.try_divide(-F.log(gamma - lw) - _poly(_MU_SMALL, n), F.exp(_poly(_SIGMA_SMALL, n)))
    p3 = F.greatest(
        F.lit(0.0),
        F.lit(6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - F.lit(math.asin(math.sqrt(0.75)))),
    )
    z = F.when(F.col("n") >= 12, z_large).otherwise(z_small)
    upper = _normal_sf(z)
    # For n ≤ 11 a log(1 − W) beyond gamma is an evident departure.
    p = (
        F.when(F.col("n") == 3, p3)
        .when((F.col("n") <= 11) & (lw >= gamma), F.lit(1e-99))
        .when(F.col("n") >= 4, upper)
    )
    return out.select(
        *by, F.col("n").cast("bigint").alias("n"), "w",
        F.when(F.col("n") >= 3, p).alias("p_value"),
        F.col("n").between(3, 5000).alias("in_range"),
    )


def _normal_sf(z):
    """Upper tail of the standard normal: Q(1/2, z²/2)/2 for z ≥ 0."""
    half = chi2_sf(z * z, F.lit(1.0)) / 2
    return F.when(z >= 0, half).otherwise(1 - half)
