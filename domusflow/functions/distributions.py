"""Tail probabilities and quantiles as Column expressions.

Tails call the special functions of Apache Commons Math, which ships with
Spark, through `reflect`: they run in the JVM on aggregated rows. Tails are
computed directly (never `1 - cdf`) so tiny p-values keep their digits.

Student's t quantile has no static entry there, so it is found by halving a
bracket of the distribution function.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special."


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(_SPECIAL + cls), F.lit(method), *[a.cast("double") for a in args]).cast(
        "double"
    )


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def chi2_sf(x, dof) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, x/2)."""
    x, dof = _c(x), _c(dof)
    return F.when(x.isNotNull() & (dof > 0), _call("Gamma", "regularizedGammaQ", dof / 2, x / 2))


def t_two_sided(t, dof) -> Column:
    """Two-sided tail of Student's t at |t|: I_{dof/(dof+t²)}(dof/2, 1/2)."""
    t, dof = _c(t), _c(dof)
    return F.when(
        t.isNotNull() & (dof > 0),
        _call("Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)),
    )


def f_sf(f, d1, d2) -> Column:
    """Upper tail of the F distribution: I_{d2/(d2+d1·f)}(d2/2, d1/2)."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    return F.when(
        f.isNotNull() & (d1 > 0) & (d2 > 0),
        _call("Beta", "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2, d1 / 2),
    )


def normal_quantile(p) -> Column:
    """Φ⁻¹(p) = √2 · erf⁻¹(2p − 1)."""
    p = _c(p)
    return F.lit(math.sqrt(2.0)) * _call("Erf", "erfInv", 2 * p - 1)


def t_quantile(p, dof) -> Column:
    """Quantile of Student's t with `dof` degrees of freedom.

    P(|T| <= q) = I_{q²/(dof+q²)}(1/2, dof/2) grows with q. With q = (1-v)/v,
    v lies between 0 and 1, and a hundred halvings find it. For aggregated rows.
    """
    p, dof = _c(p), _c(dof)
    inside = F.abs(2 * p - 1)

    def halve(bracket: Column, _: Column) -> Column:
        v = (bracket["low"] + bracket["high"]) / 2
        square = F.pow((1 - v) / v, 2)
        beyond = _call("Beta", "regularizedBeta", square / (dof + square), F.lit(0.5), dof / 2) > inside
        return F.struct(F.when(beyond, v).otherwise(bracket["low"]).alias("low"), F.when(beyond, bracket["high"]).otherwise(v).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, halve, lambda b: 2 / (b["low"] + b["high"]) - 1)
    return F.when((dof > 0) & (p > 0) & (p < 1), F.when(p == 0.5, 0.0).otherwise(F.signum(p - 0.5) * found))


def t_quantiles(spark: SparkSession, probabilities: Sequence[float], dof: float) -> list[float]:
    """Quantiles as numbers, for literals in jobs over many rows."""
    return list(spark.range(1).select(*[t_quantile(p, dof).alias(f"q{k}") for k, p in enumerate(probabilities)]).first())
