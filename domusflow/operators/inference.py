"""Hypothesis tests and correlation.

Spark reduces the rows to a handful of per-group moments in one aggregate;
statistics and p-values are Column arithmetic on those few rows. Group
moments use Spark's merge-stable variance aggregates, so no sum of squares
is differenced at scale.
"""

from __future__ import annotations

from itertools import combinations
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.functions.distributions import chi2_sf, f_sf, t_quantile, t_two_sided
from domusflow.operators.profiling import crosstab
from domusflow.operators.quantiles import quantile_columns

ALPHA = 0.05


def chi_square(df: DataFrame, row: str, col: str, test: str) -> DataFrame:
    """Chi-square test of independence over all r·c cells, empty ones
    included; Yates' continuity correction when dof = 1."""
    cells = crosstab(df, row, col, "_o")
    rt = cells.groupBy(row).agg(F.sum("_o").alias("_rt"))
    ct = cells.groupBy(col).agg(F.sum("_o").alias("_ct"))
    tot = cells.agg(
        F.sum("_o").alias("n"),
        F.count_distinct(row).alias("row_levels"),
        F.count_distinct(col).alias("col_levels"),
    )
    # Level tables have one row per category level: small broadcast sides.
    full = cells.join(F.broadcast(rt), row).join(F.broadcast(ct), col).crossJoin(F.broadcast(tot))
    dof = (F.col("row_levels") - 1) * (F.col("col_levels") - 1)
    e = F.try_divide(F.col("_rt") * F.col("_ct"), F.col("n"))
    diff = F.abs(F.col("_o") - e)
    diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stat = full.groupBy("n", "row_levels", "col_levels").agg(F.sum(F.try_divide(diff * diff, e)).alias("chi2"))
    dof = ((F.col("row_levels") - 1) * (F.col("col_levels") - 1)).cast("int")
    p = F.when(dof > 0, chi2_sf(F.col("chi2"), dof))
    return stat.select(
        F.lit(test).alias("test"),
        F.col("n").cast("bigint").alias("n"),
        F.col("row_levels").cast("int").alias("row_levels"),
        F.col("col_levels").cast("int").alias("col_levels"),
        "chi2",
        dof.alias("dof"),
        p.alias("p_value"),
        (p < ALPHA).alias("significant"),
    )


def association(chi: DataFrame) -> DataFrame:
    """Contingency coefficient and Cramér's V from a chi-square result."""
    m = F.least(F.col("row_levels") - 1, F.col("col_levels") - 1)
    return chi.select(
        "test",
        "n",
        "chi2",
        F.sqrt(F.try_divide(F.col("chi2"), F.col("chi2") + F.col("n"))).alias("contingency_coefficient"),
        F.when(m > 0, F.sqrt(F.try_divide(F.col("chi2"), F.col("n") * m))).alias("cramers_v"),
    )


def _moments(vals: DataFrame, group: str | None, x: str) -> DataFrame:
    keys = [group] if group else []
    return vals.groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("var"),
        F.var_pop(x).alias("var_pop"),
    )


def mean_interval(df: DataFrame, col: str, segment_col: str, level: float = 0.95, all_label: str = "All") -> DataFrame:
    """mean ∓ t(n−1)·sd/√n overall and per non-null segment."""
    tagged = df.select(
        F.explode(F.array(F.lit(all_label), F.col(segment_col).cast("string"))).alias("segment"),
        F.col(col).cast("double").alias("_x"),
    ).filter(F.col("segment").isNotNull() & F.col("_x").isNotNull())
    m = tagged.groupBy("segment").agg(
        F.count("_x").alias("n"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("_sd")
    )
    ok = F.col("n") >= 2
    sd = F.when(ok, F.col("_sd"))
    q = t_quantile(F.lit(0.5 + level / 2), F.col("n") - 1)
    half = F.try_divide(q * sd, F.sqrt(F.col("n")))
    return m.select(
        "segment", "n", "mean", sd.alias("sd"),
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
    )


def t_test_one(df: DataFrame, col: str, mus: Sequence[float]) -> DataFrame:
    """Two-sided one-sample t-tests of the mean against each mu."""
    x = F.col(col).cast("double")
    m = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_sd"))
    mu_tab = m.select("*", F.explode(F.array(*[F.lit(float(v)) for v in mus])).alias("mu"))
    t = F.try_divide(F.col("mean") - F.col("mu"), F.try_divide(F.col("_sd"), F.sqrt(F.col("n"))))
    p = t_two_sided(F.abs(F.col("t")), F.col("dof"))
    return mu_tab.select("mu", "n", "mean", t.alias("t"), (F.col("n") - 1).alias("dof")).select(
        "mu", "n", "mean", "t", "dof", p.alias("p_value")
    ).withColumn("significant", F.col("p_value") < ALPHA)


def welch(df: DataFrame, col: str, group_col: str, first, second, test: str) -> DataFrame:
    """Welch's unequal-variance two-sample t-test of group `first` vs `second`."""
    x = F.col(col).cast("double")
    g = F.col(group_col)
    a = F.when(g == F.lit(first), x)
    b = F.when(g == F.lit(second), x)
    m = df.agg(
        F.count(a).alias("n1"), F.count(b).alias("n2"), F.avg(a).alias("mean1"), F.avg(b).alias("mean2"),
        F.var_samp(a).alias("_v1"), F.var_samp(b).alias("_v2"),
    )
    v1 = F.try_divide(F.col("_v1"), F.col("n1"))
    v2 = F.try_divide(F.col("_v2"), F.col("n2"))
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(v1 + v2))
    dof = F.try_divide(
        (v1 + v2) * (v1 + v2),
        F.try_divide(v1 * v1, F.col("n1") - 1) + F.try_divide(v2 * v2, F.col("n2") - 1),
    )
    out = m.select(F.lit(test).alias("test"), "n1", "n2", "mean1", "mean2", t.alias("t"), dof.alias("dof"))
    p = t_two_sided(F.abs(F.col("t")), F.col("dof"))
    return out.withColumn("p_value", p).withColumn("significant", F.col("p_value") < ALPHA)


def _anova_from_groups(groups: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """F statistic per `keys` from per-group n, mean and population variance."""
    keys = list(keys)
    g = groups.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("_grand"),
    )
    # One row per group: the grand means join as a small broadcast side.
    joined = groups.withColumnRenamed("n", "_ni")
    joined = joined.join(F.broadcast(g), keys) if keys else joined.crossJoin(F.broadcast(g))
    parts = joined.groupBy(*keys, "groups", "n").agg(
        F.sum(F.col("_ni") * F.pow(F.col("mean") - F.col("_grand"), 2)).alias("ssb"),
        F.sum(F.col("_ni") * F.col("var_pop")).alias("ssw"),
    )
    df1 = F.col("groups") - 1
    df2 = F.col("n") - F.col("groups")
    stat = F.try_divide(F.try_divide(F.col("ssb"), df1), F.try_divide(F.col("ssw"), df2))
    return parts.select(
        *keys,
        F.col("groups").cast("int").alias("groups"),
        F.col("n").cast("bigint").alias("n"),
        stat.alias("statistic"),
        df1.cast("int").alias("df1"),
        df2.cast("bigint").alias("df2"),
    ).withColumn("p_value", f_sf(F.col("statistic"), F.col("df1"), F.col("df2")))


def anova(df: DataFrame, col: str, group_col: str) -> DataFrame:
    """One-way equal-variance ANOVA across the non-null groups."""
    vals = df.select(F.col(group_col).alias("_g"), F.col(col).cast("double").alias("_x")).filter(
        F.col("_g").isNotNull() & F.col("_x").isNotNull()
    )
    res = _anova_from_groups(_moments(vals, "_g", "_x"))
    return res.select(
        "groups", "n", F.col("statistic").alias("f_stat"), "df1", "df2", "p_value",
        (F.col("p_value") < ALPHA).alias("significant"),
    )


def levene(
    df: DataFrame, col: str, group_col: str, levels: Sequence[str] | None, test: str
) -> DataFrame:
    """Levene's test centred on group medians (Brown–Forsythe): ANOVA of
    |x − median of its group|."""
    return levene_tests(df, col, [(test, group_col, levels)])


def levene_tests(df: DataFrame, col: str, specs: Sequence[tuple]) -> DataFrame:
    """Several Levene tests in one scan. specs: (test, group column, levels or
    None for every non-null level). Each row is tagged with every
    (test, group) it belongs to; medians, deviations and group moments are
    then computed for all tests at once."""
    x = F.col(col).cast("double")
    tags = []
    for test, group_col, levels in specs:
        g = F.col(group_col).cast("string")
        member = g.isNotNull() if levels is None else g.isin([str(v) for v in levels])
        tags.append(F.when(member & x.isNotNull(), F.struct(F.lit(test).alias("test"), g.alias("_g"))))
    vals = df.select(F.explode(F.array_compact(F.array(*tags))).alias("_t"), x.alias("_x")).select("_t.*", "_x")
    med = quantile_columns(vals, "_x", {"_med": 0.5}, ["test", "_g"]).drop("n")
    # One median per (test, group): a small side, joined back to the rows.
    z = vals.join(med, ["test", "_g"]).select("test", "_g", F.abs(F.col("_x") - F.col("_med")).alias("_z"))
    moments = z.groupBy("test", "_g").agg(
        F.count("_z").alias("n"), F.avg("_z").alias("mean"), F.var_pop("_z").alias("var_pop")
    )
    res = _anova_from_groups(moments, ["test"])
    return res.select(
        "test", "groups", "n", "statistic", "df1", "df2", "p_value",
        (F.col("p_value") >= ALPHA).alias("equal_variance"),
    )


def _pearson(x: str, y: str) -> Column:
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def corr_matrix(df: DataFrame, cols: Sequence[str], segments: dict) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of columns,
    per named segment predicate (one aggregate for all segments)."""
    tagged = df.select(
        F.explode(
            F.array(*[F.when(pred, F.lit(name)) for name, pred in segments.items()])
        ).alias("segment"),
        *[F.col(c).cast("double").alias(c) for c in cols],
    ).filter(F.col("segment").isNotNull())
    aggs = []
    for x, y in combinations(cols, 2):
        aggs += [F.regr_count(y, x).alias(f"n|{x}|{y}"), _pearson(x, y).alias(f"r|{x}|{y}")]
    for x in cols:
        aggs += [
            F.count(x).alias(f"n|{x}|{x}"),
            F.when((F.count(x) >= 2) & (F.var_pop(x) > 0), F.lit(1.0)).alias(f"r|{x}|{x}"),
        ]
    names = df.sparkSession.createDataFrame([(s,) for s in segments], "segment string")
    # A segment without rows has its pairs too.
    wide = names.join(tagged.groupBy("segment").agg(*aggs), "segment", "left")
    pairs = []
    for x in cols:
        for y in cols:
            a, b = (x, y) if (x, y) in set(combinations(cols, 2)) or x == y else (y, x)
            n = F.col(f"`n|{a}|{b}`")
            r = F.col(f"`r|{a}|{b}`")
            pairs.append(
                F.struct(
                    F.lit(x).alias("x"), F.lit(y).alias("y"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
                    F.when(n >= 2, r).alias("r"),
                )
            )
    return wide.select("segment", F.inline(F.array(*pairs)))


def corr_test(df: DataFrame, pairs: Sequence[tuple], z: float = 1.959964) -> DataFrame:
    """t test and Fisher-z interval of Pearson r for each (x, y) pair."""
    aggs = []
    for x, y in pairs:
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs.append(
            F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"),
                F.regr_count(yc, xc).alias("n"),
                F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))).alias("r"),
            )
        )
    base = df.agg(F.array(*aggs).alias("_a")).select(F.inline("_a"))
    ok = (F.col("n") >= 4) & (F.abs(F.col("r")) < 1)
    n, r = F.col("n"), F.col("r")
    t = r * F.sqrt(F.try_divide(n - 2, 1 - r * r))
    half = F.try_divide(F.lit(z), F.sqrt(n - 3))
    out = base.select(
        "x", "y", "n", F.when(F.col("n") >= 2, r).alias("r"),
        F.when(ok, t).alias("t"),
        F.when(ok, n - 2).cast("bigint").alias("dof"),
        F.when(ok, F.tanh(F.atanh(r) - half)).alias("ci_low"),
        F.when(ok, F.tanh(F.atanh(r) + half)).alias("ci_high"),
    )
    return out.select(
        "x", "y", "n", "r", "t", "dof", t_two_sided(F.abs(F.col("t")), F.col("dof")).alias("p_value"),
        "ci_low", "ci_high",
    )
