"""Ordinary least squares on Spark, with inference and diagnostics.

A fit is three aggregates over the rows: the means, the cross-products around
them (k×k, k ≤ a few dozen terms; without the means, a column of large numbers
would drown in its own squares), then the exact residual sum of squares for the
solved coefficients. Only the k×k matrix reaches the driver;
coefficients return to the cluster as literals inside Column expressions, so
fitted values, residuals, leverage and intervals score any table in one
projection.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domusflow.functions.distributions import f_sf, t_quantile, t_quantiles, t_two_sided


@dataclass(frozen=True)
class Categorical:
    """A categorical regressor: 0/1 columns for every declared level but the
    first. Term names are `prefix` + a slug of the level, cut to its first
    `words` words when given. The levels are declared, so a model's terms never
    depend on which levels its rows happen to hold."""

    column: str
    prefix: str
    levels: tuple = ()
    words: int | None = None

    def term(self, level: str) -> str:
        parts = [p for p in re.split(r"[^0-9a-z]+", level.lower()) if p]
        if self.words is not None:
            parts = parts[: self.words]
        return self.prefix + "_".join(parts)


@dataclass
class LinearModel:
    """A fitted linear model: everything scoring and intervals need."""

    response: str
    terms: list
    beta: np.ndarray
    xtx_inv: np.ndarray
    xtx: np.ndarray
    n: int
    sse: float
    sst: float
    numeric: list
    levels: dict = field(default_factory=dict)  # column -> [baseline, level, ...]
    categoricals: list = field(default_factory=list)
    intercept: bool = True

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def dof_resid(self) -> int:
        return self.n - self.k

    @property
    def s2(self) -> float:
        return self.sse / self.dof_resid if self.dof_resid > 0 else float("nan")

    def design(self) -> list:
        """(term, Column) pairs; an unknown or null level scores as baseline."""
        cols = []
        if self.intercept:
            cols.append(("const", F.lit(1.0)))
        for c in self.numeric:
            cols.append((c, F.col(c).cast("double")))
        for cat in self.categoricals:
            for level in self.levels[cat.column][1:]:
                cols.append(
                    (cat.term(level), F.coalesce((F.col(cat.column) == F.lit(level)).cast("double"), F.lit(0.0)))
                )
        return cols

    def predict(self, include_intercept: bool = True) -> Column:
        """x'β as a Column. include_intercept=False leaves the constant out,
        as a scorer that never sets the constant column would."""
        expr = None
        for (term_name, x), b in zip(self.design(), self.beta):
            if term_name == "const" and not include_intercept:
                continue
            term = x * F.lit(float(b))
            expr = term if expr is None else expr + term
        return expr

    def leverage(self) -> Column:
        """h = x'(X'X)⁻¹x, as a quadratic form of literal coefficients.

        With a constant, h = 1/n + (x−m)'S⁻¹(x−m) for the means m, and S⁻¹ is
        the rest of (X'X)⁻¹: no large numbers cancel."""
        xs, a, expr = [x for _, x in self.design()], self.xtx_inv, None
        if self.intercept:
            means = self.xtx[0, 1:] / self.n
            xs, a, expr = [x - F.lit(float(m)) for x, m in zip(xs[1:], means)], a[1:, 1:], F.lit(1.0 / self.n)
        for i in range(len(xs)):
            for j in range(i, len(xs)):
                coef = float(a[i, j] if i == j else 2.0 * a[i, j])
                term = xs[i] * xs[j] * F.lit(coef)
                expr = term if expr is None else expr + term
        return expr


def complete_rows(df: DataFrame, response: str, numeric: Sequence[str], categoricals: Sequence[Categorical]) -> DataFrame:
    """Rows with every input; a level that isn't declared counts as missing."""
    cond = F.col(response).isNotNull()
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    for c in categoricals:
        cond = cond & (F.col(c.column).isin(list(c.levels)) if c.levels else F.col(c.column).isNotNull())
    return df.filter(cond)


def fit_ols(
    df: DataFrame,
    response: str,
    numeric: Sequence[str],
    categoricals: Sequence[Categorical] = (),
    intercept: bool = True,
    allow_singular: bool = False,
    weight: str | None = None,
) -> LinearModel | None:
    """Least squares of `response` on the design; rows with any null input
    drop out. A rank-deficient design, such as one without any row of a declared
    level, raises unless `allow_singular`, which returns None instead. weight: a
    column with how many equal rows each row stands for."""
    rows = complete_rows(df, response, numeric, categoricals)
    model = LinearModel(
        response=response, terms=[], beta=np.zeros(0), xtx_inv=np.zeros((0, 0)), xtx=np.zeros((0, 0)),
        n=0, sse=0.0, sst=0.0, numeric=list(numeric), levels={c.column: list(c.levels) for c in categoricals},
        categoricals=list(categoricals), intercept=intercept,
    )
    design = model.design()
    model.terms, k = [t for t, _ in design], len(design)
    # The columns of the design but the constant, then the response.
    columns = [x for _, x in design[int(intercept) :]] + [F.col(response).cast("double")]
    m = len(columns) - 1
    times = F.lit(1) if weight is None else F.col(weight)

    sums = rows.agg(F.sum(times), *[F.sum(c * times) for c in columns]).first()
    n = int(sums[0] or 0)
    means = np.array([s or 0.0 for s in sums[1:]]) / max(n, 1)
    center = means if intercept else np.zeros(m + 1)
    around = [c - F.lit(float(x)) for c, x in zip(columns, center)]
    pairs = [(i, j) for i in range(m + 1) for j in range(i, m + 1)]
    products = rows.agg(*[F.sum(around[i] * around[j] * times) for i, j in pairs]).first()
    moments = np.zeros((m + 1, m + 1))
    for (i, j), product in zip(pairs, products):
        moments[i, j] = moments[j, i] = product or 0.0

    spread = np.sqrt(np.diag(moments)[:m])
    if n <= k or not spread.all() or np.linalg.matrix_rank(moments[:m, :m] / np.outer(spread, spread)) < m:
        if allow_singular:
            return None
        raise ValueError(f"rank-deficient design for {response}: n={n}, k={k}")
    inverse = np.linalg.inv(moments[:m, :m] / np.outer(spread, spread)) / np.outer(spread, spread)
    slopes = inverse @ moments[:m, m]
    if intercept:
        x = means[:m]
        model.beta = np.concatenate([[means[m] - x @ slopes], slopes])
        model.xtx = np.block([[np.array([[n]]), n * x[None]], [n * x[:, None], moments[:m, :m] + n * np.outer(x, x)]])
        model.xtx_inv = np.block([[np.array([[1 / n + x @ inverse @ x]]), -(inverse @ x)[None]], [-(inverse @ x)[:, None], inverse]])
    else:
        model.beta, model.xtx, model.xtx_inv = slopes, moments[:m, :m], inverse
    model.n = n
    residual = around[m] - sum((a * F.lit(float(b)) for a, b in zip(around, slopes)), F.lit(0.0))
    model.sse = float(rows.agg(F.sum(residual * residual * times)).first()[0])
    model.sst = float(moments[m, m] - (0 if intercept else n * means[m] ** 2))
    return model


def design_frame(df: DataFrame, model: LinearModel, keep: Sequence[str] = ("id",)) -> DataFrame:
    rows = complete_rows(df, model.response, model.numeric, model.categoricals)
    return rows.select(*keep, *[x.alias(t) for t, x in model.design()])


def coefficient_table(spark: SparkSession, model: LinearModel, level: float = 0.95) -> DataFrame:
    """Estimate, standard error, t, two-sided p and interval per term."""
    se = np.sqrt(model.s2 * np.diag(model.xtx_inv))
    rows = [(i + 1, t, float(b), float(s)) for i, (t, b, s) in enumerate(zip(model.terms, model.beta, se))]
    base = spark.createDataFrame(rows, "position int, term string, estimate double, std_error double")
    dof = F.lit(model.dof_resid)
    q = t_quantile(F.lit(0.5 + level / 2), dof)
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    return base.select(
        "position", "term", "estimate", "std_error", t.alias("t_value"),
        t_two_sided(F.abs(t), dof).alias("p_value"),
        (F.col("estimate") - q * F.col("std_error")).alias("ci_low"),
        (F.col("estimate") + q * F.col("std_error")).alias("ci_high"),
    )


def fit_statistics(spark: SparkSession, model: LinearModel) -> DataFrame:
    """R², adjusted R², F test, log-likelihood, AIC, BIC, condition number."""
    n, k, sse, sst = model.n, model.k, model.sse, model.sst
    r2 = 1.0 - sse / sst if sst > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - k) if r2 is not None else None
    f = ((sst - sse) / (k - 1)) / (sse / (n - k)) if k > 1 and sse > 0 else None
    ll = -n / 2.0 * (math.log(2 * math.pi * sse / n) + 1.0) if sse > 0 else None
    aic = -2 * ll + 2 * k if ll is not None else None
    bic = -2 * ll + k * math.log(n) if ll is not None else None
    eig = np.linalg.eigvalsh(model.xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else None
    row = [(n, k, r2, adj, f, ll, aic, bic, cond)]
    base = spark.createDataFrame(
        row,
        "n bigint, k int, r_squared double, adj_r_squared double, f_stat double, "
        "log_likelihood double, aic double, bic double, condition_number double",
    )
    p = f_sf(F.col("f_stat"), F.lit(k - 1), F.lit(n - k))
    return base.select(
        "n", "k", "r_squared", "adj_r_squared", "f_stat", p.alias("f_p_value"), "log_likelihood", "aic", "bic",
        "condition_number",
    )


def with_residuals(df: DataFrame, model: LinearModel) -> DataFrame:
    """Rows the model used, with `fitted` and `residual`."""
    rows = complete_rows(df, model.response, model.numeric, model.categoricals)
    fitted = model.predict()
    return rows.withColumn("fitted", fitted).withColumn("residual", F.col(model.response).cast("double") - F.col("fitted"))


def with_influence(df: DataFrame, model: LinearModel) -> DataFrame:
    """Adds leverage h, standardized residual e/(s·√(1−h)) and Cook's distance."""
    s = math.sqrt(model.s2)
    out = with_residuals(df, model).withColumn("leverage", model.leverage())
    # A row that alone decides a term has leverage 1, up to rounding.
    one_minus = F.when(F.col("leverage") < 1 - 1e-10, 1 - F.col("leverage")).otherwise(0.0)
    std = F.when(one_minus > 0, F.try_divide(F.col("residual"), F.lit(s) * F.sqrt(one_minus)))
    cooks = F.when(
        one_minus > 0,
        F.try_divide(F.col("residual") * F.col("residual") * F.col("leverage"), F.lit(model.k * model.s2) * one_minus * one_minus),
    )
    return out.withColumn("std_residual", std).withColumn("cooks_d", cooks)


def prediction_frame(requests: DataFrame, model: LinearModel, keep: Sequence[str]) -> DataFrame:
    """Estimate, mean and observation intervals (95%, and 99% observation)."""
    s = math.sqrt(model.s2)
    complete = F.lit(True)
    for c in model.numeric:
        complete = complete & F.col(c).isNotNull()
    est = F.when(complete, model.predict())
    h = F.when(complete, model.leverage())
    q95, q99 = (F.lit(q) for q in t_quantiles(requests.sparkSession, (0.975, 0.995), model.dof_resid))
    base = requests.select(*keep, est.alias("estimate"), h.alias("_h"))
    mean_half = q95 * F.lit(s) * F.sqrt(F.col("_h"))
    obs_half = q95 * F.lit(s) * F.sqrt(1 + F.col("_h"))
    obs99_half = q99 * F.lit(s) * F.sqrt(1 + F.col("_h"))
    return base.select(
        *keep, "estimate",
        (F.col("estimate") - mean_half).alias("mean_low"), (F.col("estimate") + mean_half).alias("mean_high"),
        (F.col("estimate") - obs_half).alias("obs_low"), (F.col("estimate") + obs_half).alias("obs_high"),
        (F.col("estimate") - obs99_half).alias("obs99_low"), (F.col("estimate") + obs99_half).alias("obs99_high"),
    )


# --------------------------------------------------------------- persistence

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("xtx_inv_row", T.ArrayType(T.DoubleType())),
        T.StructField("xtx_row", T.ArrayType(T.DoubleType())),
        T.StructField("response", T.StringType()),
        T.StructField("numeric", T.ArrayType(T.StringType())),
        T.StructField("categoricals", T.ArrayType(T.StringType())),
        T.StructField("levels", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("intercept", T.BooleanType()),
        T.StructField("n", T.LongType()),
        T.StructField("s2", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("sst", T.DoubleType()),
        T.StructField("dof_resid", T.LongType()),
    ]
)


def _encode_categorical(c: Categorical) -> str:
    return f"{c.column}|{c.prefix}|{'' if c.words is None else c.words}"


def _decode_categorical(s: str) -> Categorical:
    column, prefix, words = s.split("|")
    return Categorical(column, prefix, words=int(words) if words else None)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write the model as a Parquet table: one row per term in order, with
    the level lists, (X'X)⁻¹, s² and residual degrees of freedom."""
    se = np.sqrt(model.s2 * np.diag(model.xtx_inv))
    cats = [_encode_categorical(c) for c in model.categoricals]
    rows = [
        (
            i + 1, t, float(model.beta[i]), float(se[i]),
            [float(v) for v in model.xtx_inv[i]], [float(v) for v in model.xtx[i]],
            model.response, list(model.numeric), cats, {k: list(v) for k, v in model.levels.items()},
            model.intercept, model.n, float(model.s2), model.sse, model.sst, model.dof_resid,
        )
        for i, t in enumerate(model.terms)
    ]
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Read a model written by `save_model` (k rows)."""
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    first = rows[0]
    model = LinearModel(
        response=first["response"],
        terms=[r["term"] for r in rows],
        beta=np.array([r["estimate"] for r in rows]),
        xtx_inv=np.array([r["xtx_inv_row"] for r in rows]),
        xtx=np.array([r["xtx_row"] for r in rows]),
        n=int(first["n"]),
        sse=float(first["sse"]),
        sst=float(first["sst"]),
        numeric=list(first["numeric"]),
        levels={k: list(v) for k, v in first["levels"].items()},
        categoricals=[_decode_categorical(s) for s in first["categoricals"]],
        intercept=bool(first["intercept"]),
    )
    if [t for t, _ in model.design()] != model.terms:
        raise ValueError("saved terms do not match the saved design")
    return model


# ----------------------------------------------------------- simple models


def simple_fit(df: DataFrame, y: Column, x: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, intercept, slope, R² = 1 − SSE/SST and the slope's
    standard error, from Spark's centred regression aggregates."""
    src = df.select(*by, y.cast("double").alias("_y"), x.cast("double").alias("_x")).filter(
        F.col("_y").isNotNull() & F.col("_x").isNotNull()
    )
    agg = src.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"),
        F.regr_sxy("_y", "_x").alias("sxy"),
        F.avg("_x").alias("mx"),
        F.avg("_y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.try_divide(F.col("sxy"), F.col("sxx")))
    sse = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    return agg.select(
        *by, "n",
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(ok & (F.col("syy") > 0), 1 - F.try_divide(sse, F.col("syy"))).alias("r_squared"),
        F.when(ok, F.greatest(sse, F.lit(0.0))).alias("sse"),
        F.col("sxx"),
    )
