"""Outlier fences, dependent IQR steps, plausibility rules and ties at the max.

Fences are exact interpolated quartiles (see `quantiles`). A chain of IQR
steps depends on the rows each earlier step kept, so each step materialises
its input once in the shared checkpoint folder and turns its two fences into
literals: the plan stays one filter deep instead of doubling per step.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.operators.quantiles import iqr_fences, within


def fences_of(df: DataFrame, col: str, k: float = 1.5):
    """(lower, upper) fences of the non-null values as Python floats, or
    None when the column has no value."""
    row = iqr_fences(df, col, k).first()
    if row is None or row["lower_fence"] is None:
        return None
    return float(row["lower_fence"]), float(row["upper_fence"])


def iqr_filter(df: DataFrame, col: str, k: float = 1.5, fences=None) -> DataFrame:
    """Keep rows whose value lies within the fences; nulls go."""
    fences = fences if fences is not None else fences_of(df, col, k)
    if fences is None:
        return df.filter(F.lit(False))
    lo, hi = fences
    return df.filter(within(F.col(col), F.lit(lo), F.lit(hi)))


def iqr_outliers_of(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows outside the fences or with a null value, with the fences used.

    Lazy: the fences are a one-row aggregate joined by broadcast.
    """
    fences = iqr_fences(df, col, k).select("lower_fence", "upper_fence")
    joined = df.crossJoin(F.broadcast(fences))
    inside = within(F.col(col), F.col("lower_fence"), F.col("upper_fence"))
    return joined.filter(~inside).select("id", col, "lower_fence", "upper_fence")


def iqr_cascade_steps(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, counts: list | None = None
) -> DataFrame:
    """Apply IQR filters in order, each with fences of the rows left so far.

    Each step collects its two fences and adds them to the plan as literals,
    so step n is the input plus n literal filters: later steps re-read the
    input, never re-aggregate earlier steps. Give an input whose lineage is
    cheap to re-read (a table scan or a materialised step). When `counts` is
    a list, the row count after each step is appended.
    """
    current = df
    for col in cols:
        current = iqr_filter(current, col, k)
        if counts is not None:
            counts.append(current.count())
    return current


def rule_violations(df: DataFrame, rules) -> DataFrame:
    """One row per (row, rule) the row breaks; a null operand doesn't hold."""
    hits = F.array_compact(
        F.array(*[F.when(F.coalesce(F.expr(r.sql), F.lit(False)), F.lit(r.name)) for r in rules])
    )
    return df.select("*", F.explode(hits).alias("rule"))


def rule_filter(df: DataFrame, rules) -> DataFrame:
    """Drop every row that breaks any rule."""
    broken = None
    for r in rules:
        cond = F.coalesce(F.expr(r.sql), F.lit(False))
        broken = cond if broken is None else (broken | cond)
    return df if broken is None else df.filter(~broken)


def max_ties(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Every row tied at the column's maximum (a one-row broadcast semi join)."""
    top = df.agg(F.max(col).alias("_max"))
    out = df.join(F.broadcast(top), F.col(col) == F.col("_max"), "left_semi")
    return out if where is None else out.filter(where)
