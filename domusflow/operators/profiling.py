"""Profiles, frequency tables, contingency tables and chart numbers.

Each function is one or two aggregates over the whole table. Results are
bounded by the number of columns or category levels, never by rows; where a
result needs a grid of levels (zero cells), the grid is built from the
aggregated levels, not from rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domusflow.operators.quantiles import quantile_columns


def _unpivot(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """Long form `(column_name, value)` of the listed columns, one pass."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    )
    return df.select(F.inline(pairs))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, row count, non-null count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in float columns."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.struct(F.lit(f.name).alias("column_name"), F.count_if(missing).alias("nulls")))
    return df.agg(F.array(*exprs).alias("_a")).select(F.inline("_a"))


def duplicate_count(df: DataFrame, ignore: Sequence[str] = ("id",)) -> DataFrame:
    """Rows, distinct value combinations (nulls equal) and the surplus."""
    cols = [c for c in df.columns if c not in set(ignore)]
    groups = df.groupBy(*cols).count()
    return groups.agg(
        F.sum("count").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("duplicates"),
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max per column."""
    long = _unpivot(df, cols, "double").filter(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(
        long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["column_name"]
    ).drop("n")
    out = moments.join(quarts, "column_name", "left")
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    return out.select("column_name", "n", "mean", sd.alias("sd"), "min", "q1", "median", "q3", "max")


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest)."""
    long = _unpivot(df, cols, "string").filter(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").count()
    stats = freq.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("top"),
        F.max("count").alias("freq"),
    )
    # A column without any value has a row too.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").fillna(0, ["n", "distinct_values"])


def segment_stats(
    df: DataFrame, value_col: str, segment_col: str, all_label: str = "All"
) -> DataFrame:
    """n, mean, median, sample sd and max overall and per segment value."""
    tagged = df.select(
        F.explode(
            F.array(
                F.lit(all_label),
                F.when(F.col(segment_col).isNotNull(), F.col(segment_col).cast("string")),
            )
        ).alias("segment"),
        F.col(value_col).cast("double").alias("_x"),
    ).filter(F.col("segment").isNotNull())
    vals = tagged.filter(F.col("_x").isNotNull())
    moments = vals.groupBy("segment").agg(
        F.count("_x").alias("n"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("sd"),
        F.max("_x").alias("max"),
    )
    med = quantile_columns(vals, "_x", {"median": 0.5}, ["segment"]).drop("n")
    out = moments.join(med, "segment", "left")
    return out.select(
        "segment", "n", "mean", "median", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "max"
    )


def column_minima(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Independent minimum of every column (text in code-point order)."""
    src = df if where is None else df.filter(where)
    return src.agg(*[F.min(F.col(f"`{c}`")).alias(c) for c in df.columns])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("listings"))


def frequency_share(df: DataFrame, col: str) -> DataFrame:
    """Count, proportion of non-null rows and percent (2 decimals, half-even)."""
    counts = value_counts(df, col)
    total = counts.agg(F.sum("listings").alias("_total"))
    out = counts.crossJoin(F.broadcast(total))
    prop = F.try_divide(F.col("listings"), F.col("_total"))
    return out.select(col, "listings", prop.alias("proportion"), round_half_even(prop * 100, 2).alias("percent"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round to `digits` decimals, ties to even, on the scaled binary value."""
    scale = float(10**digits)
    return F.rint(x * scale) / scale


def rare_levels(df: DataFrame, col: str, below: int = 5) -> DataFrame:
    """Distinct values and how many occur fewer than `below` times."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_localities"),
        F.count_if(F.col("_n") < below).alias("rare_localities"),
    ).select(F.lit(below).alias("threshold"), "distinct_localities", "rare_localities")


def ranked_group_mean(df: DataFrame, by: str, col: str, mean_name: str) -> DataFrame:
    """Rows and mean of `col` per non-null group, ranked by mean then group."""
    from pyspark.sql import Window

    stats = df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("listings"), F.avg(col).alias(mean_name)
    )
    # One row per group (bounded by the level count), so a global window is small.
    w = Window.orderBy(F.col(mean_name).asc_nulls_last(), F.col(by))
    return stats.select(F.row_number().over(w).alias("rank"), by, "listings", mean_name)


def crosstab(df: DataFrame, row: str, col: str, count_name: str = "listings") -> DataFrame:
    """Two-way counts over rows with both keys non-null, zero cells included.

    The level grid is built from the distinct levels: the column levels are
    one collected array (bounded by the level count) exploded against each
    row level.
    """
    both = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).select(row, col)
    cells = both.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    col_levels = cells.agg(F.array_sort(F.collect_set(col)).alias("_levels"))
    grid = (
        cells.select(row)
        .distinct()
        .crossJoin(F.broadcast(col_levels))
        .select(row, F.explode("_levels").alias(col))
    )
    return grid.join(cells, [row, col], "left").select(
        row, col, F.coalesce(F.col(count_name), F.lit(0).cast("bigint")).alias(count_name)
    )


def crosstab_margins(df: DataFrame, row: str, col: str, total_label: str = "All") -> DataFrame:
    """Cells plus row, column and grand totals labelled `All`."""
    cells = crosstab(df, row, col)
    rows = cells.groupBy(row).agg(F.sum("listings").alias("listings")).select(
        row, F.lit(total_label).alias(col), F.col("listings").cast("bigint")
    )
    cols = cells.groupBy(col).agg(F.sum("listings").alias("listings")).select(
        F.lit(total_label).alias(row), col, F.col("listings").cast("bigint")
    )
    grand = cells.agg(F.sum("listings").alias("listings")).select(
        F.lit(total_label).alias(row), F.lit(total_label).alias(col), F.col("listings").cast("bigint")
    )
    return cells.unionByName(rows).unionByName(cols).unionByName(grand.filter(F.col("listings").isNotNull()))


def crosstab_row_percent(df: DataFrame, row: str, col: str) -> DataFrame:
    """Each cell as a percentage of its row total."""
    cells = crosstab(df, row, col)
    totals = cells.groupBy(row).agg(F.sum("listings").alias("_row_total"))
    return cells.join(totals, row).select(
        row, col, "listings", F.try_divide(100.0 * F.col("listings"), F.col("_row_total")).alias("percent")
    )


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of x over [lo, hi] in equal widths: left-closed, the last
    closed at both ends; everything in bin 1 when lo = hi. The division's
    rounding is corrected so that lo + (b−1)·w ≤ x < lo + b·w holds exactly."""
    w = (hi - lo) / bins

    def lower(b):
        return lo + (b - 1) * w

    guess = F.least(F.greatest(F.floor(F.try_divide(x - lo, w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = F.when(x < lower(guess), guess - 1).when(x >= lower(guess + 1), guess + 1).otherwise(guess)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]; left-closed, the last closed at both
    ends; empty bins present."""
    vals = df.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    rng = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    w = (hi - lo) / bins
    bin_ = equal_width_bin(F.col("_x"), lo, hi, bins)
    # The range is one row: a broadcast side of proven size.
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("listings"))
    grid = rng.filter(lo.isNotNull()).select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("lower"),
        (lo + F.col("bin") * w).alias("upper"),
        F.coalesce("listings", F.lit(0).cast("bigint")).alias("listings"),
    )


def histogram_edges(df: DataFrame, col: str, edges: Sequence[float], closed: str = "right") -> DataFrame:
    """Counts in bins between explicit edges e0 < e1 < … < ek, empty bins
    included. closed="right" makes bins (e_{i-1}, e_i] with the first also
    closed on the left; closed="left" makes [e_{i-1}, e_i) with the last
    closed on the right. Values outside [e0, ek] are not counted."""
    edges = [float(e) for e in edges]
    if len(edges) < 2 or sorted(set(edges)) != edges:
        raise ValueError("edges must be strictly increasing, at least two")
    x = F.col(col).cast("double")
    inner = F.array(*[F.lit(e) for e in edges[1:-1]])
    if closed == "right":
        position = F.size(F.filter(inner, lambda e: e < x)) + 1
    elif closed == "left":
        position = F.size(F.filter(inner, lambda e: e <= x)) + 1
    else:
        raise ValueError("closed must be 'right' or 'left'")
    inside = x.between(edges[0], edges[-1])
    counts = df.filter(inside).groupBy(position.alias("bin")).agg(F.count(F.lit(1)).alias("listings"))
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(i + 1, edges[i], edges[i + 1]) for i in range(len(edges) - 1)], "bin int, lower double, upper double"
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("listings", F.lit(0).cast("bigint")).alias("listings")
    )


def box_stats(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the 1.5·IQR fences) and
    outlier counts per non-null group, or over the whole table without `by`."""
    keys = [by] if by else []
    vals = df.select(*keys, F.col(col).cast("double").alias("_x")).filter(
        F.col("_x").isNotNull() & (F.col(by).isNotNull() if by else F.lit(True))
    )
    q = quantile_columns(vals, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr)
    # One fence row per group: a small side the planner broadcasts.
    joined = vals.join(fences, keys) if keys else vals.crossJoin(F.broadcast(fences))
    return joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))).alias("outliers"),
    ).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def scatter_cells(
    df: DataFrame, x: str, y: str, by: str, x_step: float, y_step: float,
    x_name: str, y_name: str,
) -> DataFrame:
    """Counts in fixed-size 2-D cells per group: a bounded scatter plot."""
    src = df.filter(F.col(by).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    return src.groupBy(
        by,
        (F.floor(F.col(x) / x_step) * x_step).cast("double").alias(x_name),
        (F.floor(F.col(y) / y_step) * y_step).cast("double").alias(y_name),
    ).agg(F.count(F.lit(1)).alias("listings"))


def kernel_density(values: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's
    bandwidth sd·n^(-1/5).

    Each value adds to every grid point in a map-side partial aggregate of
    `points` groups: work is n·points, data moved is points per task.
    """
    vals = values.select(F.col(col).cast("double").alias("_e")).filter(F.col("_e").isNotNull())
    st = vals.agg(
        F.count("_e").alias("_n"), F.stddev_samp("_e").alias("_sd"),
        F.min("_e").alias("_lo"), F.max("_e").alias("_hi"),
    ).withColumn("_b", F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2)))
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    grid = st.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("j")).withColumn(
        "x", F.col("_lo") + (F.col("j") - 1) * step
    )
    contrib = vals.crossJoin(F.broadcast(grid)).groupBy("j", "x", "_n", "_b").agg(
        F.sum(F.exp(-F.try_divide(F.pow(F.col("x") - F.col("_e"), 2), 2 * F.col("_b") * F.col("_b")))).alias("_s")
    )
    dens = F.try_divide(F.col("_s"), F.col("_n") * F.col("_b") * F.lit((2 * 3.141592653589793) ** 0.5))
    return contrib.select(F.col("j").cast("int").alias("j"), "x", dens.alias("density"))
