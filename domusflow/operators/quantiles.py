"""Exact, distributed quantiles with linear interpolation.

The value at a rank is found digit by digit, as in a radix sort. A double turns
into a 64-bit integer of the same order, and each of three passes counts rows by
the next 20 or 22 bits of it, keeping only rows that still share their leading
bits with a wanted rank. The last pass has all bits, so the value is exact. The
plan is the same for any table size: three aggregates for all groups and
probabilities at once, none of which holds more than 2^22 counts per rank.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits still unread after each pass.
UNREAD = (44, 22, 0)


def ordered_bits(x: Column) -> Column:
    """A 64-bit integer that orders doubles as they are: the sign times the
    bits of exponent and fraction. Both zeros give 0; NaN has no place."""
    size = F.when(F.abs(x) < float("inf"), F.abs(x))
    guess = F.greatest(F.floor(F.log2(F.when(size > 0, size))), F.lit(-1022))
    # The logarithm may round across a power of two.
    scaled = size / F.pow(F.lit(2.0), guess)
    exponent = guess + F.when(scaled >= 2, 1).when((scaled < 1) & (guess > -1022), -1).otherwise(0)
    bits = F.shiftleft((exponent + 1022).cast("long"), 52) + (size / F.pow(F.lit(2.0), exponent) * float(1 << 52)).cast("long")
    return F.signum(x).cast("long") * F.coalesce(bits, F.lit(2047 << 52))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """One row per group and probability: `by..., p, n, value`.

    value is the linear interpolation between order statistics at position
    p·(n−1) (0-based) of the group's non-null values; groups with no value
    are absent. A null group is a group of its own. `by` holds categories: the
    open ranks, at most two rows per group and probability, are broadcast to
    the rows. `df` is read three times.
    """
    groups = [f"_g{j}" for j in range(len(by))]
    value = F.col(value_col).cast("double")
    rows = df.select(*[F.col(c).alias(g) for c, g in zip(by, groups)], value.alias("_v")).where("_v is not null and not isnan(_v)")
    rows = rows.withColumn("_bits", ordered_bits(F.col("_v")))

    # The two order statistics around each probability's position among n values.
    places = [(repr(float(p)), f"least(floor({float(p)!r}D * (n - 1)) + {side}, n - 1)", side) for p in probs for side in (0, 1)]
    ends = ", ".join(f"struct({p}D as p, n, {side} as side, {rank} as rank)" for p, rank, side in places)

    def narrow(part: DataFrame, keys: list[str], unread: int, ranks: str) -> DataFrame:
        """The cells of the next digit that hold a wanted rank, with the ranks
        counted from the cell's first row. At most two rows per group and
        probability, so the next pass starts from them as a small table."""
        sums = ["count(1) as _in", "min(_v) as _value"] + ["first(_ranks) as _ranks"] * ("_lead" in keys)
        cells = part.groupBy(*keys, F.expr(f"shiftright(_bits, {unread}) as _cell")).agg(*map(F.expr, sums))
        own = f"partition by {', '.join(keys)}" if keys else ""
        cells = cells.selectExpr("*", f"sum(_in) over ({own} order by _cell) - _in as _before", f"sum(_in) over ({own}) as n")
        cells = cells.selectExpr(*groups, "_cell as _lead", "_value", "_before", f"filter({ranks}, r -> r.rank >= _before and r.rank < _before + _in) as _ranks")
        found = cells.where("size(_ranks) > 0").selectExpr(*groups, "_lead", "_value", "transform(_ranks, r -> struct(r.p, r.n, r.side, r.rank - _before as rank)) as _ranks")
        return df.sparkSession.createDataFrame(found.collect(), found.schema)

    wanted = narrow(rows, groups, UNREAD[0], f"array({ends})")
    for read, unread in zip(UNREAD, UNREAD[1:]):
        leads = wanted.selectExpr(*[f"{g} as {g}_" for g in groups], "_lead", "_ranks")
        same = " and ".join([f"shiftright(_bits, {read}) = _lead", *[f"{g} <=> {g}_" for g in groups]])
        wanted = narrow(rows.join(F.broadcast(leads), F.expr(same)), [*groups, "_lead"], unread, "_ranks")

    found = wanted.selectExpr(*groups, "_value", "inline(_ranks)").groupBy(*groups, "p", "n").agg(
        F.expr("max(if(side = 0, _value, null)) as low"), F.expr("max(if(side = 1, _value, null)) as high")
    )
    at = "p * (n - 1)"
    between = f"if(low = high, low, (floor({at}) + 1 - {at}) * low + ({at} - floor({at})) * high) as value"
    return found.select(*[F.col(g).alias(c) for c, g in zip(by, groups)], "p", "n", F.expr(between))


def quantile_columns(
    df: DataFrame,
    value_col: str,
    named_probs: dict,
    by: Sequence[str] = (),
) -> DataFrame:
    """Wide form: `by..., n, <name>...` with one column per named probability."""
    names = list(named_probs)
    long = exact_quantiles(df, value_col, [named_probs[k] for k in names], by)
    aggs = [F.first("n").alias("n")] + [
        F.first(F.when(F.col("p") == float(named_probs[k]), F.col("value")), ignorenulls=True).alias(k)
        for k in names
    ]
    return long.groupBy(*by).agg(*aggs)


def iqr_fences(
    df: DataFrame, value_col: str, k: float = 1.5, by: Sequence[str] = ()
) -> DataFrame:
    """`by..., n, q1, q3, lower_fence, upper_fence` of the non-null values."""
    q = quantile_columns(df, value_col, {"q1": 0.25, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - k * iqr).withColumn(
        "upper_fence", F.col("q3") + k * iqr
    )


def within(value: Column, lower: Column, upper: Column) -> Column:
    """Inside the closed fences; null values are outside."""
    return F.coalesce(value.between(lower, upper), F.lit(False))
