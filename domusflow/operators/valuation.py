"""Bulk valuation: scoring requests with a saved model, comparable listings
and the gaps between the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusflow.operators.regression import LinearModel


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request; re-sent requests are identical copies."""
    return requests.dropDuplicates([key])


def value_requests(
    requests: DataFrame, model: LinearModel, digits: int = 2, include_intercept: bool = True
) -> DataFrame:
    """Score every request: x'β rounded half-even, with flags telling whether
    each categorical value is a level the model knows. Unknown or missing
    levels score as the baseline; a missing numeric input gives no estimate.
    include_intercept=False reproduces scoring that leaves the constant out."""
    complete = F.lit(True)
    for c in model.numeric:
        complete = complete & F.col(c).isNotNull()
    flags = []
    for cat in model.categoricals:
        known = F.coalesce(F.col(cat.column).isin(list(model.levels[cat.column])), F.lit(False))
        flags.append(known.alias(f"{cat.prefix.rstrip('_')}_known"))
    return requests.select(
        "*", *flags, F.when(complete, F.bround(model.predict(include_intercept), digits)).alias("estimate")
    )


def _steps_up_to(steps: Column, area: Column, inclusive: bool) -> Column:
    """The last step of a sorted array whose area is at most `area` (or below
    it), found by halving; null if there is none."""

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        at = F.get(steps, middle)["area"]
        fits = (span["low"] < span["high"]) & ((at <= area) if inclusive else (at < area))
        return F.struct(F.when(fits, middle + 1).otherwise(span["low"]).alias("low"), F.when(fits, span["high"]).otherwise(F.least(middle, span["high"])).alias("high"))

    whole = F.struct(F.lit(0).alias("low"), F.size(steps).alias("high"))
    halvings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(steps) + 1)).cast("int"))
    return F.get(steps, F.aggregate(halvings, whole, halve, lambda span: span["low"] - 1))


def comparables(listings: DataFrame, requests: DataFrame, half_width: float = 5.0) -> DataFrame:
    """Per request: count and mean price of listings with the same tier and
    rooms and an area within ±half_width (inclusive).

    Listings become running totals over their sorted areas, one array for each
    tier and room count. The totals up to the upper end of a request's window,
    less those below its lower end, are its comparables: two look-ups, however
    many listings the window holds. The arrays, a step for each different area
    in square metres, are broadcast, so requests never move.
    """
    usable = listings.where("price is not null and tier is not null and rooms is not null and area is not null and not isnan(area)")
    # Exact sums, since large running totals are subtracted.
    cells = usable.groupBy("tier", "rooms", "area").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(20,4)")).alias("total"))
    upto = Window.partitionBy("tier", "rooms").orderBy("area")
    running = cells.select("tier", "rooms", F.struct("area", F.sum("n").over(upto).alias("n"), F.sum("total").over(upto).alias("total")).alias("step"))
    steps = running.groupBy(F.col("tier").alias("_tier"), F.col("rooms").alias("_rooms")).agg(F.array_sort(F.collect_list("step")).alias("_steps"))

    asked = requests.select("request_id", "tier", "rooms", F.col("area").cast("double").alias("area"))
    met = asked.join(F.broadcast(steps), (F.col("tier") == F.col("_tier")) & (F.col("rooms") == F.col("_rooms")), "left")
    ends = met.select("request_id", _steps_up_to(F.col("_steps"), F.col("area") + half_width, True).alias("_in"), _steps_up_to(F.col("_steps"), F.col("area") - half_width, False).alias("_below"))
    between = lambda name: F.coalesce(F.col("_in")[name], F.lit(0)) - F.coalesce(F.col("_below")[name], F.lit(0))
    found = ends.select("request_id", between("n").cast("bigint").alias("comparables"), between("total").cast("double").alias("_total"))
    return found.select("request_id", "comparables", F.when(F.col("comparables") > 0, F.try_divide("_total", "comparables")).alias("mean_price"))


def valuation_gaps(valued: DataFrame, comps: DataFrame) -> DataFrame:
    """Absolute and percentage gap between estimate and comparable mean."""
    joined = valued.select("request_id", "estimate").join(
        comps.select("request_id", F.col("mean_price").alias("comparable_mean")), "request_id", "left"
    )
    gap = F.abs(F.col("estimate") - F.col("comparable_mean"))
    return joined.select(
        "request_id", "estimate", "comparable_mean", gap.alias("abs_gap"),
        F.when(F.col("comparable_mean") != 0, F.try_divide(100 * gap, F.col("comparable_mean"))).alias("pct_gap"),
    )


def asking_ratio(price: Column, estimate: Column, margin: float = 0.2) -> tuple[Column, Column]:
    """price / estimate, and whether that is 1 + margin or more. Both are null
    for a missing price (null or NaN) or an estimate that isn't positive."""
    ok = price.isNotNull() & ~F.isnan(price) & (estimate > 0)
    return F.when(ok, F.try_divide(price, estimate)), F.when(ok, price >= (1 + margin) * estimate)


def flag_overpriced(valued: DataFrame, margin: float = 0.2) -> DataFrame:
    """Asking price at least (1 + margin) times the estimate."""
    ratio, overpriced = asking_ratio(F.col("asking_price"), F.col("estimate"), margin)
    return valued.select("request_id", "asking_price", "estimate", ratio.alias("ratio"), overpriced.alias("overpriced"))
