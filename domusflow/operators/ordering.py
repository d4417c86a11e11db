"""Row order: first, last and random rows, and distributed global ranks.

Spark keeps no row order, so each function takes the order column. A global
rank never uses a window without partitions (which would pull every row
into one task): one distributed sort numbers the rows of each range where they
lie, and only one row per range (its size, or its first and last value) meets
on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusflow.session import cut_lineage


def first_rows(df: DataFrame, n: int, order: Sequence[str] = ("id",)) -> DataFrame:
    """The first n rows by `order` (a top-k: partial per task, merged once)."""
    return df.orderBy(*order).limit(n)


def last_rows(df: DataFrame, n: int, order: str = "id", position: str = "position") -> DataFrame:
    """The last n rows by `order`, numbered 1..n in ascending order."""
    tail = df.orderBy(F.col(order).desc()).limit(n)
    w = Window.orderBy(order)
    # At most n rows remain, so the final numbering window is tiny.
    return tail.select(F.row_number().over(w).alias(position), *df.columns)


def random_rows(df: DataFrame, n: int, seed: int, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely, repeatable per seed.

    Rows are ordered by a seeded 64-bit hash of their key and the first n
    kept: the choice depends only on the keys, not on partitioning.
    """
    score = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.withColumn("_score", score).orderBy("_score", key).limit(n).drop("_score")


def by_ranges(df: DataFrame, order: Sequence[str | Column], ranges: int | None = None) -> DataFrame:
    """The rows sorted over the whole table: each partition holds one range of
    `order` and is sorted inside."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spread = df.repartitionByRange(ranges, *cols) if ranges else df.repartitionByRange(*cols)
    return spread.sortWithinPartitions(*cols)


def numbered(df: DataFrame, order: Sequence[str | Column], name: str = "rank", ranges: int | None = None) -> DataFrame:
    """Add each row's 1-based position in `order` over the whole table.

    One sort: every range numbers its own rows, and the sizes of the ranges
    say where each begins. Rows that are equal in `order` share a range, in no
    fixed order among themselves.
    """
    # A range's number and the place in it, in one 64-bit value.
    placed = cut_lineage(by_ranges(df, order, ranges).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    number = F.shiftrightunsigned("_at", 33)
    sizes = sorted(map(tuple, placed.groupBy(number.alias("range")).count().collect()))
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    # One row per range: a broadcast side of proven size.
    starts = df.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "_range long, _before long")
    joined = placed.join(F.broadcast(starts), number == F.col("_range"))
    position = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return joined.withColumn(name, position).drop("_at", "_range", "_before")


def global_row_number(
    df: DataFrame,
    order_col: str,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    name: str = "rank",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each `by` group in `order_col` order.

    Rows with a null order value are dropped; ties are ordered by `tiebreak`.
    A group may span many ranges: its rows are numbered over the whole table,
    less the rows before the group's first.
    """
    by = list(by)
    ranked = numbered(df.filter(F.col(order_col).isNotNull()), [*by, order_col, *tiebreak], name, ranges)
    if not by:
        return ranked
    first = ranked.groupBy(*[F.col(c).alias(f"_g{j}") for j, c in enumerate(by)]).agg((F.min(name) - 1).alias("_first"))
    own = [ranked[c].eqNullSafe(first[f"_g{j}"]) for j, c in enumerate(by)]
    return ranked.join(first, own).withColumn(name, F.col(name) - F.col("_first")).select(ranked.columns)


def squared_steps(df: DataFrame, order: Sequence[str], value: str, ranges: int | None = None) -> tuple[int, float, float]:
    """How many values there are, the sum of the squared steps from each to the
    next in `order`, and the sum of their squares. Null values are left out.

    The table is sorted once. Each range hands on its first and last value, so
    the steps between ranges are added from one row per range.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first, last, steps, squares = 0, None, None, 0.0, 0.0
        for batch in batches:
            x = batch.column(0).to_numpy(zero_copy_only=False)
            if len(x):
                carried = np.diff(x, prepend=x[0] if last is None else last)
                n, steps, squares = n + len(x), steps + float(carried @ carried), squares + float(x @ x)
                first, last = x[0] if first is None else first, x[-1]
        if n:
            yield pa.RecordBatch.from_pydict({"first": [first], "last": [last], "n": [n], "steps": [steps], "squares": [squares]})

    values = df.select(F.col(value).cast("double").alias("_value"), *order).filter(F.col("_value").isNotNull())
    ordered = by_ranges(values, order, ranges).select("_value")
    parts = ordered.mapInArrow(summary, "first double, last double, n long, steps double, squares double").collect()
    between = sum((b["first"] - a["last"]) ** 2 for a, b in zip(parts, parts[1:]))
    return sum(p["n"] for p in parts), between + sum(p["steps"] for p in parts), sum(p["squares"] for p in parts)
