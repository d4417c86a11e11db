"""Feed-health jobs: how listings evolve across polls, how crawls fare, and
how late rows land. They watch the raw feed that every other job reads.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusflow.functions.prices import price_digits
from domusflow.operators import pages as P
from domusflow.session import cut_lineage
from domusflow.sources.tables import read_table

ROWS_PER_RANGE = 1_000_000


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing URL: sightings, first and last poll, first and last asking
    price (digits reader), the extremes, and whether the price was cut.

    One grouping by URL with `min_by` / `max_by` partial aggregates: a listing
    pinned atop every poll collapses map-side before it moves.
    """
    raw = read_table(spark, tables_dir, "raw_listings").filter(F.col("url").isNotNull())
    rows = raw.select("url", "id", "scraped_at", price_digits(F.col("price_raw")).alias("price"))
    order = F.struct("scraped_at", "id")
    priced = F.when(F.col("price").isNotNull(), order)
    hist = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.min_by("price", priced).alias("first_price"),
        F.max_by("price", priced).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return hist.withColumn("price_cut", F.col("last_price") < F.col("first_price"))


def crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: pages fetched, successes, refusals (403/429), server errors,
    successful pages without cards, usable pages and their cards."""
    pages = read_table(spark, tables_dir, "result_pages")
    status = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == 200).alias("ok_pages"),
        F.count_if(F.col("status").isin(403, 429)).alias("refused_pages"),
        F.count_if(F.col("status") >= 500).alias("error_pages"),
    )
    table = P.usable_page_table(P.explode_cards(P.successful(pages)))
    usable = table.groupBy("crawl_id").agg(
        F.count_if(F.col("n_cards") == 0).alias("empty_pages"),
        F.count_if("usable").alias("usable_pages"),
        F.sum(F.when(F.col("usable"), F.col("n_cards")).otherwise(0)).cast("bigint").alias("usable_cards"),
    )
    out = status.join(usable, "crawl_id", "left")
    return out.select(
        "crawl_id", "pages", "ok_pages", "refused_pages", "error_pages",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("empty_pages", "usable_pages", "usable_cards")],
    )


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that landed after a row stamped later: `lateness_seconds` is
    how far the row's scrape time lies behind the latest scrape time of all
    rows landed before it (by id). The figure sizes streaming watermarks.

    The running maximum in landing order is distributed: rows are cut into id
    ranges, each range takes its own running maximum, and ranges add the
    maximum of all earlier ranges from a small per-range table.
    """
    raw = read_table(spark, tables_dir, "raw_listings").select("id", "scraped_at")
    stats = raw.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if not stats["n"]:
        return raw.select("id", "scraped_at", F.lit(None).cast("double").alias("lateness_seconds")).limit(0)
    ranges = max(1, math.ceil(stats["n"] / ROWS_PER_RANGE))
    width = (stats["hi"] - stats["lo"] + 1) / ranges
    bucketed = cut_lineage(
        raw.withColumn("_r", F.least(F.floor((F.col("id") - stats["lo"]) / width), F.lit(ranges - 1)).cast("int")),
        "late_landings",
    )
    # One row per range: the running maximum over ranges is a tiny window.
    per_range = bucketed.groupBy("_r").agg(F.max("scraped_at").alias("_rmax"))
    before = per_range.withColumn(
        "_prior", F.max("_rmax").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_r", "_prior")
    w = Window.partitionBy("_r").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_inside", F.max("scraped_at").over(w)).join(F.broadcast(before), "_r")
    latest = F.greatest(F.col("_inside"), F.col("_prior"))
    lateness = F.unix_micros(latest) / 1e6 - F.unix_micros(F.col("scraped_at")) / 1e6
    return within.select("id", "scraped_at", lateness.alias("lateness_seconds")).filter(F.col("lateness_seconds") > 0)
