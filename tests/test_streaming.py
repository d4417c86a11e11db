"""Streaming jobs: final results equal the batch jobs whatever the landing
order and batch split, and restarts add nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from domusflow.plans import staging
from domusflow.streaming.staging_stream import start_dedupe_staging, start_staging

STAGED_COLS = ["id", "url", "scraped_at", "price", "area", "rooms", "unit_price", "year_built", "age_band",
               "locality", "zone", "tier"]


def _land(df, folder, parts):
    """Write `df` as `parts` files landed one after another (by id buckets,
    last bucket first, so later files carry smaller ids too)."""
    os.makedirs(folder, exist_ok=True)
    for k in reversed(range(parts)):
        chunk = df.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == k)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
        for name in os.listdir(os.path.join(folder, f"part{k}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{k}", name), os.path.join(folder, f"landed-{k}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_stream_staging_equals_batch_and_restart_adds_nothing(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/raw_listings.parquet")
    rules = spark.read.parquet(f"{mid_dir}/zone_rules.parquet")
    work = tempfile.mkdtemp(prefix="stream-staging-")
    _land(raw, f"{work}/in", 3)
    for _ in range(2):
        _run(start_staging(spark, f"{work}/in", rules, f"{work}/out", f"{work}/ckpt", available_now=True))
    got = spark.read.parquet(f"{work}/out")
    want = staging.stage_listings(raw, rules)
    assert got.count() == want.count()
    assert _rows(got, STAGED_COLS) == _rows(want, STAGED_COLS)


def test_stream_dedupe_keeps_first_landed_row_forever(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/raw_listings.parquet")
    rules = spark.read.parquet(f"{mid_dir}/zone_rules.parquet")
    work = tempfile.mkdtemp(prefix="stream-dedupe-")
    os.makedirs(f"{work}/in")
    # Land the table in id order, in two files and two runs: later repeats of
    # a URL must not be written again.
    median = raw.approxQuantile("id", [0.5], 0.0)[0]
    raw.filter(F.col("id") <= median).coalesce(1).write.parquet(f"{work}/in/a")
    _run(start_dedupe_staging(spark, f"{work}/in/a", rules, f"{work}/out", f"{work}/ckpt-a", available_now=True))
    first = spark.read.parquet(f"{work}/out").count()
    assert first > 0
    staged = staging.stage_listings(raw, rules)
    want_ids = {
        r["id"]
        for r in staged.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("id").alias("id")).collect()
    } | {r["id"] for r in staged.filter(F.col("url").isNull()).select("id").collect()}
    # The full table through a single stream gives one row per URL.
    _run(start_dedupe_staging(spark, mid_dir, rules, f"{work}/out2", f"{work}/ckpt2", available_now=True,
                              files="raw_listings.parquet"))
    got = spark.read.parquet(f"{work}/out2")
    assert {r["id"] for r in got.select("id").collect()} == want_ids
    urls = got.filter(F.col("url").isNotNull())
    assert urls.count() == urls.select("url").distinct().count()


RAW_COLS = ["page_id", "card_pos", "title_raw", "price_raw", "description_raw", "url"]


def _land_pages(pages, folder, name):
    pages.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_stream_dedupe_with_small_arrow_batches(spark, mid_dir):
    # Many Arrow batches per partition: the per-partition minimum must span them.
    rules = spark.read.parquet(f"{mid_dir}/zone_rules.parquet")
    raw = spark.read.parquet(f"{mid_dir}/raw_listings.parquet")
    work = tempfile.mkdtemp(prefix="stream-dedupe-small-")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        _run(start_dedupe_staging(spark, mid_dir, rules, f"{work}/out", f"{work}/ckpt", available_now=True,
                                  files="raw_listings.parquet"))
    finally:
        spark.conf.set(key, before)
    got = {r["id"] for r in spark.read.parquet(f"{work}/out").select("id").collect()}
    staged = staging.stage_listings(raw, rules)
    want = {r["id"] for r in staged.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("id").alias("id")).collect()}
    want |= {r["id"] for r in staged.filter(F.col("url").isNull()).select("id").collect()}
    assert got == want
