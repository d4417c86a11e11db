"""Incremental staging of raw listing rows with Structured Streaming.

Raw rows are read as a file stream with a declared schema and staged by the
same projection as the batch job. Progress lives in the checkpoint, and the
file sink commits each micro-batch once, so every raw row is staged exactly
once across batches and restarts, late rows included (staging needs no
event-time state, so nothing is dropped for lateness).

The deduplicating variant keeps the first landed row per URL forever. The table
that it writes is its memory, so it survives a new checkpoint too.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from domusflow.config import DEFAULT_RULES, ListingRules
from domusflow.plans import staging
from domusflow.sources.files import table_exists, write_run
from domusflow.sources.tables import RAW_LISTINGS_SCHEMA, STAGING_SCHEMA, conform

DEFAULT_TRIGGER = "5 minutes"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def read_raw_stream(spark: SparkSession, source: str, files: str = "*.parquet") -> DataFrame:
    """Raw listing files landing in the folder `source` (names matching
    `files`) as a stream, with the declared raw schema."""
    return spark.readStream.schema(RAW_LISTINGS_SCHEMA).option("pathGlobFilter", files).parquet(source)


def start_staging(
    spark: SparkSession,
    source: str,
    zone_rules: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = DEFAULT_TRIGGER,
    rules: ListingRules = DEFAULT_RULES,
    files: str = "*.parquet",
) -> StreamingQuery:
    """Stage raw rows as they land and append them to the staging table."""
    staged = staging.stage_listings(read_raw_stream(spark, source, files), zone_rules, rules)
    writer = staged.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def start_dedupe_staging(
    spark: SparkSession,
    source: str,
    zone_rules: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = DEFAULT_TRIGGER,
    rules: ListingRules = DEFAULT_RULES,
    files: str = "*.parquet",
) -> StreamingQuery:
    """Stage raw rows and keep only the first landed row per URL, forever;
    rows without a URL all pass through.

    Each micro-batch keeps the smallest id of every URL in it, less the URLs
    that other batches have written to `target`, and becomes one partition
    `run` of that table. A batch repeated after a stop replaces its partition.
    """
    staged = staging.stage_listings(read_raw_stream(spark, source, files), zone_rules, rules)
    # Batches are numbered from 0 for each checkpoint.
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"

    def add(batch: DataFrame, number: int) -> None:
        run = f"{stream}-{number}"
        new = staging.first_per_url(batch, ["id"])
        if table_exists(batch.sparkSession, target):
            written = batch.sparkSession.read.parquet(target).where((F.col("run") != run) & F.col("url").isNotNull())
            new = new.join(written.select("url"), "url", "left_anti")
        write_run(conform(new, STAGING_SCHEMA), target, run)

    writer = staged.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
