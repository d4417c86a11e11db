"""Session helpers: shared work folders and time-zone neutral formatting."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Intermediate tables and job outputs live there, so they survive the loss
    of any executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            sc = spark.sparkContext
            configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/domusflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise `df` as a Parquet table in the shared checkpoint folder
    and continue from it: later reads recompute nothing upstream, survive the
    loss of any executor, and get column pruning and filter pushdown."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def utc_month(spark: SparkSession, ts: Column) -> Column:
    """`YYYY-MM` of an instant in UTC, whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, zone), "yyyy-MM")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (regular expressions, HTML parsing) at
    least one task per core.

    A large table already scans as many splits as the cluster has cores and
    is returned unchanged, with no shuffle. Only an input of fewer splits
    than cores (a few large row groups) is spread round-robin first, which
    costs one small shuffle and buys the idle cores.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return df
    return df if splits >= cores else df.repartition(cores)
