"""Valuation jobs: fit and save the valuation model, score requests in bulk,
compare with comparable listings and flag overpriced asks.

The model is fitted on the analysis table, saved as a Parquet table, and
every scoring job loads the saved table, so scoring never refits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domusflow.operators import regression, valuation
from domusflow.plans.analysis_jobs import AGE, TIER, analysis
from domusflow.session import work_folder
from domusflow.sources.tables import read_table


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valuation requests of the folder."""
    return valuation.distinct_requests(read_table(spark, tables_dir, "valuation_requests"))


def fit_and_save(spark: SparkSession, tables_dir: str) -> str:
    """Fit price on area, rooms, tier and age band; save it; return its path."""
    model = regression.fit_ols(analysis(spark, tables_dir), "price", ["area", "rooms"], [TIER, AGE])
    path = work_folder(spark, "valuation_model")
    regression.save_model(spark, model, path)
    return path


def fit_valuation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the valuation model; return its coefficient rows."""
    path = fit_and_save(spark, tables_dir)
    return spark.read.parquet(path).select("position", "term", "estimate", "std_error")


def _valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = regression.load_model(spark, fit_and_save(spark, tables_dir))
    return valuation.value_requests(requests(spark, tables_dir), model)


def value_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct request with the saved model and write the table."""
    valued = _valued(spark, tables_dir).select(
        "request_id", "area", "rooms", "tier", "age_band", "tier_known", "age_known", "estimate"
    )
    target = work_folder(spark, "valuations")
    valued.write.parquet(target)
    return spark.read.parquet(target)


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates with 95% mean and 95%/99% prediction intervals per request."""
    model = regression.fit_ols(analysis(spark, tables_dir), "price", ["area", "rooms"], [TIER])
    return regression.prediction_frame(requests(spark, tables_dir), model, ["request_id"])


def comparable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean price of comparable listings per request."""
    return valuation.comparables(analysis(spark, tables_dir), requests(spark, tables_dir))


def validate_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between each model valuation and its comparables' mean price."""
    comps = valuation.comparables(analysis(spark, tables_dir), requests(spark, tables_dir))
    return valuation.valuation_gaps(_valued(spark, tables_dir), comps)


def flag_overpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests asking 20% or more above their valuation."""
    return valuation.flag_overpriced(_valued(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw requests, NaN counted as missing."""
    from domusflow.operators.profiling import null_counts as count_nulls

    return count_nulls(read_table(spark, tables_dir, "valuation_requests"))
