"""Plan shapes: pruned scans, pushed filters, no Python on the hot path and
no window over a whole table."""

from __future__ import annotations

from domusflow.plans import analysis_jobs as A
from domusflow.plans import staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_stays_in_the_jvm_and_prunes_the_scan(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/raw_listings.parquet")
    rules = spark.read.parquet(f"{mid_dir}/zone_rules.parquet")
    plan = _plan(staging.stage_listings(raw, rules))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "title_raw" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]
    # Each extraction runs once: the filter on the features sits above the
    # generator that computes them, so no filter repeats a regex.
    assert "Generate inline" in plan
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("regexp" in line for line in filters)


def test_analysis_filters_reach_the_scan(spark, mid_dir):
    plan = _plan(A.column_minima(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(rooms), EqualTo(rooms,2)]" in plan


def test_no_whole_table_window(spark, mid_dir):
    for job in (A.qq_points, A.durbin_watson, A.cooks_distance, A.describe_numeric, A.box_stats):
        plan = _plan(job(spark, mid_dir))
        for line in plan.splitlines():
            if "Window [" in line:
                # Every window has a partitioning: ranges, groups or brackets.
                assert "], [], [" not in line, line
