"""Analysis-table jobs against their result SQL, on two table folders."""

from __future__ import annotations

import os

import pytest

from domusflow.plans import analysis_jobs as A
from tests.frames import assert_same

CASES = {
    "zone_share": (A.zone_share, A.ZONE_SHARE_SQL, ["zone"]),
    "zone_mean_price": (A.zone_mean_price, A.ZONE_MEAN_PRICE_SQL, ["zone"]),
    "duplicate_count": (A.duplicate_count, A.DUPLICATE_COUNT_SQL, None),
    "describe_numeric": (A.describe_numeric, A.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    "describe_text": (A.describe_text, A.DESCRIBE_TEXT_SQL, ["column_name"]),
    "segment_price_stats": (A.segment_price_stats, A.SEGMENT_PRICE_STATS_SQL, ["segment"]),
    "column_minima": (A.column_minima, A.COLUMN_MINIMA_SQL, None),
    "crosstab_counts": (A.crosstab_counts, A.CROSSTAB_COUNTS_SQL, ["tier", "layout"]),
    "crosstab_margins": (A.crosstab_margins, A.CROSSTAB_MARGINS_SQL, ["tier", "age_band"]),
    "crosstab_row_percent": (A.crosstab_row_percent, A.CROSSTAB_ROW_PERCENT_SQL, ["tier", "age_band"]),
    "price_histogram": (A.price_histogram, A.PRICE_HISTOGRAM_SQL, ["bin"]),
    "box_stats": (A.box_stats, A.BOX_STATS_SQL, ["tier"]),
    "area_price_cells": (A.area_price_cells, A.AREA_PRICE_CELLS_SQL, ["rooms", "area_from", "price_from"]),
    "cheapest_listings": (A.cheapest_listings, A.CHEAPEST_LISTINGS_SQL, ["position"]),
    "budget_area_by_zone": (A.budget_area_by_zone, A.BUDGET_AREA_BY_ZONE_SQL, ["zone"]),
    "iqr_outliers": (A.iqr_outliers, A.IQR_OUTLIERS_SQL, ["id"]),
    "iqr_cascade": (A.iqr_cascade, A.IQR_CASCADE_SQL, ["id"]),
    "plausibility_violations": (A.plausibility_violations, A.PLAUSIBILITY_VIOLATIONS_SQL, ["id", "rule"]),
    "most_expensive_listings": (A.most_expensive_listings, A.MOST_EXPENSIVE_LISTINGS_SQL, ["id"]),
    "design_matrix": (A.design_matrix, A.DESIGN_MATRIX_SQL, ["id"]),
    "regression_by_tier": (A.regression_by_tier, A.REGRESSION_BY_TIER_SQL, ["tier"]),
    "loglog_regression": (A.loglog_regression, A.LOGLOG_REGRESSION_SQL, None),
    "correlation_matrix": (A.correlation_matrix, A.CORRELATION_MATRIX_SQL, ["segment", "x", "y"]),
    "association_strength": (A.association_strength, A.ASSOCIATION_STRENGTH_SQL, ["test"]),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, data_root, folder_name, name):
    job, sql, key = CASES[name]
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), folder, sql, key, rel=1e-7)
