"""Empty, one-row and constant inputs: results stay defined, nothing raises."""

from __future__ import annotations

import pytest

from domusflow.operators import inference, normality, profiling, regression
from domusflow.operators.outliers import iqr_outliers_of
from domusflow.operators.quantiles import exact_quantiles

SCHEMA = "id long, price double, area double, rooms int, unit_price double, zone string, age_band string, layout string, tier string"


@pytest.fixture(params=["empty", "one", "constant"])
def frame(spark, request):
    rows = {
        "empty": [],
        "one": [(1, 90000.0, 50.0, 2, 1800.0, "Z", "Nou (Post-2000)", "Decomandat", "Premium")],
        "constant": [(i, 90000.0, 50.0, 2, 1800.0, "Z", "Nou (Post-2000)", "Decomandat", "Premium") for i in range(6)],
    }[request.param]
    return spark.createDataFrame(rows, SCHEMA)


def test_profiles_and_tests_survive(frame):
    profiling.describe_numeric(frame, ["price", "area"]).collect()
    profiling.describe_text(frame, ["zone"]).collect()
    profiling.histogram(frame, "price").collect()
    profiling.box_stats(frame, "unit_price", "tier").collect()
    profiling.crosstab_margins(frame, "tier", "age_band").collect()
    profiling.segment_stats(frame, "unit_price", "tier").collect()
    inference.chi_square(frame, "tier", "age_band", "t").collect()
    inference.anova(frame, "unit_price", "tier").collect()
    inference.welch(frame, "unit_price", "tier", "Premium", "Periferie", "w").collect()
    inference.corr_test(frame, [("price", "area")]).collect()
    inference.mean_interval(frame, "unit_price", "tier").collect()
    normality.jarque_bera(frame, "price").collect()
    normality.omnibus(frame, "price").collect()
    normality.shapiro_wilk(frame, "price").collect()
    normality.qq_points(frame, "price").collect()
    exact_quantiles(frame, "price", [0.25, 0.5]).collect()
    iqr_outliers_of(frame, "price").collect()
    regression.simple_fit(frame, frame["price"], frame["area"]).collect()


def test_constant_histogram_puts_everything_in_bin_one(spark, frame):
    rows = {r["bin"]: r["listings"] for r in profiling.histogram(frame, "price").collect()}
    n = frame.count()
    assert sum(rows.values()) == n
    if n:
        assert rows[1] == n


def test_singular_design_is_an_error(frame):
    if frame.count() == 0:
        with pytest.raises(ValueError):
            regression.fit_ols(frame, "price", ["area", "rooms"])
    else:
        with pytest.raises(ValueError):
            regression.fit_ols(frame, "price", ["area", "rooms"])
