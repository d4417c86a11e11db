"""Distributed building blocks against brute force: exact quantiles, global
ranks, sampling, comparables, CSV hand-over."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from domusflow.operators import ordering, valuation
from domusflow.operators.quantiles import exact_quantiles, ordered_bits
from domusflow.sources.tables import RAW_LISTINGS_SCHEMA


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=400),
)
def test_exact_quantiles_match_numpy(spark, values):
    groups = [i % 3 for i in range(len(values))]
    df = spark.createDataFrame(list(zip(groups, [float(v) for v in values])), "g int, x double")
    got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0], by=["g"]).collect()
    assert len(got) == 5 * len(set(groups))
    arr, grp = np.array(values, float), np.array(groups)
    for r in got:
        assert r["value"] == pytest.approx(np.quantile(arr[grp == r["g"]], r["p"]), abs=1e-9)


# Zeros, neighbours of powers of two, the smallest and largest doubles.
EDGES = [0.0, 1.0, 2.0, 3.0, 0.1, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, 1e-310, 1e22, float("inf")]
EDGES += [float(np.nextafter(x, y)) for x in (1.0, 2.0, 8.0, 2.0**52, 2.0**-500) for y in (0, np.inf)]


def test_ordered_bits_are_those_of_the_double(spark):
    values = EDGES + [-x for x in EDGES] + np.random.default_rng(1).lognormal(0, 50, 2000).tolist()
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for r in frame.select("v", ordered_bits(F.col("v")).alias("b")).collect():
        assert r["b"] == int(np.abs(np.float64(r["v"])).view(np.int64)) * (-1 if r["v"] < 0 else 1), r


def test_quantiles_of_a_whole_table_to_the_last_digit(spark):
    values = np.random.default_rng(6).lognormal(11, 0.7, 5000)
    frame = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double").repartition(5)
    ranks = [k / 4999 for k in (0, 1, 1234, 2500, 4998, 4999)]
    got = {r["p"]: r["value"] for r in exact_quantiles(frame, "v", ranks).collect()}
    assert [got[p] for p in ranks] == pytest.approx(np.sort(values)[[0, 1, 1234, 2500, 4998, 4999]], rel=1e-12)
    assert exact_quantiles(frame, "v", [0.5]).first()["value"] == np.median(values)


def test_global_row_number_over_many_ranges(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 200, 3000)
    df = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(vals)], "id long, v double").repartition(7)
    ranked = ordering.global_row_number(df, "v", tiebreak=["id"], name="r", ranges=20).toPandas()
    want = pd.DataFrame({"id": range(3000), "v": vals}).sort_values(["v", "id"]).id.tolist()
    assert ranked.sort_values("r").id.tolist() == want
    assert ranked.r.tolist() and sorted(ranked.r) == list(range(1, 3001))


def test_row_numbers_within_groups_that_span_ranges(spark):
    rng = np.random.default_rng(5)
    rows = [(None if g == 2 else int(g), int(v), i) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 900), rng.integers(0, 50, 900)))]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(5)
    ranked = ordering.global_row_number(df, "v", by=["g"], tiebreak=["id"], name="r", ranges=7)
    assert ranked.columns == ["g", "v", "id", "r"]
    for group in (0, 1, None):
        own = sorted((v, i) for g, v, i in rows if g == group)
        got = [(r["v"], r["id"]) for r in ranked.collect() if r["g"] == group]
        places = [r["r"] for r in ranked.collect() if r["g"] == group]
        assert sorted(places) == list(range(1, len(own) + 1)) and [x for _, x in sorted(zip(places, got))] == own


@pytest.mark.parametrize("ranges", [1, 9, 64])
def test_squared_steps_carry_over_between_ranges(spark, ranges):
    values = np.random.default_rng(4).normal(size=500)
    rows = [(i, float(v)) for i, v in enumerate(values)] + [(1000, None)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(6)
    n, steps, squares = ordering.squared_steps(df, ["id"], "v", ranges=ranges)
    assert n == 500 and np.allclose([steps, squares], [np.sum(np.diff(values) ** 2), values @ values])
    assert ordering.squared_steps(df.limit(0), ["id"], "v") == (0, 0, 0)


def test_random_rows_do_not_depend_on_partitioning(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/raw_listings.parquet")
    a = {r["id"] for r in ordering.random_rows(raw, 5, 7).collect()}
    b = {r["id"] for r in ordering.random_rows(raw.repartition(13), 5, 7).collect()}
    c = {r["id"] for r in ordering.random_rows(raw, 5, 8).collect()}
    assert len(a) == 5 and a == b and a != c


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_comparables_against_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    listings = spark.read.parquet(f"{folder}/analysis_listings.parquet")
    reqs = valuation.distinct_requests(spark.read.parquet(f"{folder}/valuation_requests.parquet"))
    got = {r["request_id"]: r for r in valuation.comparables(listings, reqs).collect()}
    lp = listings.toPandas().dropna(subset=["price", "tier", "rooms", "area"])
    for r in reqs.toPandas().itertuples():
        if pd.isna(r.tier) or pd.isna(r.rooms) or pd.isna(r.area):
            m = lp.iloc[0:0]
        else:
            m = lp[(lp.tier == r.tier) & (lp.rooms == r.rooms) & (lp.area >= r.area - 5) & (lp.area <= r.area + 5)]
        g = got[r.request_id]
        assert g["comparables"] == len(m)
        if len(m):
            assert g["mean_price"] == pytest.approx(m.price.mean(), rel=1e-9)
        else:
            assert g["mean_price"] is None


def test_overpriced_requests_and_gaps_to_comparables(spark):
    rows = [(1, 120.0, 100.0), (2, 119.0, 100.0), (3, None, 100.0), (4, float("nan"), 100.0), (5, 50.0, 0.0), (6, 50.0, None)]
    valued = spark.createDataFrame(rows, "request_id int, asking_price double, estimate double")
    flags = {r["request_id"]: (r["ratio"], r["overpriced"]) for r in valuation.flag_overpriced(valued).collect()}
    assert flags == {1: (1.2, True), 2: (1.19, False)} | {k: (None, None) for k in (3, 4, 5, 6)}
    comparables = spark.createDataFrame([(1, 3, 80.0), (2, 0, None), (5, 1, 50.0)], "request_id int, comparables long, mean_price double")
    gaps = {r["request_id"]: (r["abs_gap"], r["pct_gap"]) for r in valuation.valuation_gaps(valued, comparables).collect()}
    assert gaps == {1: (20.0, 25.0), 5: (50.0, 100.0)} | {k: (None, None) for k in (2, 3, 4, 6)}


def test_profile_counts_nulls_and_not_a_number(spark):
    from domusflow.operators import profiling

    frame = spark.createDataFrame([(1, None, float("nan")), (2, "a", 1.0), (3, "", None)], "id int, `a b` string, v double")
    assert [tuple(r) for r in profiling.table_profile(frame).collect()] == [(1, "id", "int", 3, 3), (2, "a b", "string", 3, 2), (3, "v", "double", 3, 2)]
    assert [tuple(r) for r in profiling.null_counts(frame).collect()] == [("id", 0), ("a b", 1), ("v", 2)]


def test_staging_counts_what_it_keeps_and_skips(spark):
    from domusflow.plans import staging

    # Made-up cards: one whole, one without a price, one at no price, one without an area.
    cards = [("85 000 €", "2 camere | 50 mp"), ("N/A", "50 mp"), ("0 €", "50 mp"), ("90 000 €", "garsoniera")]
    raw = spark.createDataFrame([(k, None, p, d, None, None) for k, (p, d) in enumerate(cards)], RAW_LISTINGS_SCHEMA)
    rules = spark.createDataFrame([], "priority int, zone string, tier string, keyword string")
    staged, counts = staging.stage_with_counts(raw, rules)
    assert [(r["id"], r["price"], r["area"]) for r in staged.collect()] == [(0, 85000, 50)]
    assert counts.get == {"kept": 1, "skipped": 3}


def test_histogram_with_explicit_edges(spark):
    from domusflow.operators.profiling import histogram_edges

    df = spark.createDataFrame([(v,) for v in [0.0, 10.0, 10.5, 20.0, 25.0, 30.0, 31.0]], "price double")
    right = {r["bin"]: r["listings"] for r in histogram_edges(df, "price", [0, 10, 20, 30]).collect()}
    assert right == {1: 2, 2: 2, 3: 2}
    left = {r["bin"]: r["listings"] for r in histogram_edges(df, "price", [0, 10, 20, 30], closed="left").collect()}
    assert left == {1: 1, 2: 2, 3: 3}


def test_overall_box_stats_and_scoring_without_constant(spark, mid_dir):
    import numpy as np

    from domusflow.operators import profiling, regression
    from domusflow.plans import analysis_jobs as A

    table = A.analysis(spark, mid_dir)
    row = profiling.box_stats(table, "unit_price").first()
    x = table.select("unit_price").dropna().toPandas().unit_price.to_numpy()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    assert row["q1"] == pytest.approx(q1) and row["outliers"] == int(((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum())
    model = regression.fit_ols(table, "price", ["area", "rooms"], [A.TIER])
    req = spark.createDataFrame([(1, 50.0, 2, "Premium")], "request_id long, area double, rooms int, tier string")
    with_c = valuation.value_requests(req, model).first()["estimate"]
    without = valuation.value_requests(req, model, include_intercept=False).first()["estimate"]
    assert with_c - without == pytest.approx(round(model.beta[0], 2), abs=0.02)


def test_command_line_runner_writes_a_job_result(spark, small_dir, tmp_path):
    from domusflow.__main__ import main

    out = str(tmp_path / "zone_share")
    main(["plans.analysis_jobs.zone_share", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["zone", "listings", "proportion", "percent"] and written.count() > 0
