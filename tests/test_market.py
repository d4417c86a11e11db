"""Market jobs against brute force over whole tables."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest

from domusflow.operators import inference, profiling, regression
from domusflow.plans import analysis_jobs, listing_jobs, market_jobs, staging
from pyspark.sql import functions as F


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(folder):
    raw = pd.read_parquet(f"{folder}/raw_listings.parquet")
    return raw.sort_values(["scraped_at", "id"], kind="stable")


def test_listing_lifetime(spark, folder, raw):
    got = market_jobs.listing_lifetime(spark, folder).toPandas().set_index("url")
    seen = raw[raw.url.notna()].groupby("url").scraped_at.agg(["min", "max"])
    assert len(got) == len(seen)
    got = got.loc[seen.index]
    assert np.allclose(got.days, (seen["max"] - seen["min"]).dt.total_seconds() / 86400)
    assert (got.left_results == (raw.scraped_at.max() - seen["max"] > pd.Timedelta(days=7))).all()


def test_left_results_only_after_more_than_seven_days(spark, tmp_path):
    times = [("a", "2024-01-01 00:00:00"), ("b", "2024-01-01 00:00:00.000001"), (None, "2024-01-08 00:00:00.000001")]
    spark.createDataFrame(times, "url string, t string").selectExpr("url", "cast(t as timestamp) scraped_at").write.parquet(f"{tmp_path}/raw_listings.parquet")
    got = {r["url"]: r["left_results"] for r in market_jobs.listing_lifetime(spark, str(tmp_path)).collect()}
    assert got == {"a": True, "b": False}


def test_export_descriptions(spark, tmp_path):
    texts = ["Adăugat astăzi | ... | Garsonieră", "Promovat | x", "Apartament", "Azi", None, " azi", "Adăugat | a, \"b\"\nc"]
    want = ["Garsonieră", "Promovat | x", "partament", "", None, " azi", "a, \"b\"\nc"]
    spark.createDataFrame(list(enumerate(texts)), "id long, description_raw string").write.parquet(f"{tmp_path}/raw_listings.parquet")
    assert [r["description"] for r in market_jobs.export_descriptions(spark, str(tmp_path)).orderBy("id").collect()] == want


def test_listing_versions(spark, folder, raw):
    want = []
    for url, rows in raw[raw.url.notna()].groupby("url"):
        runs = []
        for r in rows.itertuples():
            digits = re.sub("[^0-9]", "", r.price_raw or "")
            state = (r.title_raw, float(digits) if digits else None)
            if not runs or runs[-1][0] != state:
                runs.append([state, r.scraped_at, r.description_raw, 0])
            runs[-1][2:] = [r.description_raw, runs[-1][3] + 1]
        ends = [r[1] for r in runs[1:]] + [None]
        want += [(url, k + 1, str(start), str(end), *state, text, n) for k, ((state, start, text, n), end) in enumerate(zip(runs, ends))]
    got = market_jobs.listing_versions(spark, folder)
    stamp = lambda c: F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("None"))
    got = got.withColumns({c: stamp(c) for c in ("valid_from", "valid_to")}).collect()
    plain = lambda rows: sorted((r[0], r[1], r[2][:19], r[3][:19], *r[4:]) for r in map(tuple, rows))
    assert plain(got) == plain(want)


def test_price_trend_by_zone(spark, folder):
    staged = staging.stage_listings(listing_jobs.raw(spark, folder), listing_jobs.rules_table(spark, folder)).toPandas()
    rows = staged[staged.url.notna() & (staged.zone != "gunoi")].sort_values(["scraped_at", "id"])
    rows["month"] = rows.scraped_at.dt.strftime("%Y-%m")
    kept = rows.groupby(["url", "month"]).tail(1)
    want = kept.groupby(["month", "zone"]).unit_price.agg(["size", "median"])
    got = market_jobs.price_trend_by_zone(spark, folder).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        size, median = want.loc[(str(r.month)[:7], r.zone)]
        assert r.listings == size and np.isclose(r.median_unit_price, median)
        before = (str(pd.Period(str(r.month)[:7]) - 1), r.zone)
        change = 100 * (median / want.loc[before, "median"] - 1) if before in want.index else np.nan
        assert np.isclose(r.change_pct, change, equal_nan=True)
    assert spark.table("monthly_listings").count() == len(kept)


def test_valuation_holdout(spark, folder):
    rows = pd.read_parquet(f"{folder}/analysis_listings.parquet").dropna(subset=["price", "area", "rooms", "tier", "age_band"])
    first = rows.groupby([c for c in rows if c != "id"], dropna=False).id.transform("min")
    held = first.map(lambda g: hashlib.md5(f"42:{g}".encode()).hexdigest()[0] in "012").to_numpy()
    dummies = pd.get_dummies(rows[["tier", "age_band"]].astype(str), drop_first=True).astype(float)
    x = np.column_stack([np.ones(len(rows)), rows.area.astype(float), rows.rooms.astype(float), dummies])
    y = rows.price.to_numpy(float)
    beta = np.linalg.lstsq(x[~held], y[~held], rcond=None)[0]
    got = market_jobs.valuation_holdout(spark, folder).toPandas().set_index("split")
    for split, own in (("test", held), ("train", ~held)):
        e = y[own] - x[own] @ beta
        assert got.n[split] == own.sum()
        assert np.allclose([got.mae[split], got.mse[split]], [np.abs(e).mean(), (e * e).mean()])


def test_appraise_market(spark, folder, raw):
    got = market_jobs.appraise_market(spark, folder).toPandas().set_index("url")
    staged = staging.stage_listings(listing_jobs.raw(spark, folder), listing_jobs.rules_table(spark, folder)).toPandas()
    latest = staged[staged.url.notna()].sort_values(["scraped_at", "id"]).groupby("url").tail(1).set_index("url")
    assert len(got) == len(latest) and (got.id == latest.id.loc[got.index]).all()
    model = regression.fit_ols(listing_jobs.clean_listings(spark, folder), "price", ["area", "rooms"], [analysis_jobs.TIER, analysis_jobs.AGE])
    weight = dict(zip(model.terms, model.beta))
    terms = {level: weight[c.term(level)] for c in model.categoricals for level in model.levels[c.column][1:]}
    for url, r in latest.head(300).iterrows():
        estimate = weight["const"] + weight["area"] * r.area + weight["rooms"] * r.rooms + terms.get(r.tier, 0) + terms.get(r.age_band, 0)
        assert np.isclose(got.estimate[url], estimate, atol=0.011, equal_nan=True)
        if estimate > 0:
            assert got.overpriced[url] == (r.price >= 1.2 * got.estimate[url])


def test_rows_for_columns_segments_and_listings_without_figures(spark, tmp_path):
    rows = [(k, 50_000.0 + 900 * k + 500 * (k % 3), 30.0 + k, 1 + k % 4, "z", None, "l", ("Accesibil/Rezidential", "Premium", "Standard/Urban")[k % 3] if k else "Periferie") for k in range(30)]
    df = spark.createDataFrame(rows, "id long, price double, area double, rooms int, zone string, age_band string, layout string, tier string")
    df = df.withColumn("unit_price", F.col("price") / F.col("area"))
    df.write.parquet(f"{tmp_path}/analysis_listings.parquet")
    assert tuple(profiling.describe_text(df, ["zone", "age_band"]).where("column_name = 'age_band'").first()) == ("age_band", 0, 0, None, None)
    pairs = inference.corr_matrix(df, ["price", "area"], {"All": F.lit(True), "none": F.lit(False)}).where("segment = 'none'").collect()
    assert [(r["n"], r["r"]) for r in pairs] == [(0, None)] * 4
    # The only listing of its tier decides that tier's coefficient alone.
    distances = analysis_jobs.cooks_distance(spark, str(tmp_path)).orderBy("rank").collect()
    assert [r["rank"] for r in distances] == list(range(1, 31)) and (distances[-1]["id"], distances[-1]["cooks_d"]) == (0, None)
