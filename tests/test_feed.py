"""Feed-health jobs against pandas brute force over whole tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from domusflow.plans import feed_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_late_landings(spark, folder, monkeypatch):
    monkeypatch.setattr(feed_jobs, "ROWS_PER_RANGE", 700)
    got = feed_jobs.late_landings(spark, folder).toPandas().set_index("id").sort_index()
    raw = pd.read_parquet(f"{folder}/raw_listings.parquet").sort_values("id")
    ts = np.array([t.timestamp() for t in raw.scraped_at])
    prior = np.concatenate([[-np.inf], np.maximum.accumulate(ts)[:-1]])
    late = prior - ts
    want = pd.Series(late, index=raw.id.to_numpy())
    want = want[want > 0]
    assert list(got.index) == list(want.index)
    assert np.allclose(got.lateness_seconds.to_numpy(), want.to_numpy(), atol=1e-3)


def test_listing_price_history(spark, folder):
    got = feed_jobs.listing_price_history(spark, folder).toPandas().set_index("url")
    raw = pd.read_parquet(f"{folder}/raw_listings.parquet")
    raw = raw[raw.url.notna()].copy()
    raw["price"] = pd.to_numeric(raw.price_raw.str.findall(r"\d").str.join(""), errors="coerce")
    for url, grp in raw.groupby("url"):
        row = got.loc[url]
        g = grp.sort_values(["scraped_at", "id"])
        priced = g[g.price.notna()]
        assert row.sightings == len(g)
        if len(priced):
            assert row.first_price == priced.price.iloc[0] and row.last_price == priced.price.iloc[-1]
            assert row.price_cut == (priced.price.iloc[-1] < priced.price.iloc[0])
        else:
            assert pd.isna(row.first_price)


def test_crawl_health_counts(spark, folder):
    got = feed_jobs.crawl_health(spark, folder).toPandas().set_index("crawl_id")
    pages = pd.read_parquet(f"{folder}/result_pages.parquet")
    for crawl, grp in pages.groupby("crawl_id"):
        row = got.loc[crawl]
        assert row.pages == len(grp) and row.ok_pages == (grp.status == 200).sum()
        assert row.refused_pages == grp.status.isin([403, 429]).sum()
