"""Raw-listing jobs against their result SQL, on two table folders."""

from __future__ import annotations

import os

import pytest

from domusflow.plans import listing_jobs as L
from tests.frames import assert_same

CASES = {
    "stage_listings": (L.stage_listings, L.STAGE_LISTINGS_SQL, ["id"]),
    "dedupe_staging": (L.dedupe_staging, L.DEDUPE_STAGING_SQL, ["id"]),
    "impute_year_by_zone": (L.impute_year_by_zone, L.IMPUTE_YEAR_BY_ZONE_SQL, ["id"]),
    "zone_price_ranking": (L.zone_price_ranking, L.ZONE_PRICE_RANKING_SQL, ["zone"]),
    "locality_counts": (L.locality_counts, L.LOCALITY_COUNTS_SQL, ["locality"]),
    "zone_mapping_counts": (L.zone_mapping_counts, L.ZONE_MAPPING_COUNTS_SQL, ["zone"]),
    "rare_localities": (L.rare_localities, L.RARE_LOCALITIES_SQL, None),
    "layout_shares": (L.layout_shares, L.LAYOUT_SHARES_SQL, ["layout"]),
    "price_parser_comparison": (L.price_parser_comparison, L.PRICE_PARSER_COMPARISON_SQL, ["id"]),
    "year_collision_audit": (L.year_collision_audit, L.YEAR_COLLISION_AUDIT_SQL, ["id"]),
    "last_rows": (L.last_rows, L.LAST_ROWS_SQL, ["position"]),
    "csv_roundtrip": (L.csv_roundtrip, L.CSV_ROUNDTRIP_SQL, ["id"]),
    "clean_listings": (L.clean_listings, L.CLEAN_LISTINGS_SQL, ["id"]),
    "cleaning_funnel": (L.cleaning_funnel, L.CLEANING_FUNNEL_SQL, ["step"]),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, data_root, folder_name, name):
    job, sql, key = CASES[name]
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), folder, sql, key, rel=1e-9)
