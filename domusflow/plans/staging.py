"""Raw listing rows to typed staging rows.

`listing_features` is one projection over the raw table: every feature is a
JVM expression and the zone lookup a compiled `CASE` chain, so staging is a
single scan stage with no shuffle (an input of fewer splits than cores is
first spread over the cores). Filters that follow run in the same stage,
after the features are computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.config import DEFAULT_RULES, ListingRules
from domusflow.functions import prices, text
from domusflow.operators.zones import map_zones
from domusflow.session import cut_lineage, spread_for_cpu
from domusflow.sources.tables import STAGING_SCHEMA, conform


def listing_features(
    raw: DataFrame, zone_rules: DataFrame, rules: ListingRules = DEFAULT_RULES
) -> DataFrame:
    """Every raw row with its parsed features; nothing is dropped.

    The extracted features leave a one-element `inline` generator, so later
    filters on them (non-zero price and area, mapped zone) stay above it:
    without it the optimizer inlines each extraction into the pushed-down
    filter and evaluates every regular expression twice per row.
    """
    desc = F.col("description_raw")
    extracted = F.struct(
        F.col("id"),
        F.col("url"),
        F.col("scraped_at"),
        F.col("price_raw"),
        F.col("description_raw"),
        prices.price_digits(F.col("price_raw")).alias("price"),
        text.extract_area(desc).alias("area"),
        text.extract_rooms(desc).alias("rooms"),
        text.extract_year(desc, rules).alias("year_built"),
        text.extract_locality(desc, rules).alias("locality"),
    )
    feats = spread_for_cpu(raw).select(F.inline(F.array(extracted)))
    feats = map_zones(feats, "locality", zone_rules, rules)
    return feats.withColumn("unit_price", text.unit_price(F.col("price"), F.col("area"))).withColumn(
        "age_band", text.age_band(F.col("year_built"), rules)
    )


def has_price_and_area() -> F.Column:
    return F.coalesce(
        (F.col("price") != 0) & (F.col("area") != 0), F.lit(False)
    )


def stage_listings(
    raw: DataFrame, zone_rules: DataFrame, rules: ListingRules = DEFAULT_RULES
) -> DataFrame:
    """Typed staging rows for raw rows with a non-zero price and area.

    Outliers, missing years and unmapped zones (`gunoi`, tier `Periferie`)
    are kept; cleaning decides about them later.
    """
    feats = listing_features(raw, zone_rules, rules)
    return conform(feats.filter(has_price_and_area()), STAGING_SCHEMA)


def stage_with_counts(
    raw: DataFrame, zone_rules: DataFrame, rules: ListingRules = DEFAULT_RULES
):
    """Staging rows plus an observation of kept and skipped rows.

    The counts fill in when an action on the returned frame completes:
    `observation.get` then holds `{"kept": n, "skipped": m}`.
    """
    from pyspark.sql import Observation

    feats = listing_features(raw, zone_rules, rules)
    observation = Observation("staging_counts")
    keep = has_price_and_area()
    counted = feats.observe(
        observation,
        F.count_if(keep).alias("kept"),
        F.count_if(~keep).alias("skipped"),
    )
    return conform(counted.filter(keep), STAGING_SCHEMA), observation


def first_per_url(staged: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first row of each non-null URL by `order`; rows without a URL all
    pass through.

    One `min_by` aggregate of the whole row, keyed by the URL, or by the row's
    own id when the URL is missing: a single shuffle whose map-side partial
    aggregate reduces a URL repeated by every poll (a pinned listing may be a
    tenth of the table) to one row per task before it moves, so no task holds
    a whole URL group.
    """
    cols = [f.name for f in STAGING_SCHEMA.fields]
    key = F.struct(F.col("url"), F.when(F.col("url").isNull(), F.col("id")).alias("_own"))
    first = staged.groupBy(key.alias("_key")).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return conform(first.select("_row.*"), STAGING_SCHEMA)


def dedupe_staging(staged: DataFrame) -> DataFrame:
    """One row per non-null URL, the earliest scrape (then smallest id)."""
    return first_per_url(staged, ["scraped_at", "id"])


def impute_year_by_zone(staged: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Fill a missing year with the zone's mean year, rounded, and re-band it.

    The narrow (id, zone, year) projection is materialised once; zone means
    are one small aggregate (one row per zone, bounded by the rule table)
    joined back by broadcast.
    """
    rows = cut_lineage(staged.select("id", "zone", "year_built"))
    means = rows.groupBy("zone").agg(F.avg("year_built").alias("_mean_year"))
    out = rows.join(F.broadcast(means), "zone", "left")
    year = F.coalesce(F.col("year_built"), F.round("_mean_year").cast("int"))
    return out.select(
        "id",
        "zone",
        year.alias("year_built"),
        (F.col("year_built").isNull() & F.col("_mean_year").isNotNull()).alias("imputed"),
        text.age_band(year, rules).alias("age_band"),
    )
