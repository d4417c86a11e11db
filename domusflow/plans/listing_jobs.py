"""Jobs over the raw listings table: staging, cleaning, feature audits and
table-level profiles.

Every job is a function of (spark, tables_dir) returning a DataFrame. Jobs
that the project runs for their output tables write them under a fresh
folder of the shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusflow.config import DEFAULT_RULES, ListingRules
from domusflow.functions import prices, text
from domusflow.operators import ordering, profiling
from domusflow.operators.outliers import iqr_cascade_steps, iqr_filter, rule_filter
from domusflow.plans import staging
from domusflow.session import cut_lineage, utc_month, work_folder
from domusflow.sources.files import append_table, read_csv, write_csv
from domusflow.sources.tables import ANALYSIS_SCHEMA, RAW_LISTINGS_SCHEMA, conform, read_table

log = logging.getLogger(__name__)


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listings table of the folder."""
    return read_table(spark, tables_dir, "raw_listings")


def rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone keyword rules of the folder."""
    return read_table(spark, tables_dir, "zone_rules")


def features(spark: SparkSession, tables_dir: str, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row with its extracted features."""
    return staging.listing_features(raw(spark, tables_dir), rules_table(spark, tables_dir), rules)


# ------------------------------------------------------------------ staging


def stage_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type raw rows into staging rows, append them to a staging table and
    log how many rows were kept and skipped."""
    staged, observation = staging.stage_with_counts(raw(spark, tables_dir), rules_table(spark, tables_dir))
    target = work_folder(spark, "staging_listings")
    append_table(staged, target)
    log.info("staging: %s", observation.get)
    return spark.read.parquet(target)


def dedupe_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows, one per listing URL (earliest scrape), URL-less rows kept."""
    return staging.dedupe_staging(staging.stage_listings(raw(spark, tables_dir), rules_table(spark, tables_dir)))


def impute_year_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with missing years filled from their zone's mean year."""
    return staging.impute_year_by_zone(staging.stage_listings(raw(spark, tables_dir), rules_table(spark, tables_dir)))


def zone_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and unit price per mapped zone, cheapest first, after one
    IQR filter on price over all mapped staging rows."""
    staged = staging.stage_listings(raw(spark, tables_dir), rules_table(spark, tables_dir))
    # Quartiles read their input twice (sketch, then exact ranks) and the
    # filter once more: extract the features once, into the checkpoint folder.
    mapped = cut_lineage(
        staged.filter(F.col("zone") != F.lit(DEFAULT_RULES.unmapped_zone)).select("zone", "price", "unit_price")
    )
    kept = iqr_filter(mapped, "price", DEFAULT_RULES.iqr_k)
    zones = kept.groupBy("zone").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("unit_price").alias("avg_unit_price"),
    )
    # One row per zone (bounded by the rule table): a global window is cheap.
    w = Window.orderBy("avg_price", "zone")
    return zones.select(F.row_number().over(w).alias("rank"), "zone", "listings", "avg_price", "avg_unit_price")


# ---------------------------------------------------------- feature audits


def locality_frequencies(feats: DataFrame) -> DataFrame:
    # The zone is a function of the locality, so grouping by both keeps one
    # row per locality.
    """Rows per extracted locality, with the zone it maps to."""
    return feats.groupBy("locality", "zone").agg(F.count(F.lit(1)).alias("listings"))


def locality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per extracted locality text over the raw table, with its zone."""
    return locality_frequencies(features(spark, tables_dir))


def zone_mapping_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localities and listings per zone, from the locality frequencies; both
    frequency tables are written as CSV with a header."""
    from pyspark.sql import types as T

    loc = cut_lineage(locality_frequencies(features(spark, tables_dir)))
    zones = loc.groupBy("zone").agg(
        F.count(F.lit(1)).alias("localities"), F.sum("listings").cast("bigint").alias("listings")
    )
    folder = work_folder(spark, "zone_mapping_counts")
    write_csv(loc, f"{folder}/localities")
    write_csv(zones, f"{folder}/zones")
    schema = T.StructType(
        [
            T.StructField("zone", T.StringType()),
            T.StructField("localities", T.LongType()),
            T.StructField("listings", T.LongType()),
        ]
    )
    return read_csv(spark, f"{folder}/zones", schema, null_value="")


def rare_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many locality texts occur in fewer than five rows."""
    feats = raw(spark, tables_dir).select(text.extract_locality(F.col("description_raw")).alias("locality"))
    return profiling.rare_levels(feats, "locality", 5)


def layout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage per floor-plan layout."""
    layouts = raw(spark, tables_dir).select(text.classify_layout(F.col("description_raw")).alias("layout"))
    counts = layouts.groupBy("layout").agg(F.count(F.lit(1)).alias("listings"))
    total = counts.agg(F.sum("listings").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "layout", "listings", profiling.round_half_even(F.try_divide(100.0 * F.col("listings"), F.col("_total")), 2).alias("percent")
    )


def price_parser_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three price readers side by side on every raw price text."""
    p = F.col("price_raw")
    out = raw(spark, tables_dir).select(
        "id",
        "price_raw",
        prices.price_digits(p).alias("price_digits"),
        prices.price_simple(p).alias("price_simple"),
        prices.price_localized(p).alias("price_localized"),
    )
    agree = (F.col("price_digits") == F.col("price_simple")) & (F.col("price_simple") == F.col("price_localized"))
    return out.withColumn("agree", F.coalesce(agree, F.lit(False)))


def year_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose year was read from the card's unit price."""
    d = F.col("description_raw")
    return raw(spark, tables_dir).select(
        "id",
        text.extract_year(d).alias("year_built"),
        text.unit_price_digits(d).try_cast("int").alias("card_unit_price"),
        text.year_from_unit_price(d).alias("from_unit_price"),
    )


def strict_feature_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area, rooms, year and layout under the strict rules."""
    d = F.col("description_raw")
    return raw(spark, tables_dir).select(
        "id",
        text.strict_area(d).alias("area"),
        text.extract_rooms(d).alias("rooms"),
        text.strict_year(d).alias("year_built"),
        text.strict_layout(d).alias("layout"),
    )


# ----------------------------------------------------------- table profiles


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, position, row count and non-null count of each raw column."""
    return profiling.table_profile(raw(spark, tables_dir))


def last_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last five raw rows in landing order."""
    return ordering.last_rows(raw(spark, tables_dir), 5, "id")


def random_sample_rows(spark: SparkSession, tables_dir: str, seed: int = 20260201) -> DataFrame:
    """Five raw rows drawn by a seeded hash, repeatable per seed."""
    return ordering.random_rows(raw(spark, tables_dir), 5, seed, "id")


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and sketched distinct URLs per UTC month (HyperLogLog++, 1% rsd)."""
    df = raw(spark, tables_dir)
    return df.groupBy(utc_month(spark, F.col("scraped_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("url", 0.01).alias("distinct_urls")
    )


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table as CSV with a header and read it back typed."""
    folder = work_folder(spark, "csv_roundtrip")
    write_csv(raw(spark, tables_dir), folder)
    return read_csv(spark, folder, RAW_LISTINGS_SCHEMA, null_value="N/A")


# ------------------------------------------------------------------ cleaning

FUNNEL_STEPS = [
    "raw", "price_and_year", "price_and_rooms", "mapped_zone", "layout", "dedupe", "iqr_price", "iqr_area",
    "iqr_unit_price", "plausibility_rules", "iqr_unit_price_again", "iqr_area_again",
]


def run_cleaning(raw_df: DataFrame, zone_rules: DataFrame, rules: ListingRules = DEFAULT_RULES, with_counts: bool = True):
    """The cleaning job: returns (analysis rows, rows left after each step,
    or None without `with_counts`).

    Features are extracted once and materialised; steps 1–5 are one filter
    and one grouping over them, materialised again; the five IQR steps and
    the rules then add literal filters to that table.
    """
    feats = staging.listing_features(raw_df, zone_rules, rules)
    layout = text.classify_layout(F.col("description_raw"))
    s1 = (F.col("price_raw") != F.lit(rules.missing_price_text)) & F.col("year_built").isNotNull()
    s2 = F.col("price").isNotNull() & F.col("rooms").isNotNull()
    s3 = F.col("zone") != F.lit(rules.unmapped_zone)
    tagged = feats.withColumn("layout", layout).withColumn("_s1", F.coalesce(s1, F.lit(False)))
    tagged = tagged.withColumn("_s2", F.col("_s1") & s2).withColumn("_s3", F.col("_s2") & s3)
    tagged = cut_lineage(tagged.drop("description_raw", "price_raw", "url", "scraped_at", "locality"), "cleaning")
    keys = ["price", "area", "rooms", "unit_price", "zone", "age_band", "layout", "tier"]
    # Equal feature rows keep the smallest id: a grouping with a partial
    # aggregate, so repeated listings collapse before the shuffle. The tier
    # follows from the zone and rides along as a key.
    deduped = tagged.filter("_s3").groupBy(*keys).agg(F.min("id").alias("id"))
    current = cut_lineage(conform(deduped, ANALYSIS_SCHEMA), "cleaning")
    counts = None
    if with_counts:
        early = tagged.agg(F.count(F.lit(1)), F.count_if("_s1"), F.count_if("_s2"), F.count_if("_s3")).first()
        counts = [int(early[0]), int(early[1]), int(early[2]), int(early[3]), int(early[3]), current.count()]
    step_counts = [] if with_counts else None
    current = iqr_cascade_steps(current, ["price", "area", "unit_price"], rules.iqr_k, step_counts)
    current = rule_filter(current, rules.plausibility_rules)
    if with_counts:
        step_counts.append(current.count())
    current = iqr_cascade_steps(current, ["unit_price", "area"], rules.iqr_k, step_counts)
    return current, (counts + step_counts if with_counts else None)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings to the analysis table, written under the work folder."""
    cleaned, _ = run_cleaning(raw(spark, tables_dir), rules_table(spark, tables_dir), with_counts=False)
    target = work_folder(spark, "analysis_listings")
    cleaned.write.parquet(target)
    return spark.read.parquet(target)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each step of the cleaning job."""
    _, counts = run_cleaning(raw(spark, tables_dir), rules_table(spark, tables_dir))
    rows = [(i, name, int(c)) for i, (name, c) in enumerate(zip(FUNNEL_STEPS, counts))]
    return spark.createDataFrame(rows, "step int, step_name string, rows bigint")


# ----------------------------------------------------------------------------
# Result SQL (DuckDB, over views named after the tables) restating the
# extraction rules; tests compare each job with its statement.

_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"

# Every raw row with its features, as in the staging rules.
_FEATURES_CTE = rf"""
WITH base AS (
  SELECT id, url, scraped_at, price_raw, description_raw,
    CASE WHEN length(regexp_replace(price_raw, '[^0-9]', '', 'g')) > 0
         THEN CAST(regexp_replace(price_raw, '[^0-9]', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_matches(lower(description_raw), '([0-9]+(?:\.[0-9]+)?){_WS}*m')
         THEN TRY_CAST(regexp_extract(lower(description_raw), '([0-9]+(?:\.[0-9]+)?){_WS}*m', 1) AS DOUBLE) END AS area,
    CASE WHEN regexp_matches(lower(description_raw), '([0-9]+){_WS}*camer')
         THEN TRY_CAST(regexp_extract(lower(description_raw), '([0-9]+){_WS}*camer', 1) AS INTEGER) END AS rooms,
    TRY_CAST(NULLIF(regexp_extract(description_raw, '((?:19|20)[0-9]{{2}})', 1), '') AS INTEGER) AS y0,
    CASE WHEN description_raw IS NULL THEN 'Necunoscut' ELSE coalesce(
      list_filter(
        list_transform(
          list_filter(string_split(description_raw, '|'), lambda s: contains(s, ',') AND contains(lower(s), 'zarvena')),
          lambda s: regexp_replace(split_part(s, ',', 1), '^{_WS}+|{_WS}+$', '', 'g')),
        lambda c: length(c) < 30 AND lower(c) <> 'zarvena')[1],
      'Zarvena (General)') END AS locality
  FROM raw_listings),
feats AS (
  SELECT base.*, CASE WHEN y0 BETWEEN 1950 AND 2026 THEN y0 END AS year_built,
    coalesce((SELECT r.zone FROM zone_rules r WHERE contains(lower(base.locality), lower(r.keyword))
              ORDER BY r.priority, r.zone LIMIT 1), 'gunoi') AS zone
  FROM base),
features AS (
  SELECT feats.*,
    coalesce((SELECT min(r.tier) FROM zone_rules r WHERE r.zone = feats.zone), 'Periferie') AS tier,
    CASE WHEN price <> 0 AND area <> 0 THEN round_even(price / area, 2) END AS unit_price,
    CASE WHEN year_built < 1977 THEN 'Vechi (Pre-1977)' WHEN year_built <= 2000 THEN 'Clasic (1977-2000)'
         WHEN year_built IS NOT NULL THEN 'Nou (Post-2000)' END AS age_band,
    CASE WHEN lower(description_raw) LIKE '%semidecomandat%' THEN 'Semidecomandat'
         WHEN lower(description_raw) LIKE '%decomandat%' THEN 'Decomandat'
         WHEN lower(description_raw) LIKE '%nedecomandat%' OR lower(description_raw) LIKE '%circular%' THEN 'Nedecomandat'
         ELSE 'Nespecificat' END AS layout
  FROM feats),
staged AS (
  SELECT id, url, scraped_at, price, area, rooms, unit_price, year_built, age_band, locality, zone, tier
  FROM features WHERE price <> 0 AND area <> 0)
"""

STAGE_LISTINGS_SQL = _FEATURES_CTE + "SELECT * FROM staged"

DEDUPE_STAGING_SQL = _FEATURES_CTE + """
SELECT id, url, scraped_at, price, area, rooms, unit_price, year_built, age_band, locality, zone, tier FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at, id) AS rn FROM staged) WHERE url IS NULL OR rn = 1
"""

IMPUTE_YEAR_BY_ZONE_SQL = _FEATURES_CTE + """
, m AS (SELECT zone, avg(year_built) AS my FROM staged GROUP BY zone)
SELECT id, zone, coalesce(year_built, CAST(round(my) AS INTEGER)) AS year_built,
       year_built IS NULL AND my IS NOT NULL AS imputed,
       CASE WHEN coalesce(year_built, round(my)) < 1977 THEN 'Vechi (Pre-1977)'
            WHEN coalesce(year_built, round(my)) <= 2000 THEN 'Clasic (1977-2000)'
            WHEN coalesce(year_built, round(my)) IS NOT NULL THEN 'Nou (Post-2000)' END AS age_band
FROM staged JOIN m USING (zone)
"""

ZONE_PRICE_RANKING_SQL = _FEATURES_CTE + """
, mapped AS (SELECT * FROM staged WHERE zone <> 'gunoi'),
f AS (SELECT quantile_cont(price, 0.25) AS a, quantile_cont(price, 0.75) AS b FROM mapped),
kept AS (SELECT mapped.* FROM mapped, f WHERE price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a))
SELECT CAST(row_number() OVER (ORDER BY avg(price), zone) AS INTEGER) AS rank, zone, count(*) AS listings,
       avg(price) AS avg_price, avg(unit_price) AS avg_unit_price
FROM kept GROUP BY zone
"""

LOCALITY_COUNTS_SQL = _FEATURES_CTE + "SELECT locality, zone, count(*) AS listings FROM features GROUP BY locality, zone"

ZONE_MAPPING_COUNTS_SQL = _FEATURES_CTE + """
SELECT zone, count(DISTINCT locality) AS localities, count(*) AS listings FROM features GROUP BY zone
"""

RARE_LOCALITIES_SQL = _FEATURES_CTE + """
, c AS (SELECT locality, count(*) AS n FROM features GROUP BY locality)
SELECT 5 AS threshold, count(*) AS distinct_localities, count(*) FILTER (WHERE n < 5) AS rare_localities FROM c
"""

LAYOUT_SHARES_SQL = _FEATURES_CTE + """
SELECT layout, count(*) AS listings, round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM features GROUP BY layout
"""

_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRICE_PARSER_COMPARISON_SQL = rf"""
WITH p AS (
  SELECT id, price_raw,
    CASE WHEN length(regexp_replace(price_raw, '[^0-9]', '', 'g')) > 0
         THEN CAST(regexp_replace(price_raw, '[^0-9]', '', 'g') AS DOUBLE) END AS price_digits,
    regexp_replace(replace(replace(replace(price_raw, ' ', ''), '€', ''), ',', '.'), '^{_WS}+|{_WS}+$', '', 'g') AS s,
    replace(replace(regexp_replace(price_raw, '{_WS}', '', 'g'), '€', ''), ',', '.') AS l0
  FROM raw_listings),
q AS (
  SELECT *, CASE WHEN length(l0) - length(replace(l0, '.', '')) >= 2 THEN replace(l0, '.', '') ELSE l0 END AS l FROM p)
SELECT id, price_raw, price_digits,
  CASE WHEN price_raw IS NULL OR price_raw = 'N/A' OR NOT regexp_full_match(s, '{_DECIMAL_RE}') THEN NULL
       ELSE CAST(s AS DOUBLE) END AS price_simple,
  CASE WHEN price_raw IS NULL OR price_raw = 'N/A' OR NOT regexp_full_match(l, '{_DECIMAL_RE}') THEN NULL
       ELSE CAST(l AS DOUBLE) END AS price_localized,
  coalesce(price_digits = price_simple AND price_simple = price_localized, false) AS agree
FROM q
"""

YEAR_COLLISION_AUDIT_SQL = _FEATURES_CTE + rf"""
, pos AS (
  SELECT id, year_built,
    CASE WHEN regexp_matches(description_raw, '(?:19|20)[0-9]{{2}}')
         THEN length(regexp_extract(description_raw, '(?s)^(.*?)(?:19|20)[0-9]{{2}}', 1)) + 1 END AS ypos,
    CASE WHEN regexp_matches(description_raw, '[0-9]+{_WS}*€/m²')
         THEN length(regexp_extract(description_raw, '(?s)^(.*?)[0-9]+{_WS}*€/m²', 1)) + 1 END AS upos,
    NULLIF(regexp_extract(description_raw, '([0-9]+){_WS}*€/m²', 1), '') AS urun
  FROM features)
SELECT id, year_built, TRY_CAST(urun AS INTEGER) AS card_unit_price,
       coalesce(ypos >= upos AND ypos + 4 <= upos + length(urun), false) AS from_unit_price
FROM pos
"""

LAST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, *
FROM (SELECT * FROM raw_listings ORDER BY id DESC LIMIT 5)
"""

CSV_ROUNDTRIP_SQL = """
SELECT id, title_raw, NULLIF(price_raw, 'N/A') AS price_raw, description_raw, url, scraped_at FROM raw_listings
"""

# The cleaning job: each IQR step's quartiles come from the rows the
# previous step left.
_CLEAN_CTE = _FEATURES_CTE + """
, s1 AS (SELECT * FROM features WHERE price_raw <> 'N/A' AND year_built IS NOT NULL),
s2 AS (SELECT * FROM s1 WHERE price IS NOT NULL AND rooms IS NOT NULL),
s3 AS (SELECT * FROM s2 WHERE zone <> 'gunoi'),
s5 AS (SELECT min(id) AS id, price, area, rooms, unit_price, zone, age_band, layout, tier FROM s3
       GROUP BY price, area, rooms, unit_price, zone, age_band, layout, tier),
f6 AS (SELECT quantile_cont(price, 0.25) AS a, quantile_cont(price, 0.75) AS b FROM s5),
s6 AS (SELECT s5.* FROM s5, f6 WHERE price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
f7 AS (SELECT quantile_cont(area, 0.25) AS a, quantile_cont(area, 0.75) AS b FROM s6),
s7 AS (SELECT s6.* FROM s6, f7 WHERE area BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
f8 AS (SELECT quantile_cont(unit_price, 0.25) AS a, quantile_cont(unit_price, 0.75) AS b FROM s7),
s8 AS (SELECT s7.* FROM s7, f8 WHERE unit_price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
s9 AS (SELECT * FROM s8 WHERE NOT coalesce(area < 40 AND price > 75000, false)
         AND NOT coalesce(area > 80 AND price < 130000, false) AND NOT coalesce(area < 20, false)
         AND NOT coalesce(area > 70 AND rooms <= 2, false) AND NOT coalesce(rooms = 4, false)),
f10 AS (SELECT quantile_cont(unit_price, 0.25) AS a, quantile_cont(unit_price, 0.75) AS b FROM s9),
s10 AS (SELECT s9.* FROM s9, f10 WHERE unit_price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
f11 AS (SELECT quantile_cont(area, 0.25) AS a, quantile_cont(area, 0.75) AS b FROM s10),
s11 AS (SELECT s10.* FROM s10, f11 WHERE area BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a))
"""

CLEAN_LISTINGS_SQL = _CLEAN_CTE + "SELECT id, price, area, rooms, unit_price, zone, age_band, layout, tier FROM s11"

CLEANING_FUNNEL_SQL = _CLEAN_CTE + """
SELECT * FROM (VALUES
  (0, 'raw', (SELECT count(*) FROM features)), (1, 'price_and_year', (SELECT count(*) FROM s1)),
  (2, 'price_and_rooms', (SELECT count(*) FROM s2)), (3, 'mapped_zone', (SELECT count(*) FROM s3)),
  (4, 'layout', (SELECT count(*) FROM s3)), (5, 'dedupe', (SELECT count(*) FROM s5)),
  (6, 'iqr_price', (SELECT count(*) FROM s6)), (7, 'iqr_area', (SELECT count(*) FROM s7)),
  (8, 'iqr_unit_price', (SELECT count(*) FROM s8)), (9, 'plausibility_rules', (SELECT count(*) FROM s9)),
  (10, 'iqr_unit_price_again', (SELECT count(*) FROM s10)), (11, 'iqr_area_again', (SELECT count(*) FROM s11))
) AS t(step, step_name, rows)
"""
