"""Market jobs: how long listings stay, how they change, what each zone costs
over time, and what every listing on the market is worth.

Every job is a function of (spark, tables_dir) returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusflow.config import DEFAULT_RULES
from domusflow.functions.prices import price_digits
from domusflow.functions.text import strip_leading
from domusflow.operators import regression, valuation
from domusflow.operators.quantiles import quantile_columns
from domusflow.plans import listing_jobs, staging
from domusflow.plans.analysis_jobs import AGE, TIER, analysis
from domusflow.session import cut_lineage, utc_month, work_folder
from domusflow.sources.files import write_csv

DAY_MICROS = 86_400_000_000

#: Letters of the label "Adăugat astăzi" (added today), and its separators.
ADDED_TODAY, SEPARATORS = "Aaădgistuz ", "|. "


def listing_lifetime(spark: SparkSession, tables_dir: str, gone_after_days: int = 7) -> DataFrame:
    """Per listing URL: first and last sighting, the days between them, and
    whether it has left the results: not seen in the last `gone_after_days`
    days of the table. Until then, `days` is only the lifetime so far."""
    raw = listing_jobs.raw(spark, tables_dir)
    seen = raw.where("url is not null").groupBy("url").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen")
    )
    # The latest poll is one row: a broadcast side of proven size.
    latest = raw.agg(F.max("scraped_at").alias("latest"))
    first, last, now = (F.unix_micros(c) for c in ("first_seen", "last_seen", "latest"))
    return seen.crossJoin(F.broadcast(latest)).select(
        "url", "first_seen", "last_seen", ((last - first) / DAY_MICROS).alias("days"),
        (now - last > gone_after_days * DAY_MICROS).alias("left_results"),
    )


def export_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing's description without its leading "added today" label and
    separators, written as CSV without a header. The label goes letter by
    letter, so a text that starts with one of its letters loses that too."""
    text = strip_leading(strip_leading(F.col("description_raw"), ADDED_TODAY), SEPARATORS)
    rows = listing_jobs.raw(spark, tables_dir).select("id", text.alias("description"))
    write_csv(rows, work_folder(spark, "descriptions"), header=False)
    return rows


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state of a listing (price and title) and its period,
    written as a table.

    Changes are found within each URL and day, then across the days from one
    short row per day. A listing pinned atop every poll is thus spread over as
    many tasks as it has days.
    """
    order = F.struct("scraped_at", "id")
    day = F.coalesce(F.floor(F.unix_micros("scraped_at") / DAY_MICROS), F.lit(-1 << 40))
    state = F.struct("title_raw", price_digits(F.col("price_raw")).alias("price"))
    rows = listing_jobs.raw(spark, tables_dir).where("url is not null").select(
        "url", "id", "scraped_at", "description_raw", state.alias("state"), day.alias("day")
    )
    within = Window.partitionBy("url", "day").orderBy("scraped_at", "id")
    changed = (F.row_number().over(within) > 1) & ~F.col("state").eqNullSafe(F.lag("state").over(within))
    rows = rows.withColumn("changed", changed.cast("int"))

    days = rows.groupBy("url", "day").agg(
        F.min_by("state", order).alias("opening"), F.max_by("state", order).alias("closing"), F.sum("changed").alias("changes")
    )
    across = Window.partitionBy("url").orderBy("day")
    # The day before the first has no state, so every listing starts at 1.
    new = (~F.col("opening").eqNullSafe(F.lag("closing").over(across))).cast("int")
    days = days.withColumn("new", new).select(
        "url", "day", (F.sum(F.col("new") + F.col("changes")).over(across) - F.col("changes")).alias("before")
    )
    numbered = rows.withColumn("own", F.sum("changed").over(within)).join(days, ["url", "day"])
    versions = numbered.groupBy("url", (F.col("before") + F.col("own")).cast("int").alias("version")).agg(
        F.min("scraped_at").alias("valid_from"), F.first("state").alias("state"),
        F.max_by("description_raw", order).alias("description_raw"), F.count("*").alias("sightings"),
    )
    versions = cut_lineage(versions, "listing_versions")
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return cut_lineage(
        versions.join(following, ["url", "version"], "left").select(
            "url", "version", "valid_from", "valid_to", "state.title_raw", "state.price", "description_raw", "sightings"
        ),
        "listing_history",
    )


def price_trend_by_zone(spark: SparkSession, tables_dir: str, view: str = "monthly_listings") -> DataFrame:
    """Median price per square metre by zone and month, with the change from
    the month before. A listing counts once a month, in its latest state; those
    rows stay stored and can be queried in SQL as `view`."""
    staged = staging.stage_listings(listing_jobs.raw(spark, tables_dir), listing_jobs.rules_table(spark, tables_dir))
    mapped = staged.where(F.col("url").isNotNull() & (F.col("zone") != DEFAULT_RULES.unmapped_zone))
    month = F.to_date(F.concat(utc_month(spark, F.col("scraped_at")), F.lit("-01")))
    latest = mapped.groupBy("url", month.alias("month")).agg(
        F.max_by(F.struct("id", "zone", "price", "area", "unit_price"), F.struct("scraped_at", "id")).alias("row")
    )
    kept = cut_lineage(latest.select("month", "url", "row.*"), "monthly_listings")
    kept.createOrReplaceTempView(view)

    medians = quantile_columns(kept, "unit_price", {"median_unit_price": 0.5}, ["month", "zone"]).drop("n")
    trend = kept.groupBy("month", "zone").agg(F.count("*").alias("listings")).join(medians, ["month", "zone"], "left")
    by_month = Window.partitionBy("zone").orderBy("month")
    before = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("median_unit_price").over(by_month))
    change = 100 * (F.try_divide(F.col("median_unit_price"), F.col("before")) - 1)
    return trend.withColumn("before", before).select("month", "zone", "listings", "median_unit_price", change.alias("change_pct"))


def valuation_holdout(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Error of the valuation model on listings it was not fitted on.

    Copies of a listing stay on one side: equal rows become one weighted row,
    which the hash of its smallest id assigns; three in sixteen are held out.
    """
    df = analysis(spark, tables_dir)
    rows = regression.complete_rows(df, "price", ["area", "rooms"], [TIER, AGE])
    rows = rows.groupBy(*[c for c in df.columns if c != "id"]).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"))
    split = F.when(F.substring(digest, 1, 1).isin("0", "1", "2"), "test").otherwise("train")
    rows = cut_lineage(rows.withColumn("split", split), "valuation_holdout")
    model = regression.fit_ols(rows.where("split = 'train'"), "price", ["area", "rooms"], [TIER, AGE], weight="copies")
    error = F.col("price") - model.predict()
    errors = rows.groupBy("split").agg(
        F.sum("copies").alias("n"), F.sum(F.abs(error) * F.col("copies")).alias("ae"), F.sum(error * error * F.col("copies")).alias("se")
    )
    both = spark.createDataFrame([("test",), ("train",)], "split string")
    return both.join(errors, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), (F.col("ae") / F.col("n")).alias("mae"), (F.col("se") / F.col("n")).alias("mse")
    )


def appraise_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is every listing on the market worth, and which are overpriced?

    Cleans the landed listings into an analysis table, fits the valuation
    model on it, saves the model, and scores each URL's latest staged row with
    the saved one, whether or not cleaning kept that listing.
    """
    model = regression.fit_ols(listing_jobs.clean_listings(spark, tables_dir), "price", ["area", "rooms"], [TIER, AGE])
    path = work_folder(spark, "market_model")
    regression.save_model(spark, model, path)
    staged = staging.stage_listings(listing_jobs.raw(spark, tables_dir), listing_jobs.rules_table(spark, tables_dir))
    latest = staged.where("url is not null").groupBy("url").agg(
        F.max_by(F.struct("id", "price", "area", "rooms", "tier", "age_band"), F.struct("scraped_at", "id")).alias("row")
    )
    valued = valuation.value_requests(latest.select("url", "row.*"), regression.load_model(spark, path))
    ratio, overpriced = valuation.asking_ratio(F.col("price"), F.col("estimate"))
    return valued.select("url", "id", "price", "estimate", ratio.alias("ratio"), overpriced.alias("overpriced"))
