"""Jobs over the analysis table: profiles, tests, regressions and charts.

Every job is a function of (spark, tables_dir) returning a DataFrame, reading
`analysis_listings` from the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusflow.config import AGE_LEVELS, DEFAULT_RULES, TIER_LEVELS
from domusflow.operators import inference, normality, ordering, profiling, regression
from domusflow.operators.outliers import iqr_cascade_steps, iqr_outliers_of, max_ties, rule_violations
from domusflow.sources.tables import read_table

NUMERIC = ["price", "area", "rooms", "unit_price"]
TEXT = ["zone", "age_band", "layout", "tier"]
TIER = regression.Categorical("tier", "tier_", TIER_LEVELS)
AGE = regression.Categorical("age_band", "age_", AGE_LEVELS, words=1)
BAND_NEW, BAND_OLD = DEFAULT_RULES.band_new, DEFAULT_RULES.band_old
AFFORDABLE, STANDARD = "Accesibil/Rezidential", "Standard/Urban"


def analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table of the folder."""
    return read_table(spark, tables_dir, "analysis_listings")


# ------------------------------------------------------------------ outliers


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose price is missing or outside the 1.5·IQR fences, with the fences."""
    return iqr_outliers_of(analysis(spark, tables_dir), "price")


def iqr_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR filters on price, then area, then unit price, each on the rows left."""
    return iqr_cascade_steps(analysis(spark, tables_dir), ["price", "area", "unit_price"])


def plausibility_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing and implausibility rule it breaks."""
    return rule_violations(analysis(spark, tables_dir), DEFAULT_RULES.plausibility_rules).select(
        "id", "rule", "price", "area", "rooms"
    )


def most_expensive_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing tied at the highest price."""
    return max_ties(analysis(spark, tables_dir), "price")


# ----------------------------------------------------------------- profiling


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct value combinations (ignoring the id) and repeats."""
    return profiling.duplicate_count(analysis(spark, tables_dir), ignore=("id",))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each numeric column."""
    return profiling.describe_numeric(analysis(spark, tables_dir), NUMERIC)


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of each text column."""
    return profiling.describe_text(analysis(spark, tables_dir), TEXT)


def segment_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price count, mean, median, sd and max overall and per tier."""
    return profiling.segment_stats(analysis(spark, tables_dir), "unit_price", "tier")


def column_minima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent minimum of every column among two-room listings."""
    return profiling.column_minima(analysis(spark, tables_dir), F.col("rooms") == 2)


def zone_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per zone with their proportion and percentage."""
    return profiling.frequency_share(analysis(spark, tables_dir), "zone")


def zone_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking price per zone, ranked cheapest first."""
    return profiling.ranked_group_mean(analysis(spark, tables_dir), "zone", "price", "mean_price")


def crosstab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier by layout counts, empty cells included."""
    return profiling.crosstab(analysis(spark, tables_dir), "tier", "layout")


def crosstab_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier by age band counts with row, column and grand totals."""
    return profiling.crosstab_margins(analysis(spark, tables_dir), "tier", "age_band")


def crosstab_row_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-band mix within each tier, in percent of the tier."""
    return profiling.crosstab_row_percent(analysis(spark, tables_dir), "tier", "age_band")


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width price bins, empty bins included."""
    return profiling.histogram(analysis(spark, tables_dir), "price", 10)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of unit price per tier."""
    return profiling.box_stats(analysis(spark, tables_dir), "unit_price", "tier")


def area_price_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per 10 m² × 20,000 EUR cell, split by rooms."""
    return profiling.scatter_cells(
        analysis(spark, tables_dir), "area", "price", "rooms", 10.0, 20000.0, "area_from", "price_from"
    )


def cheapest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cheapest listings, numbered."""
    df = analysis(spark, tables_dir)
    top = df.filter(F.col("price").isNotNull()).orderBy("price", "id").limit(10)
    from pyspark.sql import Window

    # At most ten rows remain, so numbering them in one window is trivial.
    w = Window.orderBy("price", "id")
    return top.select(F.row_number().over(w).alias("position"), *df.columns)


def budget_area_by_zone(spark: SparkSession, tables_dir: str, budget: float = 100_000.0) -> DataFrame:
    """Square metres EUR 100,000 buys per zone, relative to the dearest zone."""
    df = analysis(spark, tables_dir).filter(F.col("zone").isNotNull() & F.col("unit_price").isNotNull())
    zones = df.groupBy("zone").agg(F.count(F.lit(1)).alias("listings"), F.avg("unit_price").alias("avg_unit_price"))
    zones = zones.withColumn("area_for_budget", F.try_divide(F.lit(budget), F.col("avg_unit_price")))
    smallest = zones.agg(F.min("area_for_budget").alias("_min"))
    return zones.crossJoin(F.broadcast(smallest)).select(
        "zone", "listings", "avg_unit_price", "area_for_budget",
        F.try_divide(F.col("area_for_budget"), F.col("_min")).alias("ratio_to_smallest"),
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched quantiles (rank error within 0.1% of n), one mergeable
    sketch per task; the exact count rides along."""
    probs = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    df = analysis(spark, tables_dir).filter(F.col("price").isNotNull())
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("price", probs, 10_000).alias("_q"))
    return agg.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
        ),
        "n",
    ).select("p", "n", "value")


# ---------------------------------------------------------------- inference


def chi_square_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence tests: tier by age band, zone by rooms."""
    df = analysis(spark, tables_dir)
    return inference.chi_square(df, "tier", "age_band", "tier_by_age_band").unionByName(
        inference.chi_square(df, "zone", "rooms", "zone_by_rooms")
    )


def association_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency coefficient and Cramér's V of the two contingency tables."""
    return inference.association(chi_square_test(spark, tables_dir))


def mean_confidence_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% interval of mean unit price overall and per tier."""
    return inference.mean_interval(analysis(spark, tables_dir), "unit_price", "tier")


def one_sample_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided t-tests of mean unit price against 1700 and 1850."""
    return inference.t_test_one(analysis(spark, tables_dir), "unit_price", [1700.0, 1850.0])


def levene_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three median-centred Levene tests in one pass over the table."""
    return inference.levene_tests(
        analysis(spark, tables_dir),
        "unit_price",
        [
            ("new_vs_old", "age_band", [BAND_NEW, BAND_OLD]),
            ("all_tiers", "tier", None),
            ("accesibil_vs_standard", "tier", [AFFORDABLE, STANDARD]),
        ],
    )


def welch_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-tests of unit price: new vs old buildings, affordable vs standard zones."""
    df = analysis(spark, tables_dir)
    return inference.welch(df, "unit_price", "age_band", BAND_NEW, BAND_OLD, "new_vs_old").unionByName(
        inference.welch(df, "unit_price", "tier", AFFORDABLE, STANDARD, "accesibil_vs_standard")
    )


def anova_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of unit price across tiers."""
    return inference.anova(analysis(spark, tables_dir), "unit_price", "tier")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of price, area, rooms and unit price, overall and affordable tier."""
    segments = {"All": F.lit(True), AFFORDABLE: F.col("tier") == F.lit(AFFORDABLE)}
    return inference.corr_matrix(analysis(spark, tables_dir), NUMERIC, segments)


def correlation_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests and Fisher intervals of three price, area and rooms correlations."""
    return inference.corr_test(analysis(spark, tables_dir), [("price", "area"), ("price", "rooms"), ("area", "rooms")])


# --------------------------------------------------------------- regression


def _multiple_model(df: DataFrame) -> regression.LinearModel:
    return regression.fit_ols(df, "price", ["area", "rooms"], [TIER])


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression design: constant, area, rooms and tier dummies."""
    df = analysis(spark, tables_dir)
    rows = df.filter(F.col("area").isNotNull() & F.col("rooms").isNotNull() & F.col("tier").isNotNull())
    return rows.select(
        "id", F.lit(1.0).alias("const"), F.col("area").cast("double").alias("area"),
        F.col("rooms").cast("double").alias("rooms"),
        *[(F.col("tier") == F.lit(lv)).cast("double").alias(TIER.term(lv)) for lv in TIER_LEVELS[1:]],
    )


def simple_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price on area by least squares, with slope inference."""
    fit = regression.simple_fit(analysis(spark, tables_dir), F.col("price"), F.col("area"))
    from domusflow.functions.distributions import t_two_sided

    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    se = F.when(ok, F.sqrt(F.try_divide(F.try_divide(F.col("sse"), F.col("n") - 2), F.col("sxx"))))
    out = fit.select(
        "n", F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("r_squared")).alias("r_squared"), se.alias("slope_se"),
    ).withColumn("slope_t", F.try_divide(F.col("slope"), F.col("slope_se")))
    return out.withColumn("slope_p", t_two_sided(F.abs(F.col("slope_t")), F.col("n") - 2))


def regression_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price on area fitted within each tier."""
    df = analysis(spark, tables_dir).filter(F.col("tier").isNotNull())
    return regression.simple_fit(df, F.col("price"), F.col("area"), by=["tier"]).select(
        "tier", "n", "intercept", "slope", "r_squared"
    )


def multiple_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient table of price on area, rooms and tier."""
    model = _multiple_model(analysis(spark, tables_dir))
    return regression.coefficient_table(spark, model).drop("position")


def loglog_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log price on log area; the slope is the price elasticity of area."""
    df = analysis(spark, tables_dir).filter((F.col("price") > 0) & (F.col("area") > 0))
    fit = regression.simple_fit(df, F.log("price"), F.log("area"))
    aic = F.col("n") * (F.log(F.try_divide(2 * 3.141592653589793 * F.col("sse"), F.col("n"))) + 1) + 4
    return fit.select("n", "intercept", F.col("slope").alias("elasticity"), "r_squared", aic.alias("aic"))


def regression_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², adjusted R², F test, likelihood, AIC, BIC, condition number."""
    return regression.fit_statistics(spark, _multiple_model(analysis(spark, tables_dir)))


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted price and residual of every row of the multiple regression."""
    df = analysis(spark, tables_dir)
    return regression.with_residuals(df, _multiple_model(df)).select("id", "price", "fitted", "residual")


def leverage_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leverage and standardized residual of every row of the multiple regression."""
    df = analysis(spark, tables_dir)
    return regression.with_influence(df, _multiple_model(df)).select("id", "residual", "leverage", "std_residual")


def cooks_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cook's distance, influence flags and rank of every row."""
    df = analysis(spark, tables_dir)
    model = _multiple_model(df)
    infl = regression.with_influence(df, model).select("id", "cooks_d")
    n = model.n
    ranked = ordering.global_row_number(
        # A row of leverage 1 has no distance; it keeps its place at the end.
        infl.withColumn("_neg", F.coalesce(-F.col("cooks_d"), F.lit(float("inf")))), "_neg", tiebreak=["id"], name="rank"
    )
    return ranked.select(
        "id", "cooks_d", (F.col("cooks_d") > 4.0 / n).alias("above_4_over_n"), (F.col("cooks_d") > 1).alias("above_1"),
        "rank",
    )


def qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal Q-Q points of the standardized residuals."""
    df = analysis(spark, tables_dir)
    infl = regression.with_influence(df, _multiple_model(df))
    return normality.qq_points(infl, "std_residual")


def residual_spread(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Residual level and spread in ten bins of fitted price."""
    df = analysis(spark, tables_dir)
    infl = regression.with_influence(df, _multiple_model(df))
    rng = infl.agg(F.min("fitted").alias("_lo"), F.max("fitted").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    b = profiling.equal_width_bin(F.col("fitted"), F.col("_lo"), F.col("_hi"), bins)
    # The fitted range is one row: a broadcast side of proven size.
    binned = infl.crossJoin(F.broadcast(rng)).withColumn("bin", b)
    out = binned.groupBy("bin", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("_sd"),
        F.avg(F.sqrt(F.abs("std_residual"))).alias("mean_scale"),
    )
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("fitted_from"),
        (F.col("_lo") + F.col("bin") * w).alias("fitted_to"),
        "n", "mean_residual", F.when(F.col("n") >= 2, F.col("_sd")).alias("sd_residual"), "mean_scale",
    )


def error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample MAE and MSE of the multiple regression."""
    res = regression_residuals(spark, tables_dir)
    return res.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("residual")).alias("mae"),
        F.avg(F.col("residual") * F.col("residual")).alias("mse"),
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit figures of the simple, multiple and log-log models side by side."""
    df = analysis(spark, tables_dir)
    two_pi = 2 * 3.141592653589793

    def simple_row(name, frame, y, x):
        fit = regression.simple_fit(frame, y, x)
        return fit.select(
            F.lit(name).alias("model"), "n", F.lit(2).alias("k"), "r_squared",
            (F.col("n") * (F.log(F.try_divide(two_pi * F.col("sse"), F.col("n"))) + 1) + 4).alias("aic"),
        )

    model = _multiple_model(df)
    mult = spark.createDataFrame(
        [("multiple", model.n, model.k, 1 - model.sse / model.sst if model.sst > 0 else None, model.sse)],
        "model string, n bigint, k int, r_squared double, _sse double",
    ).select(
        "model", "n", "k", "r_squared",
        (F.col("n") * (F.log(F.try_divide(two_pi * F.col("_sse"), F.col("n"))) + 1) + 2 * F.col("k")).alias("aic"),
    )
    pos = df.filter((F.col("price") > 0) & (F.col("area") > 0))
    rows = (
        simple_row("simple", df, F.col("price"), F.col("area"))
        .unionByName(mult)
        .unionByName(simple_row("loglog", pos, F.log("price"), F.log("area")))
    )
    n, k, r2 = F.col("n"), F.col("k"), F.col("r_squared")
    return rows.select(
        "model", "n", "k", "r_squared",
        (1 - F.try_divide((1 - r2) * (n - 1), n - k)).alias("adj_r_squared"),
        F.try_divide(F.try_divide(r2, k - 1), F.try_divide(1 - r2, n - k)).alias("f_stat"),
        "aic",
    )


def _simple_residuals(df: DataFrame) -> DataFrame:
    """Rows with price and area, and their price-on-area residual `e`."""
    fit = regression.simple_fit(df, F.col("price"), F.col("area")).select("intercept", "slope")
    rows = df.filter(F.col("price").isNotNull() & F.col("area").isNotNull())
    # The fit is one row: a broadcast side of proven size.
    return rows.crossJoin(F.broadcast(fit)).withColumn(
        "e", F.col("price") - (F.col("intercept") + F.col("slope") * F.col("area"))
    )


def durbin_watson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durbin–Watson statistic of price-on-area residuals in id order."""
    res = _simple_residuals(analysis(spark, tables_dir))
    n, steps, squares = ordering.squared_steps(res, ["id"], "e")
    row = (n, steps / squares if squares else None)
    return spark.createDataFrame([row], "n bigint, durbin_watson double")


def jarque_bera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jarque–Bera test of price-on-area residuals."""
    return normality.jarque_bera(_simple_residuals(analysis(spark, tables_dir)), "e")


def omnibus_normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """D'Agostino–Pearson test of price-on-area residuals."""
    return normality.omnibus(_simple_residuals(analysis(spark, tables_dir)), "e")


def shapiro_wilk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapiro–Wilk of the price-on-area residuals, overall and per tier."""
    res = _simple_residuals(analysis(spark, tables_dir))
    tagged = res.select(
        F.explode(F.array(F.lit("All"), F.col("tier"))).alias("segment"), "e"
    ).filter(F.col("segment").isNotNull())
    return normality.shapiro_wilk(tagged, "e", by=["segment"])


def residual_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of price-on-area residuals on 100 points."""
    return profiling.kernel_density(_simple_residuals(analysis(spark, tables_dir)), "e", 100)


def fitted_curve(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Fitted price on an even area grid for the linear and log-log models."""
    df = analysis(spark, tables_dir)

    def curve(name, frame, y, x, transform):
        fit = regression.simple_fit(frame, y, x).select("intercept", "slope")
        rows = frame.filter(y.isNotNull() & x.isNotNull())
        rng = rows.agg(F.min("area").alias("_lo"), F.max("area").alias("_hi"))
        grid = rng.crossJoin(fit).select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("j")
        ).withColumn("area", F.col("_lo") + (F.col("j") - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1))
        return grid.select(F.lit(name).alias("model"), F.col("j").cast("int").alias("j"), "area", transform.alias("fitted"))

    lin = curve("linear", df, F.col("price"), F.col("area"), F.col("intercept") + F.col("slope") * F.col("area"))
    pos = df.filter((F.col("price") > 0) & (F.col("area") > 0))
    log = curve("loglog", pos, F.log("price"), F.log("area"), F.exp(F.col("intercept") + F.col("slope") * F.log("area")))
    return lin.unionByName(log)


# ----------------------------------------------------------------------------
# Result SQL (DuckDB, over views named after the tables) for the jobs whose
# result SQL can state exactly; tests compare each job with its statement.

ZONE_SHARE_SQL = """
SELECT zone, count(*) AS listings,
       count(*) / sum(count(*)) OVER () AS proportion,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM analysis_listings WHERE zone IS NOT NULL GROUP BY zone
"""

ZONE_MEAN_PRICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(price), zone) AS INTEGER) AS rank, zone,
       count(*) AS listings, avg(price) AS mean_price
FROM analysis_listings WHERE zone IS NOT NULL GROUP BY zone
"""

DUPLICATE_COUNT_SQL = """
WITH g AS (SELECT count(*) AS c FROM analysis_listings
           GROUP BY price, area, rooms, unit_price, zone, age_band, layout, tier)
SELECT CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS duplicates FROM g
"""

DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  SELECT 'price' AS column_name, price AS v FROM analysis_listings
  UNION ALL SELECT 'area', area FROM analysis_listings
  UNION ALL SELECT 'rooms', CAST(rooms AS DOUBLE) FROM analysis_listings
  UNION ALL SELECT 'unit_price', unit_price FROM analysis_listings)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY column_name
"""

DESCRIBE_TEXT_SQL = """
WITH long AS (
  SELECT 'zone' AS column_name, zone AS v FROM analysis_listings
  UNION ALL SELECT 'age_band', age_band FROM analysis_listings
  UNION ALL SELECT 'layout', layout FROM analysis_listings
  UNION ALL SELECT 'tier', tier FROM analysis_listings),
freq AS (SELECT column_name, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v) AS r FROM freq)
SELECT column_name, CAST(sum(c) AS BIGINT) AS n, count(*) AS distinct_values,
       max(CASE WHEN r = 1 THEN v END) AS top, max(c) AS freq
FROM ranked GROUP BY column_name
"""

SEGMENT_PRICE_STATS_SQL = """
WITH tagged AS (
  SELECT 'All' AS segment, unit_price AS x FROM analysis_listings
  UNION ALL SELECT tier, unit_price FROM analysis_listings WHERE tier IS NOT NULL)
SELECT segment, count(x) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS sd, max(x) AS max
FROM tagged WHERE x IS NOT NULL GROUP BY segment
"""

COLUMN_MINIMA_SQL = """
SELECT min(id) AS id, min(price) AS price, min(area) AS area, min(rooms) AS rooms, min(unit_price) AS unit_price,
       min(zone) AS zone, min(age_band) AS age_band, min(layout) AS layout, min(tier) AS tier
FROM analysis_listings WHERE rooms = 2
"""

CROSSTAB_COUNTS_SQL = """
WITH b AS (SELECT tier, layout FROM analysis_listings WHERE tier IS NOT NULL AND layout IS NOT NULL)
SELECT r.tier, c.layout, count(b.tier) AS listings
FROM (SELECT DISTINCT tier FROM b) r CROSS JOIN (SELECT DISTINCT layout FROM b) c
LEFT JOIN b ON b.tier = r.tier AND b.layout = c.layout
GROUP BY r.tier, c.layout
"""

CROSSTAB_MARGINS_SQL = """
WITH b AS (SELECT tier, age_band FROM analysis_listings WHERE tier IS NOT NULL AND age_band IS NOT NULL),
cells AS (
  SELECT r.tier, c.age_band, count(b.tier) AS listings
  FROM (SELECT DISTINCT tier FROM b) r CROSS JOIN (SELECT DISTINCT age_band FROM b) c
  LEFT JOIN b ON b.tier = r.tier AND b.age_band = c.age_band GROUP BY r.tier, c.age_band)
SELECT tier, age_band, listings FROM cells
UNION ALL SELECT tier, 'All', CAST(sum(listings) AS BIGINT) FROM cells GROUP BY tier
UNION ALL SELECT 'All', age_band, CAST(sum(listings) AS BIGINT) FROM cells GROUP BY age_band
UNION ALL SELECT 'All', 'All', CAST(sum(listings) AS BIGINT) FROM cells HAVING count(*) > 0
"""

CROSSTAB_ROW_PERCENT_SQL = """
WITH b AS (SELECT tier, age_band FROM analysis_listings WHERE tier IS NOT NULL AND age_band IS NOT NULL),
cells AS (
  SELECT r.tier, c.age_band, count(b.tier) AS listings
  FROM (SELECT DISTINCT tier FROM b) r CROSS JOIN (SELECT DISTINCT age_band FROM b) c
  LEFT JOIN b ON b.tier = r.tier AND b.age_band = c.age_band GROUP BY r.tier, c.age_band)
SELECT tier, age_band, listings, 100.0 * listings / sum(listings) OVER (PARTITION BY tier) AS percent FROM cells
"""

PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT price AS x FROM analysis_listings WHERE price IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS lower, lo + b * w AS upper, lo, hi
         FROM r, range(1, 11) t(b) WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE CASE WHEN bins.lo = bins.hi THEN bins.bin = 1
                                          WHEN bins.bin = 10 THEN x >= bins.lower
                                          ELSE x >= bins.lower AND x < bins.upper END) AS listings
FROM bins
"""

BOX_STATS_SQL = """
WITH v AS (SELECT tier, unit_price AS x FROM analysis_listings WHERE tier IS NOT NULL AND unit_price IS NOT NULL),
q AS (SELECT tier, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY tier)
SELECT q.tier, n, q1, median, q3,
       min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
       max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (tier) GROUP BY q.tier, n, q1, median, q3
"""

AREA_PRICE_CELLS_SQL = """
SELECT rooms, floor(area / 10) * 10 AS area_from, floor(price / 20000) * 20000 AS price_from, count(*) AS listings
FROM analysis_listings WHERE rooms IS NOT NULL AND area IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

CHEAPEST_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price, id) AS INTEGER) AS position, *
FROM analysis_listings WHERE price IS NOT NULL ORDER BY price, id LIMIT 10
"""

BUDGET_AREA_BY_ZONE_SQL = """
WITH z AS (SELECT zone, count(*) AS listings, avg(unit_price) AS avg_unit_price, 100000 / avg(unit_price) AS area_for_budget
           FROM analysis_listings WHERE zone IS NOT NULL AND unit_price IS NOT NULL GROUP BY zone)
SELECT *, area_for_budget / min(area_for_budget) OVER () AS ratio_to_smallest FROM z
"""

IQR_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(price, 0.25) - 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS lower_fence,
                  quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS upper_fence
           FROM analysis_listings)
SELECT id, price, lower_fence, upper_fence FROM analysis_listings, f
WHERE price IS NULL OR price < lower_fence OR price > upper_fence
"""

IQR_CASCADE_SQL = """
WITH f1 AS (SELECT quantile_cont(price, 0.25) AS a, quantile_cont(price, 0.75) AS b FROM analysis_listings),
s1 AS (SELECT t.* FROM analysis_listings t, f1 WHERE price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
f2 AS (SELECT quantile_cont(area, 0.25) AS a, quantile_cont(area, 0.75) AS b FROM s1),
s2 AS (SELECT s1.* FROM s1, f2 WHERE area BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)),
f3 AS (SELECT quantile_cont(unit_price, 0.25) AS a, quantile_cont(unit_price, 0.75) AS b FROM s2)
SELECT s2.* FROM s2, f3 WHERE unit_price BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)
"""

PLAUSIBILITY_VIOLATIONS_SQL = """
SELECT id, 'small_expensive' AS rule, price, area, rooms FROM analysis_listings WHERE area < 40 AND price > 75000
UNION ALL SELECT id, 'large_cheap', price, area, rooms FROM analysis_listings WHERE area > 80 AND price < 130000
UNION ALL SELECT id, 'tiny', price, area, rooms FROM analysis_listings WHERE area < 20
UNION ALL SELECT id, 'large_few_rooms', price, area, rooms FROM analysis_listings WHERE area > 70 AND rooms <= 2
UNION ALL SELECT id, 'four_rooms', price, area, rooms FROM analysis_listings WHERE rooms = 4
"""

MOST_EXPENSIVE_LISTINGS_SQL = """
SELECT * FROM analysis_listings WHERE price = (SELECT max(price) FROM analysis_listings)
"""

DESIGN_MATRIX_SQL = """
SELECT id, 1.0 AS const, CAST(area AS DOUBLE) AS area, CAST(rooms AS DOUBLE) AS rooms,
       CASE WHEN tier = 'Periferie' THEN 1.0 ELSE 0.0 END AS tier_periferie,
       CASE WHEN tier = 'Premium' THEN 1.0 ELSE 0.0 END AS tier_premium,
       CASE WHEN tier = 'Standard/Urban' THEN 1.0 ELSE 0.0 END AS tier_standard_urban
FROM analysis_listings WHERE area IS NOT NULL AND rooms IS NOT NULL AND tier IS NOT NULL
"""

REGRESSION_BY_TIER_SQL = """
SELECT tier, count(*) AS n, regr_intercept(price, area) AS intercept, regr_slope(price, area) AS slope,
       CASE WHEN regr_syy(price, area) > 0 THEN 1 - (regr_syy(price, area) - regr_sxy(price, area) ^ 2 / regr_sxx(price, area))
            / regr_syy(price, area) END AS r_squared
FROM analysis_listings WHERE tier IS NOT NULL AND price IS NOT NULL AND area IS NOT NULL GROUP BY tier
"""

LOGLOG_REGRESSION_SQL = """
WITH l AS (SELECT ln(price) AS y, ln(area) AS x FROM analysis_listings WHERE price > 0 AND area > 0),
s AS (SELECT count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS elasticity,
             regr_syy(y, x) AS syy, regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x) AS sse FROM l)
SELECT n, intercept, elasticity, 1 - sse / syy AS r_squared, n * (ln(2 * pi() * sse / n) + 1) + 4 AS aic FROM s
"""

CORRELATION_MATRIX_SQL = """
WITH seg AS (
  SELECT 'All' AS segment, price, area, CAST(rooms AS DOUBLE) AS rooms, unit_price FROM analysis_listings
  UNION ALL SELECT 'Accesibil/Rezidential', price, area, CAST(rooms AS DOUBLE), unit_price
  FROM analysis_listings WHERE tier = 'Accesibil/Rezidential'),
long AS (
  SELECT segment, row_number() OVER () AS rid, unnest(['price', 'area', 'rooms', 'unit_price']) AS name,
         unnest([price, area, rooms, unit_price]) AS v FROM seg),
pairs AS (
  SELECT a.segment, a.name AS x, b.name AS y, a.v AS xv, b.v AS yv
  FROM long a JOIN long b ON a.rid = b.rid)
SELECT segment, x, y, regr_count(yv, xv) AS n,
       CASE WHEN regr_count(yv, xv) >= 2 AND regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
            THEN regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END AS r
FROM pairs GROUP BY segment, x, y
"""

ASSOCIATION_STRENGTH_SQL = """
WITH t AS (
  SELECT 'tier_by_age_band' AS test, tier AS a, age_band AS b FROM analysis_listings
  WHERE tier IS NOT NULL AND age_band IS NOT NULL
  UNION ALL SELECT 'zone_by_rooms', zone, CAST(rooms AS VARCHAR) FROM analysis_listings
  WHERE zone IS NOT NULL AND rooms IS NOT NULL),
ra AS (SELECT test, a, count(*) AS rt FROM t GROUP BY ALL),
cb AS (SELECT test, b, count(*) AS ct FROM t GROUP BY ALL),
o AS (SELECT test, a, b, count(*) AS obs FROM t GROUP BY ALL),
dims AS (SELECT test, count(*) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS c FROM t GROUP BY test),
cells AS (
  SELECT ra.test, coalesce(o.obs, 0) AS obs, rt * ct / n AS e, (r - 1) * (c - 1) AS dof, n, r, c
  FROM ra JOIN cb USING (test) JOIN dims USING (test) LEFT JOIN o ON o.test = ra.test AND o.a = ra.a AND o.b = cb.b),
chi AS (
  SELECT test, n, r, c,
         sum(CASE WHEN dof = 1 THEN greatest(abs(obs - e) - 0.5, 0) ^ 2 ELSE (obs - e) ^ 2 END / e) AS chi2
  FROM cells GROUP BY test, n, r, c)
SELECT test, n, chi2, sqrt(chi2 / (chi2 + n)) AS contingency_coefficient,
       CASE WHEN least(r - 1, c - 1) > 0 THEN sqrt(chi2 / (n * least(r - 1, c - 1))) END AS cramers_v
FROM chi
"""
