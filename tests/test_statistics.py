"""Statistics against brute-force NumPy versions over whole tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from domusflow.config import TIER_LEVELS
from domusflow.functions import distributions as D
from domusflow.operators import inference, normality, regression
from domusflow.plans import analysis_jobs as A


@pytest.fixture(scope="module")
def table(spark, mid_dir):
    return A.analysis(spark, mid_dir)


@pytest.fixture(scope="module")
def pdf(table):
    return table.toPandas()


def t_tail(t, dof):
    """P(T > t), by Simpson's rule over the angle whose tangent is t/√dof."""
    angle = np.linspace(math.atan(t / math.sqrt(dof)), math.pi / 2, 200_001)
    height = np.cos(angle) ** (dof - 1)
    weights = np.ones(len(angle))
    weights[1:-1:2], weights[2:-1:2] = 4, 2
    area = (angle[1] - angle[0]) / 3 * (weights @ height)
    return area * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)


@pytest.mark.parametrize("p, dof", [(0.975, 519), (0.975, 1), (0.995, 10), (0.9999, 3), (0.6, 40_000)])
def test_t_quantiles_invert_the_tail(spark, p, dof):
    q, opposite, middle = D.t_quantiles(spark, [p, 1 - p, 0.5], dof)
    assert t_tail(q, dof) == pytest.approx(1 - p, rel=1e-8) and opposite == pytest.approx(-q) and middle == 0
    assert D.t_quantiles(spark, [0.0, 1.0], dof) == [None, None]


def test_jvm_tails_agree_with_integration(spark):
    pts = [(0.3, 3.0), (1.96, 519.0), (2.5, 7.5), (8.0, 40.0), (0.0, 12.0)]
    df = spark.createDataFrame(pts, "t double, dof double")
    got = df.select(D.t_two_sided(F.col("t"), F.col("dof")).alias("p")).collect()
    for (t, dof), r in zip(pts, got):
        assert r["p"] == pytest.approx(2 * t_tail(t, dof), rel=1e-8)
    # chi-square with 2 dof has the closed form exp(-x/2).
    x = spark.createDataFrame([(3.0,)], "x double").select(D.chi2_sf(F.col("x"), F.lit(2.0)).alias("p")).first()
    assert x["p"] == pytest.approx(math.exp(-1.5), rel=1e-12)


def test_chi_square_with_yates_on_built_table(spark):
    # Made-up 2×2 counts: a=10/20, b=30/25.
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 25
    df = spark.createDataFrame(rows, "r string, c string")
    got = inference.chi_square(df, "r", "c", "t").first()
    obs = np.array([[10, 20], [30, 25]], float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = (np.maximum(np.abs(obs - exp) - 0.5, 0) ** 2 / exp).sum()
    assert got["dof"] == 1 and got["chi2"] == pytest.approx(chi2, rel=1e-12)
    assert got["p_value"] == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-9)


def test_welch_anova_levene_against_numpy(table, pdf):
    v = pdf.dropna(subset=["unit_price"])
    a = v[v.age_band == A.BAND_NEW].unit_price.to_numpy()
    b = v[v.age_band == A.BAND_OLD].unit_price.to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    w = inference.welch(table, "unit_price", "age_band", A.BAND_NEW, A.BAND_OLD, "x").first()
    assert w["t"] == pytest.approx(t, rel=1e-9) and w["dof"] == pytest.approx(dof, rel=1e-9)
    assert w["p_value"] == pytest.approx(2 * t_tail(abs(t), dof), rel=1e-6)

    g = v.dropna(subset=["tier"])
    groups = [grp.unit_price.to_numpy() for _, grp in g.groupby("tier")]
    n, k = sum(map(len, groups)), len(groups)
    grand = np.concatenate(groups).mean()
    ssb = sum(len(x) * (x.mean() - grand) ** 2 for x in groups)
    ssw = sum(((x - x.mean()) ** 2).sum() for x in groups)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    an = inference.anova(table, "unit_price", "tier").first()
    assert an["f_stat"] == pytest.approx(f, rel=1e-9) and an["df2"] == n - k

    z = [np.abs(x - np.median(x)) for x in groups]
    zg = np.concatenate(z).mean()
    lev = ((n - k) / (k - 1)) * sum(len(x) * (x.mean() - zg) ** 2 for x in z) / sum(((x - x.mean()) ** 2).sum() for x in z)
    le = inference.levene(table, "unit_price", "tier", None, "all").first()
    assert le["statistic"] == pytest.approx(lev, rel=1e-9)


def test_multiple_regression_against_numpy(spark, table, pdf):
    d = pdf.dropna(subset=["price", "area", "rooms", "tier"])
    levels = sorted(d.tier.unique())
    X = np.column_stack([np.ones(len(d)), d.area, d.rooms] + [(d.tier == lv).astype(float) for lv in levels[1:]])
    y = d.price.to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    s2 = resid @ resid / (n - k)
    xtx_inv = np.linalg.inv(X.T @ X)
    model = regression.fit_ols(table, "price", ["area", "rooms"], [A.TIER])
    assert np.allclose(model.beta, beta, rtol=1e-7, atol=1e-6)
    coef = {r["term"]: r for r in regression.coefficient_table(spark, model).collect()}
    for j, term in enumerate(model.terms):
        assert coef[term]["std_error"] == pytest.approx(math.sqrt(s2 * xtx_inv[j, j]), rel=1e-7)
    h = np.einsum("ij,jk,ik->i", X, xtx_inv, X)
    infl = regression.with_influence(table, model).toPandas().sort_values("id")
    dd = d.assign(h=h, e=resid).sort_values("id")
    assert np.allclose(infl.leverage, dd.h, rtol=1e-6, atol=1e-9)
    assert infl.leverage.sum() == pytest.approx(k, rel=1e-6)
    cooks = dd.e**2 * dd.h / (k * s2 * (1 - dd.h) ** 2)
    assert np.allclose(infl.cooks_d, cooks, rtol=1e-6)
    fit = regression.fit_statistics(spark, model).first()
    sst = ((y - y.mean()) ** 2).sum()
    assert fit["r_squared"] == pytest.approx(1 - resid @ resid / sst, rel=1e-9)
    eig = np.linalg.eigvalsh(X.T @ X)
    assert fit["condition_number"] == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-6)


def test_saved_model_scores_like_the_fitted_one(spark, table, mid_dir, tmp_path):
    model = regression.fit_ols(table, "price", ["area", "rooms"], [A.TIER, A.AGE])
    path = str(tmp_path / "model")
    regression.save_model(spark, model, path)
    back = regression.load_model(spark, path)
    assert back.terms == model.terms and np.array_equal(back.beta, model.beta)
    req = spark.read.parquet(f"{mid_dir}/valuation_requests.parquet")
    a = req.select("request_id", model.predict().alias("p")).orderBy("request_id").collect()
    b = req.select("request_id", back.predict().alias("p")).orderBy("request_id").collect()
    assert a == b


def test_residual_diagnostics_against_numpy(spark, mid_dir, pdf):
    d = pdf.dropna(subset=["price", "area"]).sort_values("id")
    slope, intercept = np.polyfit(d.area, d.price, 1)
    e = (d.price - (intercept + slope * d.area)).to_numpy()
    dw = A.durbin_watson(spark, mid_dir).first()
    assert dw["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e**2), rel=1e-6)
    m = e - e.mean()
    m2, m3, m4 = (m**2).mean(), (m**3).mean(), (m**4).mean()
    s, kurt = m3 / m2**1.5, m4 / m2**2 - 3
    jb = A.jarque_bera(spark, mid_dir).first()
    assert jb["jb"] == pytest.approx(len(e) / 6 * (s**2 + kurt**2 / 4), rel=1e-6)
    dens = A.residual_density(spark, mid_dir).orderBy("j").toPandas()
    b = e.std(ddof=1) * len(e) ** -0.2
    x = e.min() + np.arange(100) * (e.max() - e.min()) / 99
    want = np.exp(-((x[:, None] - e[None, :]) ** 2) / (2 * b * b)).sum(1) / (len(e) * b * math.sqrt(2 * math.pi))
    assert np.allclose(dens.density, want, rtol=1e-6)


def _omnibus_numpy(x):
    n = len(x)
    m = x - x.mean()
    g1 = (m**3).mean() / (m**2).mean() ** 1.5
    b2 = (m**4).mean() / (m**2).mean() ** 2
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2 / (w2 - 1))
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xx = (b2 - e) / math.sqrt(var)
    sb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb * (2.0 / sb + math.sqrt(1 + 4.0 / sb**2))
    den = 1 + xx * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(((1 - 2 / a) / abs(den)) ** (1 / 3), den)
    zk = (1 - 2 / (9 * a) - t2) / math.sqrt(2 / (9 * a))
    return zs, zk


def test_omnibus_against_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.gamma(2.0, 3.0, 400)
    df = spark.createDataFrame([(float(v),) for v in x], "e double")
    got = normality.omnibus(df, "e").first()
    zs, zk = _omnibus_numpy(x)
    assert got["z_skew"] == pytest.approx(zs, rel=1e-6) and got["z_kurt"] == pytest.approx(zk, rel=1e-6)
    tiny = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "e double")
    assert normality.omnibus(tiny, "e").first()["statistic"] is None


def _shapiro_numpy(x):
    """Royston (1995) W and p-value, written directly from the paper."""
    from statistics import NormalDist

    x = np.sort(x)
    n = len(x)
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    ssm = (m**2).sum()
    u = 1 / math.sqrt(n)
    c1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
    c2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]

    def poly(c, v):
        return sum(ci * v**i for i, ci in enumerate(c))

    a = m / math.sqrt(ssm)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        an = poly(c1, u) + m[-1] / math.sqrt(ssm)
        if n > 5:
            an1 = poly(c2, u) + m[-2] / math.sqrt(ssm)
            phi = (ssm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
            a = m / math.sqrt(phi)
            a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
        else:
            phi = (ssm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()
    return min(w, 1.0)


def test_shapiro_wilk_against_numpy(spark):
    rng = np.random.default_rng(11)
    groups = {"g3": rng.normal(size=3), "g5": rng.normal(size=5), "g11": rng.exponential(size=11),
              "g40": rng.normal(size=40), "g300": rng.lognormal(size=300)}
    rows = [(g, float(v)) for g, xs in groups.items() for v in xs]
    df = spark.createDataFrame(rows, "g string, e double")
    got = {r["g"]: r for r in normality.shapiro_wilk(df, "e", ["g"]).collect()}
    for g, xs in groups.items():
        assert got[g]["w"] == pytest.approx(_shapiro_numpy(xs), rel=1e-7), g
        assert 0 <= got[g]["p_value"] <= 1
    # A clearly skewed sample is rejected, a normal one is not.
    assert got["g300"]["p_value"] < 1e-6 and got["g40"]["p_value"] > 0.01


def test_qq_points_against_sorted_values(spark, mid_dir):
    qq = A.qq_points(spark, mid_dir).orderBy("i").toPandas()
    assert list(qq.i) == list(range(1, len(qq) + 1))
    assert (np.diff(qq["sample"]) >= 0).all() and (np.diff(qq.theoretical) > 0).all()
    from statistics import NormalDist

    n = len(qq)
    assert qq.theoretical.iloc[0] == pytest.approx(NormalDist().inv_cdf(0.5 / n), rel=1e-9)


def test_simple_regression_and_prediction_intervals_against_numpy(spark, mid_dir, pdf):
    d = pdf.dropna(subset=["price", "area"])
    x, y = d.area.to_numpy(), d.price.to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    e = y - (intercept + slope * x)
    se = math.sqrt((e @ e) / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
    got = A.simple_regression(spark, mid_dir).first()
    assert got["slope"] == pytest.approx(slope, rel=1e-9) and got["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert got["slope_se"] == pytest.approx(se, rel=1e-9)

    from domusflow.plans import valuation_jobs as V

    m = pdf.dropna(subset=["price", "area", "rooms", "tier"])
    levels = sorted(m.tier.unique())
    X = np.column_stack([np.ones(len(m)), m.area, m.rooms] + [(m.tier == lv).astype(float) for lv in levels[1:]])
    beta, *_ = np.linalg.lstsq(X, m.price.to_numpy(), rcond=None)
    r = m.price.to_numpy() - X @ beta
    s = math.sqrt(r @ r / (len(m) - X.shape[1]))
    inv = np.linalg.inv(X.T @ X)
    (q,) = D.t_quantiles(spark, [0.975], len(m) - X.shape[1])
    reqs = spark.read.parquet(f"{mid_dir}/valuation_requests.parquet").dropDuplicates(["request_id"]).toPandas()
    got = V.prediction_intervals(spark, mid_dir).toPandas().set_index("request_id")
    for row in reqs.head(50).itertuples():
        if pd_isna(row.area) or pd_isna(row.rooms):
            assert pd_isna(got.loc[row.request_id].estimate)
            continue
        xv = np.array([1.0, row.area, row.rooms] + [1.0 if row.tier == lv else 0.0 for lv in levels[1:]])
        h = xv @ inv @ xv
        est = xv @ beta
        g = got.loc[row.request_id]
        assert g.estimate == pytest.approx(est, rel=1e-7)
        assert g.mean_high - g.estimate == pytest.approx(q * s * math.sqrt(h), rel=1e-6)
        assert g.obs_high - g.estimate == pytest.approx(q * s * math.sqrt(1 + h), rel=1e-6)


def pd_isna(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_approximate_figures_keep_their_promises(spark, mid_dir):
    import duckdb

    got = A.approx_price_quantiles(spark, mid_dir).collect()
    prices = np.sort(A.analysis(spark, mid_dir).filter("price IS NOT NULL").toPandas().price.to_numpy())
    n = len(prices)
    values = []
    for r in got:
        assert r["n"] == n and r["value"] in set(prices)
        below, at_most = np.sum(prices < r["value"]), np.sum(prices <= r["value"])
        assert below <= (r["p"] + 0.001) * n and at_most >= (r["p"] - 0.001) * n
        values.append((r["p"], r["value"]))
    assert [v for _, v in sorted(values)] == sorted(v for _, v in values)

    from domusflow.plans import listing_jobs as L

    months = {r["month"]: r for r in L.approx_distinct_listings(spark, mid_dir).collect()}
    exact = duckdb.sql(
        f"SELECT strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m') AS m, count(*) AS n, count(DISTINCT url) AS d "
        f"FROM '{mid_dir}/raw_listings.parquet' GROUP BY 1"
    ).fetchall()
    assert len(months) == len(exact)
    for m, n_rows, d in exact:
        assert months[m]["rows"] == n_rows
        assert abs(months[m]["distinct_urls"] - d) <= 0.05 * d


def test_valuation_model_on_odd_rows_against_numpy(spark, data_root):
    import os

    folder = os.path.join(data_root, "odd")
    table = A.analysis(spark, folder)
    d = table.toPandas().dropna(subset=["price", "area", "rooms", "tier", "age_band"])
    tiers, bands = sorted(d.tier.unique()), sorted(d.age_band.unique())
    X = np.column_stack(
        [np.ones(len(d)), d.area, d.rooms]
        + [(d.tier == lv).astype(float) for lv in tiers[1:]]
        + [(d.age_band == lv).astype(float) for lv in bands[1:]]
    )
    beta, *_ = np.linalg.lstsq(X, d.price.to_numpy(), rcond=None)
    model = regression.fit_ols(table, "price", ["area", "rooms"], [A.TIER, A.AGE])
    assert np.allclose(model.beta, beta, rtol=1e-7, atol=1e-6)


def test_a_fit_is_the_same_far_from_zero(spark):
    rng = np.random.default_rng(2)
    rows = [(float(a), int(r), float(900 * a + 5000 * r + e), t) for a, r, e, t in zip(rng.uniform(20, 120, 400), rng.integers(1, 6, 400), rng.normal(0, 3000, 400), rng.choice(TIER_LEVELS, 400))]
    near = spark.createDataFrame(rows, "area double, rooms int, price double, tier string")
    far = near.withColumn("area", F.col("area") + 1e7)
    a, b = (regression.fit_ols(df, "price", ["area", "rooms"], [A.TIER]) for df in (near, far))
    assert np.allclose(a.beta[1:], b.beta[1:], rtol=1e-6) and not np.isclose(a.beta[0], b.beta[0])
    assert np.isclose(a.sse, b.sse, rtol=1e-7) and np.allclose(np.diag(a.xtx_inv)[1:], np.diag(b.xtx_inv)[1:], rtol=1e-5)
    leverages = [[r["leverage"] for r in regression.with_influence(df, m).orderBy("price").select("leverage").collect()] for df, m in ((near, a), (far, b))]
    assert np.allclose(*leverages, rtol=1e-5) and np.isclose(sum(leverages[0]), 6)


def test_mean_intervals_and_one_sample_tests_against_numpy(spark, table, pdf):
    x = pdf.unit_price.dropna().to_numpy()
    groups = {"All": x} | {tier: own.dropna().to_numpy() for tier, own in pdf.groupby("tier").unit_price}
    got = {r["segment"]: r for r in inference.mean_interval(table, "unit_price", "tier").collect()}
    assert got.keys() == groups.keys()
    for name, own in groups.items():
        (q,) = D.t_quantiles(spark, [0.975], len(own) - 1)
        half = q * own.std(ddof=1) / math.sqrt(len(own))
        assert [got[name][c] for c in ("n", "mean", "lower", "upper")] == pytest.approx([len(own), own.mean(), own.mean() - half, own.mean() + half], rel=1e-8)
    near = float(x.mean() + x.std() / math.sqrt(len(x)))
    for r in inference.t_test_one(table, "unit_price", [1700.0, near]).collect():
        t = (x.mean() - r["mu"]) / (x.std(ddof=1) / math.sqrt(len(x)))
        assert r["t"] == pytest.approx(t, rel=1e-6) and r["p_value"] == pytest.approx(2 * t_tail(abs(t), len(x) - 1), rel=1e-5, abs=1e-12)
        assert r["significant"] == (r["p_value"] < 0.05)


def test_correlation_tests_against_numpy(table, pdf):
    for r in inference.corr_test(table, [("price", "area"), ("area", "rooms")]).collect():
        d = pdf[[r["x"], r["y"]]].dropna()
        n, c = len(d), np.corrcoef(d[r["x"]], d[r["y"]])[0, 1]
        low, high = np.tanh(np.arctanh(c) + np.array([-1, 1]) * 1.959964 / math.sqrt(n - 3))
        want = [n, c, c * math.sqrt((n - 2) / (1 - c * c)), n - 2, low, high]
        assert [r[k] for k in ("n", "r", "t", "dof", "ci_low", "ci_high")] == pytest.approx(want, rel=1e-8)


def test_compared_models_their_errors_and_curves_against_numpy(spark, mid_dir, pdf):
    d = pdf.dropna(subset=["price", "area"])
    pos = d[(d.price > 0) & (d.area > 0)]
    m = pdf.dropna(subset=["price", "area", "rooms", "tier"])
    designs = {
        "simple": ([d.area], d.price),
        "multiple": ([m.area, m.rooms, *[(m.tier == level).astype(float) for level in TIER_LEVELS[1:]]], m.price),
        "loglog": ([np.log(pos.area)], np.log(pos.price)),
    }
    models, fits = {r["model"]: r for r in A.compare_models(spark, mid_dir).collect()}, {}
    for name, (columns, y) in designs.items():
        X, y = np.column_stack([np.ones(len(y)), *columns]), y.to_numpy()
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        e, (n, k) = y - X @ beta, X.shape
        fits[name] = beta, e, X @ beta
        r2 = 1 - e @ e / ((y - y.mean()) ** 2).sum()
        want = [n, k, r2, 1 - (1 - r2) * (n - 1) / (n - k), r2 / (k - 1) / ((1 - r2) / (n - k)), n * (math.log(2 * math.pi * (e @ e) / n) + 1) + 2 * k]
        assert [models[name][c] for c in ("n", "k", "r_squared", "adj_r_squared", "f_stat", "aic")] == pytest.approx(want, rel=1e-7)

    _, e, fitted = fits["multiple"]
    assert list(A.error_metrics(spark, mid_dir).first()) == pytest.approx([len(e), np.abs(e).mean(), (e * e).mean()], rel=1e-8)

    curves = A.fitted_curve(spark, mid_dir).toPandas().sort_values("j")
    for name, model, rows in (("linear", "simple", d), ("loglog", "loglog", pos)):
        (a, b), own = fits[model][0], curves[curves.model == name]
        grid = np.linspace(rows.area.min(), rows.area.max(), 100)
        assert np.allclose(own.area, grid) and np.allclose(own.fitted, a + b * grid if name == "linear" else np.exp(a + b * np.log(grid)))

    low, width = fitted.min(), (fitted.max() - fitted.min()) / 10
    place = np.minimum((fitted - low) // width, 9).astype(int) + 1
    spread = A.residual_spread(spark, mid_dir).orderBy("bin").toPandas()
    assert spread.bin.tolist() == sorted(set(place))
    for r in spread.itertuples():
        own = e[place == r.bin]
        assert [r.n, r.mean_residual, r.fitted_from] == pytest.approx([len(own), own.mean(), low + (r.bin - 1) * width], rel=1e-6)
        assert len(own) < 2 or r.sd_residual == pytest.approx(own.std(ddof=1), rel=1e-6)


def test_declared_levels_fix_the_terms(spark):
    rows = [(k, 50.0 + k % 9, 1 + k % 4, 60000.0 + 977 * (k % 31), TIER_LEVELS[k % 3]) for k in range(60)]
    df = spark.createDataFrame(rows, "id int, area double, rooms int, price double, tier string")
    with pytest.raises(ValueError, match="rank-deficient"):
        regression.fit_ols(df, "price", ["area", "rooms"], [A.TIER])
    other = df.withColumn("tier", F.lit("elsewhere"))
    assert regression.complete_rows(other, "price", ["area"], [A.TIER]).count() == 0
