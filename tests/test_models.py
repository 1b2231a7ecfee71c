"""Forecasting jobs against brute-force per-series versions of their rules."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tests.frames import assert_same_rows, duck
from wattcast.plans import models, training_sql

H = pd.Timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    tr = duck(training_sql.BUILD_TRAINING_TABLE, tables_dir)
    tr["time"] = pd.to_datetime(tr["time"])
    return tables_dir, tr


def _frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


def test_seasonal_naive(spark, case):
    tables_dir, tr = case
    exp = brute.seasonal(tr, 24)
    rows = [(item, t, v) for (item, _), path in exp.items() for t, v in path]
    got = models.forecast_seasonal_naive(spark, tables_dir)
    assert_same_rows(got, _frame(rows, ["item_id", "time", "mean"]))


def test_backtest_windows(spark, case):
    tables_dir, tr = case
    assert_same_rows(models.backtest_windows(spark, tables_dir), brute.backtest_rows(tr))


def test_rolling_origin_and_scores(spark, case):
    tables_dir, tr = case
    s = brute.series_scores(tr)
    exp = s[["item_id", "model", "fold", "n_hours", "mae", "mase"]]
    assert_same_rows(models.rolling_origin_backtest(spark, tables_dir), exp)

    agg = []
    for (model, fold), g in s.groupby(["model", "fold"]):
        mase = g["mase"].dropna()
        agg.append(
            (model, fold, int(g["n_hours"].sum()),
             g["sum_e"].sum() / g["sum_y"].sum() if g["sum_y"].sum() else None,
             mase.mean() if len(mase) else None)
        )
    scores = _frame(agg, ["model", "fold", "n_hours", "wape", "mase"])
    assert_same_rows(models.score_forecasts(spark, tables_dir), scores)

    loss = scores.groupby("model")["mase"].mean()
    order = sorted(loss.index, key=lambda m: (np.isnan(loss[m]), loss[m], m))
    ranks = [(m, loss[m], i + 1, i == 0) for i, m in enumerate(order)]
    assert_same_rows(
        models.rank_models(spark, tables_dir), _frame(ranks, ["model", "loss", "rank_no", "best"])
    )

    best = []
    for item, g in s.groupby("item_id"):
        per = g.groupby("model").agg(loss=("mae", "mean"), n=("mae", "size"))
        m = sorted(per.index, key=lambda k: (per.loc[k, "loss"], k))[0]
        best.append((item, m, per.loc[m, "loss"], per.loc[m, "n"]))
    assert_same_rows(
        models.best_baseline_per_series(spark, tables_dir),
        _frame(best, ["item_id", "model", "loss", "n_folds"]),
    )


def test_quantiles_and_coverage(spark, case):
    tables_dir, tr = case
    s = brute.series_scores(tr, models=(("seasonal_24", 24),))
    means = brute.seasonal(tr, 24)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    rows = []
    for (item, _), path in means.items():
        errs = [e for es in s.loc[s["item_id"] == item, "errs"] for e in es]
        r = np.percentile(errs, [q * 100 for q in qs]) if errs else [None] * 9
        for t, v in path:
            rows.append((item, t, v, *[(v + x) if x is not None else None for x in r]))
    cols = ["item_id", "time", "mean"] + [f"q{int(q * 100)}" for q in qs]
    got = models.forecast_quantiles(spark, tables_dir)
    assert_same_rows(got, _frame(rows, cols))
    pdf = got.toPandas().dropna()
    q = pdf[cols[3:]].to_numpy()
    assert (np.diff(q, axis=1) >= -1e-12).all()

    cov = []
    for item, g in s.groupby("item_id"):
        older = [e for es in g.loc[g["fold"] >= 2, "errs"] for e in es]
        newest = g[g["fold"] == 1]
        if not older or newest.empty:
            continue
        r = np.percentile(older, [q * 100 for q in qs])
        fold_c = [c for k, c in brute.folds(tr)[item] if k == 1][0]
        series = brute.grid_series(tr)[item]
        f = brute.filled_before(series, fold_c)
        ys, fcs = [], []
        for j in range(168):
            t = fold_c + j * H
            a = series.get(t, np.nan)
            if pd.isna(a):
                continue
            ys.append(a)
            fcs.append(f[fold_c - 24 * H + (j % 24) * H])
        ys, fcs = np.array(ys), np.array(fcs)
        inside = np.mean((fcs + r[0] <= ys) & (ys <= fcs + r[8]))
        pin = []
        for i, qv in enumerate(qs):
            d = ys - (fcs + r[i])
            pin.append(2 * np.sum(np.maximum(qv * d, (qv - 1) * d)) / np.sum(np.abs(ys)))
        cov.append((item, len(ys), inside, np.mean(pin)))
    assert_same_rows(
        models.interval_coverage(spark, tables_dir),
        _frame(cov, ["item_id", "n_hours", "coverage", "wql"]),
    )


def test_approx_residual_quantiles_rank_error(spark, case):
    tables_dir, tr = case
    s = brute.series_scores(tr, models=(("seasonal_24", 24),))
    got = models.approx_residual_quantiles(spark, tables_dir).toPandas()
    for item, g in got.groupby("item_id"):
        errs = np.array([e for es in s.loc[s["item_id"] == item, "errs"] for e in es])
        n = len(errs)
        assert (g["n"] == n).all()
        for q, r in zip(g["q"], g["residual"]):
            rank = np.sum(errs <= r)
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1e-9


def _histories(tr):
    out = {}
    for item, s in brute.grid_series(tr).items():
        f = brute.filled_before(s, s.index.max() + H)
        if f is not None:
            out[item] = f
    return out


def test_ets_and_theta(spark, case):
    tables_dir, tr = case
    ets_rows, theta_rows = [], []
    for item, f in _histories(tr).items():
        y = f.to_numpy(float)
        if len(y) < 48:
            continue
        c = f.index.max() + H
        path, _ = brute.ets(y)
        ets_rows += [(item, c + (h - 1) * H, v) for h, v in enumerate(path, 1)]
        theta_rows += [(item, c + (h - 1) * H, v) for h, v in enumerate(brute.theta(y), 1)]
    cols = ["item_id", "time", "mean"]
    assert_same_rows(models.forecast_ets(spark, tables_dir), _frame(ets_rows, cols), rtol=1e-7)
    assert_same_rows(models.forecast_theta(spark, tables_dir), _frame(theta_rows, cols), rtol=1e-7)


def test_parameter_fits(spark, case):
    tables_dir, tr = case
    grid = list(itertools.product([0.05, 0.1, 0.2, 0.3, 0.5], [0.01, 0.05, 0.1], [0.05, 0.1, 0.2], [0.9, 0.98]))
    alphas = [round(0.05 * i, 2) for i in range(1, 20)]
    ets_rows, theta_rows = [], []
    for item, f in _histories(tr).items():
        y = f.to_numpy(float)
        if len(y) < 48:
            continue
        sses = [brute.ets(y, *p, horizon=1)[1] for p in grid]
        i = int(np.argmin(sses))
        ets_rows.append((item, *grid[i], sses[i]))
        x, _ = brute.theta_adjusted(y)
        tsse = [brute.theta_sse(x, a) for a in alphas]
        j = int(np.argmin(tsse))
        theta_rows.append((item, alphas[j], tsse[j]))
    assert_same_rows(
        models.fit_ets_parameters(spark, tables_dir),
        _frame(ets_rows, ["item_id", "alpha", "beta", "gamma", "phi", "sse"]),
        rtol=1e-7,
    )
    assert_same_rows(
        models.fit_theta_alpha(spark, tables_dir),
        _frame(theta_rows, ["item_id", "alpha", "sse"]),
        rtol=1e-7,
    )


def _lag_frame(tr):
    rows = []
    for item, g in tr.groupby("item_id"):
        g = g.set_index("time").sort_index()
        idx = pd.date_range(g.index.min(), g.index.max(), freq="h")
        g = g.reindex(idx)
        ef = g["emissionfactor"].astype(float)
        scale = ef.abs().mean()
        out = pd.DataFrame(
            {
                "item_id": item,
                "time": idx,
                "hour_of_day": idx.hour,
                "weekday": idx.weekday,
                "emissionfactor": ef.values,
                "ef_lag168": ef.shift(168).values,
                "ef_lag336": ef.shift(336).values,
                "volume_lag168": g["total_volume"].astype(float).shift(168).values,
                "ef_scaled": (ef / scale).values if scale and scale != 0 else np.nan,
                "volume_green": g["volume_green"].astype(float).values,
                "weekend": g["weekend"].values,
                "air_temperature": g["air_temperature"].astype(float).values,
            }
        )
        rows.append(out)
    return pd.concat(rows, ignore_index=True)


def test_lag_calendar_features(spark, case):
    tables_dir, tr = case
    exp = _lag_frame(tr)
    got = models.lag_calendar_features(spark, tables_dir)
    assert_same_rows(got, exp[got.columns])


def test_direct_linear_model(spark, case):
    tables_dir, tr = case
    f = _lag_frame(tr)
    f["cutoff"] = f.groupby("item_id")["time"].transform("max") - 167 * H
    feats = ["volume_green", "weekend", "air_temperature", "ef_lag168"]
    for h in range(1, 24):
        f[f"h{h}"] = (f["hour_of_day"] == h).astype(float)
    f["weekend"] = f["weekend"].astype(float)
    cols = feats + [f"h{h}" for h in range(1, 24)]
    train = f[(f["time"] < f["cutoff"])].dropna(subset=["emissionfactor", *cols])
    X = np.column_stack([np.ones(len(train)), train[cols].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(X, train["emissionfactor"].to_numpy(float), rcond=None)
    test = f[f["time"] >= f["cutoff"]].dropna(subset=cols)
    pred = np.column_stack([np.ones(len(test)), test[cols].to_numpy(float)]) @ beta
    exp = pd.DataFrame({"item_id": test["item_id"], "time": test["time"], "mean": pred})
    assert_same_rows(models.forecast_direct(spark, tables_dir), exp, rtol=1e-6, atol=1e-8)


def test_recursive_linear_model(spark, case):
    tables_dir, tr = case
    f = _lag_frame(tr)
    f["weekend"] = f["weekend"].astype(float)
    f["y1"] = f.groupby("item_id")["emissionfactor"].shift(1)
    f["y24"] = f.groupby("item_id")["emissionfactor"].shift(24)
    f["cutoff"] = f.groupby("item_id")["time"].transform("max") - 167 * H
    cols = ["y1", "y24", "volume_green", "weekend", "air_temperature"]
    train = f[f["time"] < f["cutoff"]].dropna(subset=["emissionfactor", *cols])
    X = np.column_stack([np.ones(len(train)), train[cols].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(X, train["emissionfactor"].to_numpy(float), rcond=None)
    rows = []
    for item, g in f.groupby("item_id"):
        g = g.set_index("time")
        c = g["cutoff"].iloc[0]
        y = {t: v for t, v in g["emissionfactor"].items() if t < c}
        for k in range(168):
            t = c + k * H
            if t not in g.index:
                break
            x = [y.get(t - H, np.nan), y.get(t - 24 * H, np.nan), g.at[t, "volume_green"],
                 g.at[t, "weekend"], g.at[t, "air_temperature"]]
            if any(pd.isna(v) for v in x):
                break
            p = beta[0] + float(np.dot(beta[1:], x))
            y[t] = p
            rows.append((item, t, p))
    exp = _frame(rows, ["item_id", "time", "mean"])
    assert_same_rows(models.forecast_recursive(spark, tables_dir), exp, rtol=1e-6, atol=1e-8)


def test_ensemble_weights(spark, case):
    tables_dir, tr = case
    series = brute.grid_series(tr)
    seasons = {"naive": 1, "seasonal_24": 24, "seasonal_168": 168}
    scored = []
    for item, fs in brute.folds(tr).items():
        s = series[item]
        for _, c in fs:
            f = brute.filled_before(s, c)
            if f is None or len(f) < 48:
                continue
            y = f.to_numpy(float)
            cand = {m: [f[c - k * H + (j % k) * H] for j in range(168)] for m, k in seasons.items()}
            cand["ets"] = brute.ets(y)[0]
            cand["theta"] = brute.theta(y)
            for j in range(168):
                a = s.get(c + j * H, np.nan)
                if pd.isna(a):
                    continue
                scored.append((a, {m: v[j] for m, v in cand.items()}))
    names = sorted(["naive", "seasonal_24", "seasonal_168", "ets", "theta"])
    counts = {m: 0 for m in names}
    for k in range(10):
        def loss(m):
            return sum(
                abs(a - (sum(counts[n] * fc[n] for n in names) + fc[m]) / (k + 1)) for a, fc in scored
            )
        best = min(names, key=lambda m: (loss(m), m))
        counts[best] += 1
    exp = _frame([(m, c / 10) for m, c in counts.items()], ["model", "weight"])
    assert_same_rows(models.ensemble_forecast(spark, tables_dir), exp)


def test_backtest_error_by_lead(spark, case):
    tables_dir, tr = case
    series = brute.grid_series(tr)
    rows = []
    for item, fs in brute.folds(tr).items():
        s = series[item]
        for name, m in (("naive", 1), ("seasonal_24", 24), ("seasonal_168", 168)):
            for _, c in fs:
                f = brute.filled_before(s, c)
                if f is None:
                    continue
                for j in range(168):
                    a = s.get(c + j * H, np.nan)
                    if not pd.isna(a):
                        rows.append((name, j + 1, a - f[c - m * H + (j % m) * H]))
    errs = _frame(rows, ["model", "lead_hour", "e"])
    exp = errs.groupby(["model", "lead_hour"]).agg(
        n_hours=("e", "size"), mae=("e", lambda x: np.abs(x).mean()), bias=("e", "mean")
    ).reset_index()
    assert_same_rows(models.backtest_error_by_lead(spark, tables_dir), exp)


def test_zone_forecast_rollup(spark, case):
    tables_dir, tr = case
    zones = duck("SELECT point_id, zone FROM grid_points", tables_dir)
    zone_of = dict(zip(zones["point_id"], zones["zone"]))

    def paths(col):
        out = {}
        for item, s in brute.grid_series(tr, col).items():
            c = s.index.max() + H
            if (c - s.index.min()) / H < 24:
                continue
            f = brute.filled_before(s, c)
            if f is None:
                continue
            out[item] = {c + k * H: float(f[c - 24 * H + (k % 24) * H]) for k in range(168)}
        return out

    ef, vol = paths("emissionfactor"), paths("total_volume")
    rows = []
    for item in set(ef) & set(vol):
        if item not in zone_of:
            continue
        for t, v in ef[item].items():
            if t in vol[item]:
                rows.append((zone_of[item], t, vol[item][t], vol[item][t] * v))
    per = _frame(rows, ["zone", "time", "volume", "num"])
    exp = per.groupby(["zone", "time"]).agg(
        n_points=("volume", "size"), total_volume=("volume", "sum"), num=("num", "sum")
    ).reset_index()
    exp["emissionfactor"] = np.where(exp["total_volume"] != 0, exp["num"] / exp["total_volume"], np.nan)
    got = models.zone_forecast_rollup(spark, tables_dir)
    assert_same_rows(got, exp[["zone", "time", "n_points", "total_volume", "emissionfactor"]])
