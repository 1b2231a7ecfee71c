"""Straightforward per-series implementations of the forecasting rules.

Each function loops over series in pandas/NumPy exactly as the rule reads,
without any of the shortcuts the Spark jobs take (for example, fold history
is truncated at the cutoff and re-filled here). Tests compare the jobs with
these on the small test tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

H = pd.Timedelta(hours=1)


def grid_series(tr: pd.DataFrame, col: str = "emissionfactor") -> dict[int, pd.Series]:
    """Per item, ``col`` on the complete hourly grid from first to last time."""
    out = {}
    for item, g in tr.groupby("item_id"):
        s = g.set_index("time")[col].astype(float).sort_index()
        idx = pd.date_range(s.index.min(), s.index.max(), freq="h")
        out[item] = s.reindex(idx)
    return out


def filled_before(s: pd.Series, cutoff) -> pd.Series | None:
    """History before ``cutoff``, filled forward then leading gaps backward."""
    h = s[s.index < cutoff]
    if h.notna().sum() == 0:
        return None
    return h.ffill().bfill()


def seasonal(tr, m=24, horizon=168, cutoffs=None):
    """``{(item, cutoff): [(time, mean)]}`` for the seasonal-naive rule."""
    out = {}
    for item, s in grid_series(tr).items():
        cs = cutoffs[item] if cutoffs is not None else [s.index.max() + H]
        for c in cs:
            if (c - s.index.min()) / H < m:
                continue
            f = filled_before(s, c)
            if f is None:
                continue
            out[(item, c)] = [
                (c + k * H, float(f[c - m * H + (k % m) * H])) for k in range(horizon)
            ]
    return out


def folds(tr, n=3, horizon=168):
    """``{item: [(fold, cutoff)]}`` per the fold rule."""
    out = {}
    for item, s in grid_series(tr).items():
        last, first = s.index.max(), s.index.min()
        fs = []
        for k in range(1, n + 1):
            c = last + H - k * horizon * H
            if (c - first) / H >= horizon:
                fs.append((k, c))
        out[item] = fs
    return out


def backtest_rows(tr, n=3, horizon=168):
    series = grid_series(tr)
    rows = []
    for item, fs in folds(tr, n, horizon).items():
        s = series[item]
        for k, c in fs:
            for j in range(horizon):
                t = c + j * H
                v = s.get(t, np.nan)
                rows.append((item, k, c, t, None if pd.isna(v) else float(v)))
    return pd.DataFrame(rows, columns=["item_id", "fold", "cutoff", "time", "actual"])


def series_scores(tr, models=(("naive", 1), ("seasonal_24", 24), ("seasonal_168", 168))):
    series = grid_series(tr)
    fl = folds(tr)
    rows = []
    for item, fs in fl.items():
        s = series[item]
        for name, m in models:
            for k, c in fs:
                f = filled_before(s, c)
                if f is None:
                    continue
                errs, ys = [], []
                for j in range(168):
                    t = c + j * H
                    a = s.get(t, np.nan)
                    if pd.isna(a):
                        continue
                    fc = f[c - m * H + (j % m) * H]
                    errs.append(a - fc)
                    ys.append(a)
                if not errs:
                    continue
                d = np.abs(f.values[24:] - f.values[:-24])
                scale = d.mean() if len(d) else np.nan
                mae = float(np.mean(np.abs(errs)))
                rows.append(
                    dict(item_id=item, model=name, fold=k, n_hours=len(errs), mae=mae,
                         mase=mae / scale if scale and scale > 0 else None,
                         sum_e=float(np.sum(np.abs(errs))), sum_y=float(np.sum(np.abs(ys))),
                         errs=errs)
                )
    return pd.DataFrame(rows)


def ets(y, alpha=0.2, beta=0.05, gamma=0.1, phi=0.98, m=24, horizon=168):
    n = len(y)
    lvl = {m: float(np.mean(y[:m]))}
    b = {m: 0.0}
    s = {i: y[i - 1] - lvl[m] for i in range(1, m + 1)}
    sse = 0.0
    for t in range(m + 1, n + 1):
        yt = y[t - 1]
        sse += (yt - lvl[t - 1] - phi * b[t - 1] - s[t - m]) ** 2
        lvl[t] = alpha * (yt - s[t - m]) + (1 - alpha) * (lvl[t - 1] + phi * b[t - 1])
        b[t] = beta * (lvl[t] - lvl[t - 1]) + (1 - beta) * phi * b[t - 1]
        s[t] = gamma * (yt - lvl[t - 1] - phi * b[t - 1]) + (1 - gamma) * s[t - m]
    path = []
    for h in range(1, horizon + 1):
        j = max(i for i in range(n - m + 1, n + 1) if (i - (n + h)) % m == 0)
        path.append(lvl[n] + b[n] * sum(phi**i for i in range(1, h + 1)) + s[j])
    return path, sse


def theta_adjusted(y, m=24):
    n = len(y)
    t = np.arange(1, n + 1)
    mean = np.mean(y)
    s = {j: np.mean(y[(t % m) == j]) - mean for j in range(m)}
    x = np.array([y[i] - s[(i + 1) % m] for i in range(n)])
    return x, s


def theta(y, alpha=0.5, m=24, horizon=168):
    n = len(y)
    x, s = theta_adjusted(y, m)
    t = np.arange(1, n + 1)
    b = np.polyfit(t, x, 1)[0]
    lvl = x[0]
    for i in range(1, n):
        lvl = alpha * x[i] + (1 - alpha) * lvl
    return [
        lvl + (b / 2) * ((h - 1) + 1 / alpha - (1 - alpha) ** n / alpha) + s[(n + h) % m]
        for h in range(1, horizon + 1)
    ]


def theta_sse(x, alpha):
    lvl, sse = x[0], 0.0
    for xt in x[1:]:
        sse += (xt - lvl) ** 2
        lvl = alpha * xt + (1 - alpha) * lvl
    return sse
