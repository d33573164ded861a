"""Autocorrelation, features, scaling, principal components and outlier
factors against brute-force NumPy on the same series."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tspanel.plans import load, tourism


def acf_np(x: np.ndarray, k: int) -> float | None:
    n = len(x)
    if n == 0 or np.all(x == x[0]):
        return None
    if k == 0:
        return 1.0
    if k >= n:
        return 0.0
    m = x.mean()
    return float(np.sum((x[k:] - m) * (x[:-k] - m)) / np.sum((x - m) ** 2))


def tourism_series(data_dir: str) -> dict[str, np.ndarray]:
    df = pd.read_parquet(os.path.join(data_dir, "tourism.parquet")).drop_duplicates(["unique_id", "ds"])
    df = df[df["y"].notna()].sort_values(["unique_id", "ds"])
    return {k: g["y"].to_numpy() for k, g in df.groupby("unique_id")}


def acf_features_np(x: np.ndarray, season: int) -> dict[str, float | None]:
    out = {}
    for name, seq in (("x", x), ("diff1", np.diff(x)), ("diff2", np.diff(x, 2))):
        r1 = acf_np(seq, 1) if len(seq) >= 1 else None
        rs = [acf_np(seq, k) for k in range(1, 11)] if len(seq) > 10 else None
        s10 = None if rs is None or any(r is None for r in rs) else float(sum(r * r for r in rs))
        prefix = "x" if name == "x" else name
        out[f"{prefix}_acf1"] = r1
        out[f"{prefix}_acf10"] = s10
    out["seas_acf1"] = acf_np(x, season) if len(x) > season else None
    return out


def close(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    return b is not None and abs(a - b) <= tol * max(1.0, abs(b))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tourism_acf_features_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = tourism.tourism_acf_features(spark, data_dir).toPandas().set_index("unique_id")
    series = tourism_series(data_dir)
    assert set(got.index) == set(series)
    for key, x in series.items():
        want = acf_features_np(x, 4)
        for col, v in want.items():
            g = got.loc[key, col]
            assert close(None if pd.isna(g) else float(g), v), (key, col, g, v)


def scaled_np(data_dir: str) -> pd.DataFrame:
    rows = []
    for key, x in tourism_series(data_dir).items():
        f = acf_features_np(x, 4)
        if all(v is not None for v in f.values()):
            rows.append({"unique_id": key, **f})
    df = pd.DataFrame(rows).set_index("unique_id")
    sd = df.std(ddof=0)
    out = (df - df.mean()) / sd.where(sd > 0, 1.0)
    out.loc[:, sd[sd <= 0].index] = 0.0
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scaled_features_and_pca(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = scaled_np(data_dir)
    got = tourism.tourism_scaled_features(spark, data_dir).toPandas().set_index("unique_id").loc[want.index, want.columns]
    np.testing.assert_allclose(got.to_numpy(), want.to_numpy(), atol=1e-8)
    pca = tourism.tourism_feature_pca(spark, data_dir).toPandas().set_index("unique_id").loc[want.index]
    x = want.to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x.T, ddof=0))
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for a in range(2):
        v = vecs[:, a]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        np.testing.assert_allclose(pca[f"pc{a + 1}"].to_numpy(), x @ v, atol=1e-6)
        np.testing.assert_allclose(pca[f"explained{a + 1}"].to_numpy(), vals[a] / vals.sum(), atol=1e-9)


def lof_np(x: np.ndarray, k: int) -> np.ndarray:
    n = len(x)
    k = min(k, n - 1)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    kd = np.sort(d, axis=1)[:, k - 1]
    nb = [np.nonzero(d[i] <= kd[i])[0] for i in range(n)]
    lrd = np.array([1.0 / (np.mean(np.maximum(kd[nb[i]], d[i, nb[i]])) + 1e-10) for i in range(n)])
    return np.array([np.mean(lrd[nb[i]] / lrd[i]) for i in range(n)])


def test_lof_matches_brute_force_on_made_up_points(spark):
    # Made-up clustered points with a few far-away ones and exact copies.
    from tspanel.operators.features import local_outlier_factor

    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 1, (150, 3)), rng.normal(6, 0.5, (60, 3)), [[20, 20, 20], [-15, 0, 4]]])
    pts = np.vstack([pts, pts[:5]])
    rows = [(f"p{i:03d}", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    got = local_outlier_factor(df, ["id"], ["a", "b", "c"], 20).toPandas().set_index("id").sort_index()
    want = lof_np(pts, 20)
    np.testing.assert_allclose(got["lof"].to_numpy(), want, rtol=1e-6)
    assert bool(got.loc["p210", "is_outlier"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tourism_outliers_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want_x = scaled_np(data_dir)
    got = tourism.tourism_feature_outliers(spark, data_dir).toPandas().set_index("unique_id").loc[want_x.index]
    if len(want_x) >= 2:
        np.testing.assert_allclose(got["lof"].to_numpy(), lof_np(want_x.to_numpy(), 20), rtol=1e-6)


def test_daily_acf_matches_numpy(spark, small_dir):
    got = load.load_daily_acf(spark, small_dir).toPandas()
    daily = load.load_daily_totals(spark, small_dir).where("n_hours = 24").toPandas().sort_values(["zone_id", "date"])
    for zone, g in daily.groupby("zone_id"):
        x = g["total_load"].to_numpy()
        for k in range(15):
            v = got[(got.zone_id == zone) & (got.lag == k)]["acf"].iloc[0]
            assert close(None if pd.isna(v) else float(v), acf_np(x, k))


def test_daily_acf_features_match_numpy(spark, odd_dir):
    got = load.load_daily_acf_features(spark, odd_dir).toPandas().set_index("zone_id")
    daily = load.complete_days(spark, odd_dir).toPandas().sort_values(["zone_id", "date"])
    assert set(got.index) == set(daily["zone_id"])
    for zone, g in daily.groupby("zone_id"):
        want = acf_features_np(g["total_load"].to_numpy(), 7)
        for col, v in want.items():
            value = got.loc[zone, col]
            assert close(None if pd.isna(value) else float(value), v), (zone, col, value, v)
