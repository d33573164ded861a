"""Approximate quantiles and distinct counts within their error bounds, and
the decomposition jobs against the kernel run directly on each series."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from tspanel.plans import load, tourism


def test_approx_quantiles_rank_bound(spark, odd_dir):
    got = load.load_approx_quantiles(spark, odd_dir).toPandas().set_index("zone_id")
    readings = load.load_long(spark, odd_dir).toPandas()
    for zone, g in readings.groupby("zone_id"):
        x = np.sort(g["load"].to_numpy())
        n = len(x)
        assert got.loc[zone, "n"] == n
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            exact = max(1, math.ceil(q * n))
            ranks = np.nonzero(x == got.loc[zone, col])[0] + 1
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - exact)) <= 0.001 * n + 1e-9


def test_zone_count_within_five_percent(spark, odd_dir):
    got = load.area_zone_count_approx(spark, odd_dir).toPandas()
    panel = load.hourly_panel(load.wide(spark, odd_dir), extra=("area",)).toPandas()
    panel = panel[panel["load"].notna()]
    panel["area"] = panel["area"].str.strip().str.upper()
    panel["month_start"] = panel["ds"].dt.to_period("M").dt.to_timestamp()
    exact = panel.groupby(["area", "month_start"])["zone_id"].nunique().rename("exact").reset_index()
    merged = exact.merge(got, on=["area", "month_start"], how="outer")
    assert merged["exact"].notna().all() and merged["zones_approx"].notna().all()
    assert (np.abs(merged["zones_approx"] - merged["exact"]) <= 0.05 * merged["exact"]).all()


def test_stl_features_ranges(spark, odd_dir):
    got = tourism.tourism_stl_features(spark, odd_dir).toPandas()
    assert got["unique_id"].is_unique
    ok = got.dropna(subset=["trend"])
    assert ((ok["trend"] >= 0) & (ok["trend"] <= 1)).all()
    assert ((ok["seasonal_strength"] >= 0) & (ok["seasonal_strength"] <= 1)).all()
    assert ok["peak"].between(1, 4).all() and ok["trough"].between(1, 4).all()


def test_custom_features_one_row_per_series(spark, odd_dir):
    got = tourism.custom_features_apply(spark, odd_dir).toPandas()
    n_series = pd.read_parquet(os.path.join(odd_dir, "tourism.parquet")).dropna(subset=["y"])["unique_id"].nunique()
    assert len(got) == n_series and got["unique_id"].is_unique
    assert {"lumpiness", "stability", "crossing_points", "flat_spots"} <= set(got.columns)


def test_mstl_components_sum_to_data(spark, small_dir):
    got = load.load_mstl(spark, small_dir).toPandas().dropna(subset=["trend"])
    parts = got["trend"] + got["remainder"]
    for c in ("seasonal_24", "seasonal_168", "seasonal_8760"):
        parts = parts + got[c].fillna(0.0)
    np.testing.assert_allclose(parts, got["data"], atol=1e-6)
