"""Reconciled forecasts against a plain weighted least-squares projection."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tspanel.plans import tourism, tourism_outlook


def own_forecast(y: np.ndarray) -> np.ndarray:
    def forecasts(v: np.ndarray) -> list[np.ndarray | None]:
        k, n = np.arange(1, 9), len(v)
        return [
            np.full(8, v[-1]),
            np.array([v[n - 4 + (i - 1) % 4] for i in k]) if n >= 4 else None,
            np.full(8, v.mean()),
            v[-1] + k * (v[-1] - v[0]) / (n - 1) if n >= 2 else None,
        ]

    errors = [] if len(y) < 9 else [np.inf if f is None else np.abs(f - y[-8:]).mean() for f in forecasts(y[:-8])]
    return forecasts(y)[int(np.argmin(errors)) if errors else 0]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_forecasts_equal_a_plain_projection(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = tourism_outlook.tourism_reconciled_forecast(spark, data_dir).toPandas().set_index(["level", "node", "ds"])
    raw = tourism.series(spark, data_dir).toPandas()
    last = raw["ds"].max()
    series = {}
    for key, part in raw.dropna(subset=["y"]).groupby("unique_id"):
        y = part.set_index("ds")["y"].sort_index()
        series[key] = y.reindex(pd.date_range(y.index[0], last, freq="QS")).interpolate()
    wide = pd.DataFrame(series)
    nodes = {("series", k): [k] for k in wide}
    for k in wide:
        state, purpose = k.split("-")[-2:] if k.count("-") > 1 else (None, None)
        for node in (("state", state), ("purpose", purpose), ("total", "total")):
            nodes.setdefault(node, []).append(k)
    member = np.array([[k in set(below) for k in wide] for below in nodes.values()], dtype=float)
    base = np.array([own_forecast(wide[below].sum(axis=1, min_count=1).dropna().to_numpy()) for below in nodes.values()])
    weight = 1 / np.sqrt(member.sum(axis=1, keepdims=True))
    want = member @ np.linalg.lstsq(member * weight, base * weight, rcond=None)[0]
    assert len(got) == 8 * len(nodes)
    for i, (level, node) in enumerate(nodes):
        mine = got.loc[(level, node)].sort_index()
        assert mine.index[0] == last + pd.DateOffset(months=3)
        np.testing.assert_allclose(mine["base"], base[i], rtol=1e-9)
        np.testing.assert_allclose(mine["forecast"], want[i], rtol=1e-7, atol=1e-7)


def test_short_missing_and_unnamed_series(spark):
    import datetime as dt

    at = [dt.datetime(2015 + q // 4, 1 + 3 * (q % 4), 1) for q in range(12)]
    rows = [("A-B-S-P", t, 2.0) for t in at] + [("plain", at[10], 5.0), (None, at[0], 1.0), ("empty-S-P", at[3], None)]
    df = spark.createDataFrame(rows, "unique_id string, ds timestamp_ntz, y double")
    from pyspark.sql import functions as F

    got = tourism_outlook.reconciled_outlook(df, F.lit(at[-1]).cast("timestamp_ntz")).toPandas()
    assert len(got) == 8 * (3 + 2 + 2 + 1) and not got["forecast"].isna().any()
    sums = got.groupby(["level", "ds"])["forecast"].sum().unstack("ds")
    np.testing.assert_allclose(sums.to_numpy(), np.tile(sums.loc["total"].to_numpy(), (4, 1)))
    nothing = tourism_outlook.reconciled_outlook(df.limit(0), F.lit(None).cast("timestamp_ntz"))
    assert nothing.collect() == []
