"""Chosen models, next week's forecasts and their ranges against plain loops
over the origins."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tspanel.plans import load_outlook

SEASONS = {"naive": 1, "24hour_naive": 24, "week_naive": 168, "year_naive": 8070}
START = dt.datetime(2005, 3, 1, 7)


def forecast(y, season, steps=168):
    return [y[len(y) - season + k % season] for k in range(steps)] if len(y) >= season else None


def plain(y, filled):
    """Model, mean absolute error and next week of one series."""
    best = ("naive", None)
    for name, season in SEASONS.items():
        errors = []
        for back in (168, 336, 504, 672):
            f = forecast(y[: max(len(y) - back, 0)], season)
            if f is None:
                break
            at = range(len(y) - back, len(y) - back + 168)
            errors += [abs(y[i] - v) for i, v in zip(at, f) if not filled[i]]
        else:
            if errors and (best[1] is None or np.mean(errors) < best[1] - 1e-9):
                best = (name, np.mean(errors))
    return *best, forecast(y, SEASONS[best[0]])


def plain_bounds(y, filled, name, hour):
    """Quantiles of the model's errors at one hour of day over 52 origins."""
    errors = []
    for back in range(168, 53 * 168, 168):
        f = forecast(y[: max(len(y) - back, 0)], SEASONS[name])
        for k, v in enumerate(f or []):
            i = len(y) - back + k
            if not filled[i] and (START + dt.timedelta(hours=i)).hour == hour:
                errors.append(y[i] - v)
    return len(errors), np.quantile(errors, [0.025, 0.1, 0.9, 0.975]) if errors else [None] * 4


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(3)
    t = np.arange(9500)
    out = {
        1: 100 + 30 * np.sin(t * 2 * np.pi / 24) + rng.normal(size=9500),
        2: 100 + 30 * (t // 24 % 7 > 4) + 10 * np.sin(t * 2 * np.pi / 24) + rng.normal(size=9500),
        3: rng.normal(size=9500).cumsum(),
        4: rng.normal(size=700), 5: rng.normal(size=100), 6: np.array([4.0]), 7: np.full(1000, 5.0),
    }
    return {z: (y.round(3).tolist(), (rng.random(len(y)) < 0.1).tolist()) for z, y in out.items()}


@pytest.fixture(scope="module")
def hourly(spark, series):
    rows = [(z, START + dt.timedelta(hours=i), v, f) for z, (y, filled) in series.items() for i, (v, f) in enumerate(zip(y, filled))]
    return spark.createDataFrame(rows, "zone_id long, ds timestamp_ntz, load double, filled boolean").repartition(4)


def test_next_week_equals_a_loop_over_origins(series, hourly):
    got = {}
    for r in load_outlook.next_week(hourly).collect():
        got.setdefault(r.zone_id, {})[r.ds] = r
    assert set(got) == set(series)
    for z, (y, filled) in series.items():
        model, mae, ahead = plain(y, filled)
        ends = [START + dt.timedelta(hours=len(y) + k) for k in range(168)]
        assert sorted(got[z]) == ends
        assert {r.model for r in got[z].values()} == {model}
        assert got[z][ends[0]].mae == (None if mae is None else pytest.approx(mae))
        assert [got[z][e].forecast for e in ends] == pytest.approx(ahead)


def test_ranges_equal_a_loop_over_a_year(series, hourly):
    chosen = {z: plain(*s)[0] for z, s in series.items()}
    rows = load_outlook.week_ranges(hourly).collect()
    assert len(rows) == 168 * len(series)
    known = {}
    for r in rows:
        key = (r.zone_id, r.ds.hour)
        if key not in known:
            known[key] = plain_bounds(*series[r.zone_id], chosen[r.zone_id], r.ds.hour)
        n, bounds = known[key]
        assert r.n_errors == n
        got = (r.low_95, r.low_80, r.high_80, r.high_95)
        assert got == (None,) * 4 if n == 0 else np.subtract(got, r.forecast) == pytest.approx(bounds, abs=1e-9)
