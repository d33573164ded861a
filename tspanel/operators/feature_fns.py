"""Example per-series feature functions in the form that
:func:`tspanel.operators.features.custom_features` applies:
``fn(values, period) -> {name: value}`` on the values in time order."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _tiles(x: np.ndarray, width: int) -> list[np.ndarray]:
    return [x[i : i + width] for i in range(0, len(x), width)]


def lumpiness(x: np.ndarray, period: int) -> dict[str, float]:
    """Variance of the variances of consecutive non-overlapping windows of
    one period (ten values for non-seasonal data)."""
    width = period if period > 1 else 10
    v = [np.var(t, ddof=1) for t in _tiles(x, width) if len(t) > 1]
    return {"lumpiness": float(np.var(v, ddof=1)) if len(v) > 1 else float("nan")}


def stability(x: np.ndarray, period: int) -> dict[str, float]:
    """Variance of the means of consecutive non-overlapping windows."""
    width = period if period > 1 else 10
    m = [np.mean(t) for t in _tiles(x, width) if len(t) > 0]
    return {"stability": float(np.var(m, ddof=1)) if len(m) > 1 else float("nan")}


def crossing_points(x: np.ndarray, period: int) -> dict[str, float]:
    """Number of times the series crosses its median."""
    if len(x) < 2:
        return {"crossing_points": float("nan")}
    above = x > np.median(x)
    return {"crossing_points": float(np.sum(above[1:] != above[:-1]))}


def flat_spots(x: np.ndarray, period: int) -> dict[str, float]:
    """Longest run of values in the same tenth of the series' range."""
    if len(x) == 0 or np.ptp(x) == 0:
        return {"flat_spots": float(len(x)) if len(x) else float("nan")}
    bins = np.minimum(((x - x.min()) / np.ptp(x) * 10).astype(int), 9)
    best = run = 1
    for a, b in zip(bins[:-1], bins[1:]):
        run = run + 1 if a == b else 1
        best = max(best, run)
    return {"flat_spots": float(best)}


EXAMPLE_FEATURES = [lumpiness, stability, crossing_points, flat_spots]
EXAMPLE_NAMES = ["lumpiness", "stability", "crossing_points", "flat_spots"]
