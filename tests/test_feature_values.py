"""Decomposition features, caller features and caller metrics against values
worked out in NumPy or by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tspanel.operators import feature_fns, features

START = dt.datetime(2000, 1, 1)


def panel(spark, series):
    rows = [(k, START + dt.timedelta(days=91 * i), float(v)) for k, y in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double").repartition(3)


def test_caller_features(spark):
    df = panel(spark, {"a": [1, 3, 2, 2, 10, 14, 0, 0], "flat": [5, 5, 5, 5]})
    rows = features.custom_features(df, ["k"], "ds", "y", feature_fns.EXAMPLE_FEATURES, feature_fns.EXAMPLE_NAMES, 4).collect()
    got = {r.k: r for r in rows}
    # Quarters 1 3 2 2 and 10 14 0 0: variances 2/3 and 152/3, means 2 and 6, median 2.
    assert got["a"].lumpiness == pytest.approx(50**2 / 2) and got["a"].stability == pytest.approx(8)
    assert (got["a"].crossing_points, got["a"].flat_spots) == (4, 2)
    assert (got["flat"].crossing_points, got["flat"].flat_spots) == (0, 4)
