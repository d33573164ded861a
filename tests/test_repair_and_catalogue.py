"""Repaired histories, system peaks and the catalogue of series against plain
Python on made-up rows and on the odd copy of the tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from tspanel.plans import catalogue, load


def test_monthly_peak_and_every_part_in_it(spark):
    at = lambda m, d, h: dt.datetime(2005, m, d, h)
    rows = [(1, at(1, 1, 0), 5.0), (1, at(1, 1, 1), 9.0), (2, at(1, 1, 0), 7.0), (2, at(1, 1, 1), 3.0), (3, at(1, 1, 2), 1.0), (1, at(2, 1, 0), 0.0), (2, at(2, 1, 0), 0.0)]
    got = sorted(load.peak_shares(spark.createDataFrame(rows, "zone_id long, ds timestamp_ntz, load double")).collect())
    jan, feb = dt.datetime(2005, 1, 1), dt.datetime(2005, 2, 1)  # both hours of January draw 12: the earlier one counts
    assert [tuple(r) for r in got] == [
        (jan, 1, jan, 12.0, 5.0, 5 / 12, 9.0, 5 / 9), (jan, 2, jan, 12.0, 7.0, 7 / 12, 7.0, 1.0),
        (feb, 1, feb, 0.0, 0.0, None, 0.0, None), (feb, 2, feb, 0.0, 0.0, None, 0.0, None),
    ]


def test_catalogue_counts_the_stored_panel(spark, odd_dir, tmp_path):
    path = str(tmp_path / "panel")
    got = catalogue.series_catalogue(spark, odd_dir, path).toPandas()
    panel = spark.read.parquet(path).toPandas()
    assert got["n"].sum() == len(panel) and not panel.duplicated(["source", "unique_id", "ds"]).any()
    assert set(got["source"]) == set(catalogue.FREQUENCIES)
    codes = {"hour": "h", "week": "W-SUN", "month": "M", "quarter": "Q", "year": "Y"}
    series = {k: g for k, g in panel.groupby(["source", "unique_id"], observed=True)}
    for r in got.itertuples():
        part = series[r.source, r.unique_id]
        periods = part["ds"].dt.to_period(codes[r.frequency])
        whole = (periods.max() - periods.min()).n + 1
        assert (r.first_ds, r.last_ds, r.n, r.n_missing) == (part["ds"].min(), part["ds"].max(), len(part), whole - periods.nunique())
        assert r.mean_y == pytest.approx(part["y"].mean())
    source = pd.read_parquet(os.path.join(odd_dir, "employment.parquet")).dropna(subset="y").drop_duplicates(["unique_id", "ds"])
    assert (panel["source"] == "employment").sum() == len(source)
