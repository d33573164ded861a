"""Forecasts of series and of their totals by two groupings, made to add up."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cell_shifts(cells: pd.DataFrame) -> np.ndarray:
    """How far every series of a cell moves down from its own forecast.

    A cell is a pair of groups (``a``, ``b``) with ``n`` series, whose own
    forecasts sum to ``own``; ``base_a``, ``base_b`` and ``base_all`` are the
    forecasts of its groups and of the total.  At the least weighted squares a
    series moves by the sum of three numbers, its groups' and the total's
    excess over their forecasts per series, which solve one linear system."""
    a, b = pd.factorize(cells["a"])[0], pd.factorize(cells["b"])[0]
    n_a, n_b = a.max() + 1, b.max() + 1
    member = np.zeros((len(cells), n_a + n_b + 1))
    rows = np.arange(len(cells))
    member[rows, a] = member[rows, n_a + b] = member[:, -1] = 1.0
    n = cells["n"].to_numpy(float)
    base = np.empty(n_a + n_b + 1)
    base[a], base[n_a + b], base[-1] = cells["base_a"], cells["base_b"], cells["base_all"].iloc[0]
    overlap = member.T @ (member * n[:, None])
    excess = member.T @ cells["own"].to_numpy(float) - base
    return member @ np.linalg.solve(overlap + np.diag(n @ member), excess)


def reconciled(series: DataFrame, groups: DataFrame, time_col: str) -> DataFrame:
    """``series`` with ``forecast``: values that add up over all groupings and
    minimise the squared distance from every forecast, divided by the number
    of series it covers.

    ``series`` has ``a``, ``b`` (its groups, not null), ``time_col`` and
    ``base``; ``groups`` has ``level`` ('a', 'b' or 'all'), ``name``,
    ``time_col`` and ``base``.  Only one row per pair of groups meets in a
    task, however many series there are."""
    cells = series.groupBy("a", "b", time_col).agg(F.count(F.lit(1)).alias("n"), F.sum("base").alias("own"))
    for level in ("a", "b"):
        own = groups.where(F.col("level") == level).select(F.col("name").alias(level), time_col, F.col("base").alias(f"base_{level}"))
        cells = cells.join(own, [level, time_col])
    cells = cells.join(groups.where("level = 'all'").select(time_col, F.col("base").alias("base_all")), time_col)
    types = dict(cells.dtypes)

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        return part[["a", "b", time_col]].assign(shift=cell_shifts(part))

    shifts = cells.groupBy(time_col).applyInPandas(solve, f"a string, b string, {time_col} {types[time_col]}, shift double")
    return series.join(shifts, ["a", "b", time_col]).withColumn("forecast", F.col("base") - F.col("shift")).drop("shift")
