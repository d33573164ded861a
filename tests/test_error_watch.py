"""The streamed weekly errors against one computation over all rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tspanel.plans import load
from tspanel.sources.tables import read_table
from tspanel.streaming import error_watch


def test_any_order_and_restarts_give_the_batch_result(spark, odd_dir, tmp_path):
    inbox, out, progress = (str(tmp_path / n) for n in ("inbox", "out", "progress"))
    wide = read_table(spark, odd_dir, "load_history")
    for i, part in enumerate(wide.randomSplit([0.6, 0.4], seed=3)):
        part.coalesce(1).write.parquet(f"{inbox}/{i}")
        error_watch.start_error_watch(spark, inbox + "/*", out, progress, fmt="parquet").awaitTermination()
    error_watch.score_batch(part, 1, out)  # the last batch once more, as after a stop
    got = error_watch.read_errors(spark, out).toPandas().set_index(["zone_id", "week_start"]).sort_index()
    hours = load.zone_hour_means(load.wide(spark, odd_dir)).toPandas()
    earlier = hours.assign(ds=hours["ds"] + pd.Timedelta(hours=168)).rename(columns={"load": "forecast"})
    both = hours.merge(earlier, on=["zone_id", "ds"])
    both["week_start"] = both["ds"].dt.normalize() - pd.to_timedelta(both["ds"].dt.weekday, unit="D")
    both["error"] = (both["load"] - both["forecast"]).abs()
    both["share"] = (both["error"] / both["load"].abs()).where(both["load"] != 0)
    both["square"] = both["error"] ** 2
    want = both.groupby(["zone_id", "week_start"]).agg(mae=("error", "mean"), rmse=("square", "mean"), mape=("share", "mean"), n_scored=("error", "size"))
    want["rmse"] **= 0.5
    assert len(got) and got.index.equals(want.index)
    for c in want:
        assert got[c].tolist() == pytest.approx(want[c].tolist(), rel=1e-9, nan_ok=True)


def test_day_rows_are_shuffled_once(spark):
    """One made-up zone, whose first Monday comes in two batches."""
    day, none = dt.date(2005, 1, 3), [None] * 23
    rows = [(1, day, [10.0, *none], 0), (1, day, [20.0, *none], 1), (1, day + dt.timedelta(7), [12.0, 5.0, *none[1:]], 0), (1, day + dt.timedelta(15), [9.0, *none], 0)]
    errors = error_watch.weekly_errors(spark.createDataFrame(rows, "zone_id long, day date, loads array<double>, batch long"))
    assert [tuple(r) for r in errors.collect()] == [(1, dt.datetime(2005, 1, 10), 3.0, 3.0, 0.25, 1, 1)]
    assert errors._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1
