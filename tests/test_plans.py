"""Physical plans of native jobs: no Python stage, no single-partition window
over panel rows, filters and column selection reaching the scan."""

from __future__ import annotations

import pytest

from tspanel.plans import load, tourism

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(capsys, df) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        load.load_regular_grid,
        load.load_interpolated_hourly,
        load.load_rolling_monthly_mean,
        load.load_missing_per_day,
        load.load_daily_acf,
        tourism.tourism_acf_features,
    ],
)
def test_native_and_partitioned(spark, small_dir, capsys, job):
    text = plan_text(capsys, job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text
    assert "Window" in text or "HashAggregate" in text


def test_day_filter_reaches_scan(spark, small_dir, capsys):
    text = plan_text(capsys, load.load_day_inspect(spark, small_dir))
    assert "EqualTo(year,2006)" in text and "EqualTo(day,30)" in text
    assert "area" not in text.split("ReadSchema:")[1].split("\n")[0]
