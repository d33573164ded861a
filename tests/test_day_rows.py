"""Hours are made from day rows, so that a day is shuffled as one row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tspanel.plans import catalogue, load

DAYS = "zone_id long, _day timestamp_ntz, _means array<double>"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def days(spark):
    """Two made-up zones: gaps within a day, over midnight and over a week, and a day without readings."""
    none, start = [None] * 24, dt.datetime(2005, 1, 1)
    one = [None, 5.0, *none[:3], 9.0, *range(100, 117), None]
    rows = [(1, start, one), (1, start + dt.timedelta(1), none), (1, start + dt.timedelta(8), [None, None, 0.5, *none[:21]]), (2, start, [7.0, *none[:23]])]
    return spark.createDataFrame([(z, d, [None if v is None else float(v) for v in m]) for z, d, m in rows], DAYS)


def test_area_totals_are_shuffled_by_day(spark, odd_dir):
    text = plan(load.area_hourly_load(spark, odd_dir))
    assert "hashpartitioning(area" in text
    assert all("_day" in line for line in text.splitlines() if "hashpartitioning(area" in line)


def test_daily_area_load_is_the_mean_of_its_hours(spark, odd_dir):
    days = load.area_daily_load(spark, odd_dir)
    want = {(r.area, r.date): r.load for r in load.area_hourly_load(spark, odd_dir).groupBy("area", F.to_date("ds").alias("date")).agg(F.avg("total_load").alias("load")).collect()}
    got = {(r.area, r.date): r.load for r in days.collect()}
    assert got == pytest.approx(want) and len(got) > 100
    # Neither sets of areas nor 24 sums a row are sorted or shuffled by area.
    assert "ObjectHashAggregate" not in plan(days) and "bit_or" in plan(days)


def test_catalogue_shuffles_a_day_of_hours_as_one_row(spark):
    at = [dt.datetime(2005, 1, 1, h) for h in (3, 4, 4, 9)] + [dt.datetime(2005, 1, 3, 0)]
    panel = spark.createDataFrame([("load_history", "1", t, float(k)) for k, t in enumerate(at)], "source string, unique_id string, ds timestamp_ntz, y double")
    got = catalogue.catalogue(panel)
    row = got.collect()[0]
    assert (row.n, row.n_missing, row.mean_y, row.first_ds, row.last_ds) == (5, 46 - 4, 2.0, at[0], at[-1])
    assert "bit_or" in plan(got)
