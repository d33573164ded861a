"""Stored hourly tables: merged updates, untouched partitions, repeated runs."""

from __future__ import annotations

import os

import pandas as pd
from tspanel.functions.parsing import hour_columns
from tspanel.plans import load

HOURS = hour_columns()
WIDE = "zone_id long, area string, year int, month int, day int, " + ", ".join(f"{h} string" for h in HOURS)


def wide(spark, *rows):
    """Made-up wide rows: (zone, (year, month, day), {hour column: text})."""
    return spark.createDataFrame([(z, "A", *day, *(cells.get(h) for h in HOURS)) for z, day, cells in rows], WIDE)


def files(path, month):
    return sorted(os.listdir(os.path.join(path, f"month={month}")))


def test_upsert_replaces_only_what_is_restated(spark, tmp_path):
    path = str(tmp_path / "long")
    load.load_long_upsert(spark, path, wide(spark, (1, (2005, 1, 3), {"h1": "10", "h2": "20", "h3": "30"}), (1, (2005, 2, 1), {"h1": "5"}), (2, (2005, 1, 3), {"h1": "7"})))
    before = files(path, "2005-02-01")
    updates = wide(spark, (1, (2005, 1, 3), {"h1": "1,100", "h2": "n/a"}), (1, (2005, 1, 3), {"h1": "1,300", "h4": "40"}), (3, (2005, 3, 1), {"h1": "9"}))
    for _ in range(2):  # merging the same updates again changes nothing
        got = load.load_long_upsert(spark, path, updates).collect()
        assert sorted((r.zone_id, r.ds.month, r.ds.hour, r.load) for r in got) == [
            (1, 1, 0, 1200.0), (1, 1, 1, 20.0), (1, 1, 2, 30.0), (1, 1, 3, 40.0), (1, 2, 0, 5.0), (2, 1, 0, 7.0), (3, 3, 0, 9.0)
        ]
    assert files(path, "2005-02-01") == before
    assert load.load_long_upsert(spark, path, updates.limit(0)).count() == 7


def test_ingest_tests_each_text_once_and_dates_whole_days(spark, tmp_path):
    """The texts are made up for the test."""
    texts = {"h1": "1,234", "h2": ",+,1,2.5,", "h3": "-.5", "h4": "7.", "h5": "-,.,5", "h6": "0," * 200 + "8", "h24": "9"}
    bad = {"h7": "n/a", "h8": "NaN", "h9": "", "h10": ",", "h11": "1e3", "h12": " 5", "h13": "1-2", "h14": ".", "h15": "9" * 400, "h16": "5d", "h17": "1.2.3", "h18": "+-1"}
    rows = wide(spark, (1, (2005, 4, 3), texts | bad), (1, (2005, 4, 3), {"h3": "6"}), (2, (2005, 2, 30), texts), (2, (2005, 13, 1), texts))
    rows.write.parquet(str(tmp_path / "load_history.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip an hour on that day
    try:
        got = load.load_long_ingest(spark, str(tmp_path), str(tmp_path / "long")).selectExpr("zone_id", "string(ds) as ds", "load").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = [(0, 1234.0), (1, 12.5), (2, -0.5), (2, 6.0), (3, 7.0), (4, -0.5), (5, 8.0), (23, 9.0)]
    assert sorted(map(tuple, got)) == [(1, f"2005-04-03 {h:02}:00:00", v) for h, v in want]
    assert os.listdir(tmp_path / "long") and files(str(tmp_path / "long"), "2005-04-01")
    per_hour, per_day = load.load_long(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().split("Generate posexplode", 1)
    assert per_hour.count("RLIKE") == 1 and "timestamp" not in per_hour and "try_make_timestamp_ntz" in per_day


def test_merging_shuffles_days(spark, tmp_path):
    day = wide(spark, (1, (2005, 1, 3), {"h1": "10", "h2": "20"}))
    stored = load.day_hours(load.day_means(day, ["zone_id"]))
    merged = load.merge_readings(stored.unionByName(stored), load.day_means(wide(spark, (1, (2005, 1, 3), {"h2": "7", "h24": "9"})), ["zone_id"]))
    (row,) = merged.collect()
    assert row["_means"] == [10.0, 7.0, *[None] * 21, 9.0]
    exchanges = [line for line in merged._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(" in line]
    assert exchanges and all("_day" in line for line in exchanges)
