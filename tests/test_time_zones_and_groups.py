"""Wall-clock bounds under other session time zones, and groups or series
with too few values (all made up for the test)."""

from __future__ import annotations

from datetime import datetime

import pytest
from tspanel.plans import load


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_study_window_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("select explode(sequence(timestamp_ntz'2004-04-03 12:00:00', timestamp_ntz'2004-04-04 12:00:00', interval 1 hour)) ds")
        assert min(r.ds for r in load.study_window(df).collect()) == datetime(2004, 4, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
