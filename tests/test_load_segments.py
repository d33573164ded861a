"""Segments of zones against every possible division of a few zones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tspanel.plans import load, load_segments


def divisions(n: int, k: int):
    """Every way to put ``n`` things into at most ``k`` groups, as group numbers."""

    def grow(head: list[int]):
        if len(head) == n:
            yield head
            return
        for g in range(min(k, max(head, default=-1) + 2)):
            yield from grow([*head, g])

    yield from grow([])


def cost(points: np.ndarray, groups) -> float:
    groups = np.asarray(groups)
    return sum(((part - part.mean(axis=0)) ** 2).sum() for part in (points[groups == g] for g in set(groups.tolist())))


def test_segments_are_close_to_the_best_division(spark):
    rng = np.random.default_rng(4)
    points = np.abs(rng.normal(1, 0.3, (9, 168)) * rng.uniform(0.2, 1.5, (9, 1)) + np.arange(9)[:, None] % 4)
    rows = [(z, i // 24 + 1, i % 24, float(v) * (z + 1)) for z, p in enumerate(points) for i, v in enumerate(p)]
    rows += [(20, i // 24 + 1, i % 24, float(v) * 1000) for i, v in enumerate(points[0])]  # zone 0, but larger
    rows += [(30, 1, 0, 5.0)] + [(31, i // 24 + 1, i % 24, 0.0) for i in range(168)]
    shapes = load_segments.weekly_shapes(spark.createDataFrame(rows, "zone_id long, weekday int, hour int, mean_load double"))
    assert {r.zone_id for r in shapes.where("shape is null").collect()} == {30, 31}
    got = {r.zone_id: r for r in load_segments.segmented(shapes).collect()}
    assert set(got) == {*range(9), 20} and {r.segment for r in got.values()} == {1, 2, 3, 4, 5}
    assert got[0].segment == got[20].segment
    x = np.array([got[z].shape for z in [*range(9), 20]])
    best = min(cost(x, [*d, d[0]]) for d in divisions(9, 5))
    assert cost(x, [got[z].segment for z in [*range(9), 20]]) <= 1.25 * best


def test_few_shapes_give_few_segments(spark):
    rows = [(z, [float(z % 2)] * 168) for z in range(6)]
    got = load_segments.segmented(spark.createDataFrame(rows, "zone_id long, shape array<double>")).collect()
    assert {(r.zone_id % 2, r.segment) for r in got} in ({(0, 1), (1, 2)}, {(0, 2), (1, 1)})
    one = load_segments.segmented(spark.createDataFrame(rows[:1], "zone_id long, shape array<double>")).collect()
    assert [r.segment for r in one] == [1]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_zone_is_nearest_to_its_own_week(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    path = str(tmp_path / "weeks")
    got = load_segments.zone_load_segments(spark, data_dir, path).toPandas().set_index("zone_id")
    profile = load.load_weekly_profile(spark, data_dir)
    assert sorted(got.index) == sorted(r.zone_id for r in profile.select("zone_id").distinct().collect())
    weeks = spark.read.parquet(path).toPandas().sort_values(["weekday", "hour"]).groupby("segment")["level"].apply(np.array)
    for r in load_segments.weekly_shapes(profile).where(F.col("shape").isNotNull()).collect():
        distances = {s: float(np.linalg.norm(np.array(r.shape) - w)) for s, w in weeks.items()}
        mine = got.loc[r.zone_id]
        assert mine["distance"] == pytest.approx(distances[mine["segment"]], abs=1e-7)
        assert mine["distance"] <= 1.01 * min(distances.values()) + 1e-9
