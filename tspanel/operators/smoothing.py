"""Row-position windows over each series: centred moving averages,
differences, z-scores and the additive classical decomposition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def centered_moving_average(
    df: DataFrame, ids: Sequence[str], order_col: str, value_col: str, width: int, out: str
) -> DataFrame:
    """Mean over rows ``-(width // 2) .. (width - 1) // 2`` around each row;
    null unless all ``width`` rows exist in the series and hold values."""
    w = Window.partitionBy(*ids).orderBy(order_col).rowsBetween(-(width // 2), (width - 1) // 2)
    full = (F.count(F.lit(1)).over(w) == width) & (F.count(value_col).over(w) == width)
    return df.withColumn(out, F.when(full, F.avg(value_col).over(w)))


def differences(
    df: DataFrame, ids: Sequence[str], order_col: str, value_col: str, season: int
) -> DataFrame:
    """First, second and seasonal differences by row position: ``diff1``,
    ``diff2`` and ``sdiff<season>``; null where a needed row or value is missing."""
    w = Window.partitionBy(*ids).orderBy(order_col)
    y = F.col(value_col)
    lag1, lag2 = F.lag(y, 1).over(w), F.lag(y, 2).over(w)
    return df.select(
        "*",
        (y - lag1).alias("diff1"),
        (y - 2 * lag1 + lag2).alias("diff2"),
        (y - F.lag(y, season).over(w)).alias(f"sdiff{season}"),
    )


def standardize(df: DataFrame, ids: Sequence[str], value_col: str, out: str, *, ddof: int = 1) -> DataFrame:
    """Z-score each series against its own mean and deviation (sample by
    default, population with ``ddof=0``); null when the deviation is zero."""
    w = Window.partitionBy(*ids)
    sd = F.stddev_samp(value_col) if ddof == 1 else F.stddev_pop(value_col)
    return df.withColumn(out, F.try_divide(F.col(value_col) - F.avg(value_col).over(w), F.nullif(sd.over(w), F.lit(0.0))))


def classical_decompose(
    df: DataFrame, ids: Sequence[str], time_col: str, value_col: str, period: int, season_of: Column,
    *, multiplicative: bool = False,
) -> DataFrame:
    """Moving-average decomposition by row position into parts that add up to
    the value or, if ``multiplicative``, into factors.

    The trend is the centred moving average of ``period`` rows (a 2 x m
    average for even m), null unless the whole window exists.  Each season
    position's index is the mean of ``value - trend``; the indexes are shifted
    by their common mean so they sum to zero.  ``season_of`` maps a row to its
    season position (for example the calendar month).

    Factors take the mean of ``value / trend`` for each position, divided by
    the mean of all of them.  A series with a value of zero or less has no
    factors: its components are null."""
    w = Window.partitionBy(*ids).orderBy(time_col)
    y = F.col(value_col)
    half = period // 2
    if period % 2 == 0:
        inner = Window.partitionBy(*ids).orderBy(time_col).rowsBetween(-(half - 1), half - 1)
        full = Window.partitionBy(*ids).orderBy(time_col).rowsBetween(-half, half)
        total = F.sum(y).over(inner) + 0.5 * (F.lag(y, half).over(w) + F.lead(y, half).over(w))
        ok = F.count(y).over(full) == 2 * half + 1
    else:
        full = Window.partitionBy(*ids).orderBy(time_col).rowsBetween(-half, half)
        total = F.sum(y).over(full)
        ok = F.count(y).over(full) == period
    base = df.where(y.isNotNull()).withColumn("_season", season_of)
    with_trend = base.withColumn("trend", F.when(ok, total / period))
    if multiplicative:
        positive = F.min(y).over(Window.partitionBy(*ids)) > 0
        with_trend = with_trend.withColumn("trend", F.when(positive, F.col("trend")))
    swing = F.try_divide(y, F.col("trend")) if multiplicative else y - F.col("trend")
    index = with_trend.groupBy(*ids, "_season").agg(F.avg(swing).alias("_idx"))
    index = index.withColumn("_level", F.avg("_idx").over(Window.partitionBy(*ids)))
    seasonal = F.col("_idx") / F.col("_level") if multiplicative else F.col("_idx") - F.col("_level")
    out = with_trend.join(index.select(*ids, "_season", seasonal.alias("seasonal")), [*ids, "_season"], "left")
    rest = y / (F.col("trend") * F.col("seasonal")) if multiplicative else y - F.col("trend") - F.col("seasonal")
    return out.select(*ids, time_col, value_col, "trend", "seasonal", rest.alias("remainder"))
