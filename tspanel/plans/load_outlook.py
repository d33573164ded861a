"""Next week's hourly load of every zone, by the baseline that served it best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.operators import grid, rolling_origin
from tspanel.operators.reshape import day_means
from tspanel.plans import load
from tspanel.plans.load_backtest import MODELS
from tspanel.sources.tables import checkpointed

WEEK = 168
#: Weekly origins that choose a zone's model, and those that its past errors come from.
CHOICE_ORIGINS, RANGE_ORIGINS = 4, 52


def chosen_models(hourly: DataFrame, origins: int = CHOICE_ORIGINS) -> DataFrame:
    """Latest values of every zone in ``hourly`` (``zone_id, ds, load, filled``,
    without missing hours), enough for ``origins`` weekly origins, with the
    model that did best over the last four."""
    keep = rolling_origin.longest_reach(MODELS, WEEK, origins)
    recent = checkpointed(rolling_origin.recent_values(hourly, load.ZONE, "ds", "load", "filled", keep))
    past = rolling_origin.past_forecasts(recent, load.ZONE, MODELS, WEEK, CHOICE_ORIGINS)
    return recent.join(rolling_origin.best_model(past, load.ZONE, MODELS), load.ZONE)


def latest_hours(spark: SparkSession, data_dir: str, origins: int) -> DataFrame:
    """The end of :func:`tspanel.plans.load.load_interpolated_hourly`, long
    enough for ``origins`` weekly origins: only its days are turned into hours."""
    days = day_means(load.wide(spark, data_dir), load.ZONE)
    reach = rolling_origin.longest_reach(MODELS, WEEK, origins) // 24 + 2
    return grid.filled_hours(days, load.ZONE, "load", last_days=reach)


def next_week(hourly: DataFrame) -> DataFrame:
    """The 168 hours after each zone's end: ``zone_id, ds, model, forecast, mae``."""
    rows = rolling_origin.next_values(chosen_models(hourly), load.ZONE, "ds", MODELS, WEEK, "HOUR")
    return rows.select("zone_id", "ds", "model", "forecast", "mae")


def load_next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecast of every zone for the week after its last reading, by
    the baseline with the smallest mean absolute error over its last four weeks."""
    return next_week(latest_hours(spark, data_dir, CHOICE_ORIGINS))


def week_ranges(hourly: DataFrame) -> DataFrame:
    """:func:`next_week`'s forecasts with 80% and 95% ranges, from the errors
    that the same model made at the same hour of day in the past year."""
    recent = checkpointed(chosen_models(hourly, RANGE_ORIGINS))
    ahead = rolling_origin.next_values(recent, load.ZONE, "ds", MODELS, WEEK, "HOUR")
    past = rolling_origin.past_forecasts(recent, load.ZONE, MODELS, WEEK, RANGE_ORIGINS).join(recent.select("zone_id", "model", "last_ds"), load.ZONE)
    forecast = F.coalesce(*[F.when(F.col("model") == m.alias, F.col(f"`{m.alias}`")) for m in MODELS])
    at = F.timestamp_add("HOUR", F.col("step") - F.col("origin") * WEEK, F.col("last_ds"))
    errors = past.select("zone_id", F.hour(at).alias("hour"), (F.col("y") - forecast).alias("error")).where("error is not null")
    bounds = errors.groupBy("zone_id", "hour").agg(
        F.percentile("error", F.array(*[F.lit(p) for p in (0.025, 0.1, 0.9, 0.975)])).alias("q"), F.count("error").alias("n")
    )  # 52 weeks of one hour of day: 364 errors at most
    rows = ahead.withColumn("hour", F.hour("ds")).join(bounds, ["zone_id", "hour"], "left")
    names = ("low_95", "low_80", "high_80", "high_95")
    return rows.select(
        "zone_id", "ds", "forecast", *[(F.col("forecast") + F.col("q")[i]).alias(name) for i, name in enumerate(names)], F.coalesce("n", F.lit(0)).cast("long").alias("n_errors")
    )


def load_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly forecast of every zone with its 80% and 95% ranges."""
    return week_ranges(latest_hours(spark, data_dir, RANGE_ORIGINS))
