"""Scoring of baseline forecasts from several past origins, for every series.

A series' latest values travel as one array, newest first, whose length depends
on the models and origins and not on the series.  A seasonal forecast is then a
fixed number of places further back, so all forecasts of all origins are read
from that array: there is no join, and no value after an origin is used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tspanel.operators.forecast import Model, stamp_after


def recent_values(df: DataFrame, ids: Sequence[str], time_col: str, value_col: str, filled_col: str, keep: int) -> DataFrame:
    """One row per series: its length ``n``, last stamp ``last_ds`` and the
    ``keep`` latest values as ``recent`` (structs ``y``, ``filled``; newest first)."""
    newest = Window.partitionBy(*ids).orderBy(F.col(time_col).desc())
    rows = df.select(*ids, time_col, F.col(value_col).alias("y"), F.col(filled_col).alias("filled"), F.row_number().over(newest).alias("_back"))
    latest = F.sort_array(F.collect_list(F.when(F.col("_back") <= keep, F.struct("_back", "y", "filled"))))
    out = rows.groupBy(*ids).agg(F.count(F.lit(1)).alias("n"), F.max(time_col).alias("last_ds"), latest.alias("_latest"))
    return out.select(*ids, "n", "last_ds", F.transform("_latest", lambda v: F.struct(v["y"].alias("y"), v["filled"].alias("filled"))).alias("recent"))


def model_at(model: Model, origin: Column, step: Column, n: Column) -> Column:
    """Forecast ``step`` steps after an origin that lies ``origin`` values
    before the end; null if the series is too short there."""
    season = 1 if model.kind == "naive" else model.season
    if model.kind not in ("naive", "seasonal_naive"):
        raise ValueError(f"no rolling-origin form of {model.kind}")
    back = (step - 1) % season  # the origin's last season repeats
    value = F.get(F.col("recent"), (origin + season - 1 - back).cast("int"))["y"]
    return F.when(n - origin >= season, value)


def longest_reach(models: Sequence[Model], horizon: int, origins: int) -> int:
    """Latest values that forecasts from all origins need."""
    return horizon * origins + max([m.season for m in models if m.kind == "seasonal_naive"], default=1)


def past_forecasts(recent: DataFrame, ids: Sequence[str], models: Sequence[Model], horizon: int, origins: int) -> DataFrame:
    """Every forecast from the origins ``horizon``, ``2 horizon``, ... values
    before the end: ``ids``, ``origin`` (1 is the latest), ``step``, ``y`` (null
    where it was filled in) and one column per model."""
    n = F.col("n")

    def one(i: Column) -> Column:
        origin, step = (F.floor(i / horizon) + 1) * horizon, i % horizon + 1
        actual = F.get(F.col("recent"), (origin - step).cast("int"))
        y = F.when((n >= origin) & ~actual["filled"], actual["y"])
        values = [model_at(m, origin, step, n).alias(m.alias) for m in models]
        return F.struct((origin / horizon).cast("int").alias("origin"), step.cast("int").alias("step"), y.alias("y"), *values)

    listed = recent.select(*ids, F.transform(F.sequence(F.lit(0), F.lit(horizon * origins - 1)), one).alias("_f"))
    return listed.select(*ids, F.explode("_f").alias("_f")).select(*ids, "_f.*")


def best_model(past: DataFrame, ids: Sequence[str], models: Sequence[Model]) -> DataFrame:
    """The model with the smallest mean absolute error over all origins (ties
    in the given order): ``ids``, ``model`` and ``mae``.  A model that an origin
    is too early for is no candidate; without candidates or actual values it is
    the first one, with null."""
    errors = []
    for place, m in enumerate(models):
        f = F.col(f"`{m.alias}`")
        mae = F.when(F.count(f) == F.count(F.lit(1)), F.avg(F.abs(F.col("y") - f)))
        errors.append(F.when(mae.isNotNull(), F.struct(mae.alias("mae"), F.lit(place).alias("place"), F.lit(m.alias).alias("model"))))
    best = past.groupBy(*ids).agg(F.array_min(F.filter(F.array(*errors), lambda e: e.isNotNull())).alias("_best"))
    return best.select(*ids, F.coalesce("_best.model", F.lit(models[0].alias)).alias("model"), F.col("_best.mae").alias("mae"))


def next_values(recent: DataFrame, ids: Sequence[str], time_col: str, models: Sequence[Model], horizon: int, unit: str) -> DataFrame:
    """Forecasts after each series' end by the model named in its column
    ``model``: ``ids``, ``time_col``, ``step``, ``model``, ``mae``, ``forecast``."""

    def one(step: Column) -> Column:
        value = F.lit(None).cast("double")
        for m in models:
            value = F.when(F.col("model") == m.alias, model_at(m, F.lit(0), step, F.col("n"))).otherwise(value)
        return F.struct(step.alias("step"), value.alias("forecast"))

    rows = recent.select(*ids, "last_ds", "model", "mae", F.explode(F.transform(F.sequence(F.lit(1), F.lit(horizon)), one)).alias("_f"))
    return rows.select(*ids, stamp_after(F.col("last_ds"), F.col("_f.step"), unit).alias(time_col), F.col("_f.step").alias("step"), "model", "mae", F.col("_f.forecast").alias("forecast"))
