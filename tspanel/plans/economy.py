"""Jobs over yearly national accounts: gap filling, GDP per capita,
smoothing, correlation and per-country forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.operators import grid, metrics as M, quality, smoothing
from tspanel.operators.correlation import pearson_by_group
from tspanel.operators.forecast import drift, forecasts_with_actuals, historic_mean, linear_trend, naive
from tspanel.sources.tables import read_table

KEY = ["unique_id"]
LAST_TRAIN_YEAR = 2007
HORIZON = 10


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and year (repeated rows counted once)."""
    return read_table(spark, data_dir, "economy").dropDuplicates(["unique_id", "ds"])


def economy_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the stored table."""
    return quality.null_counts(read_table(spark, data_dir, "economy"))


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP and population each filled linearly by row position within the
    country, then their ratio."""
    df = countries(spark, data_dir).select("unique_id", "ds", "gdp", "population")
    df = grid.interpolate_linear(df, KEY, "ds", "gdp")
    df = grid.interpolate_linear(df, KEY, "ds", "population")
    return df.select(
        "unique_id", "ds", "gdp", "population",
        F.try_divide(F.col("gdp"), F.nullif(F.col("population"), F.lit(0.0))).alias("y"),
    )


def exports_centered_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred five-year moving average of exports per country, by row position."""
    df = countries(spark, data_dir).select("unique_id", "ds", "exports")
    return smoothing.centered_moving_average(df, KEY, "ds", "exports", 5, "ma5")


def gdp_exports_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of GDP and exports share per country."""
    out = pearson_by_group(countries(spark, data_dir), KEY, "gdp", "exports", n_name="n_years")
    return out.select("unique_id", "n_years", "r")


MODELS = [historic_mean("mean"), naive("naive"), drift("drift"), linear_trend("trend")]


def _forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    series = gdp_per_capita(spark, data_dir).where(F.col("y").isNotNull()).select("unique_id", "ds", "y")
    rows, _ = forecasts_with_actuals(
        series, KEY, "ds", "y", cutoff=F.lit(LAST_TRAIN_YEAR + 1), models=MODELS,
        horizon=HORIZON, unit="INDEX", scale_lags=(1,),
    )
    return rows


def economy_forecast_toolbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year GDP-per-capita forecasts by mean, naive, drift and linear
    trend, beside the actual value."""
    return _forecast_rows(spark, data_dir).select("unique_id", "ds", "mean", "naive", "drift", "trend", "y")


def economy_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage MAPE, quantile score, RMSE and MASE of those forecasts."""
    metrics = {
        "mape_percent": M.mape_percent,
        "quantile_score": M.quantile_score(0.5),
        "rmse": M.rmse,
        "mase": M.mase("_scale1"),
        "n_scored": M.n_scored,
    }
    return M.evaluate_wide(_forecast_rows(spark, data_dir), KEY, [m.alias for m in MODELS], metrics, "y")
