"""Jobs over quarterly national production: autocorrelation of beer output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.functions.calendar import season_label
from tspanel.functions.parsing import parse_partial_time
from tspanel.operators import correlation
from tspanel.sources.tables import read_table

SINCE = "2000"
KEY = ["series"]


def beer_since(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """Beer production from a partial start date on, as a one-series panel."""
    prod = read_table(spark, data_dir, "production")
    return prod.where(F.col("ds") >= parse_partial_time(since)).select(
        F.lit("beer").alias("series"), "ds", F.col("beer").alias("y")
    )


def beer_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation at lags 0 to 9 with the whole-series mean."""
    return correlation.acf(beer_since(spark, data_dir), KEY, "ds", "y", 9).select("lag", "acf")


def beer_acf_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlograms at 16 and 48 lags with the 95% white-noise band."""
    rows = correlation.acf(beer_since(spark, data_dir), KEY, "ds", "y", 48)
    parts = [
        correlation.acf_band(rows, m).select(F.lit(m).alias("max_lag"), "lag", "acf", "lower", "upper", "significant")
        for m in (16, 48)
    ]
    return parts[0].unionByName(parts[1])


def beer_ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box statistic and p-value at lags 1 to 8."""
    rows = correlation.acf(beer_since(spark, data_dir), KEY, "ds", "y", 8)
    return correlation.ljung_box(rows, KEY, 8).select("lag", "q", "p_value")


def beer_quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beer production since 2000 with its season label Q1 .. Q4."""
    return beer_since(spark, data_dir).select("ds", "y", season_label(F.col("ds")).alias("season"))
