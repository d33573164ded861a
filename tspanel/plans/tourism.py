"""Jobs over quarterly overnight trips per ``region-state-purpose`` series:
means, key parts, autocorrelation features and their scaled, projected and
outlier views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tspanel.functions.keys import split_key_tail
from tspanel.operators import features
from tspanel.sources.tables import read_table

KEY = ["unique_id"]
SEASON = 4
ACF_FEATURES = features.ACF_FEATURE_NAMES


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and quarter (repeated rows counted once)."""
    return read_table(spark, data_dir, "tourism").dropDuplicates(["unique_id", "ds"])


def tourism_series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips and count of values per series."""
    return series(spark, data_dir).groupBy(*KEY).agg(F.avg("y").alias("mean_trips"), F.count("y").alias("n"))


def tourism_lowest_series(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` series with the lowest mean trips (top-k, ties by key)."""
    means = tourism_series_mean(spark, data_dir).where(F.col("n") > 0)
    top = means.orderBy(F.col("mean_trips").asc(), F.col("unique_id").asc()).limit(k)
    w = Window.orderBy(F.col("mean_trips").asc(), F.col("unique_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "unique_id", "mean_trips")


def tourism_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, state and purpose of every key; regions may contain the separator."""
    keys = read_table(spark, data_dir, "tourism").select("unique_id").distinct()
    parts = split_key_tail(F.col("unique_id"), ["state", "purpose"], "region")
    return keys.select("unique_id", parts["region"].alias("region"), parts["state"].alias("state"), parts["purpose"].alias("purpose"))


def tourism_acf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven autocorrelation features per series, season 4, no scaling."""
    values = series(spark, data_dir).where(F.col("y").isNotNull())
    return features.acf_features(values, KEY, "ds", "y", SEASON)


def tourism_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The autocorrelation features z-scored across complete series."""
    return features.scale_features(tourism_acf_features(spark, data_dir), KEY, ACF_FEATURES)


def tourism_feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two principal axes of the scaled features."""
    return features.principal_components(tourism_scaled_features(spark, data_dir), KEY, ACF_FEATURES, 2)


def tourism_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local outlier factor over 20 neighbours in scaled feature space."""
    return features.local_outlier_factor(tourism_scaled_features(spark, data_dir), KEY, ACF_FEATURES, 20)


def tourism_stl_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and seasonal strength, spikiness, linearity, curvature, remainder
    autocorrelation and seasonal peak and trough per series, from a
    non-robust STL (season 4, seasonal window 13) of the z-scored series."""
    values = series(spark, data_dir).where(F.col("y").isNotNull())
    return features.stl_features(values, KEY, "ds", "y", SEASON, seasonal=13)


def tourism_strength_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend strength against seasonal strength of every series, with its
    region, state and purpose for comparisons by state."""
    feats = tourism_stl_features(spark, data_dir).select(
        "unique_id", F.col("trend").alias("trend_strength"), "seasonal_strength"
    )
    parts = split_key_tail(F.col("unique_id"), ["state", "purpose"], "region")
    return feats.select(
        "unique_id", parts["region"].alias("region"), parts["state"].alias("state"),
        parts["purpose"].alias("purpose"), "trend_strength", "seasonal_strength",
    )


def custom_features_apply(spark: SparkSession, data_dir: str, fns=None, names=None) -> DataFrame:
    """Caller feature functions applied to every series (by default the
    example lumpiness, stability, crossing-points and flat-spots features)."""
    from tspanel.operators import feature_fns

    values = series(spark, data_dir).where(F.col("y").isNotNull())
    return features.custom_features(
        values, KEY, "ds", "y",
        fns or feature_fns.EXAMPLE_FEATURES, names or feature_fns.EXAMPLE_NAMES, SEASON,
    )


def tourism_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly trips summed per state and purpose over all regions, with the
    number of series that report."""
    parts = split_key_tail(F.col("unique_id"), ["state", "purpose"], "region")
    return (
        series(spark, data_dir)
        .groupBy(parts["state"].alias("state"), parts["purpose"].alias("purpose"), "ds")
        .agg(F.sum("y").alias("trips"), F.count("y").alias("n_series"))
    )
