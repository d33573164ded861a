"""Jobs over weekly airline passengers by route and cabin class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.sources.tables import read_table


def passengers_per_thousand(spark: SparkSession, data_dir: str, cabin: str = "Economy") -> DataFrame:
    """Weekly passengers of one cabin class per route, in thousands."""
    df = read_table(spark, data_dir, "passengers").dropDuplicates(["airports", "class", "ds"])
    return df.where(F.col("class") == cabin).select(
        F.col("airports").alias("unique_id"), "ds", (F.col("y") / 1000).alias("y")
    )


def passengers_zero_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with no passengers at all per route and class, such as a dispute."""
    df = read_table(spark, data_dir, "passengers")
    zero = F.col("y") == 0
    return df.groupBy("airports", "class").agg(
        F.count_distinct(F.when(zero, F.col("ds"))).alias("zero_weeks"),
        F.min(F.when(zero, F.col("ds"))).alias("first_zero"),
        F.max(F.when(zero, F.col("ds"))).alias("last_zero"),
        F.count(F.lit(1)).alias("weeks"),
    )
