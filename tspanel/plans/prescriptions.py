"""Jobs over monthly medicine dispensing by payment category and drug class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.functions.calendar import month_abbr
from tspanel.operators.smoothing import classical_decompose
from tspanel.sources.tables import read_table

# Rows equal in these columns are copies of one record.
RECORD_KEY = ["atc2", "concession", "month", "type"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription rows with repeated records counted once."""
    return read_table(spark, data_dir, "prescriptions").dropDuplicates(RECORD_KEY)


def class_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug class and month: scripts and cost totals over payment categories."""
    return records(spark, data_dir).groupBy("atc2", "month").agg(
        F.first("atc1").alias("atc1"),
        F.sum("scripts").alias("total_scripts"),
        F.sum("cost").alias("total_cost"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def prescriptions_cost_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel of all drug classes."""
    return class_monthly(spark, data_dir).select("atc2", "month", "atc1", "total_scripts", "total_cost", "n_rows")


def a10_total_cost(spark: SparkSession, data_dir: str, atc2: str = "A10") -> DataFrame:
    """Monthly total cost of one drug class over all payment categories."""
    return (
        records(spark, data_dir)
        .where(F.col("atc2") == atc2)
        .groupBy("month")
        .agg(F.sum("cost").alias("total_cost"))
    )


def a10_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost with year, month number and month name: a seasonal plot's table."""
    t = F.col("month")
    return a10_total_cost(spark, data_dir).select(
        "month",
        F.year(t).alias("year"),
        F.month(t).alias("month_num"),
        month_abbr(t).alias("month_name"),
        "total_cost",
    )


def a10_last_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, the latest month present and its total cost."""
    last = F.max(F.struct(F.col("month"), F.col("total_cost"))).alias("_last")
    return (
        a10_total_cost(spark, data_dir)
        .groupBy(F.year("month").alias("year"))
        .agg(last)
        .select("year", F.month("_last.month").alias("last_month_num"), F.col("_last.total_cost").alias("total_cost"))
    )


def a10_distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, first, last and list of the years the class's months cover."""
    years = (
        read_table(spark, data_dir, "prescriptions")
        .where(F.col("atc2") == "A10")
        .select(F.year("month").alias("year"))
        .distinct()
    )
    return years.agg(
        F.count("year").alias("n_years"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.sort_array(F.collect_list("year")).alias("years"),
    )


def prescriptions_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost of every drug class without its season, by a decomposition
    into factors, as the seasonal swings grow with the level."""
    costs = class_monthly(spark, data_dir).select("atc2", "month", F.col("total_cost").alias("cost"))
    parts = classical_decompose(costs, ["atc2"], "month", "cost", 12, F.month("month"), multiplicative=True)
    return parts.withColumn("adjusted", F.col("cost") / F.col("seasonal"))
