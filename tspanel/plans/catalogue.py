"""All series of all input tables in one panel, and what each one covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.plans import employment, load, prescriptions, tourism, weather
from tspanel.sources.tables import read_table, replace_table

#: How often each table reports.
FREQUENCIES = {
    "load_history": "hour", "temperature_history": "hour", "passengers": "week", "employment": "month",
    "prescriptions": "month", "tourism": "quarter", "production": "quarter", "economy": "year",
}

#: Periods of a block: the hours of a day.
BLOCK = 24


def series_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every known value of every series of each table: ``unique_id, ds, y``."""
    country = read_table(spark, data_dir, "economy").dropDuplicates(["unique_id", "ds"])
    economy = country.unpivot(["unique_id", "ds"], ["gdp", "population", "exports"], "column", "y").select(
        F.concat_ws("/", "unique_id", "column").alias("unique_id"), F.make_date("ds", F.lit(1), F.lit(1)).alias("ds"), "y"
    )
    production = read_table(spark, data_dir, "production")
    routes = read_table(spark, data_dir, "passengers").dropDuplicates(["airports", "class", "ds"])
    parts = {
        "load_history": load.zone_hour_means(load.wide(spark, data_dir)).select(F.col("zone_id").alias("unique_id"), "ds", F.col("load").alias("y")),
        "temperature_history": weather.temperature_long(spark, data_dir).select(F.col("station_id").alias("unique_id"), "ds", F.col("temp_f").alias("y")),
        "economy": economy,
        "employment": employment.series(spark, data_dir),
        "prescriptions": prescriptions.class_monthly(spark, data_dir).select(F.col("atc2").alias("unique_id"), F.col("month").alias("ds"), F.col("total_cost").alias("y")),
        "tourism": tourism.series(spark, data_dir),
        "passengers": routes.select(F.concat_ws("/", "airports", "class").alias("unique_id"), "ds", "y"),
        "production": production.unpivot(["ds"], [c for c in production.columns if c != "ds"], "unique_id", "y"),
    }
    return {
        source: df.select(F.col("unique_id").cast("string"), F.col("ds").cast("timestamp_ntz"), F.col("y").cast("double")).where("y is not null")
        for source, df in parts.items()
    }


def _period(frequency: Column, ds: Column) -> Column:
    """Number of the calendar period that holds ``ds``, counted from a fixed one."""
    day, months = F.unix_date(F.to_date(ds)), F.year(ds) * 12 + F.month(ds) - 1
    return (
        F.when(frequency == "hour", day * 24 + F.hour(ds))
        .when(frequency == "week", F.floor((day + 3) / 7))  # 1970-01-01 was a Thursday
        .when(frequency == "month", months)
        .when(frequency == "quarter", F.floor(months / 3))
        .otherwise(F.year(ds))
        .cast("long")
    )


def catalogue(panel: DataFrame) -> DataFrame:
    """One row per series of ``panel``: frequency, span, values, missing
    periods and mean.  Periods are marked as bits of blocks before series are
    put together, so that a long series is spread over tasks and a day of hours
    is shuffled as one row."""
    frequency = F.create_map(*[F.lit(x) for pair in FREQUENCIES.items() for x in pair])[F.col("source")]
    rows = panel.withColumn("frequency", frequency).withColumn("period", _period(F.col("frequency"), F.col("ds")))
    bit = F.call_function("shiftleft", F.lit(1), F.pmod("period", F.lit(BLOCK)).cast("int"))
    blocks = rows.groupBy("source", "unique_id", "frequency", F.floor(F.col("period") / BLOCK).alias("block")).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count("y").alias("n"), F.sum("y").alias("total"),
        F.min("period").alias("first"), F.max("period").alias("last"), F.bit_count(F.bit_or(bit)).alias("present"),
    )
    missing = F.max("last") - F.min("first") + 1 - F.sum("present")
    return blocks.groupBy("source", "unique_id", "frequency").agg(
        F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds"), F.sum("n").alias("n"), missing.alias("n_missing"), (F.sum("total") / F.sum("n")).alias("mean_y")
    )


def series_catalogue(spark: SparkSession, data_dir: str, panel_path: str) -> DataFrame:
    """Store the panel of all tables at ``panel_path`` (partitioned by source)
    and list what each series covers, to see what can be forecast."""
    for source, df in series_tables(spark, data_dir).items():  # each into its own partition, so that no row is sorted
        replace_table(df, f"{panel_path}/source={source}")
    return catalogue(spark.read.schema("unique_id STRING, ds TIMESTAMP_NTZ, y DOUBLE, source STRING").parquet(panel_path))
