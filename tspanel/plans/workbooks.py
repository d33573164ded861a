"""Jobs over monthly load workbooks: one sheet per zone, one row per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.operators import quality
from tspanel.sources.workbook import read_workbook_cells, sheet_table

COLUMNS = ["month", "energy_kwh", "peak_kw", "hours"]


def monthly_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet of every workbook under ``folder`` as one typed table
    tagged by file and sheet."""
    table = sheet_table(read_workbook_cells(spark, folder), COLUMNS)
    return table.select(
        "path",
        "sheet",
        F.col("month").try_cast("timestamp_ntz").alias("month"),
        F.col("energy_kwh").try_cast("double").alias("energy_kwh"),
        F.col("peak_kw").try_cast("double").alias("peak_kw"),
        F.col("hours").try_cast("double").alias("hours"),
    )


def monthly_workbook_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the combined workbook table: count, nulls, mean, deviation,
    extremes and quartiles of each numeric column."""
    return quality.profile(monthly_workbooks(spark, folder), ["energy_kwh", "peak_kw", "hours"])


def workbook_sheet_by_name(spark: SparkSession, folder: str, sheet: str) -> DataFrame:
    """The sheet named ``sheet`` of every yearly workbook under ``folder`` as
    one monthly table: ``sheet, year, month, energy, peak``."""
    cells = read_workbook_cells(spark, folder, sheet=sheet)
    table = sheet_table(cells, ["year", "month", "energy", "peak"])
    return table.select(
        "sheet",
        *[F.col(c).try_cast("double").cast("int").alias(c) for c in ("year", "month")],
        *[F.col(c).try_cast("double").alias(c) for c in ("energy", "peak")],
    )
