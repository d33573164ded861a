"""Load checks over the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tspanel.sources.tables import table_row_counts as count_rows

# The project's input tables, lower-case as stored.
INPUT_TABLES = [
    "load_history",
    "temperature_history",
    "economy",
    "employment",
    "prescriptions",
    "tourism",
    "passengers",
    "production",
]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of every input table, repeated rows and nulls included."""
    return count_rows(spark, data_dir, INPUT_TABLES)
