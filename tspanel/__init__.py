"""tspanel: many-series time-series analysis and forecasting on Spark DataFrames.

Operators are plain functions from DataFrame to DataFrame built from native
Spark expressions.  A panel is a DataFrame with one row per series key and
time stamp; the key columns, time column and value column are arguments.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
