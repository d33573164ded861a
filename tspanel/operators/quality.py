"""Data-quality audits: rows per day, missing readings, null counts, profiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tspanel.functions.calendar import weekday_monday1
from tspanel.sources.tables import checkpointed


def rows_per_day(df: DataFrame, ids: Sequence[str], time_col: str = "ds", out: str = "n_hours") -> DataFrame:
    """Rows per series and calendar day; missing values count as rows."""
    return df.groupBy(*ids, F.to_date(time_col).alias("date")).agg(F.count(F.lit(1)).alias(out))


def irregular_days(counts: DataFrame, expected: int = 24, col: str = "n_hours") -> DataFrame:
    """Days whose row count differs from ``expected``."""
    return counts.where(F.col(col) != F.lit(expected))


def missing_per_day(df: DataFrame, ids: Sequence[str], value_col: str, time_col: str = "ds") -> DataFrame:
    """Missing (null or NaN) values per series and day; clean days omitted."""
    missing = F.col(value_col).isNull() | F.isnan(F.col(value_col))
    return (
        df.where(missing)
        .groupBy(*ids, F.to_date(time_col).alias("date"))
        .agg(F.count(F.lit(1)).alias("n_missing"))
    )


def calendar_layout(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year``, ``weekday`` (1 = Monday) and a Monday-based ``week`` index
    in which 1 January is always in week 0: the table behind a calendar heat map."""
    d = F.col(date_col)
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    week = F.floor((F.dayofyear(d) - 1 + F.weekday(jan1)) / 7).cast("int")
    return df.withColumns({"year": F.year(d), "week": week, "weekday": weekday_monday1(d).cast("int")})


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls per column, one row per column, from one aggregate over the table.
    NaN and empty text are values, not nulls."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)")


PROFILE_STATS = ["count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max"]


QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How often each value (null too) occurs in each column:
    ``column_name, value, n``, counted before anything is shuffled."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.explode(cells).alias("_c")).select("_c.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _values_at(counts: DataFrame, places: dict[tuple[str, str], int]) -> dict[tuple[str, str], float]:
    """The value at each one-based place among a column's sorted values.

    ``counts`` is sorted and stored, so each partition is a range of values:
    their sizes tell which one holds a place, and only those are searched."""
    placed = counts.where(F.col("value").isNotNull()).withColumn("part", F.spark_partition_id())
    sizes: dict[str, list[tuple[int, int]]] = {}
    for r in placed.groupBy("column_name", "part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        sizes.setdefault(r.column_name, []).append((r.part, r.n))
    wanted = []
    for (column, name), place in places.items():
        for part, n in sizes[column]:
            if place <= n:
                wanted.append((column, part, name, place))
                break
            place -= n
    if not wanted:
        return {}
    lookup = counts.sparkSession.createDataFrame(wanted, "column_name string, part int, name string, place long")
    order = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    near = placed.join(F.broadcast(lookup.select("column_name", "part").distinct()), ["column_name", "part"], "left_semi")
    hit = near.withColumn("upto", F.sum("n").over(order)).join(F.broadcast(lookup), ["column_name", "part"])
    hit = hit.where((F.col("upto") >= F.col("place")) & (F.col("upto") - F.col("n") < F.col("place")))
    return {(r.column_name, r.name): r.value for r in hit.select("column_name", "name", "value").collect()}


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Summary statistics per column: count, null_count, mean, sample std, min,
    quartiles by nearest rank and max, as ``(column_name, statistic, value)``.

    The rows are read once, to count equal values.  The counts are sorted into
    ranges, and every statistic comes from them: no task or buffer holds the
    distinct values of a column."""
    counts = checkpointed(value_counts(df, cols).orderBy("column_name", "value"))
    n, v = F.col("n"), F.col("value")
    known = F.sum(F.when(v.isNotNull(), n).otherwise(0))
    sums = counts.groupBy("column_name").agg(
        known.alias("count"), F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_count"), (F.sum(v * n) / F.nullif(known, F.lit(0))).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    stats = {r.column_name: r.asDict() for r in sums.collect()}
    away = F.lit(None).cast("double")
    for c, s in stats.items():
        away = F.when(F.col("column_name") == c, v - F.lit(s["mean"])).otherwise(away)
    squares = dict(counts.groupBy("column_name").agg(F.sum(n * away * away)).collect())
    places = {(c, name): math.floor(q * (s["count"] - 1) + 0.5) + 1 for c, s in stats.items() if s["count"] for name, q in QUARTILES.items()}
    quartiles = _values_at(counts, places)
    rows = []
    for c in cols:
        s = stats.get(c, {"count": 0, "null_count": 0})
        s["std"] = math.sqrt(squares[c] / (s["count"] - 1)) if s["count"] > 1 else None
        s |= {name: quartiles.get((c, name)) for name in QUARTILES}
        rows += [(c, name, None if s.get(name) is None else float(s[name])) for name in PROFILE_STATS]
    return df.sparkSession.createDataFrame(rows, "column_name string, statistic string, value double")
