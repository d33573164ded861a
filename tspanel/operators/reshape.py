"""Wide-to-long reshaping of daily exports with one column per hour."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tspanel.functions.parsing import hour_columns, parse_number


def day_start(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """00:00 of the calendar day named by the parts; null when the day does not
    exist (30 February, 31 April)."""
    return F.try_make_timestamp_ntz(
        F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0)
    )


def wide_to_long(
    df: DataFrame,
    keep: Sequence[str],
    value_cols: Sequence[str] | None = None,
    *,
    value_name: str = "value",
    parse: Callable[[Column], Column] | None = parse_number,
    only: Callable[[Column], Column] | None = None,
    raw_name: str | None = None,
    time_name: str = "ds",
) -> DataFrame:
    """Turn one row per key and day into one row per key and hour.

    Column ``value_cols[k]`` holds the hour starting at ``k``:00, so the first
    column is 00:00 and the 24th is 23:00 of the same day.  Rows whose date does
    not exist are dropped.  Every other row gives exactly one output row per
    value column; missing readings stay as null.  ``parse`` turns the raw cell
    into the value (``None`` keeps it as stored) and ``raw_name`` also keeps the
    raw cell.  With ``only``, just the hours whose raw cell passes it are parsed
    and returned.  The plan is a projection and a generator: no shuffle.

    A day's timestamps are made together, before it becomes hours.
    """
    cols = list(value_cols or hour_columns())
    last = F.timestamp_add("HOUR", F.lit(len(cols) - 1), F.col("_day"))
    times = F.sequence(F.col("_day"), last, F.expr("interval 1 hour"))
    cells = F.array(*[F.col(c).cast("string") if parse is not None else F.col(c) for c in cols])
    days = df.select("*", day_start().alias("_day")).where(F.col("_day").isNotNull())
    days = days.select(*[F.col(k) for k in keep], times.alias("_times"), cells.alias("_cells"))
    exploded = days.select(*[F.col(k) for k in keep], "_times", F.posexplode("_cells").alias("_hour", "_raw"))
    if only is not None:
        exploded = exploded.where(only(F.col("_raw")))
    value = parse(F.col("_raw")) if parse is not None else F.col("_raw")
    out = [F.col(k) for k in keep]
    out.append(F.get("_times", F.col("_hour")).alias(time_name))
    out.append(value.alias(value_name))
    if raw_name:
        out.append(F.col("_raw").alias(raw_name))
    return exploded.select(*out)


def day_means(df: DataFrame, ids: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key and day: ``ids``, ``_day``, ``_means`` (the mean of the
    present readings of each hour, null without one) and the ``extra``
    aggregates of the day's rows."""
    days = df.select("*", day_start().alias("_day")).where(F.col("_day").isNotNull())
    return days.groupBy(*ids, "_day").agg(F.array(*[F.avg(parse_number(F.col(h))) for h in hour_columns()]).alias("_means"), *extra)


def wide_means(
    df: DataFrame, ids: Sequence[str], value_name: str = "value", time_name: str = "ds", extra: Sequence[Column] = ()
) -> DataFrame:
    """Mean of the present readings per key and hour: ``ids``, ``time_name``,
    ``value_name`` and the ``extra`` aggregates of the day's rows.

    Repeated and restated days are averaged while a day is still one row, so
    the shuffle carries 24 times fewer rows than the hourly table has; hours
    without a reading give no row."""
    means = day_means(df, ids, extra)
    rest = [c for c in means.columns if c not in (*ids, "_day", "_means")]
    cells = means.select(*ids, "_day", *rest, F.posexplode("_means").alias("_hour", value_name)).where(F.col(value_name).isNotNull())
    return cells.select(*ids, F.timestamp_add("HOUR", F.col("_hour"), F.col("_day")).alias(time_name), value_name, *rest)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null (or NaN)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c)) if dict(df.dtypes)[c] in ("double", "float") else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str
) -> DataFrame:
    """Columns to rows, keeping nulls (``DataFrame.unpivot`` keeps them)."""
    return df.unpivot(list(ids), list(cols), name, value)
