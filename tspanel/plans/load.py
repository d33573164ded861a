"""Jobs over the wide daily load export ``load_history`` (one row per zone and
day, hourly readings as text in ``h1`` .. ``h24``).

Shared building blocks come first: the hourly panel with missing readings
kept, the present readings, per zone-hour means and the regular hourly grid.
Audits that only need per-row facts (null cells, missing readings, hour
counts) are computed on the wide rows themselves, which is 24 times fewer
rows than the hourly panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tspanel.functions.parsing import wall_clock
from tspanel.functions.calendar import (
    calendar_parts,
    hour_minute,
    month_abbr,
    month_name,
    month_start,
    season_label,
    us_date,
    weekday_name,
)
from tspanel.functions.keys import normalize_label
from tspanel.functions.parsing import hour_columns, is_number, number_value
from tspanel.operators import calendar_aggs, grid, quality
from tspanel.operators.reshape import day_means, day_start, wide_means, wide_to_long
from tspanel.sources.tables import read_table, spread

HOURS = hour_columns()
ZONE = ["zone_id"]
# Study window of the load jobs, end excluded, and the holdout split.
STUDY_START = dt.datetime(2004, 4, 4)
STUDY_END = dt.datetime(2008, 4, 5)
HOLDOUT_START = dt.datetime(2008, 1, 1)


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw wide table, spread over at least one task per core for parsing."""
    return spread(read_table(spark, data_dir, "load_history"))


def hourly_panel(df: DataFrame, *, keep_raw: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """24 rows per wide row with a real date: ``zone_id, ds, load`` with
    unreadable readings as null."""
    return wide_to_long(
        df, [*ZONE, *extra], HOURS, value_name="load", raw_name="raw" if keep_raw else None
    )


def readings(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Present readings only: ``zone_id, load, ds``.  Each text is tested once,
    and only numbers are parsed."""
    return wide_to_long(df, [*ZONE, *extra], HOURS, value_name="load", parse=number_value, only=is_number)


def zone_hour_means(df: DataFrame) -> DataFrame:
    """Mean of the readings per zone and hour (repeats and restatements averaged)."""
    return wide_means(df, ZONE, "load")


def study_window(df: DataFrame, time_col: str = "ds") -> DataFrame:
    """Rows with ``STUDY_START <= ds < STUDY_END``; both are midnights, so days can be chosen too."""
    return df.where((F.col(time_col) >= wall_clock(STUDY_START)) & (F.col(time_col) < wall_clock(STUDY_END)))


# ---------------------------------------------------------------- ingest

def load_wide_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with missing readings kept as null, for audits."""
    return hourly_panel(wide(spark, data_dir)).select("zone_id", "ds", "load")


def load_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long table ``zone_id, load, ds``: present readings, repeats kept."""
    return readings(wide(spark, data_dir)).select("zone_id", "load", "ds")


# ---------------------------------------------------------------- audits

def _missing_cells(df: DataFrame) -> Column:
    return sum((F.when(is_number(F.col(h)), 0).otherwise(1) for h in HOURS), F.lit(0))


def load_hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows per zone and date after reshaping; doubled days show as 48+.

    Every wide row with a real date reshapes to exactly 24 hourly rows, so
    the count is taken on the wide rows and multiplied, never expanding them."""
    df = wide(spark, data_dir)
    return (
        df.select(*ZONE, F.to_date(day_start()).alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy(*ZONE, "date")
        .agg((F.count(F.lit(1)) * len(HOURS)).alias("n_hours"))
    )


def load_irregular_days(spark: SparkSession, data_dir: str, expected: int = 24) -> DataFrame:
    """Zone-days whose hourly row count is not ``expected``."""
    return quality.irregular_days(load_hours_per_day(spark, data_dir), expected)


def load_missing_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable or absent readings per zone and date; clean days omitted.
    Counted per wide row (24 cell tests in one projection), then summed."""
    df = wide(spark, data_dir)
    return (
        df.select(*ZONE, F.to_date(day_start()).alias("date"), _missing_cells(df).alias("_m"))
        .where(F.col("date").isNotNull() & (F.col("_m") > 0))
        .groupBy(*ZONE, "date")
        .agg(F.sum("_m").cast("long").alias("n_missing"))
    )


def load_missing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts laid out by year, Monday-based week and weekday."""
    return quality.calendar_layout(load_missing_per_day(spark, data_dir)).select(
        "zone_id", "date", "year", "week", "weekday", "n_missing"
    )


def load_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True nulls per column of the raw table (empty text and 'n/a' are values)."""
    return quality.null_counts(wide(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, sample std, min, nearest-rank quartiles and max of
    ``zone_id`` and ``load`` over the hourly panel."""
    return quality.profile(load_wide_to_panel(spark, data_dir), ["zone_id", "load"])


def load_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing or unreadable hourly reading with its raw cell text."""
    return (
        hourly_panel(wide(spark, data_dir), keep_raw=True)
        .where(F.col("load").isNull())
        .select("zone_id", "ds", "raw")
    )


def load_day_inspect(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2006, 6, 30)) -> DataFrame:
    """All hourly rows of one calendar day across zones.  The day is matched on
    the stored date parts, so the filter reaches the Parquet scan."""
    df = wide(spark, data_dir).where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    )
    return hourly_panel(df).select("zone_id", "ds", "load")


def load_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour from each zone's first to last reading; gaps are null load."""
    hours = load_interpolated_hourly(spark, data_dir)
    return hours.select("zone_id", "ds", F.when(~F.col("filled"), F.col("load")).alias("load"), F.col("filled").alias("is_gap"))


def load_interpolated_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular grid with gaps filled linearly by position within each zone."""
    return grid.filled_hours(day_means(wide(spark, data_dir), ZONE), ZONE, "load")


# ---------------------------------------------------------------- calendar summaries

def load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per zone and day (sum of hourly means) and hours with a reading."""
    return calendar_aggs.period_totals(zone_hour_means(wide(spark, data_dir)), ZONE, "day", "ds", "load")


def load_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per zone and Monday-starting week."""
    return calendar_aggs.period_totals(zone_hour_means(wide(spark, data_dir)), ZONE, "week", "ds", "load")


def load_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load by weekday and hour of day per zone."""
    return calendar_aggs.weekday_hour_profile(zone_hour_means(wide(spark, data_dir)), ZONE, "ds", "load").select(
        "zone_id", "weekday", "hour", "weekday_name", "mean_load", "n"
    )


def load_daily_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy z-scored against each zone's own mean and sample deviation."""
    daily = load_daily_totals(spark, data_dir)
    w = Window.partitionBy(*ZONE)
    z = F.try_divide(F.col("total_load") - F.avg("total_load").over(w), F.nullif(F.stddev_samp("total_load").over(w), F.lit(0.0)))
    return daily.select("zone_id", "date", "total_load", z.alias("z"))


def load_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and English display labels for every hour carrying load."""
    stamps = load_long(spark, data_dir).select("ds").distinct()
    t = F.col("ds")
    parts = calendar_parts(t)
    label = F.concat(F.year(t).cast("string"), F.lit(" "), month_abbr(t), F.lit(" ~ "), hour_minute(t))
    long_date = F.concat(weekday_name(t), F.lit(", "), month_name(t), F.lit(" "), F.dayofmonth(t).cast("string"))
    return stamps.select(
        "ds",
        parts["year"].cast("int").alias("year"),
        parts["quarter"].cast("int").alias("quarter"),
        parts["month"].cast("int").alias("month"),
        season_label(t).alias("season"),
        month_abbr(t).alias("month_abbr"),
        us_date(t).alias("us_date"),
        label.alias("label"),
        long_date.alias("long_date"),
    )


def load_rolling_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the calendar month ending at each hour, within the study window."""
    means = study_window(zone_hour_means(wide(spark, data_dir)))
    g = grid.regular_grid(means, ZONE, "ds", "load", gap_col=None)
    return calendar_aggs.rolling_mean_prev_month(g, ZONE, "ds", "load", min_obs=28)


def load_trend_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean of each zone's monthly rolling mean."""
    return load_rolling_monthly_mean(spark, data_dir).groupBy(*ZONE).agg(
        F.avg("rolling_mean").alias("trend_level"), F.count("rolling_mean").alias("n_rows")
    )


def load_monthly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak hourly load per zone and month, a month's closing midnight counting in both."""
    means = study_window(zone_hour_means(wide(spark, data_dir)))
    return calendar_aggs.monthly_peak(means, ZONE, "ds", "load", closed="both")


def load_approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of the readings per zone in
    one pass; the sketches merge map-side, so a huge zone costs no single task."""
    q = F.percentile_approx("load", [0.01, 0.5, 0.99], accuracy)
    return (
        load_long(spark, data_dir)
        .groupBy(*ZONE)
        .agg(F.count("load").alias("n"), q.alias("_q"))
        .select("zone_id", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


# ---------------------------------------------------------------- areas

def _areas() -> Column:
    """The normalised areas that a zone's rows name."""
    return F.collect_set(normalize_label(F.col("area"))).alias("_areas")


def area_zone_hours(df: DataFrame) -> DataFrame:
    """Zone-hour means, each tagged with every normalised area its rows name."""
    per_hour = wide_means(df, ZONE, "load", extra=[_areas()])
    return per_hour.select(*ZONE, "ds", "load", F.explode("_areas").alias("area"))


def area_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hourly load per service area (names trimmed and upper-cased).
    The aggregate keys on area and day, so a dominant area still spreads, and
    a day's 24 hours are summed in one row."""
    days = day_means(wide(spark, data_dir), ZONE, [_areas()]).select("_day", "_means", F.explode("_areas").alias("area"))
    hour = [F.col("_means")[i] for i in range(24)]
    sums = days.groupBy("area", "_day").agg(F.array(*[F.struct(F.sum(h).alias("total_load"), F.count(h).alias("n_zones")) for h in hour]).alias("_hours"))
    hours = sums.select("area", "_day", F.posexplode("_hours").alias("_hour", "_sum")).where("_sum.n_zones > 0")
    return hours.select("area", F.timestamp_add("HOUR", F.col("_hour"), F.col("_day")).alias("ds"), "_sum.total_load", "_sum.n_zones")


def area_zone_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting zones per area and month (HyperLogLog++).
    A zone reports when a wide row dated in the month has a readable value."""
    df = wide(spark, data_dir)
    has_reading = F.greatest(*[is_number(F.col(h)) for h in HOURS])
    day = day_start()
    return (
        df.where(day.isNotNull() & has_reading)
        .groupBy(normalize_label(F.col("area")).alias("area"), month_start(day).alias("month_start"))
        .agg(F.greatest(F.approx_count_distinct("zone_id", rsd), F.lit(1)).cast("long").alias("zones_approx"))
    )


def shared_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names of the areas that both the load and the temperature table name."""
    names = [read_table(spark, data_dir, t).select(normalize_label(F.col("area")).alias("area")).distinct() for t in ("load_history", "temperature_history")]
    return names[0].join(names[1], "area", "left_semi")


def area_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly total load of each area and day: ``area, date, load``.

    The mean needs no single hours: before areas are summed, a zone's day
    becomes its total and one bit for each hour with a reading.  The areas that
    its rows name are joined to that, as sets beside 24 means would make the
    aggregate sort all rows."""
    means = [F.col("_means")[i] for i in range(24)]
    total = sum((F.coalesce(m, F.lit(0.0)) for m in means), F.lit(0.0))
    hours = sum((F.when(m.isNotNull(), 1 << i).otherwise(0) for i, m in enumerate(means)), F.lit(0))
    days = day_means(wide(spark, data_dir), ZONE).select(*ZONE, "_day", total.alias("_total"), hours.alias("_hours"))
    named = read_table(spark, data_dir, "load_history").select(*ZONE, day_start().alias("_day"), normalize_label(F.col("area")).alias("area"))
    areas = named.where("_day is not null and area is not null").repartition(*ZONE, "_day").distinct()
    sums = days.join(areas, [*ZONE, "_day"]).groupBy("area", F.to_date("_day").alias("date")).agg(F.sum("_total").alias("_total"), F.bit_or("_hours").alias("_hours"))
    return sums.where("_hours != 0").select("area", "date", (F.col("_total") / F.bit_count("_hours")).alias("load"))


def load_temperature_correlation(spark: SparkSession, data_dir: str, lag_days: int = 0) -> DataFrame:
    """Pearson correlation of each area's daily mean load with its mean air
    temperature ``lag_days`` calendar days before, over days where both exist.
    Areas that both tables name keep their row even without such a day."""
    from tspanel.operators.correlation import pearson_by_group
    from tspanel.plans.weather import area_temperature

    temp = area_temperature(spark, data_dir, F.to_date("ds").alias("date"))
    moved = temp.withColumn("date", F.date_add("date", lag_days))
    days = area_daily_load(spark, data_dir).join(moved, ["area", "date"])
    return pearson_by_group(shared_areas(spark, data_dir).join(days, "area", "left"), ["area"], "load", "temp", n_name="n_days")


def load_temperature_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each area's daily load with the previous day's mean
    temperature, to see how load lags the weather."""
    return load_temperature_correlation(spark, data_dir, lag_days=1)


def load_mstl(spark: SparkSession, data_dir: str, periods: tuple[int, ...] = (24, 168, 8760)) -> DataFrame:
    """Daily, weekly and yearly seasonal components, trend and remainder of
    each zone's hourly load in the study window.  Gaps in the hourly grid are
    filled linearly first, since the decomposition is positional."""
    from tspanel.operators import decompose

    days = study_window(day_means(wide(spark, data_dir), ZONE), "_day")
    filled = grid.filled_hours(decompose.by_series(days, ZONE), ZONE, "load")
    return decompose.mstl(filled, ZONE, "ds", "load", list(periods))


# ---------------------------------------------------------------- stored tables

#: Partition column of stored hourly tables: the first day of a reading's month.
MONTH = "month"


def by_month(long: DataFrame) -> DataFrame:
    """``zone_id, load, ds`` with the partition column of stored tables."""
    return long.select("zone_id", "load", "ds", F.trunc(F.to_date("ds"), "month").alias(MONTH))


def load_long_ingest(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Replace the stored long table at ``table_path`` with the parsed present
    readings of the wide export and return the stored rows.  A day's month is
    found before the day becomes hours."""
    from tspanel.sources.tables import replace_table

    days = wide(spark, data_dir).withColumn("_month", F.trunc(F.to_date(day_start()), "month"))
    long = readings(days, extra=("_month",)).select("zone_id", "load", "ds", F.col("_month").alias(MONTH))
    return replace_table(long, table_path, [MONTH]).drop(MONTH)


def load_table_create(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Store the raw wide export as table ``load`` at ``table_path`` unless it
    already exists there; return the stored rows either way."""
    from tspanel.sources.tables import create_table_if_absent

    return create_table_if_absent(wide(spark, data_dir), table_path)


def merge_readings(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per zone and day of the stored hours ``existing`` or of the days
    ``fresh`` (see :func:`tspanel.operators.reshape.day_means`): each hour's
    fresh mean where there is one, else the mean of what it had.

    Stored hours are gathered into days before they are shuffled."""
    none = F.lit(None).cast("array<double>")
    old = grid.hours_by_day(existing, ZONE, "load").select(*ZONE, "_day", "_loads", none.alias("_means"))
    both = old.unionByName(fresh.select(*ZONE, F.to_date("_day").alias("_day"), none.alias("_loads"), "_means"))
    hours = [F.coalesce(F.max(F.col("_means")[h]), F.avg(F.col("_loads")[h])) for h in range(24)]
    return both.groupBy(*ZONE, "_day").agg(F.array(*hours).alias("_means"))


def load_long_upsert(spark: SparkSession, table_path: str, updates_wide: DataFrame) -> DataFrame:
    """Merge restated and late wide rows into the stored hourly table and
    return its rows.

    Every zone and hour with a reading in ``updates_wide`` gets that reading
    (the mean, if several restate it); an unreadable cell changes nothing.
    Only months that the updates touch are read and written again, and those
    come out with one row per zone and hour.  A table that doesn't exist yet
    is made.  What is kept aside meanwhile are days, not hours."""
    from tspanel.sources.tables import checkpointed, replace_partitions, stored_table, table_exists

    fresh = checkpointed(day_means(updates_wide, ZONE).where(F.exists("_means", lambda v: v.isNotNull())))
    months = [r[0] for r in fresh.select(F.trunc("_day", "month")).distinct().collect()]  # one per calendar month
    like, days = by_month(day_hours(fresh)), fresh
    if months and table_exists(spark, table_path):
        touched = stored_table(like, table_path).where(F.col(MONTH).isin(months))
        days = checkpointed(merge_readings(touched, fresh))
    if months:
        replace_partitions(by_month(day_hours(days)), table_path, [MONTH])
    return stored_table(like, table_path).drop(MONTH)


def day_hours(days: DataFrame) -> DataFrame:
    """``zone_id, load, ds`` of the hours that have a value in ``days``."""
    hours = days.select(*ZONE, F.col("_day").cast("timestamp_ntz").alias("_day"), F.posexplode("_means").alias("_hour", "load"))
    return hours.where(F.col("load").isNotNull()).select(*ZONE, "load", F.timestamp_add("HOUR", F.col("_hour"), F.col("_day")).alias("ds"))


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy of days with all 24 hours present."""
    return load_daily_totals(spark, data_dir).where(F.col("n_hours") == 24)


def load_daily_acf(spark: SparkSession, data_dir: str, nlags: int = 14) -> DataFrame:
    """Autocorrelation at lags 0 to 14 of each zone's complete-day energy,
    taken as an equally spaced sequence (skipped days are not filled)."""
    from tspanel.operators.correlation import acf

    return acf(complete_days(spark, data_dir), ZONE, "date", "total_load", nlags).select("zone_id", "lag", "acf")


def load_daily_acf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven autocorrelation features of complete-day energy with a weekly season."""
    from tspanel.operators.features import acf_features

    return acf_features(complete_days(spark, data_dir), ZONE, "date", "total_load", 7)


def load_daily_stl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust STL of each zone's complete-day energy with a weekly season
    (period 7, seasonal window 7), separating the weekday pattern from the
    slow trend and from unusual days."""
    from tspanel.operators import decompose

    days = complete_days(spark, data_dir).select("zone_id", "date", "total_load")
    return decompose.stl(days, ZONE, "date", "total_load", 7, seasonal=7, robust=True)


def load_daily_ljung_box(spark: SparkSession, data_dir: str, max_lag: int = 14) -> DataFrame:
    """Ljung-Box white-noise test of each zone's complete-day energy at lags
    1 to 14: strong weekly dependence shows as tiny p-values."""
    from tspanel.operators.correlation import acf, ljung_box

    rows = acf(complete_days(spark, data_dir), ZONE, "date", "total_load", max_lag)
    return ljung_box(rows, ZONE, max_lag).select("zone_id", "lag", "q", "p_value")


def area_mstl(spark: SparkSession, data_dir: str, periods: tuple[int, ...] = (24, 168, 8760)) -> DataFrame:
    """Daily, weekly and yearly seasonal components, trend and remainder of
    each area's hourly total load in the study window.  Missing hours are not
    filled: the hours that exist are taken as equally spaced."""
    from tspanel.operators import decompose

    return decompose.mstl(study_window(area_hourly_load(spark, data_dir)), ["area"], "ds", "total_load", list(periods))


def peak_shares(hourly: DataFrame) -> DataFrame:
    """The hour of each month's largest total load in ``hourly`` (``zone_id, ds,
    load``), and every zone's part in it."""
    return day_peak_shares(grid.hours_by_day(hourly, ZONE, "load"))


def day_peak_shares(days: DataFrame) -> DataFrame:
    """:func:`peak_shares` of loads by day (see :func:`tspanel.operators.grid.filled_days`).

    Days are summed over zones first; what comes back to the zones is one row
    per month."""
    month = month_start(F.col("_day")).alias("month_start")
    sums = days.groupBy("_day").agg(F.array(*[F.sum(F.col("_loads")[h]) for h in range(24)]).alias("_sums"))
    hours = sums.select("_day", F.posexplode("_sums").alias("_hour", "system_load")).where("system_load is not null")
    system = hours.select(month, F.timestamp_add("HOUR", F.col("_hour"), F.col("_day").cast("timestamp_ntz")).alias("ds"), "system_load")
    top = F.min(F.struct((-F.col("system_load")).alias("least"), "ds")).alias("top")
    peaks = system.groupBy("month_start").agg(top).select("month_start", F.col("top.ds").alias("peak_ds"), (-F.col("top.least")).alias("system_load"))
    at_peak = F.max(F.when(F.col("_day") == F.to_date("peak_ds"), F.get("_loads", F.hour("peak_ds")))).alias("zone_load")
    zones = days.withColumn("month_start", month).join(F.broadcast(peaks), "month_start")
    zones = zones.groupBy("month_start", "zone_id").agg(F.first("peak_ds").alias("peak_ds"), F.first("system_load").alias("system_load"), at_peak, F.max(F.array_max("_loads")).alias("zone_peak"))
    return zones.where("zone_load is not null").select(
        "month_start", "zone_id", "peak_ds", "system_load", "zone_load",
        F.try_divide("zone_load", "system_load").alias("share"), "zone_peak", F.try_divide("zone_load", "zone_peak").alias("coincidence"),
    )


def system_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's part in the monthly system peak, the usual basis for
    sharing out capacity costs; gaps are filled so that no outage lowers it."""
    return day_peak_shares(grid.filled_days(day_means(wide(spark, data_dir), ZONE), ZONE))
