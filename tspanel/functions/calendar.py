"""Calendar parts, truncation and display labels that keep wall-clock time.

Timestamps are ``TIMESTAMP_NTZ``.  Truncation goes through dates and
``make_timestamp_ntz`` so that no session time zone can move a value, and
labels are assembled from parts for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names used in labels.
MONTH_ABBRS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _pick(names: list[str], one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), one_based_index.cast("int"))


def month_start(ts: Column) -> Column:
    """00:00 on the first day of the month of ``ts``, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def weekday_monday1(ts: Column) -> Column:
    """Weekday number, 1 = Monday .. 7 = Sunday."""
    return F.weekday(F.to_date(ts)) + 1


def week_start(ts: Column) -> Column:
    """00:00 of the Monday starting the week of ``ts``, as TIMESTAMP_NTZ."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day)).cast("timestamp_ntz")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, quarter and month numbers."""
    return {"year": F.year(ts), "quarter": F.quarter(ts), "month": F.month(ts)}


def season_label(ts: Column) -> Column:
    """'Q1' .. 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(ts).cast("string"))


def month_abbr(ts: Column) -> Column:
    """Three-letter English month name, 'Jan' .. 'Dec'."""
    return _pick(MONTH_ABBRS, F.month(ts))


def month_name(ts: Column) -> Column:
    """Full English month name."""
    return _pick(MONTH_NAMES, F.month(ts))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name."""
    return _pick(WEEKDAY_NAMES, weekday_monday1(ts))


def us_date(ts: Column) -> Column:
    """'MM/dd/yyyy' with zero-padded month and day."""
    return F.format_string("%02d/%02d/%04d", F.month(ts), F.dayofmonth(ts), F.year(ts))


def hour_minute(ts: Column) -> Column:
    """24-hour 'HH:mm'."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))
