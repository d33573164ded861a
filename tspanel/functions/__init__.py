"""Column-level helpers: parsing raw text, calendar parts and labels, key handling."""

from tspanel.functions.parsing import parse_number, parse_partial_time, hour_columns
from tspanel.functions.calendar import (
    month_start,
    week_start,
    weekday_monday1,
    calendar_parts,
    season_label,
    month_abbr,
    month_name,
    weekday_name,
    us_date,
    hour_minute,
)

__all__ = [
    "parse_number",
    "parse_partial_time",
    "hour_columns",
    "month_start",
    "week_start",
    "weekday_monday1",
    "calendar_parts",
    "season_label",
    "month_abbr",
    "month_name",
    "weekday_name",
    "us_date",
    "hour_minute",
]
