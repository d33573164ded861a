"""Parsing of raw text cells into typed values, entirely with JVM-side expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is a plain decimal number once thousands separators are removed:
# optional sign, digits, optional fraction.  Commas may stand anywhere, so that
# a text is tested as it is.
DECIMAL_TEXT = r"^,*([+-],*)?([0-9][0-9,]*(\.[0-9,]*)?|\.,*[0-9][0-9,]*)$"


def hour_columns(prefix: str = "h", count: int = 24) -> list[str]:
    """Names of the wide hourly columns, ``h1`` .. ``h24`` by default."""
    return [f"{prefix}{k}" for k in range(1, count + 1)]


def number_value(raw: Column) -> Column:
    """The double in a text that passes :func:`is_number`; not for other texts."""
    return F.replace(raw.cast("string"), F.lit(","), F.lit("")).try_cast("double")


def is_number(raw: Column) -> Column:
    """Whether :func:`parse_number` reads a number, found without reading it."""
    text = raw.cast("string")
    # Up to 300 characters can't overflow, so that only longer texts are read.
    finite = (F.length(text) <= 300) | (F.abs(number_value(raw)) < float("inf"))
    return F.coalesce(text.rlike(DECIMAL_TEXT) & finite, F.lit(False))


def parse_number(raw: Column) -> Column:
    """Delete every comma and read the rest as a double; anything that is not a
    finite decimal number (null, empty text, 'n/a', 'NaN', free-text notes)
    becomes null.  Never raises, whatever the text."""
    return F.when(is_number(raw), number_value(raw))


def wall_clock(moment: datetime) -> Column:
    """``moment`` as a literal that no session time zone can shift."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def parse_partial_time(text: str) -> Column:
    """A full or partial ISO date ('2000', '2000-03', '2000-03-15 10:00') as a
    wall-clock timestamp literal, missing parts taken as their first value."""
    return F.lit(text).try_cast("timestamp_ntz")
