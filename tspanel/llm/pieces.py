"""Taking texts apart at the matches of a pattern and joining them again, in
native expressions, so that every match can be judged or replaced in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def taken_apart(df: DataFrame, text: str, pattern: str | Column, values: str, gaps: str) -> DataFrame:
    """``df`` with the matches of ``pattern`` in the array ``values`` and the
    texts around them in ``gaps``, which has one element more.  Null text is
    one empty gap.  Matches may not be empty.  A column as ``pattern`` gives
    each row its own."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    whole = F.coalesce(F.col(text), F.lit(""))
    return df.withColumns({values: F.regexp_extract_all(whole, pattern, 0), gaps: F.split(whole, pattern, -1)})


def joined(gaps: Column, values: Column) -> Column:
    """Text made of the gaps with the values between them."""
    return F.array_join(F.flatten(F.zip_with(gaps, values, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
