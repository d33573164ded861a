"""Headered CSV files in and out.

Reading with a declared schema is the production path: nothing is inferred
and the files are split across tasks.  Inference is offered for exploratory
reads, where it costs one extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, *, as_text: bool = True) -> None:
    """Write ``df`` as headered CSV files; null is an empty field, text with a
    comma or quote is quoted.  With ``as_text`` every column is written as its
    string form first, so numbers keep their exact text."""
    out = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) if as_text else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer: bool = False,
    date_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Read headered CSV files.

    ``schema`` declares the column types (preferred); with ``infer`` the types
    come from the data instead.  ``date_cols`` maps column names to a date
    pattern; those columns are read as text and parsed to wall-clock
    timestamps, unparseable text becoming null."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    for name, pattern in (date_cols or {}).items():
        df = df.withColumn(
            name, F.to_timestamp_ntz(F.col(name).cast("string"), F.lit(pattern))
        )
    return df
