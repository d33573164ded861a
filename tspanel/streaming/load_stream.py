"""Continuous ingest and audit of wide daily load files.

Files arriving in a folder are read as a stream with a declared schema.  The
ingest appends parsed readings to a Parquet table through the file sink,
whose commit log together with the checkpoint gives exactly-once output
across stops and restarts.  The audit keeps per zone-day counts of missing
readings in the streaming state store; each micro-batch writes the keys it
changed into a folder named by its batch id (overwritten if the batch is
replayed), and readers take each key's latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tspanel.functions.parsing import hour_columns, is_number, number_value
from tspanel.operators.reshape import day_start, wide_to_long

WIDE_SCHEMA = "zone_id BIGINT, area STRING, year INT, month INT, day INT, " + ", ".join(
    f"{h} STRING" for h in hour_columns()
)


def wide_file_stream(spark: SparkSession, input_dir: str, *, fmt: str = "csv", max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the wide files of ``input_dir``."""
    reader = spark.readStream.schema(WIDE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("nullValue", "")
    return reader.format(fmt).load(input_dir)


def parsed_readings(wide: DataFrame) -> DataFrame:
    """Present readings of wide rows: zone_id, load, ds."""
    long = wide_to_long(wide, ["zone_id"], hour_columns(), value_name="load", parse=number_value, only=is_number)
    return long.select("zone_id", "load", "ds")


def start_ingest(
    spark: SparkSession, input_dir: str, table_path: str, checkpoint: str, *, fmt: str = "csv",
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending parsed readings from new files to ``table_path``."""
    stream = parsed_readings(wide_file_stream(spark, input_dir, fmt=fmt))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of the streamed long table."""
    return spark.read.schema("zone_id BIGINT, load DOUBLE, ds TIMESTAMP_NTZ").parquet(table_path)


def missing_counts_stream(wide: DataFrame) -> DataFrame:
    """Running count of missing readings per zone and date (real dates only)."""
    missing = sum((F.when(is_number(F.col(h)), 0).otherwise(1) for h in hour_columns()), F.lit(0))
    rows = wide.select("zone_id", F.to_date(day_start()).alias("date"), missing.alias("_m")).where(
        F.col("date").isNotNull() & (F.col("_m") > 0)
    )
    return rows.groupBy("zone_id", "date").agg(F.sum("_m").cast("long").alias("n_missing"))


def start_missing_audit(
    spark: SparkSession, input_dir: str, out_path: str, checkpoint: str, *, fmt: str = "csv",
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping per zone-day missing counts current as files arrive."""
    counts = missing_counts_stream(wide_file_stream(spark, input_dir, fmt=fmt))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_missing_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts: each zone-day's value from the latest batch that changed it."""
    updates = spark.read.schema("zone_id BIGINT, date DATE, n_missing BIGINT, batch_id BIGINT").parquet(out_path)
    return updates.groupBy("zone_id", "date").agg(F.max_by("n_missing", "batch_id").alias("n_missing"))
