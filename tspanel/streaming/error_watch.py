"""Weekly error of the week-naive forecast, kept current while load files arrive.

Every micro-batch stores its readings, one row per source row and day, in
folders by week and batch id, and scores again only the weeks that its rows
touch: their own, and the next, whose forecasts they are.  A batch that is
repeated after a stop overwrites its own folders, and means are taken over all
batches, so neither the order of files nor a restart changes the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tspanel.functions.calendar import week_start
from tspanel.functions.parsing import hour_columns, parse_number
from tspanel.operators import metrics as M
from tspanel.operators.reshape import day_start
from tspanel.streaming.load_stream import wide_file_stream

DAYS = "zone_id BIGINT, day DATE, loads ARRAY<DOUBLE>, week DATE, batch BIGINT"
ERRORS = "zone_id BIGINT, week_start TIMESTAMP_NTZ, mae DOUBLE, rmse DOUBLE, mape DOUBLE, n_scored BIGINT"


def weekly_errors(stored: DataFrame) -> DataFrame:
    """Errors per zone and week of ``stored`` (``zone_id, day, loads, batch``,
    any number of rows a day, 24 readings each), each forecast being the mean
    reading exactly 168 hours earlier; ``batch`` is the latest that a value or
    a forecast of the week came from.

    Only day rows are shuffled, once, by zone; hours are made last."""
    means = F.array(*[F.avg(F.col("loads")[i]) for i in range(24)])
    days = stored.repartition("zone_id").groupBy("zone_id", "day").agg(means.alias("load"), F.max("batch").alias("batch"))
    week_ago = Window.partitionBy("zone_id").orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    pairs = days.withColumn("_ago", F.first(F.struct(F.col("load").alias("forecast"), "batch")).over(week_ago)).where("_ago is not null")
    latest = F.greatest("batch", "_ago.batch").alias("batch")
    hours = pairs.select("zone_id", week_start(F.col("day")).alias("week_start"), latest, F.inline(F.arrays_zip("load", "_ago.forecast")))
    y, f = F.col("load"), F.col("forecast")
    both = hours.where(y.isNotNull() & f.isNotNull()).groupBy("zone_id", "week_start")
    return both.agg(M.mae(y, f).alias("mae"), M.rmse(y, f).alias("rmse"), M.mape(y, f).alias("mape"), M.n_scored(y, f).alias("n_scored"), F.max("batch").alias("batch"))


def score_batch(wide: DataFrame, batch_id: int, out_path: str) -> None:
    """Add the readings of ``wide`` to those under ``out_path`` and score the
    weeks that they touch."""
    spark, days_path = wide.sparkSession, f"{out_path}/days"
    loads = F.array(*[parse_number(F.col(h)) for h in hour_columns()])
    days = wide.select("zone_id", F.to_date(day_start()).alias("day"), loads.alias("loads")).where("day is not null")
    rows = days.withColumns({"week": week_start(F.col("day")).cast("date"), "batch": F.lit(batch_id).cast("long")})
    # A task gets whole ranges of weeks, so a long history doesn't become a file per week and task.
    rows.repartitionByRange("week", "zone_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week", "batch").parquet(days_path)

    stored = spark.read.schema(DAYS).parquet(days_path)
    weeks = {r.week for r in stored.where(F.col("batch") == batch_id).select("week").distinct().collect()}  # as many as the calendar has
    needed = sorted({w + dt.timedelta(7 * k) for w in weeks for k in (-1, 0, 1)})
    errors = weekly_errors(stored.where(F.col("week").isin(needed))).where(F.col("batch") == batch_id)
    errors.drop("batch").write.mode("overwrite").parquet(f"{out_path}/errors/batch={batch_id}")


def start_error_watch(
    spark: SparkSession, input_dir: str, out_path: str, checkpoint: str, *, fmt: str = "csv", max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the errors under ``out_path`` current as files arrive."""
    stream = wide_file_stream(spark, input_dir, fmt=fmt, max_files=max_files)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda wide, batch_id: score_batch(wide, batch_id, out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_errors(spark: SparkSession, out_path: str) -> DataFrame:
    """Current errors: those of each zone and week from the latest batch that touched it."""
    scores = spark.read.schema(f"{ERRORS}, batch BIGINT").parquet(f"{out_path}/errors")
    latest = scores.groupBy("zone_id", "week_start").agg(F.max_by(F.struct("mae", "rmse", "mape", "n_scored"), "batch").alias("e"))
    return latest.select("zone_id", "week_start", "e.*")
