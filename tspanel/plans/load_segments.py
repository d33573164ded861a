"""Groups of zones that use energy at like times of the week."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.plans import load
from tspanel.sources.tables import checkpointed, replace_table

HOURS_OF_WEEK = 168
SEGMENTS = 5
#: Fits from different starts; the one with the smallest squared distances counts.
STARTS = 12
#: Fits that run at the same time; each is a row of short jobs.
AT_ONCE = 4
#: Decimals at which two shapes count as equal.
DECIMALS = 9


def weekly_shapes(profile: DataFrame) -> DataFrame:
    """``zone_id`` and ``shape``: its mean loads by hour of the week, Monday
    first, relative to their mean.  Null when an hour is missing or the mean is
    zero."""
    hours = F.sort_array(F.collect_list(F.struct("weekday", "hour", "mean_load")))
    rows = profile.groupBy("zone_id").agg(hours["mean_load"].alias("v"), F.avg("mean_load").alias("m"))
    whole = (F.size("v") == HOURS_OF_WEEK) & (F.col("m") != 0)
    return rows.select("zone_id", F.when(whole, F.transform("v", lambda x: F.round(x / F.col("m"), DECIMALS))).alias("shape"))


def segmented(shapes: DataFrame, segments: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """``zone_id, shape, segment`` (from 1) of the zones with a shape, by
    k-means; as many segments as there are different shapes, if fewer."""
    rows = checkpointed(shapes.where("shape is not null").withColumn("features", array_to_vector("shape")))
    different = rows.select("shape").distinct().limit(segments).count()
    if different < 2:
        return rows.select("zone_id", "shape", F.lit(1).alias("segment"))
    rows.persist()
    try:
        with ThreadPool(AT_ONCE) as pool:
            fits = pool.map(lambda s: KMeans(k=different, seed=s, initSteps=5, maxIter=100, tol=1e-7).fit(rows), range(starts))
    finally:
        rows.unpersist()
    best = min(fits, key=lambda f: (-sum(n > 0 for n in f.summary.clusterSizes), f.summary.trainingCost))
    return best.transform(rows).select("zone_id", "shape", (F.col("prediction") + 1).alias("segment"))


def zone_load_segments(spark: SparkSession, data_dir: str, weeks_path: str) -> DataFrame:
    """Segment of every zone and its distance from the segment's typical week.

    The typical weeks are stored at ``weeks_path``: one row per ``segment,
    weekday, hour`` with the mean ``level`` of its zones (1 is the week's mean)."""
    shapes = checkpointed(weekly_shapes(load.load_weekly_profile(spark, data_dir)))
    found = checkpointed(segmented(shapes))
    levels = found.select("segment", F.posexplode("shape").alias("i", "x")).groupBy("segment", "i").agg(F.avg("x").alias("level"))
    weeks = levels.select("segment", (F.floor(F.col("i") / 24) + 1).cast("int").alias("weekday"), (F.col("i") % 24).alias("hour"), "level")
    stored = replace_table(weeks.coalesce(1), weeks_path)
    typical = stored.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("weekday", "hour", "level")))["level"].alias("week"))
    squares = F.zip_with("shape", "week", lambda a, b: (a - b) * (a - b))
    near = found.join(F.broadcast(typical), "segment").select("zone_id", "segment", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"))
    return shapes.select("zone_id").join(near, "zone_id", "left")
