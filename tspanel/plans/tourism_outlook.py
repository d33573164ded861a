"""The next two years of trips for every series, state, purpose and the total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.functions.keys import split_key_tail
from tspanel.operators import metrics as M
from tspanel.operators.forecast import drift, forecast_paths, forecast_state, forecasts_with_actuals, historic_mean, naive, seasonal_naive
from tspanel.operators.grid import interpolate_linear
from tspanel.operators.reconcile import reconciled
from tspanel.plans import tourism
from tspanel.sources.tables import checkpointed, read_table

QUARTERS = 8
#: In the order in which they win ties.
MODELS = [naive("naive"), seasonal_naive(tourism.SEASON, "seasonal_naive"), historic_mean("mean"), drift("drift")]
NODE = ["level", "name"]


def _name(label: Column) -> Column:
    """A name that joins and groups like any other when the label is null."""
    return F.coalesce(F.concat(F.lit("="), label), F.lit(""))


def filled_to(values: DataFrame, end: Column) -> DataFrame:
    """``unique_id, ds, y`` for every quarter from each series' first value to
    ``end``: gaps filled linearly, quarters after the last value with that value."""
    known = values.where("y is not null")
    quarters = F.expr("INTERVAL '3' MONTH")
    spans = known.groupBy("unique_id").agg(F.min("ds").alias("first"))
    grid = spans.select("unique_id", F.explode(F.sequence("first", end, quarters)).alias("ds"))
    # Series are told apart by name, as a null one would lose its values in a join.
    named = [t.withColumn("id", _name(F.col("unique_id"))) for t in (grid, known)]
    rows = named[0].join(named[1].select("id", "ds", "y"), ["id", "ds"], "left")
    return interpolate_linear(rows, ["id"], "ds", "y").select("unique_id", "ds", "y")


def best_forecasts(nodes: DataFrame, last: Column) -> DataFrame:
    """``level, name, ds, base`` for the quarters after ``last``, by the model
    with the smallest mean absolute error on the node's last eight quarters."""
    cutoff = F.timestamp_add("QUARTER", F.lit(1 - QUARTERS), last)
    tried, _ = forecasts_with_actuals(nodes, NODE, "ds", "y", cutoff=cutoff, models=MODELS, horizon=QUARTERS, unit="QUARTER")
    errors = tried.groupBy(*NODE).agg(*[M.mae(F.col("y"), F.col(m.alias)).alias(m.alias) for m in MODELS])
    ranked = [F.when(F.col(m.alias).isNotNull(), F.struct(F.col(m.alias).alias("mae"), F.lit(i).alias("i"))) for i, m in enumerate(MODELS)]
    chosen = errors.select(*NODE, F.array_min(F.array(*ranked))["i"].alias("chosen"))
    state = forecast_state(nodes, NODE, "ds", "y", max_season=tourism.SEASON)
    ahead = forecast_paths(state, NODE, "ds", MODELS, QUARTERS, "QUARTER").join(chosen, NODE, "left")
    return ahead.select(*NODE, "ds", F.get(F.array(*[m.alias for m in MODELS]), F.coalesce("chosen", F.lit(0))).alias("base"))


def reconciled_outlook(values: DataFrame, last: Column) -> DataFrame:
    """Forecasts for the eight quarters after ``last`` of ``values``
    (``unique_id, ds, y``), which add up at every level: ``level, node, ds,
    base`` (the node's own forecast) and ``forecast``."""
    parts = split_key_tail(F.col("unique_id"), ["state", "purpose"], "region")
    rows = filled_to(values, last).select(_name(F.col("unique_id")).alias("series"), _name(parts["state"]).alias("a"), _name(parts["purpose"]).alias("b"), "ds", "y")
    rows = checkpointed(rows)

    def at_every_level(total: str, like: DataFrame) -> DataFrame:
        """Sums of ``total`` per node and quarter."""
        names = {"series": F.col("series"), "a": F.col("a"), "b": F.col("b"), "all": F.lit("=total")}
        each = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), v.alias("name")) for k, v in names.items()]))
        return like.select(each.alias("k"), "ds", total).select("k.*", "ds", total).groupBy(*NODE, "ds").agg(F.sum(total).alias(total))

    base = checkpointed(best_forecasts(at_every_level("y", rows), last))
    of_series = base.where("level = 'series'").select(F.col("name").alias("series"), "ds", "base")
    forecasts = reconciled(of_series.join(rows.select("series", "a", "b").distinct(), "series"), base, "ds")
    both = base.join(at_every_level("forecast", forecasts), [*NODE, "ds"])
    labels = F.create_map(*[F.lit(x) for pair in (("series", "series"), ("a", "state"), ("b", "purpose"), ("all", "total")) for x in pair])
    return both.select(labels[F.col("level")].alias("level"), F.when(F.col("name") != "", F.substring("name", 2, 2**31 - 1)).alias("node"), "ds", "base", "forecast")


def tourism_reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two years of quarterly trips that add up over series, states, purposes
    and the total."""
    last = read_table(spark, data_dir, "tourism").agg(F.max(F.col("ds").cast("timestamp_ntz"))).first()[0]
    values = tourism.series(spark, data_dir).select("unique_id", F.col("ds").cast("timestamp_ntz").alias("ds"), "y")
    return reconciled_outlook(values, F.lit(last).cast("timestamp_ntz"))
