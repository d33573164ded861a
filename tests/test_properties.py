"""Results do not depend on row order, partition count or the presence of
other series."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tspanel.operators import features


def _load(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _sorted(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_acf_features_ignore_order_and_partitions(spark, odd_dir):
    tour = _load(spark, odd_dir, "tourism").dropDuplicates(["unique_id", "ds"]).where(F.col("y").isNotNull())
    a = _sorted(features.acf_features(tour, ["unique_id"], "ds", "y", 4), ["unique_id"])
    shuffled = tour.repartition(7).orderBy(F.rand(11))
    b = _sorted(features.acf_features(shuffled, ["unique_id"], "ds", "y", 4), ["unique_id"])
    pd.testing.assert_frame_equal(a, b, rtol=1e-12, atol=1e-12)
