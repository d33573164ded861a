"""Per-series features and the views built on them: autocorrelation
features, caller-supplied features, scaling across series, principal
components and the local outlier factor."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tspanel.operators.correlation import acf_at, acf_sums, centred_lags
from tspanel.sources.tables import checkpointed

ACF_FEATURE_NAMES = ["x_acf1", "x_acf10", "diff1_acf1", "diff1_acf10", "diff2_acf1", "diff2_acf10", "seas_acf1"]


def acf_features(df: DataFrame, ids: Sequence[str], time_col: str, value_col: str, season: int) -> DataFrame:
    """Seven autocorrelation summaries per series: ``x_acf1`` and ``x_acf10``
    (sum of squares over lags 1..10) of the values, the same of the first and
    second differences, and ``seas_acf1``, the autocorrelation at the season
    length.  Each sequence is centred on its own mean.  Ten-lag sums are null
    for sequences of ten values or fewer; ``seas_acf1`` is null when the
    series is not longer than the season."""
    w = Window.partitionBy(*ids).orderBy(time_col)
    y = F.col(value_col)
    present = df.where(y.isNotNull()).select(*ids, time_col, value_col)
    lag1, lag2 = F.lag(y, 1).over(w), F.lag(y, 2).over(w)
    diffs = present.select(*ids, time_col, value_col, (y - lag1).alias("_d1"), (y - 2 * lag1 + lag2).alias("_d2"))
    xl = max(10, season)
    lagged = centred_lags(
        diffs, ids, time_col,
        {"x": F.col(value_col), "a": F.col("_d1"), "b": F.col("_d2")},
        {"x": xl, "a": 10, "b": 10},
    )
    sums = lagged.groupBy(*ids).agg(*acf_sums("x", xl), *acf_sums("a", 10), *acf_sums("b", 10))

    def sum10(name: str) -> Column:
        total = None
        for k in range(1, 11):
            r = acf_at(name, k)
            total = r * r if total is None else total + r * r
        return F.when(F.col(f"{name}_n") > 10, total)

    return sums.select(
        *ids,
        acf_at("x", 1).alias("x_acf1"),
        sum10("x").alias("x_acf10"),
        acf_at("a", 1).alias("diff1_acf1"),
        sum10("a").alias("diff1_acf10"),
        acf_at("b", 1).alias("diff2_acf1"),
        sum10("b").alias("diff2_acf10"),
        F.when(F.col("x_n") > season, acf_at("x", season)).alias("seas_acf1"),
    )


FeatureFn = Callable[[np.ndarray, int], Mapping[str, float]]


def custom_features(
    df: DataFrame,
    ids: Sequence[str],
    time_col: str,
    value_col: str,
    fns: Sequence[FeatureFn],
    names: Sequence[str],
    period: int,
) -> DataFrame:
    """Apply caller functions ``fn(values, period) -> {name: value}`` to every
    series; one row per series with the declared feature ``names``.

    Only the key, time and value columns cross to the Python worker, as Arrow
    batches, one series per call; values are sorted by time inside the call
    since group order is not guaranteed."""
    schema = StructType(
        [f for f in df.schema.fields if f.name in ids] + [StructField(n, DoubleType()) for n in names]
    )
    id_list = list(ids)
    name_list = list(names)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col)
        values = pdf[value_col].to_numpy(dtype="float64")
        values = values[~np.isnan(values)]
        row = {i: pdf[i].iloc[0] for i in id_list}
        for n in name_list:
            row[n] = None
        for fn in fns:
            for k, v in fn(values, period).items():
                if k in row:
                    row[k] = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
        return pd.DataFrame([row], columns=[*id_list, *name_list])

    return df.select(*ids, time_col, value_col).groupBy(*ids).applyInPandas(per_series, schema)


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def scale_features(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Z-score each feature across series with the population deviation,
    keeping only series with every feature present; a feature with zero
    spread becomes 0.  The one-row table of means and deviations is joined
    back by broadcast (its size is one row, whatever the data)."""
    complete = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    stats = complete.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
    )
    joined = _one_row_key(complete).join(F.broadcast(_one_row_key(stats)), "_one")
    scaled = [
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(c)
        for c in cols
    ]
    return joined.select(*ids, *scaled)


def _axes_row(cols: Sequence[str], n_components: int) -> Callable:
    p = len(cols)

    def compute(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            rec = pdf.iloc[0]
            cov = np.zeros((p, p))
            for i in range(p):
                for j in range(p):
                    cov[i, j] = rec[f"_c_{i}_{j}"]
            vals, vecs = np.linalg.eigh(cov)
            order = np.argsort(-vals, kind="stable")
            vals, vecs = vals[order], vecs[:, order]
            total = float(vals.sum())
            out = {"_one": 1}
            for a in range(n_components):
                v = vecs[:, a]
                lead = int(np.argmax(np.abs(v) > np.abs(v).max() * (1 - 1e-12)))
                if v[lead] < 0:
                    v = -v
                for i in range(p):
                    out[f"_ax{a}_{i}"] = float(v[i])
                out[f"explained{a + 1}"] = float(vals[a] / total) if total > 0 else None
            yield pd.DataFrame([out])

    return compute


def principal_components(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Scores on the leading principal axes of already centred features.

    The p x p cross-product matrix comes from one aggregate; its eigenvectors
    are found on the single row it forms (a fixed-size problem), each axis
    signed so its largest entry is positive, and the axes are broadcast back
    for the dot products.  Columns ``pc1 ..`` and ``explained1 ..``."""
    p = len(cols)
    cov = df.agg(*[F.covar_pop(cols[i], cols[j]).alias(f"_c_{i}_{j}") for i in range(p) for j in range(p)])
    fields = [StructField("_one", IntegerType())]
    for a in range(n_components):
        fields += [StructField(f"_ax{a}_{i}", DoubleType()) for i in range(p)]
        fields.append(StructField(f"explained{a + 1}", DoubleType()))
    axes = cov.mapInPandas(_axes_row(cols, n_components), StructType(fields))
    joined = _one_row_key(df).join(F.broadcast(axes), "_one")
    scores = []
    for a in range(n_components):
        dot = None
        for i, c in enumerate(cols):
            term = F.col(c) * F.col(f"_ax{a}_{i}")
            dot = term if dot is None else dot + term
        scores.append(dot.alias(f"pc{a + 1}"))
    return joined.select(*ids, *scores, *[F.col(f"explained{a + 1}") for a in range(n_components)])


def _distance(cols: Sequence[str], left: str, right: str) -> Column:
    total = None
    for c in cols:
        d = F.col(f"{left}.{c}") - F.col(f"{right}.{c}")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def local_outlier_factor(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], k: int = 20, threshold: float = 1.5
) -> DataFrame:
    """Local outlier factor of every point over its ``k`` nearest neighbours
    (Euclidean), ``is_outlier`` when above ``threshold``.

    Exact neighbours without comparing all pairs: points are ordered along
    their first principal axis and cut into buckets of about ``2k`` points
    (``QuantileDiscretizer``).  Each point is compared with the points of its
    own and the two adjacent buckets; the k-th distance found is accepted
    when it is smaller than the distance along the axis to any point outside
    those buckets, which bounds every true distance from below.  Points that
    fail the test are compared again with all points within their candidate
    k-distance along the axis, a superset of their true neighbours.  Ties at
    the k-th distance keep every tied neighbour."""
    from pyspark.ml.feature import QuantileDiscretizer

    key = F.struct(*[F.col(i) for i in ids]).alias("_id")
    pts = df.select(key, *cols)
    n = pts.count()
    if n < 2:
        return df.select(*ids, F.lit(None).cast("double").alias("lof"), F.lit(None).cast("boolean").alias("is_outlier"))
    k_eff = min(k, n - 1)
    proj = principal_components(pts.select("_id", *cols), ["_id"], cols, 1).select("_id", F.col("pc1").alias("_proj"))
    pts = pts.join(proj, "_id")
    buckets = max(2, int(math.ceil(n / (2.0 * k_eff))))
    disc = QuantileDiscretizer(numBuckets=buckets, inputCol="_proj", outputCol="_b", relativeError=1e-4)
    bucketizer = disc.fit(pts)
    pts = bucketizer.transform(pts).withColumn("_b", F.col("_b").cast("int"))
    pts = checkpointed(pts)

    bounds = pts.groupBy("_b").agg(F.min("_proj").alias("_lo"), F.max("_proj").alias("_hi"))
    below = bounds.select((F.col("_b") + 2).alias("_b"), F.col("_hi").alias("_out_hi"))
    above = bounds.select((F.col("_b") - 2).alias("_b"), F.col("_lo").alias("_out_lo"))
    rad = (
        pts.select("_id", "_b", "_proj")
        .join(below, "_b", "left")
        .join(above, "_b", "left")
        .select(
            "_id",
            F.least(
                F.coalesce(F.col("_proj") - F.col("_out_hi"), F.lit(float("inf"))),
                F.coalesce(F.col("_out_lo") - F.col("_proj"), F.lit(float("inf"))),
            ).alias("_rad"),
        )
    )

    probe = pts.select("_id", "_proj", *cols, F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_pb"))
    cand = probe.alias("p").join(pts.alias("o"), F.col("p._pb") == F.col("o._b")).where(F.col("p._id") != F.col("o._id"))
    pairs1 = cand.select(F.col("p._id").alias("_id"), F.col("o._id").alias("_oid"), _distance(cols, "p", "o").alias("_d"))

    def kth(pairs: DataFrame) -> DataFrame:
        w = Window.partitionBy("_id").orderBy("_d")
        return pairs.select("_id", "_d", F.row_number().over(w).alias("_r")).where(F.col("_r") == k_eff).select(
            "_id", F.col("_d").alias("_kd")
        )

    first = (
        pts.select("_id")
        .join(kth(pairs1), "_id", "left")
        .join(rad, "_id")
        .withColumn("_kd", F.coalesce(F.col("_kd"), F.lit(float("inf"))))
    )
    ok = first.where(F.col("_kd") < F.col("_rad")).select("_id")
    redo = first.where(~(F.col("_kd") < F.col("_rad"))).select("_id", "_kd")

    # Second pass for unverified points: every point within the candidate
    # k-distance along the axis.
    redo_pts = redo.join(pts, "_id")
    span = redo_pts.select(
        "_id", "_kd", "_proj", *cols,
        (F.col("_proj") - F.col("_kd")).alias("_proj_lo"), (F.col("_proj") + F.col("_kd")).alias("_proj_hi"),
    )
    lo_b = bucketizer.setInputCol("_proj_lo").setOutputCol("_blo").transform(span)
    hi_b = bucketizer.setInputCol("_proj_hi").setOutputCol("_bhi").transform(lo_b)
    bucketizer.setInputCol("_proj").setOutputCol("_b")
    probe2 = hi_b.select(
        "_id", "_kd", "_proj", *cols,
        F.explode(F.sequence(F.col("_blo").cast("int"), F.col("_bhi").cast("int"))).alias("_pb"),
    )
    cand2 = (
        probe2.alias("p")
        .join(pts.alias("o"), F.col("p._pb") == F.col("o._b"))
        .where((F.col("p._id") != F.col("o._id")) & (F.abs(F.col("p._proj") - F.col("o._proj")) <= F.col("p._kd")))
    )
    pairs2 = cand2.select(F.col("p._id").alias("_id"), F.col("o._id").alias("_oid"), _distance(cols, "p", "o").alias("_d"))
    pairs = pairs1.join(ok, "_id").unionByName(pairs2)

    kd = kth(pairs)
    nbrs = pairs.join(kd, "_id").where(F.col("_d") <= F.col("_kd")).select("_id", "_oid", "_d")
    kd_o = kd.select(F.col("_id").alias("_oid"), F.col("_kd").alias("_kd_o"))
    lrd = (
        nbrs.join(kd_o, "_oid")
        .groupBy("_id")
        .agg((F.lit(1.0) / (F.avg(F.greatest(F.col("_kd_o"), F.col("_d"))) + F.lit(1e-10))).alias("_lrd"))
    )
    lrd_o = lrd.select(F.col("_id").alias("_oid"), F.col("_lrd").alias("_lrd_o"))
    lof = (
        nbrs.join(lrd_o, "_oid")
        .join(lrd, "_id")
        .groupBy("_id")
        .agg(F.avg(F.col("_lrd_o") / F.col("_lrd")).alias("lof"))
    )
    return lof.select(*[F.col(f"_id.{i}").alias(i) for i in ids], "lof", (F.col("lof") > threshold).alias("is_outlier"))


STL_FEATURE_NAMES = [
    "nperiods", "seasonal_period", "trend", "spike", "linearity", "curvature",
    "e_acf1", "e_acf10", "seasonal_strength", "peak", "trough",
]


def stl_features(
    df: DataFrame, ids: Sequence[str], time_col: str, value_col: str, period: int, *, seasonal: int = 13
) -> DataFrame:
    """Strength of trend and seasonality and shape features per series, from
    a non-robust STL of the series z-scored against its own mean and sample
    deviation.

    ``trend`` is ``1 - var(R)/var(T + R)`` and ``seasonal_strength`` is
    ``1 - var(R)/var(S + R)``, both clipped to [0, 1].  ``spike`` is the
    variance of the leave-one-out variances of R.  ``linearity`` and
    ``curvature`` are the coefficients of T on orthonormal polynomials of
    degree 1 and 2 in time (positive: rising, convex).  ``e_acf1`` and
    ``e_acf10`` are the remainder's lag-1 autocorrelation and sum of squares
    over lags 1..10.  ``peak`` and ``trough`` are the season positions
    (1..period) of the extremes of S.  Only the decomposition runs in Python;
    every feature is a native aggregate over its output."""
    from tspanel.operators import decompose
    from tspanel.operators.smoothing import standardize

    z = standardize(df.where(F.col(value_col).isNotNull()), ids, value_col, "_zy")
    parts = decompose.stl(z.select(*ids, time_col, "_zy"), ids, time_col, "_zy", period, seasonal=seasonal)
    w_all = Window.partitionBy(*ids)
    w_ord = Window.partitionBy(*ids).orderBy(time_col)
    R, T, S = F.col("remainder"), F.col("trend"), F.col("seasonal")
    rows = parts.where(R.isNotNull()).select(
        *ids, time_col, "trend", "seasonal", "remainder",
        F.row_number().over(w_ord).alias("_t"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
        F.sum(R).over(w_all).alias("_s1"),
        F.sum(R * R).over(w_all).alias("_s2"),
    )
    n = F.col("_n").cast("double")
    r = F.col("remainder")
    loo_var = (F.col("_s2") - r * r - (F.col("_s1") - r) * (F.col("_s1") - r) / (n - 1)) / (n - 2)
    tc = F.col("_t") - (n + 1) / 2
    q = tc * tc - (n * n - 1) / 12
    q_norm = F.sqrt(n * (n * n - 1) * (3 * n * n - 7) / 240 - n * ((n * n - 1) / 12) * ((n * n - 1) / 12))
    pos = ((F.col("_t") - 1) % period) + 1
    agg = rows.groupBy(*ids).agg(
        F.var_samp(R).alias("_vr"),
        F.var_samp(T + R).alias("_vtr"),
        F.var_samp(S + R).alias("_vsr"),
        F.var_samp(loo_var).alias("spike"),
        F.sum(T * tc).alias("_lin"),
        F.sum(T * q).alias("_cur"),
        F.first(F.sqrt(n * (n * n - 1) / 12)).alias("_p1n"),
        F.first(q_norm).alias("_p2n"),
        F.max_by(pos, S).cast("int").alias("peak"),
        F.min_by(pos, S).cast("int").alias("trough"),
    )

    def strength(v: str) -> Column:
        return F.least(F.greatest(F.lit(1.0) - F.try_divide(F.col("_vr"), F.nullif(F.col(v), F.lit(0.0))), F.lit(0.0)), F.lit(1.0))

    from tspanel.operators.correlation import acf_wide

    e = acf_wide(parts.where(R.isNotNull()), ids, time_col, "remainder", 10)
    e_sum = None
    for k in range(1, 11):
        term = F.col(f"acf{k}") * F.col(f"acf{k}")
        e_sum = term if e_sum is None else e_sum + term
    e = e.select(*ids, F.col("acf1").alias("e_acf1"), F.when(F.col("n") > 10, e_sum).alias("e_acf10"))
    out = agg.join(e, list(ids), "left")
    return out.select(
        *ids,
        F.lit(1).alias("nperiods"),
        F.lit(period).alias("seasonal_period"),
        strength("_vtr").alias("trend"),
        "spike",
        F.try_divide(F.col("_lin"), F.col("_p1n")).alias("linearity"),
        F.try_divide(F.col("_cur"), F.nullif(F.col("_p2n"), F.lit(0.0))).alias("curvature"),
        "e_acf1",
        "e_acf10",
        strength("_vsr").alias("seasonal_strength"),
        "peak",
        "trough",
    )
