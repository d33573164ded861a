"""Stored tables as Parquet folders, partitioned where they grow.

Reads go through ``spark.read.parquet``, so filters and column selections reach
the scan and whole partitions are skipped.  A table is replaced as a whole or
partition by partition with Spark's own overwrite modes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one task per core.

    A table stored as a few large row groups scans as a few tasks; when the
    scan has fewer partitions than the session's default parallelism the rows
    are redistributed round-robin before the work.  A large table already
    scans as many splits and is returned unchanged, with no shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def table_row_counts(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (all stored rows).

    Each table is counted by itself, so an empty one has a row too."""
    parts = [
        read_table(spark, data_dir, n).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``); callers must set it, since a
    machine-local folder is not visible to every executor on a cluster."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/tspanel-{purpose}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table written by Spark (has its success marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_table_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` unless a table is already there, then read the
    stored table.  ``mode('ignore')`` makes the check and the write one step,
    so running twice never doubles the rows and an existing table is untouched."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace all rows of the table at ``path`` with ``df``, which may not
    read that table, and return the stored rows.  Running it again gives the
    same table; after a failed run, run it again."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return stored_table(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows
    for; the others keep their files.  ``df`` may not read the table: what comes
    from there is stored aside first (see :func:`checkpointed`)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def stored_table(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns and types of ``like``; a table
    without rows is read too."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that the cluster names in
    ``spark.checkpoint.dir``, so that a lost executor costs a re-read.  Only a
    local session may leave the folder unset."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tspanel-checkpoints-"))
    return df.checkpoint()


__all__ = [
    "read_table",
    "spread",
    "table_row_counts",
    "shared_scratch_dir",
    "table_exists",
    "create_table_if_absent",
    "replace_table",
    "replace_partitions",
    "stored_table",
    "checkpointed",
]
