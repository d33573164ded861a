"""Reading tables and cutting lineage with files that every executor shares."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    It is the one named by ``spark.checkpoint.dir``.  Only a local session,
    whose executor shares the machine's disk, may leave it unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that a lost
    executor costs a re-read and not a recomputation.  ``free_shuffles``
    deletes what was shuffled for it as soon as it is stored; ``df`` itself
    may then not be used again."""
    spark = df.sparkSession
    shared_folder(spark)
    if not free_shuffles:
        return df.checkpoint()
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()  # a query reads the setting when it is made
    finally:
        spark.conf.set(setting, before)
