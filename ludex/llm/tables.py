"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from ludex.sources.stores import new_run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below ``spark.checkpoint.dir``; a local session without one gets its own."""
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not sc.getCheckpointDir() and sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-"))
    return new_run_folder(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it read back, so that later steps never recompute it.

    Spark deletes the write's own shuffle files as soon as the table is complete.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
