"""Cutting lineage of shared intermediate frames.

A frame used by many branches of a job (the ad-sales fact, the launch totals)
is written once as Parquet into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back. Later stages read the files, so the
plan stays small, filters and column pruning reach the stored copy, and a lost
executor does not recompute the whole lineage. Without a configured folder the
frame is persisted instead.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


#: Spark setting by which a query's shuffle files go when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that end within this block leave no shuffle files behind.

    For queries whose result is stored elsewhere; otherwise the files stay until the
    session collects its garbage, and a job of many steps fills the executors' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A fresh folder under the checkpoint folder, or None without one."""
    root = checkpoint_dir(spark)
    if not root:
        return None
    return f"{root.rstrip('/')}/quire-{name}-{uuid.uuid4().hex}"


def working_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for files that a job writes and reads back.

    It lies in the shared checkpoint folder; a session without one, as on a single
    machine, gets a temporary one first.
    """
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-"))
    return scratch_path(spark, name)


def materialize(df: DataFrame, name: str = "frame") -> DataFrame:
    """Computes ``df`` once and returns a frame that reads the stored result."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if path is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    with removing_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
