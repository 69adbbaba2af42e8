"""Table writers.

``replace_days`` is the idempotent daily load: it overwrites only the partitions
present in the new rows (dynamic partition overwrite), so other days stay and a
rerun of the same day writes the same files. An empty frame writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Spark setting for the most tasks that list a table's folders.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def replace_days(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet") -> None:
    """Overwrites the partitions of ``path`` that occur in ``df``.

    Rows are clustered by the partition columns first (``cluster_for_write``),
    so a day is written as a few files rather than one file per input task.
    """
    cols = list(partition_cols) or ["date_start"]
    (
        cluster_for_write(df, *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def cluster_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Groups rows by their output partition before a partitioned write.

    A rebalance (not a plain repartition) lets adaptive execution split a day
    that holds a large share of all rows over several tasks and files, and
    merge small days, so one hot partition value never lands in one task.
    """
    return df.hint("rebalance", *partition_cols)


def write_table(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Writes a whole table (or appends), optionally partitioned."""
    writer = df.write.mode(mode).format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a stored table.

    A table by day has thousands of folders. Each core lists many of them in one task;
    by default every folder is a task of its own, which takes longer than the reading.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.format(fmt).load(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)
