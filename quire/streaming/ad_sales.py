"""Keeping the ad-sales table current as ad-platform files arrive.

Crediting needs every ad set of a day, so a micro-batch is never attributed on
its own. Each batch instead:

1. lands its rows in a raw table partitioned by (ad day, batch id), replacing
   exactly that batch's partitions, so a replayed batch lands the same files;
2. rebuilds every ad day the batch touched from all landed rows of those days
   and the full sales feeds (partition pruning reads only those days);
3. replaces those days in the ad-sales table (dynamic partition overwrite).

The final table equals a backfill over all landed rows, whatever the batch
boundaries, late files or restarts; the checkpoint records which files each
batch consumed, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quire.config import DEFAULT, Settings
from quire.operators.attribution import build_ad_sales
from quire.sources.catalog import Sources
from quire.sources.schemas import AD_ROWS
from quire.sources.sinks import cluster_for_write, replace_days

# Landed ad rows: the raw columns plus the two partition columns.
LANDED = T.StructType(AD_ROWS.fields + [T.StructField("ad_day", T.DateType()), T.StructField("batch_id", T.LongType())])


def read_ad_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ad-platform files as a stream, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(AD_ROWS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def rebuild_days(
    spark: SparkSession, landed_path: str, days: DataFrame, sources: Sources, table_path: str, settings: Settings = DEFAULT
) -> None:
    """Re-attributes the given ad days from all landed rows and replaces them in the table."""
    bounds = days.agg(F.min("ad_day").alias("lo"), F.max("ad_day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    # The range is known here, so the scan skips the folders of other days.
    landed = spark.read.schema(LANDED).parquet(landed_path).where(F.col("ad_day").between(bounds["lo"], bounds["hi"]))
    rows = landed.join(days, "ad_day", "left_semi").drop("ad_day", "batch_id")
    fact = build_ad_sales(
        rows, sources.editions, sources.ebook_daily, sources.kenp_daily, sources.paperback_daily,
        bounds["lo"], bounds["hi"], settings,
    )
    replace_days(fact, table_path, "date_start")


def incremental_ad_sales(
    spark: SparkSession,
    landing_dir: str,
    sources: Sources,
    table_path: str,
    landed_path: str,
    checkpoint_path: str,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the stream; with the default trigger it processes what has arrived and stops."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("ad_day", F.to_date("date_start")).withColumn("batch_id", F.lit(batch_id))
        (
            cluster_for_write(rows, "ad_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ad_day", "batch_id")
            .parquet(landed_path)
        )
        touched = rows.select("ad_day").distinct()
        rebuild_days(spark, landed_path, touched, sources, table_path, settings)

    return (
        read_ad_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
