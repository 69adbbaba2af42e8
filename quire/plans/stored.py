"""Scheduled jobs run into fresh tables, returning what the tables hold afterwards.

Each function runs the writing job of its name into a new folder under the shared
checkpoint folder and reads the result back, in the column order of the job's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.materialize import materialize, working_path
from quire.operators import weekly
from quire.plans import attribution, campaigns, launch, quality, reporting
from quire.sources.schemas import AD_SALES
from quire.sources.sinks import read_table, write_table


def _read_as(table: DataFrame, like: DataFrame) -> DataFrame:
    return table.select(*(F.col(f.name).cast(f.dataType) for f in like.schema.fields))


def _read_ad_sales(spark: SparkSession, path: str) -> DataFrame:
    # The declared schema also reads a table to which no day was written.
    return spark.read.schema(AD_SALES).parquet(path).select(*AD_SALES.names)


def build_ad_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "ad-sales")
    attribution.run_daily_attribution(spark, source_dir, path, settings)
    return _read_ad_sales(spark, path)


def backfill_ad_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "ad-sales")
    attribution.run_backfill(spark, source_dir, path, settings)
    return _read_ad_sales(spark, path)


def late_sales_restatement(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Attributes every changed day again and returns the list of changes."""
    changes = materialize(quality.late_sales_restatement(spark, source_dir, settings), "late-sales")
    quality.restate_days(spark, source_dir, working_path(spark, "restated"), changes, settings)
    return changes


def _clean_and_rejected(spark: SparkSession, clean: str, rejected: str, like: DataFrame) -> DataFrame:
    good = read_table(spark, clean).withColumn("reason", F.lit(None).cast("string"))
    return _read_as(good, like).unionByName(_read_as(spark.read.parquet(rejected), like))


def ingest_ad_rows(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    clean, rejected = working_path(spark, "ads"), working_path(spark, "ads-rejected")
    quality.run_ingest_ad_rows(spark, source_dir, clean, rejected, settings)
    return _clean_and_rejected(spark, clean, rejected, quality.ingest_ad_rows(spark, source_dir, settings))


def ingest_daily_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    clean, rejected = working_path(spark, "sales"), working_path(spark, "sales-rejected")
    quality.run_ingest_daily_sales(spark, source_dir, clean, rejected, settings)
    return _clean_and_rejected(spark, clean, rejected, quality.ingest_daily_sales(spark, source_dir, settings))


def ingest_monthly_royalties(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "monthly")
    quality.run_ingest_monthly_royalties(spark, source_dir, path, settings)
    return _read_as(read_table(spark, path), quality.ingest_monthly_royalties(spark, source_dir, settings))


def ingest_editions(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "editions")
    quality.run_ingest_editions(spark, source_dir, path, settings)
    return spark.read.parquet(path)


def campaign_scorecard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "campaign-scorecards")
    campaigns.run_campaign_scorecards(campaigns.ad_sales_fact(spark, source_dir, settings), path, settings)
    return spark.read.parquet(path)


def weekly_report(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "weekly-reports")
    report = weekly.weekly_report(campaigns.week_fact(spark, source_dir, settings), settings.as_of, settings=settings)
    write_table(report, path, "territory")
    return _read_as(spark.read.schema(report.schema).parquet(path), report)


def launch_scorecard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    path = working_path(spark, "launch-scorecards")
    launch.run_launch_scorecards(spark, source_dir, path, settings)
    return spark.read.parquet(path)


def daily_reporting_run(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The whole scheduled day over the full ad history; returns its delivery manifest."""
    path = working_path(spark, "daily-run")
    # Weekly totals, run totals and benchmarks need the days before yesterday too.
    attribution.run_backfill(spark, source_dir, f"{path}/ad_sales", settings)
    return reporting.run_daily(spark, source_dir, path, settings)
