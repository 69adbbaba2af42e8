"""Loading and auditing jobs for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.materialize import materialize
from quire.operators import attribution as A
from quire.operators import quality as Q
from quire.operators import works
from quire.plans.campaigns import ad_sales_fact
from quire.sources.catalog import read_sources
from quire.sources.sinks import cluster_for_write, replace_days, write_table


def ingest_ad_rows(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct ad rows tagged loadable or rejected with a reason."""
    return Q.ingest_ad_rows(read_sources(spark, source_dir).ad_rows, settings)


def ingest_daily_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct daily royalty rows of the three feeds, tagged usable or rejected."""
    src = read_sources(spark, source_dir)
    return Q.ingest_daily_sales(src.ebook_daily, src.kenp_daily, src.paperback_daily, settings)


def ingest_monthly_royalties(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct monthly royalty rows with normalised months and checks."""
    src = read_sources(spark, source_dir)
    return Q.ingest_monthly_royalties(src.monthly_royalties, src.editions, settings)


def ingest_editions(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The clean edition catalogue."""
    return Q.ingest_editions(read_sources(spark, source_dir).editions)


def work_catalogue(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every edition with the key of its work."""
    return works.work_catalogue(read_sources(spark, source_dir).editions)


def sales_feed_audit(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily data-quality counts per royalty feed."""
    src = read_sources(spark, source_dir)
    return Q.sales_feed_audit(src.ebook_daily, src.kenp_daily, src.paperback_daily, src.editions)


def royalty_reconciliation(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly royalty report beside the daily feeds."""
    src = read_sources(spark, source_dir)
    return Q.royalty_reconciliation(src.editions, src.ebook_daily, src.kenp_daily, src.paperback_daily, src.monthly_royalties, settings)


def late_sales_restatement(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ad-sales days whose sales changed after they were first attributed."""
    src = read_sources(spark, source_dir)
    fact = ad_sales_fact(spark, source_dir, settings)
    return Q.late_sales_restatement(fact, src.ebook_daily, src.kenp_daily, src.paperback_daily, settings)


def run_ingest_ad_rows(spark: SparkSession, source_dir: str, clean_path: str, quarantine_path: str, settings: Settings = DEFAULT) -> None:
    """Writes loadable ad rows to a clean table (by ad day) and rejects to a quarantine table."""
    rows = materialize(ingest_ad_rows(spark, source_dir, settings), "ingested_ads").withColumn("ad_day", F.to_date("date_start"))
    write_table(cluster_for_write(rows.where(F.col("reason").isNull()).drop("reason"), "ad_day"), clean_path, "ad_day")
    write_table(rows.where(F.col("reason").isNotNull()), quarantine_path)


def run_ingest_daily_sales(spark: SparkSession, source_dir: str, sales_path: str, quarantine_path: str, settings: Settings = DEFAULT) -> None:
    """Writes usable sales rows partitioned by channel and day, and rejects to quarantine.

    The validated rows feed both writes, so they are stored once and read back
    rather than scanning and deduplicating the feeds twice.
    """
    rows = materialize(ingest_daily_sales(spark, source_dir, settings), "ingested_sales")
    usable = rows.where(F.col("reason").isNull()).drop("reason")
    cluster_for_write(usable, "channel", "sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "channel", "sale_date"
    ).parquet(sales_path)
    write_table(rows.where(F.col("reason").isNotNull()), quarantine_path)


def run_ingest_monthly_royalties(spark: SparkSession, source_dir: str, target_path: str, settings: Settings = DEFAULT) -> None:
    """Writes validated monthly rows partitioned by month."""
    replace_days(ingest_monthly_royalties(spark, source_dir, settings), target_path, "month")


def run_ingest_editions(spark: SparkSession, source_dir: str, target_path: str, settings: Settings = DEFAULT) -> None:
    """Writes the clean catalogue table."""
    write_table(ingest_editions(spark, source_dir, settings), target_path)


def run_late_restatement(spark: SparkSession, source_dir: str, table_path: str, settings: Settings = DEFAULT) -> list:
    """Re-attributes every day whose sales changed late; returns those days."""
    return restate_days(spark, source_dir, table_path, late_sales_restatement(spark, source_dir, settings), settings)


def restate_days(spark: SparkSession, source_dir: str, table_path: str, changes: DataFrame, settings: Settings = DEFAULT) -> list:
    """Re-attributes the days listed in ``changes`` and replaces them in the ad-sales table.

    Returns the restated days. The list has one date per affected day at most, so it is
    collected to drive the per-day rebuild filter.
    """
    days = [r.sale_date for r in changes.select("sale_date").collect()]
    if not days:
        return []
    src = read_sources(spark, source_dir)
    fact = A.build_ad_sales(
        src.ad_rows, src.editions, src.ebook_daily, src.kenp_daily, src.paperback_daily, min(days), max(days), settings
    ).where(F.col("date_start").isin(*days))
    replace_days(fact, table_path, "date_start")
    return days
