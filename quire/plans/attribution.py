"""Attribution jobs over a folder of raw feeds.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame; the
``run_*`` functions also write their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.config import DEFAULT, Settings
from quire.operators import attribution as A
from quire.sources.catalog import read_sources
from quire.sources.sinks import replace_days


def adset_daily(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily totals per ad set and targeting over all ad days."""
    return A.adset_daily(read_sources(spark, source_dir).ad_rows, settings=settings)


def resolve_identifiers(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Products, genre and routing for every edition id named by an ad."""
    src = read_sources(spark, source_dir)
    return A.resolve_identifiers(src.editions, A.wanted_edition_ids(src.ad_rows))


def daily_channel_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily sales per channel, product and territory of every advertised product."""
    src = read_sources(spark, source_dir)
    ids = A.resolve_identifiers(src.editions, A.wanted_edition_ids(src.ad_rows))
    return A.daily_channel_sales(src.ebook_daily, src.kenp_daily, src.paperback_daily, ids, settings=settings)


def _fact(spark: SparkSession, source_dir: str, start, end, settings: Settings) -> DataFrame:
    src = read_sources(spark, source_dir)
    return A.build_ad_sales(
        src.ad_rows, src.editions, src.ebook_daily, src.kenp_daily, src.paperback_daily, start, end, settings
    )


def ad_sales_range(spark: SparkSession, source_dir: str, start, end, settings: Settings = DEFAULT) -> DataFrame:
    """The attribution rows of ad days ``start`` to ``end`` (inclusive).

    Crediting never crosses days, so these are the same rows the full table
    holds for those days; the range is pushed into the raw scans.
    """
    return _fact(spark, source_dir, start, end, settings)


def build_ad_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The attribution rows of yesterday (the day before ``settings.as_of``)."""
    day = settings.yesterday
    return _fact(spark, source_dir, day, day, settings)


def backfill_ad_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The attribution rows of every ad day."""
    return _fact(spark, source_dir, None, None, settings)


def run_daily_attribution(
    spark: SparkSession, source_dir: str, table_path: str, settings: Settings = DEFAULT
) -> None:
    """Attributes yesterday and replaces that day in the ad-sales table.

    Other days stay as they are; a day without ad rows leaves the table
    unchanged; a rerun writes the same rows.
    """
    replace_days(build_ad_sales(spark, source_dir, settings), table_path, "date_start")


def run_backfill(spark: SparkSession, source_dir: str, table_path: str, settings: Settings = DEFAULT) -> None:
    """Rebuilds every ad day of the ad-sales table from the raw feeds."""
    replace_days(backfill_ad_sales(spark, source_dir, settings), table_path, "date_start")
