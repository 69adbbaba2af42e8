"""Report preparation jobs and the scheduled daily run.

The daily run attributes yesterday into the ad-sales table, then builds the
campaign scorecards, weekly reports and launch scorecards from the stored
tables, indexes them and routes them to editors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.config import DEFAULT, Settings
from quire.operators import reporting as R
from quire.operators import weekly as K
from quire.plans.attribution import run_daily_attribution
from quire.plans.campaigns import CampaignRun, ad_sales_fact, campaign_scorecard, week_fact
from quire.plans.launch import LaunchRun
from quire.sources.catalog import read_sources
from quire.sources.sinks import read_table, write_table

# Display formats of the figures on each report.
CAMPAIGN_FORMATS = {
    "spend": "gbp",
    "revenue": "gbp",
    "pub_rev": "gbp",
    "profit": "gbp",
    "roi": "pct0",
    "ad_pct": "pct",
    "clicks": "count",
    "cpc": "gbp",
    "ctr": "pct",
    "ebook_units": "count",
    "kenp": "count",
}
LAUNCH_FORMATS = {
    "title": "title40",
    "pub_date": "date",
    "units": "count0",
    "revenue": "gbp0",
    "kenp": "count0",
    "cat_units": "count0",
    "cat_revenue": "gbp0",
    "cat_kenp": "count0",
}
WEEKLY_FORMATS = {
    "title": "title45",
    "spend": "gbp",
    "revenue": "gbp",
    "publisher_rev": "gbp",
    "gross_profit": "gbp",
    "clicks": "count",
    "impressions": "count",
    "ebook_units": "count",
    "kenp": "count",
    "avg_cpc": "gbp",
    "avg_ctr": "pct",
    "first_day": "date",
    "last_day": "date",
}


def _reports(spark: SparkSession, source_dir: str, fact: DataFrame, settings: Settings):
    campaign = CampaignRun(fact, settings).scorecard
    weekly = K.weekly_report(fact, settings.as_of, settings=settings)
    launch = LaunchRun(read_sources(spark, source_dir), settings).scorecard
    return campaign, weekly, launch


def display_texts(campaign: DataFrame, weekly: DataFrame, launch: DataFrame) -> DataFrame:
    """Every figure of the three kinds of report as it is shown, with shortened titles."""
    figures = R.campaign_figures(campaign, list(CAMPAIGN_FORMATS))
    campaign_formats = {"title": "title45"} | CAMPAIGN_FORMATS | {f"run_{m}": kind for m, kind in CAMPAIGN_FORMATS.items()} | {"run_days": "count"}
    cells = R.display_cells(figures, "campaign", campaign_formats)
    return cells.unionByName(R.display_cells(weekly, "weekly", WEEKLY_FORMATS)).unionByName(R.display_cells(launch, "launch", LAUNCH_FORMATS))


def format_report(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Display strings for money, counts, percents, dates and titles of the day's campaign, weekly and launch reports."""
    campaign = campaign_scorecard(spark, source_dir, settings)
    weekly = K.weekly_report(week_fact(spark, source_dir, settings), settings.as_of, settings=settings)
    return display_texts(campaign, weekly, LaunchRun(read_sources(spark, source_dir), settings).scorecard)


def report_index(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per report of the day with its stable name."""
    return R.report_index(*_reports(spark, source_dir, ad_sales_fact(spark, source_dir, settings), settings))


def report_routes(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Chat channel and editor per edition."""
    return R.report_routes(read_sources(spark, source_dir).editions)


def delivery_manifest(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each edition's reports grouped into one routed or skipped message."""
    index = report_index(spark, source_dir, settings)
    return R.delivery_manifest(index, report_routes(spark, source_dir, settings))


def daily_reporting_run(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The day's delivery manifest, computed from the raw feeds without writing anything.

    Same content as ``run_daily``'s manifest when the ad-sales table holds every
    ad day up to yesterday.
    """
    return delivery_manifest(spark, source_dir, settings)


def run_daily(spark: SparkSession, source_dir: str, warehouse: str, settings: Settings = DEFAULT) -> DataFrame:
    """The scheduled day, writing every table under ``warehouse``; returns the stored manifest.

    1. attribute yesterday into ``ad_sales`` (replacing that day only);
    2. campaign scorecards, weekly reports and launch scorecards from the stored fact;
    3. the texts shown on the reports, their index, routes and the delivery manifest.
    """
    root = warehouse.rstrip("/")
    run_daily_attribution(spark, source_dir, f"{root}/ad_sales", settings)
    fact = read_table(spark, f"{root}/ad_sales")
    campaign, weekly, launch = _reports(spark, source_dir, fact, settings)
    write_table(campaign, f"{root}/campaign_scorecards")
    write_table(weekly, f"{root}/weekly_reports")
    write_table(launch, f"{root}/launch_scorecards")
    campaign = read_table(spark, f"{root}/campaign_scorecards")
    weekly = read_table(spark, f"{root}/weekly_reports")
    launch = read_table(spark, f"{root}/launch_scorecards")
    write_table(display_texts(campaign, weekly, launch), f"{root}/report_texts")
    index = R.report_index(campaign, weekly, launch)
    manifest = R.delivery_manifest(index, R.report_routes(read_sources(spark, source_dir).editions))
    write_table(manifest, f"{root}/delivery_manifest")
    return read_table(spark, f"{root}/delivery_manifest")
