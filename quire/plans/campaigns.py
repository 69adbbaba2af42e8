"""Campaign scorecard and weekly report jobs.

Both read the ad-sales fact. ``fact`` may be the stored ad-sales table; when it
is not given, the fact is derived from the raw feeds (all ad days), which is
what the stored table holds after daily runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.materialize import materialize
from quire.operators import audiences as A
from quire.operators import campaigns as C
from quire.operators import runs as R
from quire.operators import weekly as K
from quire.operators.attribution import ad_days, attributable
from quire.plans.attribution import ad_sales_range, backfill_ad_sales
from quire.sources.catalog import read_sources
from quire.sources.sinks import write_table


class CampaignRun:
    """The intermediate frames of one scorecard run, each built on first use and shared."""

    def __init__(self, fact: DataFrame, settings: Settings = DEFAULT, day: dt.date | None = None):
        self.settings = settings
        self.fact = fact
        self.day = day

    @cached_property
    def active(self) -> DataFrame:
        return C.active_campaigns(self.fact, self.day)

    @cached_property
    def run_start(self) -> DataFrame:
        return C.current_run_start(self.fact, self.day)

    @cached_property
    def run_totals(self) -> DataFrame:
        return C.current_run_totals(self.fact, self.active, self.run_start, self.day)

    @cached_property
    def day_kpis(self) -> DataFrame:
        return C.campaign_kpis(self.active, self.settings)

    @cached_property
    def run_kpis(self) -> DataFrame:
        return C.campaign_kpis(self.run_totals, self.settings)

    @cached_property
    def benchmarks(self) -> DataFrame:
        return C.genre_benchmarks(self.fact, self.settings)

    @cached_property
    def matched(self) -> DataFrame:
        return C.match_benchmark(self.active, self.benchmarks)

    @cached_property
    def signals(self) -> DataFrame:
        return C.benchmark_signals(self.run_kpis, self.matched, self.settings)

    @cached_property
    def actions(self) -> DataFrame:
        return C.budget_action(self.day_kpis)

    @cached_property
    def alerts(self) -> DataFrame:
        return C.cpc_alerts(self.day_kpis, self.matched, self.actions, self.settings)

    @cached_property
    def recommendations(self) -> DataFrame:
        return C.recommendations(self.actions, self.alerts, self.settings)

    @cached_property
    def scorecard(self) -> DataFrame:
        return C.campaign_scorecard(self.day_kpis, self.run_kpis)


def ad_sales_fact(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The ad-sales fact of every ad day, derived from the raw feeds and stored once."""
    return materialize(backfill_ad_sales(spark, source_dir, settings), "ad_sales")


def week_fact(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The ad-sales fact of the report week and the working-day lookback only, stored once.

    The weekly report reads no other day, so the raw feeds are scanned for
    these days alone instead of deriving the whole history.
    """
    end = settings.yesterday
    start = min([end - dt.timedelta(days=6), *K.lookback_days(settings.as_of)])
    return materialize(ad_sales_range(spark, source_dir, start, end, settings), "ad_sales_week")


def _run(spark: SparkSession, source_dir: str, settings: Settings, day: dt.date | None = None) -> CampaignRun:
    return CampaignRun(ad_sales_fact(spark, source_dir, settings), settings, day)


def latest_ad_day(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> dt.date:
    """The last day with attributable ads, read from the ad rows alone; yesterday if there are none."""
    rows = read_sources(spark, source_dir).ad_rows
    return rows.where(attributable(rows, settings)).agg(F.to_date(F.max("date_start"))).first()[0] or settings.yesterday


def _day_run(spark: SparkSession, source_dir: str, settings: Settings, day: dt.date | None) -> CampaignRun:
    """A run over the report day only; nothing of other days is attributed."""
    day = day or latest_ad_day(spark, source_dir, settings)
    return CampaignRun(ad_sales_range(spark, source_dir, day, day, settings), settings, day)


def _fact_of_runs(spark: SparkSession, source_dir: str, settings: Settings, day: dt.date) -> DataFrame:
    """The fact from the start of the longest run that is on at ``day`` until then."""
    first = R.earliest_run_start(ad_days(read_sources(spark, source_dir).ad_rows, settings), day) or day
    return materialize(ad_sales_range(spark, source_dir, first, day, settings), "ad_sales_runs")


def active_campaigns(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """Books advertised on ``day``, or on the latest ad day, with that day's measures per territory."""
    return _day_run(spark, source_dir, settings, day).active


def current_run_start(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """Start of each edition-territory's latest unbroken advertising run up to ``day``, or to the latest ad day."""
    return C.current_run_start(ad_days(read_sources(spark, source_dir).ad_rows, settings), day)


def current_run_totals(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """Measures over each active book's run up to ``day``, or to the latest ad day."""
    day = day or latest_ad_day(spark, source_dir, settings)
    return CampaignRun(_fact_of_runs(spark, source_dir, settings, day), settings, day).run_totals


def campaign_kpis(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """Day KPIs of each active campaign row."""
    return _day_run(spark, source_dir, settings, day).day_kpis


def genre_benchmarks(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-genre benchmark means over the whole fact history."""
    return _run(spark, source_dir, settings).benchmarks


def match_benchmark(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The benchmark each active book is compared with, per territory."""
    return _run(spark, source_dir, settings).matched


def benchmark_signals(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Better / similar / worse signals of each current run against its benchmark."""
    return _run(spark, source_dir, settings).signals


def budget_action(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """One budget recommendation per active book."""
    return _day_run(spark, source_dir, settings, day).actions


def cpc_alerts(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Territories whose day CPC is well above the benchmark CPC."""
    return _run(spark, source_dir, settings).alerts


def campaign_recommendations(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recommendation text per active book."""
    return _run(spark, source_dir, settings).recommendations


def campaign_scorecard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """Day and run values per book, territory and metric."""
    day = day or latest_ad_day(spark, source_dir, settings)
    return CampaignRun(_fact_of_runs(spark, source_dir, settings, day), settings, day).scorecard


def campaign_scorecard_backfill(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, day: dt.date | None = None) -> DataFrame:
    """Each past day's campaigns beside their run up to then, or those of ``day`` alone.

    A single day reads no further back than its longest run.
    """
    if day is None:
        return R.campaign_history(ad_sales_fact(spark, source_dir, settings), settings)
    return R.campaign_history(_fact_of_runs(spark, source_dir, settings, day), settings).where(F.col("report_day") == F.lit(day))


def ad_run_lift(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """What every past advertising run added to its title's revenue."""
    src = read_sources(spark, source_dir)
    return R.ad_run_lift(ad_sales_fact(spark, source_dir, settings), src.ebook_daily, src.kenp_daily, src.paperback_daily, settings)


def audience_profit(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Spend, revenue and profit per audience, with sales shared among ad sets by clicks."""
    return A.audience_profit(backfill_ad_sales(spark, source_dir, settings), settings)


def run_campaign_scorecards(fact: DataFrame, target_path: str, settings: Settings = DEFAULT) -> None:
    """Writes the scorecard table: one set of metric rows per book and territory."""
    write_table(CampaignRun(fact, settings).scorecard, target_path)


# Weekly report ---------------------------------------------------------------


def week_window(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Seven days of measures per title, edition, territory and day, ending yesterday."""
    return K.week_window(week_fact(spark, source_dir, settings), settings.yesterday)


def weekly_daily_kpis(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily KPIs over the week."""
    return K.weekly_daily_kpis(week_window(spark, source_dir, settings), settings)


def weekly_totals(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Week totals per book and territory with at least two active days."""
    return K.weekly_totals(week_window(spark, source_dir, settings), settings)


def recently_active_editions(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Editions with spend in the working-day lookback of the report date."""
    return K.recently_active_editions(week_fact(spark, source_dir, settings), settings.as_of)


def weekly_report(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The weekly table sent to editors: week totals of recently active books."""
    return K.weekly_report(week_fact(spark, source_dir, settings), settings.as_of, settings=settings)


def run_weekly_reports(fact: DataFrame, target_path: str, settings: Settings = DEFAULT) -> None:
    """Writes the weekly report rows, one row set per book and territory."""
    write_table(K.weekly_report(fact, settings.as_of, settings=settings), target_path, "territory")
