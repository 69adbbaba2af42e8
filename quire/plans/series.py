"""Series read-through jobs over a folder of raw feeds.

``SeriesRun`` builds series sales once (stored, since every result reads them)
and derives all scopes, channels and dashboard answers from that copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.materialize import materialize
from quire.operators import dashboard as D
from quire.operators import series as S
from quire.operators import series_growth as G
from quire.plans.attribution import backfill_ad_sales
from quire.sources.catalog import Sources, read_sources


class SeriesRun:
    """Intermediate frames of one series read-through run, each built on first use."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULT):
        self.src = sources
        self.settings = settings

    @cached_property
    def editions(self) -> DataFrame:
        return S.series_editions(self.src.editions)

    @cached_property
    def monthly(self) -> DataFrame:
        return S.monthly_channel_sales(self.src.ebook_daily, self.src.kenp_daily, self.src.paperback_daily, self.editions)

    @cached_property
    def sales(self) -> DataFrame:
        return materialize(S.series_sales(self.monthly, self.editions, self.settings), "series_sales")

    @cached_property
    def lifetime(self) -> DataFrame:
        return S.book_lifetime(self.sales)

    @cached_property
    def metadata(self) -> DataFrame:
        return S.series_metadata(self.sales, self.settings)

    @cached_property
    def book_totals(self) -> DataFrame:
        return S.book_channel_totals(self.lifetime)

    @cached_property
    def curve(self) -> DataFrame:
        return S.readthrough_curve(self.lifetime)

    @cached_property
    def values(self) -> DataFrame:
        return S.reader_value_curve(self.curve)

    @cached_property
    def roi(self) -> DataFrame:
        return S.channel_series_roi(self.curve, self.metadata)

    @cached_property
    def channel_monthly(self) -> DataFrame:
        return S.channel_monthly_revenue(self.sales)

    @cached_property
    def genre_stats(self) -> DataFrame:
        return S.genre_series_stats(self.roi)

    @cached_property
    def overall(self) -> DataFrame:
        return S.overall_series_roi(self.book_totals, self.metadata)

    @cached_property
    def overall_monthly(self) -> DataFrame:
        return S.overall_monthly_revenue(self.channel_monthly)

    @cached_property
    def channel_summary(self) -> DataFrame:
        return S.channel_summary(self.roi, self.settings)

    @cached_property
    def portfolio(self) -> DataFrame:
        return S.portfolio_summary(self.overall, self.settings)

    def documents(self) -> DataFrame:
        return D.series_documents(self.roi, self.curve, self.values, self.channel_monthly, self.overall, self.overall_monthly)

    def summaries(self) -> DataFrame:
        return D.scope_summaries(self.channel_summary, self.portfolio, self.genre_stats)


def _run(spark: SparkSession, source_dir: str, settings: Settings) -> SeriesRun:
    return SeriesRun(read_sources(spark, source_dir), settings)


def series_editions(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Editions of a series with a parseable book number."""
    return _run(spark, source_dir, settings).editions


def monthly_channel_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly sales per channel, product and marketplace of series products."""
    return _run(spark, source_dir, settings).monthly


def series_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly series sales with book metadata and territory."""
    return _run(spark, source_dir, settings).sales


def book_lifetime(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lifetime units and revenue per scope, channel, series and book."""
    return S.public(_run(spark, source_dir, settings).lifetime)


def series_metadata(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Genre, subgenre and author per scope and series."""
    return _run(spark, source_dir, settings).metadata


def book_channel_totals(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Channels side by side per book."""
    return S.public(_run(spark, source_dir, settings).book_totals)


def readthrough_curve(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Read-through from book 1 and from the previous book."""
    return S.public(_run(spark, source_dir, settings).curve)


def reader_value_curve(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue per book 1 reader and its running total."""
    return _run(spark, source_dir, settings).values


def channel_series_roi(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per series and channel multiplier, reader value and read-through."""
    return _run(spark, source_dir, settings).roi


def channel_monthly_revenue(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly revenue per series and channel."""
    return S.public(_run(spark, source_dir, settings).channel_monthly)


def genre_series_stats(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per genre and channel series statistics."""
    return _run(spark, source_dir, settings).genre_stats


def overall_series_roi(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """All-channel multiplier per series with channel shares."""
    return _run(spark, source_dir, settings).overall


def overall_monthly_revenue(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly revenue per series with the channels side by side."""
    return _run(spark, source_dir, settings).overall_monthly


def channel_summary(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per scope and channel summary of series multipliers."""
    return _run(spark, source_dir, settings).channel_summary


def portfolio_summary(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per scope mean, weighted and median all-channel multiplier."""
    return _run(spark, source_dir, settings).portfolio


def series_leaderboard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dashboard list of series for scope Total and ebook purchases, two books or more."""
    return D.series_leaderboard(_run(spark, source_dir, settings).roi)


def overall_leaderboard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dashboard list of series across all channels for scope Total, two books or more, by multiplier."""
    return D.overall_leaderboard(_run(spark, source_dir, settings).overall)


def genre_facets(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Genres offered as dashboard filters."""
    run = _run(spark, source_dir, settings)
    return D.genre_facets(run.roi, run.overall)


def series_detail(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Drill-down into the top series of the leaderboard."""
    run = _run(spark, source_dir, settings)
    return D.series_detail(run.curve, run.values, run.roi, D.top_series(run.roi))


def revenue_trend(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Scaled monthly revenue trend per series."""
    return D.revenue_trend(_run(spark, source_dir, settings).overall_monthly)


def series_dashboard_export(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every series result as JSON documents: one per scope and series, one summary per scope.

    Columns: scope, kind ('series' or 'summary'), series (NULL for summaries), document.
    """
    run = _run(spark, source_dir, settings)
    docs = run.documents()
    series_docs = docs.select(
        "scope", F.lit("series").alias("kind"), "series",
        F.to_json(F.struct(*[c for c in docs.columns if c != "scope"]), {"ignoreNullFields": "false"}).alias("document"),
    )
    summ = run.summaries()
    summary_docs = summ.select(
        "scope", F.lit("summary").alias("kind"), F.lit(None).cast("string").alias("series"),
        F.to_json(F.struct(*[c for c in summ.columns if c != "scope"]), {"ignoreNullFields": "false"}).alias("document"),
    )
    return series_docs.unionByName(summary_docs)


def series_launch_halo(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue of a series' earlier books before and after each new one."""
    src = read_sources(spark, source_dir)
    return G.series_launch_halo(S.series_editions(src.editions), src.ebook_daily, src.kenp_daily, src.paperback_daily, settings)


def readthrough_ad_return(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ads for first books, judged by what new readers spend on the whole series."""
    run = _run(spark, source_dir, settings)
    return G.readthrough_ad_return(backfill_ad_sales(spark, source_dir, settings), run.editions, run.roi, settings)


def run_series_export(spark: SparkSession, source_dir: str, target_path: str, settings: Settings = DEFAULT) -> None:
    """Writes the dashboard JSON: one line per document, partitioned by scope."""
    run = _run(spark, source_dir, settings)
    docs = run.documents().withColumn("kind", F.lit("series"))
    summ = run.summaries().withColumn("kind", F.lit("summary"))
    opts = {"ignoreNullFields": "false"}
    docs.write.mode("overwrite").options(**opts).partitionBy("scope").json(f"{target_path}/series")
    summ.write.mode("overwrite").options(**opts).partitionBy("scope").json(f"{target_path}/summary")
