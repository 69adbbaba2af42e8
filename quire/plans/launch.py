"""Launch comparison jobs over a folder of raw feeds.

``LaunchRun`` builds the cohort and the per-territory launch metrics once,
stores them (they are catalogue-sized, not feed-sized) and derives every
ranking and scorecard from the stored copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.materialize import materialize
from quire.operators import launch as L
from quire.operators import launch_projection as P
from quire.sources.catalog import Sources, read_sources
from quire.sources.sinks import write_table


class LaunchRun:
    """Intermediate frames of one launch comparison, each built on first use."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULT):
        self.src = sources
        self.settings = settings

    @cached_property
    def cohort(self) -> DataFrame:
        return L.launch_cohort(self.src.editions, self.settings)

    @cached_property
    def sales(self) -> DataFrame:
        return L.launch_sales(self.cohort, self.src.ebook_daily, self.src.paperback_daily, self.settings)

    @cached_property
    def page_reads(self) -> DataFrame:
        return L.launch_page_reads(self.cohort, self.src.kenp_daily, self.settings)

    @cached_property
    def first_year(self) -> DataFrame:
        return L.first_year_sales(self.src.editions, self.src.monthly_royalties, self.settings)

    @cached_property
    def territory_rows(self) -> DataFrame:
        return materialize(L.by_territory(self.sales, self.page_reads, self.first_year), "launch_territory")

    @cached_property
    def totals_exact(self) -> DataFrame:
        return materialize(L.launch_totals(self.territory_rows, self.cohort), "launch_totals")

    @cached_property
    def totals(self) -> DataFrame:
        return L.public_totals(self.totals_exact)

    @cached_property
    def wide(self) -> DataFrame:
        return L.peer_wide(self.totals_exact)

    @cached_property
    def peers(self) -> DataFrame:
        return L.peer_averages(self.wide)

    @cached_property
    def catalogue_pct(self) -> DataFrame:
        return L.catalogue_percentiles(self.totals, self.settings)

    @cached_property
    def market_pct(self) -> DataFrame:
        return L.market_percentiles(self.territory_rows, self.settings)

    @cached_property
    def pct_wide(self) -> DataFrame:
        return L.percentile_wide(self.catalogue_pct)

    @cached_property
    def score(self) -> DataFrame:
        return L.launch_score(self.pct_wide)

    @cached_property
    def health(self) -> DataFrame:
        return L.metric_health(self.totals, self.peers)

    @cached_property
    def bands(self) -> DataFrame:
        return L.percentile_bands(self.catalogue_pct, self.market_pct)

    @cached_property
    def highlights(self) -> DataFrame:
        return L.launch_highlights(self.wide)

    @cached_property
    def due(self) -> DataFrame:
        return L.milestones_due(self.totals, self.settings)

    @cached_property
    def all_scorecards(self) -> DataFrame:
        return L.scorecards(self.wide, self.pct_wide, self.score, self.highlights)

    @cached_property
    def scorecard(self) -> DataFrame:
        return self.all_scorecards.join(self.due.select("milestone", "edition_id"), ["milestone", "edition_id"], "left_semi")

    def backfill(self, edition_id: int) -> DataFrame:
        return self.all_scorecards.where(F.col("edition_id") == F.lit(edition_id)).select(
            "milestone", "edition_id", "units", "revenue", "kenp", "units_pct", "revenue_pct", "kenp_pct", "score", "label"
        )


def _run(spark: SparkSession, source_dir: str, settings: Settings) -> LaunchRun:
    return LaunchRun(read_sources(spark, source_dir), settings)


def launch_cohort(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ebook editions old enough for each milestone, with title-linked products."""
    return _run(spark, source_dir, settings).cohort.drop("days")


def launch_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ebook plus paperback sales in each book's first 30 or 90 days, per territory."""
    return _run(spark, source_dir, settings).sales


def launch_page_reads(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Pages read in each book's first 30 or 90 days, per territory."""
    return _run(spark, source_dir, settings).page_reads


def first_year_sales(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """First twelve months of monthly royalties for ebooks at least a year old."""
    return _run(spark, source_dir, settings).first_year.drop("_kenp_x")


def launch_totals(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Launch metrics per milestone and edition, with metadata."""
    return _run(spark, source_dir, settings).totals


def peer_averages(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Leave-one-out peer means against catalogue, genre and author."""
    return _run(spark, source_dir, settings).peers


def catalogue_percentiles(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Percentile rank of each launch in its milestone cohort."""
    return _run(spark, source_dir, settings).catalogue_pct


def market_percentiles(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Percentile rank within GB and within US."""
    return _run(spark, source_dir, settings).market_pct


def launch_score(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Overall launch score with label and band."""
    return _run(spark, source_dir, settings).score


def metric_health(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each launch metric against its peer means."""
    return _run(spark, source_dir, settings).health


def percentile_bands(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Display text and band for every percentile."""
    return _run(spark, source_dir, settings).bands


def launch_highlights(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Best and worst metric of each launch."""
    return _run(spark, source_dir, settings).highlights


def launch_summaries(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Summary sentences of each launch."""
    return L.launch_summaries(_run(spark, source_dir, settings).wide)


def milestones_due(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Books whose milestone is exactly the report date."""
    return _run(spark, source_dir, settings).due


def launch_scorecard(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Scorecards of the books due a milestone on the report date."""
    return _run(spark, source_dir, settings).scorecard


def launch_backfill_scorecards(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, edition_id: int = 1000
) -> DataFrame:
    """Scorecards of one book at every milestone it has reached and has data for."""
    return _run(spark, source_dir, settings).backfill(edition_id)


def run_launch_scorecards(spark: SparkSession, source_dir: str, target_path: str, settings: Settings = DEFAULT) -> None:
    """Scores all milestones in one run and writes the scorecards of the books due.

    An empty cohort writes an empty table rather than failing.
    """
    write_table(_run(spark, source_dir, settings).scorecard, target_path)


def launch_projection(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Projected first-year revenue of every book younger than a year."""
    src = read_sources(spark, source_dir)
    return P.launch_projection(L.launch_cohort(src.editions, settings), src.ebook_daily, src.kenp_daily, src.paperback_daily, settings)
