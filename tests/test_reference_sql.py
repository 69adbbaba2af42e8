"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from quire.operators import attribution as attribution_ops
from quire.operators import audiences as audience_ops
from quire.operators import campaigns as campaign_ops
from quire.operators import dashboard as dashboard_ops
from quire.operators import launch as launch_ops
from quire.operators import launch_projection as projection_ops
from quire.operators import quality as quality_ops
from quire.operators import reporting as reporting_ops
from quire.operators import runs as run_ops
from quire.operators import series as series_ops
from quire.operators import series_growth as growth_ops
from quire.operators import weekly as weekly_ops
from quire.operators import works as work_ops
from quire.plans import attribution, campaigns, launch, quality, reporting, series
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "adset_daily": (attribution.adset_daily, attribution_ops.ADSET_DAILY_SQL),
    "resolve_identifiers": (attribution.resolve_identifiers, attribution_ops.RESOLVE_IDENTIFIERS_SQL),
    "daily_channel_sales": (attribution.daily_channel_sales, attribution_ops.DAILY_CHANNEL_SALES_SQL),
    "build_ad_sales": (attribution.build_ad_sales, attribution_ops.BUILD_AD_SALES_SQL),
    "backfill_ad_sales": (attribution.backfill_ad_sales, attribution_ops.BACKFILL_AD_SALES_SQL),
    "ingest_ad_rows": (quality.ingest_ad_rows, quality_ops.INGEST_AD_ROWS_SQL),
    "ingest_daily_sales": (quality.ingest_daily_sales, quality_ops.INGEST_DAILY_SALES_SQL),
    "ingest_monthly_royalties": (quality.ingest_monthly_royalties, quality_ops.INGEST_MONTHLY_ROYALTIES_SQL),
    "ingest_editions": (quality.ingest_editions, quality_ops.INGEST_EDITIONS_SQL),
    "sales_feed_audit": (quality.sales_feed_audit, quality_ops.SALES_FEED_AUDIT_SQL),
    "late_sales_restatement": (quality.late_sales_restatement, quality_ops.LATE_SALES_RESTATEMENT_SQL),
    "active_campaigns": (campaigns.active_campaigns, campaign_ops.ACTIVE_CAMPAIGNS_SQL),
    "current_run_start": (campaigns.current_run_start, campaign_ops.CURRENT_RUN_START_SQL),
    "current_run_totals": (campaigns.current_run_totals, campaign_ops.CURRENT_RUN_TOTALS_SQL),
    "campaign_kpis": (campaigns.campaign_kpis, campaign_ops.CAMPAIGN_KPIS_SQL),
    "genre_benchmarks": (campaigns.genre_benchmarks, campaign_ops.GENRE_BENCHMARKS_SQL),
    "match_benchmark": (campaigns.match_benchmark, campaign_ops.MATCH_BENCHMARK_SQL),
    "benchmark_signals": (campaigns.benchmark_signals, campaign_ops.BENCHMARK_SIGNALS_SQL),
    "budget_action": (campaigns.budget_action, campaign_ops.BUDGET_ACTION_SQL),
    "cpc_alerts": (campaigns.cpc_alerts, campaign_ops.CPC_ALERTS_SQL),
    "campaign_scorecard": (campaigns.campaign_scorecard, campaign_ops.CAMPAIGN_SCORECARD_SQL),
    "week_window": (campaigns.week_window, weekly_ops.WEEK_WINDOW_SQL),
    "weekly_daily_kpis": (campaigns.weekly_daily_kpis, weekly_ops.WEEKLY_DAILY_KPIS_SQL),
    "weekly_totals": (campaigns.weekly_totals, weekly_ops.WEEKLY_TOTALS_SQL),
    "recently_active_editions": (campaigns.recently_active_editions, weekly_ops.RECENTLY_ACTIVE_EDITIONS_SQL),
    "weekly_report": (campaigns.weekly_report, weekly_ops.WEEKLY_REPORT_SQL),
    "royalty_reconciliation": (quality.royalty_reconciliation, quality_ops.ROYALTY_RECONCILIATION_SQL),
    "launch_cohort": (launch.launch_cohort, launch_ops.LAUNCH_COHORT_SQL),
    "launch_sales": (launch.launch_sales, launch_ops.LAUNCH_SALES_SQL),
    "launch_page_reads": (launch.launch_page_reads, launch_ops.LAUNCH_PAGE_READS_SQL),
    "first_year_sales": (launch.first_year_sales, launch_ops.FIRST_YEAR_SALES_SQL),
    "launch_totals": (launch.launch_totals, launch_ops.LAUNCH_TOTALS_SQL),
    "peer_averages": (launch.peer_averages, launch_ops.PEER_AVERAGES_SQL),
    "catalogue_percentiles": (launch.catalogue_percentiles, launch_ops.CATALOGUE_PERCENTILES_SQL),
    "market_percentiles": (launch.market_percentiles, launch_ops.MARKET_PERCENTILES_SQL),
    "launch_score": (launch.launch_score, launch_ops.LAUNCH_SCORE_SQL),
    "metric_health": (launch.metric_health, launch_ops.METRIC_HEALTH_SQL),
    "percentile_bands": (launch.percentile_bands, launch_ops.PERCENTILE_BANDS_SQL),
    "launch_highlights": (launch.launch_highlights, launch_ops.LAUNCH_HIGHLIGHTS_SQL),
    "milestones_due": (launch.milestones_due, launch_ops.MILESTONES_DUE_SQL),
    "launch_scorecard": (launch.launch_scorecard, launch_ops.LAUNCH_SCORECARD_SQL),
    "launch_backfill_scorecards": (launch.launch_backfill_scorecards, launch_ops.LAUNCH_BACKFILL_SCORECARDS_SQL),
    "series_editions": (series.series_editions, series_ops.SERIES_EDITIONS_SQL),
    "monthly_channel_sales": (series.monthly_channel_sales, series_ops.MONTHLY_CHANNEL_SALES_SQL),
    "series_sales": (series.series_sales, series_ops.SERIES_SALES_SQL),
    "book_lifetime": (series.book_lifetime, series_ops.BOOK_LIFETIME_SQL),
    "series_metadata": (series.series_metadata, series_ops.SERIES_METADATA_SQL),
    "book_channel_totals": (series.book_channel_totals, series_ops.BOOK_CHANNEL_TOTALS_SQL),
    "readthrough_curve": (series.readthrough_curve, series_ops.READTHROUGH_CURVE_SQL),
    "reader_value_curve": (series.reader_value_curve, series_ops.READER_VALUE_CURVE_SQL),
    "channel_series_roi": (series.channel_series_roi, series_ops.CHANNEL_SERIES_ROI_SQL),
    "channel_monthly_revenue": (series.channel_monthly_revenue, series_ops.CHANNEL_MONTHLY_REVENUE_SQL),
    "genre_series_stats": (series.genre_series_stats, series_ops.GENRE_SERIES_STATS_SQL),
    "overall_series_roi": (series.overall_series_roi, series_ops.OVERALL_SERIES_ROI_SQL),
    "overall_monthly_revenue": (series.overall_monthly_revenue, series_ops.OVERALL_MONTHLY_REVENUE_SQL),
    "channel_summary": (series.channel_summary, series_ops.CHANNEL_SUMMARY_SQL),
    "portfolio_summary": (series.portfolio_summary, series_ops.PORTFOLIO_SUMMARY_SQL),
    "series_leaderboard": (series.series_leaderboard, dashboard_ops.SERIES_LEADERBOARD_SQL),
    "overall_leaderboard": (series.overall_leaderboard, dashboard_ops.OVERALL_LEADERBOARD_SQL),
    "genre_facets": (series.genre_facets, dashboard_ops.GENRE_FACETS_SQL),
    "series_detail": (series.series_detail, dashboard_ops.SERIES_DETAIL_SQL),
    "revenue_trend": (series.revenue_trend, dashboard_ops.REVENUE_TREND_SQL),
    "campaign_scorecard_backfill": (campaigns.campaign_scorecard_backfill, run_ops.CAMPAIGN_HISTORY_SQL),
    "ad_run_lift": (campaigns.ad_run_lift, run_ops.AD_RUN_LIFT_SQL),
    "audience_profit": (campaigns.audience_profit, audience_ops.AUDIENCE_PROFIT_SQL),
    "series_launch_halo": (series.series_launch_halo, growth_ops.SERIES_LAUNCH_HALO_SQL),
    "readthrough_ad_return": (series.readthrough_ad_return, growth_ops.READTHROUGH_AD_RETURN_SQL),
    "launch_projection": (launch.launch_projection, projection_ops.LAUNCH_PROJECTION_SQL),
    "work_catalogue": (quality.work_catalogue, work_ops.WORK_CATALOGUE_SQL),
    "report_routes": (reporting.report_routes, reporting_ops.REPORT_ROUTES_SQL),
}

# Queries whose rule rarely fires on the shared tables; their rules are also covered by hand-worked cases.
MAY_BE_EMPTY = {"cpc_alerts"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    sf_dir = f"{data_dir}/{folder}"
    query, sql = CASES[name]
    df = query(spark, sf_dir)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(sf_dir), sql, columns)
    assert got or name in MAY_BE_EMPTY, "query returned no rows"
    assert_same_rows(got, want, columns)
