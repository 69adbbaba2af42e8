"""Physical-plan checks: no Python UDFs, no Cartesian products, date filters at the scan."""

import contextlib
import io

import pytest

from quire.plans import attribution, campaigns, launch, quality, reporting, series, stored

QUERIES = [
    attribution.adset_daily, attribution.resolve_identifiers, attribution.daily_channel_sales, attribution.build_ad_sales,
    attribution.backfill_ad_sales, quality.ingest_ad_rows, quality.ingest_daily_sales, quality.ingest_monthly_royalties,
    quality.ingest_editions, quality.sales_feed_audit, quality.late_sales_restatement, campaigns.campaign_scorecard,
    campaigns.benchmark_signals, campaigns.campaign_recommendations, campaigns.cpc_alerts, campaigns.weekly_report,
    campaigns.weekly_daily_kpis, launch.launch_scorecard, launch.market_percentiles, launch.metric_health,
    launch.percentile_bands, launch.launch_backfill_scorecards, series.channel_series_roi, series.overall_series_roi,
    series.portfolio_summary, series.channel_summary, series.series_leaderboard, series.overall_leaderboard, series.series_detail,
    series.revenue_trend, series.genre_facets, series.series_dashboard_export, reporting.delivery_manifest,
    reporting.format_report, campaigns.campaign_scorecard_backfill, campaigns.ad_run_lift, campaigns.audience_profit,
    series.series_launch_halo, series.readthrough_ad_return, launch.launch_projection, quality.work_catalogue,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, data_dir, query):
    plan = physical_plan(query(spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__} plan contains {word}"


def test_daily_run_prunes_by_date_at_the_scan(spark, data_dir):
    plan = physical_plan(attribution.build_ad_sales(spark, f"{data_dir}/sf0.001"))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block]
    pushed = "\n".join(line for block in scans for line in block.splitlines() if "PushedFilters" in line)
    assert "date_start" in pushed and "royalty_date" in pushed and "read_date" in pushed


@pytest.mark.parametrize("as_of", ["2024-12-30", "2025-01-01", "2024-12-28"], ids=["monday", "wednesday", "saturday"])
def test_weekly_report_from_week_days_equals_full_history(spark, data_dir, as_of):
    import datetime as dt

    from quire.config import Settings
    from quire.operators import weekly

    src = f"{data_dir}/sf0.01"
    settings = Settings(as_of=dt.date.fromisoformat(as_of))
    narrow = campaigns.weekly_report(spark, src, settings)
    full = weekly.weekly_report(campaigns.ad_sales_fact(spark, src, settings), settings.as_of, settings=settings)
    assert narrow.count() == full.count()
    assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0


def test_scheduled_run_into_a_fresh_folder_delivers_what_the_full_history_does(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    run, full = stored.daily_reporting_run(spark, src), reporting.delivery_manifest(spark, src)
    assert {r.report_type for r in run.select("report_type").distinct().collect()} == {"campaign", "weekly", "launch"}
    assert run.exceptAll(full).isEmpty() and full.exceptAll(run).isEmpty()
