"""Hand-worked cases for advertising runs, works, series growth, report texts, messages and exports.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.config import Settings
from quire.operators import audiences, campaigns, dashboard, reporting, runs, series, series_growth, works
from quire.operators.launch import launch_cohort
from quire.operators.launch_projection import launch_projection
from quire.plans import campaigns as campaign_plans
from quire.plans import series as series_plans
from quire.sources import schemas

D = dt.date
LOADED = dt.datetime(2025, 1, 1)


def fact(spark, rows):
    """Ad-sales rows from partial ones; money is given as numbers."""
    money = {f.name for f in schemas.AD_SALES.fields if f.dataType.typeName() == "decimal"}
    blank = {f.name: None for f in schemas.AD_SALES.fields} | {"asin": "", "paperback_isbn": "", "title": "T", "genre": "Crime", "edition_id": 1, "territory": "GB", "clicks": 0}
    blank |= {c: 0 for c in [*money, "ebook_units", "paperback_units", "kenp", "impressions"]}
    full = [blank | row for row in rows]
    return spark.createDataFrame([tuple(Decimal(str(r[n])) if n in money else r[n] for n in schemas.AD_SALES.names) for r in full], schemas.AD_SALES)


def ebook_sales(spark, rows):
    return spark.createDataFrame([(asin, day, market, 1, Decimal(str(royalty)), LOADED) for asin, day, market, royalty in rows], schemas.EBOOK_DAILY)


def other_feeds(spark):
    return spark.createDataFrame([], schemas.KENP_DAILY), spark.createDataFrame([], schemas.PAPERBACK_DAILY)


def edition(edition_id, title, kind="Ebook", asin=None, isbn=None, author="A", pub_date=None, series_name=None, number=None):
    return (edition_id, title, kind, asin, isbn, "Crime", "Cosy", author, pub_date, series_name, number, 1, None, None)


def test_run_days_start_again_after_a_gap(spark):
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 4), D(2024, 1, 5)]
    rows = [{"date_start": d, "spend": 1, "ebook_revenue": 4} for d in days]
    # Another genre's ads keep the run going, and count for their own book only.
    rows += [{"date_start": D(2024, 1, 7), "genre": "nan"}, {"date_start": D(2024, 1, 8), "spend": 2}]
    got = runs.campaign_history(fact(spark, rows)).orderBy("report_day").collect()
    assert [r.run_days for r in got] == [1, 2, 1, 2, 1]
    assert [r.run_spend for r in got] == [1, 2, 1, 2, 2]
    assert got[-1].run_start == D(2024, 1, 7) and got[1].run_profit == 2.0 and got[1].run_roi == 100.0


@pytest.mark.parametrize("day", [D(2024, 3, 1), D(2024, 12, 31)])
def test_one_chosen_day_equals_its_part_of_the_history(spark, data_dir, day):
    src = f"{data_dir}/sf0.01"
    whole = campaign_plans.campaign_scorecard_backfill(spark, src).where(F.col("report_day") == F.lit(day))
    alone = campaign_plans.campaign_scorecard_backfill(spark, src, day=day)
    assert alone.count() == whole.count() > 0 and alone.exceptAll(whole).isEmpty()


def test_a_chosen_report_day_equals_a_fact_that_ends_there(spark, data_dir):
    src, day = f"{data_dir}/sf0.01", D(2024, 6, 15)
    ended = campaign_plans.CampaignRun(campaign_plans.ad_sales_fact(spark, src).where(F.col("date_start") <= F.lit(day)))
    for name, frame in [("active_campaigns", ended.active), ("current_run_start", ended.run_start), ("current_run_totals", ended.run_totals), ("campaign_scorecard", ended.scorecard)]:
        chosen = getattr(campaign_plans, name)(spark, src, day=day)
        assert chosen.count() == frame.count() > 0 and chosen.exceptAll(frame).isEmpty(), name


def test_run_lift_leaves_other_runs_out_of_the_base(spark):
    # Runs of 2 and 3 days with one day between them: of the 3 days before the second run, one lies in no run.
    days = [D(2024, 5, d) for d in (10, 11, 13, 14, 15)]
    ads = fact(spark, [{"date_start": d, "spend": 1, "asin": "B"} for d in days])
    sold = ebook_sales(spark, [("B", D(2024, 5, d), "Amazon.co.uk", d) for d in range(1, 20)] + [("B", D(2024, 5, 12), "Amazon.com", 500), ("C", D(2024, 5, 12), "Amazon.co.uk", 500)])
    first, second = runs.ad_run_lift(ads, sold, *other_feeds(spark)).orderBy("run_start").collect()
    assert (first.run_days, first.base_days, first.run_revenue, first.base_revenue) == (2, 2, 21, 17)
    assert (second.run_days, second.base_days, second.run_revenue, second.base_revenue) == (3, 1, 42, 12)
    assert second.extra_revenue == 42 - 3 * 12 and second.extra_profit == 0.5 * 6 - 3


def test_works_agree_by_title_and_author(spark):
    rows = [
        edition(1, "Ash "), edition(2, "ash", "POD"), edition(3, "ash", author="B"), edition(4, "ASH ", author=" a "), edition(5, None), edition(6, None),
        edition(7, " "), edition(8, "Dune", author=None), edition(9, "dune", author=" "), edition(10, "Dúne", author=None), edition(2, "zebra"),
    ]
    table = spark.createDataFrame(rows, schemas.EDITIONS)
    got = {r.edition_id: (r.work_id, r.work_editions, r.merged, r.split) for r in works.work_catalogue(table).collect()}
    assert got == {
        1: (1, 3, False, True), 2: (1, 3, True, True), 3: (3, 1, True, False), 4: (1, 3, False, True), 5: (5, 1, False, False), 6: (6, 1, False, False),
        7: (7, 1, False, False), 8: (8, 2, False, True), 9: (8, 2, False, True), 10: (10, 1, False, False),
    }
    upper = works.work_catalogue(table.withColumn("title", F.upper("title"))).select("edition_id", "work_id", "work_editions")
    assert {r.edition_id: tuple(r)[1:] for r in upper.collect()} == {k: v[:2] for k, v in got.items()}


def test_halo_counts_a_shared_product_once(spark):
    out = D(2024, 6, 1)
    books = [
        edition(1, "One", asin="B", pub_date=D(2022, 1, 1), series_name="S", number="Book 1"), edition(2, "One", asin="B", series_name="S", number="Book 2"),
        edition(3, "New", asin="N", pub_date=out, series_name="S", number="Book 3"), edition(4, "Next", asin="N", pub_date=D(2024, 12, 3), series_name="S", number="4"),
    ]
    sold = ebook_sales(spark, [
        ("B", out - dt.timedelta(30), "Amazon.co.uk", 2), ("B", out - dt.timedelta(31), "Amazon.co.uk", 100), ("B", out, "Amazon.co.uk", 5),
        ("B", out + dt.timedelta(29), "Amazon.co.uk", 1), ("B", out + dt.timedelta(30), "Amazon.co.uk", 100), ("N", out, "Amazon.co.uk", 100),
    ])
    eds = series.series_editions(spark.createDataFrame(books, schemas.EDITIONS))
    gb, us = series_growth.series_launch_halo(eds, sold, *other_feeds(spark)).orderBy("territory").collect()
    assert (gb.book_number, gb.earlier_books, gb.before_revenue, gb.after_revenue, gb.change_pct) == (3, 2, 2, 6, 200.0)
    assert (us.before_revenue, us.after_revenue, us.change_pct) == (0, 0, None)


def test_halo_groups_only_sales_around_a_publication(spark, data_dir, capsys):
    series_plans.series_launch_halo(spark, f"{data_dir}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    groupings = [line for line in plan.splitlines() if line.startswith("Keys") and "territory" in line]
    # Nothing is grouped by channel, and other days are gone before the sums of each book.
    assert groupings and not any("channel" in line for line in groupings)
    assert "exists(_launches" in plan


def test_ads_for_first_books_are_worth_what_readers_go_on_to_spend(spark):
    eds = series.series_editions(spark.createDataFrame([edition(1, "T", series_name="S", number="1"), edition(1, "T", series_name="S", number="1")], schemas.EDITIONS))
    ads = fact(spark, [{"date_start": D(2024, 1, 1), "spend": 50, "ebook_units": 100, "ebook_revenue": 200}, {"date_start": D(2024, 1, 2), "kenp": 10, "kenp_revenue": 3}])
    roi = spark.createDataFrame([("GB", "alc_ebook", "S", 4.7), ("US", "kenp", "S", 9.0)], "scope string, channel string, series string, value_per_reader double")
    (row,) = series_growth.readthrough_ad_return(ads, eds, roi).collect()
    assert (row.direct_revenue, row.series_revenue, row.direct_profit) == (203, pytest.approx(473), 51.5)


def test_audiences_share_sales_by_clicks(spark):
    day = D(2024, 1, 1)
    rows = [
        {"date_start": day, "asin": "B", "adset_name": "x", "targeting": "fans", "clicks": 30, "ebook_revenue": 5, "kenp_revenue": 3, "spend": 1},
        {"date_start": day, "asin": "B", "adset_name": "y", "targeting": "others", "clicks": 10},
        {"date_start": day + dt.timedelta(1), "asin": "B", "adset_name": "x", "targeting": "fans", "clicks": None, "ebook_revenue": 8},
        {"date_start": day + dt.timedelta(1), "asin": "B", "adset_name": "y", "targeting": "others"},
        {"date_start": day, "adset_name": "z", "targeting": "none"},
    ]
    got = {r.targeting: (r.revenue, r.profit, r.roi) for r in audiences.audience_profit(fact(spark, rows)).collect()}
    assert got == {"fans": (10.0, 4.0, 400.0), "others": (6.0, 3.0, 0.0), "none": (0.0, 0.0, 0.0)}


def test_young_books_are_projected_from_older_ones(spark):
    settings = Settings()
    old, young = D(2023, 1, 1), settings.as_of - dt.timedelta(100)
    books = spark.createDataFrame([edition(1, "Old", asin="O", pub_date=old), edition(2, "New", asin="N", pub_date=young), edition(3, "Unsold", pub_date=young)], schemas.EDITIONS)
    sold = ebook_sales(spark, [("O", old + dt.timedelta(99), None, 30), ("O", old + dt.timedelta(100), None, 10), ("O", old + dt.timedelta(365), None, 99), ("N", young, None, 6)])
    got = {r.edition_id: r for r in launch_projection(launch_cohort(books), sold, *other_feeds(spark)).collect()}
    assert got.keys() == {2, 3} and (got[2].revenue_so_far, got[2].share, got[2].projected_revenue) == (6, 0.75, 8.0) and got[3].projected_revenue == 0.0


def test_two_recommendations_at_most_in_order_and_cut(spark):
    book = ("T", 1, "Crime", "Cosy")
    actions = spark.createDataFrame([(*book, "scale_up", None), ("U", 2, "Crime", None, "monitor", None)], "title string, edition_id long, genre string, subgenre string, action string, focus string")
    alerts = spark.createDataFrame([(*book, "US", 3.0, 1.0), (*book, "GB", 2.0, 1.0)], "title string, edition_id long, genre string, subgenre string, territory string, cpc double, bench_cpc double")
    texts = {r.edition_id: r.recommendation for r in campaigns.recommendations(actions, alerts).collect()}
    assert texts == {1: "Both markets hold up: scale up spend | GB CPC 2.00 is above benchmark 1.00: tighten targeting", 2: "Keep monitoring"}
    three = campaigns.recommendations(actions, alerts, Settings(max_recommendations=3, max_recommendation_chars=100)).where("edition_id = 1").first().recommendation
    assert len(three) == 100 and three.endswith("...") and three.startswith(texts[1][:97])


def _reports(spark):
    long_title = "A" * 38 + " b c"
    campaign = spark.createDataFrame([(1, "One: a!"), (1, "Öne two"), (2, f"  {long_title}"), (3, None), (1, "One: a!")], "edition_id long, title string")
    weekly = spark.createDataFrame([(1, "One: a!", "GB"), (1, "One: a!", "US"), (1, "Öne two", "GB")], "edition_id long, title string, territory string")
    launch = spark.createDataFrame([(2, long_title, "30d")], "edition_id long, title string, milestone string")
    return reporting.report_index(campaign, weekly, launch)


def test_report_names(spark):
    names = sorted((r.report_type, r.edition_id, r.name) for r in _reports(spark).collect())
    assert names == [
        ("campaign", 1, "One_a_1"), ("campaign", 1, "Öne_two_1"), ("campaign", 2, "A" * 38 + "_b_2"), ("campaign", 3, "_3"),
        ("launch", 2, "A" * 38 + "_b_2_30d"), ("weekly", 1, "One a_1_GB"), ("weekly", 1, "One a_1_US"), ("weekly", 1, "Öne two_1_GB"),
    ]


def test_messages_are_routed_or_skipped(spark):
    routes = spark.createDataFrame([(1, "One", "crime", ""), (2, "Two", "sagas", "U7")], "edition_id long, title string, channel string, editor string")
    rows = {(r.report_type, r.edition_id): r for r in reporting.delivery_manifest(_reports(spark), routes).collect()}
    assert rows.keys() == {("campaign", 1), ("campaign", 2), ("campaign", 3), ("launch", 2), ("weekly", 1)}
    weekly, launch, unrouted = rows["weekly", 1], rows["launch", 2], rows["campaign", 3]
    assert weekly.message == "Weekly performance for One: a!: GB, US" and weekly.reports == ["One a_1_GB", "One a_1_US", "Öne two_1_GB"]
    assert launch.message == f"Launch scorecards for {'A' * 38} b c: 30d (editor <@U7>)"
    assert (unrouted.status, unrouted.channel, unrouted.routed_count, unrouted.skipped_count) == ("skipped", None, 2, 1)


@pytest.mark.parametrize("value, kind, text", [
    (1234.5, "gbp", "£1,234"), (999.994, "gbp", "£999.99"), (-5.0, "gbp", "-£5.00"), (1234.6, "gbp0", "£1,235"), (1500.0, "count", "1,500"), (2.5, "count", "2.5"),
    (2.5, "count0", "2"), (1234.56, "pct", "1234.6%"), (12.3, "pct0", "12%"), (None, "gbp", None), (1_250_000.0, "compact", "£1.3M"), (1500.0, "compact", "£1.5K"), (0.125, "share", "13%"),
])
def test_display_strings_of_numbers(spark, value, kind, text):
    assert spark.createDataFrame([(value,)], "x double").select(reporting.display(F.col("x"), kind)).first()[0] == text


def test_display_strings_of_dates_and_titles(spark):
    row = spark.createDataFrame([(D(2024, 3, 5), "x" * 45, "y" * 44)], "d date, long string, short string")
    shown = row.select(*(reporting.display(F.col(c), k) for c, k in [("d", "date"), ("d", "weekday"), ("long", "title45"), ("short", "title45"), ("short", "title40")])).first()
    assert tuple(shown) == ("05 Mar 2024", "Tue", "x" * 42 + "...", "y" * 44, "y" * 37 + "...")


def test_campaign_figures_are_shown_for_day_and_run(spark):
    card = spark.createDataFrame(
        [("T", 1, "Crime", None, "GB", m, day, run, 3) for m, day, run in [("spend", 1.5, 2000.0), ("clicks", 3.0, 10.0)]],
        "title string, edition_id long, genre string, subgenre string, territory string, metric string, day_value double, run_value double, run_days long",
    )
    cells = reporting.display_cells(reporting.campaign_figures(card, ["spend", "clicks"]), "campaign", {"spend": "gbp", "run_spend": "gbp", "run_clicks": "count", "run_days": "count"})
    assert {(r.territory, r.milestone, r.field, r.text) for r in cells.collect()} == {
        ("GB", None, "spend", "£1.50"), ("GB", None, "run_spend", "£2,000"), ("GB", None, "run_clicks", "10"), ("GB", None, "run_days", "3")
    }


def test_exported_json_has_no_values_that_json_lacks(spark, scratch):
    rows = [("a", [math.nan, math.inf, -math.inf, 1.5], D(2024, 1, 2), {"k": (math.nan, D(2024, 1, 3))}), ("b", None, None, None)]
    table = spark.createDataFrame(rows, "s string, numbers array<double>, day date, nested map<string, struct<x: double, d: date>>")
    dashboard.sanitize_values(table).coalesce(1).write.option("ignoreNullFields", "false").json(f"{scratch}/json")
    read = {r.value for r in spark.read.text(f"{scratch}/json").collect()}

    def refuse(constant):
        raise AssertionError(constant)

    documents = {d["s"]: d for d in (json.loads(line, parse_constant=refuse) for line in read)}
    assert documents["a"] == {"s": "a", "numbers": [0.0, 0.0, 0.0, 1.5], "day": "2024-01-02", "nested": {"k": {"x": 0.0, "d": "2024-01-03"}}}
    assert documents["b"] == {"s": "b", "numbers": None, "day": None, "nested": None}


def test_series_export_reads_back(spark, data_dir):
    from quire.plans.series import channel_series_roi, series_dashboard_export

    exported = series_dashboard_export(spark, f"{data_dir}/sf0.001").collect()
    documents = {(r.scope, r.series): json.loads(r.document) for r in exported if r.kind == "series"}
    for row in channel_series_roi(spark, f"{data_dir}/sf0.001").collect():
        channel = documents[row.scope, row.series]["channels"][row.channel]
        assert channel["multiplier"] == row.multiplier and len(channel["curve"]) == row.books
    assert {r.scope for r in exported if r.kind == "summary"} == {"Total", "GB", "US"}
