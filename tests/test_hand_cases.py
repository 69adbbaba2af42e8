"""Small hand-worked cases for the rules of each pipeline.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.config import Settings
from quire.functions.exprs import first_number, parse_whole_number, round_n
from quire.operators import attribution as A
from quire.operators import campaigns as C
from quire.operators import launch as L
from quire.operators import series as S
from quire.operators import weekly as K
from quire.sources import schemas

D = dt.date
TS = dt.datetime


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_parse_whole_number(spark):
    df = spark.createDataFrame([("1,153",), ("1153.0",), ("n/a",), (None,), ("12.5",), ("",), ("100,012,345",)], "raw string")
    got = [r[0] for r in df.select(parse_whole_number("raw")).collect()]
    assert got == [1153, 1153, None, None, None, None, 100012345]


def test_first_number(spark):
    df = spark.createDataFrame([("Book 3",), ("Book 2.5",), ("1-3",), ("Prequel",), ("Books 1-3",), (None,)], "s string")
    assert [r[0] for r in df.select(first_number("s")).collect()] == [3, 2, 1, None, 1, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (12.5,), (13.5,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_n("x", 2)).collect()]
    assert got[0] == 0.12
    assert [r[0] for r in df.select(round_n("x", 0)).collect()][1:3] == [12.0, 14.0]


def _attribution_inputs(spark):
    editions = spark.createDataFrame(
        [(1153, "T", "Ebook", "B1", None, "Crime", "Cosy", "A", D(2023, 1, 1), None, None, 1, "#ch", None)], schemas.EDITIONS
    )
    day = TS(2024, 1, 5)

    def ad(name, spend):
        return (name, "1153", "GB", "Interest", "x", "25-54", day, Decimal(spend), 10, 1.0, 1.0, 100, day)

    ads = spark.createDataFrame([ad("a", "10"), ad("b", "5")], schemas.AD_ROWS)
    ebook = spark.createDataFrame([("B1", D(2024, 1, 5), "Amazon.co.uk", 3, Decimal("6"), day)], schemas.EBOOK_DAILY)
    kenp = spark.createDataFrame([("B1", D(2024, 1, 5), "Amazon.co.uk", 1000, Decimal("4"), day)], schemas.KENP_DAILY)
    return ads, editions, ebook, kenp, empty(spark, schemas.PAPERBACK_DAILY)


def test_sales_credited_once(spark):
    fact = A.build_ad_sales(*_attribution_inputs(spark))
    rows = {r.adset_name: r for r in fact.collect()}
    assert len(rows) == 2
    a, b = rows["a"], rows["b"]
    assert (a.ebook_units, a.kenp, a.ebook_revenue, a.kenp_revenue) == (3, 1000, Decimal("6"), Decimal("4"))
    assert (b.ebook_units, b.kenp, b.ebook_revenue, b.kenp_revenue) == (0, 0, Decimal("0"), Decimal("0"))
    assert a.paperback_units == 0 and a.paperback_isbn == "" and a.sale_date == D(2024, 1, 5)
    assert sum(r.spend for r in rows.values()) == Decimal("15")


def test_campaign_kpis(spark):
    fact = A.build_ad_sales(*_attribution_inputs(spark))
    fact = fact.withColumn("clicks", F.lit(15).cast("long")).withColumn("impressions", F.lit(0).cast("long"))
    k = C.campaign_kpis(C.active_campaigns(fact)).collect()[0]
    assert (k.revenue, k.pub_rev, k.profit, k.cpc, k.ctr, k.ad_pct) == (10.0, 5.0, -10.0, 0.5, 0.0, 150.0)
    assert k.roi == pytest.approx(-66.6667, abs=1e-4)


def _fact_rows(spark, rows):
    """Ad-sales rows from (edition_id, territory, day, spend, clicks, genre)."""
    full = []
    for eid, terr, day, spend, clicks, genre in rows:
        full.append(
            (eid, terr, "t", "x", "a", day, None, Decimal(spend), clicks, None, None, 100, "", "set", "Title", "",
             0, 0, 0, Decimal(0), Decimal(0), genre, "Sub", Decimal(0))
        )
    return spark.createDataFrame(full, schemas.AD_SALES)


def test_current_run(spark):
    days = [D(2024, 1, d) for d in (1, 2, 4, 4, 5)]
    fact = _fact_rows(spark, [(1, "GB", d, "1", 1, "Crime") for d in days])
    start = C.current_run_start(fact).collect()[0]
    assert start.run_start == D(2024, 1, 4)
    totals = C.current_run_totals(fact).collect()[0]
    assert totals.run_days == 2 and totals.spend == Decimal(3)


def test_genre_benchmark_ratio_means(spark):
    fact = _fact_rows(spark, [(1, "GB", D(2024, 1, 1), "10", 10, "Crime"), (2, "GB", D(2024, 1, 1), "30", 10, "Crime"),
                              (3, "GB", D(2024, 1, 2), "5", 0, "Crime"), (4, "GB", D(2024, 1, 2), "5", 0, "nan")])
    b = C.genre_benchmarks(fact).collect()
    assert len(b) == 1
    assert b[0].avg_cpc == 2.0 and b[0].avg_spend == 15.0 and b[0].total_books == 3


def test_benchmark_signals(spark):
    keys = "title string, edition_id long, genre string, subgenre string, territory string"
    run = spark.createDataFrame(
        [("b", 1, "G", "S", "GB", 100.0, 1, 1.0, 1.0, 100.0, 120.0, 110.0, 80.0)],
        keys + ", spend double, run_days long, cpc double, ctr double, roi double, ebook_revenue double, kenp_revenue double, revenue double",
    )
    matched = spark.createDataFrame(
        [("b", 1, "G", "S", "GB", "genre", 0.0, None, 100.0, 100.0, 100.0, 100.0, 50.0)],
        keys + ", tier string, avg_cpc double, avg_ctr double, avg_ebook_revenue double, avg_kenp_revenue double,"
        " avg_revenue double, avg_spend double, avg_roi double",
    )
    got = {r.metric: r.signal for r in C.benchmark_signals(run, matched).collect()}
    assert got == {"ebook_revenue": "[+]", "kenp_revenue": "[=]", "revenue": "[-]", "cpc": "--", "ctr": "[=]",
                   "roi": "[-]", "spend": "[=]"}


@pytest.mark.parametrize("gb,us,action", [(5.0, -5.0, "shift_to_gb"), (-5.0, 5.0, "shift_to_us"), (0.0, -5.0, "scale_up"),
                                           (-5.0, -6.0, "prioritise_gb")])
def test_budget_action_two_markets(spark, gb, us, action):
    rows = [("b", 1, "G", "S", "GB", 10.0, gb, 10.0), ("b", 1, "G", "S", "US", 10.0, us, 20.0)]
    kpis = spark.createDataFrame(rows, "title string, edition_id long, genre string, subgenre string, territory string,"
                                       " spend double, profit double, ad_pct double")
    assert C.budget_action(kpis).collect()[0].action == action


def test_budget_action_counts_profit_without_spend(spark):
    rows = [("b", 1, "G", "S", "GB", 10.0, -5.0, 10.0), ("b", 1, "G", "S", "AU", 10.0, 1.0, 20.0), ("b", 1, "G", "S", "US", 0.0, 4.0, 0.0)]
    kpis = spark.createDataFrame(rows, "title string, edition_id long, genre string, subgenre string, territory string,"
                                       " spend double, profit double, ad_pct double")
    assert C.budget_action(kpis).collect()[0].action == "shift_to_us"


def test_whole_numbers_only(spark):
    texts = ["1,153", "1153.0", "12.0000004", "1e5", "12.5", "n/a", "", None, " 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [1153, 1153, None, None, None, None, None, None, 7]


def test_budget_action_one_market(spark):
    kpis = spark.createDataFrame([("b", 1, "G", None, "US", 10.0, 3.0, 10.0), ("b", 1, "G", None, "GB", 0.0, -1.0, 0.0)],
                                 "title string, edition_id long, genre string, subgenre string, territory string,"
                                 " spend double, profit double, ad_pct double")
    r = C.budget_action(kpis).collect()[0]
    assert (r.spending, r.action, r.focus) == (1, "expand", "US")


def test_cpc_alerts(spark):
    keys = "title string, edition_id long, genre string, subgenre string, territory string"
    # Book b spends in both markets; book c has no benchmark in US and a NULL benchmark mean in GB; book d spends in one market.
    kpis = spark.createDataFrame(
        [("b", 1, "G", "S", "GB", 10.0, 2.0), ("b", 1, "G", "S", "US", 10.0, 1.2),
         ("c", 2, "G", None, "GB", 5.0, 0.5), ("c", 2, "G", None, "US", 5.0, 0.1),
         ("d", 3, "G", "S", "GB", 5.0, 9.0)],
        keys + ", spend double, cpc double",
    ).withColumn("profit", F.lit(1.0)).withColumn("ad_pct", F.lit(1.0))
    matched = spark.createDataFrame(
        [("b", 1, "G", "S", "GB", "subgenre", 1.0), ("b", 1, "G", "S", "US", "subgenre", 1.0),
         ("c", 2, "G", None, "GB", "genre", None), ("c", 2, "G", None, "US", "none", None),
         ("d", 3, "G", "S", "GB", "subgenre", 1.0), ("d", 3, "G", "S", "US", "subgenre", 1.0)],
        keys + ", tier string, avg_cpc double",
    )
    got = {(r.title, r.territory): (r.cpc, r.bench_cpc, r.matched) for r in C.cpc_alerts(kpis, matched, C.budget_action(kpis)).collect()}
    assert got == {("b", "GB"): (2.0, 1.0, True), ("c", "US"): (0.1, 0.0, False)}


def test_weekly_totals_ratio_of_sums(spark):
    fact = _fact_rows(spark, [(1, "GB", D(2024, 1, 29), "10", 10, "G"), (1, "GB", D(2024, 1, 30), "10", 40, "G"),
                              (2, "GB", D(2024, 1, 30), "10", 40, "G")])
    rows = K.weekly_totals(K.week_window(fact, D(2024, 1, 30))).collect()
    assert len(rows) == 1 and rows[0].avg_cpc == 0.4 and rows[0].days == 2


def test_lookback_days():
    assert K.lookback_days(D(2024, 1, 29)) == [D(2024, 1, 26), D(2024, 1, 27), D(2024, 1, 28)]
    assert K.lookback_days(D(2024, 1, 31)) == [D(2024, 1, 30)]
    assert K.lookback_days(D(2024, 1, 27)) == []


def test_launch_window_is_inclusive_of_first_day_only(spark):
    editions = spark.createDataFrame(
        [(1, "T", "Ebook", "B1", None, "G", "S", "A", D(2024, 1, 1), None, None, 1, None, None)], schemas.EDITIONS
    )

    def sale(d):
        return ("B1", d, "Amazon.com", 1, Decimal(1), TS(2024, 3, 1))

    ebook = spark.createDataFrame([sale(D(2023, 12, 31)), sale(D(2024, 1, 1)), sale(D(2024, 1, 30)), sale(D(2024, 1, 31))],
                                  schemas.EBOOK_DAILY)
    settings = Settings(as_of=D(2024, 3, 1))
    cohort = L.launch_cohort(editions, settings)
    rows = L.launch_sales(cohort, ebook, empty(spark, schemas.PAPERBACK_DAILY), settings).where("milestone = '30d'").collect()
    assert len(rows) == 1 and rows[0].units == 2


def _totals(spark, values):
    rows = [("30d", i, "T", f"a{i}", "G", None, D(2024, 1, 1), "2024-01", float(v), float(v), float(v),
             Decimal(v), Decimal(v), Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "milestone string, edition_id long, title string, author string, genre string, subgenre string, pub_date date,"
        " pub_month string, units double, revenue double, kenp double, _units_x decimal(38,12), _revenue_x decimal(38,12),"
        " _kenp_x decimal(38,12)")


def test_peer_means_and_percentiles(spark):
    totals = _totals(spark, [10, 20, 20, 40])
    wide = {r.edition_id: r for r in L.peer_wide(totals).collect()}
    assert [wide[i].catalogue_units for i in range(4)] == pytest.approx([80 / 3, 70 / 3, 70 / 3, 50 / 3])
    assert wide[0].genre_units == pytest.approx(80 / 3) and wide[0].author_peers == 0 and wide[0].author_units == 0.0
    pct = {r.edition_id: r.percentile for r in L.catalogue_percentiles(totals).where("metric = 'units'").collect()}
    assert [pct[i] for i in range(4)] == [1, 67, 67, 99]


def test_percentile_rounds_half_to_even(spark):
    pct = {r.edition_id: r.percentile for r in L.catalogue_percentiles(_totals(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9]))
           .where("metric = 'units'").collect()}
    assert pct[1] == 12 and pct[0] == 1


def test_no_peers_scores_fifty(spark):
    assert L.catalogue_percentiles(_totals(spark, [5])).collect()[0].percentile == 50


def _lifetime(spark, units, revenue):
    rows = [("Total", "alc_ebook", "S", i + 1, u, Decimal(r), float(r)) for i, (u, r) in enumerate(zip(units, revenue))]
    return spark.createDataFrame(rows, "scope string, channel string, series string, book_number long, units long,"
                                       " _revenue_x decimal(38,12), revenue double")


def test_readthrough_and_value(spark):
    curve = S.readthrough_curve(_lifetime(spark, [100, 50, 40], [200, 150, 120]))
    rows = sorted(curve.collect(), key=lambda r: r.book_number)
    assert [r.rt_from_1 for r in rows] == [1.0, 0.5, 0.4]
    assert [r.rt_seq for r in rows] == [None, 0.5, 0.8]
    values = sorted(S.reader_value_curve(curve).collect(), key=lambda r: r.book_number)
    assert [r.cumulative_value for r in values] == [2.0, 3.5, 4.7]
    meta = spark.createDataFrame([("Total", "S", "G", "Sub", "A")], "scope string, series string, genre string, subgenre string, author string")
    roi = S.channel_series_roi(curve, meta).collect()[0]
    assert (roi.multiplier, roi.value_per_reader, roi.avg_rt, roi.worst_rt) == (2.35, 4.7, 0.65, 0.5)


@pytest.mark.parametrize("units,shift", [([100], 0), ([50, 40], 1), ([0, 50, 40], 0)])
def test_readthrough_needs_book_one(spark, units, shift):
    lt = _lifetime(spark, units, [1] * len(units)).withColumn("book_number", F.col("book_number") + shift)
    assert S.readthrough_curve(lt).count() == 0


def test_portfolio_summary(spark):
    overall = spark.createDataFrame([("Total", "a", 100.0, 200.0, 2.0), ("Total", "b", 300.0, 1200.0, 4.0)],
                                    "scope string, series string, book1_revenue double, total_revenue double, multiplier double")
    r = {x.scope: x for x in S.portfolio_summary(overall).collect()}
    assert (r["Total"].avg_multiplier, r["Total"].median_multiplier, r["Total"].weighted_multiplier) == (3.0, 3.0, 3.5)
    assert r["GB"].series_count == 0 and r["GB"].median_multiplier == 0.0


def _board_rows(spark):
    # Made-up series: NULL multipliers, names differing only in case, ties and a NULL genre.
    rows = [
        ("Total", "alc_ebook", "beta", "Fantasy", "A", 3, 2.5, 1.0, 0.5, 100.0),
        ("Total", "alc_ebook", "Alpha", "Fantasy", "B", 2, None, 2.0, 0.4, 50.0),
        ("Total", "alc_ebook", "alpha", "Crime", "C", 4, 2.5, None, 0.6, 70.0),
        ("Total", "alc_ebook", "Gamma", None, None, 2, 0.0, 0.5, None, None),
        ("Total", "alc_ebook", "delta", "Crime", "d", 1, 9.0, 3.0, 0.9, 10.0),
        ("Total", "kenp", "beta", "Fantasy", "A", 3, 4.0, 1.0, 0.5, 100.0),
        ("GB", "alc_ebook", "beta", "Fantasy", "A", 3, 1.0, 1.0, 0.5, 100.0),
    ]
    schema = (
        "scope string, channel string, series string, genre string, author string, books long, multiplier double, "
        "value_per_reader double, avg_rt double, total_revenue double"
    )
    return rows, spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("sort", ["multiplier", "series", "author", "total_revenue", "books"])
@pytest.mark.parametrize("descending", [True, False])
def test_leaderboard_sort_matches_brute_force(spark, sort, descending):
    from quire.operators.dashboard import LEADERBOARD_COLUMNS, series_leaderboard

    rows, df = _board_rows(spark)
    cols = ["scope", "channel", *LEADERBOARD_COLUMNS]
    picked = [dict(zip(cols, r)) for r in rows if r[0] == "Total" and r[1] == "alc_ebook" and r[5] >= 2]

    def key(r):
        v = r[sort]
        if sort in ("series", "genre", "author"):
            return (v or "").lower()
        return 0.0 if v is None else float(v)

    # Stable sorts, last key first: name exactly, then name ignoring case, then the chosen column.
    expected = sorted(picked, key=lambda r: r["series"])
    expected = sorted(expected, key=lambda r: r["series"].lower())
    expected = sorted(expected, key=key, reverse=descending)
    got = series_leaderboard(df, sort=sort, descending=descending).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(picked) + 1))
    assert [r["series"] for r in got] == [r["series"] for r in expected]


def test_leaderboard_genre_filter_and_unknown_sort(spark):
    from quire.operators.dashboard import series_leaderboard

    _, df = _board_rows(spark)
    got = [r["series"] for r in series_leaderboard(df, genre="Fantasy").orderBy("rank").collect()]
    assert got == ["beta", "Alpha"]
    with pytest.raises(ValueError):
        series_leaderboard(df, sort="no_such_column")


def test_launch_summaries(spark):
    rows = [
        ("30d", 1, 1234.5, 10, 50.0, 1000.0, 20.0, 100.0),
        ("12m", 2, -5.2, 0, 0.0, 0.0, 0.0, 0.0),
        ("90d", 3, 0.4, 3, 0.0, 0.0, 2.0, 0.0),
    ]
    wide = spark.createDataFrame(rows, "milestone string, edition_id long, revenue double, units long, kenp double, catalogue_revenue double, catalogue_units double, catalogue_kenp double")
    got = {r.edition_id: r.summary for r in L.launch_summaries(wide).collect()}
    assert got == {
        1: "At 30 days, total revenue is £1,234 vs the catalogue average of £1,000. Standout: Revenue at 123% of average. Watch: Units sold at 50% of average.",
        2: "At 12 months, total revenue is £-5 vs the catalogue average of £0.",
        3: "At 90 days, total revenue is £0 vs the catalogue average of £0. Standout: Units sold at 150% of average.",
    }
