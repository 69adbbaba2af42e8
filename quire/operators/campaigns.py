"""Campaign scorecard: how a running campaign compares with its genre.

Everything reads the ad-sales fact. The report day is a chosen one, or else the
latest fact day, a scalar subquery that Spark evaluates once and applies as a plain
filter. A book is the tuple (title, edition_id, genre, subgenre); book keys may be
NULL and group together, so joins on them are null-safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.exprs import decimal_avg, mean, money, ratio, valid_genre
from quire.operators.attribution import BACKFILL_AD_SALES_SQL

BOOK = ["title", "edition_id", "genre", "subgenre"]
BOOK_TERRITORY = BOOK + ["territory"]
MONEY_MEASURES = ["spend", "ebook_revenue", "paperback_revenue", "kenp_revenue"]
COUNT_MEASURES = ["clicks", "impressions", "ebook_units", "paperback_units", "kenp"]
MEASURE_ORDER = [
    "spend", "clicks", "impressions", "ebook_units", "paperback_units", "kenp",
    "ebook_revenue", "paperback_revenue", "kenp_revenue",
]


def sum_measures() -> list[Column]:
    """The nine summed measures, money kept exact as decimal(18,6)."""
    out = []
    for m in MEASURE_ORDER:
        s = F.sum(m)
        out.append((money(s) if m in MONEY_MEASURES else s).alias(m))
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def report_day(fact: DataFrame, day: dt.date | None = None) -> Column:
    """``day``, or the latest ``date_start`` of the fact as a scalar subquery evaluated once."""
    return fact.agg(F.max("date_start")).scalar() if day is None else F.lit(day)


def active_campaigns(fact: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Books advertised on the report day, with that day's nine measures per territory."""
    rows = fact.where(valid_genre("genre") & (F.col("date_start") == report_day(fact, day)))
    return rows.groupBy(*BOOK_TERRITORY).agg(*sum_measures())


def current_run_start(fact: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Start of each edition-territory's latest unbroken run of ad days up to the report day.

    Gaps and islands: a day starts a run when the previous distinct day is
    absent or more than one day earlier; the run start is the latest such day.
    Only edition_id, territory and date_start are read.
    """
    days = fact.where(F.col("date_start") <= report_day(fact, day)).select("edition_id", "territory", "date_start").distinct()
    w = Window.partitionBy("edition_id", "territory").orderBy("date_start")
    prev = F.lag("date_start").over(w)
    starts = days.withColumn("_starts", prev.isNull() | (F.datediff(F.col("date_start"), prev) > 1))
    return starts.where("_starts").groupBy("edition_id", "territory").agg(F.max("date_start").alias("run_start"))


def current_run_totals(
    fact: DataFrame, active: DataFrame | None = None, run_start: DataFrame | None = None, day: dt.date | None = None
) -> DataFrame:
    """Nine measures summed over each active book's current run, with ``run_days``."""
    active = active if active is not None else active_campaigns(fact, day)
    run_start = run_start if run_start is not None else current_run_start(fact, day)
    rows = fact.where(valid_genre("genre") & (F.col("date_start") <= report_day(fact, day)))
    # Summed by day first: the join then moves one row a day, however many ad rows a book has.
    rows = rows.groupBy(*BOOK_TERRITORY, "date_start").agg(*sum_measures())
    in_run = rows.join(run_start, ["edition_id", "territory"], "inner").where(F.col("date_start") >= F.col("run_start"))
    in_run = in_run.join(active.select("edition_id", "territory").distinct(), ["edition_id", "territory"], "left_semi")
    return in_run.groupBy(*BOOK_TERRITORY).agg(
        F.count("date_start").alias("run_days"), *sum_measures()
    )


def campaign_kpis(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue, publisher revenue, profit, CPC, CTR, ad share and ROI from summed measures.

    Additive figures are exact decimals until the final cast; each ratio is 0
    unless its denominator is above 0.
    """
    share = F.lit(settings.publisher_share).cast("decimal(3,2)")
    rev_dec = F.col("ebook_revenue") + F.col("paperback_revenue") + F.col("kenp_revenue")
    pub_dec = rev_dec * share
    profit_dec = pub_dec - F.col("spend")
    return df.withColumns(
        {
            "revenue": rev_dec.cast("double"),
            "pub_rev": pub_dec.cast("double"),
            "profit": profit_dec.cast("double"),
        }
    ).withColumns(
        {
            "cpc": ratio("spend", "clicks"),
            "ctr": ratio("clicks", "impressions") * F.lit(100.0),
            "ad_pct": ratio("spend", "revenue") * F.lit(100.0),
            "roi": ratio("profit", "spend") * F.lit(100.0),
        }
    )


def genre_benchmarks(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per genre, subgenre and territory over the whole fact: distinct books and per-row means.

    Ratio means only count rows whose denominator is above 0 and are NULL when
    none qualify. Means are taken through exact sums so they do not depend on
    partition order.
    """
    share = F.lit(settings.publisher_share).cast("decimal(3,2)")
    rows = fact.where(valid_genre("genre")).withColumn(
        "_revenue", F.col("ebook_revenue") + F.col("paperback_revenue") + F.col("kenp_revenue")
    )
    spend_d = F.col("spend").cast("double")
    cpc = F.when(F.col("clicks") > 0, spend_d / F.col("clicks").cast("double"))
    ctr = F.when(F.col("impressions") > 0, F.col("clicks").cast("double") / F.col("impressions").cast("double") * 100.0)
    roi = F.when(F.col("spend") > 0, (F.col("_revenue") * share - F.col("spend")).cast("double") / spend_d * 100.0)
    return rows.groupBy("genre", "subgenre", "territory").agg(
        F.countDistinct("edition_id").alias("total_books"),
        decimal_avg("spend").alias("avg_spend"),
        decimal_avg("clicks").alias("avg_clicks"),
        decimal_avg("impressions").alias("avg_impressions"),
        mean(cpc).alias("avg_cpc"),
        mean(ctr).alias("avg_ctr"),
        decimal_avg("kenp_revenue").alias("avg_kenp_revenue"),
        decimal_avg("ebook_units").alias("avg_ebook_units"),
        decimal_avg("kenp").alias("avg_kenp"),
        decimal_avg("ebook_revenue").alias("avg_ebook_revenue"),
        decimal_avg("paperback_revenue").alias("avg_paperback_revenue"),
        decimal_avg("_revenue").alias("avg_revenue"),
        mean(roi).alias("avg_roi"),
    )


BENCH_VALUES = ["avg_cpc", "avg_ctr", "avg_ebook_revenue", "avg_kenp_revenue", "avg_revenue", "avg_spend", "avg_roi"]


def match_benchmark(active: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """The benchmark row each active book is compared with, in GB and in US.

    Tier 'subgenre' takes a row with the book's subgenre (any genre); else tier
    'genre' a row with its genre; else 'none'. Within a tier the lowest
    (genre, subgenre), nulls last, wins. Each tier is reduced to one row per
    key before joining, so the lookup never multiplies book rows.
    """
    bench = benchmarks.select("genre", "subgenre", "territory", *BENCH_VALUES)
    payload = F.struct(
        F.col("genre").alias("bench_genre"), F.col("subgenre").alias("bench_subgenre"), *[F.col(c) for c in BENCH_VALUES]
    )
    order = [F.col("genre").asc_nulls_last(), F.col("subgenre").asc_nulls_last()]
    by_sub = (
        bench.where(F.col("subgenre").isNotNull())
        .withColumn("_rn", F.row_number().over(Window.partitionBy("subgenre", "territory").orderBy(*order)))
        .where("_rn = 1")
        .select(F.col("subgenre").alias("_sub"), F.col("territory").alias("_t1"), payload.alias("_by_sub"))
    )
    by_genre = (
        bench.where(F.col("genre").isNotNull())
        .withColumn("_rn", F.row_number().over(Window.partitionBy("genre", "territory").orderBy(*order)))
        .where("_rn = 1")
        .select(F.col("genre").alias("_gen"), F.col("territory").alias("_t2"), payload.alias("_by_genre"))
    )
    territories = F.explode(F.array(F.lit("GB"), F.lit("US"))).alias("territory")
    books = active.select(*BOOK).distinct().select(*BOOK, territories)
    j = books.join(by_sub, (books["subgenre"] == by_sub["_sub"]) & (books["territory"] == by_sub["_t1"]), "left")
    j = j.join(by_genre, (j["genre"] == by_genre["_gen"]) & (j["territory"] == by_genre["_t2"]), "left")
    tier = (
        F.when(F.col("_by_sub").isNotNull(), F.lit("subgenre"))
        .when(F.col("_by_genre").isNotNull(), F.lit("genre"))
        .otherwise(F.lit("none"))
    )
    chosen = F.coalesce(F.col("_by_sub"), F.col("_by_genre"))
    return j.select(
        *BOOK_TERRITORY,
        tier.alias("tier"),
        chosen["bench_genre"].alias("bench_genre"),
        chosen["bench_subgenre"].alias("bench_subgenre"),
        *[chosen[c].alias(c) for c in BENCH_VALUES],
    )


# Metric compared with its benchmark: (metric, bench column, per run day?)
SIGNAL_METRICS = [
    ("cpc", "avg_cpc", False),
    ("ctr", "avg_ctr", False),
    ("roi", "avg_roi", False),
    ("ebook_revenue", "avg_ebook_revenue", True),
    ("kenp_revenue", "avg_kenp_revenue", True),
    ("revenue", "avg_revenue", True),
    ("spend", "avg_spend", True),
]


def benchmark_signals(run_kpis: DataFrame, matched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Current-run metrics against the matched benchmark, marked [+], [=], [-] or --.

    diff = (book - bench) / bench * 100, negated where lower is better. A zero
    or unmatched benchmark gives '--'; a NULL benchmark mean gives '[=]'.
    """
    runs = run_kpis.where((F.col("spend") > 0) & F.col("territory").isin("GB", "US"))
    j = null_safe_join(runs, matched, BOOK_TERRITORY, "inner")
    days = F.col("run_days").cast("double")
    entries = []
    for metric, bench_col, per_day in SIGNAL_METRICS:
        book = F.col(metric).cast("double")
        if per_day:
            book = book / days
        bench = F.when(F.col("tier") == "none", F.lit(0.0)).otherwise(F.col(bench_col))
        entries.append(F.struct(F.lit(metric).alias("metric"), book.alias("book_value"), bench.alias("bench_value")))
    long = j.select("title", "edition_id", "territory", F.inline(F.array(*entries)))
    t = settings.signal_threshold
    diff = (F.col("book_value") - F.col("bench_value")) / F.col("bench_value") * 100.0
    diff = F.when(F.col("metric").isin(*settings.lower_is_better), -diff).otherwise(diff)
    signal = (
        F.when(F.col("bench_value").isNull(), F.lit("[=]"))
        .when(F.col("bench_value") == 0, F.lit("--"))
        .when(diff > t, F.lit("[+]"))
        .when(diff < -t, F.lit("[-]"))
        .otherwise(F.lit("[=]"))
    )
    return long.select("title", "edition_id", "territory", "metric", "book_value", "bench_value", signal.alias("signal"))


def budget_action(day_kpis: DataFrame) -> DataFrame:
    """One budget recommendation per book from the day's profit in GB and US.

    Territories with spend above 0 are counted; profit and ad share are the day's,
    with or without spend. Two: shift budget towards the
    profitable market, prioritise the cheaper one when both lose, else scale
    up. One: expand if profitable, else review. Otherwise monitor.
    """
    spending = F.col("spend") > 0
    gb = F.col("territory") == "GB"
    us = F.col("territory") == "US"
    agg = day_kpis.groupBy(*BOOK).agg(
        F.count_if(spending).alias("spending"),
        F.coalesce(F.max(F.when(gb, F.col("profit"))), F.lit(0.0)).alias("_gb"),
        F.coalesce(F.max(F.when(us, F.col("profit"))), F.lit(0.0)).alias("_us"),
        F.coalesce(F.max(F.when(gb, F.col("ad_pct"))), F.lit(999.0)).alias("_gb_pct"),
        F.coalesce(F.max(F.when(us, F.col("ad_pct"))), F.lit(999.0)).alias("_us_pct"),
        F.max(F.when(spending, F.struct("profit", "territory"))).alias("_only"),
    )
    g, u = F.col("_gb"), F.col("_us")
    two = (
        F.when((g > 0) & (u < 0), F.lit("shift_to_gb"))
        .when((u > 0) & (g < 0), F.lit("shift_to_us"))
        .when((g < 0) & (u < 0), F.when(F.col("_gb_pct") < F.col("_us_pct"), F.lit("prioritise_gb")).otherwise(F.lit("prioritise_us")))
        .otherwise(F.lit("scale_up"))
    )
    one = F.when(F.col("_only.profit") > 0, F.lit("expand")).otherwise(F.lit("review"))
    n = F.col("spending")
    action = F.when(n == 2, two).when(n == 1, one).otherwise(F.lit("monitor"))
    focus = F.when(n == 1, F.col("_only.territory"))
    return agg.select(*BOOK, "spending", action.alias("action"), focus.alias("focus"))


def cpc_alerts(day_kpis: DataFrame, matched: DataFrame, actions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """GB/US territories whose day CPC exceeds the benchmark CPC by the alert factor.

    Only books spending in exactly two territories are checked. A missing day
    row has CPC 0; an unmatched benchmark counts 0 (so any positive CPC alerts)
    and a NULL benchmark mean never alerts; ``matched`` tells the cases apart.
    """
    books = actions.where(F.col("spending") == 2).select(*BOOK)
    per_t = books.select(*BOOK, F.explode(F.array(F.lit("GB"), F.lit("US"))).alias("territory"))
    day = day_kpis.select(*BOOK_TERRITORY, "cpc")
    j = null_safe_join(per_t, day, BOOK_TERRITORY, "left")
    j = null_safe_join(j, matched.select(*BOOK_TERRITORY, "tier", "avg_cpc"), BOOK_TERRITORY, "left")
    bench = F.when(F.col("tier") == "none", F.lit(0.0)).otherwise(F.col("avg_cpc"))
    cpc = F.coalesce(F.col("cpc"), F.lit(0.0))
    out = j.select(
        *BOOK_TERRITORY,
        cpc.alias("cpc"),
        bench.alias("bench_cpc"),
        (F.coalesce(F.col("tier"), F.lit("none")) != "none").alias("matched"),
    )
    return out.where(F.col("cpc") > F.lit(settings.cpc_alert_factor) * F.col("bench_cpc"))


# Human text of each budget action and of a CPC alert.
ACTION_TEXT = {
    "shift_to_gb": "Shift budget to GB: GB is profitable and US is losing money",
    "shift_to_us": "Shift budget to US: US is profitable and GB is losing money",
    "prioritise_gb": "Both markets lose money: prioritise GB, which has the lower ad share of revenue",
    "prioritise_us": "Both markets lose money: prioritise US, which has the lower ad share of revenue",
    "scale_up": "Both markets hold up: scale up spend",
    "expand": "Profitable in one market: expand to the other",
    "review": "Losing money in its only market: review targeting and creative",
    "monitor": "Keep monitoring",
}


def recommendations(actions: DataFrame, alerts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Recommendation text per book: the action, then CPC alerts in territory order.

    At most ``max_recommendations`` items, joined with ' | ' and cut to
    ``max_recommendation_chars`` characters with a trailing '...'.
    """
    mapping = F.create_map(*[x for k, v in ACTION_TEXT.items() for x in (F.lit(k), F.lit(v))])
    action_text = F.coalesce(mapping[F.col("action")], F.col("action"))
    alert_items = alerts.groupBy(*BOOK).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("territory"),
                    F.format_string(
                        "%s CPC %.2f is above benchmark %.2f: tighten targeting", F.col("territory"), F.col("cpc"), F.col("bench_cpc")
                    ).alias("text"),
                )
            )
        ).alias("_alerts")
    )
    j = null_safe_join(actions, alert_items, BOOK, "left")
    items = F.concat(F.array(action_text), F.coalesce(F.transform("_alerts", lambda a: a["text"]), F.array().cast("array<string>")))
    text = F.array_join(F.slice(items, 1, settings.max_recommendations), " | ")
    limit = settings.max_recommendation_chars
    cut = F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit - 3), F.lit("..."))).otherwise(text)
    return j.select(*BOOK, "action", "focus", cut.alias("recommendation"))


SCORECARD_METRICS = ["spend", "revenue", "pub_rev", "profit", "roi", "ad_pct", "clicks", "cpc", "ctr", "ebook_units", "kenp"]


def campaign_scorecard(day_kpis: DataFrame, run_kpis: DataFrame) -> DataFrame:
    """Day and current-run values side by side for 11 metrics per book and territory."""
    run = run_kpis.select(*BOOK_TERRITORY, "run_days", *[F.col(m).alias(f"_run_{m}") for m in SCORECARD_METRICS])
    j = null_safe_join(day_kpis, run, BOOK_TERRITORY, "left")
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("day_value"),
            F.coalesce(F.col(f"_run_{m}").cast("double"), F.lit(0.0)).alias("run_value"),
        )
        for m in SCORECARD_METRICS
    ]
    long = j.select(*BOOK_TERRITORY, F.coalesce(F.col("run_days"), F.lit(0)).cast("long").alias("run_days"), F.inline(F.array(*entries)))
    positive = (
        F.when(F.col("metric") == "profit", F.col("day_value") >= 0)
        .when(F.col("metric") == "roi", F.col("day_value") > 0)
    )
    return long.select(*BOOK_TERRITORY, "metric", "day_value", "run_value", "run_days", positive.alias("positive"))


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests. The fact is the
# backfill's SQL and the report day its latest date_start.

FACT_CTES = f"fact AS ({BACKFILL_AD_SALES_SQL}), report AS (SELECT MAX(date_start) AS d FROM fact)"
VALID_GENRE_SQL = "genre IS NOT NULL AND genre <> 'nan'"
NINE_SUMS_SQL = """CAST(SUM(spend) AS DECIMAL(18,6)) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
  CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(ebook_units) AS BIGINT) AS ebook_units,
  CAST(SUM(paperback_units) AS BIGINT) AS paperback_units, CAST(SUM(kenp) AS BIGINT) AS kenp,
  CAST(SUM(ebook_revenue) AS DECIMAL(18,6)) AS ebook_revenue, CAST(SUM(paperback_revenue) AS DECIMAL(18,6)) AS paperback_revenue,
  CAST(SUM(kenp_revenue) AS DECIMAL(18,6)) AS kenp_revenue"""

_ACTIVE = f"""active AS (
  SELECT title, edition_id, genre, subgenre, territory, {NINE_SUMS_SQL}
  FROM fact WHERE date_start = (SELECT d FROM report) AND {VALID_GENRE_SQL}
  GROUP BY title, edition_id, genre, subgenre, territory
)"""

_RUN_START = """days AS (SELECT DISTINCT edition_id, territory, date_start FROM fact WHERE date_start <= (SELECT d FROM report)),
run_start AS (
  SELECT x.edition_id, x.territory, MAX(x.date_start) AS run_start FROM days x
  WHERE NOT EXISTS (SELECT 1 FROM days y WHERE y.edition_id IS NOT DISTINCT FROM x.edition_id
                    AND y.territory IS NOT DISTINCT FROM x.territory AND y.date_start = x.date_start - 1)
  GROUP BY x.edition_id, x.territory
)"""

_RUN_TOTALS = f"""run_totals AS (
  SELECT f.title, f.edition_id, f.genre, f.subgenre, f.territory, COUNT(DISTINCT f.date_start) AS run_days, {NINE_SUMS_SQL}
  FROM fact f JOIN run_start r ON f.edition_id = r.edition_id AND f.territory = r.territory
  WHERE f.{VALID_GENRE_SQL} AND f.date_start >= r.run_start AND f.date_start <= (SELECT d FROM report)
    AND EXISTS (SELECT 1 FROM active a WHERE a.edition_id = f.edition_id AND a.territory = f.territory)
  GROUP BY f.title, f.edition_id, f.genre, f.subgenre, f.territory
)"""


def _kpis(src: str) -> str:
    return f"""SELECT *, revenue_d AS revenue,
    CAST(0.5 * rev_x AS DOUBLE) AS pub_rev, CAST(0.5 * rev_x - spend AS DOUBLE) AS profit,
    CASE WHEN clicks > 0 THEN CAST(spend AS DOUBLE) / clicks ELSE 0 END AS cpc,
    CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions * 100 ELSE 0 END AS ctr,
    CASE WHEN revenue_d > 0 THEN CAST(spend AS DOUBLE) / revenue_d * 100 ELSE 0 END AS ad_pct,
    CASE WHEN spend > 0 THEN CAST(0.5 * rev_x - spend AS DOUBLE) / CAST(spend AS DOUBLE) * 100 ELSE 0 END AS roi
  FROM (SELECT *, ebook_revenue + paperback_revenue + kenp_revenue AS rev_x,
               CAST(ebook_revenue + paperback_revenue + kenp_revenue AS DOUBLE) AS revenue_d FROM {src})"""


_DAY_KPIS = f"day_kpis AS ({_kpis('active')})"
_RUN_KPIS = f"run_kpis AS ({_kpis('run_totals')})"

_BENCH = f"""bench AS (
  SELECT genre, subgenre, territory, COUNT(DISTINCT edition_id) AS total_books,
    AVG(CAST(spend AS DOUBLE)) AS avg_spend, AVG(CAST(clicks AS DOUBLE)) AS avg_clicks,
    AVG(CAST(impressions AS DOUBLE)) AS avg_impressions,
    AVG(CASE WHEN clicks > 0 THEN CAST(spend AS DOUBLE) / clicks END) AS avg_cpc,
    AVG(CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions * 100 END) AS avg_ctr,
    AVG(CAST(kenp_revenue AS DOUBLE)) AS avg_kenp_revenue, AVG(CAST(ebook_units AS DOUBLE)) AS avg_ebook_units,
    AVG(CAST(kenp AS DOUBLE)) AS avg_kenp, AVG(CAST(ebook_revenue AS DOUBLE)) AS avg_ebook_revenue,
    AVG(CAST(paperback_revenue AS DOUBLE)) AS avg_paperback_revenue,
    AVG(CAST(ebook_revenue + paperback_revenue + kenp_revenue AS DOUBLE)) AS avg_revenue,
    AVG(CASE WHEN spend > 0 THEN CAST(0.5 * (ebook_revenue + paperback_revenue + kenp_revenue) - spend AS DOUBLE)
             / CAST(spend AS DOUBLE) * 100 END) AS avg_roi
  FROM fact WHERE {VALID_GENRE_SQL} GROUP BY genre, subgenre, territory
)"""

_MATCH = """books AS (SELECT DISTINCT a.title, a.edition_id, a.genre, a.subgenre, t.territory
           FROM active a CROSS JOIN (VALUES ('GB'), ('US')) AS t(territory)),
cand AS (
  SELECT b.title, b.edition_id, b.genre, b.subgenre, b.territory, 1 AS tier_no, x.genre AS bench_genre, x.subgenre AS bench_subgenre,
         x.avg_cpc, x.avg_ctr, x.avg_ebook_revenue, x.avg_kenp_revenue, x.avg_revenue, x.avg_spend, x.avg_roi
  FROM books b JOIN bench x ON x.territory = b.territory AND x.subgenre = b.subgenre
  UNION ALL
  SELECT b.title, b.edition_id, b.genre, b.subgenre, b.territory, 2, x.genre, x.subgenre,
         x.avg_cpc, x.avg_ctr, x.avg_ebook_revenue, x.avg_kenp_revenue, x.avg_revenue, x.avg_spend, x.avg_roi
  FROM books b JOIN bench x ON x.territory = b.territory AND x.genre = b.genre
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title, edition_id, genre, subgenre, territory
                                 ORDER BY tier_no, bench_genre NULLS LAST, bench_subgenre NULLS LAST) AS rn FROM cand
  ) WHERE rn = 1
), matched AS (
  SELECT b.title, b.edition_id, b.genre, b.subgenre, b.territory,
    CASE x.tier_no WHEN 1 THEN 'subgenre' WHEN 2 THEN 'genre' ELSE 'none' END AS tier,
    x.bench_genre, x.bench_subgenre, x.avg_cpc, x.avg_ctr, x.avg_ebook_revenue, x.avg_kenp_revenue, x.avg_revenue, x.avg_spend, x.avg_roi
  FROM books b LEFT JOIN best x ON x.title IS NOT DISTINCT FROM b.title AND x.edition_id IS NOT DISTINCT FROM b.edition_id
    AND x.genre IS NOT DISTINCT FROM b.genre AND x.subgenre IS NOT DISTINCT FROM b.subgenre AND x.territory = b.territory
)"""

_ACTIONS = """actions AS (
  SELECT title, edition_id, genre, subgenre, spending,
    CASE WHEN spending = 2 THEN
           CASE WHEN gb > 0 AND us < 0 THEN 'shift_to_gb' WHEN us > 0 AND gb < 0 THEN 'shift_to_us'
                WHEN gb < 0 AND us < 0 THEN CASE WHEN gb_pct < us_pct THEN 'prioritise_gb' ELSE 'prioritise_us' END
                ELSE 'scale_up' END
         WHEN spending = 1 THEN CASE WHEN only_profit > 0 THEN 'expand' ELSE 'review' END
         ELSE 'monitor' END AS action,
    CASE WHEN spending = 1 THEN only_territory END AS focus
  FROM (
    SELECT title, edition_id, genre, subgenre, COUNT(*) FILTER (WHERE spend > 0) AS spending,
      COALESCE(MAX(profit) FILTER (WHERE territory = 'GB'), 0) AS gb,
      COALESCE(MAX(profit) FILTER (WHERE territory = 'US'), 0) AS us,
      COALESCE(MAX(ad_pct) FILTER (WHERE territory = 'GB'), 999) AS gb_pct,
      COALESCE(MAX(ad_pct) FILTER (WHERE territory = 'US'), 999) AS us_pct,
      MAX(profit) FILTER (WHERE spend > 0) AS only_profit,
      MAX(territory) FILTER (WHERE spend > 0) AS only_territory
    FROM day_kpis GROUP BY title, edition_id, genre, subgenre
  )
)"""

ACTIVE_CAMPAIGNS_SQL = f"WITH {FACT_CTES}, {_ACTIVE} SELECT * FROM active"
CURRENT_RUN_START_SQL = f"WITH {FACT_CTES}, {_RUN_START} SELECT * FROM run_start"
CURRENT_RUN_TOTALS_SQL = f"WITH {FACT_CTES}, {_ACTIVE}, {_RUN_START}, {_RUN_TOTALS} SELECT * FROM run_totals"
CAMPAIGN_KPIS_SQL = f"WITH {FACT_CTES}, {_ACTIVE}, {_DAY_KPIS} SELECT * FROM day_kpis"
GENRE_BENCHMARKS_SQL = f"WITH {FACT_CTES}, {_BENCH} SELECT * FROM bench"
MATCH_BENCHMARK_SQL = f"WITH {FACT_CTES}, {_ACTIVE}, {_BENCH}, {_MATCH} SELECT * FROM matched"
BUDGET_ACTION_SQL = f"WITH {FACT_CTES}, {_ACTIVE}, {_DAY_KPIS}, {_ACTIONS} SELECT * FROM actions"

_SIGNAL_ROWS = """SELECT r.title, r.edition_id, r.territory, m.metric, m.book_value,
    CASE WHEN x.tier = 'none' THEN 0 ELSE m.bench END AS bench_value
  FROM run_kpis r JOIN matched x ON x.title IS NOT DISTINCT FROM r.title AND x.edition_id IS NOT DISTINCT FROM r.edition_id
    AND x.genre IS NOT DISTINCT FROM r.genre AND x.subgenre IS NOT DISTINCT FROM r.subgenre AND x.territory = r.territory
  CROSS JOIN LATERAL (VALUES
    ('cpc', r.cpc, x.avg_cpc), ('ctr', r.ctr, x.avg_ctr), ('roi', r.roi, x.avg_roi),
    ('ebook_revenue', CAST(r.ebook_revenue AS DOUBLE) / r.run_days, x.avg_ebook_revenue),
    ('kenp_revenue', CAST(r.kenp_revenue AS DOUBLE) / r.run_days, x.avg_kenp_revenue),
    ('revenue', r.revenue / r.run_days, x.avg_revenue),
    ('spend', CAST(r.spend AS DOUBLE) / r.run_days, x.avg_spend)) AS m(metric, book_value, bench)
  WHERE r.spend > 0 AND r.territory IN ('GB', 'US')"""

BENCHMARK_SIGNALS_SQL = f"""WITH {FACT_CTES}, {_ACTIVE}, {_RUN_START}, {_RUN_TOTALS}, {_RUN_KPIS}, {_BENCH}, {_MATCH},
sig AS ({_SIGNAL_ROWS})
SELECT title, edition_id, territory, metric, book_value, bench_value,
  CASE WHEN bench_value IS NULL THEN '[=]' WHEN bench_value = 0 THEN '--'
       WHEN d > 15 THEN '[+]' WHEN d < -15 THEN '[-]' ELSE '[=]' END AS signal
FROM (SELECT *, (CASE WHEN metric IN ('cpc', 'spend', 'roi') THEN -1 ELSE 1 END)
                * (book_value - bench_value) / bench_value * 100 AS d FROM sig)"""

CPC_ALERTS_SQL = f"""WITH {FACT_CTES}, {_ACTIVE}, {_DAY_KPIS}, {_BENCH}, {_MATCH}, {_ACTIONS},
pairs AS (SELECT a.title, a.edition_id, a.genre, a.subgenre, t.territory FROM actions a
          CROSS JOIN (VALUES ('GB'), ('US')) AS t(territory) WHERE a.spending = 2)
SELECT * FROM (
  SELECT p.title, p.edition_id, p.genre, p.subgenre, p.territory, COALESCE(k.cpc, 0) AS cpc,
    CASE WHEN m.tier = 'none' THEN 0 ELSE m.avg_cpc END AS bench_cpc, COALESCE(m.tier, 'none') <> 'none' AS matched
  FROM pairs p
  LEFT JOIN day_kpis k ON k.title IS NOT DISTINCT FROM p.title AND k.edition_id IS NOT DISTINCT FROM p.edition_id
    AND k.genre IS NOT DISTINCT FROM p.genre AND k.subgenre IS NOT DISTINCT FROM p.subgenre AND k.territory = p.territory
  LEFT JOIN matched m ON m.title IS NOT DISTINCT FROM p.title AND m.edition_id IS NOT DISTINCT FROM p.edition_id
    AND m.genre IS NOT DISTINCT FROM p.genre AND m.subgenre IS NOT DISTINCT FROM p.subgenre AND m.territory = p.territory
) WHERE cpc > 1.3 * bench_cpc"""

CAMPAIGN_SCORECARD_SQL = f"""WITH {FACT_CTES}, {_ACTIVE}, {_RUN_START}, {_RUN_TOTALS}, {_DAY_KPIS}, {_RUN_KPIS}
SELECT d.title, d.edition_id, d.genre, d.subgenre, d.territory, m.metric,
  COALESCE(m.dv, 0) AS day_value, COALESCE(m.rv, 0) AS run_value, COALESCE(r.run_days, 0) AS run_days,
  CASE WHEN m.metric = 'profit' THEN m.dv >= 0 WHEN m.metric = 'roi' THEN m.dv > 0 END AS positive
FROM day_kpis d LEFT JOIN run_kpis r ON r.title IS NOT DISTINCT FROM d.title AND r.edition_id IS NOT DISTINCT FROM d.edition_id
  AND r.genre IS NOT DISTINCT FROM d.genre AND r.subgenre IS NOT DISTINCT FROM d.subgenre AND r.territory IS NOT DISTINCT FROM d.territory
CROSS JOIN LATERAL (VALUES
  ('spend', CAST(d.spend AS DOUBLE), CAST(r.spend AS DOUBLE)), ('revenue', d.revenue, r.revenue),
  ('pub_rev', d.pub_rev, r.pub_rev), ('profit', d.profit, r.profit), ('roi', d.roi, r.roi), ('ad_pct', d.ad_pct, r.ad_pct),
  ('clicks', CAST(d.clicks AS DOUBLE), CAST(r.clicks AS DOUBLE)), ('cpc', d.cpc, r.cpc), ('ctr', d.ctr, r.ctr),
  ('ebook_units', CAST(d.ebook_units AS DOUBLE), CAST(r.ebook_units AS DOUBLE)), ('kenp', CAST(d.kenp AS DOUBLE), CAST(r.kenp AS DOUBLE))
) AS m(metric, dv, rv)"""
