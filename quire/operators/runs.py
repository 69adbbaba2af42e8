"""Advertising runs over the whole ad history: what each brought in while it lasted.

A run is an unbroken sequence of days with ads. ``campaign_history`` repeats the
campaign scorecard's figures for every past day, each beside its run up to then;
``ad_run_lift`` compares a title's revenue during a run with the days before it.

Windows hold the ad days of one book in one territory, so they are bounded by the
calendar, not by the number of ad rows or sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.exprs import money, valid_genre
from quire.operators.attribution import BACKFILL_AD_SALES_SQL, FEEDS_CTE, advertised_rows
from quire.operators.campaigns import BOOK_TERRITORY, null_safe_join


def days_with_run_start(days: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``date_start`` of each key with ``run_start``, the first day of the run it lies in."""
    in_order = Window.partitionBy(*keys).orderBy("date_start")
    before = F.lag("date_start").over(in_order)
    first = F.when(before.isNull() | (F.datediff("date_start", before) > 1), F.col("date_start"))
    marked = days.select(*keys, "date_start").distinct().withColumn("_first", first)
    return marked.select(*keys, "date_start", F.max("_first").over(in_order).alias("run_start"))


def earliest_run_start(days: DataFrame, day: dt.date) -> dt.date | None:
    """First day of the longest run that is still on at ``day``; ``days`` has edition_id, territory and date_start."""
    runs = days_with_run_start(days.where(F.col("date_start") <= F.lit(day)), ["edition_id", "territory"])
    return runs.where(F.col("date_start") == F.lit(day)).agg(F.min("run_start")).first()[0]


def _profit(revenue: Column, spend: Column, settings: Settings) -> Column:
    return revenue * F.lit(settings.publisher_share).cast("decimal(3,2)") - spend


def campaign_history(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each day's campaigns beside their run up to that day.

    One row per day, book and territory with a usable genre. A run goes by edition and
    territory and counts ads of any genre or spend; its figures are those of the book.
    Rows after a day never change that day's.
    """
    revenue = F.col("ebook_revenue") + F.col("paperback_revenue") + F.col("kenp_revenue")
    daily = fact.where(valid_genre("genre")).groupBy(*BOOK_TERRITORY, "date_start").agg(
        money(F.sum("spend")).alias("spend"), F.sum("clicks").alias("clicks"), money(F.sum(revenue)).alias("revenue")
    )
    runs = days_with_run_start(fact, ["edition_id", "territory"])
    rows = null_safe_join(daily, runs, ["edition_id", "territory", "date_start"])
    so_far = Window.partitionBy(*BOOK_TERRITORY, "run_start").orderBy("date_start").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns(
        {
            "run_days": F.count(F.lit(1)).over(so_far),
            "run_spend": money(F.sum("spend").over(so_far)),
            "run_clicks": F.sum("clicks").over(so_far),
            "run_revenue": money(F.sum("revenue").over(so_far)),
        }
    )

    def figures(prefix: str) -> list[Column]:
        spend, clicks, revenue = (F.col(f"{prefix}{c}") for c in ("spend", "clicks", "revenue"))
        profit = _profit(revenue, spend, settings).cast("double")
        roi = F.when(spend > 0, profit / spend.cast("double") * 100.0).otherwise(F.lit(0.0))
        return [spend, clicks, revenue, profit.alias(f"{prefix}profit"), roi.alias(f"{prefix}roi")]

    return rows.select(F.col("date_start").alias("report_day"), *BOOK_TERRITORY, *figures(""), "run_start", "run_days", *figures("run_"))


def ad_run_lift(fact: DataFrame, ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What each run of a title added to its revenue, and the profit on the extra sales.

    A run's days are compared with as many days before it, less those on which the
    title was advertised too. All sales of the title's products count, whether or not
    an ad was credited with them.
    """
    key = ["title", "territory"]
    ads = fact.where((F.col("title") != "") & F.col("territory").isin("GB", "US"))
    advertised = days_with_run_start(ads, key)
    spent = ads.groupBy(*key, "date_start").agg(F.sum("spend").alias("spend"))
    runs = advertised.join(spent, [*key, "date_start"]).groupBy(*key, "run_start").agg(
        F.max("date_start").alias("run_end"), F.count(F.lit(1)).alias("run_days"), money(F.sum("spend")).alias("spend")
    )
    products = ads.select("title", F.inline(F.array(
        F.struct(F.lit("asin").alias("_kind"), F.col("asin").alias("product")), F.struct(F.lit("isbn").alias("_kind"), F.col("paperback_isbn").alias("product"))
    ))).where("product != ''").distinct()
    named = products.select(F.when(F.col("_kind") == "asin", F.col("product")).alias("asin"), F.when(F.col("_kind") == "isbn", F.col("product")).alias("paperback_isbn"))
    sold = advertised_rows(ebook, kenp, paperback, named, settings=settings).join(products, ["_kind", "product"])
    sold = sold.groupBy("title", "territory", F.col("sale_date").alias("day")).agg(F.sum("royalty").alias("revenue"))

    # Every run meets its own days and those before it, so each day is one equal key.
    first = F.expr("run_start - cast(run_days as int)")
    calendar = runs.select("*", F.explode(F.sequence(first, "run_end")).alias("day"))
    busy = advertised.select(*key, F.col("date_start").alias("day"), F.lit(True).alias("_busy"))
    compared = calendar.join(busy, [*key, "day"], "left").join(sold, [*key, "day"], "left")
    own, base = F.col("day") >= F.col("run_start"), F.col("_busy").isNull()
    nothing = F.lit(0).cast("decimal(18,6)")
    sums = compared.groupBy(*key, "run_start", "run_end", "run_days", "spend").agg(
        money(F.coalesce(F.sum(F.when(own, F.col("revenue"))), nothing)).alias("run_revenue"),
        F.count_if(base).alias("base_days"),
        money(F.coalesce(F.sum(F.when(base, F.col("revenue"))), nothing)).alias("base_revenue"),
    )
    # The day before a run is never advertised, so there is always a base day.
    extra = F.col("run_revenue").cast("double") - F.col("run_days") * F.col("base_revenue").cast("double") / F.col("base_days")
    return sums.withColumn("extra_revenue", extra).withColumn(
        "extra_profit", F.col("extra_revenue") * float(settings.publisher_share) - F.col("spend").cast("double")
    )


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

CAMPAIGN_HISTORY_SQL = f"""WITH fact AS ({BACKFILL_AD_SALES_SQL}),
days AS (SELECT DISTINCT edition_id, territory, date_start FROM fact),
runs AS (
  SELECT d.edition_id, d.territory, d.date_start, MAX(s.date_start) AS run_start
  FROM days d JOIN days s ON s.edition_id = d.edition_id AND s.territory = d.territory AND s.date_start <= d.date_start
  WHERE NOT EXISTS (SELECT 1 FROM days p WHERE p.edition_id = s.edition_id AND p.territory = s.territory AND p.date_start = s.date_start - 1)
  GROUP BY ALL
), usable AS (SELECT *, ebook_revenue + paperback_revenue + kenp_revenue AS rev FROM fact WHERE genre IS NOT NULL AND genre <> 'nan'),
day AS (
  SELECT date_start, title, edition_id, genre, subgenre, territory, SUM(spend) AS spend, SUM(clicks) AS clicks, SUM(rev) AS rev
  FROM usable GROUP BY ALL
), run AS (
  SELECT d.date_start, d.title, d.edition_id, d.genre, d.subgenre, d.territory, r.run_start, COUNT(DISTINCT u.date_start) AS run_days,
    SUM(u.spend) AS spend, SUM(u.clicks) AS clicks, SUM(u.rev) AS rev
  FROM day d JOIN runs r ON r.edition_id = d.edition_id AND r.territory = d.territory AND r.date_start = d.date_start
  JOIN usable u ON u.title = d.title AND u.edition_id = d.edition_id AND u.genre = d.genre AND u.subgenre IS NOT DISTINCT FROM d.subgenre
    AND u.territory = d.territory AND u.date_start BETWEEN r.run_start AND d.date_start
  GROUP BY ALL
)
SELECT d.date_start AS report_day, d.title, d.edition_id, d.genre, d.subgenre, d.territory,
  d.spend, d.clicks, d.rev AS revenue, CAST(0.5 * d.rev - d.spend AS DOUBLE) AS profit,
  CASE WHEN d.spend > 0 THEN CAST(0.5 * d.rev - d.spend AS DOUBLE) / CAST(d.spend AS DOUBLE) * 100 ELSE 0 END AS roi,
  r.run_start, r.run_days, r.spend AS run_spend, r.clicks AS run_clicks, r.rev AS run_revenue,
  CAST(0.5 * r.rev - r.spend AS DOUBLE) AS run_profit,
  CASE WHEN r.spend > 0 THEN CAST(0.5 * r.rev - r.spend AS DOUBLE) / CAST(r.spend AS DOUBLE) * 100 ELSE 0 END AS run_roi
FROM day d JOIN run r ON r.date_start = d.date_start AND r.title = d.title AND r.edition_id = d.edition_id AND r.genre = d.genre
  AND r.subgenre IS NOT DISTINCT FROM d.subgenre AND r.territory = d.territory"""

AD_RUN_LIFT_SQL = f"""WITH {FEEDS_CTE}, fact AS ({BACKFILL_AD_SALES_SQL}),
days AS (SELECT title, territory, date_start AS d, SUM(spend) AS spend FROM fact WHERE title <> '' AND territory IN ('GB', 'US') GROUP BY ALL),
island AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY title, territory ORDER BY d) AS INTEGER) AS i FROM days),
runs AS (SELECT title, territory, MIN(d) AS run_start, MAX(d) AS run_end, COUNT(*) AS run_days, SUM(spend) AS spend FROM island GROUP BY title, territory, i),
products AS (
  SELECT DISTINCT title, asin AS product, true AS ebook FROM fact WHERE asin <> ''
  UNION SELECT DISTINCT title, paperback_isbn, false FROM fact WHERE paperback_isbn <> ''
), sold AS (
  SELECT p.title, CASE WHEN f.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory, f.sale_date AS d, SUM(f.royalty) AS revenue
  FROM feeds f JOIN products p ON f.product = p.product AND p.ebook = (f.channel <> 'paperback') GROUP BY ALL
), totals AS (
  SELECT r.*,
    COALESCE((SELECT SUM(revenue) FROM sold s WHERE s.title = r.title AND s.territory = r.territory AND s.d BETWEEN r.run_start AND r.run_end), 0) AS run_revenue,
    r.run_days - (SELECT COUNT(*) FROM days b WHERE b.title = r.title AND b.territory = r.territory
                  AND b.d < r.run_start AND b.d >= r.run_start - CAST(r.run_days AS INTEGER)) AS base_days,
    COALESCE((SELECT SUM(s.revenue) FROM sold s ANTI JOIN days b ON b.title = s.title AND b.territory = s.territory AND b.d = s.d
              WHERE s.title = r.title AND s.territory = r.territory AND s.d < r.run_start AND s.d >= r.run_start - CAST(r.run_days AS INTEGER)), 0) AS base_revenue
  FROM runs r
)
SELECT *, CAST(run_revenue AS DOUBLE) - run_days * CAST(base_revenue AS DOUBLE) / base_days AS extra_revenue,
  0.5 * (CAST(run_revenue AS DOUBLE) - run_days * CAST(base_revenue AS DOUBLE) / base_days) - CAST(spend AS DOUBLE) AS extra_profit
FROM totals"""
