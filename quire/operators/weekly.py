"""Weekly performance report: seven days of ads and sales per advertised book.

The week window is a date-range filter on the fact, which is partitioned by
``date_start`` when stored, so only seven partitions are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.exprs import ratio
from quire.operators.campaigns import FACT_CTES, NINE_SUMS_SQL, sum_measures

WEEK_KEYS = ["title", "edition_id", "territory", "date_start"]
BOOK_KEYS = ["title", "edition_id", "territory"]


def week_window(fact: DataFrame, end: dt.date) -> DataFrame:
    """Nine measures per title, edition, territory and day over ``[end - 6, end]``, any genre."""
    start = end - dt.timedelta(days=6)
    rows = fact.where(F.col("date_start").between(F.lit(start), F.lit(end)))
    return rows.groupBy(*WEEK_KEYS).agg(*sum_measures())


def _revenue_dec():
    return F.col("ebook_revenue") + F.col("paperback_revenue") + F.col("kenp_revenue")


def weekly_daily_kpis(window: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily CPC, CTR, units, pages, revenue, publisher revenue and profit; missing days stay missing."""
    share = F.lit(settings.publisher_share).cast("decimal(3,2)")
    rev = _revenue_dec()
    return window.select(
        *WEEK_KEYS,
        F.col("spend").cast("double").alias("spend"),
        "clicks",
        "impressions",
        ratio("spend", "clicks", positive_only=False).alias("cpc"),
        (ratio("clicks", "impressions", positive_only=False) * 100.0).alias("ctr"),
        "ebook_units",
        "paperback_units",
        "kenp",
        rev.cast("double").alias("revenue"),
        (rev * share).cast("double").alias("pub_rev"),
        (rev * share - F.col("spend")).cast("double").alias("profit"),
    )


def weekly_totals(window: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Week totals per book and territory with at least two active days.

    CPC and CTR are ratios of the week's sums, not means of daily ratios.
    """
    share = F.lit(settings.publisher_share).cast("decimal(3,2)")
    agg = window.groupBy(*BOOK_KEYS).agg(
        F.countDistinct("date_start").alias("days"),
        F.min("date_start").alias("first_day"),
        F.max("date_start").alias("last_day"),
        F.sum("spend").alias("_spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("ebook_units").alias("ebook_units"),
        F.sum("paperback_units").alias("paperback_units"),
        F.sum("kenp").alias("kenp"),
        F.sum(_revenue_dec()).alias("_revenue"),
    )
    return agg.where(F.col("days") >= 2).select(
        *BOOK_KEYS,
        "days",
        "first_day",
        "last_day",
        F.col("_spend").cast("double").alias("spend"),
        "clicks",
        "impressions",
        "ebook_units",
        "paperback_units",
        "kenp",
        F.col("_revenue").cast("double").alias("revenue"),
        ratio("_spend", "clicks", positive_only=False).alias("avg_cpc"),
        (ratio("clicks", "impressions", positive_only=False) * 100.0).alias("avg_ctr"),
        (F.col("_revenue") * share).cast("double").alias("publisher_rev"),
        (F.col("_revenue") * share - F.col("_spend")).cast("double").alias("gross_profit"),
    )


def lookback_days(as_of: dt.date) -> list[dt.date]:
    """Days whose spend makes an edition recently active for a report on ``as_of``.

    Tuesday to Friday look at yesterday, Monday at Friday to Sunday, and
    weekends at nothing.
    """
    wd = as_of.weekday()
    if wd >= 5:
        return []
    if wd == 0:
        return [as_of - dt.timedelta(days=k) for k in (3, 2, 1)]
    return [as_of - dt.timedelta(days=1)]


def recently_active_editions(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct non-null edition ids with spend above 0 in the lookback."""
    days = lookback_days(as_of)
    if not days:
        return fact.where(F.lit(False)).select("edition_id")
    return (
        fact.where(F.col("date_start").isin(*[F.lit(d) for d in days]) & (F.col("spend") > 0) & F.col("edition_id").isNotNull())
        .select("edition_id")
        .distinct()
    )


def weekly_report(fact: DataFrame, as_of: dt.date, end: dt.date | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Week totals of recently active editions (exact id match), one row per title and territory.

    The active editions are semi-joined before the week is aggregated.
    """
    end = end or as_of - dt.timedelta(days=1)
    active = recently_active_editions(fact, as_of)
    rows = fact.join(active, "edition_id", "left_semi")
    return weekly_totals(week_window(rows, end), settings)


# Reference SQL (DuckDB, report date 2025-01-01, so the week is 2024-12-25 to 2024-12-31) used by the tests.

_WEEK = """week AS (
  SELECT title, edition_id, territory, date_start, {sums}
  FROM fact WHERE date_start BETWEEN DATE '2024-12-25' AND DATE '2024-12-31'
  GROUP BY title, edition_id, territory, date_start
)""".replace("{sums}", NINE_SUMS_SQL)

WEEK_WINDOW_SQL = f"WITH {FACT_CTES}, {_WEEK} SELECT * FROM week"
WEEKLY_DAILY_KPIS_SQL = f"""WITH {FACT_CTES}, {_WEEK}
SELECT title, edition_id, territory, date_start, CAST(spend AS DOUBLE) AS spend, clicks, impressions,
  CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / clicks ELSE 0 END AS cpc,
  CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions * 100 ELSE 0 END AS ctr,
  ebook_units, paperback_units, kenp, CAST(ebook_revenue + paperback_revenue + kenp_revenue AS DOUBLE) AS revenue,
  CAST(0.5 * (ebook_revenue + paperback_revenue + kenp_revenue) AS DOUBLE) AS pub_rev,
  CAST(0.5 * (ebook_revenue + paperback_revenue + kenp_revenue) - spend AS DOUBLE) AS profit
FROM week"""

_TOTALS = """totals AS (
  SELECT title, edition_id, territory, days, first_day, last_day, CAST(s AS DOUBLE) AS spend, clicks, impressions,
    ebook_units, paperback_units, kenp, CAST(rv AS DOUBLE) AS revenue,
    CASE WHEN clicks <> 0 THEN CAST(s AS DOUBLE) / clicks ELSE 0 END AS avg_cpc,
    CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions * 100 ELSE 0 END AS avg_ctr,
    CAST(0.5 * rv AS DOUBLE) AS publisher_rev, CAST(0.5 * rv - s AS DOUBLE) AS gross_profit
  FROM (
    SELECT title, edition_id, territory, COUNT(DISTINCT date_start) AS days, MIN(date_start) AS first_day, MAX(date_start) AS last_day,
      SUM(spend) AS s, CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions,
      CAST(SUM(ebook_units) AS BIGINT) AS ebook_units, CAST(SUM(paperback_units) AS BIGINT) AS paperback_units,
      CAST(SUM(kenp) AS BIGINT) AS kenp, SUM(ebook_revenue + paperback_revenue + kenp_revenue) AS rv
    FROM week GROUP BY title, edition_id, territory
  ) WHERE days >= 2
)"""

WEEKLY_TOTALS_SQL = f"WITH {FACT_CTES}, {_WEEK}, {_TOTALS} SELECT * FROM totals"
RECENTLY_ACTIVE_EDITIONS_SQL = f"""WITH {FACT_CTES}
SELECT DISTINCT edition_id FROM fact WHERE date_start = DATE '2024-12-31' AND spend > 0 AND edition_id IS NOT NULL"""
WEEKLY_REPORT_SQL = f"""WITH {FACT_CTES}, {_WEEK}, {_TOTALS}
SELECT * FROM totals WHERE edition_id IN (
  SELECT edition_id FROM fact WHERE date_start = DATE '2024-12-31' AND spend > 0 AND edition_id IS NOT NULL)"""
