"""Which audiences pay: sales shared among all ad sets of a book.

The ad-sales table credits a book's daily sales to one of its ad sets, which keeps totals
right but says nothing about audiences. Here the sales are divided by clicks instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.exprs import money
from quire.operators.attribution import BACKFILL_AD_SALES_SQL

AUDIENCE = ["genre", "targeting_type", "targeting", "age_range", "territory"]


def _shared(product: str, revenue: Column) -> Column:
    """A row's part of the day's revenue of its product, by clicks, or equally without any."""
    # Rows without a product have no sales to share; a hash of their own keys keeps them from meeting in one task.
    own = F.concat(F.lit("\u0000"), F.xxhash64("adset_name", *AUDIENCE[1:4]).cast("string"))
    day = Window.partitionBy(F.when(F.col(product) != "", F.col(product)).otherwise(own), "date_start", "territory")
    clicks = F.coalesce("clicks", F.lit(0))
    all_clicks = F.sum(clicks).over(day)
    part = F.when(all_clicks > 0, clicks / all_clicks).otherwise(1 / F.count(F.lit(1)).over(day))
    return F.sum(revenue).over(day).cast("double") * part


def audience_profit(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Spend, revenue and profit of each audience: genre, targeting, age range and territory.

    Revenue over all audiences equals that of ``fact``, and the names of ad sets make no
    difference.
    """
    shared = fact.withColumns(
        {"_ebook": _shared("asin", F.col("ebook_revenue") + F.col("kenp_revenue")), "_paperback": _shared("paperback_isbn", F.col("paperback_revenue"))}
    )
    sums = shared.groupBy(*AUDIENCE).agg(
        money(F.sum("spend")).alias("spend"), F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"), F.sum(F.col("_ebook") + F.col("_paperback")).alias("revenue")
    )
    profit = F.col("revenue") * float(settings.publisher_share) - F.col("spend").cast("double")
    roi = F.when(F.col("spend") > 0, F.col("profit") / F.col("spend").cast("double") * 100.0).otherwise(F.lit(0.0))
    return sums.withColumn("profit", profit).withColumn("roi", roi)


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

AUDIENCE_PROFIT_SQL = f"""WITH fact AS ({BACKFILL_AD_SALES_SQL}),
ebook AS (SELECT asin, date_start, territory, SUM(ebook_revenue + kenp_revenue) AS rev, SUM(COALESCE(clicks, 0)) AS clicks, COUNT(*) AS n FROM fact GROUP BY ALL),
paper AS (SELECT paperback_isbn, date_start, territory, SUM(paperback_revenue) AS rev, SUM(COALESCE(clicks, 0)) AS clicks, COUNT(*) AS n FROM fact GROUP BY ALL),
shared AS (
  SELECT f.*,
    CAST(e.rev AS DOUBLE) * CASE WHEN e.clicks > 0 THEN CAST(COALESCE(f.clicks, 0) AS DOUBLE) / e.clicks ELSE 1.0 / e.n END
    + CAST(p.rev AS DOUBLE) * CASE WHEN p.clicks > 0 THEN CAST(COALESCE(f.clicks, 0) AS DOUBLE) / p.clicks ELSE 1.0 / p.n END AS rev
  FROM fact f JOIN ebook e USING (asin, date_start, territory) JOIN paper p USING (paperback_isbn, date_start, territory)
), sums AS (
  SELECT genre, targeting_type, targeting, age_range, territory, SUM(spend) AS spend, SUM(COALESCE(clicks, 0)) AS clicks, SUM(rev) AS revenue
  FROM shared GROUP BY ALL
)
SELECT *, 0.5 * revenue - CAST(spend AS DOUBLE) AS profit,
  CASE WHEN spend > 0 THEN (0.5 * revenue - CAST(spend AS DOUBLE)) / CAST(spend AS DOUBLE) * 100 ELSE 0 END AS roi
FROM sums"""
