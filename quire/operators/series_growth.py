"""What a series earns beyond each single book: the halo of a new book, and the value of new readers.

Sales are summed per product, day and territory before they meet the books, so a best
seller is a few rows a day there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, EBOOK, KENP, PAPERBACK, Settings
from quire.functions.exprs import money
from quire.operators.attribution import BACKFILL_AD_SALES_SQL, FEEDS_CTE, channel_rows
from quire.operators.series import CHANNEL_OF_FEED, SERIES_EDITIONS_SQL, SERIES_PREFIX

HALO_DAYS = 30
TERRITORIES = ("GB", "US")


def series_launch_halo(series_eds: DataFrame, ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue of a series' earlier books before and from the publication of each new one.

    One row per book with lower-numbered ones whose days before and after publication lie
    within the daily feeds, and per territory. A sale counts once for a new book, however
    many editions of earlier books share its product.
    """
    by_number = Window.partitionBy("series").orderBy("book_number")
    books = series_eds.groupBy("series", "book_number").agg(F.min("pub_date").alias("pub_date"))
    books = books.withColumn("earlier_books", F.row_number().over(by_number).cast("long") - 1)
    first = settings.feeds_since + dt.timedelta(days=HALO_DAYS)
    last = settings.yesterday - dt.timedelta(days=HALO_DAYS - 1)
    new = books.where((F.col("earlier_books") > 0) & F.col("pub_date").between(F.lit(first), F.lit(last)))

    # The lowest book that has a product decides for which new books it is an earlier one.
    asins = series_eds.where("format = 'Ebook'").select("series", "book_number", F.lit("asin").alias("_kind"), F.col("asin").alias("product"))
    isbns = series_eds.where("format = 'POD'").select("series", "book_number", F.lit("isbn").alias("_kind"), F.col("isbn").alias("product"))
    products = asins.unionByName(isbns).where("product IS NOT NULL").groupBy("series", "_kind", "product").agg(F.min("book_number").alias("_from"))
    # Sales on other days than those around a publication in the series go before they are grouped.
    launches = new.groupBy("series").agg(F.collect_set("pub_date").alias("_launches"))
    products = products.join(launches, "series")

    rows = channel_rows(ebook, kenp, paperback, settings).withColumn("_kind", F.when(F.col("channel") == PAPERBACK, F.lit("isbn")).otherwise(F.lit("asin")))
    sums = rows.groupBy("_kind", "product", F.col("sale_date").alias("day"), "territory").agg(F.sum("royalty").alias("royalty"))
    near = F.exists("_launches", lambda d: F.col("day").between(F.date_sub(d, HALO_DAYS), F.date_add(d, HALO_DAYS - 1)))
    sold = sums.join(products, ["_kind", "product"]).where(near).groupBy("series", "_from", "day", "territory").agg(F.sum("royalty").alias("royalty"))

    days = new.select("series", "book_number", "pub_date", F.explode(F.sequence(F.date_sub("pub_date", HALO_DAYS), F.date_add("pub_date", HALO_DAYS - 1))).alias("day"))
    met = days.join(sold, ["series", "day"]).where(F.col("_from") < F.col("book_number"))
    before = F.col("day") < F.col("pub_date")
    sums = met.groupBy("series", "book_number", "territory").agg(
        F.sum(F.when(before, F.col("royalty"))).alias("_before"), F.sum(F.when(~before, F.col("royalty"))).alias("_after")
    )
    grid = new.withColumn("territory", F.explode(F.array(*map(F.lit, TERRITORIES)))).join(sums, ["series", "book_number", "territory"], "left")
    rows = grid.withColumns({f"{c}_revenue": money(F.coalesce(f"_{c}", F.lit(0))) for c in ("before", "after")})
    b, a = (F.col(f"{c}_revenue").cast("double") for c in ("before", "after"))
    return rows.select(
        "series", "book_number", "territory", "pub_date", "earlier_books", "before_revenue", "after_revenue", F.when(b > 0, (a - b) / b * 100.0).alias("change_pct")
    )


def readthrough_ad_return(fact: DataFrame, series_eds: DataFrame, roi: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ads for a series' first book, judged by that book's sales and by what its readers spend later.

    ``roi`` is ``channel_series_roi``: each unit or page of book 1 is worth the series'
    value per reader in that territory and channel. Where there is none, the book's own
    revenue stands.
    """
    first_books = series_eds.where("book_number = 1").select("series", "edition_id").distinct()
    measures = {EBOOK: ("ebook_units", "ebook_revenue"), KENP: ("kenp", "kenp_revenue"), PAPERBACK: ("paperback_units", "paperback_revenue")}
    summed = ["spend", *(c for pair in measures.values() for c in pair)]
    # One row for each edition and territory meets the series.
    ads = fact.where(F.col("territory").isin(*TERRITORIES)).groupBy("edition_id", "territory").agg(*(F.sum(c).alias(c) for c in summed))
    rows = ads.join(first_books, "edition_id").groupBy("series", "territory").agg(*(F.sum(c).alias(c) for c in summed))
    value = roi.groupBy("series", F.col("scope").alias("territory")).agg(
        *(F.max(F.when(F.col("channel") == CHANNEL_OF_FEED[feed], F.col("value_per_reader"))).alias(f"_{feed}") for feed in measures)
    )

    def worth(feed: str) -> Column:
        units, revenue = measures[feed]
        return F.coalesce(F.col(units) * F.col(f"_{feed}"), F.col(revenue).cast("double"))

    direct = money(F.col("ebook_revenue") + F.col("kenp_revenue") + F.col("paperback_revenue"))
    rows = rows.join(value, ["series", "territory"], "left").withColumns({"direct_revenue": direct, "series_revenue": worth(EBOOK) + worth(KENP) + worth(PAPERBACK)})
    share, spend = float(settings.publisher_share), F.col("spend").cast("double")
    return rows.select(
        "series", "territory", money("spend").alias("spend"), "ebook_units", "kenp", "paperback_units", "direct_revenue", "series_revenue",
        (F.col("direct_revenue").cast("double") * share - spend).alias("direct_profit"), (F.col("series_revenue") * share - spend).alias("series_profit"),
    )


# Reference SQL (DuckDB, over views named like the raw tables, report date 2025-01-01) used by the tests.

SERIES_LAUNCH_HALO_SQL = f"""WITH {FEEDS_CTE}, eds AS ({SERIES_EDITIONS_SQL}),
books AS (SELECT series, book_number, MIN(pub_date) AS pub_date FROM eds GROUP BY ALL),
new AS (
  SELECT b.*, t.territory, (SELECT COUNT(*) FROM books o WHERE o.series = b.series AND o.book_number < b.book_number) AS earlier_books
  FROM books b CROSS JOIN (VALUES ('GB'), ('US')) AS t(territory) WHERE b.pub_date BETWEEN DATE '2022-01-31' AND DATE '2024-12-02'
), earlier AS (
  SELECT DISTINCT n.series, n.book_number, n.pub_date, e."format" = 'Ebook' AS ebook, CASE WHEN e."format" = 'Ebook' THEN e.asin ELSE e.isbn END AS product
  FROM new n JOIN eds e ON e.series = n.series AND e.book_number < n.book_number
), sold AS (
  SELECT e.series, e.book_number, CASE WHEN f.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
    SUM(CASE WHEN f.sale_date < e.pub_date THEN f.royalty END) AS b, SUM(CASE WHEN f.sale_date >= e.pub_date THEN f.royalty END) AS a
  FROM earlier e JOIN feeds f ON f.product = e.product AND e.ebook = (f.channel <> 'paperback') AND f.sale_date BETWEEN e.pub_date - 30 AND e.pub_date + 29
  GROUP BY ALL
)
SELECT n.series, n.book_number, n.territory, n.pub_date, n.earlier_books, COALESCE(s.b, 0) AS before_revenue, COALESCE(s.a, 0) AS after_revenue,
  CASE WHEN s.b > 0 THEN CAST(COALESCE(s.a, 0) - s.b AS DOUBLE) / CAST(s.b AS DOUBLE) * 100 END AS change_pct
FROM new n LEFT JOIN sold s USING (series, book_number, territory) WHERE n.earlier_books > 0"""

READTHROUGH_AD_RETURN_SQL = f"""{SERIES_PREFIX}, ads AS (
  SELECT b.series, f.territory, SUM(f.spend) AS spend, SUM(f.ebook_units) AS ebook_units, SUM(f.kenp) AS kenp, SUM(f.paperback_units) AS paperback_units,
    SUM(f.ebook_revenue) AS er, SUM(f.kenp_revenue) AS kr, SUM(f.paperback_revenue) AS pr
  FROM ({BACKFILL_AD_SALES_SQL}) f JOIN (SELECT DISTINCT series, edition_id FROM ({SERIES_EDITIONS_SQL}) WHERE book_number = 1) b USING (edition_id)
  WHERE f.territory IN ('GB', 'US') GROUP BY ALL
), worth AS (
  SELECT a.*, er + kr + pr AS direct_revenue,
    COALESCE((SELECT value_per_reader * a.ebook_units FROM roi r WHERE r.series = a.series AND r.scope = a.territory AND r.channel = 'alc_ebook'), CAST(er AS DOUBLE))
    + COALESCE((SELECT value_per_reader * a.kenp FROM roi r WHERE r.series = a.series AND r.scope = a.territory AND r.channel = 'kenp'), CAST(kr AS DOUBLE))
    + COALESCE((SELECT value_per_reader * a.paperback_units FROM roi r WHERE r.series = a.series AND r.scope = a.territory AND r.channel = 'pod'), CAST(pr AS DOUBLE))
    AS series_revenue
  FROM ads a
)
SELECT series, territory, spend, ebook_units, kenp, paperback_units, direct_revenue, series_revenue,
  0.5 * CAST(direct_revenue AS DOUBLE) - CAST(spend AS DOUBLE) AS direct_profit, 0.5 * series_revenue - CAST(spend AS DOUBLE) AS series_profit
FROM worth"""
