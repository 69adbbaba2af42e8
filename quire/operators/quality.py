"""Validation and loading of the raw feeds, and data-quality audits.

Feeds arrive as delivered: exact repeats, refunds, late rows, unknown
products and hand-typed ids. These operators collapse exact repeats into one
row with a ``copies`` count (a map-side combined aggregate over every column),
tag each row with the first rule it fails, and let the jobs split usable rows
from rejects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.config import DEFAULT, EBOOK, KENP, PAPERBACK, Settings
from quire.functions.exprs import first_number, money, parse_whole_number, territory_of
from quire.operators.attribution import BACKFILL_AD_SALES_SQL, FEEDS_CTE, title_products


def _distinct_with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in reversed(rules):
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def ingest_ad_rows(ad_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct ad rows with their copy count, parsed edition id and reject reason (NULL if loadable).

    Rules, first failure wins: territory missing or mixed; edition id not a
    whole number; ad set name missing; negative spend, clicks or impressions.
    """
    rows = _distinct_with_copies(ad_rows).withColumnRenamed("edition_id", "raw_edition_id")
    rows = rows.withColumn("edition_id", parse_whole_number("raw_edition_id"))
    t = F.col("territory")
    reason = _first_failure(
        [
            ("territory", t.isNull() | t.isin(*settings.excluded_territories)),
            ("edition_id", F.col("edition_id").isNull()),
            ("adset_name", F.col("adset_name").isNull()),
            ("negative", (F.col("spend") < 0) | (F.col("clicks") < 0) | (F.col("impressions") < 0)),
        ]
    )
    return rows.select(
        "adset_name", "raw_edition_id", "edition_id", "territory", "targeting_type", "targeting", "age_range",
        "date_start", "spend", "clicks", "cpc", "ctr", "impressions", "loaded_at", "copies", reason.alias("reason"),
    )


def _sales_feed(df: DataFrame, channel: str, product: Column, date_col: str, units_col: str) -> DataFrame:
    return df.select(
        F.lit(channel).alias("channel"),
        product.alias("product"),
        F.col(date_col).alias("sale_date"),
        "marketplace",
        F.col(units_col).alias("units"),
        F.col("royalty_gbp").alias("royalty"),
        "loaded_at",
    )


def sales_feeds(ebook: DataFrame, kenp: DataFrame, paperback: DataFrame) -> DataFrame:
    """The three daily feeds in one long shape, products as text."""
    return (
        _sales_feed(ebook, EBOOK, F.col("asin"), "royalty_date", "net_units_sold")
        .unionByName(_sales_feed(kenp, KENP, F.col("asin"), "read_date", "kenp"))
        .unionByName(_sales_feed(paperback, PAPERBACK, F.col("isbn").cast("string"), "royalty_date", "net_units_sold"))
    )


def ingest_daily_sales(ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per distinct feed row with copies, territory and reject reason.

    A row is rejected for a missing royalty, or for negative page counts.
    """
    rows = _distinct_with_copies(sales_feeds(ebook, kenp, paperback))
    reason = _first_failure(
        [
            ("royalty", F.col("royalty").isNull()),
            ("negative_pages", (F.col("channel") == KENP) & (F.col("units") < 0)),
        ]
    )
    return rows.select(
        "channel", "product", "sale_date", "marketplace", territory_of("marketplace", settings).alias("territory"),
        "units", "royalty", "loaded_at", "copies", reason.alias("reason"),
    )


def ingest_monthly_royalties(monthly: DataFrame, editions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct monthly rows with copies, normalised month, plan and edition checks."""
    rows = _distinct_with_copies(monthly)
    known = editions.select("edition_id").where(F.col("edition_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "edition_id", "left")
    month = F.trunc("sale_month", "month")
    plans = [*settings.unit_plans, settings.kenp_plan]
    return rows.select(
        "edition_id", "sale_month", month.alias("month"), (F.col("sale_month") != month).alias("day_shifted"),
        "marketplace", territory_of("marketplace", settings).alias("territory"), "payout_plan",
        F.coalesce(F.col("payout_plan").isin(*plans), F.lit(False)).alias("known_plan"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_edition"),
        "net_units_sold", "gbp_revenue", "ku_books_read", "copies",
    )


def ingest_editions(editions: DataFrame) -> DataFrame:
    """A clean catalogue: one row per edition id with parsed book number, routing and title products.

    Of several rows for an id, the one with the greatest (route_channel, title,
    editor_id), nulls lowest, wins; the remaining columns break exact ties.
    """
    cols = [c for c in editions.columns if c not in ("edition_id", "route_channel", "title", "editor_id")]
    best = F.max(F.struct("route_channel", "title", "editor_id", *cols)).alias("_w")
    per_id = editions.groupBy("edition_id").agg(best, F.count(F.lit(1)).alias("versions"))
    flat = per_id.select("edition_id", "_w.*", "versions")
    products = title_products(editions).withColumnRenamed("asin", "title_asin").withColumnRenamed("paperback_isbn", "title_isbn")
    flat = flat.join(products, "title", "left")
    channel = F.regexp_replace(F.col("route_channel"), "^#", "")
    return flat.select(
        "edition_id", "title", "format", "asin", "isbn",
        F.when(F.col("genre") != "nan", F.col("genre")).alias("genre"),
        "subgenre", "author", "pub_date", "series", "series_no", first_number("series_no").alias("book_number"),
        "word_count", F.when(channel != "", channel).alias("channel"), "editor_id", "title_asin", "title_isbn", "versions",
    )


def sales_feed_audit(ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, editions: DataFrame) -> DataFrame:
    """Daily data-quality counts per feed: repeats, refunds, free copies, unknown products, late, odd marketplaces.

    A marketplace is odd when NULL or not one of the values holding at least 1%
    of its feed's rows; at most 100 values can qualify, so that list is broadcast.
    """
    rows = _distinct_with_copies(sales_feeds(ebook, kenp, paperback))
    asins = editions.select(F.col("asin").alias("_p")).where(F.col("_p").isNotNull())
    isbns = editions.select(F.col("isbn").alias("_p")).where(F.col("_p").isNotNull())
    known = (
        asins.select(F.lit(EBOOK).alias("_c"), "_p").unionByName(asins.select(F.lit(KENP).alias("_c"), "_p"))
        .unionByName(isbns.select(F.lit(PAPERBACK).alias("_c"), "_p"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    rows = rows.join(known, (rows["channel"] == known["_c"]) & (rows["product"] == known["_p"]), "left").drop("_c", "_p")
    by_market = rows.groupBy("channel", "marketplace").agg(F.sum("copies").alias("_m"))
    feed_total = rows.groupBy("channel").agg(F.sum("copies").alias("_t"))
    common = (
        by_market.join(F.broadcast(feed_total), "channel")
        .where((F.col("marketplace").isNotNull()) & (F.col("_m") * 100 >= F.col("_t")))
        .select(F.col("channel").alias("_ch"), F.col("marketplace").alias("_mk"), F.lit(True).alias("_common"))
    )
    rows = rows.join(
        F.broadcast(common), (F.col("channel") == F.col("_ch")) & (F.col("marketplace") == F.col("_mk")), "left"
    ).drop("_ch", "_mk")
    late_cutoff = F.date_add(F.col("sale_date"), 2).cast("timestamp_ntz")
    c = F.col("copies")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), c).otherwise(0)).cast("long")

    return rows.groupBy(F.col("channel").alias("feed"), "sale_date").agg(
        F.sum(c).cast("long").alias("rows"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("repeats"),
        count_if(F.col("units") < 0).alias("refunds"),
        count_if(F.col("royalty") == 0).alias("free"),
        count_if(F.col("_known").isNull()).alias("unknown_product"),
        count_if(F.col("loaded_at") >= late_cutoff).alias("late"),
        count_if(F.col("_common").isNull()).alias("odd_marketplace"),
    )


def late_sales_restatement(fact: DataFrame, ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ad-sales days whose attributed sales change because sales arrived after the day was attributed.

    A day D is attributed at 00:00 on D + 2; a sales row for D loaded then or
    later, whose product and territory match an ad-sales row on D, is late.
    """
    a_keys = fact.where(F.col("asin") != "").select(F.col("asin").alias("product"), F.col("date_start").alias("sale_date"), "territory").distinct()
    p_keys = fact.where(F.col("paperback_isbn") != "").select(
        F.col("paperback_isbn").alias("product"), F.col("date_start").alias("sale_date"), "territory"
    ).distinct()
    feeds = sales_feeds(ebook, kenp, paperback).withColumn("territory", territory_of("marketplace", settings))
    late = feeds.where(F.col("loaded_at") >= F.date_add(F.col("sale_date"), 2).cast("timestamp_ntz"))
    ak = late.where(F.col("channel").isin(EBOOK, KENP)).join(a_keys, ["product", "sale_date", "territory"], "left_semi")
    pk = late.where(F.col("channel") == PAPERBACK).join(p_keys, ["product", "sale_date", "territory"], "left_semi")
    matched = ak.unionByName(pk)

    def total(channel: str) -> Column:
        return F.sum(F.when(F.col("channel") == channel, F.coalesce(F.col("units"), F.lit(0))).otherwise(0)).cast("long")

    return matched.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        total(EBOOK).alias("ebook_units_delta"),
        total(KENP).alias("kenp_delta"),
        total(PAPERBACK).alias("paperback_units_delta"),
        F.sum(F.coalesce(F.col("royalty"), F.lit(0))).cast("decimal(18,6)").alias("revenue_delta"),
    )


def royalty_reconciliation(
    editions: DataFrame, ebook_daily: DataFrame, kenp_daily: DataFrame, paperback_daily: DataFrame,
    monthly_royalties: DataFrame, settings: Settings = DEFAULT,
) -> DataFrame:
    """Revenue per product, month and territory in the daily feeds beside the monthly report.

    A monthly row counts for every product of its edition; one without any product
    is kept as ``unlinked``. A side without rows is NULL.
    """

    def month(c: str) -> Column:
        return F.trunc(F.col(c).cast("date"), "month").alias("sale_month")

    keys = ["channel", "product", "sale_month", "territory"]
    territory = territory_of("marketplace", settings).alias("territory")
    feeds = [(ebook_daily, EBOOK, "asin", "royalty_date"), (kenp_daily, KENP, "asin", "read_date"), (paperback_daily, PAPERBACK, "isbn", "royalty_date")]
    sides = [
        feed.select(F.lit(channel).alias("channel"), F.col(product).cast("string").alias("product"), month(day), territory, F.coalesce("royalty_gbp", F.lit(0)).alias("_daily"))
        for feed, channel, product, day in feeds
    ]
    is_kenp = F.coalesce(F.col("payout_plan") == settings.kenp_plan, F.lit(False)).alias("_kenp")
    # Summed per edition first, so that the join with products moves few rows.
    report = monthly_royalties.groupBy("edition_id", month("sale_month"), territory, is_kenp).agg(F.sum(F.coalesce("gbp_revenue", F.lit(0))).alias("_monthly"))
    product = F.when(F.col("format") == "Ebook", F.col("asin")).when(F.col("format") == "POD", F.col("isbn").cast("string"))
    products = editions.select("edition_id", "format", product.alias("product")).where("product IS NOT NULL").distinct()
    channel = F.when(F.col("product").isNull(), "unlinked").when(F.col("format") == "POD", PAPERBACK).when(F.col("_kenp"), KENP).otherwise(EBOOK)
    sides.append(report.join(products, "edition_id", "left").select(channel.alias("channel"), "product", "sale_month", "territory", "_monthly"))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    summed = both.groupBy(*keys).agg(money(F.sum("_daily")).alias("daily_revenue"), money(F.sum("_monthly")).alias("monthly_revenue"))
    return summed.withColumn("difference", money(F.coalesce("monthly_revenue", F.lit(0)) - F.coalesce("daily_revenue", F.lit(0))))


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

SALES_FEED_AUDIT_SQL = """
WITH f AS (
  SELECT 'ebook' AS feed, asin AS product, royalty_date AS sale_date, marketplace, net_units_sold AS units,
         royalty_gbp AS royalty, loaded_at FROM ebook_daily
  UNION ALL SELECT 'kenp', asin, read_date, marketplace, kenp, royalty_gbp, loaded_at FROM kenp_daily
  UNION ALL SELECT 'paperback', CAST(isbn AS VARCHAR), royalty_date, marketplace, net_units_sold, royalty_gbp, loaded_at
  FROM paperback_daily
), common AS (
  SELECT feed, marketplace FROM (
    SELECT feed, marketplace, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY feed) AS t FROM f GROUP BY feed, marketplace
  ) WHERE marketplace IS NOT NULL AND n * 100 >= t
), known AS (
  SELECT 'ebook' AS feed, asin AS product FROM editions WHERE asin IS NOT NULL
  UNION SELECT 'kenp', asin FROM editions WHERE asin IS NOT NULL
  UNION SELECT 'paperback', isbn FROM editions WHERE isbn IS NOT NULL
), d AS (SELECT feed, sale_date, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM f) GROUP BY ALL)
SELECT f.feed, f.sale_date, COUNT(*) AS rows, COUNT(*) - MAX(d.distinct_rows) AS repeats,
  COUNT(*) FILTER (WHERE f.units < 0) AS refunds,
  COUNT(*) FILTER (WHERE f.royalty = 0) AS free,
  COUNT(*) FILTER (WHERE k.product IS NULL) AS unknown_product,
  COUNT(*) FILTER (WHERE f.loaded_at >= CAST(f.sale_date + 2 AS TIMESTAMP)) AS late,
  COUNT(*) FILTER (WHERE c.marketplace IS NULL) AS odd_marketplace
FROM f
LEFT JOIN known k ON k.feed = f.feed AND k.product = f.product
LEFT JOIN common c ON c.feed = f.feed AND c.marketplace = f.marketplace
JOIN d ON d.feed = f.feed AND d.sale_date = f.sale_date
GROUP BY f.feed, f.sale_date
"""

_PARSED = "TRY_CAST(regexp_extract(replace(edition_id, ',', ''), '^\\s*([+-]?\\d+)(\\.0*)?\\s*$', 1) AS DECIMAL(38,6))"

INGEST_AD_ROWS_SQL = f"""
SELECT adset_name, edition_id AS raw_edition_id, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS edition_id,
  territory, targeting_type, targeting, age_range, date_start, spend, clicks, cpc, ctr, impressions, loaded_at, copies,
  CASE WHEN territory IS NULL OR territory IN ('USGB', 'GBUS') THEN 'territory'
       WHEN d IS NULL OR d <> floor(d) THEN 'edition_id'
       WHEN adset_name IS NULL THEN 'adset_name'
       WHEN spend < 0 OR clicks < 0 OR impressions < 0 THEN 'negative' END AS reason
FROM (SELECT *, {_PARSED} AS d FROM (SELECT *, COUNT(*) AS copies FROM ad_rows GROUP BY ALL))
"""


INGEST_DAILY_SALES_SQL = f"""WITH {FEEDS_CTE}
SELECT channel, product, sale_date, marketplace, CASE WHEN marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
  units, royalty, loaded_at, copies,
  CASE WHEN royalty IS NULL THEN 'royalty' WHEN channel = 'kenp' AND units < 0 THEN 'negative_pages' END AS reason
FROM (SELECT *, COUNT(*) AS copies FROM feeds GROUP BY ALL)
"""

INGEST_MONTHLY_ROYALTIES_SQL = """
SELECT m.edition_id, m.sale_month, CAST(date_trunc('month', m.sale_month) AS DATE) AS month,
  m.sale_month <> CAST(date_trunc('month', m.sale_month) AS DATE) AS day_shifted, m.marketplace,
  CASE WHEN m.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory, m.payout_plan,
  COALESCE(m.payout_plan IN ('Standard', 'Pre Order', 'Kindle Edition Normalized Pages (KENP)'), FALSE) AS known_plan,
  m.edition_id IN (SELECT edition_id FROM editions) AS known_edition,
  m.net_units_sold, m.gbp_revenue, m.ku_books_read, m.copies
FROM (SELECT *, COUNT(*) AS copies FROM monthly_royalties GROUP BY ALL) m
"""

INGEST_EDITIONS_SQL = r"""
WITH ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY edition_id) AS versions,
    row_number() OVER (PARTITION BY edition_id ORDER BY route_channel DESC NULLS LAST, title DESC NULLS LAST,
      editor_id DESC NULLS LAST, "format" DESC NULLS LAST, asin DESC NULLS LAST, isbn DESC NULLS LAST, genre DESC NULLS LAST,
      subgenre DESC NULLS LAST, author DESC NULLS LAST, pub_date DESC NULLS LAST, series DESC NULLS LAST,
      series_no DESC NULLS LAST, word_count DESC NULLS LAST) AS rn
  FROM editions
), titles AS (
  SELECT title, MIN(CASE WHEN "format" = 'Ebook' THEN asin END) AS title_asin,
         MIN(CASE WHEN "format" = 'POD' THEN isbn END) AS title_isbn
  FROM editions WHERE title IS NOT NULL GROUP BY title
)
SELECT r.edition_id, r.title, r."format", r.asin, r.isbn, CASE WHEN r.genre <> 'nan' THEN r.genre END AS genre, r.subgenre, r.author,
  r.pub_date, r.series, r.series_no, CAST(NULLIF(regexp_extract(r.series_no, '(\d+)', 1), '') AS BIGINT) AS book_number, r.word_count,
  NULLIF(regexp_replace(r.route_channel, '^#', ''), '') AS channel, r.editor_id, t.title_asin, t.title_isbn, r.versions
FROM ranked r LEFT JOIN titles t ON t.title = r.title
WHERE r.rn = 1
"""

LATE_SALES_RESTATEMENT_SQL = f"""WITH {FEEDS_CTE}, fact AS ({BACKFILL_AD_SALES_SQL}),
late AS (
  SELECT *, CASE WHEN marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory FROM feeds
  WHERE loaded_at >= CAST(sale_date + 2 AS TIMESTAMP)
), matched AS (
  SELECT * FROM late l WHERE
    (l.channel IN ('ebook', 'kenp') AND EXISTS (SELECT 1 FROM fact f WHERE f.asin <> '' AND f.asin = l.product
       AND f.date_start = l.sale_date AND f.territory = l.territory))
    OR (l.channel = 'paperback' AND EXISTS (SELECT 1 FROM fact f WHERE f.paperback_isbn <> '' AND f.paperback_isbn = l.product
       AND f.date_start = l.sale_date AND f.territory = l.territory))
)
SELECT sale_date, COUNT(*) AS late_rows,
  CAST(SUM(CASE WHEN channel = 'ebook' THEN COALESCE(units, 0) ELSE 0 END) AS BIGINT) AS ebook_units_delta,
  CAST(SUM(CASE WHEN channel = 'kenp' THEN COALESCE(units, 0) ELSE 0 END) AS BIGINT) AS kenp_delta,
  CAST(SUM(CASE WHEN channel = 'paperback' THEN COALESCE(units, 0) ELSE 0 END) AS BIGINT) AS paperback_units_delta,
  CAST(SUM(COALESCE(royalty, 0)) AS DECIMAL(18,6)) AS revenue_delta
FROM matched GROUP BY sale_date
"""

ROYALTY_RECONCILIATION_SQL = """
WITH daily AS (
  SELECT 'ebook' AS channel, asin AS product, royalty_date AS d, marketplace, royalty_gbp FROM ebook_daily
  UNION ALL SELECT 'kenp', asin, read_date, marketplace, royalty_gbp FROM kenp_daily
  UNION ALL SELECT 'paperback', CAST(isbn AS VARCHAR), royalty_date, marketplace, royalty_gbp FROM paperback_daily
), products AS (
  SELECT DISTINCT edition_id, "format" AS f, CASE WHEN "format" = 'Ebook' THEN asin ELSE CAST(isbn AS VARCHAR) END AS product
  FROM editions WHERE ("format" = 'Ebook' AND asin IS NOT NULL) OR ("format" = 'POD' AND isbn IS NOT NULL)
), linked AS (
  SELECT CASE WHEN p.product IS NULL THEN 'unlinked' WHEN p.f = 'POD' THEN 'paperback'
              WHEN m.payout_plan = 'Kindle Edition Normalized Pages (KENP)' THEN 'kenp' ELSE 'ebook' END AS channel,
         p.product, m.sale_month AS d, m.marketplace, m.gbp_revenue
  FROM monthly_royalties m LEFT JOIN products p USING (edition_id)
), a AS (
  SELECT channel, product, CAST(date_trunc('month', d) AS DATE) AS sale_month,
         CASE WHEN marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory, SUM(COALESCE(royalty_gbp, 0)) AS r
  FROM daily GROUP BY ALL
), b AS (
  SELECT channel, product, CAST(date_trunc('month', d) AS DATE) AS sale_month,
         CASE WHEN marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory, SUM(COALESCE(gbp_revenue, 0)) AS r
  FROM linked GROUP BY ALL
)
SELECT COALESCE(a.channel, b.channel) AS channel, COALESCE(a.product, b.product) AS product,
       COALESCE(a.sale_month, b.sale_month) AS sale_month, COALESCE(a.territory, b.territory) AS territory,
       CAST(a.r AS DECIMAL(18,6)) AS daily_revenue, CAST(b.r AS DECIMAL(18,6)) AS monthly_revenue,
       CAST(COALESCE(b.r, 0) - COALESCE(a.r, 0) AS DECIMAL(18,6)) AS difference
FROM a FULL JOIN b ON a.channel = b.channel AND a.product = b.product AND a.sale_month = b.sale_month AND a.territory = b.territory
"""
