"""Ad-to-sales attribution: what each ad set spent on a day and what its book sold.

The pipeline is one lazy plan:

    ad rows -> adset_daily -> parse ids -> resolve_identifiers (by title)
            -> attach same-day ebook, page-read and paperback sales
            -> credit each day's sales to one ad set -> conform to the fact

Sales are aggregated to product x day x territory before they meet the ads, so
a best-selling ASIN with a tenth of all rows becomes a few rows per day before
any join shuffles it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, EBOOK, KENP, PAPERBACK, Settings
from quire.functions.exprs import mean, money, parse_whole_number, territory_of
from quire.sources.catalog import date_range_filter
from quire.sources.schemas import AD_SALES

ADSET_KEYS = ["adset_name", "raw_edition_id", "territory", "targeting_type", "targeting", "age_range", "date_start"]


def attributable(ad_rows: DataFrame, settings: Settings = DEFAULT) -> Column:
    """Ad rows with a single known territory; mixed and missing ones are dropped."""
    t = F.col("territory")
    return t.isNotNull() & ~t.isin(*settings.excluded_territories)


def adset_daily(
    ad_rows: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Daily totals per ad set, raw edition id text, territory and targeting.

    Spend, clicks and impressions are summed; CPC and CTR are plain means of the
    non-null row values. Exact repeats all count. The raw id text is a key, so
    ``1,153`` and ``1153`` stay apart until the ids are parsed.
    """
    rows = ad_rows
    if start is not None or end is not None:
        rows = rows.where(date_range_filter(rows, "date_start", start, end))
    rows = rows.where(attributable(rows, settings))
    return (
        rows.withColumnRenamed("edition_id", "raw_edition_id")
        .withColumn("date_start", F.to_date("date_start"))
        .groupBy(*ADSET_KEYS)
        .agg(
            money(F.sum("spend")).alias("spend"),
            F.sum("clicks").alias("clicks"),
            mean("cpc").alias("cpc"),
            mean("ctr").alias("ctr"),
            F.sum("impressions").alias("impressions"),
        )
        .select(*ADSET_KEYS[:6], "date_start", "spend", "clicks", "cpc", "ctr", "impressions")
    )


def clean_edition_ids(adsets: DataFrame) -> DataFrame:
    """Adds the parsed ``edition_id``; the raw text is kept for ordering."""
    return adsets.withColumn("edition_id", parse_whole_number("raw_edition_id"))


def title_products(editions: DataFrame) -> DataFrame:
    """Per exact title: the lowest ebook ASIN and the lowest paperback ISBN.

    Formats of one work share no key, only the title text, so unrelated books
    with the same title share products.
    """
    return (
        editions.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min(F.when(F.col("format") == "Ebook", F.col("asin"))).alias("asin"),
            F.min(F.when(F.col("format") == "POD", F.col("isbn"))).alias("paperback_isbn"),
        )
    )


def wanted_edition_ids(ad_rows: DataFrame) -> DataFrame:
    """Distinct parsed edition ids named by ad rows."""
    return (
        ad_rows.select(parse_whole_number("edition_id").alias("edition_id"))
        .where(F.col("edition_id").isNotNull())
        .distinct()
    )


def ad_days(ad_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The distinct edition_id, territory and date_start of the fact, from the ad rows alone."""
    rows = ad_rows.where(attributable(ad_rows, settings))
    return rows.select(parse_whole_number("edition_id").alias("edition_id"), "territory", F.to_date("date_start").alias("date_start")).distinct()


def resolve_identifiers(editions: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each wanted edition id and each of its titles: products, genre and routing.

    ``wanted`` has an ``edition_id`` column. Ids absent from the catalogue give no row.
    """
    by_title = (
        editions.join(wanted.select("edition_id").distinct(), "edition_id", "left_semi")
        .groupBy("edition_id", "title")
        .agg(
            F.min("genre").alias("genre"),
            F.min("subgenre").alias("subgenre"),
            F.min("route_channel").alias("route_channel"),
        )
    )
    products = title_products(editions)
    return by_title.join(products, "title", "left").select(
        "edition_id", "title", "asin", "paperback_isbn", "genre", "subgenre", "route_channel"
    )


def _feed(
    df: DataFrame, channel: str, product: Column, date_col: str, units_col: str, settings: Settings
) -> DataFrame:
    return df.select(
        F.lit(channel).alias("channel"),
        product.alias("product"),
        F.col(date_col).alias("sale_date"),
        territory_of("marketplace", settings).alias("territory"),
        F.col(units_col).alias("units"),
        F.col("royalty_gbp").alias("royalty"),
    )


def channel_rows(
    ebook: DataFrame | None,
    kenp: DataFrame | None,
    paperback: DataFrame | None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The three daily feeds as one long table: channel, product, sale_date, territory, units, royalty."""
    parts = []
    if ebook is not None:
        parts.append(_feed(ebook, EBOOK, F.col("asin"), "royalty_date", "net_units_sold", settings))
    if kenp is not None:
        parts.append(_feed(kenp, KENP, F.col("asin"), "read_date", "kenp", settings))
    if paperback is not None:
        parts.append(_feed(paperback, PAPERBACK, F.col("isbn").cast("string"), "royalty_date", "net_units_sold", settings))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _restrict_days(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is None and end is None:
        return df
    return df.where(date_range_filter(df, column, start, end))


def product_keys(identifiers: DataFrame) -> DataFrame:
    """Advertised products as (kind, product): ebook ASINs and paperback ISBN texts."""
    asins = identifiers.select(F.lit("asin").alias("_kind"), F.col("asin").alias("product"))
    isbns = identifiers.select(F.lit("isbn").alias("_kind"), F.col("paperback_isbn").alias("product"))
    return asins.unionByName(isbns).where(F.col("product").isNotNull()).distinct()


def advertised_rows(
    ebook: DataFrame,
    kenp: DataFrame,
    paperback: DataFrame,
    identifiers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Daily sums of advertised products in the three feeds, with ``_kind`` (asin or isbn).

    The feeds are summed per product, day and territory before the semi-join with
    the advertised products shuffles them, so a product with a tenth of all rows
    reaches the join as a few rows a day.
    """
    rows = channel_rows(
        _restrict_days(ebook, "royalty_date", start, end),
        _restrict_days(kenp, "read_date", start, end),
        _restrict_days(paperback, "royalty_date", start, end),
        settings,
    ).withColumn("_kind", F.when(F.col("channel") == PAPERBACK, F.lit("isbn")).otherwise(F.lit("asin")))
    sums = rows.groupBy("_kind", "channel", "product", "sale_date", "territory").agg(
        F.sum("units").alias("units"), money(F.sum("royalty")).alias("royalty")
    )
    return sums.join(product_keys(identifiers), ["_kind", "product"], "left_semi")


def daily_channel_sales(
    ebook: DataFrame,
    kenp: DataFrame,
    paperback: DataFrame,
    identifiers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Daily units and royalty per channel, product and territory for advertised products.

    Refunds and repeated rows count.
    """
    sums = advertised_rows(ebook, kenp, paperback, identifiers, start, end, settings)
    return sums.select("channel", "product", "sale_date", "territory", "units", "royalty")


def daily_sales_by_product(rows: DataFrame) -> DataFrame:
    """Advertised rows summed per product, day and territory, the three channels side by side."""

    def total(channel: str, c: str) -> Column:
        return F.sum(F.when(F.col("channel") == channel, F.col(c)))

    return rows.groupBy("_kind", "product", "sale_date", "territory").agg(
        total(EBOOK, "units").alias("ebook_units"),
        money(total(EBOOK, "royalty")).alias("ebook_revenue"),
        total(KENP, "units").alias("kenp"),
        money(total(KENP, "royalty")).alias("kenp_revenue"),
        total(PAPERBACK, "units").alias("paperback_units"),
        money(total(PAPERBACK, "royalty")).alias("paperback_revenue"),
    )


def enrich_ads(adsets: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Adds title, products and genre by parsed edition id; unmatched ads survive."""
    ids = identifiers.select("edition_id", "title", "asin", "paperback_isbn", "genre", "subgenre")
    return adsets.join(ids, "edition_id", "left")


# Columns, in order, that decide which ad set is credited with a day's sales (nulls last).
CREDIT_ORDER = ["adset_name", "edition_id", "targeting_type", "targeting", "age_range", "raw_edition_id", "title"]


def credit_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in CREDIT_ORDER]


def attach_sales(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Left-joins same-day, same-territory sales of the ad's ASIN and paperback ISBN.

    ``sales`` is ``daily_sales_by_product``. Ebook and page reads match on the
    ASIN, paperbacks on the ISBN text. Sales with no ad row are left out;
    missing measures stay NULL until credited.
    """
    by_asin = sales.where(F.col("_kind") == "asin").select(
        F.col("product").alias("asin"), F.col("sale_date").alias("date_start"), "territory",
        "ebook_units", "ebook_revenue", "kenp", "kenp_revenue", F.lit(True).alias("_a_hit"),
    )
    by_isbn = sales.where(F.col("_kind") == "isbn").select(
        F.col("product").alias("paperback_isbn"), F.col("sale_date").alias("date_start"), "territory",
        "paperback_units", "paperback_revenue", F.lit(True).alias("_p_hit"),
    )
    joined = ads.join(by_asin, ["asin", "date_start", "territory"], "left").join(
        by_isbn, ["paperback_isbn", "date_start", "territory"], "left"
    )
    hit = F.coalesce(F.col("_a_hit"), F.col("_p_hit"), F.lit(False))
    return joined.withColumn("sale_date", F.when(hit, F.col("date_start"))).drop("_a_hit", "_p_hit")


def _credit_key(product: str) -> Column:
    """Window key for crediting: the product, or for rows without one a hash of the row's own keys.

    Rows with no product receive no sales; spreading them by hash keeps, say,
    every ad set of a title without a paperback from sharing one window
    partition per day and territory.
    """
    own = F.xxhash64(*[F.col(c) for c in ("adset_name", "raw_edition_id", "targeting_type", "targeting", "age_range")])
    return F.coalesce(F.col(product), F.concat(F.lit("\u0000"), own.cast("string")))


def credit_sales_once(joined: DataFrame) -> DataFrame:
    """Keeps each day's sales on the first matching ad set and zeroes them on the rest.

    Ebook and page reads share the (ASIN, day, territory) credit; paperbacks use
    (ISBN, day, territory). No row is dropped, so spend is conserved.
    """
    w_a = Window.partitionBy(_credit_key("asin"), "date_start", "territory").orderBy(*credit_order())
    w_p = Window.partitionBy(_credit_key("paperback_isbn"), "date_start", "territory").orderBy(*credit_order())
    first_a = F.row_number().over(w_a) == 1
    first_p = F.row_number().over(w_p) == 1

    def keep(c: str, first: Column, dtype: str) -> Column:
        return F.when(first, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast(dtype)

    return joined.withColumn("_first_a", first_a).withColumn("_first_p", first_p).select(
        *[c for c in joined.columns if c not in ("ebook_units", "kenp", "ebook_revenue", "kenp_revenue", "paperback_units", "paperback_revenue")],
        keep("ebook_units", F.col("_first_a"), "long").alias("ebook_units"),
        keep("kenp", F.col("_first_a"), "long").alias("kenp"),
        keep("ebook_revenue", F.col("_first_a"), "decimal(18,6)").alias("ebook_revenue"),
        keep("kenp_revenue", F.col("_first_a"), "decimal(18,6)").alias("kenp_revenue"),
        keep("paperback_units", F.col("_first_p"), "long").alias("paperback_units"),
        keep("paperback_revenue", F.col("_first_p"), "decimal(18,6)").alias("paperback_revenue"),
    )


def conform_fact(df: DataFrame) -> DataFrame:
    """Projects the 24 fact columns in order; missing ASIN, ISBN and title become ''."""
    filled = df.withColumns(
        {
            "asin": F.coalesce(F.col("asin"), F.lit("")),
            "paperback_isbn": F.coalesce(F.col("paperback_isbn"), F.lit("")),
            "title": F.coalesce(F.col("title"), F.lit("")),
        }
    )
    return filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AD_SALES.fields])


def build_ad_sales(
    ad_rows: DataFrame,
    editions: DataFrame,
    ebook: DataFrame,
    kenp: DataFrame,
    paperback: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The attribution fact for ad days in ``[start, end]`` (all days when both are None).

    A daily run and a backfill are the same plan with a different range.
    """
    adsets = clean_edition_ids(adset_daily(ad_rows, start, end, settings))
    rows = ad_rows if start is None and end is None else ad_rows.where(date_range_filter(ad_rows, "date_start", start, end))
    identifiers = resolve_identifiers(editions, wanted_edition_ids(rows.where(attributable(rows, settings))))
    sales = daily_sales_by_product(advertised_rows(ebook, kenp, paperback, identifiers, start, end, settings))
    ads = enrich_ads(adsets, identifiers)
    return conform_fact(credit_sales_once(attach_sales(ads, sales)))


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

ADSET_DAILY_SQL = """
SELECT adset_name, edition_id AS raw_edition_id, territory, targeting_type, targeting, age_range,
       CAST(date_start AS DATE) AS date_start,
       CAST(SUM(spend) AS DECIMAL(18,6)) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
       AVG(cpc) AS cpc, AVG(ctr) AS ctr, CAST(SUM(impressions) AS BIGINT) AS impressions
FROM ad_rows
WHERE territory IS NOT NULL AND territory NOT IN ('USGB', 'GBUS')
GROUP BY adset_name, edition_id, territory, targeting_type, targeting, age_range, CAST(date_start AS DATE)
"""

_WANTED_AND_TITLES = """
wanted AS (
  SELECT DISTINCT CAST(d AS BIGINT) AS edition_id
  FROM (SELECT TRY_CAST(regexp_extract(replace(edition_id, ',', ''), '^\\s*([+-]?\\d+)(\\.0*)?\\s*$', 1) AS DECIMAL(38,6)) AS d FROM ad_rows)
  WHERE d IS NOT NULL AND d = floor(d)
), titles AS (
  SELECT title, MIN(CASE WHEN "format" = 'Ebook' THEN asin END) AS asin,
         MIN(CASE WHEN "format" = 'POD' THEN isbn END) AS paperback_isbn
  FROM editions WHERE title IS NOT NULL GROUP BY title
)"""

RESOLVE_IDENTIFIERS_SQL = f"""
WITH {_WANTED_AND_TITLES}, ids AS (
  SELECT edition_id, title, MIN(genre) AS genre, MIN(subgenre) AS subgenre, MIN(route_channel) AS route_channel
  FROM editions WHERE edition_id IN (SELECT edition_id FROM wanted) GROUP BY edition_id, title
)
SELECT i.edition_id, i.title, t.asin, t.paperback_isbn, i.genre, i.subgenre, i.route_channel
FROM ids i LEFT JOIN titles t ON i.title = t.title
"""

_CREDIT_ORDER_SQL = (
    "adset_name NULLS LAST, edition_id NULLS LAST, targeting_type NULLS LAST, targeting NULLS LAST, "
    "age_range NULLS LAST, raw_edition_id NULLS LAST, title NULLS LAST"
)

BACKFILL_AD_SALES_SQL = f"""
WITH {_WANTED_AND_TITLES}, ads AS (
  SELECT adset_name, edition_id AS raw_edition_id, territory, targeting_type, targeting, age_range,
         CAST(date_start AS DATE) AS date_start,
         CAST(SUM(spend) AS DECIMAL(18,6)) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
         AVG(cpc) AS cpc, AVG(ctr) AS ctr, CAST(SUM(impressions) AS BIGINT) AS impressions
  FROM ad_rows WHERE territory IS NOT NULL AND territory NOT IN ('USGB', 'GBUS')
  GROUP BY adset_name, edition_id, territory, targeting_type, targeting, age_range, CAST(date_start AS DATE)
), parsed AS (
  SELECT *, CASE WHEN d = floor(d) THEN CAST(d AS BIGINT) END AS edition_id
  FROM (SELECT *, TRY_CAST(regexp_extract(replace(raw_edition_id, ',', ''), '^\\s*([+-]?\\d+)(\\.0*)?\\s*$', 1) AS DECIMAL(38,6)) AS d FROM ads)
), ident AS (
  SELECT i.*, t.asin, t.paperback_isbn FROM (
    SELECT edition_id, title, MIN(genre) AS genre, MIN(subgenre) AS subgenre FROM editions
    WHERE edition_id IN (SELECT edition_id FROM parsed) GROUP BY edition_id, title
  ) i LEFT JOIN titles t ON i.title = t.title
), sales AS (
  SELECT 'ebook' AS ch, asin AS product, royalty_date AS d, marketplace, net_units_sold AS u, royalty_gbp AS r FROM ebook_daily
  UNION ALL SELECT 'kenp', asin, read_date, marketplace, kenp, royalty_gbp FROM kenp_daily
  UNION ALL SELECT 'paperback', CAST(isbn AS VARCHAR), royalty_date, marketplace, net_units_sold, royalty_gbp FROM paperback_daily
), agg AS (
  SELECT ch, product, d, CASE WHEN marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS terr, SUM(u) AS u, SUM(r) AS r
  FROM sales GROUP BY ALL
), j AS (
  SELECT p.edition_id, p.territory, p.targeting_type, p.targeting, p.age_range, p.date_start, p.spend, p.clicks,
         p.cpc, p.ctr, p.impressions, p.adset_name, p.raw_edition_id,
         i.title, i.asin, i.paperback_isbn, i.genre, i.subgenre,
         e.u AS eu, e.r AS er, k.u AS ku, k.r AS kr, b.u AS bu, b.r AS br,
         (e.ch IS NOT NULL OR k.ch IS NOT NULL OR b.ch IS NOT NULL) AS hit
  FROM parsed p LEFT JOIN ident i ON p.edition_id = i.edition_id
  LEFT JOIN agg e ON e.ch = 'ebook' AND e.product = i.asin AND e.d = p.date_start AND e.terr = p.territory
  LEFT JOIN agg k ON k.ch = 'kenp' AND k.product = i.asin AND k.d = p.date_start AND k.terr = p.territory
  LEFT JOIN agg b ON b.ch = 'paperback' AND b.product = i.paperback_isbn AND b.d = p.date_start AND b.terr = p.territory
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY asin, date_start, territory ORDER BY {_CREDIT_ORDER_SQL}) AS ra,
    row_number() OVER (PARTITION BY paperback_isbn, date_start, territory ORDER BY {_CREDIT_ORDER_SQL}) AS rp
  FROM j
)
SELECT edition_id, territory, targeting_type, targeting, age_range, date_start,
  CASE WHEN hit THEN date_start END AS sale_date, spend, clicks, cpc, ctr, impressions,
  COALESCE(asin, '') AS asin, adset_name, COALESCE(title, '') AS title, COALESCE(paperback_isbn, '') AS paperback_isbn,
  CAST(CASE WHEN ra = 1 THEN COALESCE(eu, 0) ELSE 0 END AS BIGINT) AS ebook_units,
  CAST(CASE WHEN rp = 1 THEN COALESCE(bu, 0) ELSE 0 END AS BIGINT) AS paperback_units,
  CAST(CASE WHEN ra = 1 THEN COALESCE(ku, 0) ELSE 0 END AS BIGINT) AS kenp,
  CAST(CASE WHEN ra = 1 THEN COALESCE(er, 0) ELSE 0 END AS DECIMAL(18,6)) AS ebook_revenue,
  CAST(CASE WHEN rp = 1 THEN COALESCE(br, 0) ELSE 0 END AS DECIMAL(18,6)) AS paperback_revenue,
  genre, subgenre,
  CAST(CASE WHEN ra = 1 THEN COALESCE(kr, 0) ELSE 0 END AS DECIMAL(18,6)) AS kenp_revenue
FROM ranked
"""

# The three daily feeds in one long shape, as a DuckDB common table expression.
FEEDS_CTE = """feeds AS (
  SELECT 'ebook' AS channel, asin AS product, royalty_date AS sale_date, marketplace, net_units_sold AS units,
         royalty_gbp AS royalty, loaded_at FROM ebook_daily
  UNION ALL SELECT 'kenp', asin, read_date, marketplace, kenp, royalty_gbp, loaded_at FROM kenp_daily
  UNION ALL SELECT 'paperback', CAST(isbn AS VARCHAR), royalty_date, marketplace, net_units_sold, royalty_gbp, loaded_at
  FROM paperback_daily
)"""

DAILY_CHANNEL_SALES_SQL = f"""WITH {FEEDS_CTE}, ids AS ({RESOLVE_IDENTIFIERS_SQL})
SELECT channel, product, sale_date, CASE WHEN marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
  CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(royalty) AS DECIMAL(18,6)) AS royalty
FROM feeds
WHERE (channel IN ('ebook', 'kenp') AND product IN (SELECT asin FROM ids WHERE asin IS NOT NULL))
   OR (channel = 'paperback' AND product IN (SELECT paperback_isbn FROM ids WHERE paperback_isbn IS NOT NULL))
GROUP BY ALL
"""
# The daily run is the backfill restricted to yesterday: crediting never crosses days.
BUILD_AD_SALES_SQL = f"SELECT * FROM ({BACKFILL_AD_SALES_SQL}) WHERE date_start = DATE '2024-12-31'"
