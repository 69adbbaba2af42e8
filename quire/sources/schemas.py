"""Declared schemas of the raw feeds and of the derived ad-sales fact.

Reading with a declared schema means a feed that changes shape fails loudly at
the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

EDITIONS = T.StructType(
    [
        T.StructField("edition_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("subgenre", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("pub_date", T.DateType()),
        T.StructField("series", T.StringType()),
        T.StructField("series_no", T.StringType()),
        T.StructField("word_count", T.LongType()),
        T.StructField("route_channel", T.StringType()),
        T.StructField("editor_id", T.StringType()),
    ]
)

EBOOK_DAILY = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("royalty_date", T.DateType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("net_units_sold", T.LongType()),
        T.StructField("royalty_gbp", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

KENP_DAILY = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("read_date", T.DateType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("kenp", T.LongType()),
        T.StructField("royalty_gbp", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PAPERBACK_DAILY = T.StructType(
    [
        T.StructField("isbn", T.LongType()),
        T.StructField("royalty_date", T.DateType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("net_units_sold", T.LongType()),
        T.StructField("royalty_gbp", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

MONTHLY_ROYALTIES = T.StructType(
    [
        T.StructField("edition_id", T.LongType()),
        T.StructField("sale_month", T.DateType()),
        T.StructField("marketplace", T.StringType()),
        T.StructField("payout_plan", T.StringType()),
        T.StructField("net_units_sold", T.LongType()),
        T.StructField("gbp_revenue", MONEY),
        T.StructField("ku_books_read", T.DoubleType()),
    ]
)

AD_ROWS = T.StructType(
    [
        T.StructField("adset_name", T.StringType()),
        T.StructField("edition_id", T.StringType()),
        T.StructField("territory", T.StringType()),
        T.StructField("targeting_type", T.StringType()),
        T.StructField("targeting", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("date_start", T.TimestampNTZType()),
        T.StructField("spend", MONEY),
        T.StructField("clicks", T.LongType()),
        T.StructField("cpc", T.DoubleType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The derived fact: one row per ad set, edition, title, territory, targeting and day.
AD_SALES = T.StructType(
    [
        T.StructField("edition_id", T.LongType()),
        T.StructField("territory", T.StringType()),
        T.StructField("targeting_type", T.StringType()),
        T.StructField("targeting", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("date_start", T.DateType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("spend", MONEY),
        T.StructField("clicks", T.LongType()),
        T.StructField("cpc", T.DoubleType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("adset_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("paperback_isbn", T.StringType()),
        T.StructField("ebook_units", T.LongType()),
        T.StructField("paperback_units", T.LongType()),
        T.StructField("kenp", T.LongType()),
        T.StructField("ebook_revenue", MONEY),
        T.StructField("paperback_revenue", MONEY),
        T.StructField("genre", T.StringType()),
        T.StructField("subgenre", T.StringType()),
        T.StructField("kenp_revenue", MONEY),
    ]
)

RAW_TABLES = {
    "editions": EDITIONS,
    "ebook_daily": EBOOK_DAILY,
    "kenp_daily": KENP_DAILY,
    "paperback_daily": PAPERBACK_DAILY,
    "monthly_royalties": MONTHLY_ROYALTIES,
    "ad_rows": AD_ROWS,
}

# Date column of each raw table, used for date-range scans.
DATE_COLUMNS = {
    "ebook_daily": "royalty_date",
    "kenp_daily": "read_date",
    "paperback_daily": "royalty_date",
    "monthly_royalties": "sale_month",
    "ad_rows": "date_start",
}
