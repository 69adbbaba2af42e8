"""Series read-through: how much of book 1's volume carries on to later books.

Every result is computed for three scopes (Total, GB, US) and three channels
(ebook purchases, page reads, paperbacks) at once: scope and channel are key
columns, produced by exploding each sales row into its Total and territory
scopes before one aggregate, instead of a loop over nine small jobs.

Revenue travels as an exact decimal (``_revenue_x``) so totals, shares and
multipliers do not depend on summation order; rounding is half to even on the
final double (``round_n``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, EBOOK, KENP, PAPERBACK, Settings
from quire.functions.exprs import EXACT, mean, first_number, money, round_n, territory_of

ALC, KENP_CH, POD = "alc_ebook", "kenp", "pod"
CHANNEL_OF_FEED = {EBOOK: ALC, KENP: KENP_CH, PAPERBACK: POD}
SERIES_KEY = ["scope", "channel", "series"]
META_COLS = ["title", "series", "book_number", "genre", "subgenre", "author"]


def series_editions(editions: DataFrame) -> DataFrame:
    """Ebook and paperback editions in a series with a parseable book number (first digit run)."""
    rows = editions.withColumn("book_number", first_number("series_no"))
    return rows.where(
        F.col("format").isin("Ebook", "POD") & F.col("series").isNotNull() & F.col("series_no").isNotNull() & F.col("book_number").isNotNull()
    ).select(
        "edition_id", "title", "series", "book_number", "format", "asin", "isbn", "genre", "subgenre", "author", "pub_date", "word_count"
    )


def monthly_channel_sales(ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, series_eds: DataFrame) -> DataFrame:
    """Monthly units and royalty per channel, product and marketplace for series products.

    Ebook and paperback rows count only with royalty above 0 (purchases, not
    refunds or free copies); page reads count whatever their royalty.
    """
    asins = series_eds.where((F.col("format") == "Ebook") & F.col("asin").isNotNull()).select("asin").distinct()
    isbns = series_eds.where((F.col("format") == "POD") & F.col("isbn").isNotNull()).select(F.col("isbn").alias("_isbn")).distinct()

    def by_month(rows: DataFrame, channel: str, product: str, date: str, units: str) -> DataFrame:
        """Summed before the join with the series products, so the best seller is a few rows a month there."""
        return rows.groupBy(F.lit(channel).alias("channel"), F.col(product).cast("string").alias("product"), F.trunc(date, "month").alias("sale_month"), "marketplace").agg(
            F.sum(units).alias("units"), money(F.sum("royalty_gbp")).alias("revenue")
        )

    paid = F.col("royalty_gbp") > 0
    by_asin = by_month(ebook.where(paid), ALC, "asin", "royalty_date", "net_units_sold").unionByName(by_month(kenp, KENP_CH, "asin", "read_date", "kenp"))
    by_isbn = by_month(paperback.where(paid), POD, "isbn", "royalty_date", "net_units_sold")
    return by_asin.join(asins, by_asin["product"] == asins["asin"], "left_semi").unionByName(
        by_isbn.join(isbns, by_isbn["product"] == isbns["_isbn"], "left_semi")
    )


def series_sales(monthly: DataFrame, series_eds: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly series sales with book metadata and territory (inner join by ASIN or ISBN).

    ASINs are taken from ebook rows and ISBNs from paperback rows only. A product with two different metadata rows yields two rows.
    """
    by_asin = series_eds.where((F.col("format") == "Ebook") & F.col("asin").isNotNull()).select(
        F.lit("asin").alias("_kind"), F.col("asin").alias("_product"), *META_COLS
    )
    by_isbn = series_eds.where((F.col("format") == "POD") & F.col("isbn").isNotNull()).select(
        F.lit("isbn").alias("_kind"), F.col("isbn").alias("_product"), *META_COLS
    )
    meta = by_asin.unionByName(by_isbn).distinct()
    m = monthly.withColumn("_kind", F.when(F.col("channel") == POD, F.lit("isbn")).otherwise(F.lit("asin")))
    j = m.join(meta, (m["_kind"] == meta["_kind"]) & (m["product"] == meta["_product"]), "inner")
    return j.select(
        "channel", "product", "sale_month", "marketplace", territory_of("marketplace", settings).alias("territory"),
        "title", "series", "book_number", "genre", "subgenre", "author", "units", "revenue",
    )


def _scoped(df: DataFrame) -> DataFrame:
    """Each row twice: once in scope Total and once in its territory's scope."""
    return df.withColumn("scope", F.explode(F.array(F.lit("Total"), F.col("territory"))))


def _complete(df: DataFrame) -> DataFrame:
    """Rows whose title, genre, subgenre and author are all known (others do not enter lifetimes)."""
    return df.where(F.col("title").isNotNull() & F.col("genre").isNotNull() & F.col("subgenre").isNotNull() & F.col("author").isNotNull())


def book_lifetime(sales: DataFrame) -> DataFrame:
    """Lifetime units and revenue per scope, channel, series and book number."""
    return (
        _scoped(_complete(sales))
        .groupBy("scope", "channel", "series", "book_number")
        .agg(F.sum("units").alias("units"), F.sum("revenue").cast(EXACT).alias("_revenue_x"))
        .withColumn("revenue", F.col("_revenue_x").cast("double"))
    )


def series_metadata(sales: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Genre, subgenre and author per scope and series from its lowest-numbered book.

    Candidates are the rows that enter lifetimes; the ebook channel is
    preferred, then paperback, then page reads.
    """
    rank = F.create_map(*[x for i, c in enumerate(settings.series_channels, 1) for x in (F.lit(c), F.lit(i))])
    pick = F.min(F.struct(rank[F.col("channel")].alias("r"), "book_number", "title", "genre", "subgenre", "author"))
    agg = _scoped(_complete(sales)).groupBy("scope", "series").agg(pick.alias("_m"))
    return agg.select("scope", "series", F.col("_m.genre").alias("genre"), F.col("_m.subgenre").alias("subgenre"), F.col("_m.author").alias("author"))


def book_channel_totals(lifetime: DataFrame) -> DataFrame:
    """The three channels side by side per book, zero-filled, with total revenue."""
    def s(channel: str, c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("channel") == channel, F.col(c))), F.lit(0))

    agg = lifetime.groupBy("scope", "series", "book_number").agg(
        s(ALC, "units").cast("long").alias("alc_units"),
        s(ALC, "_revenue_x").cast(EXACT).alias("_alc_x"),
        s(KENP_CH, "units").cast("long").alias("kenp_pages"),
        s(KENP_CH, "_revenue_x").cast(EXACT).alias("_kenp_x"),
        s(POD, "units").cast("long").alias("pod_units"),
        s(POD, "_revenue_x").cast(EXACT).alias("_pod_x"),
    )
    return agg.withColumn("_total_x", (F.col("_alc_x") + F.col("_kenp_x") + F.col("_pod_x")).cast(EXACT)).select(
        "scope", "series", "book_number",
        "alc_units", F.col("_alc_x").cast("double").alias("alc_revenue"),
        "kenp_pages", F.col("_kenp_x").cast("double").alias("kenp_revenue"),
        "pod_units", F.col("_pod_x").cast("double").alias("pod_revenue"),
        F.col("_total_x").cast("double").alias("total_revenue"),
        "_alc_x", "_kenp_x", "_pod_x", "_total_x",
    )


def readthrough_curve(lifetime: DataFrame) -> DataFrame:
    """Read-through per book from book 1 and from the previous present book, to 4 places.

    Only series with at least two book numbers, a book 1 and book 1 units above
    0 qualify. A window per scope, channel and series holds one series' books.
    """
    part = Window.partitionBy(*SERIES_KEY)
    ordered = part.orderBy("book_number")
    b1 = F.max(F.when(F.col("book_number") == 1, F.col("units"))).over(part)
    rows = lifetime.withColumns({"_n": F.count(F.lit(1)).over(part), "_b1_units": b1})
    rows = rows.where((F.col("_n") >= 2) & (F.col("_b1_units") > 0))
    prev = F.lag("units").over(ordered)
    rt_seq = F.when(prev.isNotNull() & (prev != 0), round_n(F.col("units").cast("double") / prev.cast("double"), 4))
    return rows.select(
        *SERIES_KEY, "book_number", "units", "revenue",
        round_n(F.col("units").cast("double") / F.col("_b1_units").cast("double"), 4).alias("rt_from_1"),
        rt_seq.alias("rt_seq"),
        "_b1_units", "_revenue_x",
    )


def reader_value_curve(curve: DataFrame) -> DataFrame:
    """Revenue per book 1 reader (6 places) and its running total of the rounded values."""
    marginal = round_n(F.col("_revenue_x").cast("double") / F.col("_b1_units").cast("double"), 6)
    running = Window.partitionBy(*SERIES_KEY).orderBy("book_number").rowsBetween(Window.unboundedPreceding, 0)
    rows = curve.withColumn("marginal_value", marginal)
    return rows.select(
        *SERIES_KEY, "book_number", "marginal_value",
        F.sum(F.col("marginal_value").cast(EXACT)).over(running).cast("double").alias("cumulative_value"),
    )


def channel_series_roi(curve: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per scope, channel and series: book 1 figures, total revenue, multiplier and read-through."""
    is1 = F.col("book_number") == 1
    later = F.when(F.col("book_number") > 1, F.col("rt_seq"))
    agg = curve.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("books"),
        F.max(F.when(is1, F.col("units"))).alias("_b1_units"),
        F.max(F.when(is1, F.col("_revenue_x"))).alias("_b1_rev"),
        F.sum("_revenue_x").alias("_total"),
        mean(later).alias("_avg_rt"),
        F.min(later).alias("_worst_rt"),
    )
    b1_rev = F.col("_b1_rev").cast("double")
    total = F.col("_total").cast("double")
    out = agg.select(
        *SERIES_KEY, "books",
        round_n(F.col("_b1_units").cast("double"), 2).alias("book1_units"),
        round_n(b1_rev, 2).alias("book1_revenue"),
        round_n(total, 2).alias("total_revenue"),
        F.when(b1_rev > 0, round_n(total / b1_rev, 2)).otherwise(F.lit(0.0)).alias("multiplier"),
        round_n(total / F.col("_b1_units").cast("double"), 6).alias("value_per_reader"),
        F.coalesce(round_n(F.col("_avg_rt"), 4), F.lit(0.0)).alias("avg_rt"),
        F.coalesce(round_n(F.col("_worst_rt"), 4), F.lit(0.0)).alias("worst_rt"),
    )
    return out.join(metadata, ["scope", "series"], "left").select(
        *SERIES_KEY, "genre", "subgenre", "author", "books", "book1_units", "book1_revenue", "total_revenue",
        "multiplier", "value_per_reader", "avg_rt", "worst_rt",
    )


def channel_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue per scope, channel and series, with pages for page reads; every series with sales."""
    return (
        _scoped(sales)
        .groupBy(*SERIES_KEY, "sale_month")
        .agg(F.sum("revenue").cast(EXACT).alias("_revenue_x"), F.sum("units").alias("_units"))
        .select(
            *SERIES_KEY, "sale_month",
            F.col("_revenue_x").cast("double").alias("revenue"),
            F.when(F.col("channel") == KENP_CH, F.col("_units")).alias("pages"),
            "_revenue_x",
        )
    )


def genre_series_stats(roi: DataFrame) -> DataFrame:
    """Per scope, channel and genre: series count, mean multiplier and read-through, revenue."""
    return roi.groupBy("scope", "channel", "genre").agg(
        F.count(F.lit(1)).alias("series_count"),
        mean("multiplier").alias("avg_multiplier"),
        mean("avg_rt").alias("avg_rt"),
        F.sum(F.col("total_revenue").cast(EXACT)).cast("double").alias("total_revenue"),
    )


def overall_series_roi(book_totals: DataFrame, metadata: DataFrame) -> DataFrame:
    """All-channel multiplier per scope and series, with channel shares of revenue.

    Needs at least two book numbers and book 1 total revenue above 0.
    """
    is1 = F.col("book_number") == 1
    agg = book_totals.groupBy("scope", "series").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum("_total_x").alias("_t"),
        F.max(F.when(is1, F.col("_total_x"))).alias("_b1"),
        F.sum("_alc_x").alias("_a"),
        F.sum("_kenp_x").alias("_k"),
        F.sum("_pod_x").alias("_p"),
    )
    agg = agg.where((F.col("books") >= 2) & (F.col("_b1") > 0))
    t = F.col("_t").cast("double")

    def share(c: str) -> Column:
        return F.when(t > 0, round_n(F.col(c).cast("double") / t, 4)).otherwise(F.lit(0.0))

    out = agg.select(
        "scope", "series", "books",
        round_n(t, 2).alias("total_revenue"),
        round_n(F.col("_b1").cast("double"), 2).alias("book1_revenue"),
        round_n(F.col("_a").cast("double"), 2).alias("alc_revenue"),
        round_n(F.col("_k").cast("double"), 2).alias("kenp_revenue"),
        round_n(F.col("_p").cast("double"), 2).alias("pod_revenue"),
        round_n(t / F.col("_b1").cast("double"), 2).alias("multiplier"),
        share("_a").alias("alc_share"),
        share("_k").alias("kenp_share"),
        share("_p").alias("pod_share"),
    )
    return out.join(metadata, ["scope", "series"], "left").select(
        "scope", "series", "genre", "subgenre", "author", "books", "total_revenue", "book1_revenue",
        "alc_revenue", "kenp_revenue", "pod_revenue", "multiplier", "alc_share", "kenp_share", "pod_share",
    )


def overall_monthly_revenue(channel_monthly: DataFrame) -> DataFrame:
    """Monthly revenue per scope and series with the three channels side by side and a total."""
    def s(channel: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("channel") == channel, F.col("_revenue_x"))), F.lit(0)).cast(EXACT)

    agg = channel_monthly.groupBy("scope", "series", "sale_month").agg(
        s(ALC).alias("_a"), s(KENP_CH).alias("_k"), s(POD).alias("_p")
    )
    return agg.select(
        "scope", "series", "sale_month",
        F.col("_a").cast("double").alias("alc_revenue"),
        F.col("_k").cast("double").alias("kenp_revenue"),
        F.col("_p").cast("double").alias("pod_revenue"),
        (F.col("_a") + F.col("_k") + F.col("_p")).cast("double").alias("total_revenue"),
    )


def _grid(spark, settings: Settings, with_channel: bool) -> DataFrame:
    """The fixed scope (x channel) key grid, so empty combinations still get a row of zeros."""
    df = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in settings.scopes])).alias("scope"))
    if with_channel:
        df = df.select("scope", F.explode(F.array(*[F.lit(c) for c in (ALC, KENP_CH, POD)])).alias("channel"))
    return df


def channel_summary(roi: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per scope and channel: series count, mean and weighted multiplier, revenue, mean read-through."""
    agg = roi.groupBy("scope", "channel").agg(
        F.count(F.lit(1)).alias("series_count"),
        mean("multiplier").alias("_avg_m"),
        F.sum(F.col("total_revenue").cast(EXACT)).alias("_t"),
        F.sum(F.col("book1_revenue").cast(EXACT)).alias("_b1"),
        mean("avg_rt").alias("_avg_rt"),
    )
    b1 = F.col("_b1").cast("double")
    t = F.col("_t").cast("double")
    j = _grid(roi.sparkSession, settings, True).join(agg, ["scope", "channel"], "left")
    return j.select(
        "scope", "channel",
        F.coalesce(F.col("series_count"), F.lit(0)).cast("long").alias("series_count"),
        F.coalesce(round_n(F.col("_avg_m"), 2), F.lit(0.0)).alias("avg_multiplier"),
        F.when(b1 > 0, round_n(t / b1, 2)).otherwise(F.lit(0.0)).alias("weighted_multiplier"),
        F.coalesce(round_n(t, 2), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(round_n(F.col("_avg_rt"), 4), F.lit(0.0)).alias("avg_rt"),
    )


def portfolio_summary(overall: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per scope: qualifying series and the mean, weighted and exact median all-channel multiplier."""
    from quire.functions.ranking import exact_median

    agg = overall.groupBy("scope").agg(
        F.count(F.lit(1)).alias("series_count"),
        mean("multiplier").alias("_avg_m"),
        F.sum(F.col("total_revenue").cast(EXACT)).alias("_t"),
        F.sum(F.col("book1_revenue").cast(EXACT)).alias("_b1"),
    )
    med = exact_median(overall, ["scope"], "multiplier", settings.rank_buckets)
    b1 = F.col("_b1").cast("double")
    t = F.col("_t").cast("double")
    j = _grid(overall.sparkSession, settings, False).join(agg, "scope", "left").join(med, "scope", "left")
    return j.select(
        "scope",
        F.coalesce(F.col("series_count"), F.lit(0)).cast("long").alias("series_count"),
        F.coalesce(round_n(F.col("_avg_m"), 2), F.lit(0.0)).alias("avg_multiplier"),
        F.when(b1 > 0, round_n(t / b1, 2)).otherwise(F.lit(0.0)).alias("weighted_multiplier"),
        F.coalesce(round_n(F.col("median"), 2), F.lit(0.0)).alias("median_multiplier"),
        F.coalesce(round_n(t, 2), F.lit(0.0)).alias("total_revenue"),
    )


def public(df: DataFrame) -> DataFrame:
    """Drops the internal exact-sum columns."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

SERIES_EDITIONS_SQL = r"""
SELECT edition_id, title, series, CAST(regexp_extract(series_no, '(\d+)', 1) AS BIGINT) AS book_number,
       "format", asin, isbn, genre, subgenre, author, pub_date, word_count
FROM editions
WHERE "format" IN ('Ebook', 'POD') AND series IS NOT NULL AND series_no IS NOT NULL AND regexp_matches(series_no, '\d')
"""

BOOK_LIFETIME_SQL = f"""
WITH se AS ({SERIES_EDITIONS_SQL}),
ea AS (SELECT DISTINCT asin FROM se WHERE "format" = 'Ebook' AND asin IS NOT NULL),
pi AS (SELECT DISTINCT isbn FROM se WHERE "format" = 'POD' AND isbn IS NOT NULL),
m AS (
  SELECT 'alc_ebook' AS channel, asin AS product, CAST(date_trunc('month', royalty_date) AS DATE) AS sale_month, marketplace,
         net_units_sold AS u, royalty_gbp AS r
  FROM ebook_daily WHERE royalty_gbp > 0 AND asin IN (SELECT asin FROM ea)
  UNION ALL
  SELECT 'kenp', asin, CAST(date_trunc('month', read_date) AS DATE), marketplace, kenp, royalty_gbp
  FROM kenp_daily WHERE asin IN (SELECT asin FROM ea)
  UNION ALL
  SELECT 'pod', CAST(isbn AS VARCHAR), CAST(date_trunc('month', royalty_date) AS DATE), marketplace, net_units_sold, royalty_gbp
  FROM paperback_daily WHERE royalty_gbp > 0 AND CAST(isbn AS VARCHAR) IN (SELECT isbn FROM pi)
), mc AS (SELECT channel, product, sale_month, marketplace, SUM(u) AS units, SUM(r) AS revenue FROM m GROUP BY ALL),
meta AS (
  SELECT DISTINCT 'asin' AS kind, asin AS product, title, series, book_number, genre, subgenre, author FROM se WHERE "format" = 'Ebook' AND asin IS NOT NULL
  UNION
  SELECT DISTINCT 'isbn', isbn, title, series, book_number, genre, subgenre, author FROM se WHERE "format" = 'POD' AND isbn IS NOT NULL
), c AS (
  SELECT mc.channel, mc.units, mc.revenue, CASE WHEN mc.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
         meta.series, meta.book_number
  FROM mc JOIN meta ON meta.kind = CASE WHEN mc.channel = 'pod' THEN 'isbn' ELSE 'asin' END AND meta.product = mc.product
  WHERE meta.title IS NOT NULL AND meta.genre IS NOT NULL AND meta.subgenre IS NOT NULL AND meta.author IS NOT NULL
)
SELECT scope, channel, series, book_number, CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM (SELECT 'Total' AS scope, channel, series, book_number, units, revenue FROM c
      UNION ALL SELECT territory, channel, series, book_number, units, revenue FROM c)
GROUP BY scope, channel, series, book_number
"""

# Every series result in one DuckDB statement prefix; each query selects its own table from it.
_SALES = f"""se AS ({SERIES_EDITIONS_SQL}),
ea AS (SELECT DISTINCT asin FROM se WHERE "format" = 'Ebook' AND asin IS NOT NULL),
pi AS (SELECT DISTINCT isbn FROM se WHERE "format" = 'POD' AND isbn IS NOT NULL),
feed AS (
  SELECT 'alc_ebook' AS channel, asin AS product, CAST(date_trunc('month', royalty_date) AS DATE) AS sale_month, marketplace,
         net_units_sold AS u, royalty_gbp AS r
  FROM ebook_daily WHERE royalty_gbp > 0 AND asin IN (SELECT asin FROM ea)
  UNION ALL
  SELECT 'kenp', asin, CAST(date_trunc('month', read_date) AS DATE), marketplace, kenp, royalty_gbp
  FROM kenp_daily WHERE asin IN (SELECT asin FROM ea)
  UNION ALL
  SELECT 'pod', CAST(isbn AS VARCHAR), CAST(date_trunc('month', royalty_date) AS DATE), marketplace, net_units_sold, royalty_gbp
  FROM paperback_daily WHERE royalty_gbp > 0 AND CAST(isbn AS VARCHAR) IN (SELECT isbn FROM pi)
), monthly AS (
  SELECT channel, product, sale_month, marketplace, CAST(SUM(u) AS BIGINT) AS units, CAST(SUM(r) AS DECIMAL(18,6)) AS revenue
  FROM feed GROUP BY channel, product, sale_month, marketplace
), meta AS (
  SELECT DISTINCT 'asin' AS kind, asin AS product, title, series, book_number, genre, subgenre, author FROM se WHERE "format" = 'Ebook' AND asin IS NOT NULL
  UNION
  SELECT DISTINCT 'isbn', isbn, title, series, book_number, genre, subgenre, author FROM se WHERE "format" = 'POD' AND isbn IS NOT NULL
), sales AS (
  SELECT m.channel, m.product, m.sale_month, m.marketplace,
         CASE WHEN m.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
         x.title, x.series, x.book_number, x.genre, x.subgenre, x.author, m.units, m.revenue
  FROM monthly m JOIN meta x ON x.kind = CASE WHEN m.channel = 'pod' THEN 'isbn' ELSE 'asin' END AND x.product = m.product
), scoped AS (
  SELECT 'Total' AS scope, * FROM sales UNION ALL SELECT territory AS scope, * FROM sales
), complete AS (
  SELECT * FROM scoped WHERE title IS NOT NULL AND genre IS NOT NULL AND subgenre IS NOT NULL AND author IS NOT NULL
), lifetime AS (
  SELECT scope, channel, series, book_number, CAST(SUM(units) AS BIGINT) AS units, SUM(revenue) AS revenue_x
  FROM complete GROUP BY scope, channel, series, book_number
), metadata AS (
  SELECT scope, series, m.genre, m.subgenre, m.author FROM (
    SELECT scope, series, min({{'r': CASE channel WHEN 'alc_ebook' THEN 1 WHEN 'pod' THEN 2 ELSE 3 END, 'b': book_number,
                                't': title, 'genre': genre, 'subgenre': subgenre, 'author': author}}) AS m
    FROM complete GROUP BY scope, series)
), book_totals AS (
  SELECT scope, series, book_number,
    CAST(COALESCE(SUM(units) FILTER (WHERE channel = 'alc_ebook'), 0) AS BIGINT) AS alc_units,
    COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'alc_ebook'), 0) AS alc_x,
    CAST(COALESCE(SUM(units) FILTER (WHERE channel = 'kenp'), 0) AS BIGINT) AS kenp_pages,
    COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'kenp'), 0) AS kenp_x,
    CAST(COALESCE(SUM(units) FILTER (WHERE channel = 'pod'), 0) AS BIGINT) AS pod_units,
    COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'pod'), 0) AS pod_x
  FROM lifetime GROUP BY scope, series, book_number
), curve AS (
  SELECT scope, channel, series, book_number, units, CAST(revenue_x AS DOUBLE) AS revenue, revenue_x, b1,
    round_even(CAST(units AS DOUBLE) / b1, 4) AS rt_from_1,
    CASE WHEN prev IS NOT NULL AND prev <> 0 THEN round_even(CAST(units AS DOUBLE) / prev, 4) END AS rt_seq
  FROM (
    SELECT *, COUNT(*) OVER s AS n, MAX(CASE WHEN book_number = 1 THEN units END) OVER s AS b1,
           lag(units) OVER (PARTITION BY scope, channel, series ORDER BY book_number) AS prev
    FROM lifetime WINDOW s AS (PARTITION BY scope, channel, series)
  ) WHERE n >= 2 AND b1 > 0
), value_curve AS (
  SELECT scope, channel, series, book_number, mv AS marginal_value,
    CAST(SUM(CAST(mv AS DECIMAL(38,12))) OVER (PARTITION BY scope, channel, series ORDER BY book_number
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_value
  FROM (SELECT *, round_even(CAST(revenue_x AS DOUBLE) / b1, 6) AS mv FROM curve)
), roi AS (
  SELECT r.scope, r.channel, r.series, m.genre, m.subgenre, m.author, r.books,
    round_even(CAST(r.b1u AS DOUBLE), 2) AS book1_units, round_even(CAST(r.b1r AS DOUBLE), 2) AS book1_revenue,
    round_even(CAST(r.tot AS DOUBLE), 2) AS total_revenue,
    CASE WHEN r.b1r > 0 THEN round_even(CAST(r.tot AS DOUBLE) / CAST(r.b1r AS DOUBLE), 2) ELSE 0 END AS multiplier,
    round_even(CAST(r.tot AS DOUBLE) / r.b1u, 6) AS value_per_reader,
    COALESCE(round_even(r.avg_rt, 4), 0) AS avg_rt, COALESCE(round_even(r.worst_rt, 4), 0) AS worst_rt
  FROM (
    SELECT scope, channel, series, COUNT(*) AS books, MAX(units) FILTER (WHERE book_number = 1) AS b1u,
      MAX(revenue_x) FILTER (WHERE book_number = 1) AS b1r, SUM(revenue_x) AS tot,
      AVG(rt_seq) FILTER (WHERE book_number > 1) AS avg_rt, MIN(rt_seq) FILTER (WHERE book_number > 1) AS worst_rt
    FROM curve GROUP BY scope, channel, series
  ) r LEFT JOIN metadata m ON m.scope = r.scope AND m.series = r.series
), channel_monthly AS (
  SELECT scope, channel, series, sale_month, SUM(revenue) AS revenue_x,
         CASE WHEN channel = 'kenp' THEN CAST(SUM(units) AS BIGINT) END AS pages
  FROM scoped GROUP BY scope, channel, series, sale_month
), overall AS (
  SELECT o.scope, o.series, m.genre, m.subgenre, m.author, o.books,
    round_even(CAST(o.t AS DOUBLE), 2) AS total_revenue, round_even(CAST(o.b1 AS DOUBLE), 2) AS book1_revenue,
    round_even(CAST(o.a AS DOUBLE), 2) AS alc_revenue, round_even(CAST(o.k AS DOUBLE), 2) AS kenp_revenue,
    round_even(CAST(o.p AS DOUBLE), 2) AS pod_revenue, round_even(CAST(o.t AS DOUBLE) / CAST(o.b1 AS DOUBLE), 2) AS multiplier,
    CASE WHEN o.t > 0 THEN round_even(CAST(o.a AS DOUBLE) / CAST(o.t AS DOUBLE), 4) ELSE 0 END AS alc_share,
    CASE WHEN o.t > 0 THEN round_even(CAST(o.k AS DOUBLE) / CAST(o.t AS DOUBLE), 4) ELSE 0 END AS kenp_share,
    CASE WHEN o.t > 0 THEN round_even(CAST(o.p AS DOUBLE) / CAST(o.t AS DOUBLE), 4) ELSE 0 END AS pod_share
  FROM (
    SELECT scope, series, COUNT(*) AS books, SUM(alc_x + kenp_x + pod_x) AS t,
      MAX(alc_x + kenp_x + pod_x) FILTER (WHERE book_number = 1) AS b1, SUM(alc_x) AS a, SUM(kenp_x) AS k, SUM(pod_x) AS p
    FROM book_totals GROUP BY scope, series
  ) o LEFT JOIN metadata m ON m.scope = o.scope AND m.series = o.series
  WHERE o.books >= 2 AND o.b1 > 0
), overall_monthly AS (
  SELECT scope, series, sale_month,
    CAST(COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'alc_ebook'), 0) AS DOUBLE) AS alc_revenue,
    CAST(COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'kenp'), 0) AS DOUBLE) AS kenp_revenue,
    CAST(COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'pod'), 0) AS DOUBLE) AS pod_revenue,
    CAST(COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'alc_ebook'), 0) + COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'kenp'), 0)
         + COALESCE(SUM(revenue_x) FILTER (WHERE channel = 'pod'), 0) AS DOUBLE) AS total_revenue
  FROM channel_monthly GROUP BY scope, series, sale_month
), scopes AS (SELECT * FROM (VALUES ('Total'), ('GB'), ('US')) AS s(scope)),
channels AS (SELECT * FROM (VALUES ('alc_ebook'), ('kenp'), ('pod')) AS c(channel))"""

SERIES_PREFIX = f"WITH {_SALES}"

MONTHLY_CHANNEL_SALES_SQL = f"{SERIES_PREFIX} SELECT * FROM monthly"
SERIES_SALES_SQL = f"{SERIES_PREFIX} SELECT * FROM sales"
SERIES_METADATA_SQL = f"{SERIES_PREFIX} SELECT * FROM metadata"
BOOK_CHANNEL_TOTALS_SQL = f"""{SERIES_PREFIX}
SELECT scope, series, book_number, alc_units, CAST(alc_x AS DOUBLE) AS alc_revenue, kenp_pages, CAST(kenp_x AS DOUBLE) AS kenp_revenue,
  pod_units, CAST(pod_x AS DOUBLE) AS pod_revenue, CAST(alc_x + kenp_x + pod_x AS DOUBLE) AS total_revenue FROM book_totals"""
READTHROUGH_CURVE_SQL = f"{SERIES_PREFIX} SELECT scope, channel, series, book_number, units, revenue, rt_from_1, rt_seq FROM curve"
READER_VALUE_CURVE_SQL = f"{SERIES_PREFIX} SELECT * FROM value_curve"
CHANNEL_SERIES_ROI_SQL = f"{SERIES_PREFIX} SELECT * FROM roi"
CHANNEL_MONTHLY_REVENUE_SQL = f"{SERIES_PREFIX} SELECT scope, channel, series, sale_month, CAST(revenue_x AS DOUBLE) AS revenue, pages FROM channel_monthly"
GENRE_SERIES_STATS_SQL = f"""{SERIES_PREFIX}
SELECT scope, channel, genre, COUNT(*) AS series_count, AVG(multiplier) AS avg_multiplier, AVG(avg_rt) AS avg_rt,
  CAST(SUM(CAST(total_revenue AS DECIMAL(38,12))) AS DOUBLE) AS total_revenue
FROM roi GROUP BY scope, channel, genre"""
OVERALL_SERIES_ROI_SQL = f"{SERIES_PREFIX} SELECT * FROM overall"
OVERALL_MONTHLY_REVENUE_SQL = f"{SERIES_PREFIX} SELECT * FROM overall_monthly"
CHANNEL_SUMMARY_SQL = f"""{SERIES_PREFIX}
SELECT s.scope, c.channel, COALESCE(a.n, 0) AS series_count, COALESCE(round_even(a.avg_m, 2), 0) AS avg_multiplier,
  CASE WHEN a.b1 > 0 THEN round_even(CAST(a.t AS DOUBLE) / CAST(a.b1 AS DOUBLE), 2) ELSE 0 END AS weighted_multiplier,
  COALESCE(round_even(CAST(a.t AS DOUBLE), 2), 0) AS total_revenue, COALESCE(round_even(a.avg_rt, 4), 0) AS avg_rt
FROM scopes s CROSS JOIN channels c LEFT JOIN (
  SELECT scope, channel, COUNT(*) AS n, AVG(multiplier) AS avg_m, SUM(CAST(total_revenue AS DECIMAL(38,12))) AS t,
         SUM(CAST(book1_revenue AS DECIMAL(38,12))) AS b1, AVG(avg_rt) AS avg_rt
  FROM roi GROUP BY scope, channel
) a ON a.scope = s.scope AND a.channel = c.channel"""
PORTFOLIO_SUMMARY_SQL = f"""{SERIES_PREFIX}
SELECT s.scope, COALESCE(a.n, 0) AS series_count, COALESCE(round_even(a.avg_m, 2), 0) AS avg_multiplier,
  CASE WHEN a.b1 > 0 THEN round_even(CAST(a.t AS DOUBLE) / CAST(a.b1 AS DOUBLE), 2) ELSE 0 END AS weighted_multiplier,
  COALESCE(round_even(a.med, 2), 0) AS median_multiplier, COALESCE(round_even(CAST(a.t AS DOUBLE), 2), 0) AS total_revenue
FROM scopes s LEFT JOIN (
  SELECT scope, COUNT(*) AS n, AVG(multiplier) AS avg_m, SUM(CAST(total_revenue AS DECIMAL(38,12))) AS t,
         SUM(CAST(book1_revenue AS DECIMAL(38,12))) AS b1, median(multiplier) AS med
  FROM overall GROUP BY scope
) a ON a.scope = s.scope"""
