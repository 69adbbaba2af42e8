"""Series dashboard queries: leaderboard, genre filters, drill-down, trend and export.

These answer what the series dashboard asks of the read-through results. The
nested JSON export keeps one document per scope and series plus one summary
per scope, so no document grows with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.ranking import ordered_row_number
from quire.operators.series import ALC, SERIES_PREFIX

LEADERBOARD_COLUMNS = ["series", "genre", "author", "books", "multiplier", "value_per_reader", "avg_rt", "total_revenue"]
# Columns of the all-channel leaderboard. Sort keys are shared with the channel
# leaderboard by name (multiplier, total_revenue, books, ...), so a chosen sort
# carries over when the dashboard switches between a channel and all channels.
OVERALL_LEADERBOARD_COLUMNS = [
    "series", "genre", "author", "books", "multiplier", "total_revenue", "book1_revenue",
    "alc_revenue", "kenp_revenue", "pod_revenue", "alc_share", "kenp_share", "pod_share",
]


def _leaderboard_order(rows: DataFrame, sort: str = "multiplier", descending: bool = True) -> list[Column]:
    """The chosen sort column (text ignoring case, missing text as '' and missing numbers as 0), then the series name.

    The name tie-break (case-insensitive, then exact) makes the order total, so
    ranks are stable from run to run.
    """
    if sort not in rows.columns:
        raise ValueError(f"unknown sort column {sort!r}; expected one of {rows.columns}")
    is_text = isinstance(rows.schema[sort].dataType, T.StringType)
    key = F.lower(F.coalesce(F.col(sort), F.lit(""))) if is_text else F.coalesce(F.col(sort).cast("double"), F.lit(0.0))
    return [
        key.desc() if descending else key.asc(),
        F.lower(F.col("series")).asc(),
        F.col("series").asc(),
    ]


def _leaderboard_rows(roi: DataFrame, scope: str, channel: str | None, genre: str | None, min_books: int) -> DataFrame:
    rows = roi.where((F.col("scope") == scope) & (F.col("books") >= min_books))
    if channel is not None:
        rows = rows.where(F.col("channel") == channel)
    if genre is not None:
        rows = rows.where(F.col("genre") == genre)
    return rows


def _ranked(rows: DataFrame, columns: list[str], sort: str, descending: bool) -> DataFrame:
    rows = rows.select(*columns)
    return ordered_row_number(rows, _leaderboard_order(rows, sort, descending), "rank").select("rank", *columns)


def series_leaderboard(
    roi: DataFrame,
    scope: str = "Total",
    channel: str = ALC,
    genre: str | None = None,
    min_books: int = 2,
    sort: str = "multiplier",
    descending: bool = True,
) -> DataFrame:
    """Series of one scope and channel ranked by a chosen column (multiplier, descending, by default).

    Text columns compare ignoring case and missing numbers count as 0; the
    series name breaks ties. Ranks run 1, 2, 3 without gaps; the numbering is a
    distributed sort, not a single-task window.
    """
    return _ranked(_leaderboard_rows(roi, scope, channel, genre, min_books), LEADERBOARD_COLUMNS, sort, descending)


def overall_leaderboard(
    overall: DataFrame,
    scope: str = "Total",
    genre: str | None = None,
    min_books: int = 2,
    sort: str = "multiplier",
    descending: bool = True,
) -> DataFrame:
    """The all-channel list: series of one scope from the all-channel multipliers, ranked like ``series_leaderboard``."""
    return _ranked(_leaderboard_rows(overall, scope, None, genre, min_books), OVERALL_LEADERBOARD_COLUMNS, sort, descending)


def top_series(roi: DataFrame, scope: str = "Total", channel: str = ALC, genre: str | None = None, min_books: int = 2) -> DataFrame:
    """The first leaderboard series (a top-1 report: the limit is the feature)."""
    rows = _leaderboard_rows(roi, scope, channel, genre, min_books)
    return rows.orderBy(*_leaderboard_order(rows)).limit(1).select("series")


def genre_facets(roi: DataFrame, overall: DataFrame) -> DataFrame:
    """Distinct non-empty genres per scope and channel, plus channel 'overall'."""
    per_channel = roi.select("scope", "channel", "genre")
    all_channels = overall.select("scope", F.lit("overall").alias("channel"), "genre")
    rows = per_channel.unionByName(all_channels)
    return rows.where(F.col("genre").isNotNull() & (F.col("genre") != "")).distinct()


def series_detail(curve: DataFrame, values: DataFrame, roi: DataFrame, series: DataFrame, scope: str = "Total") -> DataFrame:
    """Book curves of one series per channel, with units and revenue as a share of the channel's largest book.

    ``series`` is a one-row frame naming the series (for example ``top_series``).
    """
    keys = ["scope", "channel", "series", "book_number"]
    chosen = F.broadcast(series.select("series"))
    rows = curve.where(F.col("scope") == scope).join(chosen, "series", "inner")
    rows = rows.join(values, keys, "left")
    per_channel = Window.partitionBy("channel")
    max_u = F.max("units").over(per_channel).cast("double")
    max_r = F.max("revenue").over(per_channel)
    rows = rows.withColumns(
        {
            "units_pct": F.when(max_u > 0, F.col("units").cast("double") / max_u * 100.0).otherwise(F.lit(0.0)),
            "revenue_pct": F.when(max_r > 0, F.col("revenue") / max_r * 100.0).otherwise(F.lit(0.0)),
        }
    )
    summary = roi.select("scope", "channel", "series", "multiplier", "avg_rt")
    rows = rows.join(summary, ["scope", "channel", "series"], "left")
    return rows.select(
        "channel", "book_number", "units", "revenue", "rt_from_1", "rt_seq", "marginal_value", "cumulative_value",
        "units_pct", "revenue_pct", "multiplier", "avg_rt",
    )


def revenue_trend(overall_monthly: DataFrame, scope: str = "Total") -> DataFrame:
    """Min-max scaled monthly revenue per series (two months or more) and channel shares of the peak.

    A window per series holds that series' months only.
    """
    rows = overall_monthly.where(F.col("scope") == scope)
    w = Window.partitionBy("series")
    lo = F.min("total_revenue").over(w)
    hi = F.max("total_revenue").over(w)
    rows = rows.withColumns({"_n": F.count(F.lit(1)).over(w), "_lo": lo, "_hi": hi}).where(F.col("_n") >= 2)
    rng = F.col("_hi") - F.col("_lo")
    rng = F.when(rng == 0, F.lit(1.0)).otherwise(rng)
    peak = F.col("_hi")

    def rel(c: str) -> Column:
        return F.when(peak > 0, F.col(c) / peak).otherwise(F.lit(0.0))

    return rows.select(
        "series", "sale_month", "total_revenue",
        ((F.col("total_revenue") - F.col("_lo")) / rng).alias("scaled"),
        rel("alc_revenue").alias("alc_rel"),
        rel("kenp_revenue").alias("kenp_rel"),
        rel("pod_revenue").alias("pod_rel"),
    )


def sanitize_column(c: Column, dtype: T.DataType) -> Column:
    """At any nesting depth: NaN and +-infinity become 0, dates and timestamps ISO text."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(bad, F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: sanitize_column(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: sanitize_column(v, dtype.valueType))
    if isinstance(dtype, T.StructType):
        fields = [sanitize_column(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    return c


def sanitize_values(df: DataFrame) -> DataFrame:
    """Makes a frame safe for JSON: no NaN or infinity, dates as ISO strings."""
    return df.select(*[sanitize_column(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def _nest(df: DataFrame, keys: list[str], name: str, order_cols: list[str]) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[F.col(c) for c in order_cols], F.struct(*payload).alias("_v"))
    return df.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(ordered)), lambda x: x["_v"]).alias(name))


def series_documents(
    roi: DataFrame,
    curve: DataFrame,
    values: DataFrame,
    channel_monthly: DataFrame,
    overall: DataFrame,
    overall_monthly: DataFrame,
) -> DataFrame:
    """One nested document per scope and series: channel summaries, curves and monthly revenue.

    Lists are per series (books or months of one series), never catalogue-wide.
    """
    keys = ["scope", "channel", "series"]
    books = curve.drop("_b1_units", "_revenue_x").join(values, [*keys, "book_number"], "left")
    books = _nest(books, keys, "curve", ["book_number"])
    per_channel = roi.join(books, keys, "left")
    months = _nest(channel_monthly.drop("_revenue_x"), keys, "months", ["sale_month"])
    per_channel = per_channel.join(months, keys, "full")
    channels = per_channel.groupBy("scope", "series").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", F.struct(*[c for c in per_channel.columns if c not in keys])))).alias(
            "channels"
        )
    )
    o_months = _nest(overall_monthly, ["scope", "series"], "monthly", ["sale_month"])
    overall_s = overall.select("scope", "series", F.struct(*[c for c in overall.columns if c not in ("scope", "series")]).alias("overall"))
    docs = channels.join(overall_s, ["scope", "series"], "left").join(o_months, ["scope", "series"], "left")
    return sanitize_values(docs)


def scope_summaries(channel_summary: DataFrame, portfolio: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """One summary document per scope: channel summaries, portfolio figures and genre statistics."""
    ch = channel_summary.groupBy("scope").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", F.struct("series_count", "avg_multiplier", "weighted_multiplier", "total_revenue", "avg_rt")))).alias("channels")
    )
    gs = _nest(genre_stats, ["scope"], "genres", ["channel", "genre"])
    pf = portfolio.select("scope", F.struct(*[c for c in portfolio.columns if c != "scope"]).alias("portfolio"))
    return sanitize_values(pf.join(ch, "scope", "left").join(gs, "scope", "left"))


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

_BOARD = """board AS (
  SELECT row_number() OVER (ORDER BY COALESCE(multiplier, 0) DESC, lower(series), series) AS rank,
    series, genre, author, books, multiplier, value_per_reader, avg_rt, total_revenue
  FROM roi WHERE scope = 'Total' AND channel = 'alc_ebook' AND books >= 2
)"""
SERIES_LEADERBOARD_SQL = f"{SERIES_PREFIX}, {_BOARD} SELECT * FROM board"
OVERALL_LEADERBOARD_SQL = f"""{SERIES_PREFIX}
SELECT row_number() OVER (ORDER BY COALESCE(multiplier, 0) DESC, lower(series), series) AS rank,
  series, genre, author, books, multiplier, total_revenue, book1_revenue, alc_revenue, kenp_revenue, pod_revenue,
  alc_share, kenp_share, pod_share
FROM overall WHERE scope = 'Total' AND books >= 2"""
GENRE_FACETS_SQL = f"""{SERIES_PREFIX}
SELECT DISTINCT scope, channel, genre FROM (SELECT scope, channel, genre FROM roi UNION ALL SELECT scope, 'overall', genre FROM overall)
WHERE genre IS NOT NULL AND genre <> ''"""
SERIES_DETAIL_SQL = f"""{SERIES_PREFIX}, {_BOARD}
SELECT c.channel, c.book_number, c.units, c.revenue, c.rt_from_1, c.rt_seq, v.marginal_value, v.cumulative_value,
  CASE WHEN MAX(c.units) OVER w > 0 THEN CAST(c.units AS DOUBLE) / MAX(c.units) OVER w * 100 ELSE 0 END AS units_pct,
  CASE WHEN MAX(c.revenue) OVER w > 0 THEN c.revenue / MAX(c.revenue) OVER w * 100 ELSE 0 END AS revenue_pct,
  r.multiplier, r.avg_rt
FROM curve c
JOIN value_curve v ON v.scope = c.scope AND v.channel = c.channel AND v.series = c.series AND v.book_number = c.book_number
JOIN roi r ON r.scope = c.scope AND r.channel = c.channel AND r.series = c.series
WHERE c.scope = 'Total' AND c.series = (SELECT series FROM board WHERE rank = 1)
WINDOW w AS (PARTITION BY c.channel)"""
REVENUE_TREND_SQL = f"""{SERIES_PREFIX}
SELECT series, sale_month, total_revenue,
  (total_revenue - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS scaled,
  CASE WHEN hi > 0 THEN alc_revenue / hi ELSE 0 END AS alc_rel,
  CASE WHEN hi > 0 THEN kenp_revenue / hi ELSE 0 END AS kenp_rel,
  CASE WHEN hi > 0 THEN pod_revenue / hi ELSE 0 END AS pod_rel
FROM (SELECT *, COUNT(*) OVER w AS n, MIN(total_revenue) OVER w AS lo, MAX(total_revenue) OVER w AS hi
      FROM overall_monthly WHERE scope = 'Total' WINDOW w AS (PARTITION BY series))
WHERE n >= 2"""
