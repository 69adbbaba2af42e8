"""Launch comparison: how a book's first 30 days, 90 days or 12 months rank.

Every book and every milestone is scored in one plan; reports then pick the
books that are due. The daily feeds are joined with each book's first days by
product before they are summed, since most days lie outside every window;
adaptive execution splits the join of a hot title.

Metrics are carried as exact sums (``_units_x``, ``_revenue_x``, ``_kenp_x``)
so leave-one-out peer means, ``(group sum - own) / (n - 1)``, are exact before
the final cast to double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.exprs import EXACT, round_int, territory_of
from quire.functions.ranking import count_at_or_below
from quire.operators.attribution import title_products

METRICS = ["units", "revenue", "kenp"]
PEER_GROUPS = ["catalogue", "genre", "author"]
META = ["title", "author", "genre", "subgenre", "pub_date", "pub_month"]


def _milestone_days(settings: Settings) -> Column:
    return F.create_map(*[x for name, days in settings.milestones for x in (F.lit(name), F.lit(days))])


def launch_cohort(editions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ebook editions old enough for each milestone, with their title's lowest ASIN and POD ISBN.

    One row per milestone and editions row (repeats stay); ``days`` is the milestone age.
    """
    ms = F.array(*[F.struct(F.lit(n).alias("milestone"), F.lit(d).alias("days")) for n, d in settings.milestones])
    age = F.datediff(F.lit(settings.as_of), F.col("pub_date"))
    ebooks = editions.where((F.col("format") == "Ebook") & F.col("pub_date").isNotNull())
    reached = ebooks.select(
        "edition_id", "title", "author", "genre", "subgenre", "pub_date",
        F.explode(F.filter(ms, lambda m: age >= m["days"])).alias("_m"),
    )
    products = title_products(editions).withColumnRenamed("asin", "t_asin").withColumnRenamed("paperback_isbn", "t_isbn")
    return reached.join(products, "title", "left").select(
        F.col("_m.milestone").alias("milestone"),
        "edition_id", "title", "author", "genre", "subgenre", "pub_date",
        F.date_format("pub_date", "yyyy-MM").alias("pub_month"),
        F.col("t_asin").alias("asin"),
        F.col("t_isbn").alias("isbn"),
        F.col("_m.days").alias("days"),
    )


def _sales(df: DataFrame, product: Column, date_col: str, units_col: str, settings: Settings) -> DataFrame:
    """Feed rows by product, day and territory, NULL measures counted as 0."""
    return df.select(
        product.alias("product"), F.col(date_col).alias("sale_date"), territory_of("marketplace", settings).alias("territory"),
        F.coalesce(F.col(units_col), F.lit(0)).alias("units"),
        F.coalesce(F.col("royalty_gbp"), F.lit(0)).alias("royalty"),
    )


def _window_totals(cohort: DataFrame, key: str, sales: DataFrame) -> DataFrame:
    """Sales of each cohort row's product inside ``[pub_date, pub_date + days - 1]``.

    Rows are joined before they are summed, since most days lie outside every window:
    the feed moves once at most, and what remains of it is summed by book.
    """
    c = cohort.select("milestone", "edition_id", F.col(key).alias("_product"), "pub_date", "days").distinct()
    j = c.join(
        sales,
        (c["_product"] == sales["product"])
        & (sales["sale_date"] >= c["pub_date"])
        & (sales["sale_date"] <= F.date_add(c["pub_date"], c["days"] - 1)),
        "inner",
    )
    return j.groupBy("milestone", "edition_id", "territory").agg(
        F.sum("units").alias("units"), F.sum("royalty").alias("revenue")
    )


def _daily_cohort(cohort: DataFrame, settings: Settings) -> DataFrame:
    return cohort.where(F.col("milestone").isin(*settings.daily_milestones))


def launch_sales(cohort: DataFrame, ebook: DataFrame, paperback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ebook plus paperback units and royalty in each book's first days, per territory.

    Paperback totals are added onto ebook totals, so a territory with paperback
    sales but no ebook rows is absent.
    """
    c = _daily_cohort(cohort, settings)
    eb = _window_totals(c, "asin", _sales(ebook, F.col("asin"), "royalty_date", "net_units_sold", settings))
    pb = _window_totals(c, "isbn", _sales(paperback, F.col("isbn").cast("string"), "royalty_date", "net_units_sold", settings))
    pb = pb.select("milestone", "edition_id", "territory", F.col("units").alias("_pu"), F.col("revenue").alias("_pr"))
    j = eb.join(pb, ["milestone", "edition_id", "territory"], "left")
    return j.select(
        "milestone", "edition_id", "territory",
        (F.col("units") + F.coalesce(F.col("_pu"), F.lit(0))).cast("long").alias("units"),
        (F.col("revenue") + F.coalesce(F.col("_pr"), F.lit(0))).cast("decimal(18,6)").alias("revenue"),
    )


def launch_page_reads(cohort: DataFrame, kenp: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Subscription pages read and their royalty in each book's first days, per territory."""
    c = _daily_cohort(cohort, settings)
    t = _window_totals(c, "asin", _sales(kenp, F.col("asin"), "read_date", "kenp", settings))
    return t.select(
        "milestone", "edition_id", "territory",
        F.col("units").cast("long").alias("kenp"),
        F.col("revenue").cast("decimal(18,6)").alias("kenp_revenue"),
    )


def first_year_sales(editions: DataFrame, monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The publication month and the next eleven from monthly royalties, per edition and territory.

    Units count the unit-sale plans, revenue every plan, and KENP the books
    read on the page-read plan; NULL counts as 0.
    """
    name = settings.yearly_milestone
    days = dict(settings.milestones)[name]
    books = (
        editions.where(
            (F.col("format") == "Ebook")
            & F.col("pub_date").isNotNull()
            & (F.datediff(F.lit(settings.as_of), F.col("pub_date")) >= days)
        )
        .select("edition_id", "title", "author", "pub_date", "genre", "subgenre")
        .distinct()
    )
    first = F.trunc(books["pub_date"], "month")
    j = books.join(
        monthly,
        (books["edition_id"] == monthly["edition_id"])
        & (monthly["sale_month"] >= first)
        & (monthly["sale_month"] <= F.add_months(first, 11)),
        "inner",
    )
    plan = F.col("payout_plan")
    return j.groupBy(books["edition_id"], territory_of("marketplace", settings).alias("territory")).agg(
        F.sum(F.when(plan.isin(*settings.unit_plans), F.coalesce(F.col("net_units_sold"), F.lit(0))).otherwise(0))
        .cast("long")
        .alias("units"),
        F.sum(F.coalesce(F.col("gbp_revenue"), F.lit(0))).cast("decimal(18,6)").alias("revenue"),
        F.sum(F.when(plan == settings.kenp_plan, F.coalesce(F.col("ku_books_read"), F.lit(0.0))).otherwise(0.0))
        .cast(EXACT)
        .alias("_kenp_x"),
    ).select(
        F.lit(name).alias("milestone"), "edition_id", "territory", "units", "revenue",
        F.col("_kenp_x").cast("double").alias("kenp"), "_kenp_x",
    )


def by_territory(sales: DataFrame, page_reads: DataFrame, first_year: DataFrame) -> DataFrame:
    """Launch metrics per milestone, edition and territory with exact sums.

    Daily milestones take pages (not their royalty) from page reads, 0 when
    absent; the yearly milestone takes books read from the monthly report.
    """
    pages = page_reads.select("milestone", "edition_id", "territory", F.col("kenp").alias("_pages"))
    daily = sales.join(pages, ["milestone", "edition_id", "territory"], "left").select(
        "milestone", "edition_id", "territory",
        F.col("units").cast(EXACT).alias("_units_x"),
        F.col("revenue").cast(EXACT).alias("_revenue_x"),
        F.coalesce(F.col("_pages"), F.lit(0)).cast(EXACT).alias("_kenp_x"),
    )
    yearly = first_year.select(
        "milestone", "edition_id", "territory",
        F.col("units").cast(EXACT).alias("_units_x"),
        F.col("revenue").cast(EXACT).alias("_revenue_x"),
        F.col("_kenp_x").cast(EXACT).alias("_kenp_x"),
    )
    return _with_doubles(daily.unionByName(yearly))


def _with_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns({m: F.col(f"_{m}_x").cast("double") for m in METRICS})


def launch_totals(territory_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Metrics per milestone and edition summed over territories, with book metadata.

    Metadata is the least value per column among the edition's cohort rows.
    Keeps the exact ``_*_x`` sums for peer means.
    """
    sums = territory_rows.groupBy("milestone", "edition_id").agg(*[F.sum(f"_{m}_x").cast(EXACT).alias(f"_{m}_x") for m in METRICS])
    meta = cohort.groupBy("milestone", "edition_id").agg(*[F.min(c).alias(c) for c in META])
    return _with_doubles(sums.join(meta, ["milestone", "edition_id"], "inner")).select(
        "milestone", "edition_id", *META, *METRICS, *[f"_{m}_x" for m in METRICS]
    )


def public_totals(totals: DataFrame) -> DataFrame:
    return totals.select("milestone", "edition_id", *META, *METRICS)


def _peer_label(c: str) -> Column:
    empty = F.col(c).isNull() | (F.col(c) == "")
    return F.when(empty, F.lit("Unknown")).otherwise(F.col(c))


def peer_wide(totals: DataFrame) -> DataFrame:
    """Leave-one-out peer counts and means per edition, one column set per peer group.

    Group sums are aggregated once per (milestone[, genre | author]) and joined
    back; the per-milestone sums are one row per milestone.
    """
    out = totals
    sums = [F.sum(f"_{m}_x").alias(f"_s_{m}") for m in METRICS] + [F.count(F.lit(1)).alias("_n")]
    for group, key in (("catalogue", None), ("genre", "genre"), ("author", "author")):
        keys = ["milestone"] + ([key] if key else [])
        base = totals if key is None else totals.where(F.col(key).isNotNull() & (F.col(key) != ""))
        g = base.groupBy(*keys).agg(*sums)
        g = F.broadcast(g) if key is None else g
        out = out.join(g, keys, "left")
        peers = F.coalesce(F.col("_n") - 1, F.lit(0))
        cols = {
            f"{group}_peers": peers.cast("long"),
            f"{group}_label": F.lit("All") if key is None else _peer_label(key),
        }
        for m in METRICS:
            mean = (F.col(f"_s_{m}") - F.col(f"_{m}_x")).cast("double") / peers.cast("double")
            cols[f"{group}_{m}"] = F.when(peers > 0, mean).otherwise(F.lit(0.0))
        out = out.withColumns(cols).drop(*[f"_s_{m}" for m in METRICS], "_n")
    return out


def peer_averages(wide: DataFrame) -> DataFrame:
    """Long form of ``peer_wide``: one row per edition and peer group."""
    entries = [
        F.struct(
            F.lit(g).alias("peer_group"),
            F.col(f"{g}_label").alias("label"),
            F.col(f"{g}_peers").alias("peers"),
            *[F.col(f"{g}_{m}").alias(f"avg_{m}") for m in METRICS],
        )
        for g in PEER_GROUPS
    ]
    return wide.select("milestone", "edition_id", F.inline(F.array(*entries)))


def _long_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]
    return df.select(*keys, F.inline(F.array(*entries)))


def _percentile(below: Column, n: Column, no_peers: Column | None) -> Column:
    p = F.least(F.lit(99), F.greatest(F.lit(1), round_int(below.cast("double") / n.cast("double") * 100.0)))
    return F.when(n > 0, p).otherwise(no_peers).cast("long")


def catalogue_percentiles(totals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each book's rank among the other books of its milestone, per metric, clamped to 1-99.

    percentile = round(peers with value <= own / peers * 100); 50 with no peers.
    """
    long = _long_metrics(totals, ["milestone", "edition_id"])
    ranked = count_at_or_below(long, ["milestone", "metric"], "value", settings.rank_buckets)
    n = F.col("_group_n") - 1
    below = F.col("_at_or_below") - 1
    return ranked.select(
        "milestone", "edition_id", "metric", "value", n.alias("peers"),
        _percentile(below, n, F.lit(50)).alias("percentile"),
    )


def market_percentiles(territory_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The same rank within each territory; a market where the book has no peers is omitted."""
    long = _long_metrics(territory_rows, ["milestone", "edition_id", "territory"])
    ranked = count_at_or_below(long, ["milestone", "territory", "metric"], "value", settings.rank_buckets)
    n = F.col("_group_n") - 1
    below = F.col("_at_or_below") - 1
    return ranked.where(n > 0).select(
        "milestone", "edition_id", "territory", "metric", "value", n.alias("peers"),
        _percentile(below, n, None).alias("percentile"),
    )


def percentile_wide(percentiles: DataFrame) -> DataFrame:
    return percentiles.groupBy("milestone", "edition_id").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("percentile"))).alias(f"{m}_pct") for m in METRICS]
    )


def _score_label(score: Column) -> Column:
    return (
        F.when(score >= 80, F.lit("Strong performer"))
        .when(score >= 60, F.lit("Above average"))
        .when(score >= 40, F.lit("Average"))
        .when(score >= 20, F.lit("Below average"))
        .otherwise(F.lit("Needs attention"))
    )


def launch_score(pct_wide: DataFrame) -> DataFrame:
    """Rounded mean of the three catalogue percentiles, with a label and a colour band."""
    total = sum((F.col(f"{m}_pct") for m in METRICS), F.lit(0))
    score = round_int(total.cast("double") / float(len(METRICS)))
    band = F.when(F.col("score") >= 60, F.lit("green")).when(F.col("score") >= 35, F.lit("amber")).otherwise(F.lit("red"))
    return (
        pct_wide.select("milestone", "edition_id", score.alias("score"))
        .withColumn("label", _score_label(F.col("score")))
        .withColumn("band", band)
    )


def metric_health(totals: DataFrame, peers: DataFrame) -> DataFrame:
    """Each metric as a ratio to its peer mean, with a health label, per peer group."""
    vals = totals.select("milestone", "edition_id", *METRICS)
    j = peers.join(vals, ["milestone", "edition_id"], "inner")
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"avg_{m}").alias("mean")) for m in METRICS]
    long = j.select("milestone", "edition_id", "peer_group", "peers", F.inline(F.array(*entries)))
    ratio = F.when((F.col("peers") > 0) & (F.col("mean") != 0), F.col("value") / F.col("mean"))
    health = (
        F.when(F.col("ratio").isNull(), F.lit("No data"))
        .when(F.col("ratio") >= 1.15, F.lit("Above avg"))
        .when(F.col("ratio") >= 0.85, F.lit("On track"))
        .otherwise(F.lit("Below avg"))
    )
    return (
        long.withColumn("ratio", ratio)
        .withColumn("health", health)
        .withColumn("pct", round_int(F.col("ratio") * 100.0))
        .select("milestone", "edition_id", "peer_group", "metric", "value", "mean", "ratio", "health", "pct")
    )


def percentile_bands(catalogue: DataFrame, market: DataFrame) -> DataFrame:
    """Display text and colour band for every catalogue and market percentile."""
    rows = catalogue.select("milestone", "edition_id", F.lit("catalogue").alias("scope"), "metric", "percentile").unionByName(
        market.select("milestone", "edition_id", F.col("territory").alias("scope"), "metric", "percentile")
    )
    p = F.col("percentile")
    text = F.when(p > 50, F.concat(F.lit("Top "), (100 - p).cast("string"), F.lit("%"))).otherwise(
        F.concat(F.lit("Bottom "), p.cast("string"), F.lit("%"))
    )
    band = F.when(p >= 65, F.lit("green")).when(p >= 35, F.lit("amber")).otherwise(F.lit("red"))
    return rows.withColumn("text", text).withColumn("band", band)


# Metrics in the order that breaks ties between equally good (or bad) ratios.
HIGHLIGHT_ORDER = ["revenue", "units", "kenp"]


def launch_highlights(wide: DataFrame, *keep: str) -> DataFrame:
    """Best and worst metric by ratio to the catalogue mean, after the ``keep`` columns of ``wide``.

    A metric whose mean is not above 0 scores 0 for best and 999 for worst and
    is reported as NULL; worst is NULL when it is the same metric as best.
    """
    best_items, worst_items = [], []
    for i, m in enumerate(HIGHLIGHT_ORDER):
        mean = F.col(f"catalogue_{m}")
        ok = mean > 0
        r = F.col(m) / mean
        best_items.append(F.struct(F.when(ok, r).otherwise(0.0).alias("s"), F.lit(-i).alias("o"), F.lit(m).alias("m"), ok.alias("ok")))
        worst_items.append(F.struct(F.when(ok, r).otherwise(999.0).alias("s"), F.lit(i).alias("o"), F.lit(m).alias("m"), ok.alias("ok")))
    best = F.array_max(F.array(*best_items))
    worst = F.array_min(F.array(*worst_items))
    w = wide.select("milestone", "edition_id", *keep, best.alias("_b"), worst.alias("_w"))
    same = F.col("_w.m") == F.col("_b.m")
    return w.select(
        "milestone", "edition_id", *keep,
        F.when(F.col("_b.ok"), F.col("_b.m")).alias("best_metric"),
        F.when(F.col("_b.ok"), F.col("_b.s")).alias("best_ratio"),
        F.when(~same & F.col("_w.ok"), F.col("_w.m")).alias("worst_metric"),
        F.when(~same & F.col("_w.ok"), F.col("_w.s")).alias("worst_ratio"),
    )


MILESTONE_TEXT = {"30d": "30 days", "90d": "90 days", "12m": "12 months"}
METRIC_TEXT = {"revenue": "Revenue", "units": "Units sold", "kenp": "KENP reads"}


def _text_of(key: str, texts: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(part) for pair in texts.items() for part in pair])[F.col(key)]


def launch_summaries(wide: DataFrame) -> DataFrame:
    """Up to three sentences per launch: revenue against the catalogue, the standout metric, the one to watch."""

    def pounds(c: str) -> Column:
        return F.concat(F.lit("£"), F.format_number(round_int(c), 0))

    def highlight(intro: str, which: str) -> Column:
        share = round_int(F.col(f"{which}_ratio") * 100.0).cast("string")
        return F.concat(F.lit(f"{intro}: "), _text_of(f"{which}_metric", METRIC_TEXT), F.lit(" at "), share, F.lit("% of average."))

    against = F.concat(
        F.lit("At "), _text_of("milestone", MILESTONE_TEXT), F.lit(", total revenue is "), pounds("revenue"),
        F.lit(" vs the catalogue average of "), pounds("catalogue_revenue"), F.lit("."),
    )
    # A missing highlight makes its sentence NULL, which concat_ws leaves out.
    summary = F.concat_ws(" ", against, highlight("Standout", "best"), highlight("Watch", "worst"))
    return launch_highlights(wide, "revenue", "catalogue_revenue").select("milestone", "edition_id", summary.alias("summary"))


def milestones_due(totals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Books whose milestone falls exactly on the report date (no tolerance)."""
    days = _milestone_days(settings)[F.col("milestone")]
    return totals.where(F.datediff(F.lit(settings.as_of), F.col("pub_date")) == days).select(
        "milestone", "edition_id", "title", "pub_date"
    )


SCORECARD_COLUMNS = [
    "milestone", "edition_id", "title", "author", "genre", "pub_date", "units", "revenue", "kenp",
    "cat_peers", "cat_units", "cat_revenue", "cat_kenp",
    "genre_label", "genre_peers", "genre_units", "genre_revenue", "genre_kenp",
    "author_label", "author_peers", "author_units", "author_revenue", "author_kenp",
    "units_pct", "revenue_pct", "kenp_pct", "score", "label", "band", "best_metric", "worst_metric",
]


def scorecards(wide: DataFrame, pct_wide: DataFrame, score: DataFrame, highlights: DataFrame) -> DataFrame:
    """One scorecard row for every book and milestone, ranked against the full cohort."""
    keys = ["milestone", "edition_id"]
    renamed = wide.withColumnsRenamed(
        {"catalogue_peers": "cat_peers", "catalogue_units": "cat_units", "catalogue_revenue": "cat_revenue", "catalogue_kenp": "cat_kenp"}
    )
    j = renamed.join(pct_wide, keys, "inner").join(score, keys, "inner").join(highlights, keys, "inner")
    return j.select(*SCORECARD_COLUMNS)


# Reference SQL (DuckDB, over views named like the raw tables, report date 2025-01-01) used by the tests.

LAUNCH_SALES_SQL = """
WITH titles AS (
  SELECT title, MIN(CASE WHEN "format" = 'Ebook' THEN asin END) AS asin,
         MIN(CASE WHEN "format" = 'POD' THEN isbn END) AS isbn
  FROM editions WHERE title IS NOT NULL GROUP BY title
), cohort AS (
  SELECT DISTINCT m.milestone, m.days, e.edition_id, e.pub_date, t.asin, t.isbn
  FROM editions e
  CROSS JOIN (VALUES ('30d', 30), ('90d', 90)) AS m(milestone, days)
  LEFT JOIN titles t ON e.title = t.title
  WHERE e."format" = 'Ebook' AND e.pub_date IS NOT NULL AND DATE '2025-01-01' - e.pub_date >= m.days
), eb AS (
  SELECT c.milestone, c.edition_id, CASE WHEN s.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
         SUM(COALESCE(s.net_units_sold, 0)) AS units, SUM(COALESCE(s.royalty_gbp, 0)) AS revenue
  FROM cohort c JOIN ebook_daily s ON s.asin = c.asin AND s.royalty_date BETWEEN c.pub_date AND c.pub_date + (c.days - 1)
  GROUP BY ALL
), pb AS (
  SELECT c.milestone, c.edition_id, CASE WHEN s.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
         SUM(COALESCE(s.net_units_sold, 0)) AS units, SUM(COALESCE(s.royalty_gbp, 0)) AS revenue
  FROM cohort c JOIN paperback_daily s
    ON CAST(s.isbn AS VARCHAR) = c.isbn AND s.royalty_date BETWEEN c.pub_date AND c.pub_date + (c.days - 1)
  GROUP BY ALL
)
SELECT eb.milestone, eb.edition_id, eb.territory,
       CAST(eb.units + COALESCE(pb.units, 0) AS BIGINT) AS units,
       CAST(eb.revenue + COALESCE(pb.revenue, 0) AS DECIMAL(18,6)) AS revenue
FROM eb LEFT JOIN pb USING (milestone, edition_id, territory)
"""

FIRST_YEAR_SALES_SQL = """
WITH books AS (
  SELECT DISTINCT edition_id, title, author, pub_date, genre, subgenre FROM editions
  WHERE "format" = 'Ebook' AND pub_date IS NOT NULL AND DATE '2025-01-01' - pub_date >= 365
)
SELECT '12m' AS milestone, b.edition_id, CASE WHEN m.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END AS territory,
  CAST(SUM(CASE WHEN m.payout_plan IN ('Standard', 'Pre Order') THEN COALESCE(m.net_units_sold, 0) ELSE 0 END) AS BIGINT) AS units,
  CAST(SUM(COALESCE(m.gbp_revenue, 0)) AS DECIMAL(18,6)) AS revenue,
  SUM(CASE WHEN m.payout_plan = 'Kindle Edition Normalized Pages (KENP)' THEN COALESCE(m.ku_books_read, 0) ELSE 0 END) AS kenp
FROM books b JOIN monthly_royalties m ON m.edition_id = b.edition_id
  AND m.sale_month >= CAST(date_trunc('month', b.pub_date) AS DATE)
  AND m.sale_month <= CAST(date_trunc('month', b.pub_date) + INTERVAL 11 MONTH AS DATE)
GROUP BY ALL
"""

_GB = "CASE WHEN s.marketplace = 'Amazon.co.uk' THEN 'GB' ELSE 'US' END"

_COHORT = """titles AS (
  SELECT title, MIN(CASE WHEN "format" = 'Ebook' THEN asin END) AS asin,
         MIN(CASE WHEN "format" = 'POD' THEN isbn END) AS isbn
  FROM editions WHERE title IS NOT NULL GROUP BY title
), cohort AS (
  SELECT m.milestone, m.days, e.edition_id, e.title, e.author, e.genre, e.subgenre, e.pub_date,
         strftime(e.pub_date, '%Y-%m') AS pub_month, t.asin, t.isbn
  FROM editions e
  CROSS JOIN (VALUES ('30d', 30), ('90d', 90), ('12m', 365)) AS m(milestone, days)
  LEFT JOIN titles t ON e.title = t.title
  WHERE e."format" = 'Ebook' AND e.pub_date IS NOT NULL AND DATE '2025-01-01' - e.pub_date >= m.days
), daily_cohort AS (SELECT DISTINCT milestone, days, edition_id, pub_date, asin, isbn FROM cohort WHERE milestone IN ('30d', '90d'))"""

_WINDOW = "s.{d} BETWEEN c.pub_date AND c.pub_date + (c.days - 1)"

_SALES = f"""eb AS (
  SELECT c.milestone, c.edition_id, {_GB} AS territory, SUM(COALESCE(s.net_units_sold, 0)) AS units,
         SUM(COALESCE(s.royalty_gbp, 0)) AS revenue
  FROM daily_cohort c JOIN ebook_daily s ON s.asin = c.asin AND {_WINDOW.format(d='royalty_date')} GROUP BY ALL
), pb AS (
  SELECT c.milestone, c.edition_id, {_GB} AS territory, SUM(COALESCE(s.net_units_sold, 0)) AS units,
         SUM(COALESCE(s.royalty_gbp, 0)) AS revenue
  FROM daily_cohort c JOIN paperback_daily s ON CAST(s.isbn AS VARCHAR) = c.isbn AND {_WINDOW.format(d='royalty_date')} GROUP BY ALL
), sales AS (
  SELECT eb.milestone, eb.edition_id, eb.territory, CAST(eb.units + COALESCE(pb.units, 0) AS BIGINT) AS units,
         CAST(eb.revenue + COALESCE(pb.revenue, 0) AS DECIMAL(18,6)) AS revenue
  FROM eb LEFT JOIN pb USING (milestone, edition_id, territory)
), reads AS (
  SELECT c.milestone, c.edition_id, {_GB} AS territory, CAST(SUM(COALESCE(s.kenp, 0)) AS BIGINT) AS kenp,
         CAST(SUM(COALESCE(s.royalty_gbp, 0)) AS DECIMAL(18,6)) AS kenp_revenue
  FROM daily_cohort c JOIN kenp_daily s ON s.asin = c.asin AND {_WINDOW.format(d='read_date')} GROUP BY ALL
), first_year AS ({FIRST_YEAR_SALES_SQL}),
by_territory AS (
  SELECT s.milestone, s.edition_id, s.territory, CAST(s.units AS DECIMAL(38,12)) AS units,
         CAST(s.revenue AS DECIMAL(38,12)) AS revenue, CAST(COALESCE(r.kenp, 0) AS DECIMAL(38,12)) AS kenp
  FROM sales s LEFT JOIN reads r USING (milestone, edition_id, territory)
  UNION ALL
  SELECT milestone, edition_id, territory, CAST(units AS DECIMAL(38,12)), CAST(revenue AS DECIMAL(38,12)), CAST(kenp AS DECIMAL(38,12))
  FROM first_year
), totals_x AS (
  SELECT b.milestone, b.edition_id, m.title, m.author, m.genre, m.subgenre, m.pub_date, m.pub_month,
         SUM(b.units) AS units, SUM(b.revenue) AS revenue, SUM(b.kenp) AS kenp
  FROM by_territory b JOIN (
    SELECT milestone, edition_id, MIN(title) AS title, MIN(author) AS author, MIN(genre) AS genre, MIN(subgenre) AS subgenre,
           MIN(pub_date) AS pub_date, MIN(pub_month) AS pub_month FROM cohort GROUP BY milestone, edition_id
  ) m USING (milestone, edition_id)
  GROUP BY b.milestone, b.edition_id, m.title, m.author, m.genre, m.subgenre, m.pub_date, m.pub_month
), totals AS (
  SELECT milestone, edition_id, title, author, genre, subgenre, pub_date, pub_month,
         CAST(units AS DOUBLE) AS units, CAST(revenue AS DOUBLE) AS revenue, CAST(kenp AS DOUBLE) AS kenp FROM totals_x
)"""

_BASE = f"{_COHORT}, {_SALES}"


def _loo(group: str, key: str | None) -> str:
    if key is None:
        part, ok, label = "milestone", "TRUE", "'All'"
    else:
        part = f"milestone, {key}"
        ok = f"{key} IS NOT NULL AND {key} <> ''"
        label = f"CASE WHEN {ok} THEN {key} ELSE 'Unknown' END"
    peers = f"CASE WHEN {ok} THEN COUNT(*) OVER (PARTITION BY {part}, ({ok})) - 1 ELSE 0 END"
    def avg(m):
        return (f"CASE WHEN {ok} AND COUNT(*) OVER (PARTITION BY {part}, ({ok})) > 1 THEN "
                f"CAST(SUM({m}) OVER (PARTITION BY {part}, ({ok})) - {m} AS DOUBLE) / (COUNT(*) OVER (PARTITION BY {part}, ({ok})) - 1) ELSE 0 END")
    return (f"SELECT milestone, edition_id, '{group}' AS peer_group, {label} AS label, {peers} AS peers, "
            f"{avg('units')} AS avg_units, {avg('revenue')} AS avg_revenue, {avg('kenp')} AS avg_kenp FROM totals_x")


_PEERS = f"""peers AS ({_loo('catalogue', None)} UNION ALL {_loo('genre', 'genre')} UNION ALL {_loo('author', 'author')})"""

_LONG = """long AS (
  SELECT t.milestone, t.edition_id, m.metric, m.value FROM totals t
  CROSS JOIN LATERAL (VALUES ('units', t.units), ('revenue', t.revenue), ('kenp', t.kenp)) AS m(metric, value)
)"""

_PCT = "least(99, greatest(1, CAST(round_even(CAST(below AS DOUBLE) / n * 100, 0) AS BIGINT)))"

_CAT = f"""cat AS (
  SELECT milestone, edition_id, metric, value, n AS peers, CASE WHEN n > 0 THEN {_PCT} ELSE 50 END AS percentile
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY milestone, metric) - 1 AS n,
               COUNT(*) OVER (PARTITION BY milestone, metric ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS below
        FROM long)
)"""

_MARKET = f"""market AS (
  SELECT milestone, edition_id, territory, metric, value, n AS peers, {_PCT} AS percentile
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY milestone, territory, metric) - 1 AS n,
               COUNT(*) OVER (PARTITION BY milestone, territory, metric ORDER BY value
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS below
        FROM (SELECT b.milestone, b.edition_id, b.territory, m.metric, m.value FROM by_territory b
              CROSS JOIN LATERAL (VALUES ('units', CAST(b.units AS DOUBLE)), ('revenue', CAST(b.revenue AS DOUBLE)),
                                         ('kenp', CAST(b.kenp AS DOUBLE))) AS m(metric, value)))
  WHERE n > 0
)"""

_SCORE = """score AS (
  SELECT milestone, edition_id, score,
    CASE WHEN score >= 80 THEN 'Strong performer' WHEN score >= 60 THEN 'Above average' WHEN score >= 40 THEN 'Average'
         WHEN score >= 20 THEN 'Below average' ELSE 'Needs attention' END AS label,
    CASE WHEN score >= 60 THEN 'green' WHEN score >= 35 THEN 'amber' ELSE 'red' END AS band
  FROM (SELECT milestone, edition_id, CAST(round_even(SUM(percentile) / 3.0, 0) AS BIGINT) AS score FROM cat GROUP BY ALL)
)"""

_HIGHLIGHTS = """hl AS (
  SELECT milestone, edition_id,
    CASE WHEN b_ok THEN b_metric END AS best_metric, CASE WHEN b_ok THEN b_ratio END AS best_ratio,
    CASE WHEN w_metric <> b_metric AND w_ok THEN w_metric END AS worst_metric,
    CASE WHEN w_metric <> b_metric AND w_ok THEN w_ratio END AS worst_ratio
  FROM (
    SELECT milestone, edition_id,
      arg_max(metric, [best_s, -ord]) AS b_metric, arg_max(ratio, [best_s, -ord]) AS b_ratio, arg_max(ok, [best_s, -ord]) AS b_ok,
      arg_min(metric, [worst_s, ord]) AS w_metric, arg_min(ratio, [worst_s, ord]) AS w_ratio, arg_min(ok, [worst_s, ord]) AS w_ok
    FROM (
      SELECT t.milestone, t.edition_id, m.metric, m.ord, m.mean > 0 AS ok,
        CASE WHEN m.mean > 0 THEN m.value / m.mean END AS ratio,
        CASE WHEN m.mean > 0 THEN m.value / m.mean ELSE 0 END AS best_s,
        CASE WHEN m.mean > 0 THEN m.value / m.mean ELSE 999 END AS worst_s
      FROM totals t JOIN peers p ON p.milestone = t.milestone AND p.edition_id = t.edition_id AND p.peer_group = 'catalogue'
      CROSS JOIN LATERAL (VALUES ('revenue', 0, t.revenue, p.avg_revenue), ('units', 1, t.units, p.avg_units),
                                 ('kenp', 2, t.kenp, p.avg_kenp)) AS m(metric, ord, value, mean)
    ) GROUP BY milestone, edition_id
  )
)"""

_DUE = """due AS (
  SELECT milestone, edition_id, title, pub_date FROM totals
  WHERE DATE '2025-01-01' - pub_date = CASE milestone WHEN '30d' THEN 30 WHEN '90d' THEN 90 WHEN '12m' THEN 365 END
)"""

_CARDS = """cards AS (
  SELECT t.milestone, t.edition_id, t.title, t.author, t.genre, t.pub_date, t.units, t.revenue, t.kenp,
    c.peers AS cat_peers, c.avg_units AS cat_units, c.avg_revenue AS cat_revenue, c.avg_kenp AS cat_kenp,
    g.label AS genre_label, g.peers AS genre_peers, g.avg_units AS genre_units, g.avg_revenue AS genre_revenue, g.avg_kenp AS genre_kenp,
    a.label AS author_label, a.peers AS author_peers, a.avg_units AS author_units, a.avg_revenue AS author_revenue, a.avg_kenp AS author_kenp,
    pu.percentile AS units_pct, pr.percentile AS revenue_pct, pk.percentile AS kenp_pct, s.score, s.label, s.band,
    h.best_metric, h.worst_metric
  FROM totals t
  JOIN peers c ON c.milestone = t.milestone AND c.edition_id = t.edition_id AND c.peer_group = 'catalogue'
  JOIN peers g ON g.milestone = t.milestone AND g.edition_id = t.edition_id AND g.peer_group = 'genre'
  JOIN peers a ON a.milestone = t.milestone AND a.edition_id = t.edition_id AND a.peer_group = 'author'
  JOIN cat pu ON pu.milestone = t.milestone AND pu.edition_id = t.edition_id AND pu.metric = 'units'
  JOIN cat pr ON pr.milestone = t.milestone AND pr.edition_id = t.edition_id AND pr.metric = 'revenue'
  JOIN cat pk ON pk.milestone = t.milestone AND pk.edition_id = t.edition_id AND pk.metric = 'kenp'
  JOIN score s ON s.milestone = t.milestone AND s.edition_id = t.edition_id
  JOIN hl h ON h.milestone = t.milestone AND h.edition_id = t.edition_id
)"""

LAUNCH_COHORT_SQL = f"WITH {_COHORT} SELECT milestone, edition_id, title, author, genre, subgenre, pub_date, pub_month, asin, isbn FROM cohort"
LAUNCH_PAGE_READS_SQL = f"WITH {_BASE} SELECT * FROM reads"
LAUNCH_TOTALS_SQL = f"WITH {_BASE} SELECT * FROM totals"
PEER_AVERAGES_SQL = f"WITH {_BASE}, {_PEERS} SELECT * FROM peers"
CATALOGUE_PERCENTILES_SQL = f"WITH {_BASE}, {_LONG}, {_CAT} SELECT * FROM cat"
MARKET_PERCENTILES_SQL = f"WITH {_BASE}, {_MARKET} SELECT * FROM market"
LAUNCH_SCORE_SQL = f"WITH {_BASE}, {_LONG}, {_CAT}, {_SCORE} SELECT * FROM score"
METRIC_HEALTH_SQL = f"""WITH {_BASE}, {_PEERS}
SELECT milestone, edition_id, peer_group, metric, value, mean, ratio,
  CASE WHEN ratio IS NULL THEN 'No data' WHEN ratio >= 1.15 THEN 'Above avg' WHEN ratio >= 0.85 THEN 'On track' ELSE 'Below avg' END AS health,
  CAST(round_even(ratio * 100, 0) AS BIGINT) AS pct
FROM (
  SELECT p.milestone, p.edition_id, p.peer_group, m.metric, m.value, m.mean,
    CASE WHEN p.peers > 0 AND m.mean <> 0 THEN m.value / m.mean END AS ratio
  FROM peers p JOIN totals t ON t.milestone = p.milestone AND t.edition_id = p.edition_id
  CROSS JOIN LATERAL (VALUES ('units', t.units, p.avg_units), ('revenue', t.revenue, p.avg_revenue),
                             ('kenp', t.kenp, p.avg_kenp)) AS m(metric, value, mean)
)"""
PERCENTILE_BANDS_SQL = f"""WITH {_BASE}, {_LONG}, {_CAT}, {_MARKET}
SELECT milestone, edition_id, scope, metric, percentile,
  CASE WHEN percentile > 50 THEN 'Top ' || CAST(100 - percentile AS VARCHAR) || '%' ELSE 'Bottom ' || CAST(percentile AS VARCHAR) || '%' END AS text,
  CASE WHEN percentile >= 65 THEN 'green' WHEN percentile >= 35 THEN 'amber' ELSE 'red' END AS band
FROM (SELECT milestone, edition_id, 'catalogue' AS scope, metric, percentile FROM cat
      UNION ALL SELECT milestone, edition_id, territory, metric, percentile FROM market)"""
LAUNCH_HIGHLIGHTS_SQL = f"WITH {_BASE}, {_PEERS}, {_HIGHLIGHTS} SELECT * FROM hl"
MILESTONES_DUE_SQL = f"WITH {_BASE}, {_DUE} SELECT * FROM due"
LAUNCH_SCORECARD_SQL = f"""WITH {_BASE}, {_PEERS}, {_LONG}, {_CAT}, {_SCORE}, {_HIGHLIGHTS}, {_DUE}, {_CARDS}
SELECT * FROM cards WHERE (milestone, edition_id) IN (SELECT (milestone, edition_id) FROM due)"""
LAUNCH_BACKFILL_SCORECARDS_SQL = f"""WITH {_BASE}, {_PEERS}, {_LONG}, {_CAT}, {_SCORE}, {_HIGHLIGHTS}, {_CARDS}
SELECT milestone, edition_id, units, revenue, kenp, units_pct, revenue_pct, kenp_pct, score, label FROM cards WHERE edition_id = 1000"""
