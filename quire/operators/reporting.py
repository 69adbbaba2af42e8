"""Report preparation: display strings, a stable report index, routes and delivery manifest.

The report index names every report produced in a day (campaign, weekly,
launch) with a file-style name; the manifest groups each edition's reports
into one routed message. Both are small per edition, and every collection
below is bounded by the reports of one edition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display formats understood by ``format_report``.
FORMATS = ("gbp", "gbp0", "count", "count0", "pct", "pct0", "date", "weekday", "title45", "title40", "compact", "share")


def _num(c: Column, places: int) -> Column:
    return F.format_number(c, places)


def display(c: Column, kind: str) -> Column:
    """One display string for a value."""
    if kind == "gbp":
        a = F.abs(c)
        body = F.when(a >= 1000, _num(a, 0)).otherwise(_num(a, 2))
        return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.lit("£"), body))
    if kind == "gbp0":
        a = F.abs(c)
        return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.lit("£"), _num(a, 0)))
    if kind == "count":
        return F.when(c == F.floor(c), _num(c, 0)).otherwise(_num(c, 1))
    if kind == "count0":
        return _num(F.rint(c), 0)
    if kind == "pct":
        return F.concat(F.regexp_replace(_num(c, 1), ",", ""), F.lit("%"))
    if kind == "pct0":
        return F.concat(F.regexp_replace(_num(c, 0), ",", ""), F.lit("%"))
    if kind == "date":
        return F.date_format(c, "dd MMM yyyy")
    if kind == "weekday":
        return F.date_format(c, "EEE")
    if kind == "title45":
        return F.when(F.length(c) >= 45, F.concat(F.substring(c, 1, 42), F.lit("..."))).otherwise(c)
    if kind == "title40":
        return F.when(F.length(c) >= 40, F.concat(F.substring(c, 1, 37), F.lit("..."))).otherwise(c)
    if kind == "compact":
        a = F.abs(c)
        sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
        text = (
            F.when(a >= 1_000_000, F.concat(F.lit("£"), F.format_string("%.1f", a / 1_000_000), F.lit("M")))
            .when(a >= 1_000, F.concat(F.lit("£"), F.format_string("%.1f", a / 1_000), F.lit("K")))
            .otherwise(F.concat(F.lit("£"), F.format_string("%.0f", a)))
        )
        return F.concat(sign, text)
    if kind == "share":
        return F.concat(F.floor(c * 100 + 0.5).cast("long").cast("string"), F.lit("%"))
    raise ValueError(f"unknown display format {kind!r}; expected one of {FORMATS}")


def format_report(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Adds ``<column>_text`` display columns, one per entry of ``formats`` (column -> format)."""
    return df.withColumns({f"{c}_text": display(F.col(c), kind) for c, kind in formats.items()})


def display_cells(df: DataFrame, report_type: str, formats: dict[str, str]) -> DataFrame:
    """One row per displayed figure of a report: what it is (``field``) and its ``text``.

    A figure without a value has a NULL text.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("field"), display(F.col(c), kind).cast("string").alias("text")) for c, kind in formats.items()))
    keys = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in ("territory", "milestone")]
    return df.select(F.lit(report_type).alias("report_type"), "edition_id", "title", *keys, F.inline(cells))


def campaign_figures(scorecard: DataFrame, metrics: list[str]) -> DataFrame:
    """The campaign scorecard with one column for each metric of the day, and one prefixed ``run_`` for the run."""
    keys = ["title", "edition_id", "genre", "subgenre", "territory"]

    def value(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    day = [value(m, "day_value").alias(m) for m in metrics]
    return scorecard.groupBy(*keys).agg(*day, *(value(m, "run_value").alias(f"run_{m}") for m in metrics), F.max("run_days").alias("run_days"))


def _slug(title: Column, underscored: bool) -> Column:
    kept = F.regexp_replace(F.coalesce(title, F.lit("")), r"[^\p{L}\p{N} _-]", "")
    return F.substring(F.replace(F.trim(kept), F.lit(" "), F.lit("_")) if underscored else kept, 1, 40)


def report_index(campaign: DataFrame, weekly: DataFrame, launch: DataFrame) -> DataFrame:
    """One row per report: campaign per edition, weekly per edition and territory, launch per edition and milestone.

    An edition with two titles has campaign and weekly reports for each.
    """
    c = campaign.select("edition_id", "title").distinct().select(
        F.lit("campaign").alias("report_type"), "edition_id", "title",
        F.lit(None).cast("string").alias("territory"), F.lit(None).cast("string").alias("milestone"),
        F.concat(_slug(F.col("title"), True), F.lit("_"), F.col("edition_id").cast("string")).alias("name"),
    )
    w = weekly.select("edition_id", "title", "territory").distinct().select(
        F.lit("weekly").alias("report_type"), "edition_id", "title", "territory", F.lit(None).cast("string").alias("milestone"),
        F.concat(_slug(F.col("title"), False), F.lit("_"), F.col("edition_id").cast("string"), F.lit("_"), F.col("territory")).alias("name"),
    )
    lc = launch.groupBy("edition_id", "milestone").agg(F.min("title").alias("title")).select(
        F.lit("launch").alias("report_type"), "edition_id", "title", F.lit(None).cast("string").alias("territory"), "milestone",
        F.concat(_slug(F.col("title"), True), F.lit("_"), F.col("edition_id").cast("string"), F.lit("_"), F.col("milestone")).alias("name"),
    )
    return c.unionByName(w).unionByName(lc)


def report_routes(editions: DataFrame) -> DataFrame:
    """Chat channel and editor per edition, from its greatest (route_channel, title, editor_id) row."""
    rows = editions.where(F.col("route_channel").isNotNull() & (F.col("route_channel") != ""))
    best = rows.groupBy("edition_id").agg(F.max(F.struct("route_channel", "title", "editor_id")).alias("_r"))
    return best.select(
        "edition_id",
        F.col("_r.title").alias("title"),
        F.regexp_replace(F.col("_r.route_channel"), "^#", "").alias("channel"),
        F.coalesce(F.col("_r.editor_id"), F.lit("")).alias("editor"),
    )


# Message text per report type; {title}, {items} and {editor} are filled per edition.
MESSAGES = {
    "campaign": "Campaign scorecard for {title}",
    "weekly": "Weekly performance for {title}: {items}",
    "launch": "Launch scorecards for {title}: {items}{editor}",
}


def _message(report_type: Column, title: Column, items: Column, editor: Column) -> Column:
    mention = F.when(F.coalesce(editor, F.lit("")) != "", F.concat(F.lit(" (editor <@"), editor, F.lit(">)"))).otherwise(F.lit(""))
    out = None
    for kind, template in MESSAGES.items():
        parts = []
        rest = template
        for token, value in (("{title}", F.coalesce(title, F.lit(""))), ("{items}", items), ("{editor}", mention)):
            if token in rest:
                head, rest = rest.split(token, 1)
                parts.extend([F.lit(head), value])
        parts.append(F.lit(rest))
        text = F.concat(*parts)
        out = F.when(report_type == kind, text) if out is None else out.when(report_type == kind, text)
    return out


def delivery_manifest(index: DataFrame, routes: DataFrame) -> DataFrame:
    """Each edition's reports of one type grouped into one message, routed or skipped.

    The message goes with the first report (by name). Editions without a route
    are marked skipped; routed and skipped counts per report type are attached
    from a three-row aggregate.
    """
    item = F.coalesce(F.col("territory"), F.col("milestone"))
    grouped = index.groupBy("report_type", "edition_id").agg(
        F.min("title").alias("title"),
        F.sort_array(F.collect_list("name")).alias("reports"),
        F.array_join(F.sort_array(F.collect_set(item)), ", ").alias("_items"),
    )
    r = routes.select("edition_id", "channel", "editor")
    j = grouped.join(r, "edition_id", "left")
    status = F.when(F.col("channel").isNotNull(), F.lit("routed")).otherwise(F.lit("skipped"))
    rows = j.select(
        "report_type", "edition_id", "title", "channel", "editor", "reports",
        F.size("reports").cast("long").alias("report_count"),
        F.element_at("reports", 1).alias("first_report"),
        _message(F.col("report_type"), F.col("title"), F.col("_items"), F.col("editor")).alias("message"),
        status.alias("status"),
    )
    counts = rows.groupBy("report_type").agg(
        F.count_if(F.col("status") == "routed").alias("routed_count"),
        F.count_if(F.col("status") == "skipped").alias("skipped_count"),
    )
    return rows.join(F.broadcast(counts), "report_type", "left")


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

REPORT_ROUTES_SQL = """
SELECT edition_id, title, regexp_replace(route_channel, '^#', '') AS channel, COALESCE(editor_id, '') AS editor
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY edition_id ORDER BY route_channel DESC NULLS LAST, title DESC NULLS LAST, editor_id DESC NULLS LAST) AS rn
  FROM editions WHERE route_channel IS NOT NULL AND route_channel <> ''
) WHERE rn = 1
"""
