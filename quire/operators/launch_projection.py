"""First-year revenue of young books, projected from how older books' sales built up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.config import DEFAULT, Settings
from quire.functions.exprs import money
from quire.operators.attribution import FEEDS_CTE, advertised_rows
from quire.operators.launch import LAUNCH_COHORT_SQL

YEAR_DAYS = 365


def launch_projection(cohort: DataFrame, ebook: DataFrame, kenp: DataFrame, paperback: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue so far and for the whole first year of every book younger than a year.

    ``cohort`` is ``launch_cohort``; books published since the daily feeds began take
    part once they reach the first milestone. The share of first-year revenue that a book
    of some age has usually earned is that of all books past their first year together.
    Books that share a product each count its sales.
    """
    first_milestone = settings.milestones[0][0]
    least = F.min(F.struct("pub_date", F.col("title").isNull().alias("_t"), "title", "asin", "isbn")).alias("_b")
    young_enough = (F.col("milestone") == first_milestone) & (F.col("pub_date") >= F.lit(settings.feeds_since))
    books = cohort.where(young_enough).groupBy("edition_id").agg(least).select("edition_id", "_b.title", "_b.pub_date", "_b.asin", "_b.isbn")
    books = books.withColumn("age_days", F.datediff(F.lit(settings.as_of), F.col("pub_date")).cast("long"))

    # The feeds are summed by product and day before they meet the books.
    products = books.select("edition_id", "pub_date", "age_days", F.inline(F.array(
        F.struct(F.lit("asin").alias("_kind"), F.col("asin").alias("product")), F.struct(F.lit("isbn").alias("_kind"), F.col("isbn").alias("product"))
    ))).where("product IS NOT NULL")
    sold = advertised_rows(ebook, kenp, paperback, books.select("asin", F.col("isbn").alias("paperback_isbn")), settings.feeds_since, settings.yesterday, settings)
    sold = sold.groupBy("_kind", "product", "sale_date").agg(F.sum("royalty").alias("royalty"))
    day = F.datediff("sale_date", "pub_date")
    earned = sold.join(products, ["_kind", "product"]).withColumn("day", day).where((F.col("day") >= 0) & (F.col("day") < F.least("age_days", F.lit(YEAR_DAYS))))

    so_far = earned.where(F.col("age_days") < YEAR_DAYS).groupBy("edition_id").agg(F.sum("royalty").alias("_earned"))
    by_day = earned.where(F.col("age_days") >= YEAR_DAYS).groupBy("day").agg(F.sum("royalty").alias("royalty"))
    # One row for each day of a year.
    curve = cohort.sparkSession.range(YEAR_DAYS).select(F.col("id").cast("int").alias("day")).join(by_day, "day", "left")
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    year = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    curve = curve.select((F.col("day") + 1).cast("long").alias("age_days"), F.sum("royalty").over(up_to).alias("_part"), F.sum("royalty").over(year).alias("_year"))
    share = F.when((F.col("_part") > 0) & (F.col("_year") > 0), F.col("_part").cast("double") / F.col("_year").cast("double"))

    young = books.where(F.col("age_days") < YEAR_DAYS).join(so_far, "edition_id", "left").join(F.broadcast(curve), "age_days", "left")
    rows = young.withColumns({"revenue_so_far": money(F.coalesce("_earned", F.lit(0))), "share": share})
    return rows.select(
        "edition_id", "title", "pub_date", "age_days", "revenue_so_far", "share", (F.col("revenue_so_far").cast("double") / F.col("share")).alias("projected_revenue")
    )


# Reference SQL (DuckDB, over views named like the raw tables, report date 2025-01-01) used by the tests.

LAUNCH_PROJECTION_SQL = f"""WITH {FEEDS_CTE}, books AS (
  SELECT edition_id, title, pub_date, asin, isbn, DATE '2025-01-01' - pub_date AS age_days FROM (
    SELECT *, row_number() OVER (PARTITION BY edition_id ORDER BY pub_date, title NULLS LAST) AS rn
    FROM ({LAUNCH_COHORT_SQL}) WHERE milestone = '30d' AND pub_date >= DATE '2022-01-01') WHERE rn = 1
), earned AS (
  SELECT b.edition_id, b.age_days, f.sale_date - b.pub_date AS day, f.royalty
  FROM books b JOIN feeds f ON (f.channel <> 'paperback' AND f.product = b.asin) OR (f.channel = 'paperback' AND f.product = b.isbn)
  WHERE f.sale_date >= b.pub_date
), shares AS (
  SELECT n.age_days, SUM(CASE WHEN e.day < n.age_days THEN e.royalty END) AS part, SUM(e.royalty) AS whole
  FROM (SELECT DISTINCT age_days FROM books WHERE age_days < 365) n CROSS JOIN (SELECT * FROM earned WHERE age_days >= 365 AND day < 365) e GROUP BY ALL
), young AS (
  SELECT b.edition_id, b.title, b.pub_date, b.age_days,
    COALESCE((SELECT SUM(royalty) FROM earned e WHERE e.edition_id = b.edition_id AND e.day < b.age_days), 0) AS revenue_so_far,
    CASE WHEN s.part > 0 AND s.whole > 0 THEN CAST(s.part AS DOUBLE) / CAST(s.whole AS DOUBLE) END AS share
  FROM books b LEFT JOIN shares s USING (age_days) WHERE b.age_days < 365
)
SELECT *, CAST(revenue_so_far AS DOUBLE) / share AS projected_revenue FROM young"""
