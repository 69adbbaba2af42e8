"""One key for all formats of a book.

Formats of a book share no id, only their title, which unrelated books may share and
which may be spelled differently from format to format. A work is therefore known by
title and author together, ignoring case and white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_text(text: Column | str) -> Column:
    """Lower case, with each run of white space as one space and none at the ends; NULL becomes ''."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+", " "))


def work_catalogue(editions: DataFrame) -> DataFrame:
    """Each edition with its work, and where its exact title links too much or too little.

    Of several rows of an edition the least title and author count. An edition without a
    title is a work of its own, and a missing author agrees only with another missing one.
    ``merged`` marks editions whose exact title another work has too, ``split`` those of a
    work that has several spellings of its title.
    """
    least = F.min(F.struct(F.col("title").isNull().alias("_t"), "title", F.col("author").isNull().alias("_a"), "author")).alias("_row")
    rows = editions.groupBy("edition_id").agg(least).select("edition_id", "_row.title", "_row.author")
    # Untitled editions are told apart by their id.
    untitled = F.when(normal_text("title") == "", F.col("edition_id"))
    keyed = rows.withColumns({"_title": normal_text("title"), "_author": normal_text("author"), "_own": F.coalesce(untitled, F.lit(-1)), "_alone": untitled.isNotNull()})
    work = ["_title", "_author", "_own", "_alone"]
    works = keyed.groupBy(*work).agg(
        F.min("edition_id").alias("work_id"), F.count(F.lit(1)).alias("work_editions"), F.coalesce(F.min("title") != F.max("title"), F.lit(False)).alias("split")
    )
    linked = keyed.join(works, work)
    by_title = linked.where(F.col("title").isNotNull()).groupBy("title").agg((F.min("work_id") != F.max("work_id")).alias("merged"))
    return linked.join(by_title, "title", "left").select(
        "edition_id", "title", "author", "work_id", "work_editions", F.coalesce("merged", F.lit(False)).alias("merged"), "split"
    )


# Reference SQL (DuckDB, over views named like the raw tables) used by the tests.

WORK_CATALOGUE_SQL = r"""WITH one AS (
  SELECT edition_id, title, author FROM (
    SELECT *, row_number() OVER (PARTITION BY edition_id ORDER BY title NULLS LAST, author NULLS LAST) AS rn FROM editions) WHERE rn = 1
), keyed AS (
  SELECT *, trim(regexp_replace(lower(COALESCE(title, '')), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t,
    trim(regexp_replace(lower(COALESCE(author, '')), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS a
  FROM one
)
SELECT k.edition_id, k.title, k.author,
  (SELECT MIN(o.edition_id) FROM keyed o WHERE o.edition_id = k.edition_id OR (k.t <> '' AND o.t = k.t AND o.a = k.a)) AS work_id,
  (SELECT COUNT(*) FROM keyed o WHERE o.edition_id = k.edition_id OR (k.t <> '' AND o.t = k.t AND o.a = k.a)) AS work_editions,
  EXISTS (SELECT 1 FROM keyed o WHERE o.title = k.title AND o.edition_id <> k.edition_id AND (k.t = '' OR o.a <> k.a)) AS merged,
  EXISTS (SELECT 1 FROM keyed o WHERE k.t <> '' AND o.t = k.t AND o.a = k.a AND o.title <> k.title) AS split
FROM keyed k"""
