"""Exact ranks, medians and row numbers without a single-task window.

A window partitioned only by a small key (a milestone, a metric) would put a
whole catalogue into one task. These helpers keep the work distributed:

* ``count_at_or_below`` collapses rows to distinct values with counts, cuts the
  values of each group into ordered buckets from approximate quantiles, takes
  running counts inside each bucket and adds each bucket's offset. The counts
  are exact; the approximation only decides where bucket edges fall. A value
  held by a third of all rows is one row after the first aggregate.
* ``exact_median`` reads the k-th values off the same running counts.
* ``ordered_row_number`` numbers rows 1..n in a global order through a range
  partitioned sort, per-partition positions and broadcast partition offsets
  (one row per partition), so a hot sort key is split like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.materialize import materialize


def _value_counts(df: DataFrame, group_cols: list[str], value_col: str, buckets: int) -> DataFrame:
    vals = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    # One row per group with buckets - 1 edges: the groups are a small fixed key set.
    edges = vals.groupBy(*group_cols).agg(F.percentile_approx(value_col, probs, 10000).alias("_edges"))
    v = vals.join(F.broadcast(edges), group_cols, "inner") if group_cols else vals.crossJoin(F.broadcast(edges))
    v = v.withColumn("_bucket", F.size(F.filter("_edges", lambda e: e < F.col(value_col)))).drop("_edges")
    totals = v.groupBy(*group_cols, "_bucket").agg(F.sum("_cnt").alias("_btotal"))
    w_off = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    totals = totals.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_btotal").over(w_off), F.lit(0)).alias("_offset"),
        F.sum("_btotal").over(w_all).alias("_group_n"),
    )
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    v = v.withColumn("_running", F.sum("_cnt").over(w_in))
    return v.join(totals, [*group_cols, "_bucket"], "inner").select(
        *group_cols,
        value_col,
        "_cnt",
        (F.col("_offset") + F.col("_running")).alias("_at_or_below"),
        "_group_n",
    )


def count_at_or_below(df: DataFrame, group_cols: list[str], value_col: str, buckets: int = 64) -> DataFrame:
    """Adds ``_at_or_below`` (rows of the group with value <= own, self included) and ``_group_n``.

    ``value_col`` must not be NULL.
    """
    counts = _value_counts(df, group_cols, value_col, buckets).drop("_cnt")
    return df.join(counts, [*group_cols, value_col], "inner")


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, buckets: int = 64) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    counts = _value_counts(df.where(F.col(value_col).isNotNull()), group_cols, value_col, buckets)
    n = F.col("_group_n")
    lo_k = F.floor((n + 1) / 2)
    hi_k = F.floor(n / 2) + 1
    below = F.col("_at_or_below") - F.col("_cnt")

    def holds(k: Column) -> Column:
        return (below < k) & (F.col("_at_or_below") >= k)

    picked = counts.select(
        *group_cols,
        F.when(holds(lo_k), F.col(value_col)).alias("_lo"),
        F.when(holds(hi_k), F.col(value_col)).alias("_hi"),
    )
    return picked.groupBy(*group_cols).agg(((F.max("_lo") + F.max("_hi")) / 2.0).alias("median"))


def ordered_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Numbers all rows 1..n in ``order`` (which should be a total order)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: rows and offsets must see the same partition edges, and those come
    # from a sample that differs between two runs of the same plan.
    tagged = materialize(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "ranked",
    )
    # One row per partition: a bound fixed by the partition count.
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return ranked.withColumn(name, (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_offset"
    )
