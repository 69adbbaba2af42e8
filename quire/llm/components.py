"""Connected components of a large graph by repeated contraction.

Every node with a smaller neighbour hangs itself under the smallest one; chains
are shortened until all point at a root; links between roots remain and the next
pass works on those only. A node with a third of all links is one row after the
map-side minimum. Each pass is written to the shared checkpoint folder, so a lost
executor never replays earlier passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.materialize import materialize


def _flatten(parents: DataFrame) -> DataFrame:
    """Replaces each node's parent by its root."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        parents = materialize(
            parents.drop("_moved").join(up, "parent", "left")
            .select("node", F.coalesce("_above", "parent").alias("parent"), F.col("_above").isNotNull().alias("_moved")),
            "parents",
        )
        if parents.where("_moved").isEmpty():
            return parents.drop("_moved")


def _distinct_links(a: str, b: str, links: DataFrame) -> DataFrame:
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with a link; the component is its smallest node."""
    links = materialize(_distinct_links(a, b, links), "links")
    roots = None
    while roots is None or not links.isEmpty():
        parents = _flatten(links.groupBy("high").agg(F.min("low").alias("parent")).withColumnRenamed("high", "node"))
        if roots is None:
            lone = links.select(F.col("low").alias("node")).distinct().join(parents, "node", "left_anti")
            roots = parents.unionByName(lone.withColumn("parent", F.col("node")))
        else:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
            roots = roots.join(above, "parent", "left").select("node", F.coalesce("_above", "parent").alias("parent"))
        roots = materialize(roots, "roots")
        high, low = (parents.select(F.col("node").alias(end), F.col("parent").alias(f"_{end}")) for end in ("high", "low"))
        left = links.join(high, "high", "left").join(low, "low", "left")
        left = left.select(F.coalesce("_high", "high").alias("_a"), F.coalesce("_low", "low").alias("_b"))
        links = materialize(_distinct_links("_a", "_b", left), "links")
    return roots.withColumnRenamed("parent", "component")
