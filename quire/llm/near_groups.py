"""Groups of near-equal 64-bit fingerprints without comparing all pairs.

Two fingerprints that differ in at most ``k`` bits agree on at least ``m - k`` of
``m`` segments, so each one is filed under every choice of ``m - k`` segments and
only fingerprints filed together are compared. A file can still hold a large
share of the corpus, such as thousands of light edits of one text. It is
therefore settled in two steps, each linear in its size:

1. all its members are compared with two of them only, and linked members form
   groups;
2. members outside the file's largest group are compared with all members of
   other groups. Files that are one group by then, as those of light edits are,
   need no more work.

Pairs inside one group are never produced, yet groups come out exactly as if all
pairs had been compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.materialize import materialize
from quire.llm.components import connected_components

BITS = 64


def segment_masks(segments: int) -> list[int]:
    """Masks of ``segments`` runs of neighbouring bits that cover all 64, as signed longs."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [_signed(((1 << hi) - 1) ^ ((1 << lo) - 1)) for lo, hi in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def segments_for(rows: int, max_distance: int) -> int:
    """The fewest segments with which a file holds about one unrelated fingerprint or fewer."""
    m = max_distance + 2
    while m < 2 * max_distance + 2 and rows > 2 ** (BITS * (m - max_distance) / m):
        m += 1
    return m


def file_keys(fingerprint: Column, max_distance: int, segments: int) -> Column:
    """Array with the key of each choice of ``segments - max_distance`` segments."""
    masks = segment_masks(segments)
    chosen = [_signed(sum(c) % (1 << BITS)) for c in combinations(masks, segments - max_distance)]
    return F.array(*(F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(mask))) for i, mask in enumerate(chosen)))


def near_components(
    items: DataFrame, max_distance: int, near: Callable[[Column, Column], Column],
    confirm_with: Callable[[DataFrame], Callable[[DataFrame], DataFrame]] | None = None, keys: Column | None = None,
) -> DataFrame:
    """(node, component) of items that are near another one.

    ``items`` has a unique ``id`` and a long ``fp``. ``near(fp, fp)`` tests two
    fingerprints. ``confirm_with`` gets all filed items and returns a function that
    drops wrong links (columns a, b). Items are filed under segments of ``fp``, or
    under ``keys``, an array of longs, if given.
    """
    if keys is None:
        keys = file_keys(F.col("fp"), max_distance, segments_for(items.count(), max_distance))
    filed = items.select(F.explode(keys).alias("key"), "id", "fp")
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    filed = materialize(filed.join(shared, "key", "left_semi"), "filed")
    confirm = confirm_with(filed) if confirm_with else lambda links: links

    def links(pairs: DataFrame) -> DataFrame:
        return materialize(confirm(pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()), "near")

    member = F.struct("id", "fp")
    pivots = filed.groupBy("key").agg(F.min(member).alias("_first"), F.max(member).alias("_last"))
    pivots = pivots.select("key", F.explode(F.array("_first", "_last")).alias("_p")).select("key", F.col("_p.id").alias("other"), F.col("_p.fp").alias("other_fp"))
    to_pivots = links(filed.join(pivots, "key").where((F.col("id") != F.col("other")) & near(F.col("fp"), F.col("other_fp"))))

    groups = connected_components(to_pivots)
    grouped = filed.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    sizes = grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("group", "n").alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    mixed = materialize(grouped.join(mixed, "key"), "mixed")
    others = mixed.select("key", F.col("id").alias("other"), F.col("fp").alias("other_fp"), F.col("group").alias("other_group"))
    across = mixed.where("group != main").join(others, "key")
    across = links(across.where((F.col("group") != F.col("other_group")) & near(F.col("fp"), F.col("other_fp"))))
    if across.isEmpty():
        return groups
    return connected_components(across.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
