"""SimHash near-duplicates of documents, filtered by the pigeonring principle.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set. If two fingerprints differ in at most ``k`` bits and are cut
into ``m`` segments laid out as a ring, then from some segment on every chain of
``l`` neighbours differs in at most ``l * k / m`` bits. Pairs without such a start
are pruned before their full distance is taken.

Equal fingerprints are one item in the search, so exact copies cost nothing.

Defined cases: null and wordless texts have fingerprint zero and are linked like
any other; a text shorter than a shingle is one shingle; repeated rows are copies.
A null doc_id keeps its row, takes part in the groups and never names one unless
all ids of the group are null.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.materialize import materialize
from quire.llm.near_groups import near_components, segment_masks
from quire.llm.tables import map_texts, read_corpus

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
RING_SEGMENTS = 8
SEED = 42


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][size - 1 :] or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def within_distance(a: Column, b: Column, max_distance: int = MAX_DISTANCE, segments: int = RING_SEGMENTS) -> Column:
    """True if two fingerprints pass the ring filter and then the full distance check."""
    differing = a.bitwiseXOR(b)
    ring = [F.bit_count(differing.bitwiseAND(F.lit(mask))) for mask in segment_masks(segments)]
    passes = F.lit(False)
    for start in range(segments):
        chain, total = F.lit(True), F.lit(0)
        # A chain of all segments is the full check itself.
        for length in range(1, segments // 2 + 1):
            total = total + ring[(start + length - 1) % segments]
            chain = chain & (total <= length * max_distance // segments)
        passes = passes | chain
    return passes & (F.bit_count(differing) <= max_distance)


def _grouped(prints: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """(fp, first, component) of each distinct fingerprint; ``first`` is an aggregate over its rows."""
    distinct = materialize(prints.groupBy("fp").agg(first.alias("first")), "distinct-fingerprints")
    groups = near_components(distinct.select(F.col("fp").alias("id"), "fp"), max_distance, lambda a, b: within_distance(a, b, max_distance))
    return distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def _fingerprints(docs: DataFrame, size: int, *keep: str) -> DataFrame:
    return materialize(map_texts(docs, lambda texts: ((fingerprint(t, size),) for t in texts), "fp long", keep=keep), "fingerprints")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``."""
    prints = _fingerprints(docs, size, "doc_id")
    # Each distinct fingerprint goes by the smallest document that has it.
    member = _grouped(prints, F.min("doc_id"), max_distance)
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    A document is an id and a text, so different texts under one id or without an id
    are different documents. Of rows that repeat both, one stays.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    # Documents without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text_hash")
    member = _grouped(_fingerprints(keyed, size, "doc_id", "_text_hash"), F.min(place), max_distance)
    stays = member.groupBy("component").agg(F.min("first").alias("_first")).select(F.col("_first.doc_id").alias("_id"), F.col("_first._text_hash").alias("_hash"))
    # Whole rows in a column of their own keep clear of any other name.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    return rows.dropDuplicates(["id", "hash"]).join(stays, same, "left_semi").select("row.*")


def group_documents(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    return near_duplicate_groups(read_corpus(spark, location, "documents", "doc_id", "text"))
