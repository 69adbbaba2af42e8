"""Hard negatives for embedding training, from exact integer scores.

Vectors are turned into whole numbers, so scores are exact and do not depend on how
rows are grouped. To score many candidates at once, their components are made
non-negative by a common bias and packed side by side, each in a field of one wide
number that is large enough for a whole inner product. One multiplication for each
component of an anchor then scores all candidates of a number together; fields are cut
out of the sum and the bias is taken off again. Wide numbers are doubles while sums
stay below 2**53, where doubles are exact, and Python integers for larger components.

A request asks for the best few candidates of an anchor, with its label or without, and
within bounds of the score. Requests meet candidates block by block, and a task keeps
only the best few for each. Two passes are made: one for the positives of each anchor,
and one for the negatives that score nearly as high as each positive.

Defined cases: rows without an id or label, without a vector or with a component that
is null, NaN or infinite take no part; shorter vectors count as if filled up with
zeros; a repeated anchor row is one anchor, while anchors with different vectors under
one id are mined separately; candidates count once for each row; rows under the
anchor's own id are never its positives; a positive without a fitting negative has no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quire.functions.materialize import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this share, in percent, of the positive, and no more than it.
LEAST_PERCENT = 80
CANDIDATES_PER_BLOCK, REQUESTS_PER_BLOCK = 8192, 256
#: Bits up to which doubles hold every whole number.
EXACT_BITS = 53
#: Candidates in a Python integer.
WIDE_FIELDS = 8
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector): usable rows with components in whole steps of ``1 / scale``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector")
    )


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows of a partition as one row of arrays."""
    schema = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in rows.schema.fields])
    arrow = to_arrow_schema(schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            columns = [c.combine_chunks() for c in pa.Table.from_batches(held).columns]
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c).cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - sum(b.num_rows for b in held))
                held.append(part)
                batch = batch.slice(part.num_rows)
                if sum(b.num_rows for b in held) == size:
                    yield block()
                    held.clear()
        if held:
            yield block()

    return rows.mapInArrow(gather, schema)


class PackedScores:
    """Exact inner products of whole vectors with components of at most ``largest`` in size."""

    def __init__(self, largest: int, dimensions: int):
        self.bias, self.dimensions = largest, dimensions
        self.width = max(1, (4 * largest * largest * dimensions).bit_length())
        self.fields = EXACT_BITS // self.width or WIDE_FIELDS
        self.kind = np.float64 if self.width <= EXACT_BITS else object

    def pack(self, candidates: np.ndarray) -> np.ndarray:
        """One column of wide numbers for each ``fields`` candidates."""
        biased = np.full((-(-len(candidates) // self.fields) * self.fields, self.dimensions), 0, self.kind)
        biased[: len(candidates)] = candidates.astype(self.kind) + self.bias
        grouped = biased.reshape(-1, self.fields, self.dimensions)
        return sum(grouped[:, i] * 2 ** (i * self.width) for i in range(self.fields)).T

    def scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """A row for each anchor, a column for each candidate."""
        whole = np.int64 if self.kind is np.float64 else object
        sums = ((anchors.astype(self.kind) + self.bias) @ self.pack(candidates)).astype(whole)
        fields = np.stack([(sums >> (i * self.width)) & ((1 << self.width) - 1) for i in range(self.fields)], axis=2)
        biased = fields.reshape(len(anchors), -1)[:, : len(candidates)]
        of_anchors, of_candidates = (v.astype(whole).sum(axis=1) for v in (anchors, candidates))
        return (biased - self.bias * (of_anchors[:, None] + of_candidates + self.bias * self.dimensions)).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids; of equal scores those that come first."""
    if scores.shape[1] <= k:
        return scores, ids
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    over, equal = scores > least, scores == least
    chosen = over | (equal & (np.cumsum(equal, axis=1) <= k - over.sum(axis=1)[:, None]))
    at = np.nonzero(chosen)[1].reshape(len(scores), k)
    return np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)


class Requests:
    """A block of requests with the best candidates found for each so far."""

    def __init__(self, row: dict[str, pa.ListScalar], k: int):
        self.number, self.anchor_id, self.label, self.least, self.most, self.same = (
            row[name].values.to_numpy(zero_copy_only=False)[:, None] for name in ("request", "anchor_id", "anchor_label", "least", "most", "same_label")
        )
        # Neighbouring requests often have one anchor, whose scores are taken once.
        vectors = matrix_of(row["anchor_vector"])
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        self.vectors, self.vector_of, self.k = vectors[new], np.cumsum(new) - 1, k
        self.best = np.zeros((len(vectors), 0), np.int64), np.zeros((len(vectors), 0), np.int64)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, scorer: PackedScores) -> None:
        scores = scorer.scores(self.vectors, vectors)[self.vector_of]
        fits = ((self.label == labels) == self.same) & (self.anchor_id != ids) & (scores >= self.least) & (scores <= self.most)
        found = best_of(np.where(fits, scores, LOWEST), np.broadcast_to(ids, scores.shape), self.k)
        scores, ids = (np.concatenate(both, axis=1) for both in zip(self.best, found))
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.best = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> pa.RecordBatch:
        scores, ids = self.best
        request, place = np.nonzero(scores != LOWEST)
        columns = [self.number[request, 0], ids[request, place], scores[request, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["request", "found_id", "score"])


def matrix_of(vectors: pa.ListScalar) -> np.ndarray:
    return np.array(vectors.values.flatten(), np.int64).reshape(len(vectors.values), -1)


def best_candidates(candidates: DataFrame, requests: DataFrame, scorer: PackedScores, k: int) -> DataFrame:
    """(request, rank, found_id, score): the ``k`` best candidates for each request.

    ``candidates`` are blocks of whole vectors. ``requests`` has a unique ``request``
    number, anchor_id, anchor_label and anchor_vector, ``same_label`` and the bounds
    ``least`` and ``most`` of the score.
    """
    blocks = materialize(in_blocks(requests, REQUESTS_PER_BLOCK), "requests")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # As many as this task meets.
        asked: dict[int, Requests] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at] for name, column in zip(batch.schema.names, batch.columns)}
                block = row["request"].values[0].as_py()
                if block not in asked:
                    asked[block] = Requests(row, k)
                ids = row["vec_id"].values.to_numpy()
                order = np.argsort(ids, kind="stable")
                asked[block].meet(ids[order], row["label"].values.to_numpy()[order], matrix_of(row["vector"])[order], scorer)
        for requests in asked.values():
            yield requests.found()

    found = candidates.crossJoin(blocks).mapInArrow(meet, "request long, found_id long, score long")
    order = Window.partitionBy("request").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT, scale: int = SCALE
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, embedding and label; ``is_anchor`` chooses anchors by vec_id or
    label. An anchor's positives are the rows of its label that score highest with it.
    """
    vectors = materialize(whole_vectors(rows, scale), "whole-vectors")
    size = F.size("vector")
    largest, longest, shortest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(size), F.min(size)).first()
    if longest != shortest:
        filled = F.transform(F.sequence(F.lit(0), F.lit(longest - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0)))
        vectors = vectors.withColumn("vector", filled)
    scorer = PackedScores(largest or 0, longest or 0)
    # Few bytes, but much work for each: dealt to all tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = materialize(in_blocks(vectors, CANDIDATES_PER_BLOCK), "candidates").repartition(tasks)
    anchors = vectors.where(is_anchor).distinct()
    anchors = materialize(anchors.select(F.monotonically_increasing_id().alias("anchor"), *(F.col(c).alias(f"anchor_{c.removeprefix('vec_')}") for c in vectors.columns)), "anchors")

    every = anchors.withColumn("request", F.col("anchor")).withColumns({"same_label": F.lit(True), "least": F.lit(LOWEST + 1), "most": F.lit(HIGHEST)})
    near = best_candidates(candidates, every.drop("anchor"), scorer, positives)
    near = near.select(F.col("request").alias("anchor"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = materialize(anchors.join(near, "anchor").sortWithinPartitions("anchor").withColumn("request", F.monotonically_increasing_id()), "positives")

    least = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    close = pairs.withColumns({"same_label": F.lit(False), "least": least, "most": F.col("positive_score")})
    found = best_candidates(candidates, close.drop("anchor", "positive_id", "positive_score"), scorer, negatives)
    named = pairs.select("request", "anchor_id", "positive_id", "positive_score")
    return found.join(named, "request").select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
