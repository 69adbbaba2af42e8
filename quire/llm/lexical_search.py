"""Ranked word search over an inverted index, exact for whole texts.

The index is built where the documents lie: each shard holds some thousand of them
as posting lists, one list for each term. Counts over all documents (how many there
are, how many hold a term, how long they are) are summed from the shards, so a score
does not depend on how the documents were dealt out.

Searches meet shards block by block. Within a shard, an item's short posting lists
are added up term by term into one accumulator for each document. The accumulators
then act as one more list beside the long ones: documents are visited in order, in
blocks, and a block is skipped if the highest accumulator in it and the highest
contributions of the long lists cannot reach the scores found so far. Only the best
documents of each shard leave it.

Defined cases: a null text has no terms; rows under one item_id are one item with the
terms of all of them, also under a null one; an item that no document shares a term
with has no rows; each row of ``docs`` is ranked for itself, and of equal scores a
null doc_id comes last.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quire.functions.materialize import materialize
from quire.llm.tables import read_corpus

BEST = 10
#: Documents and terms from which on a shard is closed.
SHARD_DOCS, SHARD_TERMS = 16_384, 2_000_000
#: Terms of the items that are searched together.
TERMS_PER_BLOCK = 50_000
#: Neighbouring documents that are skipped or scored together.
SKIP_DOCS = 256
#: Lists with fewer postings in all than a shard has documents, divided by this, are added up first.
SHORT_SHARE = 2
#: ASCII letters and digits and all other characters beyond ASCII make terms; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SHARD = "doc_ids array<long>, doc_terms binary, n_docs long, n_terms long, terms array<string>, dfs array<int>, docs binary, tfs binary"
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


class ShardWriter:
    """Collects documents and turns them into the columns of ``SHARD``."""

    def __init__(self) -> None:
        self.ids: list[int | None] = []
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.lists: list[tuple[np.ndarray, np.ndarray]] = []
        self.lengths: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        words = terms_of(text)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.lists.append(np.unique(found, return_counts=True))
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.size += len(words)

    def is_full(self) -> bool:
        return len(self.ids) >= SHARD_DOCS or self.size >= SHARD_TERMS

    def shard(self) -> dict:
        terms = np.concatenate([t for t, _ in self.lists])
        docs = np.repeat(np.arange(len(self.ids), dtype="<u2"), [len(t) for t, _ in self.lists])
        order = np.argsort(terms, kind="stable")
        return {
            "doc_ids": self.ids,
            "doc_terms": np.array(self.lengths, "<i8").tobytes(),
            "n_docs": sum(n > 0 for n in self.lengths),
            "n_terms": self.size,
            "terms": [t.decode() for t in self.numbers],
            "dfs": np.bincount(terms, minlength=len(self.numbers)),
            "docs": docs[order].tobytes(),
            "tfs": np.concatenate([n for _, n in self.lists])[order].astype("<i4").tobytes(),
        }


def index_documents(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text), one row for each shard."""

    schema = to_arrow_schema(T.StructType.fromDDL(SHARD))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                writer.add(doc_id.as_py(), text.as_py())
                if writer.is_full():
                    yield pa.RecordBatch.from_pylist([writer.shard()], schema)
                    writer = ShardWriter()
        if writer.ids:
            yield pa.RecordBatch.from_pylist([writer.shard()], schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, SHARD)


class Shard:
    """The posting lists of a shard with each posting's share of a score."""

    def __init__(self, row: dict, total_docs: int, total_terms: int):
        self.ids = row["doc_ids"].fill_null(NO_ID).to_numpy()
        self.known = row["doc_ids"].is_valid().to_numpy(zero_copy_only=False)
        lengths = np.frombuffer(row["doc_terms"], "<i8")
        self.penalty = 8 * (10 + 90 * lengths * total_docs // max(total_terms, 1))
        self.places = dict(zip(row["terms"].to_pylist(), range(len(row["terms"]))))
        self.ends = np.concatenate([[0], np.cumsum(row["dfs"].to_numpy(), dtype=np.int64)])
        self.docs, self.tfs = np.frombuffer(row["docs"], "<u2"), np.frombuffer(row["tfs"], "<i4")
        self.blocks = -(-len(self.ids) // SKIP_DOCS)
        self.lists: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, ascending, and its share of their scores before its weight."""
        if term not in self.lists:
            at = self.places.get(term)
            part = slice(0, 0) if at is None else slice(self.ends[at], self.ends[at + 1])
            docs, tf = self.docs[part].astype(np.int64), self.tfs[part].astype(np.int64)
            self.lists[term] = docs, 1_000_000_000 * tf // (1000 * tf + self.penalty[docs])
        return self.lists[term]

    def best(self, weights: list[tuple[str, int]], k: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents; those scoring below ``enough`` may be missing."""
        lists = sorted(((*self.postings(term), weight) for term, weight in weights), key=lambda found: len(found[0]))
        sums, held, short = np.zeros(self.blocks * SKIP_DOCS, np.int64), 0, 0
        for docs, shares, weight in lists:
            if (held := held + len(docs)) > len(self.ids) // SHORT_SHARE:
                break
            sums[docs] += weight * shares
            short += 1
        # Long lists only add to the accumulators, so the k-th highest of these is reached in any case.
        enough = max(enough, 1, int(np.partition(sums, -k)[-k]) if len(sums) >= k else 0)
        highest, long_lists = sums.reshape(-1, SKIP_DOCS).max(axis=1), []
        for docs, shares, weight in lists[short:]:
            starts = np.searchsorted(docs, np.arange(self.blocks + 1) * SKIP_DOCS)
            held_here = np.flatnonzero(np.diff(starts))
            highest[held_here] += weight * np.maximum.reduceat(shares, starts[held_here])
            long_lists.append((docs, shares, weight, starts))
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in np.flatnonzero(highest >= enough):
            if highest[block] < enough:  # raised since
                continue
            first = block * SKIP_DOCS
            here = sums[first : first + SKIP_DOCS].copy()
            for docs, shares, weight, starts in long_lists:
                part = slice(starts[block], starts[block + 1])
                here[docs[part] - first] += weight * shares[part]
            good = np.flatnonzero(here >= enough)
            if len(good):
                found, scores = np.concatenate([found, first + good]), np.concatenate([scores, here[good]])
                if len(found) > k:
                    # Of equal scores, the smaller ids stay.
                    keep = np.lexsort((self.ids[found], -scores))[:k]
                    found, scores = found[keep], scores[keep]
                if len(found) == k:
                    enough = max(enough, int(scores.min()))
        return found, scores


def weigh_items(items: DataFrame, index: DataFrame, total_docs: int) -> DataFrame:
    """(item_id, weights): the terms of each item that documents hold, with their weights."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = items.select("item_id", F.explode(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).alias("term")).where("term != ''").distinct()
    held = index.select(F.inline(F.arrays_zip("terms", "dfs"))).withColumnRenamed("terms", "term")
    held = held.join(words.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("dfs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total_docs) + 2) / (2 * F.col("df") + 1)))
    return words.join(held, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("weights"))


def in_search_blocks(items: DataFrame) -> DataFrame:
    """(block, items): weighted items, about ``TERMS_PER_BLOCK`` terms together."""
    blocks = -(-(items.agg(F.sum(F.size("weights"))).first()[0] or 0) // TERMS_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")
    # Few, in as many files as there are blocks: read back, Spark knows their size and joins accordingly.
    return materialize(items.groupBy(block).agg(F.collect_list(F.struct("item_id", "weights")).alias("items")).repartition(blocks, "block"), "search-blocks")


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for each item."""
    index = materialize(index_documents(docs), "index")
    total_docs, total_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    blocks = in_search_blocks(materialize(weigh_items(items, index, total_docs), "weighted-items"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list] = {}
        # The k-th best score so far of each item, over all shards that this task has read.
        reached: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at] for name, column in zip(batch.schema.names, batch.columns)}
                block = row["block"].as_py()
                if block not in asked:
                    asked = {block: [(i["item_id"], [(w["term"], w["weight"]) for w in i["weights"]]) for i in row["items"].as_py()]}
                shard = Shard({name: v.values if isinstance(v, pa.ListScalar) else v.as_py() for name, v in row.items() if name not in ("block", "items")}, total_docs, total_terms)
                columns: tuple[list, list, list] = ([], [], [])
                for n, (item_id, weights) in enumerate(asked[block]):
                    best = reached.get((block, n), np.zeros(k, np.int64))
                    places, scores = shard.best(weights, k, int(best[0]))
                    reached[block, n] = np.sort(np.concatenate([best, scores]))[-k:]
                    columns[0].extend([item_id] * len(places))
                    columns[1].extend(i if known else None for i, known in zip(shard.ids[places].tolist(), shard.known[places]))
                    columns[2].extend(scores.tolist())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    found = index.crossJoin(blocks).mapInArrow(find, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """The documents closest to each benchmark item, out of all documents."""
    return search(read_corpus(spark, location, "documents", "doc_id", "text"), read_corpus(spark, location, "benchmark", "item_id", "text"))
