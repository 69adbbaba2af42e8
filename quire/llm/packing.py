"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents of one length are interchangeable, and so are sequences with gaps of one
size. Both are therefore sorted into classes by size, of which there are at most
as many as a sequence has tokens, however large the corpus. Rounds run over the
classes, longest documents first: a sweep finds the smallest gap class that still
takes the length, the documents claim its gaps by rank, and the gaps shrink into
their new class. Ranks, not documents, are matched in the rounds; each document
then finds its sequence in parallel from its own rank within its length, which is
numbered in lanes so that a very common length is spread over many tasks.

Defined cases: a null or empty text is its end token only; longer documents are cut
into full sequences and a rest; repeated rows are packed one by one; an empty table
gives no sequences.
"""

from __future__ import annotations

import bisect
import os
import string
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.materialize import materialize
from quire.llm.tables import map_texts, read_corpus

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Chunks of text whose ids a worker remembers.
REMEMBERED_CHUNKS = 600_000
#: Marks that may follow a word; an apostrophe can belong to it.
MARKS = string.punctuation.replace("'", "")
ROWS_PER_LANE = 1_000_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


class ChunkTokenizer:
    """Token ids of texts, chunk by chunk.

    The tokenizer drops white space and never joins what it separates, so a text's
    ids are those of its chunks in order, and most chunks are seen again and again.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids(self, texts: list) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        chunks = [self._chunks(t) for t in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {"": b""}
        new = set().union(*chunks) - self.known.keys()
        # A word and the marks after it never share a token, unless the word ends in a mark in lower case.
        marked = {c: word for c in new if not c.isalpha() and (word := c.rstrip(MARKS)).lower().isalpha()}
        parts = {part for c, word in marked.items() for part in (word, c[len(word) :])}
        self._learn((new - marked.keys() | parts) - self.known.keys())
        for chunk, word in marked.items():
            self.known[chunk] = self.known[word] + self.known[chunk[len(word) :]]
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    @staticmethod
    def _chunks(text: str | None) -> list[str]:
        # The tokenizer ignores case, but for the names of special tokens.
        text = text or ""
        plain = text if "<|" in text else text.encode().lower().decode()
        return plain.replace("\n", " ").split(" ")

    def _learn(self, new: set[str]) -> None:
        """Words are encoded many at a time: each ends with the only token that ends a word."""
        words = [c for c in new if c.lower().isalpha()]
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist() if len(ids) else []
        # A letter that the tokenizer takes apart ends more than one word; then all are encoded alone.
        if len(ends) == len(words):
            self.known.update(zip(words, (ids[a:b].tobytes() for a, b in zip([0, *ends], ends))))
            new = new - self.known.keys()
        rest = list(new)
        for chunk, encoding in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[chunk] = np.array(encoding.ids, "<u4").tobytes()


def cut_into_pieces(ids: bytes, capacity: int) -> list[dict]:
    """Pieces of at most ``capacity`` ids, each with its place and checksum."""
    step = 4 * capacity
    return [
        {"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
        for i, part in enumerate(ids[at : at + step] for at in range(0, len(ids), step))
    ]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of all pieces."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, loaded = np.array([end_id], "<u4").tobytes(), []

    def cut(texts: list) -> list[tuple]:
        if not loaded:
            loaded.append(ChunkTokenizer(definition.value))
        return [(cut_into_pieces(ids + end, capacity),) for ids in loaded[0].ids(texts)]

    return map_texts(docs, cut, f"pieces {PIECES}").select("doc_id", F.inline("pieces"))


class Gaps:
    """Runs of consecutive sequences with equal gaps, by gap size."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, size: int, first: int, count: int) -> None:
        if size and count:
            if not self.runs[size]:
                bisect.insort(self.sizes, size)
            self.runs[size].append((first, count))

    def smallest_holding(self, length: int) -> int | None:
        at = bisect.bisect_left(self.sizes, length)
        return self.sizes[at] if at < len(self.sizes) else None

    def take(self, size: int, most: int) -> tuple[int, int]:
        """Removes up to ``most`` consecutive sequences; returns the first and their number."""
        first, count = self.runs[size].pop()
        if count > most:
            self.runs[size].append((first + most, count - most))
        elif not self.runs[size]:
            self.sizes.remove(size)
        return first, min(count, most)


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing over classes.

    Returns runs (length, first rank, first sequence, offset): documents of that
    length from that rank on lie in consecutive sequences at that offset.
    """
    gaps, runs, opened = Gaps(), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            size = gaps.smallest_holding(length)
            if size is None:
                size, new = capacity, -(-left // (capacity // length))
                gaps.add(size, opened, new)
                opened += new
            # As many sequences as the rest needs if each takes all it can.
            first, taken = gaps.take(size, -(-left // (size // length)))
            runs.append((length, rank, first, capacity - size))
            gaps.add(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return runs


def rank_in_length(pieces: DataFrame) -> DataFrame:
    """Numbers the pieces of each length from 0."""
    lanes = max(32, -(-pieces.count() // ROWS_PER_LANE))
    laned = pieces.withColumn("_lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes)))
    before = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = laned.groupBy("length", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("length", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_lane").orderBy("doc_id", "piece"))
    return laned.withColumn("_within", within).join(offsets, ["length", "_lane"]).withColumn("_rank", F.col("_before") + F.col("_within") - 1)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""
    pieces = materialize(pieces, "pieces")
    # At most ``capacity`` rows.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(match_lengths(counts, capacity)), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        table = shared.value
        # Lengths are below 2**13 and ranks below 2**50, so both fit one sort key.
        at = np.searchsorted((table[:, 0] << 50) + table[:, 1], (length.to_numpy() << 50) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3]})

    return rank_in_length(pieces).withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenises and packs ``docs``; the tokenizer defaults to the one in the folder ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(tokenize_pieces(docs, path, capacity), capacity)


def pack_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Place of every piece of all documents."""
    return pack_documents(read_corpus(spark, location, "documents", "doc_id", "text"))
