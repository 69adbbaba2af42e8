"""Removal of benchmark items that leaked into training text.

The test items form an inverted index with BM25 weights. Weights are divided by
the item's score against itself, so 1 means a passage holds all of an item and one
threshold suits short and long items. Every passage of every document is a query.
Items are grouped in blocks, and the index knows the largest weight of each term
in each block: a block is opened only if the sum of these maxima over the
passage's terms reaches the threshold (block-max WAND), so almost all passages of
clean text are settled without looking at a single item. All items of an opened
block that score above the threshold are retrieved, and each is then verified
word by word: enough of its question and of its answer must occur in the document
as phrases.

An item's last sentence counts as its answer and the text before it as its
question; an item of one sentence is verified as a whole.

The index is built in parts of at most ``ITEMS_PER_PART`` items. Each part is
broadcast on its own, so its size is bounded however many items there are. Word
statistics are those of all items, so parts change no score.

Defined cases: null or wordless texts and items match nothing; equal items are all
reported; repeated rows are searched one by one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.materialize import materialize
from quire.llm.tables import map_texts, read_corpus

ITEMS_PER_PART = 20_000
ITEMS_PER_BLOCK = 8
MIN_SCORE = 0.6
MIN_OVERLAP = 0.6
PHRASE_WORDS = 5
#: Questions and answers have at least this many words.
MIN_PART_WORDS = 5
MIN_PASSAGE_WORDS = 64
K1, B = 1.2, 0.75
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
MATCHES = "array<struct<item_id:bigint,passage_start:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def phrases_of(words: list[str]) -> set[tuple]:
    """All runs of ``PHRASE_WORDS`` words; shorter texts are one run."""
    size = min(PHRASE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


def fewest_edits(part: list[str], words: list[str]) -> int:
    """Word edits that turn ``part`` into the run of ``words`` most like it.

    Myers' bit-parallel search: the bits of an integer are the rows of a column of
    the edit-distance table, and each of ``words`` takes one step.
    """
    places: dict[str, int] = {}
    for at, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << at
    every, last = (1 << len(part)) - 1, 1 << len(part) - 1
    up, down, edits = every, 0, len(part)
    least = edits
    for word in words:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | (every & ~(across | up)), up & across
        edits += bool(more & last) - bool(less & last)
        least = min(least, edits)
        # A run may start anywhere, so nothing is carried into the first row.
        more, less = more << 1 & every, less << 1 & every
        fixed = same | down
        up, down = less | (every & ~(fixed | more)), more & fixed
    return least


@dataclass
class Postings:
    """For each term a run of (target, weight) in two flat arrays."""

    starts: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, targets: np.ndarray, weights: np.ndarray, n_terms: int) -> "Postings":
        order = np.lexsort((targets, terms))
        return cls(np.searchsorted(terms[order], np.arange(n_terms + 1)), targets[order], weights[order].astype(np.float32))

    def sums(self, queries: np.ndarray, terms: np.ndarray, n_targets: int) -> tuple[np.ndarray, np.ndarray]:
        """(query * n_targets + target, summed weight) for all pairs that share a term."""
        lengths = self.starts[terms + 1] - self.starts[terms]
        places = np.repeat(self.starts[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        pairs, inverse = np.unique(np.repeat(queries, lengths) * n_targets + self.targets[places], return_inverse=True)
        return pairs, np.bincount(inverse, self.weights[places], len(pairs))


@dataclass
class ItemStatistics:
    """Number and mean words of all test items, and how many of them hold each word."""

    n_items: int
    mean_length: float
    frequency: dict[str, int]


class ItemIndex:
    """Inverted index of one part of the test items.

    ``statistics`` are those of all items; without them, ``items`` are all there are.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics | None = None):
        counted = [(item, text, words) for item, text in items if (words := words_of(text))]
        # Neighbours in a block have similar lengths, hence similar weights: its maxima are tight.
        counted.sort(key=lambda x: (len(x[2]), x[0] is None, x[0]))
        self.ids = [item for item, _, _ in counted]
        self.parts = [self._question_and_answer(text) for _, text, _ in counted]
        if statistics is None:
            mean_length = sum(len(words) for _, _, words in counted) / max(1, len(counted))
            statistics = ItemStatistics(len(counted), mean_length, Counter(word for _, _, words in counted for word in set(words)))
        self.vocabulary = {word: i for i, word in enumerate(dict.fromkeys(word for _, _, words in counted for word in words))}
        self.stride = max([MIN_PASSAGE_WORDS, *(len(words) for _, _, words in counted)])
        terms, targets, weights = [], [], []
        for number, (_, _, words) in enumerate(counted):
            norm = K1 * (1 - B + B * len(words) / statistics.mean_length)
            scores = {w: self._rarity(statistics.n_items, statistics.frequency[w]) * n * (K1 + 1) / (n + norm) for w, n in Counter(words).items()}
            total = sum(scores.values())
            for word, score in scores.items():
                terms.append(self.vocabulary[word])
                targets.append(number)
                weights.append(score / total)
        terms, targets, weights = np.array(terms, np.int64), np.array(targets, np.int64), np.array(weights)
        self.n_blocks = max(1, -(-len(counted) // ITEMS_PER_BLOCK))
        self.items = Postings.of(terms, targets, weights, len(self.vocabulary))
        cells, inverse = np.unique(terms * self.n_blocks + targets // ITEMS_PER_BLOCK, return_inverse=True)
        maxima = np.zeros(len(cells))
        np.maximum.at(maxima, inverse, weights)
        # Terms of many blocks weigh little. They are left out of the bound, which
        # instead grants each block the most that any of its items gets from them.
        spread = np.bincount(cells // self.n_blocks, minlength=len(self.vocabulary))
        common = spread > max(4, self.n_blocks // 10)
        from_common = np.bincount(targets, weights * common[terms], max(1, len(counted))) if len(terms) else np.zeros(1)
        self.granted = np.maximum.reduceat(from_common, np.arange(0, len(from_common), ITEMS_PER_BLOCK))
        rare = ~common[cells // self.n_blocks]
        self.blocks = Postings.of((cells // self.n_blocks)[rare], (cells % self.n_blocks)[rare], maxima[rare], len(self.vocabulary))

    @staticmethod
    def _rarity(n_items: int, frequency: int) -> float:
        return math.log(1 + (n_items - frequency + 0.5) / (frequency + 0.5))

    @staticmethod
    def _question_and_answer(text: str) -> list[list[str]]:
        """The words of the question and of the answer, or of the whole item."""
        sentences = [words for s in SENTENCE_END.split(text.strip()) if (words := words_of(s))]
        question, answer = sentences[:-1], sentences[-1]
        while question and len(answer) < MIN_PART_WORDS:
            answer = question.pop() + answer
        asked = [word for words in question for word in words]
        return [asked, answer] if len(asked) >= MIN_PART_WORDS else [asked + answer]

    def search(self, words: list[str], min_score: float) -> list[tuple[int, int, float]]:
        """(item number, first word of the passage, score) of the best passage for each retrieved item.

        Passages overlap by half, so each item lies whole in one of them.
        """
        known = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        places = np.flatnonzero(known >= 0)
        if not len(places):
            return []
        n_terms, halves = len(self.vocabulary), places // self.stride
        passages = np.concatenate([halves, np.maximum(halves - 1, 0)])
        cells = np.unique(passages * n_terms + np.concatenate([known[places]] * 2))
        passages, terms = cells // n_terms, cells % n_terms
        pairs, bounds = self.blocks.sums(passages, terms, self.n_blocks)
        # A passage without any rare term can reach a block by what is granted alone only if that is a whole match.
        opened = np.unique(pairs[bounds + self.granted[pairs % self.n_blocks] >= min_score - 1e-5])
        if (self.granted >= min_score - 1e-5).any():
            free = np.flatnonzero(self.granted >= min_score - 1e-5)
            opened = np.union1d(opened, (np.unique(passages)[:, None] * self.n_blocks + free).ravel())
        if not len(opened):
            return []
        asked = np.isin(passages, opened // self.n_blocks)
        n_items = len(self.ids)
        pairs, scores = self.items.sums(passages[asked], terms[asked], n_items)
        held = (scores >= min_score - 1e-5) & np.isin(pairs // n_items * self.n_blocks + pairs % n_items // ITEMS_PER_BLOCK, opened)
        best: dict[int, tuple[int, float]] = {}
        for pair, score in zip(pairs[held].tolist(), scores[held].tolist()):
            passage, item = divmod(pair, n_items)
            if item not in best or score > best[item][1]:
                best[item] = (passage * self.stride, score)
        return [(item, start, score) for item, (start, score) in best.items()]

    def matches(self, text: str | None, min_score: float, min_overlap: float) -> list[dict]:
        """The verified items of one document."""
        words = words_of(text)
        retrieved = self.search(words, min_score) if words and self.ids else []
        held: dict[int, set[tuple]] = {}

        def overlap(part: list[str]) -> float:
            phrases, size = phrases_of(part), min(PHRASE_WORDS, len(part))
            if size not in held:
                held[size] = set(zip(*(words[i:] for i in range(size))))
            share = len(phrases & held[size]) / len(phrases)
            return share if share == 1 else max(share, 1 - fewest_edits(part, words) / len(part))

        out = []
        for item, start, score in retrieved:
            overlaps = [overlap(part) for part in self.parts[item]]
            if min(overlaps) >= min_overlap:
                out.append({"item_id": self.ids[item], "passage_start": start, "score": min(1.0, score), "question_overlap": overlaps[0], "answer_overlap": overlaps[-1]})
        return out


def item_parts(items: DataFrame, size: int = ITEMS_PER_PART) -> list[tuple[DataFrame, ItemStatistics | None]]:
    """The test items in parts of about ``size`` rows, each with the statistics of all items for its words."""
    n = max(1, -(-items.count() // size))
    if n == 1:
        return [(items, None)]
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    words = map_texts(items.withColumn("part", part), lambda texts: [(words_of(t),) for t in texts], "words array<string>", keep=("part",))
    words = materialize(words.where(F.size("words") > 0), "item-words")
    total = words.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    held = words.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "part").count()
    frequency = materialize(held.join(held.groupBy("word").agg(F.sum("count").alias("n_items")), "word").select("part", "word", "n_items"), "item-word-counts")

    def statistics(i: int) -> ItemStatistics:
        return ItemStatistics(total["n"], total["mean"] or 0.0, {r["word"]: r["n_items"] for r in frequency.where(F.col("part") == i).collect()})

    return [(items.where(part == i), statistics(i)) for i in range(n)]


def find_leaks(
    docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP, keep: tuple[str, ...] = ("doc_id",),
    items_per_part: int = ITEMS_PER_PART,
) -> DataFrame:
    """One row for each document and test item that it holds, with the document's ``keep`` columns."""

    def against(part: DataFrame, statistics: ItemStatistics | None) -> DataFrame:
        index = ItemIndex([(row["item_id"], row["text"]) for row in part.select("item_id", "text").collect()], statistics)
        shared, loaded = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index)), []

        def search(texts: list) -> list[tuple]:
            if not loaded:
                loaded.append(cloudpickle.loads(shared.value))
            return [(loaded[0].matches(t, min_score, min_overlap),) for t in texts]

        return map_texts(docs, search, f"matches {MATCHES}", keep=keep).select(*keep, F.inline("matches"))

    return reduce(DataFrame.unionByName, starmap(against, item_parts(items, items_per_part)))


def drop_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``docs`` without the documents that hold a test item.

    Other texts under the same id, or without one, stay.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    leaks = find_leaks(keyed, items, min_score, min_overlap, ("doc_id", "_text_hash"))
    leaks = leaks.select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash")).distinct()
    # Whole rows in a column of their own keep clear of any other name.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    return rows.join(leaks, same, "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_corpus(spark, location, "documents", "doc_id", "text"), read_corpus(spark, location, "benchmark", "item_id", "text"))
