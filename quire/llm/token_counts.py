"""Tokens of whole texts, counted without encoding most of them.

Before any text is read, every string of the vocabulary is put through the merge
rules alone. Those that come out as one token are proven: wherever such a string
stands as a piece of text between two splits, it is exactly one token. A text is
normalised and split by the tokenizer's own rules, proven pieces are counted as one
each, and only the rest is merged.

Tokenizers that drop white space never join what it separates. Their texts are
counted chunk by chunk between spaces, and a worker remembers the counts of short
chunks, since most are seen again and again.

Defined cases: a null text is an empty one and has no tokens; the strings of added
tokens inside a text count as the tokenizer reads them by default; repeated rows are
counted one by one; very long texts are read in slices that end at a space.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import map_texts, read_corpus

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Chunks of text whose counts a worker remembers, and the longest of them.
REMEMBERED_CHUNKS, REMEMBERED_CHARS = 1_000_000, 64
SLICE_CHARS = 1 << 20


def whole_tokens(definition: str) -> frozenset[str]:
    """The pieces of text, as the splitting rules return them, that are one token."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition).model
    suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    pieces = (token.removesuffix(suffix) for token in json.loads(definition)["model"]["vocab"] if token.endswith(suffix))
    return frozenset(piece for piece in pieces if piece and len(model.tokenize(piece)) == 1)


class TokenCounter(dict):
    """Counts the tokens of texts; as a mapping, it holds the counts of chunks seen before."""

    def __init__(self, definition: str, proven: frozenset[str]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.proven = Tokenizer.from_str(definition), proven
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.drops_space = not self._encoded(" ") and not self._encoded("\n") and self._encoded("a b") == self._encoded("a") + self._encoded("b")

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, text: str) -> int:
        """Counts one text: proven pieces directly, the rest by merging."""
        folded = text.lower()
        if any(token.lower() in folded for token in self.added):
            return len(self._encoded(text))
        normal, split, merge = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model.tokenize
        pieces = [piece for piece, _ in split.pre_tokenize_str(normal.normalize_str(text) if normal else text)]
        return sum(1 if piece in self.proven else len(merge(piece)) for piece in pieces)

    def __missing__(self, chunk: str) -> int:
        count = self._merged(chunk)
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = count
        return count

    def count(self, text: str | None) -> int:
        text = text or ""
        if not self.drops_space:
            return self._merged(text)
        return sum(sum(map(self.__getitem__, part.replace("\n", " ").split(" "))) for part in _slices(text))


def _slices(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE_CHARS)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row of ``docs``.

    ``tokenizer_path`` is a ``.json`` file of byte-pair merges; it defaults to one in
    the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    # Both are bounded by the vocabulary.
    shared, counters = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition))), []

    def count(texts: list) -> list[tuple]:
        if not counters:
            counters.append(TokenCounter(*shared.value))
        return [(counters[0].count(text),) for text in texts]

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return map_texts(sized, count, "n_tokens long", keep=("doc_id", "n_bytes")).withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_corpus(spark, location, "documents", "doc_id", "text"))
