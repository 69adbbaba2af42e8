"""Searches and token counts against plain recomputation, on small tables that are made up here."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import hard_negatives, lexical_search, token_counts

WORDS = ["a", "The", "book", "read", "reader", "sea", "Ash", "naïve", "3rd", "don't", "well-known", "ΣΟΦΟΣ", "½", "x" * 40]


def texts(seed: int, rows: int, longest: int = 40) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(longest))) for _ in range(rows)]


def plain_search(docs, items, k=10):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]

    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms(text))
    rows = []
    for item_id, asked in wanted.items():
        scored = []
        for doc_id, c in counts:
            penalty = 8 * (10 + 90 * c.total() * n_docs // max(n_terms, 1))
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in asked if t in c}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + penalty)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scored, key=str if None in scored else None)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 9])
def test_search_equals_scoring_every_document(spark, partitions):
    docs = [(i, t) for i, t in enumerate(texts(1, 300))]
    docs += [(300, None), (301, ""), (302, "--- !"), (303, docs[5][1]), (304, " ".join(texts(2, 400)))]
    items = [(i, t) for i, t in enumerate(texts(3, 12, 9))] + [(None, "sea Book"), (20, None), (21, "unheardof"), (1, "ash"), (22, "The the THE")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).withColumn("terms", F.lit("clash")).repartition(partitions)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("weights", F.lit("clash"))
    assert sorted((tuple(r) for r in lexical_search.search(table, asked).collect()), key=str) == plain_search(docs, items)


def test_skipping_blocks_keeps_the_best_and_ties(monkeypatch):
    monkeypatch.setattr(lexical_search, "SKIP_DOCS", 8)
    docs = texts(5, 200) + ["sea"] * 30
    writer = lexical_search.ShardWriter()
    for i, text in enumerate(docs):
        writer.add(1000 - i, text)
    row = writer.shard()
    shard = lexical_search.Shard({k: pa.array(v) if isinstance(v, (list, np.ndarray)) else v for k, v in row.items()}, row["n_docs"], row["n_terms"])
    weights = [("sea", 7), ("book", 5), ("a", 1), ("ash", 3)]
    every = np.zeros(len(docs), np.int64)
    for term, weight in weights:
        places, shares = shard.postings(term)
        every[places] += weight * shares
    places, scores = shard.best(weights, 10, 0)
    want = sorted(range(len(docs)), key=lambda i: (-every[i], 1000 - i))[:10]
    assert sorted(places.tolist()) == sorted(want) and sorted(scores.tolist()) == sorted(every[want].tolist())


def test_search_of_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "sea")], "item_id long, text string")
    assert lexical_search.search(none, one).count() == 0
    assert lexical_search.search(one.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).count() == 0


def plain_mining(rows, anchor_every):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, label, vector in usable:
        if anchor % anchor_every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, l, other in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -minus <= -100 * s[0] <= 100 * -minus]
            found += [(anchor, positive, n + 1, i, -minus, -score) for n, (score, i, _) in enumerate(fitting[:5])]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_mined_negatives_equal_scoring_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 32)
    monkeypatch.setattr(hard_negatives, "REQUESTS_PER_BLOCK", 3)
    rng = random.Random(4)
    rows = [(i, [size * rng.choice([-0.5, 0.0, 0.25, 0.3, 0.71]) for _ in range(6)], rng.randrange(3)) for i in range(200)]
    rows += [(200 + i, [size * 0.3] * 6, i % 2) for i in range(40)]
    rows += [(300, None, 1), (310, [None] * 6, 1), (320, [math.nan] * 6, 1), (330, [math.inf] * 6, 2), (340, [0.1] * 6, None), (None, [0.1] * 6, 1), (350, [size * 0.5] * 3, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("request", F.lit("clash"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_mining(rows, 10)


def test_mining_without_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest, dimensions, fields", [(150, 64, 2), (3, 5, 6), (10**8, 3, 8), (0, 4, 53)])
def test_packed_scores_are_exact(largest, dimensions, fields):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (n, dimensions)) for n in (4, 13))
    scorer = hard_negatives.PackedScores(largest, dimensions)
    assert scorer.fields == fields and (scorer.scores(a, b) == a @ b.T).all()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_tokenizer(spark, monkeypatch, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(6)
    # Deliberately odd characters, and the tokenizer's own special strings.
    signs = [*"aZé½²İΣς 'sS\t\n\u3000\u0301<|>.,9٣中\x85\x00🎉", "<|endoftext|>", "<|EndOfText|>", "'ll", "the "]
    odd = ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(500)]
    rows = [(i, t) for i, t in enumerate([None, "", " ", "x" * 3000, " ".join(texts(7, 200)), "the " * 2048, "the " * 2049, *texts(8, 50), *odd])]
    rows.append(rows[-1])
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    tokenizer = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in rows]
    assert sorted(tuple(r) for r in token_counts.count_tokens(table, path).collect()) == sorted(want)
    assert token_counts.count_tokens(table.limit(0), path).count() == 0
    # The same texts in short slices and with little memory.
    monkeypatch.setattr(token_counts, "SLICE_CHARS", 500)
    monkeypatch.setattr(token_counts, "REMEMBERED_CHUNKS", 50)
    with open(path, encoding="utf-8") as definition:
        counter = token_counts.TokenCounter(content := definition.read(), token_counts.whole_tokens(content))
    assert [counter.count(t) for _, t in rows] == [n for *_, n, _ in want]


def test_most_common_words_are_proven_single_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        proven = token_counts.whole_tokens(file.read())
    assert {"the", "book", "."} <= proven and "thebook" not in proven
