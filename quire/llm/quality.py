"""Quality classifier learned from trusted positives and unlabelled text.

Each text is described by how often its kinds of characters follow each other,
its length and how much its words repeat. A small network is fitted by
positive-unlabelled learning: its risk on negatives is the risk on unlabelled
text minus the positives' share of it, and that difference is never allowed to
fall below zero, so the network cannot gain by fitting noise. The share of
positives (the class prior) is the rate among all labelled rows outside the
held-out fold. With a logistic loss the output estimates the probability that a
text is good, which is its score.

The network is fitted on bounded samples (``MAX_POSITIVES``,
``MAX_UNLABELLED``); every document is scored from its whole text.

Defined cases: a null text counts as empty; empty texts get a score like any
other; without any trusted positive every score is the prior; repeated rows are
scored one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import in_held_out_fold, map_texts, read_corpus

MAX_POSITIVES = 8_000
MAX_UNLABELLED = 16_000
MIN_SCORE = 0.7

#: Kinds of bytes; any other byte has the kind after the last.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"()-", b"!?", b"#*$%&@^~", b"|<>{}[]\\/_=+", bytes(range(128, 256)))
N_KINDS = len(KINDS) + 1
N_FEATURES = N_KINDS * N_KINDS + 6


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)
    for kind, members in enumerate(KINDS):
        table[np.frombuffer(members, np.uint8)] = kind
    return table


def text_features(text: str | None) -> np.ndarray:
    """Features of one whole text."""
    raw = (text or "").encode()
    kinds = _KIND_OF[np.frombuffer(raw, np.uint8)].astype(np.int32)
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS) if len(raw) > 1 else np.zeros(N_KINDS * N_KINDS)
    words = raw.split()
    n = max(1, len(words))
    same = sum(map(bytes.__eq__, words, words[1:]))
    shape = (np.log1p(len(raw)), np.log1p(len(words)), len(set(words)) / n, same / n, len(raw) / n / 10, np.log1p(raw.count(b"\n")))
    return np.concatenate([np.sqrt(pairs / max(1, len(raw))), shape]).astype(np.float32)


_KIND_OF = _kind_table()


class PositiveUnlabelledNet:
    """One hidden layer, fitted to the non-negative positive-unlabelled risk with Adam."""

    def __init__(self, prior: float, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.prior, self.rng = prior, rng
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)
        self.params = [
            rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, hidden)).astype(np.float32),
            np.zeros(hidden, np.float32),
            rng.normal(0, hidden**-0.5, hidden).astype(np.float32),
            np.array(np.log(prior / (1 - prior)), np.float32),
        ]
        self.fitted = False

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.params
        hidden = np.tanh(x @ w + b)
        return hidden, hidden @ v + c

    def _gradient(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * self.params[2] * (1 - hidden**2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum()]

    def fit(self, positives: np.ndarray, unlabelled: np.ndarray, epochs: int = 40, batch: int = 512, rate: float = 3e-3, decay: float = 1e-4) -> None:
        both = np.concatenate([positives, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-3
        positives, unlabelled = self._standard(positives), self._standard(unlabelled)
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            order = self.rng.permutation(len(unlabelled))
            for at in range(0, len(order), batch):
                xu = unlabelled[order[at : at + batch]]
                xp = positives[self.rng.integers(0, len(positives), batch)]
                (hp, gp), (hu, gu) = self._forward(xp), self._forward(xu)
                negative_risk = np.logaddexp(0, gu).mean() - self.prior * np.logaddexp(0, gp).mean()
                up, uu = _sigmoid(gp), _sigmoid(gu)
                if negative_risk >= 0:
                    slope_p, slope_u = self.prior * (up - 1) - self.prior * up, uu
                else:  # undo what pushed the negative risk below zero
                    slope_p, slope_u = self.prior * up, -uu
                grads = [a + b for a, b in zip(self._gradient(xp, hp, slope_p / len(xp)), self._gradient(xu, hu, slope_u / len(xu)))]
                step += 1
                for i, grad in enumerate(grads):
                    grad = grad + decay * self.params[i]
                    first[i] = 0.9 * first[i] + 0.1 * grad
                    second[i] = 0.999 * second[i] + 0.001 * grad**2
                    self.params[i] = (self.params[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        self.fitted = True

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.fitted:
            return np.full(len(x), self.prior)
        return _sigmoid(self._forward(self._standard(x))[1].astype(np.float64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _bounded_ids(df: DataFrame, size: int) -> DataFrame:
    """At most ``size`` ids, chosen by hash: a fixed sample however the rows are stored."""
    return df.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_positives: int = MAX_POSITIVES, max_unlabelled: int = MAX_UNLABELLED) -> PositiveUnlabelledNet:
    """Fits on documents and labels outside the held-out fold."""
    labels = labels.where(~in_held_out_fold() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    rate = labels.agg(F.avg("quality")).first()[0]
    model = PositiveUnlabelledNet(float(np.clip(0.5 if rate is None else rate, 0.02, 0.98)))
    sample = (
        _bounded_ids(labels.where("quality = 1"), max_positives).withColumn("trusted", F.lit(True))
        .unionByName(_bounded_ids(docs.where(~in_held_out_fold() & F.col("doc_id").isNotNull()), max_unlabelled).withColumn("trusted", F.lit(False)))
    )
    # The sample has at most max_positives + max_unlabelled ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "trusted")
    drawn = map_texts(rows, lambda texts: ((text_features(t).tobytes(),) for t in texts), "features binary", keep=("trusted",)).toPandas()
    features = np.frombuffer(b"".join(drawn["features"]), np.float32).reshape(-1, N_FEATURES)
    trusted = drawn["trusted"].to_numpy(bool)
    if trusted.any() and not trusted.all():
        model.fit(features[trusted], features[~trusted])
    return model


def score_quality(docs: DataFrame, model: PositiveUnlabelledNet, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``."""

    def score(texts: list) -> list[tuple]:
        return [(float(s),) for s in model.score(np.stack([text_features(t) for t in texts]))]

    return map_texts(docs, score, "score double").select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= min_score).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, model: PositiveUnlabelledNet, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns."""

    def good(texts: list) -> list[tuple]:
        return [(bool(s >= min_score),) for s in model.score(np.stack([text_features(t) for t in texts]))]

    # Whole rows in a column of their own keep clear of any other name.
    rows = docs.select(F.struct("*").alias("row"), "text")
    return map_texts(rows, good, "good boolean", keep=("row",)).where("good").select("row.*")


def classify_documents(spark: SparkSession, location: str) -> DataFrame:
    """Quality score and class of all documents."""
    docs = read_corpus(spark, location, "documents", "doc_id", "text")
    return score_quality(docs, fit_quality_model(docs, read_corpus(spark, location, "labels", "doc_id", "quality")))
