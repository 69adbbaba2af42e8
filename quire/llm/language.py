"""Language identification with a byte-level convolutional network.

A text is lower-cased, encoded as UTF-8 and cut into windows of ``WINDOW`` bytes.
Filters of several widths slide over each window, the strongest response of each
filter is kept, and a softmax layer turns these into language probabilities,
which are averaged over all windows of the text. Filters work on one-hot bytes,
so a response is a sum of table rows, one for each byte under the filter.

The network is trained in numpy on a bounded sample of labelled texts
(``TEXTS_PER_LANGUAGE``) outside the held-out fold, and is applied to whole texts.

Defined cases: a null text and a text without a letter are ``und`` with score 0,
and so is every text if no labelled text exists; repeated rows are predicted one
by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import in_held_out_fold, map_texts, read_corpus

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
TEXTS_PER_LANGUAGE = 1_000
#: More than there are; a bound on what wrong labels can add.
MAX_LANGUAGES = 10_000
WINDOWS_PER_TEXT = 3
UNDETERMINED = "und"
#: Windows of one pass through the network.
WINDOWS_PER_PASS = 64


def text_windows(text: str) -> np.ndarray:
    """All windows of a text, the last one filled up with zero bytes."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    windows = np.zeros(max(1, -(-len(raw) // WINDOW)) * WINDOW, np.uint8)
    windows[: len(raw)] = raw
    return windows.reshape(-1, WINDOW)


class ByteConvolutions:
    """Multi-width byte filters, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages, self.rng = languages, rng
        self.tables = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _pool(self, windows: np.ndarray, with_places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        pooled, places = [], []
        for table in self.tables:
            length = windows.shape[1] - len(table) + 1
            response = table[0].take(windows[:, :length], axis=0)
            for k in range(1, len(table)):
                response += table[k].take(windows[:, k : k + length], axis=0)
            pooled.append(response.max(axis=1))
            if with_places:
                places.append(response.argmax(axis=1))
        return np.concatenate(pooled, axis=1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(windows), WINDOWS_PER_PASS):
            logits = np.tanh(self._pool(windows[at : at + WINDOWS_PER_PASS])[0]) @ self.weights + self.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            out.append(odds / odds.sum(axis=1, keepdims=True))
        return np.concatenate(out)

    def fit(self, windows: np.ndarray, classes: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.1) -> None:
        """Gradient descent with AdaGrad steps; only the window places that won the pooling get a share."""
        squares = [np.full_like(t, 1e-4) for t in self.tables] + [np.full_like(self.weights, 1e-4), np.full_like(self.bias, 1e-4)]
        for _ in range(epochs):
            order = self.rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                x = windows[rows]
                pooled, places = self._pool(x, with_places=True)
                hidden = np.tanh(pooled)
                logits = hidden @ self.weights + self.bias
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(x)), classes[rows]] -= 1
                error /= len(x)
                back = (error @ self.weights.T) * (1 - hidden**2)
                grads = []
                for i, (table, place) in enumerate(zip(self.tables, places)):
                    share, grad = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(table)
                    for k in range(len(table)):
                        np.add.at(grad[k], (np.take_along_axis(x, place + k, axis=1), np.arange(FILTERS)), share)
                    grads.append(grad)
                grads += [hidden.T @ error, error.sum(axis=0)]
                for value, square, grad in zip([*self.tables, self.weights, self.bias], squares, grads):
                    square += grad**2
                    value -= rate * grad / np.sqrt(square)

    def predict(self, texts: list) -> list[tuple]:
        """(language, probability) of each text."""
        known = [i for i, t in enumerate(texts) if self.languages and t and any(map(str.isalpha, t))]
        out: list[tuple] = [(UNDETERMINED, 0.0)] * len(texts)
        if known:
            windows = [text_windows(texts[i]) for i in known]
            starts = np.cumsum([0, *(len(w) for w in windows[:-1])])
            sums = np.add.reduceat(self.probabilities(np.concatenate(windows)), starts, axis=0)
            for i, total in zip(known, sums):
                best = int(total.argmax())
                out[i] = (self.languages[best], min(1.0, float(total[best] / total.sum())))
        return out


def _sample_windows(text: str | None) -> bytes:
    """Up to ``WINDOWS_PER_TEXT`` windows spread evenly over the text."""
    windows = text_windows(text or "")
    return windows[np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int))].tobytes()


def fit_language_model(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteConvolutions:
    """Trains on labelled documents outside the held-out fold, about equally many of each language."""
    labelled = docs.where(~in_held_out_fold() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "lang").limit(MAX_LANGUAGES)
    drawn = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(1_000_003) * per_language / F.col("_n"))
    sample = map_texts(drawn, lambda texts: ((_sample_windows(t),) for t in texts), "windows binary", keep=("lang",)).toPandas()
    sample = sample.sort_values(["lang", "windows"])
    model = ByteConvolutions(sorted(sample["lang"].unique()))
    if model.languages:
        windows = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in sample["windows"]]
        classes = np.searchsorted(model.languages, sample["lang"])
        model.fit(np.concatenate(windows), np.repeat(classes, [len(w) for w in windows]))
    return model


def identify_languages(docs: DataFrame, model: ByteConvolutions) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row of ``docs``."""
    return map_texts(docs, model.predict, "lang_pred string, score double").select("doc_id", in_held_out_fold().alias("held_out"), "lang_pred", "score")


def identify_documents(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of all documents."""
    model = fit_language_model(read_corpus(spark, location, "documents", "doc_id", "lang", "text"))
    return identify_languages(read_corpus(spark, location, "documents", "doc_id", "text"), model)
