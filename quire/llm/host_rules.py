"""Quality rules with a verdict on the host a document comes from.

Each document gets counts from its whole text and a base verdict (too short, or
mostly repeated phrases). A host's failures are then counted over all its
documents, its failure rate is shrunk towards the corpus with a beta prior
fitted to the rates of all hosts, and documents of hosts that fail too often go
as well. A host with few documents therefore needs strong evidence.

Defined cases: a null text has no words and fails; a document without a host is
judged by its own text only; repeated rows are judged and counted one by one.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.materialize import materialize
from quire.llm.tables import map_texts, read_corpus

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 5
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_phrase_words(words: list, size: int = PHRASE_WORDS) -> int:
    """Words that lie in a phrase of ``size`` words which occurs twice or more."""
    if len(words) <= size:
        return 0
    phrases = list(zip(*(words[i:] for i in range(size))))
    seen = Counter(phrases)
    if len(seen) == len(phrases):
        return 0
    covered, end = 0, 0
    for i, phrase in enumerate(phrases):
        if seen[phrase] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def text_counts(texts: list) -> list[tuple]:
    """The rule counts of each text."""
    out = []
    for text in texts:
        text = text or ""
        words = text.encode().split()
        lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
        out.append(
            (
                len(words),
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                sum(lines.values()) - len(lines),
                repeated_phrase_words(words),
            )
        )
    return out


def base_failure(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    n = F.col("n_words")
    return (n < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n)


def host_failure_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior with the moments of all hosts' rates.

    Returns (host, n_host_docs, host_rate). One row per host leaves the map side,
    so a host with a third of all documents costs no more than another.
    """
    hosts = (
        judged.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("n_host_docs"), F.sum(F.col(failed).cast("long")).alias("_failed"))
    )
    rate = F.col("_failed") / F.col("n_host_docs")
    prior = hosts.agg(F.avg(rate).alias("_mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("_var"))
    mean = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.col("_mean")))
    # Pseudo-documents of the prior: few when hosts differ, many when they are alike.
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1e4), mean * (1 - mean) / F.greatest(F.col("_var"), F.lit(1e-9)) - 1))
    return hosts.crossJoin(F.broadcast(prior.select(mean.alias("_mean"), weight.alias("_weight")))).select(
        host,
        "n_host_docs",
        ((F.col("_failed") + F.col("_mean") * F.col("_weight")) / (F.col("n_host_docs") + F.col("_weight"))).alias("host_rate"),
    )


def apply_host_rules(docs: DataFrame, host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Counts, base verdict and final verdict of each document."""
    counted = map_texts(docs, text_counts, COUNTS, keep=("doc_id", host)).withColumn("base_failed", base_failure())
    judged = materialize(counted, "rule-counts")
    rates = host_failure_rates(judged, host, "base_failed")
    return judged.join(rates, host, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"),
        "host_rate",
    )


def judge_documents(spark: SparkSession, location: str) -> DataFrame:
    """Rule counts and verdicts of all documents, with ``source`` as the host."""
    return apply_host_rules(read_corpus(spark, location, "documents", "doc_id", "source", "text"))
