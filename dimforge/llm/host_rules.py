"""Quality rules for documents, and verdicts on the hosts that they come from.

Every document is measured by itself: too short, or mostly repeated phrases, and it fails. Failures are then counted by
host. A host with few documents says little about itself, so its failure rate is drawn towards that of all hosts by a
beta prior whose strength comes from how much the hosts differ. Documents of hosts that fail almost always go too.

Null and empty texts have no words and fail. Documents without a host (null) are judged by their own text alone.
Repeated rows are measured and counted each for itself. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.75
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows; words end at ASCII blanks."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measure_column(text: Column) -> Column:
    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(x) for x in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    # Spark repeats a deterministic function in the filters above it.
    return measure.asNondeterministic()(text)


def _failed(min_words: int, max_repeat_percent: int) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def measure_documents(
    docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT
) -> DataFrame:
    """``doc_id``, ``source``, the measures and ``base_failed`` for each row of ``docs``."""
    return (
        docs.select("doc_id", "source", _measure_column(F.col("text")).alias("m"))
        .select("doc_id", "source", "m.*")
        .withColumn("base_failed", _failed(min_words, max_repeat_percent))
    )


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """``source``, ``n_docs``, ``n_failed`` and the shrunk ``failure_rate`` of every host."""
    hosts = materialize(
        measured.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")),
        "hosts",
    )
    docs, failed, n_hosts, squares = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.count(F.lit(1)), F.sum(F.col("n_failed") ** 2 / F.col("n_docs"))
    ).first()
    alpha, beta = beta_prior(docs or 0, failed or 0, n_hosts, squares or 0.0)
    rate = (F.col("n_failed") + F.lit(alpha)) / (F.col("n_docs") + F.lit(alpha + beta))
    return hosts.withColumn("failure_rate", rate)


def beta_prior(docs: int, failed: int, n_hosts: int, squares: float) -> tuple[float, float]:
    """Moments of the hosts' failure rates as a beta distribution.

    ``squares`` is the sum of n_failed^2 / n_docs. What the rates vary beyond chance sets the prior's strength, from one
    document to a million; without any variation or with a single host there is nothing to tell hosts apart.
    """
    if not docs:
        return 0.5, 0.5
    mean = (failed + 0.5) / (docs + 1)
    spread = squares / docs - (failed / docs) ** 2 - mean * (1 - mean) * max(n_hosts - 1, 0) / docs
    strength = min(max(mean * (1 - mean) / max(spread, 1e-12) - 1, 1.0), 1e6)
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The measures of every document with its host's failure rate and whether to keep it."""
    measured = materialize(measure_documents(docs), "measures")
    rates = host_failure_rates(measured).select("source", F.col("failure_rate").alias("host_failure_rate"))
    bad_host = F.coalesce(F.col("host_failure_rate") > max_host_failure, F.lit(False))
    return measured.join(rates, "source", "left").withColumn("kept", ~F.col("base_failed") & ~bad_host)


def keep_good_documents(docs: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass the rules and whose host is not rejected.

    Texts are never shuffled unless the rejected hosts are too many to broadcast.
    """
    rates = host_failure_rates(measure_documents(docs))
    rejected = materialize(
        rates.filter(F.col("failure_rate") > max_host_failure).select(F.col("source").alias("rejected")), "rejected"
    )
    return (
        docs.join(rejected, docs["source"] == rejected["rejected"], "left_anti")
        .select(F.struct("*").alias("doc"), _measure_column(F.col("text")).alias("m"))
        .select("doc", "m.*")
        .filter(~_failed(MIN_WORDS, MAX_REPEAT_PERCENT))
        .select("doc.*")
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every row of ``documents``."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )
