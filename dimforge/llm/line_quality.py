"""Quality classifier that reads a document as a sequence of lines, each good or bad.

A linear-chain conditional random field scores a line by its own features and those of the lines beside it, and rewards
neighbours that agree. Forward and backward passes give each line's probability of being good. A document's score is
the mean over its lines, weighted by their length.

The model learns from a bounded sample of labelled documents, whose lines all take their document's label. Only the
text is used: never labels, language, source or id. Documents with contradictory labels are not learnt from.

Null texts, and texts without any word, score 0. Repeated rows are scored alike, each for itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>!{}_=~^\\"
DIGITS = "0123456789"
LINE_FEATURES = 11
#: Labelled documents that the model is fitted to, at most, and lines of each: 55 MB of features in all.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 100
FOLDS = 5
THRESHOLD = 0.3
STEPS = 120
LEARNING_RATE = 0.1
PENALTY = 1e-3


def line_features(line: str, repeats: int) -> tuple[float, ...]:
    """Length, symbols, digits, case, distinct and doubled words, word length, ending and first letter; copies in the text."""
    words = line.split()
    n, n_words = len(line), len(words)
    return (
        1.0,
        np.log1p(n_words) / 5,
        min(1.0, 5 * sum(map(line.count, SYMBOLS)) / n),
        min(1.0, 5 * sum(map(line.count, DIGITS)) / n),
        float(line.isupper()),
        len(set(words)) / n_words,
        min(1.0, 5 * sum(map(eq, words, words[1:])) / n_words),
        min(n / n_words, 30) / 10,
        float(line.rstrip()[-1] in ".!?:\"'"),
        float(line[:1].isupper()),
        float(repeats > 1),
    )


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row for each line with a word, neighbours' features beside its own, and the lines' lengths."""
    lines = [line for line in (text or "").split("\n") if line and not line.isspace()]
    counts = Counter(lines)
    own = np.array([line_features(x, counts[x]) for x in lines], np.float32).reshape(-1, LINE_FEATURES)
    beside = np.zeros((2, *own.shape), np.float32)
    beside[0, 1:], beside[1, :-1] = own[:-1], own[1:]
    return np.hstack([own, beside[0], beside[1]]), np.array([len(x) for x in lines], np.float64)


@dataclass
class LineModel:
    """``weights`` favour the good state of a line; ``agree`` is the log odds of neighbours sharing a state."""

    weights: np.ndarray
    agree: float

    def marginals(self, features: np.ndarray, lines: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Probability that each line is good, and the expected number of neighbours that agree.

        ``counts`` says how much each document's neighbours count towards that number.

        ``lines`` has the number of lines of each document, none of them 0. Documents advance side by side, the longest
        first, so a step is one operation on all that still have a line.
        """
        odds = np.clip(features @ self.weights, -30, 30) / 2
        emit = np.stack([np.exp(-odds), np.exp(odds)], axis=1)
        move = np.array([[1.0, np.exp(-self.agree)], [np.exp(-self.agree), 1.0]])
        order = np.argsort(-lines, kind="stable")
        first, counts = (np.cumsum(lines) - lines)[order], counts[order]
        active = len(lines) - np.searchsorted(np.sort(lines), np.arange(lines.max(initial=0)), side="right")
        ahead, back, agreeing = np.empty_like(emit), np.ones_like(emit), 0.0
        for t, n in enumerate(active):
            at = first[:n] + t
            state = emit[at] * (ahead[at - 1] @ move) if t else emit[at]
            ahead[at] = state / state.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            coming = emit[at] * back[at]
            state = coming @ move
            joint = ahead[at - 1] * coming
            agreeing += float(joint.sum(axis=1) / (ahead[at - 1] * state).sum(axis=1) @ counts[: active[t]])
            back[at - 1] = state / state.sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), agreeing

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = [text_features(x) for x in texts]
        lines = np.array([len(lengths) for _, lengths in found], np.int64)
        scores, filled = np.zeros(len(texts)), lines > 0
        if filled.any():
            good, _ = self.marginals(np.concatenate([x for x, _ in found]), lines[filled], np.ones(filled.sum()))
            lengths = np.concatenate([lengths for _, lengths in found])
            first = (np.cumsum(lines) - lines)[filled]
            scores[filled] = np.add.reduceat(good * lengths, first) / np.add.reduceat(lengths, first)
        return np.clip(scores, 0.0, 1.0)


def fit(features: np.ndarray, lines: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the likelihood of lines labelled as their documents; all documents of a label together weigh the same."""
    model = LineModel(np.zeros(features.shape[1]), 0.0)
    target = np.repeat(labels, lines).astype(float)
    class_size = np.bincount(labels, minlength=2)
    counts = 1 / (lines * class_size[labels] * 2.0)
    weight = np.repeat(counts, lines)
    pairs = float((lines - 1) @ counts)
    mean = np.zeros(features.shape[1] + 1)
    square = np.zeros_like(mean)
    for step in range(1, STEPS + 1):
        good, agreeing = model.marginals(features, lines, counts)
        slope = np.append((weight * (target - good)) @ features, pairs - agreeing)
        slope -= PENALTY * np.append(model.weights, model.agree)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        change = LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.weights + change[:-1], model.agree + change[-1])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model to ``labels`` (doc_id, quality) of documents outside the held-out fifth.

    At most ``training_documents`` are used, chosen by a hash of their id, and of each the ``TRAINING_LINES`` lines in its
    middle if it has more. Only line features reach the driver. Without labels every line is as likely good as bad.
    """
    chosen = (
        labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"), F.max("quality").cast("int").alias("highest"))
        .filter("quality = highest")
        .drop("highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_documents)
    )

    def middle(lines: np.ndarray) -> np.ndarray:
        first = max(0, len(lines) - TRAINING_LINES) // 2
        return lines[first : first + TRAINING_LINES]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [middle(text_features(x)[0]) for x in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "quality": batch["quality"], "features": [x.astype("<f4").tobytes() for x in found]}
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(describe, "doc_id long, quality int, features binary")
        .collect()
    )
    found = [(np.frombuffer(r.features, "<f4").reshape(-1, 3 * LINE_FEATURES), r.quality) for r in sorted(rows)]
    found = [(x, quality) for x, quality in found if len(x)]
    if not found:
        return LineModel(np.zeros(3 * LINE_FEATURES), 0.0)
    features = np.concatenate([x for x, _ in found]).astype(float)
    return fit(features, np.array([len(x) for x, _ in found]), np.array([quality for _, quality in found]))


def _score_column(model: LineModel, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score.asNondeterministic()(text)


def score_documents(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``docs``."""
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), _score_column(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the model predicts to be good."""
    scored = docs.select(F.struct("*").alias("doc"), _score_column(model, F.col("text")).alias("score"))
    return scored.filter(F.col("score") >= threshold).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents`` by a model of its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
