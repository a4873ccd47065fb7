"""Removal of passages that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive words. Consecutive windows share a minimiser, the short word sequence in them
whose hash is smallest, so they are kept together as one run. Equal windows have equal minimisers, wherever they occur.
Runs are therefore counted by a few numbers each, and only those whose minimiser occurs elsewhere in other company
travel as text: one packed string for all equal runs, sent to the bucket of its minimiser, where the windows are sorted
and equal neighbours counted. A minimiser with more different strings than a bucket holds has its windows counted one
by one across the cluster.

Words are what ASCII blanks separate, unchanged. Every word in a window that also starts at another place, in the same
document or elsewhere, is removed. Null and empty texts have no words; texts shorter than a window lose nothing. Texts
of any length are read whole. Repeated rows are documents of their own, so all of them lose their windows. An empty table
gives an empty result, and columns besides ``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from dimforge.llm.storage import materialize

WINDOW = 35
#: Words of a minimiser. Unrelated texts seldom share as many in a row.
SEED = 10
#: Windows that one bucket sorts at a time, some 30 MB.
BUCKET = 1 << 16
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def seeds_of(words: list[bytes]) -> np.ndarray:
    """A hash of the ``SEED`` words that start at each place."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SEED + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(SEED):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[0] + hashes[i : i + n]
    return (mixed ^ (mixed >> np.uint64(32))) * MIX[1]


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value, the first among equals, in each stretch of ``width`` values."""
    places, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        covered += step
    return places


def runs_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each run of windows that share one."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    seeds = seeds_of(words)
    places = smallest_within(seeds, WINDOW - SEED + 1)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return first, np.diff(np.append(first, len(places))), seeds[places[first]].view(np.int64)


def pack(words: list[bytes], first: int, n_windows: int) -> bytes:
    return b" ".join(words[first : first + n_windows + WINDOW - 1])


def windows_of(packed: bytes) -> list[bytes]:
    """The text of each window in a packed string."""
    blanks = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
    starts = [0, *(blanks + 1).tolist()]
    ends = [*blanks.tolist(), len(packed)]
    return [packed[a:b] for a, b in zip(starts, ends[WINDOW - 1 :])]


def cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of each document, with a hash of their text."""
    for batch in batches:
        found, content = [runs_of([])], []
        for text in batch["text"]:
            words = words_of(text)
            found.append(runs_of(words))
            content += [xxh3_64_intdigest(pack(words, a, n)) for a, n in zip(found[-1][0].tolist(), found[-1][1].tolist())]
        start, n_windows, seed = (np.concatenate(column) for column in zip(*found))
        rows = batch[["doc_id", "text_hash"]].loc[batch.index.repeat([len(first) for first, _, _ in found[1:]])]
        yield rows.assign(start=start, n_windows=n_windows, seed=seed, content=np.array(content, np.uint64).view(np.int64))


def pack_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wanted runs of each text as packed strings."""
    for batch in batches:
        rows, held = [], 0
        for i, row in enumerate(batch.itertuples(index=False), start=1):
            words = words_of(row.text)
            rows += [(s, c, t, pack(words, a, n)) for a, n, s, c, t in zip(row.start, row.n_windows, row.seed, row.content, row.times)]
            held += sum(row.n_windows)
            if held >= BUCKET or i == len(batch):
                yield pd.DataFrame(rows, columns=["seed", "content", "times", "packed"])
                rows, held = [], 0


def ranges(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each stretch of true values."""
    edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def count_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of windows in each packed string that occur twice or more among all strings of a bucket."""
    cut = [windows_of(packed) for packed in rows["packed"]]
    windows = [window for own in cut for window in own]
    lengths = np.array([len(own) for own in cut])
    order = sorted(range(len(windows)), key=windows.__getitem__)
    new = np.array([True, *(windows[a] != windows[b] for a, b in zip(order, order[1:]))])
    group = np.empty(len(windows), np.int64)
    group[order] = np.cumsum(new) - 1
    times = np.bincount(group, np.repeat(rows["times"].to_numpy(), lengths))
    repeated = np.split(times[group] > 1, np.cumsum(lengths)[:-1])
    found = []
    for seed, content, own in zip(rows["seed"], rows["content"], repeated):
        found += [(seed, content, a, b) for a, b in zip(*ranges(own))]
    return pd.DataFrame(found, columns=["seed", "content", "first", "last"]).astype("int64")


def single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each window of the packed strings by itself, as a strong hash."""
    for batch in batches:
        windows = batch["packed"].map(lambda packed: [xxh3_128_digest(window) for window in windows_of(packed)])
        rows = batch[["seed", "content", "times"]].assign(window=windows, at=windows.map(lambda own: list(range(len(own)))))
        yield rows.explode(["window", "at"])


def same_document(docs: DataFrame, found: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["text_hash"] == found["text_hash"])


def repeated_spans(docs: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``starts`` and ``ends`` of the stretches of words to remove, for each ``doc_id`` and ``text_hash`` that has any.

    ``docs`` has ``doc_id``, ``text`` and ``text_hash``. Stretches may overlap, and the two arrays are in no order.
    """
    runs = materialize(
        docs.mapInPandas(cut_runs, "doc_id long, text_hash long, start long, n_windows long, seed long, content long"), "runs"
    )
    again = materialize(runs.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed"), "seeds")
    shared = materialize(runs.join(again, "seed"), "shared-runs")
    # Equal runs are one from here on; the first place that has it lends its text.
    strings = materialize(
        shared.groupBy("seed", "content", "n_windows").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "text_hash", "start")).alias("place")
        ),
        "strings",
    )
    company = materialize(
        strings.groupBy("seed").agg(F.count(F.lit(1)).alias("n_strings"), F.sum("n_windows").alias("size")).filter("n_strings > 1"),
        "company",
    )
    alike = strings.join(company, "seed", "left_anti").select(
        "seed", "content", F.lit(0).cast("long").alias("first"), (F.col("n_windows") - 1).alias("last")
    )
    wanted = (
        strings.join(company, "seed")
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_list(F.struct("place.start", "n_windows", "seed", "content", "times")).alias("run"))
        .select("doc_id", "text_hash", "run.start", "run.n_windows", "run.seed", "run.content", "run.times")
    )
    packed = materialize(
        docs.join(wanted, same_document(docs, wanted))
        .select("text", "start", "n_windows", "seed", "content", "times")
        .mapInPandas(pack_runs, "seed long, content long, times long, packed binary"),
        "packed",
    )
    large = company.filter(F.col("size") > bucket).select("seed")
    n_buckets = (company.filter(F.col("size") <= bucket).agg(F.sum("size")).first()[0] or 0) // bucket + 1
    sorted_out = (
        packed.join(large, "seed", "left_anti")
        .groupBy(F.pmod("seed", F.lit(2 * n_buckets)).alias("bucket"))
        .applyInPandas(count_windows, "seed long, content long, first long, last long")
    )
    alone = materialize(
        packed.join(large, "seed").mapInPandas(single_windows, "seed long, content long, times long, at long, window binary"),
        "windows",
    )
    met = alone.groupBy("window").agg(F.sum("times").alias("n")).filter("n > 1").select("window")
    one_by_one = alone.join(met, "window").select("seed", "content", F.col("at").alias("first"), F.col("at").alias("last"))
    verdicts = materialize(alike.unionByName(sorted_out).unionByName(one_by_one), "verdicts")
    return (
        shared.join(verdicts, ["seed", "content"])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + WINDOW).alias("end"))).alias("span")
        )
        .select("doc_id", "text_hash", F.col("span.start").alias("starts"), F.col("span.end").alias("ends"))
    )


def covered(n_words: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word lies in one of the stretches."""
    steps = np.bincount(starts, minlength=n_words + 1) - np.bincount(ends, minlength=n_words + 1)
    return np.cumsum(steps)[:n_words] > 0


def remove_repeats(docs: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by blanks, of each row of ``docs``."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = materialize(repeated_spans(docs, bucket), "spans")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cleaned(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        found = []
        for text, first, last in zip(texts, starts, ends):
            words, n_removed = words_of(text), 0
            n_words = len(words)
            if first is not None:
                gone = covered(n_words, first, last)
                n_removed = int(gone.sum())
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            found.append((n_words, n_removed, b" ".join(words).decode()))
        return pd.DataFrame(found, columns=["n_words", "n_removed", "kept"])

    return (
        docs.join(spans, same_document(docs, spans), "left")
        .select(docs["doc_id"], cleaned("text", "starts", "ends").alias("found"))
        .select("doc_id", "found.*")
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept ones, for every row of ``documents``."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
