"""Compression of vectors to a few bytes each, in whole numbers only.

Components are scaled and rounded down to whole numbers, and vectors are cut into equal parts. Each part position has a
codebook of typical parts, and a vector's code names the nearest entry of each. Distances are measured after a
Walsh-Hadamard transform, which multiplies every squared distance by its size. Its coefficients come in order of
sequency, the slowest changes first, where most of a distance lies; so after each one, entries that are already further
away than a known one drop out. Sums of whole numbers are exact, so the result does not depend on how rows are dealt.

Vectors that are null, or hold a component that is null, not finite or at least ``LARGEST`` in size, are dropped. So are
those that cannot be cut into equal parts, or differ in length from the one with the smallest id. With fewer vectors
than entries, codebooks are shorter. Repeated rows are coded alike, each for itself, ties go to the lower entry, an empty
table gives an empty result, and columns besides ``vec_id``, ``embedding`` and ``label`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.storage import broadcast_if_small, materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Up to this size, squared distances of vectors with thousands of components fit in 64 bits.
LARGEST = 1 << 14
#: Vectors whose distances one task holds at a time.
CHUNK = 4096


@lru_cache(maxsize=8)
def walsh(length: int) -> np.ndarray:
    """Rows of +1 and -1 in order of their sign changes, for parts of ``length`` padded to a power of two."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < length:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))][:, :length]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lowest among equals, and its squared distance."""
    transform = walsh(parts.shape[1])
    a, b = parts @ transform.T, entries @ transform.T
    start = (a[:, :1] - b[:, 0]) ** 2
    known = ((a - b[start.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(start <= known[:, None])
    distance = start[row, entry]
    for k in range(1, len(transform)):
        distance += (a[row, k] - b[entry, k]) ** 2
        left = distance <= known[row]
        row, entry, distance = row[left], entry[left], distance[left]
    order = np.lexsort((entry, distance, row))
    first = order[np.flatnonzero(np.append(True, row[order][1:] != row[order][:-1]))]
    return entry[first], distance[first] // len(transform)


def whole_parts(vectors: pd.Series) -> np.ndarray:
    """Scaled components by part position, vector and place in the part."""
    scaled = np.floor(SCALE * np.stack(vectors.to_list()).astype(np.float64)).astype(np.int64)
    return scaled.reshape(len(scaled), PARTS, -1).transpose(1, 0, 2)


def chunks(vectors: pd.Series) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), CHUNK):
        yield whole_parts(vectors.iloc[start : start + CHUNK])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` that can be coded."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    kept = vectors.filter(F.coalesce(fits & (F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0), F.lit(False)))
    first = kept.select("vec_id", F.size("embedding")).orderBy("vec_id", F.size("embedding")).first()
    return kept.filter(F.size("embedding") == (first[1] if first else 0))


def train(vectors: DataFrame) -> np.ndarray:
    """Codebooks by part position, entry and place in the part, learnt from all of the usable ``vectors``.

    They start from the vectors with the smallest ids. Only sums and counts for each entry leave the tasks.
    """
    firsts = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    if not firsts:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = whole_parts(pd.Series([np.array(row.embedding) for row in firsts]))
    for _ in range(ROUNDS):

        def sums(batches: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
            found = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for parts in chunks(batch["embedding"]):
                    for own, book, total in zip(parts, books, found):
                        entry, _ = nearest(own, book)
                        np.add.at(total, entry, np.column_stack([own, np.ones(len(own), np.int64)]))
            yield pd.DataFrame({"place": np.arange(found.size), "total": found.ravel()})

        totals = vectors.select("embedding").mapInPandas(sums, "place long, total long").groupBy("place").agg(F.sum("total"))
        found = np.array([total for _, total in sorted(totals.collect())]).reshape(*books.shape[:2], -1)
        used = found[:, :, -1:]
        books = np.where(used > 0, found[:, :, :-1] // np.maximum(used, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error`` (squared distance) of usable ``vectors``."""

    @F.pandas_udf("code string, error long")
    def code(embeddings: pd.Series) -> pd.DataFrame:
        codes, errors = [], []
        for parts in chunks(embeddings):
            entries, distances = zip(*(nearest(own, book) for own, book in zip(parts, books)))
            codes += [row.tobytes().hex() for row in np.stack(entries, axis=1).astype(np.uint8)]
            errors.append(np.sum(distances, axis=0))
        return pd.DataFrame({"code": codes, "error": np.concatenate(errors) if errors else np.empty(0, np.int64)})

    return vectors.select("vec_id", "label", code("embedding").alias("found")).select("vec_id", "label", "found.*")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, the error of its label, and a digest of the codebooks."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
    books = train(vectors)
    coded = materialize(encode(vectors, books), "codes")
    by_label = materialize(
        coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors"
    )
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
