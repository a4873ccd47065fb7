"""Near-duplicate embeddings by lattice hashing.

Each table projects unit vectors to eight random dimensions and rounds them to the nearest point of the E8 lattice, the
densest packing there. A vector lives in its own cell and also visits the neighbouring cells that its residual points
to, so close vectors meet although a border runs between them. Those that meet are compared by cosine in double
precision. With the default tables and visits, two vectors at the threshold meet with a chance above 99.9 %, closer ones
almost surely. Links are then counted exactly within each connected component.

Equal vectors are one until the end. Vectors that are null, zero or hold a null or non-finite component link with
nothing; neither do vectors of different length. Groups of any size are compared in blocks. Repeated rows count as
further vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dimforge.llm.graph import components, deal, runs
from dimforge.llm.storage import materialize

THRESHOLD = 0.95
TABLES = 4
VISITS = 6
#: Width of a cell, in standard deviations of a projected unit vector.
CELL = 1.5
BLOCK = 4096
#: Rows of a table of cosines that exist at one time.
STRIP = 256


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice: two entries of +-1, or all entries +-1/2 with an even number below 0."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    halves = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    return np.vstack([whole, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole entries and an even sum: where rounding gives an odd sum, its worst entry goes the other way."""
    rounded = np.rint(points)
    rest = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_lattice(points: np.ndarray) -> np.ndarray:
    """Nearest E8 points: the better of the even-sum points and the same moved by one half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: int = TABLES, visits: int = VISITS) -> np.ndarray:
    """For each vector and table a number for its own cell, then for the cells it visits."""
    n, size = unit.shape
    out = np.empty((n, tables, 1 + visits), np.int64)
    for table in range(tables):
        directions = np.random.default_rng([table, size]).normal(size=(size, 8))
        points = unit @ directions / CELL
        own = nearest_lattice(points)
        near = np.argpartition(-((points - own) @ neighbours().T), visits, axis=1)[:, :visits]
        for k in range(1 + visits):
            cells = np.rint(2 * (own if k == 0 else own + neighbours()[near[:, k - 1]])).astype("<i2")
            tag = table.to_bytes(2, "little") + size.to_bytes(4, "little")
            out[:, table, k] = np.array([xxh3_64_intdigest(tag + c.tobytes()) for c in cells], np.uint64).view(np.int64)
    return out.reshape(n, -1)


def units(vectors: pd.Series) -> np.ndarray:
    matrix = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pack(vector: Column) -> Column:
    """Components as little-endian doubles, scaled so that no square overflows."""

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda x: (np.asarray(x, "<f8") / np.abs(x).max()).tobytes())

    return packed(vector.cast("array<double>"))


def strips(rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Consecutive pieces of ``rows`` with their places."""
    for start in range(0, len(rows), STRIP):
        yield slice(start, start + STRIP), rows[start : start + STRIP]


def lowest(close: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each row of ``close`` the smallest label among its true entries."""
    largest = np.iinfo(np.int64).max
    return np.concatenate([np.where(strip, labels, largest).min(axis=1) for _, strip in strips(close)])


def link_cells(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that connect what belongs together in each cell: one for each vector, to the smallest id that it reaches."""
    rows = rows.sort_values(["cell", "block_a", "block_b"], ignore_index=True)
    found = []
    for start, end in runs(rows["cell"].to_numpy(), rows["block_a"].to_numpy(), rows["block_b"].to_numpy()):
        at_home = rows["at_home"].to_numpy()[start:end]
        if end - start < 2 or not at_home.any():
            continue
        ids, unit = rows["id"].to_numpy()[start:end], units(rows["vector"][start:end])
        homes = unit[at_home]
        close = np.concatenate([strip @ homes.T >= threshold for _, strip in strips(unit)])
        labels, before = ids.copy(), None
        while before is None or (labels != before).any():
            before = labels.copy()
            labels = np.minimum(labels, lowest(close, lowest(close.T, labels)))
        linked = labels != ids
        found.append(pd.DataFrame({"a": ids[linked], "b": labels[linked]}))
    return pd.concat(found).drop_duplicates() if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def count_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``id`` and the copies of other vectors within the threshold, for the pairs that this portion is to compare."""
    rows = rows.sort_values(["component", "block_a", "block_b", "block"], ignore_index=True)
    found = []
    for start, end in runs(*(rows[c].to_numpy() for c in ("component", "block_a", "block_b"))):
        part = rows[start:end]
        ids, copies, unit = part["id"].to_numpy(), part["copies"].to_numpy(), units(part["vector"])
        first = (part["block"] == part["block_a"]).to_numpy()
        n = np.zeros(len(part), np.int64)
        if first.all():
            for at, strip in strips(unit):
                close = strip @ unit.T >= threshold
                np.fill_diagonal(close[:, at], False)
                n[at] = close @ copies
        else:
            # Rows are sorted by block, so those of the first come first.
            end = first.sum()
            for at, strip in strips(unit[:end]):
                close = strip @ unit[end:].T >= threshold
                n[:end][at] = close @ copies[end:]
                n[end:] += copies[:end][at] @ close
        found.append(pd.DataFrame({"id": ids, "n": n}))
    return pd.concat(found)


def find_links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each row of ``vectors`` (vec_id, embedding)."""
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    packed = materialize(
        rows.filter("embedding is not null")
        .select("vec_id", pack(F.col("embedding")).alias("vector"))
        .withColumn("digest", F.md5("vector")),
        "vectors",
    )

    @F.pandas_udf("array<long>")
    def cells(packed_vectors: pd.Series) -> pd.Series:
        found: list = [None] * len(packed_vectors)
        sizes = packed_vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i, numbers in zip(at, lattice_cells(units(packed_vectors.iloc[at]))):
                found[i] = numbers
        return pd.Series(found)

    distinct = materialize(
        packed.groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("cells", cells("vector")),
        "distinct",
    )
    met = distinct.select("id", "vector", F.posexplode("cells").alias("place", "cell")).select(
        "id", "vector", "cell", (F.col("place") % (1 + VISITS) == 0).alias("at_home"), F.lit(1).alias("weight")
    )
    links = (
        deal(met, "cell", "weight", BLOCK)
        .groupBy("portion")
        .applyInPandas(lambda rows: link_cells(rows, threshold), "a long, b long")
    )
    members = materialize(
        distinct.join(components(links), "id").select("id", "component", "vector", "copies", F.lit(1).alias("weight")), "members"
    )
    counted = (
        deal(members, "component", "weight", BLOCK)
        .groupBy("portion")
        .applyInPandas(lambda rows: count_links(rows, threshold), "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .join(members.select("id", "component"), "id")
    )
    by_digest = distinct.select("digest", "id", "copies").join(counted, "id", "left")
    linked = packed.select("vec_id", "digest").join(by_digest, "digest")
    linked = linked.select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.filter("embedding is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and whether to keep it, for every row of ``embeddings``."""
    found = find_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
