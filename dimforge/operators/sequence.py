"""Ordering rows within an entity without holding a whole entity in one task.

``Window.partitionBy(entity)`` puts all rows of an entity into one task, so
one very large entity (a flagship school, a bulk-loaded account) would stall
the stage. The operators here use partial aggregation, a global range-sorted
index and joins instead, which Spark can spread and AQE can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.keys import SortKey, dense_index


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in [*order, *rest]]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The earliest row per key by ``order`` (ascending, NULL lowest).

    A ``min`` over a struct has map-side partial aggregation, so exact
    repeats and hot keys collapse before the shuffle.
    Remaining columns break ties, which makes the pick deterministic.
    """
    return _pick_per_key(df, keys, order, newest=False)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The newest row per key by ``order``; among ties the largest value, NULL lowest."""
    return _pick_per_key(df, keys, order, newest=True)


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    seq_col: str | None = "seq",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number each entity's rows 1, 2, ... in ``order`` and attach its next row.

    Adds ``seq_col`` and, for each name in ``carry``, ``next_<name>`` holding
    that column of the entity's next row (NULL on its last row), plus
    ``has_next``; with nothing to carry, neither, and the join is saved. Built from one global dense index: an entity's first index
    comes from a partial aggregate, and the next row is an equi-join on
    ``index + 1`` whose key is unique, so no entity is ever held by one task.
    With ``seq_col`` None the rows are not numbered, which saves the
    aggregate and its join when only the next row is needed.
    """
    indexed = dense_index(df, [*keys, *order], "_sq_g")
    joined = indexed
    if seq_col is not None:
        joined = joined.join(indexed.groupBy(*keys).agg(F.min("_sq_g").alias("_sq_g0")), list(keys), "inner")
        joined = joined.withColumn(seq_col, (F.col("_sq_g") - F.col("_sq_g0") + 1).cast("int")).drop("_sq_g0")
    if not carry:
        return joined.drop("_sq_g")
    following = indexed.select(
        (F.col("_sq_g") - 1).alias("_sq_g"),
        *[F.col(k).alias(f"_sq_nk_{k}") for k in keys],
        *[F.col(c).alias(f"next_{c}") for c in carry],
    )
    joined = joined.join(following, "_sq_g", "left")
    same: Column = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_sq_nk_{k}"))
    out = joined.withColumn("has_next", F.coalesce(same, F.lit(False)))
    for c in carry:
        out = out.withColumn(f"next_{c}", F.when(F.col("has_next"), F.col(f"next_{c}")))
    return out.drop("_sq_g", *[f"_sq_nk_{k}" for k in keys])


def next_by_rank(df: DataFrame, keys: Sequence[str], rank_col: str, carry: Sequence[str]) -> DataFrame:
    """Attach the entity's next row (rank + 1) when ranks are already dense per entity.

    The join key (entity, rank) is unique, so the shuffle spreads even a
    huge entity across tasks. Adds ``has_next`` and ``next_<c>`` for ``carry``.
    """
    following = df.select(
        *keys,
        (F.col(rank_col) - 1).alias(rank_col),
        *[F.col(c).alias(f"next_{c}") for c in carry],
        F.lit(True).alias("has_next"),
    )
    return df.join(following, [*keys, rank_col], "left").withColumn(
        "has_next", F.coalesce(F.col("has_next"), F.lit(False))
    )
