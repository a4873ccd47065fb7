"""Connected components, and bounded portions of groups that must be compared with themselves."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import broadcast_if_small, materialize

#: Groups share a portion if each fills at most this fraction of it (one in so many).
SHARING = 8


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id that links reach) of every node of ``edges`` (a, b: long).

    Nodes are tied to the smallest neighbour among the larger ones and then among the smaller ones, in turn, until each
    hangs directly on its component's smallest node. Steps grow with the logarithm of a component's size.

    One node may have a large part of all links. What they are joined with is written first, so that Spark can send it to
    every task while it is small, and split the links of such a node beyond that.
    """
    smaller, larger = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = materialize(edges.filter("a != b").select(larger, smaller).distinct(), "links")
    before = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        up = both.join(broadcast_if_small(lowest), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = materialize(up.distinct(), "up")
        lowest = materialize(up.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        down = up.join(broadcast_if_small(lowest), "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(down.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def deal(rows: DataFrame, group: str, weight: str, capacity: int) -> DataFrame:
    """Send ``rows`` (with a long ``id``) to portions in which every two rows of a ``group`` meet.

    Groups are dealt whole as long as their total ``weight`` is at most ``capacity``. Larger ones are cut into blocks, and
    each pair of blocks is a portion of its own. So is a group that fills a good part of one; the many small groups share
    portions. Adds ``block`` (the row's own), ``block_a``, ``block_b`` and the number ``portion``. A portion holds about
    twice ``capacity`` at most, however large a group is.
    """
    sizes = materialize(rows.groupBy(group).agg(F.sum(weight).alias("size")), "sizes")
    small = F.col("size") <= capacity / SHARING
    shared = sizes.filter(small).agg(F.sum("size")).first()[0] or 0
    apart = materialize(
        sizes.filter(~small).select(group, F.ceil(F.col("size") / capacity).cast("int").alias("blocks")), "apart"
    )
    blocks = F.coalesce("blocks", F.lit(1))
    other = F.col("other")
    number = F.xxhash64(group, "block_a", "block_b")
    return (
        rows.join(apart, group, "left")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("block", other))
        .withColumn("block_b", F.greatest("block", other))
        .withColumn("portion", F.when(F.col("blocks").isNull(), F.pmod(number, F.lit(2 * shared // capacity + 1))).otherwise(number))
        .drop("other", "blocks")
    )


def runs(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values in sorted columns."""
    n = len(columns[0])
    if not n:
        return []
    new = np.zeros(n, bool)
    new[0] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return list(zip(first.tolist(), [*first[1:].tolist(), n]))
