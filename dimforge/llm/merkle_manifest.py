"""Merkle manifest of a dataset: proves that a row belongs to it unchanged, with a handful of digests.

Every row is a leaf. The leaves of a group stand in order and every eight neighbours are hashed into one node, until one
is left; the groups' roots are hashed into one root likewise. Trees are cut into blocks of ``LEVELS`` levels, each built
in one task. A block stores its nodes in van Emde Boas order: it is split at half its height, the upper part comes first,
then each lower part in one piece, and all parts are ordered in the same way. Nodes that are needed together so lie
together at any scale, and a node's address follows from its level and place alone. The roots of blocks are the leaves of
the blocks above them, so a tree of any size takes a few rounds.

Null values, empty texts and texts of any length each have their own encoding, so none can stand for another. Rows
without a group form a group of their own, which comes first. Repeated rows are leaves side by side. Rows with equal ids
are ordered by their digest. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.storage import broadcast_if_small, materialize
from dimforge.operators.keys import dense_index

ARITY = 8
#: Levels of a block above its leaves, of which there are 4,096.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: Sequence[Column]) -> Column:
    """Hex SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def combined(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(size: int, most: int) -> int:
    """Levels of a block in a tier of ``size`` leaves: just enough for a tree that fits in one block, else ``most``."""
    levels = 0
    while levels < most and ARITY**levels < size:
        levels += 1
    return levels


def n_nodes(rows: int) -> int:
    """Nodes of a full tree with so many rows of nodes."""
    return (ARITY**rows - 1) // (ARITY - 1)


def address(depth: int, places: np.ndarray, rows: int) -> np.ndarray:
    """Addresses of the nodes at ``places`` in the row ``depth`` below the root of a block with ``rows`` rows."""
    if rows == 1:
        return np.zeros_like(places)
    upper = rows // 2
    if depth < upper:
        return address(depth, places, upper)
    width = ARITY ** (depth - upper)
    return n_nodes(upper) + places // width * n_nodes(rows - upper) + address(depth - upper, places % width, rows - upper)


def build_block(leaves: pd.DataFrame, most: int) -> pd.DataFrame:
    """The block above leaves of one tree (tree, block, place, size, digest) and the digest of its root."""
    leaves = leaves.sort_values("place")
    levels = height(leaves["size"].iloc[0], most)
    nodes = np.zeros((n_nodes(levels + 1), 32), np.uint8)
    digests = leaves["digest"].tolist()
    for depth in range(levels, -1, -1):
        raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
        nodes[address(depth, np.arange(len(digests)), levels + 1)] = raw
        if depth:
            digests = [combined("".join(digests[i : i + ARITY])) for i in range(0, len(digests), ARITY)]
    row = leaves[["tree", "block", "size"]].head(1)
    return row.assign(leaves=len(leaves), nodes=[nodes.tobytes()], digest=digests)


def block_runs(size: int, leaves: int, nodes: bytes, most: int) -> list[list[str]]:
    """For each level from the leaves up, the digests of each run of siblings as one text."""
    levels = height(size, most)
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    found = []
    for depth in range(levels, 0, -1):
        text = stored[address(depth, np.arange(leaves), levels + 1)].tobytes().hex()
        found.append([text[i : i + 64 * ARITY] for i in range(0, len(text), 64 * ARITY)])
        leaves = -(-leaves // ARITY)
    return found


def siblings(runs: list[list[str]], place: int) -> list[str]:
    """Digests left and right of the node above ``place``, for each level from the leaves up."""
    found = []
    for level in runs:
        run, own = level[place // ARITY], 64 * (place % ARITY)
        found += [run[:own], run[own + 64 :]]
        place //= ARITY
    return found


def fold(digest: str, path: Sequence[str]) -> str:
    """The root that a leaf and its siblings give."""
    for left, right in zip(path[::2], path[1::2]):
        digest = combined(left + digest + right)
    return digest


def grow(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of all trees, a table for each tier, from ``leaves`` (tree, place, size, digest); ``size`` counts a tree's leaves."""
    tiers, width = [], ARITY**levels
    while not tiers or not leaves.isEmpty():
        blocks = (
            leaves.withColumn("block", F.floor(F.col("place") / width))
            .groupBy("tree", "block")
            .applyInPandas(
                lambda own: build_block(own, levels), "tree long, block long, size long, leaves long, nodes binary, digest string"
            )
            .withColumn("is_root", F.col("size") <= width)
        )
        tiers.append(materialize(blocks, "blocks"))
        leaves = tiers[-1].filter("not is_root").select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), "digest"
        )
    return tiers


def tree_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    return reduce(DataFrame.unionByName, [tier.filter("is_root").select("tree", "digest") for tier in tiers])


def paths_below(blocks: DataFrame, levels: int) -> DataFrame:
    """For each leaf of the given blocks (``tree``, ``block``: its place), its siblings up to the root of everything."""

    def open_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block, size, leaves, nodes, above in batch.itertuples(index=False):
                runs = block_runs(size, leaves, nodes, levels)
                paths = [siblings(runs, i) + list(above) for i in range(leaves)]
                yield pd.DataFrame({"tree": tree, "block": block * ARITY**levels + np.arange(leaves), "path": paths})

    wanted = blocks.select("tree", "block", "size", "leaves", "nodes", "path")
    return materialize(wanted.mapInPandas(open_blocks, "tree long, block long, path array<string>"), "paths")


def with_paths(tiers: Sequence[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest blocks, each with the siblings above its root; ``above`` has the ``path`` over each whole ``tree``."""
    blocks = tiers[-1].join(above, "tree")
    for tier in reversed(tiers[:-1]):
        lower = tier.filter("not is_root").join(paths_below(blocks, levels), ["tree", "block"])
        blocks = tier.filter("is_root").join(above, "tree").unionByName(lower)
    return blocks


def prove_rows(rows: pd.DataFrame, blocks: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Digest of each row's proof, and the root that its ``shown`` digest leads to."""
    block = blocks.iloc[0]
    runs, above = block_runs(block["size"], block["leaves"], block["nodes"], levels), list(block["path"])
    # Unchanged rows all meet at the block's root.
    known = {block["digest"]: fold(block["digest"], above)}
    proofs, folded = [], []
    for place, shown in zip(rows["place"] % ARITY**levels, rows["shown"]):
        own = siblings(runs, place)
        proofs.append(combined("".join(own + above)))
        top = fold(shown, own)
        folded.append(known[top] if top in known else fold(top, above))
    return rows[["doc_id", "tree", "leaf"]].assign(proof_sha256=proofs, folded_root=folded)


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``leaves`` and check what is shown of each against it.

    ``leaves`` has ``doc_id``, ``lang`` (the group), ``leaf`` (the digest that the manifest is built from) and ``shown`` (the
    digest of the row as someone presents it). The result has ``doc_id``, ``leaf``, the group's ``subroot``, the ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``.
    """
    # Rows are hashed once; sorting reads its input twice.
    ordered = materialize(dense_index(materialize(leaves, "digests"), ["lang", "doc_id", "leaf"], "at"), "leaves")
    groups = ordered.groupBy(F.col("lang").alias("group")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = materialize(dense_index(groups, ["group"], "tree"), "groups")
    placed = materialize(
        ordered.join(broadcast_if_small(groups), F.col("lang").eqNullSafe(F.col("group"))).select(
            "doc_id", "leaf", "shown", "tree", "size", (F.col("at") - F.col("first")).alias("place")
        ),
        "placed",
    )
    tiers = grow(placed.select("tree", "place", "size", F.col("leaf").alias("digest")), levels)
    subroots = materialize(tree_roots(tiers), "subroots")
    trees = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(subroots.count()).cast("long").alias("size"), "digest"
    )
    forest = grow(trees, levels)
    top = tree_roots(forest).first()
    no_path = placed.sparkSession.createDataFrame([(0, [])], "tree long, path array<string>")
    above = paths_below(with_paths(forest, no_path, levels), levels)
    blocks = with_paths(tiers, above.select(F.col("block").alias("tree"), "path"), levels)
    proven = (
        placed.withColumn("block", F.floor(F.col("place") / ARITY**levels))
        .groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block"))
        .applyInPandas(lambda rows, own: prove_rows(rows, own, levels), "doc_id long, tree long, leaf string, proof_sha256 string, folded_root string")
    )
    return (
        proven.join(broadcast_if_small(subroots.withColumnRenamed("digest", "subroot")), "tree")
        .withColumn("root", F.lit(top["digest"] if top else None).cast("string"))
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )


def tampered_text(doc_id: Column, text: Column) -> Column:
    """The text in ASCII lower case for every third document, chosen by checksum; the others' texts as they are."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.crc32(doc_id.cast("string")) % 3 == 0, lowered).otherwise(text)


def tamper_check(spark: SparkSession, folder: str, levels: int = LEVELS) -> DataFrame:
    """Manifest of ``documents`` by language, and whether each row passes after every third text was put in lower case."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*FIELDS)
    shown = [tampered_text(F.col("doc_id"), F.col("text")) if name == "text" else F.col(name) for name in FIELDS]
    return prove(docs.select("doc_id", "lang", row_digest([F.col(n) for n in FIELDS]).alias("leaf"), row_digest(shown).alias("shown")), levels)
