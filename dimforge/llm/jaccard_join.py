"""Exact join of documents whose sets of word shingles are similar, in the metric space of Jaccard distance.

Unrelated texts are all at distance 1, where the triangle inequality says nothing. So the join first gathers the texts
that can be related at all. A set stays only if other sets have enough of its shingles, wherever they are. Of those that
stay, two can link only if one of the rarest quarter of either's shingles is among the other's. Sets that meet in this
way, directly or through others, form a region.

A region is joined by pivots. Each set belongs to the Voronoi cell of its nearest pivot, and every set that the triangle
inequality does not keep away from a cell is copied into it. Cells are joined in the same way until they hold one pivot;
there, distances to the pivot still rule out most pairs. No link is lost and none is taken on trust.

Documents with equal sets are one until the end. Texts are split at ASCII blanks after A-Z is lower-cased. Texts with
fewer words than a shingle count as one shingle; null texts and texts without words have none and link with nothing.
Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dimforge.llm.graph import components, deal, runs
from dimforge.llm.storage import broadcast_if_small, materialize

WORDS = 5
#: Similarity at which documents link, in percent.
PERCENT = 75
RADIUS = 1 - PERCENT / 100
#: More than the error of a distance in single precision.
ROUNDING = 1e-5
#: Every set is at most this far from some pivot of its region.
REACH = 0.5
#: Shingles that one task holds at a time.
CHUNK = 2_000_000
#: Shingles of one hash range, which are compared with each other at once.
RANGE = 4_000_000
#: Shingles of the regions, or parts of one, that are joined at a time.
REGION = 4_000_000
#: What a set weighs in a region besides its shingles, since distances are kept for each.
SET_WEIGHT = 500
#: Cells are joined one by one if together they hold at most this many times the sets of their region.
MOST_COPIES = 1.5
#: Stands for the sets of a shingle that repeats within a chunk.
REPEATED = -(1 << 63)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word sequences of length ``size``."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(size, len(words))
    n = len(words) - length + 1
    mixed = np.full(n, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[0] + hashes[i : i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[1]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[2]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def set_number(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def set_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[int], list[np.ndarray]]]:
    """A bounded number of shingles at a time: rows with ``n_shingles`` and ``set_id``, and their different sets."""
    for batch in batches:
        described, found, held, start = [], {}, 0, 0
        for i, text in enumerate(batch["text"], start=1):
            tokens = shingles(text)
            number = set_number(tokens) if len(tokens) else None
            described.append((len(tokens), number))
            if number is not None and number not in found:
                found[number] = tokens
                held += len(tokens)
            if held >= CHUNK or i == len(batch):
                rows = batch[start:i].drop(columns="text")
                rows["n_shingles"] = [n for n, _ in described]
                rows["set_id"] = pd.array([number for _, number in described], "Int64")
                yield rows, list(found), list(found.values())
                described, found, held, start = [], {}, 0, i


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (null for texts without words) of each row of ``docs``."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _, _ in set_chunks(batches):
            yield rows

    return docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, n_shingles long, set_id long")


def count_shared(docs: DataFrame, n_shingles: int) -> DataFrame:
    """``set_id`` and ``n_shared``: how many of its shingles other sets have too, never fewer than there are.

    Shingles travel packed, by hash range, with a count for each set that they come from. A chunk of texts settles
    among its own sets what it can and passes on each shingle once, so frequent ones do not pile up in a range.
    """
    ranges = n_shingles // RANGE + 1

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, numbers, sets in set_chunks(batches):
            if not sets:
                continue
            owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            tokens = np.concatenate(sets)
            order = np.argsort(tokens)
            tokens, owners = tokens[order], owners[order]
            first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            several = np.diff(np.append(first, len(tokens))) > 1
            settled = np.bincount(owners[np.repeat(several, np.diff(np.append(first, len(tokens))))], minlength=len(sets))
            tokens, owners = tokens[first], np.where(several, len(sets), owners[first])
            part = (tokens % np.uint64(ranges)).astype(np.int64)
            order = np.lexsort((owners, part))
            tokens, owners, part = (tokens[order] // np.uint64(ranges)).astype(np.uint32), owners[order], part[order]
            names = np.array([*numbers, REPEATED], np.int64)
            rows = []
            for start, end in runs(part):
                own = np.array(runs(owners[start:end]))
                lengths = (own[:, 1] - own[:, 0]).astype(np.uint32)
                sources = names[owners[start + own[:, 0]]]
                rows.append((int(part[start]), tokens[start:end].tobytes(), sources.tobytes(), lengths.tobytes()))
            rows.append((numbers[0] % ranges, b"", names[:-1].tobytes(), settled.astype(np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["part", "tokens", "sources", "lengths"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["tokens"].map(len) == 0
        column = lambda name, which, kind: np.frombuffer(b"".join(rows[name][which]), kind)
        tokens = column("tokens", ~settled, np.uint32)
        names, index = np.unique(column("sources", ~settled, np.int64), return_inverse=True)
        owners = np.repeat(index.astype(np.int32), column("lengths", ~settled, np.uint32))
        order = np.argsort(tokens, kind="stable")
        ordered = owners[order]
        shared = np.zeros(len(tokens), bool)
        # Equal sets in different chunks do not make a shingle shared; a repeat within a chunk does.
        if len(tokens):
            new = np.append(True, tokens[order][1:] != tokens[order][:-1])
            first = np.flatnonzero(new)
            several = np.minimum.reduceat(ordered, first) != np.maximum.reduceat(ordered, first)
            shared = several[np.cumsum(new) - 1]
        counts = np.bincount(ordered[shared], minlength=len(names))
        found = (counts > 0) & (names != REPEATED)
        sources = np.append(names[found], column("sources", settled, np.int64))
        numbers = np.append(counts[found], column("lengths", settled, np.uint32)).astype(np.uint32)
        part = sources % ranges
        order = np.argsort(part, kind="stable")
        sources, numbers, part = sources[order], numbers[order], part[order]
        replies = [(int(part[a]), sources[a:b].tobytes(), numbers[a:b].tobytes()) for a, b in runs(part)]
        return pd.DataFrame(replies, columns=["part", "sources", "numbers"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        names, index = np.unique(np.frombuffer(b"".join(rows["sources"]), np.int64), return_inverse=True)
        numbers = np.bincount(index, np.frombuffer(b"".join(rows["numbers"]), np.uint32), len(names))
        return pd.DataFrame({"set_id": names, "n_shared": numbers.astype(np.int64)})

    return (
        docs.select("text")
        .mapInPandas(spread, "part long, tokens binary, sources binary, lengths binary")
        .groupBy("part")
        .applyInPandas(meet, "part long, sources binary, numbers binary")
        .groupBy("part")
        .applyInPandas(total, "set_id long, n_shared long")
    )


def meetings(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all ``sets`` (id, tokens) which have one of their rarest shingles in common.

    Shingles of one set only come first and never meet, so they are counted but not followed further.
    """
    tokens = sets.select("id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    by_set = tokens.join(shared, "token").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("late"))
    first = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1
    left = F.greatest(F.lit(0), first - (F.col("size") - F.size("late"))).cast("int")
    firsts = by_set.select("id", F.explode(F.slice("late", F.lit(1), left)).alias("first")).select("id", "first.token")
    lowest = firsts.groupBy("token").agg(F.min("id").alias("b"))
    return firsts.join(lowest, "token").filter("id != b").select(F.col("id").alias("a"), "b").distinct()


class Region:
    """Sets that may link with each other, and a label for each: equal once a chain of links was found."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        numbers, index = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(index, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(numbers), bool)
        self.labels = np.arange(len(sets))

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        self.marked[self.sets[one]] = True
        first = np.cumsum(self.sizes[others]) - self.sizes[others]
        common = np.add.reduceat(self.marked[np.concatenate([self.sets[i] for i in others])].astype(np.int64), first)
        self.marked[self.sets[one]] = False
        return common

    def tie(self, one: int, others: np.ndarray, common: np.ndarray) -> None:
        linked = others[100 * common >= PERCENT * (self.sizes[one] + self.sizes[others] - common)]
        old = np.unique(np.append(self.labels[linked], self.labels[one]))
        if len(old) > 1:
            self.labels[np.isin(self.labels, old)] = old[0]

    def distances(self, pivot: int, others: np.ndarray) -> np.ndarray:
        common = self.shared(pivot, others)
        self.tie(pivot, others, common)
        return 1 - common / (self.sizes[pivot] + self.sizes[others] - common)

    def join(self, members: np.ndarray) -> None:
        """Tie all links among ``members``."""
        nearest, home, far = np.full(len(members), np.inf), np.zeros(len(members), int), []
        while len(outside := np.flatnonzero(nearest > REACH)):
            far.append(self.distances(members[outside[0]], members).astype(np.float32))
            home[far[-1] < nearest] = len(far) - 1
            nearest = np.minimum(nearest, far[-1])
        margin = RADIUS + ROUNDING
        cells = []
        for cell, distance in enumerate(far):
            own = home == cell
            if own.any():
                cells.append((distance <= distance[own].max() + margin) & (distance <= nearest + 2 * margin))
        # Cells that copies from outside would fill are no easier to join than the whole.
        if len(cells) > 1 and sum(inside.sum() for inside in cells) <= MOST_COPIES * len(members):
            for inside in cells:
                if inside.sum() > 1:
                    self.join(members[inside])
        else:
            self.compare(members, far[0])

    def compare(self, members: np.ndarray, distance: np.ndarray) -> None:
        """Tie links among sets with known distances to one pivot; sets that already belong together are left out."""
        for i, one in enumerate(members):
            later = np.flatnonzero(self.labels[members[i + 1 :]] != self.labels[one]) + i + 1
            later = later[np.abs(distance[later] - distance[i]) <= RADIUS + ROUNDING]
            if len(later):
                self.tie(one, members[later], self.shared(one, members[later]))


def join_regions(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what belongs together, for the regions and blocks of one portion."""
    rows = rows.sort_values(["component", "block_a", "block_b", "id"], ignore_index=True)
    found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
    for start, end in runs(*(rows[c].to_numpy() for c in ("component", "block_a", "block_b"))):
        region = Region(rows["tokens"][start:end].tolist())
        region.join(np.arange(end - start))
        ids = rows["id"].to_numpy()[start:end]
        found.append(pd.DataFrame({"a": ids, "b": ids[region.labels]}))
    return pd.concat(found).query("a != b")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id that links reach) for each row of ``docs``."""
    docs = docs.select("doc_id", "text")
    described = materialize(describe_sets(docs), "sets")
    n_shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    chosen = materialize(
        described.groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(count_shared(docs, n_shingles), "set_id")
        .filter(100 * F.col("n_shared") >= PERCENT * F.col("n_shingles"))
        .select("doc_id", "set_id"),
        "chosen",
    )

    @F.pandas_udf("array<long>")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text).view(np.int64))

    sets = materialize(
        docs.join(broadcast_if_small(chosen), "doc_id").select(F.col("set_id").alias("id"), tokens("text").alias("tokens")).dropDuplicates(["id"]),
        "chosen-sets",
    )
    members = sets.join(components(meetings(sets)), "id").withColumn("weight", F.size("tokens") + SET_WEIGHT)
    links = deal(members, "component", "weight", REGION).groupBy("portion").applyInPandas(join_regions, "a long, b long")
    linked = components(links).withColumnRenamed("id", "set_id")
    joined = materialize(
        described.join(linked, "set_id", "left").withColumn("class", F.coalesce("component", "set_id")), "joined"
    )
    # Most documents are alone in their class, so few classes are joined.
    smallest = materialize(
        joined.filter("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("class", "component_id"),
        "classes",
    )
    return joined.join(broadcast_if_small(smallest), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that a document with a smaller id stands for.

    Of fully repeated rows one stays.
    """
    found = materialize(similar_documents(docs), "similar")
    only = lambda rows, name: broadcast_if_small(materialize(rows.select(F.col("doc_id").alias("found_id")).distinct(), name))
    copies = only(found.filter("doc_id != component_id"), "copies")
    repeated = only(found.groupBy("doc_id").count().filter("count > 1"), "repeated")
    left = docs.join(copies, docs["doc_id"] == copies["found_id"], "left_anti")
    if repeated.isEmpty():
        return left
    again = docs["doc_id"] == repeated["found_id"]
    return left.join(repeated, again, "left_anti").unionByName(left.join(repeated, again, "left_semi").distinct())


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents for every row of ``documents``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
