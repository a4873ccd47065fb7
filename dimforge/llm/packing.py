"""Best-fit packing of documents into sequences of several permitted lengths.

Documents longer than the longest sequence are cut: full sequences first, then the rest. Rests and short documents are
packed longest first. Each goes where it leaves the least room. If it fits nowhere, a new sequence is opened at the
length that costs least for each token it is likely to hold, given what is still to be packed. At the end every sequence
shrinks to the shortest permitted length that holds its contents.

Pieces are dealt at random into groups of bounded size that are packed side by side, so no task grows with the corpus; a
group wastes at most what its last few sequences leave open. Every document has at least its end token, so null and
empty texts are packed too. Repeated rows are packed each for itself.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.storage import materialize
from dimforge.llm.token_store import count_tokens, default_vocabulary

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Attention adds as much to a token's cost as all else once a sequence has this many tokens.
ATTENTION_LENGTH = 32768
#: What a sequence costs besides its tokens, in tokens.
SEQUENCE_COST = 64
GROUP_PIECES = 20_000
PACKED = (
    "doc_id long, piece_start long, n_tokens long, group long, sequence long, sequence_offset long, sequence_length long"
)


def cost(length: int) -> float:
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


def open_length(size: int, waiting: int, lengths: Sequence[int]) -> int:
    """The permitted length that is cheapest a token for a piece of ``size`` with ``waiting`` tokens still to come."""
    fits = [length for length in lengths if length >= size]
    return min(fits, key=lambda length: (cost(length) / min(length, size + waiting), length))


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of each piece, and the final length of each sequence."""
    sequence, offset, used = [0] * len(sizes), [0] * len(sizes), []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []
    waiting = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        waiting -= sizes[i]
        at = bisect_left(rooms, sizes[i])
        if at < len(rooms):
            room = rooms[at]
            s = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            s, room = len(used), open_length(sizes[i], waiting, lengths)
            used.append(0)
        sequence[i], offset[i] = s, used[s]
        used[s] += sizes[i]
        if left := room - sizes[i]:
            if not by_room[left]:
                insort(rooms, left)
            by_room[left].append(s)
    return sequence, offset, [min(length for length in lengths if length >= tokens) for tokens in used]


def pack_documents(counts: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every document of ``counts`` (doc_id, n_tokens); one row for each piece, with the columns of ``PACKED``."""
    lengths, longest = sorted(lengths), max(lengths)
    counts = materialize(counts.select("doc_id", "n_tokens"), "lengths")
    pieces = counts.select(
        "doc_id",
        "n_tokens",
        F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))).alias(
            "piece", "piece_start"
        ),
    ).select("doc_id", "piece", "piece_start", F.least(F.lit(longest), F.col("n_tokens") - F.col("piece_start")).alias("n_tokens"))
    groups = counts.count() // GROUP_PIECES + 1
    # Full sequences are known without packing and number themselves; only one rest a document is left to pack.
    full = pieces.filter(F.col("n_tokens") == longest).select(
        "doc_id",
        "piece_start",
        F.col("n_tokens").cast("long"),
        F.lit(-1).cast("long").alias("group"),
        F.monotonically_increasing_id().alias("sequence"),
        F.lit(0).cast("long").alias("sequence_offset"),
        F.lit(longest).cast("long").alias("sequence_length"),
    )
    rests = pieces.filter(F.col("n_tokens") < longest).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece_start"), F.lit(groups))
    )

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece_start"], ignore_index=True)
        rows["sequence"], rows["sequence_offset"], final = pack(rows["n_tokens"].tolist(), lengths)
        rows["sequence_length"] = [final[s] for s in rows["sequence"]]
        return rows[[column.split()[0] for column in PACKED.split(", ")]]

    return rests.groupBy("group").applyInPandas(pack_group, PACKED).unionByName(full)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences for the texts of ``docs``, counted with the word vocabulary."""
    return pack_documents(count_tokens(docs, default_vocabulary(tokenizer_dir)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequence and place of every piece of every row of ``documents``."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"))
