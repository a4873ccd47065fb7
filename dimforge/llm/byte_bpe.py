"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens by a pattern. Most pre-tokens are in the vocabulary as a whole: a minimal perfect hash
finds their id with one probe. The others start as single bytes in a linked list, and a heap yields the next pair to
merge, lowest rank first and leftmost among equals, so that a pre-token of n bytes takes n log n steps.

Null texts are encoded as empty ones, which have no ids. Repeated rows are encoded each for itself.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.perfect_hash import PerfectHash

#: Contractions, then letters, digits and other signs, each with one blank before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of nothing but ASCII, which ``re`` splits in half the time.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A worker remembers the ids of this many pre-tokens and then starts anew.
MEMORY = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a file with a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token. ``after[i]`` is where the part that starts at ``i`` ends.

    The heap holds ``rank * n + i`` for the part at ``i`` and the one behind it, and ``pair[i]`` the entry that still
    counts, -1 if the two don't merge.
    """
    n, get = len(piece), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [-1 if (rank := get(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)] + [-1]
    heap = [entry for entry in pair if entry >= 0]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i = entry % n
        if pair[i] != entry:
            continue  # one of the two parts has grown since
        middle = after[i]
        end = after[i] = after[middle]
        pair[middle] = pair[i] = -1
        if end < n:
            before[end] = i
            if (rank := get(piece[i : after[end]])) is not None:
                pair[i] = entry = rank * n + i
                heappush(heap, entry)
        if i:
            left = before[i]
            if (rank := get(piece[left:end])) is None:
                pair[left] = -1
            else:
                pair[left] = entry = rank * n + left
                heappush(heap, entry)
    ids, start = [], 0
    while start < n:
        end = after[start]
        ids.append(ranks[piece[start:end]])
        start = end
    return ids


class Encoder(dict):
    """Packed ids (little-endian unsigned 32-bit) by pre-token, filled as pre-tokens turn up."""

    def __init__(self, ranks: dict[bytes, int], whole: PerfectHash | None = None) -> None:
        super().__init__()
        self.ranks = ranks
        self.whole = whole or PerfectHash(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall

    def __reduce__(self):
        return Encoder, (self.ranks, self.whole)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        data = piece.encode()
        whole = self.whole.get(data)
        ids = array("I", merge_bytes(data, self.ranks) if whole is None else [whole]).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        split = self.split_ascii if text.isascii() else self.split
        return b"".join(map(self.__getitem__, split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """``doc_id`` and ``ids`` (packed as by ``Encoder``) of each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.encode)

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))


def decode_documents(encoded: DataFrame, encoder: Encoder) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of each row of ``encoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(encoder)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode)

    return encoded.select("doc_id", "ids", decode("ids").alias("decoded"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of ids and decoded bytes, for every row of ``documents``."""
    encoder = Encoder(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_documents(encode_documents(docs, encoder), encoder).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
