"""Token ids of a corpus in document order, stored so that any token can be read alone.

Texts are encoded word by word with a ``tokenizers`` vocabulary, each followed by an end id. The table is sorted by
document over all its files. A row is a segment: the ids of some consecutive documents as directly addressable codes,
the documents' ids and where each ends. ``read_places`` fetches tokens by their places in the corpus.

Null texts are stored as empty ones, which have only the end id. Documents that share an id stand side by side.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dimforge.llm.direct_codes import DirectCodes
from dimforge.llm.storage import new_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: A worker remembers the ids of this many words, and of as many parts of words, and then starts anew.
MEMORY = 250_000
#: Longer words are encoded each time they occur.
LONGEST_REMEMBERED = 200
SEGMENT_IDS = 1 << 20
SEGMENTS = "part int, number long, doc_ids array<long>, ends array<long>, codes binary"
#: These end a word for Python but not for the vocabulary's patterns.
SEPARATORS = re.compile("[\x1c-\x1f]").search
#: Latin text without combining marks: here lower case is all that the vocabulary's normalizer changes.
PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0x180)]


class Parts(dict):
    """Packed ids by part of a plain word, filled by the vocabulary's merges as parts turn up."""

    def __init__(self, tokenizer: Tokenizer, to_bytes: dict[int, str]) -> None:
        super().__init__()
        self.merge, self.to_bytes = tokenizer.model.tokenize, to_bytes

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        ids = array("I", [token.id for token in self.merge(part.translate(self.to_bytes))]).tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = ids
        return ids


class WordEncoder(dict):
    """Packed ids (little-endian unsigned 32-bit) by word, filled as words turn up.

    The vocabulary's patterns never look past white space, so words can be encoded one by one. Plain words are cut into
    parts by its pattern first, since the same part comes with many signs around it; others go through the whole
    tokenizer.
    """

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        split, to_bytes = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"]
        self.cut = regex.compile(split["pattern"]["Regex"]).findall
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=to_bytes["use_regex"]).pre_tokenize_str
        self.plain = re.compile(f"[{re.escape(''.join(map(chr, PLAIN)))}]*").fullmatch
        lowered = {c for code in PLAIN for c in chr(code).lower()}
        self.parts = Parts(self.tokenizer, {ord(c): as_bytes(c)[0][0] for c in lowered})

    def __reduce__(self):
        return WordEncoder, (self.vocabulary,)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        if self.plain(word):
            ids = b"".join(map(self.parts.__getitem__, self.cut(word.lower())))
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        return b"".join(map(self.__getitem__, [text] if SEPARATORS(text) else text.split()))


def read_vocabulary(path: str) -> WordEncoder:
    with open(path, encoding="utf-8") as file:
        return WordEncoder(file.read())


def default_vocabulary(tokenizer_dir: str | None = None) -> WordEncoder:
    return read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def count_tokens(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the end id included, of each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(shared.value.encode(text)) // 4 + 1).astype("int64")

    return docs.select("doc_id", count(F.coalesce("text", F.lit(""))).alias("n_tokens"))


def write_tokens(docs: DataFrame, folder: str, encoder: WordEncoder, end_id: int = END_ID) -> None:
    """Encode ``docs`` and write their segments to ``folder``, in ascending order of ``doc_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    end = np.array([end_id], "<u4").tobytes()

    def segment(part: int, number: int, doc_ids: list[int], ids: list[bytes]) -> pd.DataFrame:
        ends = np.cumsum([len(x) // 4 for x in ids])
        codes = DirectCodes.encode(np.frombuffer(b"".join(ids), "<u4")).to_bytes()
        return pd.DataFrame({"part": [part], "number": [number], "doc_ids": [doc_ids], "ends": [ends], "codes": [codes]})

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, size, doc_ids, ids, part = 0, 0, [], [], 0
        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id)
                ids.append(shared.value.encode(text) + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment(part, number, doc_ids, ids)
                    number, size, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield segment(part, number, doc_ids, ids)

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInPandas(segments, SEGMENTS)
        .write.option("compression", "zstd")
        .parquet(folder)
    )


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part``, ``number``, ``size`` and ``start`` (ids of all segments before it) of each segment."""
    sizes = segments.select("part", "number", F.element_at("ends", -1).alias("size"))
    # One row for each partition of the write, however large the corpus is.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    return (
        sizes.withColumn("within", before(Window.partitionBy("part").orderBy("number")))
        .join(parts, "part")
        .select("part", "number", "size", (F.col("part_start") + F.col("within")).alias("start"))
    )


def read_places(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """``place`` and ``token`` for each distinct ``place`` of ``wanted``, counted in ids from the start of the corpus.

    Only segments with a wanted token are opened, and only those tokens are read from them. Places beyond the end, before
    the start and null ones give no row.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    stretch = lambda place: F.floor(place / SEGMENT_IDS)
    # Segments and places meet by the stretches of the corpus that a segment touches, mostly two.
    spans = segment_starts(segments).withColumn(
        "stretch", F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("start") + F.col("size") - 1)))
    )
    places = wanted.select(F.col("place").cast("long").alias("place")).distinct().withColumn("stretch", stretch(F.col("place")))
    found = places.join(spans, "stretch").filter("place >= start and place < start + size")
    by_segment = found.groupBy("part", "number", "start").agg(F.collect_list("place").alias("places"))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, at, codes in zip(batch["start"], batch["places"], batch["codes"]):
                yield pd.DataFrame({"place": at, "token": DirectCodes.from_bytes(codes).take(at - start).astype(np.int64)})

    return segments.select("part", "number", "codes").join(by_segment, ["part", "number"]).mapInPandas(tokens, "place long, token long")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and packed ``ids`` of each stored document."""
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    starts = segment_starts(segments).select("part", "number", "start")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, doc_ids, ends, codes in zip(batch["start"], batch["doc_ids"], batch["ends"], batch["codes"]):
                ids = DirectCodes.from_bytes(codes).decode().astype("<u4")
                first = np.concatenate([[0], ends[:-1]])
                packed = [ids[a:b].tobytes() for a, b in zip(first, ends)]
                yield pd.DataFrame({"doc_id": doc_ids, "start": start + first, "ids": packed})

    return segments.join(starts, ["part", "number"]).mapInPandas(documents, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of every row of ``documents`` in the shared folder and describe them as read back."""
    store = new_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), store, default_vocabulary(tokenizer_dir))

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32)

    return read_tokens(spark, store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32")
    )
