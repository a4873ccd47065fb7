"""Token ids against the public libraries, round trips, and packing checked piece by piece."""

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dimforge.llm import byte_bpe, packing, token_store
from dimforge.llm.direct_codes import DirectCodes
from dimforge.llm.perfect_hash import PerfectHash

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
ENCODER = byte_bpe.Encoder(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
WORDS = token_store.default_vocabulary()
TEXTS = [None, "", "It's  a test\n\n ", "Èaux ñ́ 𝔘 😀🎉", "a" * 3000, "ab" * 500, "x\x1cy İ Σας a\x85b <|endoftext|>", "It's  a test\n\n "]


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_every_token_has_its_own_slot():
    table = PerfectHash(RANKS)
    assert all(table.get(token) == rank for token, rank in RANKS.items())
    assert table.get(b"no such token at all") is None and len(table.keys) == len(RANKS)


@given(st.text(max_size=80) | st.text([*map(chr, range(128))], max_size=80) | st.text([*map(chr, token_store.PLAIN), " ", "\n", "'"], max_size=80))
@settings(max_examples=200, deadline=None)
def test_ids_equal_those_of_the_libraries(text):
    assert ids(ENCODER.encode(text)) == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ENCODER.encode(text)) == text.encode()
    assert ids(WORDS.encode(text)) == WORDS.tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_are_encoded_and_decoded(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ENCODER), ENCODER).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()
        assert ids(r.ids) == LIBRARY.encode_ordinary(TEXTS[r.doc_id] or "")


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=300))
@settings(max_examples=100, deadline=None)
def test_any_code_can_be_read_alone(numbers):
    codes = DirectCodes.from_bytes(DirectCodes.encode(np.array(numbers, np.uint32)).to_bytes())
    assert codes.decode().tolist() == numbers == [codes[i] for i in range(len(numbers))]


def test_stored_tokens_come_back_in_document_order(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i * 7 % 8, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    token_store.write_tokens(docs, str(tmp_path / "t"), WORDS)
    start = 0
    for r in sorted(token_store.read_tokens(spark, str(tmp_path / "t")).collect()):
        text = TEXTS[r.doc_id * 7 % 8] or ""
        assert ids(r.ids) == WORDS.tokenizer.encode(text, add_special_tokens=False).ids + [token_store.END_ID]
        assert r.start == start
        start += len(r.ids) // 4
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 50)
    token_store.write_tokens(docs, str(tmp_path / "s"), WORDS)
    every = [t for r in sorted(token_store.read_tokens(spark, str(tmp_path / "s")).collect()) for t in ids(r.ids)]
    assert len(every) == start and spark.read.parquet(str(tmp_path / "s")).count() > 2
    wanted = spark.createDataFrame([(p,) for p in [*range(-2, start + 2), 0, None]], "place long")
    assert sorted(map(tuple, token_store.read_places(spark, str(tmp_path / "s"), wanted).collect())) == list(enumerate(every))
    token_store.write_tokens(docs.limit(0), str(tmp_path / "e"), WORDS)
    assert token_store.read_tokens(spark, str(tmp_path / "e")).count() == 0


@given(st.lists(st.integers(1, 512), max_size=200))
@settings(max_examples=100, deadline=None)
def test_sequences_hold_their_pieces_without_overlap(sizes):
    lengths = (64, 128, 256, 512)
    sequence, offset, final = packing.pack(sizes, lengths)
    used = [0] * len(final)
    for i in sorted(range(len(sizes)), key=lambda i: (sequence[i], offset[i])):
        assert offset[i] == used[sequence[i]]
        used[sequence[i]] += sizes[i]
    assert all(length == min(x for x in lengths if x >= u) for u, length in zip(used, final))


def test_every_token_of_every_document_is_packed_once(spark):
    counts = [(1, 1), (2, 8192), (3, 20000), (4, 500), (4, 500), (5, 8193)]
    rows = packing.pack_documents(spark.createDataFrame(counts, "doc_id long, n_tokens long")).collect()
    assert sum(r.n_tokens for r in rows) == sum(n for _, n in counts)
    assert sorted(r.piece_start for r in rows if r.doc_id == 3) == [0, 8192, 16384]
    places = {(r.group, r.sequence, r.sequence_offset) for r in rows}
    assert len(places) == len(rows)
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r.n_tokens for r in packing.pack_texts(docs).collect()] == [1, 1]
    assert packing.pack_texts(docs.limit(0)).count() == 0
