"""Removal of repeated passages against a brute-force count of every window."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimforge.llm import repeated_passages as rp


def brute_force(texts):
    words = [(t or "").encode().split() for t in texts]
    windows = [[tuple(w[i : i + rp.WINDOW]) for i in range(len(w) - rp.WINDOW + 1)] for w in words]
    times = Counter(window for own in windows for window in own)
    kept = []
    for own, text in zip(windows, words):
        gone = {i + k for i, window in enumerate(own) if times[window] > 1 for k in range(rp.WINDOW)}
        kept.append((len(text), len(gone), b" ".join(w for i, w in enumerate(text) if i not in gone).decode()))
    return kept


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, near copies, exact copies, periodic and very long texts, and none at all."""
    draw = random.Random(3)
    prose = lambda n, vocabulary=400: [f"w{draw.randrange(vocabulary)}" for _ in range(n)]
    passage, base = prose(60), prose(150)
    found = [None, "", " \t\n", "one two", " ".join(prose(34)), " ".join(prose(35)), "é ü " * 50]
    found += [" ".join(prose(40) + passage + prose(30)) for _ in range(4)]
    found += [" \n".join(prose(20) + passage[:36]), " ".join(prose(20) + passage[:34])]
    for i in range(30):
        near = list(base)
        near[draw.randrange(150)] = f"new{i}"
        found.append(" ".join(near))
    found += [" ".join(base)] * 3
    found += ["again and " * 90, " ".join(prose(3000, 4)), " ".join(prose(100) * 2), "x" * 100_000 + " " + " ".join(passage)]
    found.append(" ".join(prose(30_000, 10**6) + passage))
    return found


@pytest.mark.parametrize("bucket", [rp.BUCKET, 40])
def test_kept_words_equal_brute_force(spark, texts, bucket):
    rows = [(i, text, "a", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seed string, start int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rp.remove_repeats(docs, bucket).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(tuple(r) for r in rp.remove_repeats(docs).select(F.coalesce("doc_id", F.lit(-1)), "n_words", "n_removed").collect())
    assert found == [(-1, 0, 0), (-1, 50, 50), (1, 1, 0), (1, 50, 50), (1, 50, 50)]
    assert rp.remove_repeats(docs.limit(0)).count() == 0


def test_query_digests_the_kept_words(spark, tmp_path):
    spark.createDataFrame([(1, "a  b\nc", "en")], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r) for r in rp.passages_removed(spark, str(tmp_path)).collect()] == [
        (1, 3, 0, hashlib.sha256(b"a b c").hexdigest())
    ]
