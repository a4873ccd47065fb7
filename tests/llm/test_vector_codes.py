"""Codes, errors and codebooks against a plain calculation with Python's own whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from dimforge.llm import vector_codes as vc


def plain(rows):
    """The same compression, one component at a time."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    width = len(kept[0][1]) // vc.PARTS
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(vc.PARTS)]
    parts = [cut(v) for _, v, _ in kept]
    books = [[own[p] for own in parts[: vc.ENTRIES]] for p in range(vc.PARTS)]
    pick = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(vc.ROUNDS):
        for p, book in enumerate(books):
            chosen = [(pick(own[p], book)[1], own[p]) for own in parts]
            for k in range(len(book)):
                if mine := [x for e, x in chosen if e == k]:
                    book[k] = [sum(column) // len(mine) for column in zip(*mine)]
    found = {}
    for (i, _, label), own in zip(kept, parts):
        best = [pick(x, book) for x, book in zip(own, books)]
        found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label)
    by_label = {}
    for _, error, label in found.values():
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in found.items()}


@pytest.mark.parametrize("width, n", [(1, 90), (3, 200), (4, 20), (5, 130)])
def test_equals_plain_calculation(spark, tmp_path, width, n):
    draw = random.Random(width)
    size = width * vc.PARTS
    rows = [(3 * i, [draw.gauss(0, 0.2) for _ in range(size)], draw.choice([None, 1, 2])) for i in range(n)]
    rows += [(1000 + i, rows[i % 3][1], 7) for i in range(10)]
    odd = [None, [], [None] + [0.0] * (size - 1), [math.nan] * size, [math.inf] * size, [1e30] * size, [0.5] * (2 * size)]
    table = rows + [(2000 + i, v, 1) for i, v in enumerate(odd)]
    draw.shuffle(table)
    named = [(i, v, label, "x", -1) for i, v, label in table]
    spark.createDataFrame(named, "vec_id long, embedding array<double>, label int, code string, of int").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    found = {r[0]: tuple(r[1:]) for r in vc.compressed_embeddings(spark, str(tmp_path)).collect()}
    assert found == plain(rows)


def test_early_elimination_is_exact():
    draw = np.random.default_rng(1)
    for width in (1, 2, 3, 7, 8, 20):
        parts, entries = draw.integers(-9, 9, (300, width)), draw.integers(-9, 9, (40, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, distance = vc.nearest(parts, entries)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vc.compressed_embeddings(spark, str(tmp_path)).count() == 0
