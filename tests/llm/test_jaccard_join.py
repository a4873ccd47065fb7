"""The Jaccard join against brute force over all pairs of small documents."""

import random

import numpy as np

from dimforge.llm import jaccard_join


def expected_classes(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        grams = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.append(grams)
    classes = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, classes))}


def some_texts():
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("xyz") + rng.choice("12345")
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n ", "one two", "One two", "one two three", "a b c d e", "a b c d e"]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(20, 120))]
        at = rng.randrange(len(base))
        base[at:at] = passage
        for copy in range(rng.choice([1, 2, 6])):
            edited = list(base)
            for _ in range(copy * rng.randrange(3)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    return texts


def test_classes_equal_brute_force(spark, monkeypatch):
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    docs = docs.repartition(3)
    expected = expected_classes(texts)
    for chunk in (jaccard_join.CHUNK, 3000):
        monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
        monkeypatch.setattr(jaccard_join, "REGION", 2 * chunk)
        monkeypatch.setattr(jaccard_join, "RANGE", chunk)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
        assert found == expected
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected.values()})
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays_whatever_the_other_columns_are_called(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, 5, "a"), (1, text, 5, "a"), (2, text, 6, "b"), (3, None, 7, "c"), (3, None, 7, "c"), (4, "x " * 200_000, 8, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int, found_id string")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.copy for r in kept.collect()) == [5, 7, 8]
    assert jaccard_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_a_region_loses_no_link():
    rng = np.random.default_rng(2)
    bases = [rng.choice(4000, 60, replace=False) for _ in range(12)]
    sets = []
    for i in range(150):
        tokens = set(bases[i % 12].tolist()) | set(bases[(i + 1) % 12][: i % 25].tolist())
        tokens = set(rng.permutation(list(tokens))[i % 20 :].tolist())
        sets.append(np.array(sorted(tokens), np.uint64))
    region = jaccard_join.Region(sets)
    region.join(np.arange(len(sets)))
    labels = list(range(len(sets)))
    for i, a in enumerate(map(set, sets)):
        for j, b in enumerate(map(set, sets[:i])):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(labels[i], labels[j]), min(labels[i], labels[j])
                labels = [new if c == old else c for c in labels]
    assert 12 < len(set(labels)) < len(sets)
    assert region.labels.tolist() == labels
