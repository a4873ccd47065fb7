"""The manifest against trees that are built node by node, with small blocks so that several tiers are needed."""

import hashlib
import zlib

import numpy as np
import pytest

from dimforge.llm import merkle_manifest as mm

H = lambda text: hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of ``leaves`` and, for each, the siblings left and right of it on each level."""
    paths, level, above = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    paths[leaf].append(("".join(level[j] for j in run if j < i), "".join(level[j] for j in run if j > i)))
        level, above = [H("".join(level[i] for i in run)) for run in runs], [sum((above[i] for i in run), []) for run in runs]
    return level[0], paths


def leaf(row):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain(rows):
    """Everything that the query returns, by doc_id."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    trees = {lang: tree([leaf(r) for r in own[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    found = {}
    for lang, top in zip(langs, tops):
        for row, path in zip(own[lang], trees[lang][1]):
            tampered = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            digest = leaf((*row[:4], row[4].translate(lower))) if tampered else leaf(row)
            for left, right in path + top:
                digest = H(left + digest + right)
            proof = H("".join(left + right for left, right in path + top))
            found[row[0]] = (leaf(row), trees[lang][0], root, proof, digest, digest == root)
    return found


@pytest.mark.parametrize("levels", [1, 2, mm.LEVELS])
def test_equals_trees_built_node_by_node(spark, tmp_path, levels):
    langs = ["en"] * 150 + ["de"] * 65 + ["fr"] * 8 + ["é"] + [None] * 9 + [""] * 2 + [f"l{i}" for i in range(10)]
    texts = ["Some Text", "plain", "", None, "É-A\x00", "Long " * 50_000]
    rows = [(i * 7 % 1009, None if i % 11 == 0 else f"s{i}", lang, None if i % 13 == 0 else i, texts[i % 6 if i < 12 else i % 5]) for i, lang in enumerate(langs)]
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree int, size int"
    spark.createDataFrame([(*r, 1, 1) for r in rows], schema).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in mm.tamper_check(spark, str(tmp_path), levels).collect()}
    assert found == plain(rows)
    assert {verified for *_, verified in found.values()} == {True, False}


def test_addresses_fill_a_block_and_keep_subtrees_together():
    rows = 5
    used = [mm.address(depth, np.arange(8**depth), rows) for depth in range(rows)]
    assert sorted(np.concatenate(used).tolist()) == list(range(mm.n_nodes(rows)))
    # The lower three rows below one node of the third row lie in one piece.
    piece = np.concatenate([used[2][5:6], used[3][40:48], used[4][320:384]])
    assert piece.max() - piece.min() + 1 == len(piece) == mm.n_nodes(3)


def test_repeated_rows_and_empty_tables(spark):
    leaves = spark.createDataFrame([(1, "en", H("a"), H("a"))] * 2 + [(None, None, H("b"), H("c"))], "doc_id long, lang string, leaf string, shown string")
    assert sorted(r.verified for r in mm.prove(leaves).collect()) == [False, True, True]
    assert mm.prove(leaves.limit(0)).count() == 0
