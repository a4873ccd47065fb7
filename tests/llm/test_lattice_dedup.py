"""Lattice hashing against brute force over all pairs."""

import numpy as np

from dimforge.llm import graph, lattice_dedup


def brute_force(vectors, threshold):
    ok = [i for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = np.array([vectors[i] for i in ok], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= threshold
    np.fill_diagonal(close, False)
    links, component = dict.fromkeys(range(len(vectors)), 0), {i: i for i in range(len(vectors))}
    for row, i in enumerate(ok):
        links[i] = int(close[row].sum())
    for _ in ok:
        for row, i in enumerate(ok):
            for j in np.flatnonzero(close[row]):
                component[i] = component[ok[j]] = min(component[i], component[ok[j]])
    return {i: (links[i], component[i]) for i in component}


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = [list(map(float, v)) for v in base]
    for i in range(20):
        vectors += [list(map(float, base[i] + 0.08 * i / 8 * rng.normal(size=16))) for _ in range(6)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[3]], None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]
    expected = brute_force(vectors, 0.95)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    for block, strip in ((lattice_dedup.BLOCK, 16), (7, 3)):
        monkeypatch.setattr(lattice_dedup, "BLOCK", block)
        monkeypatch.setattr(lattice_dedup, "STRIP", strip)
        found = {r.vec_id: (r.n_links, r.component_id) for r in lattice_dedup.find_links(table).collect()}
        assert found == expected
    assert lattice_dedup.find_links(table.limit(0)).count() == 0


def test_vectors_at_the_threshold_meet():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside = rng.normal(size=a.shape)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    size = 1 + lattice_dedup.VISITS
    cells_a, cells_b = lattice_dedup.lattice_cells(a), lattice_dedup.lattice_cells(b)
    met = np.zeros(len(a), bool)
    for t in range(0, cells_a.shape[1], size):
        met |= (cells_a[:, t : t + 1] == cells_b[:, t : t + size]).any(axis=1)
        met |= (cells_b[:, t : t + 1] == cells_a[:, t : t + size]).any(axis=1)
    assert met.mean() > 0.998


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200)]
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 130), 100), 300: 200, 200: 200}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
