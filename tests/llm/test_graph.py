"""Components against a plain search, and groups dealt into portions of bounded size."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from dimforge.llm import storage
from dimforge.llm.graph import components, deal


def test_components_equal_a_plain_search_with_hubs_chains_and_repeated_links(spark, monkeypatch):
    rng = random.Random(3)
    hub = [(500, i) for i in range(1000, 1400)]
    chain = [(i, i + 1) for i in range(2000, 2060)]
    loose = [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(150)]
    edges = hub + chain + loose + [(b, a) for a, b in hub[:50]] + chain[:5] + [(7, 7), (-3, 2060)]
    smallest = {n: n for a, b in edges if a != b for n in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    frame = spark.createDataFrame(edges, "a long, b long")
    # Once with tables small enough to broadcast, once with none.
    for rows in (storage.BROADCAST_ROWS, 0):
        monkeypatch.setattr(storage, "BROADCAST_ROWS", rows)
        found = [tuple(r) for r in components(frame).select("id", "component").collect()]
        assert sorted(found) == sorted(smallest.items())
    assert components(frame.limit(0)).collect() == []


def test_portions_stay_bounded_however_large_a_group_is(spark):
    capacity = 50
    group = F.when(F.col("id") < 1500, -1).when(F.col("id") < 1900, F.floor(F.col("id") / 40)).otherwise(F.col("id") % 97)
    rows = spark.range(3000).select("id", group.cast("long").alias("group"), F.lit(1).alias("weight"))
    dealt = deal(rows, "group", "weight", capacity).collect()
    portions, meeting = {}, {}
    for r in dealt:
        portions[r.portion] = portions.get(r.portion, 0) + 1
        meeting.setdefault((r.portion, r.group, r.block_a, r.block_b), []).append(r.id)
    assert max(portions.values()) <= 3 * capacity
    met = {pair for ids in meeting.values() for pair in combinations(sorted(ids), 2)}
    members = {}
    for r in rows.collect():
        members.setdefault(r.group, []).append(r.id)
    assert met == {pair for ids in members.values() for pair in combinations(sorted(ids), 2)}
