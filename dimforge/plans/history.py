"""Replaying a sequence of source snapshots through one load, one batch per snapshot.

A dimension's history is the result of the snapshots it was loaded from.
Replaying them in order, each with its own load date and batch key,
reproduces that history and is how a type-2 load is tested and backfilled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from dimforge.plans.warehouse import LoadResult, Warehouse
from dimforge.settings import LoadClock


@dataclass(frozen=True)
class Snapshot:
    """One run of a replay: its batch key, load date and the source tables it sees."""

    batch: int
    day: dt.date
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


def replay(wh: Warehouse, load: str, snapshots: Sequence[Snapshot], **options) -> list[LoadResult]:
    """Run ``load`` once per snapshot, in order; each run writes a new table version."""
    base = wh.extracts
    results = []
    for snap in snapshots:
        results.append(
            wh.run(load, batch_sk=snap.batch, clock=LoadClock.on(snap.day, wh.clock.user),
                   extracts=base.with_tables(**snap.tables), **options)
        )
    wh.extracts = base
    return results
