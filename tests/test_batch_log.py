"""Rows of many micro-batches stay whole while their folders are merged, replayed and left behind by stopped runs."""

import os

from pyspark.sql import functions as F

from dimforge.streaming import batch_log
from dimforge.streaming.batch_log import BatchLog


def _ids(frame):
    return sorted(r["id"] for r in frame.collect())


def test_folders_are_merged_and_replays_replace_their_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(batch_log, "MERGED", 2)
    path = f"{scratch}/log"
    log = BatchLog(spark, path, "part")
    assert log.read() is None

    def batch(n, first=0):
        return spark.range(10 * n + first, 10 * n + 10, numPartitions=2).withColumn("part", (F.col("id") % 3).cast("int"))

    for n in range(5):
        log.append(batch(n), n)
    log.append(batch(5).limit(0), 5)
    assert _ids(log.read()) == list(range(50))
    assert len([name for name in os.listdir(path) if name.startswith("span=")]) == 2
    assert log.superseded() == []

    # A new run replays a micro-batch with fewer rows, then goes on; it removes nothing that another run wrote.
    again = BatchLog(spark, path, "part")
    again.append(batch(4, first=5), 4)
    assert _ids(again.read(before=4)) == list(range(40))
    assert _ids(again.read()) == [*range(40), *range(45, 50)]
    third = BatchLog(spark, path, "part")
    for n in (6, 7):
        third.append(batch(n), n)
    assert _ids(third.read()) == [*range(40), *range(45, 50), *range(60, 80)]
    left = third.superseded()
    assert left and all(os.path.isdir(folder) for folder in left)

    # A folder that was never completed does not count.
    batch(9).write.partitionBy("part").parquet(f"{path}/span=9to9at0")
    assert _ids(third.read()) == [*range(40), *range(45, 50), *range(60, 80)]
