"""Rows that arrive in micro-batches, merged as they grow in number so that reading them stays cheap."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dimforge.files import claim, exists, names, remove

#: So many folders of one level become one of the next.
MERGED = 8


class Span(NamedTuple):
    """Consecutive micro-batches in one folder; ``level`` tells how often their rows were merged."""

    first: int
    last: int
    level: int

    @property
    def folder(self) -> str:
        return f"span={self.first}to{self.last}at{self.level}"

    def covers(self, other: Span) -> bool:
        return self.level > other.level and self.first <= other.first and other.last <= self.last


class BatchLog:
    """The rows of all micro-batches under ``path``, in folders by the column ``part`` if there is one.

    After n micro-batches there are about ``MERGED * log(n)`` folders to read, and each row was rewritten ``log(n)``
    times. A folder counts once it is complete. A micro-batch that is replayed replaces its own rows. Only
    micro-batches before the running one are merged, and Spark never replays those.

    Folders that were merged into others are removed if this object wrote them; ``superseded`` names those that are left.
    """

    def __init__(self, spark: SparkSession, path: str, part: str | None = None):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self._made: set[Span] = set()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._merge(batch_id)
        if not rows.isEmpty():
            self._write(rows, Span(batch_id, batch_id, 0))

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those of micro-batches before one; None if there are none yet."""
        spans = self._current(before)
        return self._rows(spans) if spans else None

    def superseded(self) -> list[str]:
        """Folders of earlier runs that nothing reads any more."""
        complete = self._complete()
        return [self._folder(span) for span in complete if any(other.covers(span) for other in complete)]

    def _folder(self, span: Span) -> str:
        return f"{self.path}/{span.folder}"

    def _complete(self) -> list[Span]:
        found = [re.fullmatch(r"span=(\d+)to(\d+)at(\d+)", name) for name in names(self.spark, self.path)]
        spans = sorted(Span(*map(int, match.groups())) for match in found if match)
        return [span for span in spans if exists(self.spark, f"{self._folder(span)}/_complete")]

    def _current(self, before: int | None) -> list[Span]:
        complete = self._complete()
        return [
            span
            for span in complete
            if (before is None or span.last < before) and not any(other.covers(span) for other in complete)
        ]

    def _rows(self, spans: list[Span]) -> DataFrame:
        folders = [self._folder(span) for span in spans]
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("span")

    def _write(self, rows: DataFrame, span: Span) -> None:
        if self.part:
            # Few files for each part, however many tasks the rows come from; a large part still gets several.
            writer = rows.hint("rebalance", self.part).write.partitionBy(self.part)
        else:
            writer = rows.hint("rebalance").write
        writer.mode("overwrite").parquet(self._folder(span))
        claim(self.spark, f"{self._folder(span)}/_complete")
        self._made.add(span)

    def _merge(self, before: int) -> None:
        level = 0
        while len(spans := [span for span in self._current(before) if span.level == level]) >= MERGED:
            level += 1
            self._write(self._rows(spans), Span(spans[0].first, spans[-1].last, level))
            for span in self._made.intersection(spans):
                remove(self.spark, self._folder(span))
                self._made.remove(span)
