"""Versioned Parquet tables: every load writes new files, then publishes them.

Parquet tables cannot be updated in place, and overwriting a path that the
plan is still reading destroys it. Each load therefore writes to a fresh
directory ``<root>/<table>/batch=<n>``, which becomes current only when the
load's ledger batch closes successfully. A failed load leaves the previous
version readable and unchanged.

A version is a set of parts: one for a small table, one for each month for
a fact. Every part has its own path, so a new version can take over the
parts that did not change, and its row count, so nobody has to scan a table
to learn how many rows it replaces.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dimforge.operators.contracts import TableSpec, spread
from dimforge.files import exists, remove


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing was written there."""
    if not exists(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


@dataclass(frozen=True)
class Part:
    """Files of one part, their rows and, once a refresh has compared it, a digest of the rows' values."""

    path: str
    rows: int
    digest: str | None = None


# Parts by name: a month such as '201907', or '' for a table in one piece.
Version = dict[str, Part]


def encode_versions(versions: Mapping[str, Version]) -> str:
    """Versions of several tables as text, for the ledger."""
    return json.dumps({t: {name: [p.path, p.rows, p.digest] for name, p in v.items()} for t, v in versions.items()})


def decode_versions(text: str) -> dict[str, Version]:
    return {t: {name: Part(*p) for name, p in v.items()} for t, v in json.loads(text).items()}


class TableStore:
    """Maps table names to their current version."""

    def __init__(self, spark: SparkSession, root: str, specs: Mapping[str, TableSpec],
                 initial: Mapping[str, Callable[[], DataFrame]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self._specs = dict(specs)
        self._initial = dict(initial)
        self._current: dict[str, Version] = {}
        self._made: list[str] = []
        self._opened: dict[str, tuple[Version, DataFrame]] = {}

    def version_path(self, table: str, batch: int | str) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def read(self, table: str) -> DataFrame:
        """The published version of ``table``, or its initial content if never loaded."""
        version = self._current.get(table)
        return self._initial[table]() if version is None else self.read_version(table, version)

    def read_version(self, table: str, version: Version) -> DataFrame:
        """The rows of some version of ``table``, with the column that names their part, if it has several."""
        opened = self._opened.get(table)
        if opened and opened[0] == version:
            return opened[1]
        schema = self._stored_schema(table)
        by_folder: dict[str, list[str]] = {}
        for part in version.values():
            by_folder.setdefault(f"{part.path.rsplit(f'/{table}/', 1)[0]}/{table}", []).append(part.path)
        frames = [
            self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)
            for folder, paths in by_folder.items()
        ]
        rows = reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)
        if self._specs[table].partition_by:
            # The files of a version never change, so those of many months are listed only once.
            self._opened[table] = (version, rows)
        return rows

    def _stored_schema(self, table: str) -> StructType:
        spec = self._specs[table]
        return StructType([*spec.schema.fields, *(StructField(c, IntegerType()) for c in spec.partition_by)])

    def current(self) -> dict[str, Version]:
        """Every table's current version."""
        return dict(self._current)

    def restore(self, published: Mapping[str, Version]) -> None:
        self._current.update(published)

    def write(self, df: DataFrame, table: str, batch: int | str) -> str:
        """Write ``df`` to the folder of a new version and return its path."""
        path, partition_by = self.version_path(table, batch), self._specs[table].partition_by
        writer = df.write.mode("errorifexists")
        self._made.append(path)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def monthly_parts(self, table: str, path: str, key: Sequence[str] = ()) -> tuple[Version, bool]:
        """The parts just written to ``path``, and whether two of their rows share a ``key``.

        Without a key to look at, row counts come from the files' footers.
        """
        (column,) = self._specs[table].partition_by
        rows = self.spark.read.schema(self._stored_schema(table)).parquet(path)
        groups = (spread(rows, [column, *key]) if key else rows).groupBy(column, *key).agg(F.count(F.lit(1)).alias("n"))
        counts = groups.groupBy(column).agg(F.sum("n").alias("n"), F.max("n").alias("most")) if key else groups
        found = counts.collect()
        version = {str(r[column]): Part(f"{path}/{column}={r[column]}", r["n"]) for r in found}
        self._opened[table] = (version, rows)
        return version, bool(key) and any(r["most"] > 1 for r in found)

    def discard(self, batch: int) -> None:
        """Remove what a failed batch of this run wrote."""
        self._drop([path for path in self._made if path.endswith(f"/batch={batch}")])

    def drop_superseded(self, table: str | None = None) -> list[str]:
        """Remove the versions (of ``table``) that this run wrote and no current version uses a part of; returns their paths.

        Call it when no batch is open and nobody reads an older version any more.
        """
        used = [part.path for version in self._current.values() for part in version.values()]
        made = [path for path in self._made if table is None or path.startswith(f"{self.root}/{table}/")]
        return self._drop([path for path in made if not any(u == path or u.startswith(f"{path}/") for u in used)])

    def _drop(self, paths: list[str]) -> list[str]:
        for path in paths:
            remove(self.spark, path)
            self._made.remove(path)
        return paths
