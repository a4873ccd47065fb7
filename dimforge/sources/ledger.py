"""The batch audit ledger: one row per load run, opened R and closed S or F.

The ledger is an append-only Parquet event log. Opening a batch appends an
``R`` row under ``max(batch_sk) + 1``; closing appends the final row with
status, end time, counts, message and the table versions the batch
published. The ledger's state is the latest event per batch. The log also
serves as the catalog: a table's current version is the one recorded by its
latest successful batch, so publishing and closing are one atomic append.
A batch number is claimed by creating a file that must not exist yet, so two
sessions that open batches at once get different numbers. Messages have the
ledger's length; the whole text of an error is kept beside them.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from dimforge.operators.sequence import latest_per_key
from dimforge.files import claim
from dimforge.sources.store import Version, decode_versions, encode_versions, read_if_written

LEDGER_COLUMNS = (
    "batch_sk",
    "batch_desc",
    "start_dt",
    "end_dt",
    "status_code",
    "row_insert_count",
    "row_update_count",
    "row_delete_count",
    "message",
)

EVENT_SCHEMA = StructType(
    [
        StructField("batch_sk", LongType(), False),
        StructField("batch_desc", StringType(), False),
        StructField("start_dt", TimestampNTZType(), False),
        StructField("end_dt", TimestampNTZType(), True),
        StructField("status_code", StringType(), False),
        StructField("row_insert_count", LongType(), True),
        StructField("row_update_count", LongType(), True),
        StructField("row_delete_count", LongType(), True),
        StructField("message", StringType(), True),
        StructField("event_seq", LongType(), False),
        StructField("run_id", StringType(), True),
        StructField("published", StringType(), True),
        StructField("error_text", StringType(), True),
    ]
)

DESCRIPTION_LENGTH = 100
MESSAGE_LENGTH = 500


class Ledger:
    """Batch audit ledger stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, run_id: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        self._events: list[dict] = []
        self._lock = threading.RLock()
        self._last_reserved = -1
        self._load_existing()
        if not self._events:
            # The unknown batch keeps max(batch_sk) defined for the first load, and is stored with it.
            self._events.append(
                dict(
                    event_seq=0, batch_sk=-1, batch_desc="DEFAULT BATCH", start_dt=dt.datetime(1900, 1, 1),
                    end_dt=dt.datetime(1900, 1, 1), status_code="S", row_insert_count=0, row_update_count=0,
                    row_delete_count=0, message="",
                    run_id=None, published=None,
                )
            )

    def _load_existing(self) -> None:
        stored = read_if_written(self.spark, self.path, EVENT_SCHEMA)
        rows = [] if stored is None else stored.collect()
        self._events = sorted((r.asDict() for r in rows), key=lambda r: r["event_seq"])
        self._n_stored = len(self._events)

    def _append(self, event: dict) -> None:
        with self._lock:
            self._events.append({**event, "event_seq": len(self._events)})
            self._store()

    def _store(self) -> None:
        """Write the events that are not stored yet."""
        with self._lock:
            rows = [tuple(e.get(f.name) for f in EVENT_SCHEMA.fields) for e in self._events[self._n_stored :]]
            if rows:
                self.spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
                self._n_stored = len(self._events)

    def state(self, batch_sk: int) -> dict | None:
        latest = None
        for e in self._events:
            if e["batch_sk"] == batch_sk:
                latest = e
        return latest

    def max_batch(self) -> int:
        return max(e["batch_sk"] for e in self._events)

    def reserve(self, n: int = 1) -> list[int]:
        """The next ``n`` free batch numbers. They appear in the ledger once they are opened."""
        with self._lock:
            keys, key = [], max(self.max_batch(), self._last_reserved)
            while len(keys) < n:
                key += 1
                if claim(self.spark, f"{self.path}_numbers/{key}"):
                    keys.append(key)
            self._last_reserved = key
            return keys

    def open(self, desc: str, batch_sk: int | None = None) -> int:
        """Open a batch with status R; returns its key (the next free number unless given)."""
        with self._lock:
            return self._open(desc, batch_sk)

    def _open(self, desc: str, batch_sk: int | None) -> int:
        if len(desc) > DESCRIPTION_LENGTH:
            raise ValueError(f"batch description of {len(desc)} characters; at most {DESCRIPTION_LENGTH} are stored")
        if batch_sk is not None and self.state(batch_sk) is not None:
            raise ValueError(f"batch {batch_sk} already exists")
        key = self.reserve()[0] if batch_sk is None else batch_sk
        if batch_sk is not None:
            claim(self.spark, f"{self.path}_numbers/{key}")
        self._append(
            dict(
                batch_sk=key, batch_desc=desc, start_dt=dt.datetime.now(), end_dt=None, status_code="R",
                row_insert_count=None, row_update_count=None, row_delete_count=None, message=None,
                run_id=self.run_id, published=None,
            )
        )
        return key

    def close(
        self,
        batch_sk: int,
        status: str,
        inserted: int | None = 0,
        updated: int | None = 0,
        deleted: int | None = 0,
        message: str | None = None,
        published: dict[str, Version] | None = None,
        error_text: str | None = None,
    ) -> None:
        """Record the batch's final status, end time and counts; an unknown batch is ignored."""
        opened = self.state(batch_sk)
        if opened is None:
            return
        self._append(
            dict(
                batch_sk=batch_sk, batch_desc=opened["batch_desc"], start_dt=opened["start_dt"],
                end_dt=dt.datetime.now(), status_code=status, row_insert_count=inserted, row_update_count=updated,
                row_delete_count=deleted, message=None if message is None else message[:MESSAGE_LENGTH],
                run_id=opened["run_id"], published=encode_versions(published) if published else None,
                error_text=error_text,
            )
        )

    def republish(self, table: str, version: Version) -> None:
        """Replace the current ``version`` of ``table`` under the batch that published it; its counts and times stay."""
        with self._lock:
            event = next(e for e in reversed(self._events) if e["published"] and table in decode_versions(e["published"]))
            current = self.published_tables() | {table: version}
            tables = {name: current[name] for name in decode_versions(event["published"])}
            self._append({**event, "published": encode_versions(tables)})

    def published_versions(self, table: str) -> list[Version]:
        """Every version of ``table`` that was ever current, oldest first."""
        found = (decode_versions(e["published"]) for e in self._events if e["published"])
        return [versions[table] for versions in found if table in versions]

    def published_tables(self) -> dict[str, Version]:
        """Current version of each table, from successful batches in order."""
        current: dict[str, Version] = {}
        for e in self._events:
            if e["status_code"] == "S" and e["published"]:
                current.update(decode_versions(e["published"]))
        return current

    def open_batches(self) -> list[int]:
        """Batches whose latest state is still R (their run stopped before closing them)."""
        latest: dict[int, dict] = {}
        for e in self._events:
            latest[e["batch_sk"]] = e
        return [k for k, e in latest.items() if e["status_code"] == "R"]

    def events(self) -> DataFrame:
        self._store()
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)

    def frame(self) -> DataFrame:
        """The ledger table: latest state of every batch, with the declared columns."""
        latest = latest_per_key(self.events().select(*LEDGER_COLUMNS, "event_seq"), ["batch_sk"], ["event_seq"])
        return latest.select(*LEDGER_COLUMNS)

    def errors(self) -> DataFrame:
        """``batch_sk`` and the whole ``error_text`` of each failed batch."""
        return self.events().filter(F.col("error_text").isNotNull()).select("batch_sk", "error_text")

    def recent(self, n: int) -> DataFrame:
        """The ``n`` newest batches (largest keys), latest state of each."""
        return self.frame().orderBy(F.col("batch_sk").desc()).limit(n)
