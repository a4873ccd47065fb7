"""Surrogate keys: dense, repeatable numbering without a single-partition window.

A window ``row_number()`` without ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned on the sort key, sorted within
partitions and checkpointed, so that partition contents are fixed; each row's
position inside its partition plus the row count of all earlier partitions
gives its global index. Only one row per partition travels to the offsets
table, which is broadcast (its size is bounded by the partition count).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.files import remove

SortKey = Column | str

_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def _sort_cols(order: Sequence[SortKey]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`checkpointed` stores inside the block, in this thread, when the block ends."""
    staged: list[str] = []
    token = _STAGED.set(staged)
    try:
        yield
    finally:
        _STAGED.reset(token)
        for path in staged:
            remove(spark, path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    The folder is the one the cluster names in ``spark.checkpoint.dir``; it
    must be shared storage so that a lost executor does not lose the data.
    Inside a :func:`staging` block the data lasts as long as the block.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running warehouse loads"
            )
        sc.setCheckpointDir(configured)
    stored = df.checkpoint(eager=True)
    if (staged := _STAGED.get()) is not None:
        staged.append(stored._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
    return stored


def dense_index(
    df: DataFrame,
    order: Sequence[SortKey],
    index_col: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col`` = start, start + 1, ... following ``order``.

    ``order`` may hold names (ascending, NULL first) or sort expressions such
    as ``F.col('x').desc()``. Rows tied on the whole order get distinct,
    consecutive indexes in an unspecified order, so give a total order when
    the result must be repeatable. Without ``partitions`` Spark merges small
    ones, so a handful of labels takes one task.
    """
    sort = _sort_cols(order)
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ordered = checkpointed(ranged.sortWithinPartitions(*sort))
    pid = F.spark_partition_id().cast("long")
    tagged = ordered.withColumn("_ix_pid", pid).withColumn(
        "_ix_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    )
    counts = tagged.groupBy("_ix_pid").agg(F.count(F.lit(1)).alias("_ix_n"))
    before = Window.orderBy("_ix_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ix_pid", F.coalesce(F.sum("_ix_n").over(before), F.lit(0)).alias("_ix_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_ix_pid")
        .withColumn(index_col, F.lit(start).cast("long") + F.col("_ix_off") + F.col("_ix_pos"))
        .drop("_ix_pid", "_ix_pos", "_ix_off")
    )


def max_key(dim: DataFrame, sk: str) -> int:
    """Largest surrogate key in ``dim``; -1 when only the unknown member (or nothing) exists."""
    value = dim.agg(F.max(sk)).first()[0]
    return -1 if value is None else int(value)


def assign_surrogate_keys(
    rows: DataFrame,
    sk: str,
    order: Sequence[SortKey],
    after: int,
    partitions: int | None = None,
) -> DataFrame:
    """Number ``rows`` as ``after + 1, after + 2, ...`` in ``order`` into column ``sk``.

    ``after`` is the dimension's current maximum key, so keys stay dense
    across loads and the first real key of an empty dimension is 0.
    """
    keyed = dense_index(rows, order, sk, start=after + 1, partitions=partitions)
    return keyed.select(sk, *[c for c in rows.columns if c != sk])
