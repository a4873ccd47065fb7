"""Table contracts: declared schema, key, required columns and text lengths.

Parquet enforces neither primary keys nor NOT NULL, so every load checks
its output against the target's contract before the new version is
published. Required-value and length checks ride along with the write as
observed metrics; the key check is one aggregate over the written version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: Rows that one task sorts or groups, where their number is known beforehand.
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TableSpec:
    """What a warehouse table promises: columns and types, key, required columns, text lengths."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    sk: str | None = None
    # True when the load's plan ends in a distinct over the key, so a
    # duplicate key cannot occur and the extra aggregate is skipped.
    unique_by_construction: bool = False
    # A table stored by month names the month's column, the date column that it comes from and about how many there are.
    partition_by: tuple[str, ...] = ()
    month_of: str | None = None
    n_months: int = 12
    # Order of the rows within a file, where it is not that of the key.
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def month_number(spec: TableSpec) -> Column:
    """The month (``yyyymm``) by which the rows of a table are stored."""
    if isinstance(spec.schema[spec.month_of].dataType, LongType):
        return (F.col(spec.month_of) / 100).cast("int")
    return (F.year(spec.month_of) * 100 + F.month(spec.month_of)).cast("int")


def conform(df: DataFrame, spec: TableSpec, extra: Sequence[str] = ()) -> DataFrame:
    """Select the spec's columns in order, cast to their declared types."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    return df.select(*cols, *extra)


def required_null_flag(spec: TableSpec) -> Column:
    flag = F.lit(False)
    for c in spec.required:
        flag = flag | F.col(c).isNull()
    return flag


def too_long_flag(spec: TableSpec) -> Column:
    flag = F.lit(False)
    for c, n in spec.lengths.items():
        flag = flag | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return flag


def row_check_metrics(spec: TableSpec) -> list[Column]:
    """Observed metrics for the per-row checks of ``spec``."""
    return [
        F.count_if(required_null_flag(spec)).alias("required_null"),
        F.count_if(too_long_flag(spec)).alias("too_long"),
    ]


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring stored rows with equal ``keys`` together in tasks of bounded size, ready to be grouped.

    Where nearly every row has keys of its own, grouping before the shuffle would only fill the memory of the tasks that
    read, and they read many more rows of a well-compressed table than their bytes suggest.
    """
    n = df.count() // ROWS_PER_TASK + 1
    if n <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(n, *keys)


def duplicate_key_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose key occurs more than once, as (key..., row_count)."""
    return (
        spread(df.select(*spec.key), spec.key)
        .groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def contract_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per check of ``spec`` over ``df``: (table_name, check_name, violation_count).

    ``duplicate_key`` counts rows whose key occurs more than once,
    ``required_null`` rows with NULL in a required column and ``too_long``
    rows with text longer than its declared length. Zero counts are kept.
    """
    name = F.lit(spec.name).alias("table_name")
    per_row = df.agg(
        F.count_if(required_null_flag(spec)).cast("long").alias("required_null"),
        F.count_if(too_long_flag(spec)).cast("long").alias("too_long"),
    ).select(
        name,
        F.explode(
            F.array(
                F.struct(F.lit("required_null").alias("check_name"), F.col("required_null").alias("violation_count")),
                F.struct(F.lit("too_long").alias("check_name"), F.col("too_long").alias("violation_count")),
            )
        ).alias("v"),
    ).select("table_name", "v.check_name", "v.violation_count")
    dup = duplicate_key_rows(df, spec).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violation_count")
    ).select(name, F.lit("duplicate_key").alias("check_name"), "violation_count")
    return dup.unionByName(per_row)
