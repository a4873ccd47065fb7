"""Dimension building blocks: lineage stamps, unknown members, lookups, current views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.functions.text import text_key
from dimforge.operators.keys import assign_surrogate_keys, max_key
from dimforge.settings import HIGH_DATE, LOW_DATE, NOT_UPDATED

LINEAGE = (
    "row_effective_date",
    "row_expiration_date",
    "last_update_user",
    "src_system_code",
    "insert_batch_sk",
    "update_batch_sk",
)


def stamp_lineage(
    df: DataFrame,
    *,
    effective: dt.date | dt.datetime | Column = LOW_DATE,
    expiration: dt.date | dt.datetime | Column = HIGH_DATE,
    user: str,
    system: str,
    batch: int,
    validity_type: str = "date",
) -> DataFrame:
    """Add the six lineage columns every dimension row carries."""

    def as_col(v):
        return (v if isinstance(v, Column) else F.lit(v)).cast(validity_type)

    return df.withColumns(
        {
            "row_effective_date": as_col(effective),
            "row_expiration_date": as_col(expiration),
            "last_update_user": F.lit(user),
            "src_system_code": F.lit(system),
            "insert_batch_sk": F.lit(batch).cast("long"),
            "update_batch_sk": F.lit(NOT_UPDATED).cast("long"),
        }
    )


def literal_rows(spark: SparkSession, rows: Sequence[Mapping], schema: StructType) -> DataFrame:
    """A small DataFrame from literal rows, columns bound by name to ``schema``."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def current_rows(dim: DataFrame, high: dt.date | dt.datetime = HIGH_DATE) -> DataFrame:
    """Rows still in force: their expiration is the open-ended high date."""
    exp_type = dim.schema["row_expiration_date"].dataType.simpleString()
    return dim.filter(F.col("row_expiration_date") == F.lit(high).cast(exp_type))


def append_new_members(
    dim: DataFrame,
    labels: DataFrame,
    *,
    sk: str,
    label_col: str,
    source_col: str,
    order: str = "asc",
    distinct: bool = True,
    order_by: str | None = None,
) -> DataFrame:
    """New lookup members: labels of ``labels[source_col]`` unseen in ``dim[label_col]``.

    Labels compare as text keys. With ``distinct`` each key becomes one
    member stored under its smallest raw spelling and keys are ordered by
    the text key (``order`` 'asc' or 'desc', NULL lowest); otherwise every
    unseen source row becomes a member, ordered by ``order_by``. A NULL
    label matches no member and is therefore added on every run. Returns the
    new rows (without lineage) keyed after the dimension's maximum key.
    Members are never updated or expired.
    """
    known = dim.select(text_key(label_col).alias("_am_key")).filter(F.col("_am_key").isNotNull())
    src = labels.withColumn("_am_key", text_key(source_col))
    if distinct:
        src = src.groupBy("_am_key").agg(F.min(source_col).alias(label_col))
        sort = F.col("_am_key").asc_nulls_first() if order == "asc" else F.col("_am_key").desc_nulls_last()
    else:
        src = src.withColumnRenamed(source_col, label_col)
        sort = F.col(order_by).asc_nulls_first()
    unseen = src.join(known.distinct(), "_am_key", "left_anti")
    keyed = assign_surrogate_keys(unseen, sk, [sort, F.col(label_col).asc_nulls_first()], max_key(dim, sk))
    return keyed.drop("_am_key")
