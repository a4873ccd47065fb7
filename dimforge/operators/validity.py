"""Values that hold for a time: merging days into stretches, and finding the one that is valid on a day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.intervals import cut_by_month
from dimforge.operators.sequence import sequence_within


def merge_equal_days(days: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Stretches (``first_day``, ``last_day``) over which ``value`` stays the same.

    ``days`` has one row for each key and day on which a value was set; it
    holds until the next one. Neighbours with equal values become one
    stretch, NULL being a value; one that returns later starts anew. The last
    stretch of a key has no ``last_day``. Each row is compared with the one
    before it through a global order, so no key is ever held by one task.
    """
    backwards = sequence_within(days.select(*keys, day, value), keys, [F.col(day).desc()], seq_col=None, carry=[value])
    changes = backwards.filter(~F.col("has_next") | ~F.col(value).eqNullSafe(F.col(f"next_{value}"))).select(*keys, day, value)
    return sequence_within(changes, keys, [day], seq_col=None, carry=[day]).select(
        *keys, F.col(day).alias("first_day"), F.date_sub(f"next_{day}", 1).alias("last_day"), value
    )


def clipped(intervals: DataFrame, lo: dt.date | Column, hi: dt.date | Column) -> DataFrame:
    """Intervals (``first_day``, ``last_day``) cut to the days from ``lo`` to ``hi``; those outside are dropped."""
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    return intervals.withColumns(
        {"first_day": F.greatest("first_day", as_column(lo)), "last_day": F.least("last_day", as_column(hi))}
    ).filter("first_day <= last_day")


def join_valid_on(rows: DataFrame, day: str, versions: DataFrame, keys: Sequence[str], lo: dt.date, hi: dt.date) -> DataFrame:
    """Each of ``rows`` with the version of its ``keys`` that is valid on its ``day``; rows without one are dropped.

    ``versions`` have ``first_day`` and ``last_day``, both included. They are
    cut at month ends, so the month is part of an equality join and only the
    few versions of one month are compared by day. ``lo`` and ``hi`` bound the
    days of ``rows``, so a version that never ends is cut into few months.
    """
    by_month = cut_by_month(clipped(versions, lo, hi), "_valid_month")
    joined = rows.withColumn("_valid_month", F.trunc(day, "month")).join(by_month, [*keys, "_valid_month"])
    return joined.filter(F.col(day).between(F.col("first_day"), F.col("last_day"))).drop("_valid_month", "first_day", "last_day")
