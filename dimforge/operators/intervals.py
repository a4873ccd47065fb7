"""From event logs to status intervals and from intervals to one row per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dimforge.functions.text import text_key
from dimforge.operators.contracts import ROWS_PER_TASK
from dimforge.operators.keys import SortKey, checkpointed
from dimforge.operators.sequence import next_by_rank, sequence_within


def events_to_intervals(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    start_col: str,
    type_col: str,
    terminal: Sequence[str],
    open_ended: Sequence[str],
    open_end: dt.date | dt.datetime,
    seq_col: str | None = "seq",
    end_col: str = "end",
    rank_col: str | None = None,
) -> DataFrame:
    """Each event lasts from its own start until the next event's start.

    An entity's last event ends at its own start if its type is terminal, at
    ``open_end`` (the load date) if it is open-ended, and otherwise has a
    NULL end and covers nothing. Types compare as text keys. The result
    keeps every event column and adds ``seq_col`` (unless it is None),
    ``next_<start_col>``, ``has_next`` and ``end_col``. When the events already carry a dense
    per-entity rank in ``rank_col``, ``order`` is ignored and the next event
    is found by that rank.
    """
    if rank_col is not None:
        seq = next_by_rank(events, keys, rank_col, carry=[start_col])
    else:
        seq = sequence_within(events, keys, order, seq_col=seq_col, carry=[start_col])
    kind = text_key(type_col)
    start_type = events.schema[start_col].dataType
    last_end = (
        F.when(kind.isin(*[t.lower() for t in terminal]), F.col(start_col))
        .when(kind.isin(*[t.lower() for t in open_ended]), F.lit(open_end).cast(start_type))
    )
    return seq.withColumn(
        end_col, F.when(F.col("has_next"), F.col(f"next_{start_col}")).otherwise(last_end)
    )


def first_covered_day(col: Column, data_type) -> Column:
    """First day whose midnight is at or after ``col``."""
    if isinstance(data_type, DateType):
        return col
    day = F.to_date(col)
    return F.when(col == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def cut_by_month(intervals: DataFrame, month_col: str = "month") -> DataFrame:
    """A row for each month that an interval (``first_day``, ``last_day``) touches, clipped to that month."""
    months = F.sequence(F.trunc("first_day", "month"), F.col("last_day"), F.expr("interval 1 month"))
    keys = [c for c in intervals.columns if c not in ("first_day", "last_day")]
    return intervals.select("*", F.explode(months).alias(month_col)).select(
        *keys,
        F.greatest("first_day", month_col).alias("first_day"),
        F.least("last_day", F.last_day(month_col)).alias("last_day"),
        month_col,
    )


def deal_by_month(df: DataFrame, month: str, spread_by: Sequence[str], n_months: int) -> DataFrame:
    """Bring the rows of a month together in few tasks of bounded size.

    A table of ``n_months`` months leaves each month its share of the
    partitions, and ``spread_by`` decides which of them a row goes to. So a
    month gets few files. The rows are counted first: more rows get more
    partitions, and a large month is split further. Several shares can meet
    in one task, so each has at most a quarter of ``ROWS_PER_TASK``.
    """
    share = ROWS_PER_TASK // 4
    rows = {r[month]: r["count"] for r in df.groupBy(month).count().collect()}
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), sum(rows.values()) // share + 1)
    shares = n // n_months + 1
    large = [m for m, count in rows.items() if count > share * shares]
    split = F.when(F.col(month).isin(large), max(rows.values(), default=0) // share + 1).otherwise(shares)
    return df.repartition(n, F.col(month), F.pmod(F.xxhash64(*spread_by), split))


def _clipped_spans(intervals: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """The distinct intervals, clipped to [lo, hi]; NULL and reversed ones are left out."""
    keys = [c for c in intervals.columns if c not in ("first_day", "last_day")]
    clipped = intervals.select(
        *keys,
        F.greatest("first_day", F.lit(lo)).alias("first_day"),
        F.least("last_day", F.lit(hi)).alias("last_day"),
        (F.col("first_day").isNotNull() & F.col("last_day").isNotNull()).alias("_ed_known"),
    )
    return checkpointed(clipped.filter("_ed_known and first_day <= last_day").drop("_ed_known").distinct())


def _apart(spans: DataFrame) -> DataFrame:
    """``spans`` as spans that share no day: distinct first and last days, and what lies between them."""
    keys = [c for c in spans.columns if c not in ("first_day", "last_day")]
    ends = spans.select(*keys, F.explode(F.array("first_day", "last_day")).alias("first_day")).distinct()
    between = spans.filter(F.date_diff("last_day", "first_day") > 1).select(
        *keys, F.date_add("first_day", 1).alias("first_day"), F.date_sub("last_day", 1).alias("last_day")
    )
    return between.unionByName(ends.withColumn("last_day", F.col("first_day")))


def distinct_spans(intervals: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """The days of :func:`expand_daily_once` as spans (``first_day``, ``last_day``), each day in one of them."""
    return _apart(_clipped_spans(intervals, lo, hi))


def each_day() -> Column:
    """A row for each day of a span."""
    return F.explode(F.sequence("first_day", "last_day"))


def expand_daily_once(intervals: DataFrame, lo: dt.date, hi: dt.date, day_col: str = "day",
                      spread_by: str | None = None) -> DataFrame:
    """The distinct days, inside [lo, hi], of intervals given by ``first_day`` and ``last_day``.

    Intervals of one entity must follow each other, so that two of them share
    at most a first or last day. Then only those days can repeat: they alone
    pass through a distinct, and the many days between are never shuffled.
    NULL and reversed intervals yield nothing, and clipping comes before the
    days are made, so no range join to a calendar is needed. With ``spread_by``
    the rows of a month meet in few tasks, ready to be stored together: the
    intervals are cut at month ends and dealt before they become days, so
    up to 30 times fewer rows move. No task then gets many more than
    ``ROWS_PER_TASK`` days, however many there are.
    """
    keys = [c for c in intervals.columns if c not in ("first_day", "last_day")]
    spans = _clipped_spans(intervals, lo, hi)
    if spread_by is None:
        return _apart(spans).select(*keys, each_day().alias(day_col))
    n_days = spans.agg(F.sum(F.date_diff("last_day", "first_day") + 1)).first()[0] or 0
    n_months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    partitions = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_month = max(partitions, n_days // ROWS_PER_TASK) // n_months + 1
    month = F.year("_ed_month") * 12 + F.month("_ed_month")
    task = month * per_month + F.pmod(F.xxhash64(spread_by), F.lit(per_month)).cast("int")
    dealt = cut_by_month(_apart(spans), "_ed_month").repartitionById(n_months * per_month, task)
    return dealt.select(*keys, each_day().alias(day_col))
