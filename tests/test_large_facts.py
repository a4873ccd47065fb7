"""Steps over daily facts keep the work of one task bounded, whatever the number of days."""

import datetime as dt

from pyspark.sql import functions as F

from dimforge.operators import contracts, intervals
from dimforge.plans import schemas
from dimforge.sources.store import TableStore

YEAR = (dt.date(2019, 1, 1), dt.date(2019, 12, 31))
SPANS = "who long, first_day date, last_day date"


def test_more_days_are_dealt_to_more_tasks(spark, monkeypatch):
    people = spark.createDataFrame([(i, *YEAR) for i in range(100)], SPANS)
    monkeypatch.setattr(intervals, "ROWS_PER_TASK", 500)
    days = intervals.expand_daily_once(people, *YEAR, spread_by="who")
    sizes = [r["count"] for r in days.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == days.distinct().count() == 36_500
    assert max(sizes) < 1_500


def test_more_rows_of_a_month_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(intervals, "ROWS_PER_TASK", 4_000)
    months = F.when(F.col("id") < 30_000, 201907).otherwise(201901 + F.col("id") % 6)
    rows = spark.range(33_000).select("id", months.alias("month"))
    dealt = intervals.deal_by_month(rows, "month", ["id"], 12)
    parts = dealt.groupBy("month", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in parts) == 33_000
    tasks = {r["task"]: sum(p["count"] for p in parts if p["task"] == r["task"]) for r in parts}
    assert max(tasks.values()) < 8_000
    assert all(sum(p["month"] == month for p in parts) <= 3 for month in range(201901, 201907))


def test_more_rows_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(contracts, "ROWS_PER_TASK", 100)
    rows = spark.range(2_000)
    assert contracts.spread(rows, ["id"]).rdd.getNumPartitions() == 21


def test_keys_of_a_stored_month_are_checked_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(contracts, "ROWS_PER_TASK", 100)
    spec = schemas.SITE_VISIT_FACT
    (month,) = spec.partition_by
    values = {"school_sk": F.col("id"), "site_visit_date_sk": F.lit(20190701)}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    store = TableStore(spark, scratch, schemas.SPECS, {})
    path = store.write(spark.range(2_000).select(*columns, F.lit(201907).alias(month)), spec.name, 0)
    dealt = []
    monkeypatch.setattr("dimforge.sources.store.spread", lambda *args: dealt.append(contracts.spread(*args)) or dealt[0])
    version, repeated = store.monthly_parts(spec.name, path, ["school_sk", "site_visit_date_sk"])
    assert (version["201907"].rows, repeated) == (2_000, False)
    assert dealt[0].rdd.getNumPartitions() == 21
