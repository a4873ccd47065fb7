"""What each option of the type-2 load changes, with hand-worked rows."""

import datetime as dt

from dimforge.plans.history import Snapshot, replay
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.extracts import SOURCE_SCHEMAS, Extracts

HIGH = dt.date(2999, 12, 31)
# Made-up family names by person: Ray's goes missing, Kim's is changed and then taken back, Fox leaves and returns.
RUNS = [
    {1: "Ray", 2: "Kim", 3: "Fox"},
    {1: None, 2: "Kaye", 3: "Fox"},
    {1: None, 2: "Kim"},
    {1: None, 2: "Kim"},
    {1: "Ray", 2: "KIM ", 3: "Fox"},
]


def history(spark, scratch, **options):
    """Counts of each run, and (person, name, first day, last day, batch that closed it) of every version."""
    wh = Warehouse(spark, scratch, Extracts(spark, scratch))
    snapshots = [
        Snapshot(i, dt.date(2020, 2, 1 + i), {"person": spark.createDataFrame([(k, None, v, None) for k, v in run.items()], SOURCE_SCHEMAS["person"])})
        for i, run in enumerate(RUNS)
    ]
    counts = [(r.inserted, r.updated, r.deleted) for r in replay(wh, "dim_person", snapshots, **options)]
    rows = wh.table("dim_person").filter("person_sk >= 0").orderBy("person_sk").collect()
    return counts, [(r.fms_person_id, r.last_name, r.row_effective_date, r.row_expiration_date, r.update_batch_sk) for r in rows]


def day(n):
    return dt.date(2020, 2, n)


LOW = dt.date(1900, 1, 1)
KIM = [(2, "Kim", LOW, day(1), 1), (2, "Kaye", day(2), day(2), 2), (2, "Kim", day(3), HIGH, -1)]


def test_by_default_null_is_no_change_and_missing_keys_expire_each_time(spark, scratch):
    counts, rows = history(spark, scratch)
    assert counts == [(3, 0, 0), (0, 1, 0), (0, 1, 1), (0, 0, 1), (0, 0, 0)]
    assert rows == [(1, "Ray", LOW, HIGH, -1), KIM[0], (3, "Fox", LOW, day(3), 3), *KIM[1:]]


def test_null_safe_opens_a_version_for_a_change_to_or_from_null(spark, scratch):
    counts, rows = history(spark, scratch, null_safe=True)
    assert counts == [(3, 0, 0), (0, 2, 0), (0, 1, 1), (0, 0, 1), (0, 1, 0)]
    assert [r for r in rows if r[0] == 1] == [(1, "Ray", LOW, day(1), 1), (1, None, day(2), day(4), 4), (1, "Ray", day(5), HIGH, -1)]


def test_preserve_history_closes_only_the_current_row_once(spark, scratch):
    counts, rows = history(spark, scratch, preserve_history=True)
    assert counts == [(3, 0, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert [r for r in rows if r[0] == 3] == [(3, "Fox", LOW, day(2), 2)]


def test_reactivate_opens_a_version_for_a_key_that_returns(spark, scratch):
    counts, rows = history(spark, scratch, reactivate=True)
    assert counts == [(3, 0, 0), (0, 1, 0), (0, 1, 1), (0, 0, 1), (1, 0, 0)]
    assert [r for r in rows if r[0] == 3] == [(3, "Fox", LOW, day(3), 3), (3, "Fox", day(5), HIGH, -1)]
    assert [r for r in rows if r[0] == 2] == KIM
