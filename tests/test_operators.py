"""Keys, sequencing and intervals against brute-force versions, with a hot entity and odd rows."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dimforge.functions.text import school_number_value, text_key
from dimforge.operators.keys import dense_index
from dimforge.operators.sequence import first_per_key, latest_per_key, sequence_within


def _rows(n, seed=7):
    rnd = random.Random(seed)
    # One entity holds about a third of the rows; some order values repeat or are NULL.
    return [(0 if rnd.random() < 0.33 else rnd.randint(1, 40), rnd.choice([None, *range(30)]), i) for i in range(n)]


def test_dense_index_is_the_same_at_any_partition_count(spark):
    df = spark.createDataFrame(_rows(500), "k long, v long, id long")
    results = []
    for parts in (1, 3, 8):
        keyed = dense_index(df, ["k", "v", "id"], "ix", start=10, partitions=parts)
        results.append(sorted((r.id, r.ix) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert sorted(ix for _, ix in results[0]) == list(range(10, 510))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=0, max_size=40))
def test_dense_index_follows_the_order(spark, pairs):
    df = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(pairs)], "a long, b long, id long")
    got = [(r.a, r.b, r.id) for r in dense_index(df, ["a", "b", "id"], "ix").orderBy("ix").collect()]
    assert got == sorted((a, b, i) for i, (a, b) in enumerate(pairs))


def test_sequence_within_matches_brute_force(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, "k long, v long, id long")
    out = {r.id: (r.seq, r.has_next, r.next_id) for r in
           sequence_within(df, ["k"], ["v", "id"], carry=["id"]).collect()}
    by_key = {}
    for k, v, i in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2])):
        by_key.setdefault(k, []).append(i)
    for ids in by_key.values():
        for pos, i in enumerate(ids):
            nxt = ids[pos + 1] if pos + 1 < len(ids) else None
            assert out[i] == (pos + 1, nxt is not None, nxt)



def test_sequence_within_unnumbered_keeps_next_rows(spark):
    rows = _rows(300, seed=11) + [(None, 1, 1000), (None, 2, 1001)]
    df = spark.createDataFrame(rows, "k long, v long, id long")
    numbered = {r.id: (r.has_next, r.next_id) for r in sequence_within(df, ["k"], ["v", "id"], carry=["id"]).collect()}
    plain = sequence_within(df, ["k"], ["v", "id"], seq_col=None, carry=["id"])
    assert "seq" not in plain.columns
    got = {r.id: (r.has_next, r.next_id) for r in plain.collect()}
    # NULL keys form one entity when only the next row is needed.
    assert got.pop(1000) == (True, 1001) and got.pop(1001) == (False, None)
    assert got == numbered

def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 5), (1, dt.datetime(2020, 1, 1), None), (1, dt.datetime(2019, 1, 1), 9),
         (2, dt.datetime(2018, 1, 1), None), (2, dt.datetime(2018, 1, 1), None)],
        "k long, t timestamp_ntz, v long",
    )
    latest = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    assert latest == {1: (dt.datetime(2020, 1, 1), 5), 2: (dt.datetime(2018, 1, 1), None)}
    first = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t", "v"]).collect()}
    assert first == {1: (dt.datetime(2019, 1, 1), 9), 2: (dt.datetime(2018, 1, 1), None)}


def test_text_key_and_school_numbers(spark):
    df = spark.createDataFrame([("Billing ",), ("BILLING",), ("Café Menu",), (None,)], "s string")
    keys = [r[0] for r in df.select(text_key("s")).collect()]
    assert keys == ["billing", "billing", "café menu", None]
    nums = spark.createDataFrame([(" 00101",), ("101 ",), ("",), (None,), ("x1",)], "n string")
    assert [r[0] for r in nums.select(school_number_value("n")).collect()] == [101, 101, 0, None, None]


def test_no_python_udf_or_nested_loop_in_daily_facts(spark):
    from dimforge.plans import facts
    from dimforge.settings import LoadClock
    from dimforge.sources.extracts import SOURCE_SCHEMAS

    events = spark.createDataFrame([(1, "HIRE", dt.datetime(2019, 1, 1))], SOURCE_SCHEMAS["employee_event"])
    dim_emp = spark.createDataFrame([(1, 10)], "fms_employee_id long, franchise_employee_sk long")
    dim_status = spark.createDataFrame([(1, "HIRE")], "employment_status_sk long, employment_status_desc string")
    plan = facts.employment_fact_rows(events, dim_emp, dim_status, LoadClock())._jdf.queryExecution().executedPlan()
    text = plan.toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text
