"""A rejected load records F with its step and leaves the published table as it was."""

import datetime as dt

import pytest

from dimforge.plans.warehouse import LoadFailed, Warehouse
from dimforge.sources.extracts import SOURCE_SCHEMAS, Extracts
from dimforge.sources.ledger import Ledger


def test_over_long_name_fails_the_insert_step_and_keeps_the_old_version(spark, scratch):
    good = spark.createDataFrame([(1, "Ann", "Lee", None), (2, "Bo", "Fox", None)], SOURCE_SCHEMAS["person"])
    wh = Warehouse(spark, scratch, Extracts(spark, scratch, {"person": good}))
    wh.run("dim_person")
    before = sorted(wh.table("dim_person").collect())
    # A made-up name longer than the column allows.
    bad = spark.createDataFrame([(1, "A" * 150, "Lee", None), (3, "Cy", "Orr", None)], SOURCE_SCHEMAS["person"])
    with pytest.raises(LoadFailed) as info:
        wh.run("dim_person", extracts=Extracts(spark, scratch, {"person": bad}))
    assert info.value.message.startswith("INSERT: ")
    assert sorted(wh.table("dim_person").collect()) == before
    state = wh.ledger.state(info.value.batch)
    assert state["status_code"] == "F" and state["message"].startswith("INSERT: ")


def test_duplicate_grain_fails_the_incident_load(spark, scratch):
    school = spark.createDataFrame([(5, "00101", "A", "M", None, "GA", "30000", False)], SOURCE_SCHEMAS["school"])
    subjects = spark.createDataFrame([("S1", "Billing")], SOURCE_SCHEMAS["subjectbase"])
    ts = dt.datetime(2019, 3, 1, 10, 0)
    one = spark.createDataFrame([("I1", "101", "S1", ts, "x")], SOURCE_SCHEMAS["incidentbase"])
    two = spark.createDataFrame([("I1", "101", "S1", ts, "x"), ("I2", " 00101", "S1", ts, "y")],
                                SOURCE_SCHEMAS["incidentbase"])
    stats = spark.createDataFrame([], SOURCE_SCHEMAS["school_statistic"])
    x = Extracts(spark, scratch, {"school": school, "subjectbase": subjects, "incidentbase": one,
                                  "school_statistic": stats})
    wh = Warehouse(spark, scratch, x)
    for load in ("dim_school_market", "dim_school", "dim_incident_type", "incident_fact"):
        wh.run(load)
    assert wh.table("incident_fact").count() == 1
    with pytest.raises(LoadFailed) as info:
        wh.run("incident_fact", extracts=x.with_tables(incidentbase=two))
    assert info.value.message.startswith("LOAD: ")
    assert wh.table("incident_fact").count() == 1


def test_ledger_opens_at_zero_and_ignores_unknown_batches(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    assert ledger.open("LOAD: X") == 0
    ledger.close(0, "S", 55, 0, 0)
    ledger.close(99, "S", 1, 1, 1)
    rows = {r.batch_sk: r for r in ledger.frame().collect()}
    assert sorted(rows) == [-1, 0]
    assert (rows[0].status_code, rows[0].row_insert_count) == ("S", 55) and rows[0].end_dt is not None
