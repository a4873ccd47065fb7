"""Hand-worked cases of the type-2 load, the daily facts, the calendar and the lookups."""

import datetime as dt

from pyspark.sql import functions as F

from dimforge.plans import facts
from dimforge.plans.dimensions import calendar, stage_person
from dimforge.plans.history import Snapshot, replay
from dimforge.plans.warehouse import Warehouse
from dimforge.settings import LoadClock
from dimforge.sources.extracts import SOURCE_SCHEMAS, Extracts

def JAN(d):
    return dt.datetime(2019, 1, d)


def _persons(spark, rows):
    return spark.createDataFrame([(i, None, n, None) for i, n in rows], SOURCE_SCHEMAS["person"])


def test_scd2_four_runs_golden(spark, scratch):
    wh = Warehouse(spark, scratch, Extracts(spark, scratch))
    runs = [
        Snapshot(0, dt.date(2020, 2, 1), {"person": _persons(spark, [(10, "Lee"), (20, None), (30, "Fox")])}),
        Snapshot(1, dt.date(2020, 2, 5), {"person": _persons(spark, [(10, "Kim"), (20, "Ray"), (40, "Orr")])}),
        Snapshot(2, dt.date(2020, 2, 6), {"person": _persons(spark, [(10, "Kim"), (20, "Ray"), (40, "Orr")])}),
        Snapshot(3, dt.date(2020, 2, 7),
                 {"person": _persons(spark, [(10, "KIM"), (20, "Ray"), (30, "Fox"), (40, "Orr")])}),
    ]
    results = replay(wh, "dim_person", runs)
    assert [(r.inserted, r.updated, r.deleted) for r in results] == [(3, 0, 0), (1, 1, 1), (0, 0, 1), (0, 0, 0)]
    rows = {r.person_sk: r for r in wh.table("dim_person").collect()}
    assert sorted(rows) == [-1, 0, 1, 2, 3, 4]
    assert rows[0].row_expiration_date == dt.date(2020, 2, 4)
    assert rows[2].row_expiration_date == dt.date(2020, 2, 5) and rows[2].update_batch_sk == 2
    assert (rows[3].fms_person_id, rows[3].row_effective_date) == (10, dt.date(2020, 2, 5))
    assert (rows[4].fms_person_id, rows[4].row_effective_date) == (40, dt.date(1900, 1, 1))
    assert rows[1].last_name is None and rows[1].row_expiration_date == dt.date(2999, 12, 31)
    assert rows[-1].row_expiration_date == dt.date(2999, 12, 31)


def _employee_events(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["employee_event"])


def test_employment_days_golden(spark):
    events = _employee_events(spark, [
        (1, "HIRE", JAN(1)), (1, "SEPARATION", JAN(3)),
        (2, "HIRE", JAN(4)),
        (3, "HIRE", JAN(5)), (3, "SEPARATION", JAN(5)),
        (4, "LEAVE", JAN(2)),
        (5, "HIRE", JAN(1)), (5, "HIRE", JAN(2)),
    ])
    dim_emp = spark.createDataFrame([(e, e * 10) for e in (1, 2, 3, 4, 5)], "fms_employee_id long, franchise_employee_sk long")
    dim_status = spark.createDataFrame([(0, "ACTIVE"), (1, "HIRE"), (2, "LEAVE"), (3, "SEPARATION")],
                                       "employment_status_sk long, employment_status_desc string")
    rows = facts.employment_fact_rows(events, dim_emp, dim_status, LoadClock(JAN(6)),
                                      days=(dt.date(2019, 1, 1), dt.date(2019, 1, 31))).collect()
    got = sorted((r.franchise_employee_sk, r.employment_status_sk, r.employment_status_date_sk % 100) for r in rows)
    want = sorted(
        [(10, 1, d) for d in (1, 2, 3)] + [(10, 3, 3)]
        + [(20, 1, d) for d in (4, 5, 6)]
        + [(30, 3, 5)] + [(30, 1, d) for d in (5, 6)]
        + [(50, 1, d) for d in range(1, 7)]
    )
    assert got == want and len(got) == 16


def test_employment_days_without_overlap(spark):
    events = _employee_events(spark, [(1, "HIRE", JAN(1)), (1, "SEPARATION", JAN(3)),
                                      (3, "HIRE", JAN(5)), (3, "SEPARATION", JAN(5))])
    dim_emp = spark.createDataFrame([(1, 10), (3, 30)], "fms_employee_id long, franchise_employee_sk long")
    dim_status = spark.createDataFrame([(1, "HIRE"), (3, "SEPARATION")],
                                       "employment_status_sk long, employment_status_desc string")
    rows = facts.employment_fact_rows(events, dim_emp, dim_status, LoadClock(JAN(6)),
                                      days=(dt.date(2019, 1, 1), dt.date(2019, 1, 31)), overlap=False).collect()
    got = sorted((r.franchise_employee_sk, r.employment_status_sk, r.employment_status_date_sk % 100) for r in rows)
    assert got == [(10, 1, 1), (10, 1, 2), (10, 3, 3), (30, 1, 5), (30, 1, 6)]


def test_enrollment_days_golden(spark):
    events = spark.createDataFrame(
        [(100, 7, "REGISTRATION", JAN(1), None), (101, 7, "ENROLLMENT", JAN(2), 1), (102, 7, "GRADUATION", JAN(5), None)],
        SOURCE_SCHEMAS["child_event"],
    )
    transitions = spark.createDataFrame([(7, JAN(4), 4, 1), (7, JAN(6), 4, 2)], SOURCE_SCHEMAS["program_transition"])
    work = facts.work_enroll_rows(events, transitions)
    child = spark.createDataFrame([(7, 55, False)], SOURCE_SCHEMAS["child"])
    school = spark.createDataFrame([(55, "00101", "A", "M", None, "GA", "30000", False)], SOURCE_SCHEMAS["school"])
    dim_child = spark.createDataFrame([(70, 7)], "child_sk long, fms_child_id long")
    dim_school = spark.createDataFrame([(5, 101)], "school_sk long, school_number int")
    dim_status = spark.createDataFrame([(0, "REGISTRATION"), (1, "GRADUATION"), (2, "ENROLLMENT")],
                                       "enrollment_status_sk long, enrollment_status_desc string")
    rows = facts.enrollment_fact_rows(work, child, school, dim_child, dim_school, dim_status, LoadClock(JAN(6)),
                                      days=(dt.date(2019, 1, 1), dt.date(2019, 1, 31))).collect()
    got = sorted((r.enrollment_status_sk, r.program_sk, r.enrollment_status_date_sk % 100) for r in rows)
    want = sorted([(0, -1, 1), (0, -1, 2), (2, 1, 2), (2, 1, 3), (2, 1, 4), (2, 4, 4), (2, 4, 5), (1, -1, 5)])
    assert got == want


def test_work_table_ranks_transitions_first(spark):
    events = spark.createDataFrame([(100, 7, "ENROLLMENT", JAN(4), 2)], SOURCE_SCHEMAS["child_event"])
    transitions = spark.createDataFrame([(7, JAN(4), 4, 3), (7, JAN(4), 4, 3), (7, JAN(2), 4, 9)],
                                        SOURCE_SCHEMAS["program_transition"])
    rows = facts.work_enroll_rows(events, transitions).orderBy("row_rank").collect()
    assert [(r.id, r.newprimaryprogram, r.dateofoccurrence.day, r.row_rank) for r in rows] == [(-1, 4, 2, 1), (100, 2, 4, 2)]


def test_calendar_golden(spark):
    cal = {r.date_sk: r for r in calendar(spark).collect()}
    assert len(cal) == 73048 and max(cal) == 20991230
    cases = {
        19000101: (2, 1, 1, "st", True, True),
        20001231: (1, 54, 6, "st", False, False),
        20190105: (7, 1, 1, "th", False, False),
        20190106: (1, 2, 2, "th", False, False),
        20190704: (5, 27, 1, "th", True, True),
        20191231: (3, 53, 5, "st", True, False),
        20991230: (4, 53, 5, "th", True, False),
    }
    for key, want in cases.items():
        r = cal[key]
        assert (r.day_of_week, r.week_of_year, r.week_of_month, r.day_of_month_suffix, r.weekday_ind,
                r.holiday_ind) == want


def test_enrollment_status_keys_descending(spark, scratch):
    events = spark.createDataFrame(
        [(1, 1, "ENROLLMENT", None, None), (2, 1, "graduation ", None, None), (3, 1, "REGISTRATION", None, None),
         (4, 1, "Enrollment", None, None)],
        SOURCE_SCHEMAS["child_event"],
    )
    wh = Warehouse(spark, scratch, Extracts(spark, scratch, {"child_event": events}))
    wh.run("dim_enrollment_status")
    keys = {r.enrollment_status_desc: r.enrollment_status_sk for r in wh.table("dim_enrollment_status").collect()}
    assert keys == {"REGISTRATION": 0, "graduation ": 1, "ENROLLMENT": 2, "DEFAULT ENROLLMENT STATUS": -1}
    # A rerun on the same labels adds nothing.
    assert wh.run("dim_enrollment_status").inserted == 0


def test_birth_date_cut_to_midnight(spark):
    person = spark.createDataFrame([(1, "a", "b", dt.datetime(2010, 5, 6, 13, 45))], SOURCE_SCHEMAS["person"])
    assert stage_person(person).first().date_of_birth == dt.datetime(2010, 5, 6)
