"""Dated histories, lookups by day and the reports built on them, with hand-worked rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dimforge.operators.validity import join_valid_on, merge_equal_days
from dimforge.plans import facts, school_reports
from dimforge.settings import LoadClock
from dimforge.sources.extracts import SOURCE_SCHEMAS

D = dt.date
T = dt.datetime


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equal_neighbours_merge_and_returning_values_start_anew(spark):
    days = [(1, D(2019, 1, 1), 5), (1, D(2019, 1, 3), 5), (1, D(2019, 2, 1), 7), (1, D(2019, 3, 1), 5),
            (2, D(2019, 1, 1), None), (2, D(2019, 1, 2), None), (2, D(2019, 1, 5), 1), (None, D(2019, 1, 1), 1)]
    rows = merge_equal_days(spark.createDataFrame(days, "k int, day date, v int").repartition(3), ["k"], "day", "v").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        (1, D(2019, 1, 1), D(2019, 1, 31), 5), (1, D(2019, 2, 1), D(2019, 2, 28), 7), (1, D(2019, 3, 1), None, 5),
        (2, D(2019, 1, 1), D(2019, 1, 4), None), (2, D(2019, 1, 5), None, 1), (None, D(2019, 1, 1), None, 1),
    ], key=repr)


def test_a_row_finds_the_version_valid_on_its_day(spark):
    versions = spark.createDataFrame(
        [("a", D(1900, 1, 1), D(2019, 1, 31), "old"), ("a", D(2019, 2, 1), D(2019, 2, 10), "mid"), ("a", D(2019, 2, 11), D(2999, 12, 31), "new")],
        "k string, first_day date, last_day date, version string")
    days = [D(2018, 5, 5), D(2019, 1, 31), D(2019, 2, 1), D(2019, 2, 10), D(2019, 2, 11), D(2019, 12, 31)]
    rows = spark.createDataFrame([("a", d) for d in days] + [("b", days[0])], "k string, day date")
    found = join_valid_on(rows, "day", versions, ["k"], D(2018, 1, 1), D(2019, 12, 31))
    assert [(r.day, r.version) for r in found.orderBy("day").collect()] == list(zip(days, ["old", "old", "mid", "mid", "new", "new"]))
    assert "NestedLoop" not in plan_of(found) and "CartesianProduct" not in plan_of(found)


def test_capacity_history_with_a_null_and_a_value_that_returns(spark):
    # Made-up calculations: out of order, repeated, two on one day, and for a school that is not loaded.
    stats = [(5, T(2019, 3, 1), None), (5, T(2018, 1, 1, 9), Decimal(40)), (5, T(2018, 1, 1, 8), Decimal(90)), (5, T(2018, 6, 1), Decimal(40)),
             (5, T(2019, 5, 1), Decimal(40)), (5, T(2019, 5, 1), Decimal(40)), (5, T(2019, 5, 1), None), (9, T(2018, 1, 1), Decimal(1))]
    schools = spark.createDataFrame([(-1, -1), (0, 5), (1, 6)], "school_sk long, fms_school_id long")
    history = school_reports.school_capacity_history(schools, spark.createDataFrame(stats, SOURCE_SCHEMAS["school_statistic"]))
    assert sorted(map(tuple, history.collect())) == [
        (5, D(1900, 1, 1), D(2019, 2, 28), Decimal("40.00")),
        (5, D(2019, 3, 1), D(2019, 4, 30), Decimal("0.00")),
        (5, D(2019, 5, 1), D(2999, 12, 31), Decimal("40.00")),
        (6, D(1900, 1, 1), D(2999, 12, 31), Decimal("0.00")),
    ]


def test_cohorts_count_a_child_that_leaves_and_returns(spark):
    intervals = [
        (1, "ENROLLMENT", D(2019, 8, 15), D(2019, 9, 10)), (1, "Enrollment ", D(2019, 10, 31), D(2020, 2, 6)),
        (2, "ENROLLMENT", D(2019, 8, 31), D(2019, 8, 31)), (2, "REGISTRATION", D(2019, 1, 1), D(2019, 8, 31)),
        (3, "ENROLLMENT", D(2019, 12, 2), D(2019, 12, 30)), (4, "ENROLLMENT", D(2020, 1, 1), D(2020, 2, 6)),
    ]
    rows = school_reports.enrollment_retention_cohorts(
        spark.createDataFrame(intervals, "childid long, type string, start_date date, end_date date")).collect()
    assert sorted((r.cohort_month.month, r.months_since, r.children, r.enrolled, r.retention) for r in rows) == [
        (8, 0, 2, 2, 1.0), (8, 1, 2, 0, 0.0), (8, 2, 2, 1, 0.5), (8, 3, 2, 1, 0.5), (8, 4, 2, 1, 0.5), (12, 0, 1, 0, 0.0)]


def test_turnover_ignores_a_separation_followed_by_a_hire_on_the_same_day(spark):
    events = spark.createDataFrame([
        (1, "HIRE", T(2019, 1, 1)), (1, "Separation ", T(2019, 12, 31)), (1, "SEPARATION", T(2019, 12, 31)),
        (2, "HIRE", T(2019, 1, 1)), (2, "SEPARATION", T(2019, 3, 1)), (2, "HIRE", T(2019, 3, 1)),
        (3, "SEPARATION", T(2018, 5, 1)), (7, "SEPARATION", T(2019, 5, 1)),
    ], SOURCE_SCHEMAS["employee_event"])
    staff = spark.createDataFrame([(-1, -1, -1), (10, 1, 0), (20, 2, 0), (30, 3, 1)],
                                  "franchise_employee_sk long, fms_employee_id long, school_sk long")
    schools = spark.createDataFrame([(-1, -1), (0, 500), (1, 600)], "school_sk long, fms_school_id long")
    status = spark.createDataFrame([(0, "HIRE"), (1, "SEPARATION")], "employment_status_sk long, employment_status_desc string")
    clock = LoadClock()
    fact = facts.employment_fact_rows(events, staff, status, clock)
    rows = school_reports.staff_turnover_by_school_year(fact, facts.employment_intervals(events, clock), staff, schools, status).collect()
    assert sorted(map(tuple, rows)) == [(500, 2019, 2.0, 1, 0.5), (600, 2018, 0.0, 1, None)]


def test_days_are_made_after_the_rows_are_dealt(spark):
    events = spark.createDataFrame([(1, "HIRE", T(2019, 1, 1))], SOURCE_SCHEMAS["employee_event"])
    staff = spark.createDataFrame([(10, 1)], "franchise_employee_sk long, fms_employee_id long")
    status = spark.createDataFrame([(0, "HIRE")], "employment_status_sk long, employment_status_desc string")
    rows = facts.employment_fact_rows(events, staff, status, LoadClock(), by_month=True)
    lines = plan_of(rows).splitlines()
    expansion = next(i for i, line in enumerate(lines) if "Generate explode(sequence(first_day" in line)
    assert not any("Exchange" in line for line in lines[:expansion])
    assert any("Exchange hashpartitioning" in line for line in lines[expansion:])
    assert rows.filter(F.col("employment_status_date_sk").between(20190101, 20190131)).count() == 31


def test_failed_visits_are_followed_until_the_school_passes(spark):
    # Made-up visits and incidents. School 500 fails twice, passes, and fails again; school 600 never passes.
    visits = [(0, 1, 20190110, False), (0, 2, 20190110, False), (0, 1, 20190201, False), (0, 1, 20190301, True), (0, 1, 20190401, False),
              (1, 1, 20180101, True), (1, 1, 20190101, False), (2, 1, 20190101, True)]
    incidents = [(0, T(2019, 1, 10, 9)), (0, T(2019, 1, 11)), (0, T(2019, 1, 11)), (0, T(2019, 2, 1)), (0, T(2019, 2, 28, 23)), (0, T(2019, 3, 1)),
                 (0, T(2019, 3, 2)), (1, T(2018, 12, 31)), (1, T(2019, 5, 1)), (3, T(2019, 5, 1))]
    rows = school_reports.failed_visit_follow_up(
        spark.createDataFrame(visits, "school_sk long, site_visit_type_sk long, site_visit_date_sk long, pass_ind boolean"),
        spark.createDataFrame(incidents, "school_sk long, incident_date timestamp_ntz"),
        spark.createDataFrame([(0, 500), (1, 600), (2, 700), (3, 800)], "school_sk long, fms_school_id long"),
    )
    assert sorted(map(tuple, rows.collect())) == [
        (500, D(2019, 1, 10), D(2019, 3, 1), 50, 2, 4), (500, D(2019, 2, 1), D(2019, 3, 1), 28, 1, 1),
        (500, D(2019, 4, 1), None, None, 1, 0), (600, D(2019, 1, 1), None, None, 1, 1)]


def test_conversion_counts_only_enrollments_after_the_registration(spark):
    work = [
        (1, "REGISTRATION", D(2019, 1, 5)), (1, "registration ", D(2019, 3, 5)), (1, "ENROLLMENT", D(2019, 1, 1)), (1, "Enrollment", D(2019, 2, 4)),
        (2, "REGISTRATION", D(2019, 1, 31)), (2, "ENROLLMENT", D(2019, 1, 31)), (3, "REGISTRATION", D(2019, 1, 1)), (3, "ENROLLMENT", D(2018, 1, 1)),
        (4, "ENROLLMENT", D(2019, 1, 1)), (5, "REGISTRATION", D(2019, 2, 1)), (6, "REGISTRATION", D(2019, 2, 1)), (1, "ENROLLMENT", D(2019, 9, 9)),
        (7, "REGISTRATION", D(2019, 1, 1)), (7, "ENROLLMENT", D(2019, 4, 2)),
    ]
    # Child 1 has schools in two markets and two in one of them; child 6 has no row of its own; child 5 never enrolls.
    children = [(-1, 6, -1), (0, 1, 0), (1, 1, 1), (2, 1, 2), (3, 2, 0), (4, 3, 0), (5, 4, 0), (6, 5, 1), (7, 7, 0)]
    rows = school_reports.registration_conversion_by_market(
        spark.createDataFrame(work, "childid long, type string, dateofoccurrence date"),
        spark.createDataFrame(children, "child_sk long, fms_child_id long, school_sk long"),
        spark.createDataFrame([(-1, -1), (0, 0), (1, 1), (2, 1)], "school_sk long, school_market_sk long"),
        spark.createDataFrame([(-1, "DEFAULT"), (0, "East"), (1, "West")], "school_market_sk long, school_market_name string"),
    )
    assert sorted(map(tuple, rows.collect())) == [
        ("East", D(2019, 1, 1), 4, 3, 2, 2, 30.0), ("West", D(2019, 1, 1), 1, 1, 1, 1, 30.0), ("West", D(2019, 2, 1), 1, 0, 0, 0, None)]
