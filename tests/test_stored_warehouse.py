"""One stored warehouse over several days: counts, files that stay, staging that goes, refused rows and views."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from dimforge.plans.warehouse import LoadFailed, Warehouse, run_all
from dimforge.settings import LoadClock
from dimforge.sources.extracts import SOURCE_SCHEMAS, Extracts
from dimforge.sources.ledger import Ledger

T = dt.datetime
# Made-up schools, people, events, cases and reviews for the test.
ROWS = {
    "school": [(5, "101", "North", "Metro", None, "GA", "30000", False), (6, " 102", "South", None, None, "GA", "30001", False)],
    "school_statistic": [],
    "person": [(1, "Ann", "Lee", None), (2, "Bo", "Fox", None), (3, "Cy", "Orr", None)],
    "employee": [(1, 5, "Teacher"), (2, 5, "Cook")],
    "child": [(3, 5, False)],
    "employee_event": [(1, "HIRE", T(2019, 12, 30)), (2, "HIRE", T(2019, 11, 30)), (2, "SEPARATION", T(2019, 12, 1))],
    "child_event": [(1, 3, "ENROLLMENT", T(2019, 12, 31), 4)],
    "program_transition": [],
    "subjectbase": [("S", "Billing")],
    "incidentbase": [("A", "101", "S", T(2019, 5, 1, 8), "x"), ("B", "101", "S", T(2019, 6, 1, 8), "y")],
    "visit_form": [(1, "Visit")],
    "site_review": [(1, 1, "101", T(2019, 5, 2), "Passed", Decimal(90), True)],
}


def extracts(spark, scratch, **changed):
    frames = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in (ROWS | changed).items()}
    return Extracts(spark, scratch, frames)


def files_of(wh, table, month):
    return sorted(path for path in wh.table(table).inputFiles() if f"month={month}/" in path)


def test_three_days_of_loads(spark, scratch):
    later = [r for r in ROWS["person"] if r[0] != 2]
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(checkpoints))
    for i, people in enumerate((ROWS["person"], later, later)):
        wh = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch, person=people), LoadClock.on(dt.date(2020, 2, 5 + i)))
        run_all(wh, versions="current")
    assert set(os.listdir(checkpoints)) == before
    report = {r.batch_sk: r for r in wh.load_report().collect()}
    assert sorted(report) == list(range(-1, 45)) and {r.status_code for r in report.values()} == {"S"}
    counts = lambda day, load: tuple(report[15 * day + load])[5:8] + (report[15 * day + load].table_rows,)
    # (inserted, updated, deleted, rows afterwards) of person, school, staff and the four facts.
    assert [counts(0, load) for load in (7, 8, 10, 11, 12, 13, 14)] == [
        (3, 0, 0, 4), (1, 0, 0, 2), (2, 0, 0, 3), (1, 0, 0, 1), (2 + 2 + 1, 0, 0, 5), (1, 0, 0, 1), (2, 0, 0, 2)]
    # Bo has left: the person's row expires on every run, and the cook's with it, whose days are no longer found.
    assert [counts(1, load) for load in (7, 8, 10, 11, 12, 13, 14)] == [
        (0, 0, 1, 4), (0, 0, 0, 2), (0, 0, 1, 3), (1, 0, 0, 1), (2, 0, 5, 2), (1, 0, 1, 1), (2, 0, 2, 2)]
    assert [counts(2, load) for load in (7, 10, 12)] == [(0, 0, 1, 4), (0, 0, 1, 3), (2, 0, 2, 2)]
    # A load's time is its own: none starts before it is run, so no more are open at once than run at once.
    times = sorted((r.start_dt, r.end_dt) for r in report.values() if r.batch_sk >= 30)
    assert max(sum(a <= start < b for a, b in times) for start, _ in times) <= 4


def test_a_refresh_leaves_unchanged_months_alone(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch))
    run_all(wh)
    may, june = files_of(wh, "incident_fact", 201905), files_of(wh, "incident_fact", 201906)
    late = ROWS["incidentbase"] + [("C", "101", "S", T(2019, 6, 2), "late"), ("D", "101", "S", T(2019, 7, 2), "new")]
    result = wh.run("incident_fact", extracts=extracts(spark, scratch, incidentbase=late), changed_only=True)
    assert (result.inserted, result.deleted) == (3, 1)
    assert files_of(wh, "incident_fact", 201905) == may and files_of(wh, "incident_fact", 201906) != june
    assert wh.table("incident_fact").count() == 4
    reopened = Warehouse(spark, f"{scratch}/wh", wh.extracts)
    assert sorted(reopened.table("incident_fact").collect()) == sorted(wh.table("incident_fact").collect())
    # A month that lost all its rows goes, and nothing is written for the others.
    result = wh.run("incident_fact", extracts=extracts(spark, scratch, incidentbase=late[:3]), changed_only=True)
    assert (result.inserted, result.deleted, wh.table("incident_fact").count()) == (0, 1, 3)
    assert files_of(wh, "incident_fact", 201905) == may


def test_old_versions_can_be_dropped_but_not_the_parts_in_use(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch))
    for _ in range(2):
        wh.run("dim_person")
    assert [path.rsplit("/", 2)[1:] for path in wh.store.drop_superseded()] == [["dim_person", "batch=0"]]
    assert wh.table("dim_person").count() == 4 and os.listdir(f"{scratch}/wh/dim_person") == ["batch=1"]


def test_sessions_that_open_batches_at_once_get_different_numbers(spark, scratch):
    ledgers = [Ledger(spark, f"{scratch}/ledger") for _ in range(3)]
    assert [ledger.open("LOAD: X") for ledger in ledgers] == [0, 1, 2]
    assert ledgers[0].reserve(2) == [3, 4] and ledgers[1].open("LOAD: Y") == 5


def test_the_whole_error_is_kept_beside_the_message(spark, scratch):
    wh = Warehouse(spark, scratch, extracts(spark, scratch, person=[(1, "A" * 150, "Lee", None)]))
    with pytest.raises(LoadFailed):
        wh.run("dim_person")
    (error,) = wh.ledger.errors().collect()
    assert error.batch_sk == 0 and error.error_text.startswith("INSERT: dim_person: 1 rows with over-long text")
    assert not os.path.exists(f"{scratch}/dim_person/batch=0")


def test_refused_school_numbers_are_stored_and_too_many_fail_the_load(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch))
    run_all(wh, ["dim_school_market", "dim_school", "dim_incident_type", "incident_fact"])
    cases = [(str(i), "101", "S", T(2019, 1, 1, 0, i % 60, i // 60), "") for i in range(97)]
    junk = [("J1", "101#", "S", T(2019, 1, 1), ""), ("J2", "99999999999", "S", T(2019, 1, 1), ""), ("J3", "1.0", "S", T(2005, 1, 1), ""),
            ("N", None, "S", T(2019, 1, 1), ""), ("Z", " ", "S", T(2019, 1, 1), ""), ("U", "+7 ", "S", T(2019, 1, 1), "")]
    some = extracts(spark, scratch, incidentbase=cases + junk)
    assert wh.run("incident_fact", extracts=some).inserted == 97
    assert sorted(map(tuple, wh.refused_rows().select("source_id", "raw_number", "over_limit").collect())) == [
        ("J1", "101#", False), ("J2", "99999999999", False)]
    with pytest.raises(LoadFailed, match="incidentbase: 2 of 102 rows"):
        wh.run("incident_fact", extracts=some, refused_limit=0.01)
    assert wh.refused_rows().filter("over_limit").count() == 2
    assert wh.table("incident_fact").count() == 97


def test_current_views_follow_each_load(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch))
    wh.create_views()
    seen = []
    for people in (ROWS["person"], ROWS["person"][:1]):
        wh.run("dim_person", extracts=extracts(spark, scratch, person=people), clock=LoadClock.on(dt.date(2020, 2, 5)))
        seen.append(spark.sql("SELECT count(*) FROM dim_person_cur WHERE person_sk >= 0").first()[0])
    assert seen == [3, 1]


def test_an_erased_person_is_in_no_file_and_does_not_return(spark, scratch):
    # Made-up people: Ann Lee is renamed before she asks to be erased, and the source keeps her names.
    renamed = [(1, "Ann", "Moss", T(1990, 1, 1)), *ROWS["person"][1:]]
    wh, plain = (Warehouse(spark, f"{scratch}/{name}", extracts(spark, scratch)) for name in ("wh", "plain"))
    for people in (ROWS["person"], renamed):
        for one in (wh, plain):
            one.run("dim_person", extracts=extracts(spark, scratch, person=people))
    assert wh.erase_persons(spark.createDataFrame([(1,), (1,), (99,)], "fms_person_id long")) == []
    reopened = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch, person=renamed))
    fork = reopened.fork(f"{scratch}/fork")
    results = [one.run("dim_person", extracts=reopened.extracts) for one in (plain, reopened, fork)]
    assert [(r.inserted, r.updated, r.deleted) for r in results] == [(0, 0, 0)] * 3
    names = ("first_name", "last_name", "date_of_birth")
    expected = [r.asDict() for r in plain.table("dim_person").orderBy("person_sk").collect()]
    for row in expected:
        if row["fms_person_id"] == 1:
            row.update(dict(zip(names, ("DEFAULT PERSON", "DEFAULT PERSON", None))))
    assert [r.asDict() for r in reopened.table("dim_person").orderBy("person_sk").collect()] == expected
    assert sum(r["fms_person_id"] == 1 for r in expected) == 2
    assert {r.batch_sk: r.table_rows for r in reopened.load_report().collect()} == {-1: None, 0: 4, 1: 5, 2: 5}
    for folder in ("wh", "fork"):
        stored = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/{folder}/dim_person")
        assert stored.filter("first_name = 'Ann' or last_name in ('Lee', 'Moss') or date_of_birth is not null").count() == 0
    # A later run may not remove what this one wrote, so it names the folders.
    later = Warehouse(spark, f"{scratch}/wh", extracts(spark, scratch))
    left = later.erase_persons(spark.createDataFrame([(2,)], "fms_person_id long"))
    assert left and all(os.path.exists(path) for path in left) and later.table("dim_person").filter("first_name = 'Bo'").count() == 0
