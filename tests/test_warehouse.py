"""A stored warehouse is opened on three days; loads keep to their own clock, sources and options."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from dimforge.plans import schemas
from dimforge.plans.facts import employment_intervals
from dimforge.plans.jobs import loaded
from dimforge.plans.warehouse import Load, LoadFailed, Warehouse
from dimforge.settings import LoadClock
from dimforge.sources.extracts import SOURCE_SCHEMAS, Extracts


def people(spark, scratch, *rows):
    return Extracts(spark, scratch, {"person": spark.createDataFrame([(*r, None) for r in rows], SOURCE_SCHEMAS["person"])})


def test_history_and_ledger_build_up_over_three_days(spark, scratch):
    days = [
        people(spark, scratch, (1, "Ann", "Lee"), (2, "Bo", "Fox")),
        people(spark, scratch, (1, "Ann", "Lowe"), (2, "Bo", "Fox")),
        people(spark, scratch, (1, "Ann", "Lowe"), (2, "Bo", "Fox"), (3, "Cy", "Orr")),
    ]
    results = []
    for i, extracts in enumerate(days):
        wh = Warehouse(spark, scratch, extracts, LoadClock.on(dt.date(2020, 2, 6 + i)))
        results.append(wh.run("dim_person"))
    assert [(r.batch, r.inserted, r.updated) for r in results] == [(0, 2, 0), (1, 0, 1), (2, 1, 0)]
    assert wh.table("dim_person").filter("person_sk >= 0").count() == 4
    assert sorted((r.batch_sk, r.status_code) for r in wh.ledger_frame().collect()) == [(-1, "S"), (0, "S"), (1, "S"), (2, "S")]


def test_clock_and_sources_of_one_run_do_not_stay(spark, scratch):
    first, other = people(spark, scratch, (1, "Ann", "Lee")), people(spark, scratch, (2, "Bo", "Fox"))
    wh = Warehouse(spark, scratch, first)
    wh.run("dim_person", clock=LoadClock.on(dt.date(2021, 1, 1)), extracts=other)
    assert wh.extracts is first and wh.clock == LoadClock()


def test_an_option_that_a_load_does_not_take_is_refused(spark, scratch):
    wh = Warehouse(spark, scratch, people(spark, scratch, (1, "Ann", "Lee")))
    with pytest.raises(TypeError, match="nullsafe"):
        wh.run("dim_person", nullsafe=True)
    assert wh.ledger.max_batch() == -1


def test_events_of_the_load_day_do_not_count_yet(spark):
    rows = [(1, "HIRE", dt.datetime(2019, 1, 1)), (1, "SEPARATION", dt.datetime(2020, 2, 6, 9))]
    events = spark.createDataFrame(rows, SOURCE_SCHEMAS["employee_event"])
    found = employment_intervals(events, LoadClock(dt.datetime(2020, 2, 6, 13))).collect()
    assert [(r.type, r.has_next) for r in found] == [("HIRE", False)]


def test_a_repeated_new_key_fails_the_load(spark, scratch):
    wh = Warehouse(spark, scratch, people(spark, scratch, (1, "Ann", "Lee")))
    wh.run("dim_person")

    def write_gap(ctx):
        rows = ctx.table("dim_person").filter("person_sk = 0").drop("person_sk")
        keyed = rows.withColumn("person_sk", F.explode(F.array(F.lit(1), F.lit(1), F.lit(3))))
        ctx.write(schemas.DIM_PERSON, keyed, fresh=F.lit(True))

    with pytest.raises(LoadFailed, match="duplicate key"):
        wh.run(Load("dim_person", "LOAD: DIM_PERSON", "dim_person", write_gap))
    assert wh.table("dim_person").count() == 2
    assert [r.status_code for r in wh.ledger_frame().orderBy("batch_sk").collect()] == ["S", "S", "F"]


def test_a_repeated_child_event_fails_the_enrollment_load(spark, scratch):
    event = (1, 7, "ENROLLMENT", dt.datetime(2019, 1, 1), 4)
    sources = {"child_event": [event, event], "program_transition": []}
    frames = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in sources.items()}
    with pytest.raises(LoadFailed, match="WORK: work_enroll_fact: duplicate key"):
        Warehouse(spark, scratch, Extracts(spark, scratch, frames)).run("enrollment_fact")


def test_a_daily_fact_has_few_files_for_each_month(spark, scratch):
    hires = [(i, "HIRE", dt.datetime(2019, 1, 1)) for i in range(50)]
    wh = Warehouse(spark, scratch, Extracts(spark, scratch, {
        "employee_event": spark.createDataFrame(hires, SOURCE_SCHEMAS["employee_event"]).repartition(8)}))

    def employees(ctx):
        row = ctx.table("dim_franchise_employee").drop("franchise_employee_sk", "fms_employee_id")
        ids = ctx.spark.range(50).select(F.col("id").alias("franchise_employee_sk"), F.col("id").alias("fms_employee_id"))
        ctx.write(schemas.DIM_FRANCHISE_EMPLOYEE, ids.join(F.broadcast(row)), fresh=F.lit(True))

    wh.run(Load("dim_franchise_employee", "LOAD: DIM_FRANCHISE_EMPLOYEE", "dim_franchise_employee", employees))
    wh.run("dim_employment_status")
    assert wh.run("franchise_employment_fact").inserted == 50 * 365
    fact = wh.table_with_partitions("franchise_employment_fact")
    files = fact.select("status_month", F.input_file_name().alias("file")).distinct().groupBy("status_month").count().collect()
    assert len(files) == 12 and max(r["count"] for r in files) <= 2


def test_a_report_runs_only_the_loads_it_needs(spark, data_dir):
    wh = loaded(spark, f"{data_dir}/sf0.001/", "incident_fact")
    assert wh.store.current().keys() == {"dim_school_market", "dim_school", "dim_incident_type", "incident_fact"}
