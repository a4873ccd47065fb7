"""Warehouse jobs over a folder of source extracts: loads, reruns, histories and reports.

Each job takes a Spark session and the folder holding the extracts and
returns a DataFrame. Jobs write their warehouse under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), one fresh subfolder per
warehouse. Reports share one warehouse per extracts folder within a Spark
application, in which only the loads that they need have run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.contracts import TableSpec, contract_violations
from dimforge.operators.dimensions import current_rows
from dimforge.plans import facts, reports, school_reports, schemas
from dimforge.plans.warehouse import DEPENDS_ON, LOAD_ORDER, LoadFailed, Warehouse, loads_needed, run_all
from dimforge.settings import LoadClock
from dimforge.sources.extracts import Extracts
from dimforge.sources.ledger import LEDGER_COLUMNS

LEDGER_SPEC_LENGTHS = {"batch_desc": 100, "status_code": 1, "message": 500}


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one warehouse under the session's checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/dimforge/{name}-{uuid.uuid4().hex[:12]}"


def new_warehouse(spark: SparkSession, sf_dir: str, name: str, clock: LoadClock = LoadClock()) -> Warehouse:
    return Warehouse(spark, scratch_root(spark, name), Extracts(spark, sf_dir), clock)


_FIRST_LOADS: dict[tuple[str, str], Warehouse] = {}
_PART_LOADS: dict[tuple[str, str], Warehouse] = {}


def first_load(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse after one full load of ``sf_dir`` (built once per application)."""
    key = (spark.sparkContext.applicationId, sf_dir)
    wh = _FIRST_LOADS.get(key)
    if wh is None:
        wh = new_warehouse(spark, sf_dir, "first-load")
        run_all(wh)
        _FIRST_LOADS[key] = wh
    return wh


def loaded(spark: SparkSession, sf_dir: str, *loads: str) -> Warehouse:
    """A warehouse in which at least ``loads`` and those they depend on have run (each once per application)."""
    key = (spark.sparkContext.applicationId, sf_dir)
    wh = _FIRST_LOADS.get(key) or _PART_LOADS.get(key)
    if wh is None:
        wh = _PART_LOADS[key] = new_warehouse(spark, sf_dir, "tables")
    missing = [name for name in loads_needed(list(loads)) if name not in wh.store.current()]
    if missing:
        run_all(wh, missing)
    return wh


def standalone_load(spark: SparkSession, sf_dir: str, load: str, **options) -> Warehouse:
    """Run ``load`` as batch 1 of a new warehouse that starts with the tables it looks keys up in."""
    base = loaded(spark, sf_dir, *DEPENDS_ON.get(load, ()))
    wh = base.fork(scratch_root(spark, load), without=(load,))
    wh.run(load, batch_sk=1, **options)
    return wh


def _table_after(spark: SparkSession, sf_dir: str, load: str, **options) -> DataFrame:
    return standalone_load(spark, sf_dir, load, **options).table(load)


# --------------------------------------------------------------------------- loads


def load_dim_school_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_school_market")


def load_dim_employment_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_employment_status")


def load_dim_enrollment_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_enrollment_status")


def load_dim_incident_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_incident_type")


def load_dim_site_visit_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_site_visit_type")


def load_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_date")


def load_dim_program(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_program")


def load_dim_person(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_person")


def load_dim_school(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_school")


def load_dim_child(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_child")


def load_dim_franchise_employee(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "dim_franchise_employee")


def load_enrollment_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "enrollment_fact")


def load_work_enroll(spark: SparkSession, sf_dir: str) -> DataFrame:
    return loaded(spark, sf_dir, "work_enroll_fact").table("work_enroll_fact")


def load_employment_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "franchise_employment_fact")


def load_site_visit_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "site_visit_fact")


def load_incident_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "incident_fact")


def employment_fact_no_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "franchise_employment_fact", overlap=False)


def enrollment_fact_no_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _table_after(spark, sf_dir, "enrollment_fact", overlap=False)


# --------------------------------------------------------------------------- whole-warehouse runs

_LEDGER_OUT = ["batch_sk", "batch_desc", "status_code", "row_insert_count", "row_update_count", "row_delete_count"]


def warehouse_initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build every dimension and fact in dependency order; returns the ledger."""
    wh = new_warehouse(spark, sf_dir, "initial")
    run_all(wh)
    _FIRST_LOADS.setdefault((spark.sparkContext.applicationId, sf_dir), wh)
    return wh.ledger_frame().select(*_LEDGER_OUT)


def warehouse_rerun_same_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole load twice on unchanged sources; returns the second run's ledger rows."""
    wh = new_warehouse(spark, sf_dir, "rerun")
    run_all(wh)
    first_max = wh.ledger.max_batch()
    run_all(wh)
    return wh.ledger_frame().filter(F.col("batch_sk") > first_max).select(*_LEDGER_OUT)


def recent_batches(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    ledger = first_load(spark, sf_dir).ledger
    return ledger.recent(n).select("batch_sk", "batch_desc", "status_code", "row_insert_count", "row_update_count",
                                   "row_delete_count", "message")


def target_contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every target table's key, required-value and length checks after a full load."""
    wh = first_load(spark, sf_dir)
    out = None
    for name, spec in schemas.SPECS.items():
        part = contract_violations(wh.table(name), spec)
        out = part if out is None else out.unionByName(part)
    ledger_spec = TableSpec("dim_batch_audit", wh.ledger_frame().schema, ("batch_sk",),
                            ("batch_sk", "batch_desc", "start_dt", "status_code"), LEDGER_SPEC_LENGTHS)
    return out.unionByName(contract_violations(wh.ledger_frame().select(*LEDGER_COLUMNS), ledger_spec))


def lookup_dimensions_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the five lookup loads twice; one row per lookup and run with its insert count."""
    lookups = ["dim_school_market", "dim_employment_status", "dim_enrollment_status", "dim_incident_type",
               "dim_site_visit_type"]
    rows = []
    for name in lookups:
        wh = new_warehouse(spark, sf_dir, name)
        for batch in (1, 2):
            res = wh.run(name, batch_sk=batch)
            rows.append((name, batch, res.inserted))
    return spark.createDataFrame(rows, "lookup_name string, batch_sk bigint, row_insert_count bigint")


# --------------------------------------------------------------------------- reports over loaded tables


def site_visit_pass_rate_by_school_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "site_visit_fact")
    return reports.site_visit_pass_rate_by_school_year(wh.table("site_visit_fact"), wh.table("dim_school"))


def incidents_by_type_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "incident_fact")
    return reports.incidents_by_type_month(wh.table("incident_fact"), wh.table("dim_incident_type"))


def incidents_by_market_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "incident_fact")
    return reports.incidents_by_market_year(wh.table("incident_fact"), wh.table("dim_school"),
                                            wh.table("dim_school_market"))


def dropped_fact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "dim_school", "dim_incident_type", "dim_site_visit_type", "dim_date")
    x = wh.extracts
    return reports.dropped_fact_rows(
        x.table("incidentbase"), x.table("subjectbase"), x.table("site_review"), x.table("visit_form"),
        wh.table("dim_school"), wh.table("dim_incident_type"), wh.table("dim_site_visit_type"), wh.table("dim_date"),
        wh.clock,
    )


def text_key_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    x = Extracts(spark, sf_dir)
    return reports.text_key_variants(x.table("school"), x.table("employee_event"), x.table("child_event"),
                                     x.table("subjectbase"))


def school_number_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    x = Extracts(spark, sf_dir)
    return reports.school_number_resolution(x.table("school"), x.table("incidentbase"), x.table("site_review"))


def employee_headcount_by_school_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "franchise_employment_fact")
    return reports.employee_headcount_by_school_month(
        wh.table("franchise_employment_fact"), wh.table("dim_franchise_employee"), wh.table("dim_employment_status")
    )


def enrollment_days_by_program(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "enrollment_fact", "dim_program")
    return reports.enrollment_days_by_program(wh.table("enrollment_fact"), wh.table("dim_program"),
                                              wh.table("dim_enrollment_status"))


def incident_fact_grain_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "dim_school", "dim_incident_type")
    rows = facts.incident_rows(wh.extracts.table("incidentbase"), wh.extracts.table("subjectbase"),
                               wh.table("dim_school"), wh.table("dim_incident_type"), wh.clock)
    return reports.grain_report(rows, ["school_sk", "incident_type_sk", "incident_date"])


def site_visit_fact_grain_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "dim_school", "dim_site_visit_type")
    rows = facts.site_visit_rows(wh.extracts.table("site_review"), wh.extracts.table("visit_form"),
                                 wh.table("dim_school"), wh.table("dim_site_visit_type"), wh.clock)
    return reports.grain_report(rows, ["school_sk", "site_visit_type_sk", "site_visit_date_sk"])


def latest_school_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    from dimforge.plans.dimensions import latest_capacity

    return latest_capacity(Extracts(spark, sf_dir).table("school_statistic"))


def first_program_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.first_program_transitions(Extracts(spark, sf_dir).table("program_transition"))


def employment_status_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    iv = facts.employment_intervals(Extracts(spark, sf_dir).table("employee_event"), LoadClock())
    return iv.select("employeeid", "seq", "type", "start_ts", "end_ts")


def enrollment_status_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = load_work_enroll(spark, sf_dir)
    iv = facts.enrollment_intervals(work, LoadClock())
    return iv.select("childid", "row_rank", "type", "newprimaryprogram", "start_date", "end_date")


def school_capacity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every capacity that each school has had, with the days it held."""
    wh = loaded(spark, sf_dir, "dim_school")
    return school_reports.school_capacity_history(wh.table("dim_school"), wh.extracts.table("school_statistic"))


def incident_rate_by_school_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether larger schools have more incidents for each place."""
    wh = loaded(spark, sf_dir, "incident_fact")
    return school_reports.incident_rate_by_school_size(wh.table("incident_fact"), wh.table("dim_school"),
                                                       school_capacity_history(spark, sf_dir), wh.clock)


def school_month_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line for each school and month of 2019, from all four facts."""
    wh = loaded(spark, sf_dir, "enrollment_fact", "franchise_employment_fact", "incident_fact", "site_visit_fact")
    tables = ("enrollment_fact", "franchise_employment_fact", "incident_fact", "site_visit_fact", "dim_school", "dim_child",
              "dim_franchise_employee", "dim_enrollment_status", "dim_employment_status")
    return school_reports.school_month_scorecard(*map(wh.table, tables), school_capacity_history(spark, sf_dir))


def failed_visit_follow_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What followed each failed quality visit until the school passed again."""
    wh = loaded(spark, sf_dir, "site_visit_fact", "incident_fact")
    return school_reports.failed_visit_follow_up(*map(wh.table, ("site_visit_fact", "incident_fact", "dim_school")))


def registration_conversion_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many registered children enroll, and how soon, in each market."""
    wh = loaded(spark, sf_dir, "work_enroll_fact", "dim_child")
    tables = ("work_enroll_fact", "dim_child", "dim_school", "dim_school_market")
    return school_reports.registration_conversion_by_market(*map(wh.table, tables))


def enrollment_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long children stay, by the month in which they first enrolled."""
    return school_reports.enrollment_retention_cohorts(facts.enrollment_intervals(load_work_enroll(spark, sf_dir), LoadClock()))


def staff_turnover_by_school_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many employees leave each school in a year, against how many work there."""
    wh = loaded(spark, sf_dir, "franchise_employment_fact")
    intervals = facts.employment_intervals(wh.extracts.table("employee_event"), wh.clock, numbered=False)
    return school_reports.staff_turnover_by_school_year(
        wh.table("franchise_employment_fact"), intervals, wh.table("dim_franchise_employee"), wh.table("dim_school"),
        wh.table("dim_employment_status"),
    )


def calendar_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.calendar_of_events(Extracts(spark, sf_dir).table("child_event"))


def daily_employment_status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "franchise_employment_fact")
    return reports.daily_employment_status_counts(wh.table("franchise_employment_fact"),
                                                  wh.table("dim_employment_status"))


def daily_enrollment_status_counts_by_school(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.daily_enrollment_status_counts_by_school(loaded(spark, sf_dir, "enrollment_fact").table("enrollment_fact"))


def monthly_enrolled_child_days_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "enrollment_fact")
    return reports.monthly_enrolled_child_days_by_market(wh.table("enrollment_fact"), wh.table("dim_enrollment_status"),
                                                         wh.table("dim_school"), wh.table("dim_school_market"))


def school_capacity_utilization_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = loaded(spark, sf_dir, "enrollment_fact")
    return reports.school_capacity_utilization_daily(wh.table("enrollment_fact"), wh.table("dim_enrollment_status"),
                                                     wh.table("dim_school"))


def employee_status_on_date(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    wh = loaded(spark, sf_dir, "franchise_employment_fact")
    return reports.employee_status_on_date(wh.table_with_partitions("franchise_employment_fact"),
                                           wh.table("dim_franchise_employee"),
                                           wh.table("dim_employment_status"), day)


def child_status_on_date(spark: SparkSession, sf_dir: str, day: dt.date = dt.date(2019, 10, 15)) -> DataFrame:
    wh = loaded(spark, sf_dir, "enrollment_fact")
    return reports.child_status_on_date(wh.table_with_partitions("enrollment_fact"), wh.table("dim_child"),
                                        wh.table("dim_enrollment_status"), day)


def dim_person_cur(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_rows(load_dim_person(spark, sf_dir))


def daily_employment_counts_entry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees per status and day of 2018-2019, computed straight from the event log.

    The flagship question of the warehouse, answered without a stored fact:
    events to intervals to days, then distinct employees per day and status.
    """
    x = Extracts(spark, sf_dir)
    wh_dims = loaded(spark, sf_dir, "dim_franchise_employee", "dim_employment_status")
    rows = facts.employment_fact_rows(x.table("employee_event"), wh_dims.table("dim_franchise_employee"),
                                      wh_dims.table("dim_employment_status"), LoadClock())
    return reports.daily_employment_status_counts(rows, wh_dims.table("dim_employment_status"))


__all__ = [name for name in dir() if not name.startswith("_")] + ["LoadFailed", "LOAD_ORDER", "loads_needed"]
