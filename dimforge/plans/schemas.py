"""Contracts of the warehouse's target tables, with their unknown members."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dimforge.operators.contracts import TableSpec
from dimforge.settings import HIGH_DATE, LOW_DATE

_l, _s, _d, _ts, _b = LongType(), StringType(), DateType(), TimestampNTZType(), BooleanType()


def _lineage(validity=_d) -> list[tuple[str, object]]:
    return [
        ("row_effective_date", validity),
        ("row_expiration_date", validity),
        ("last_update_user", _s),
        ("src_system_code", _s),
        ("insert_batch_sk", _l),
        ("update_batch_sk", _l),
    ]


LINEAGE_NAMES = tuple(n for n, _ in _lineage())


def _struct(cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


def _lengths(system: int = 10, **extra: int) -> dict[str, int]:
    return {"last_update_user": 25, "src_system_code": system, **extra}


SPECS: dict[str, TableSpec] = {}


def _spec(name, cols, key, required=(), lengths=None, sk=None, **kw) -> TableSpec:
    if sk is not None:
        # Surrogate keys are assigned densely above the previous maximum, so a
        # load only has to check the keys it adds, not the whole table.
        kw.setdefault("unique_by_construction", True)
    spec = TableSpec(name, _struct(cols), tuple(key), tuple(required), lengths or {}, sk, **kw)
    SPECS[name] = spec
    return spec


DIM_PERSON = _spec(
    "dim_person",
    [("person_sk", _l), ("fms_person_id", _l), ("first_name", _s), ("last_name", _s), ("date_of_birth", _ts), *_lineage()],
    ["person_sk"],
    ["person_sk", "fms_person_id", *LINEAGE_NAMES],
    _lengths(first_name=100, last_name=100),
    sk="person_sk",
)
DIM_SCHOOL = _spec(
    "dim_school",
    [
        ("school_sk", _l), ("school_number", IntegerType()), ("school_name", _s), ("fms_school_id", _l),
        ("school_market_sk", _l), ("opening_date", _d), ("capacity", DecimalType(6, 2)), ("state_code", _s),
        ("zip_code", _s), *_lineage(_ts),
    ],
    ["school_sk"],
    ["school_sk", "school_number", "school_name", "fms_school_id", "school_market_sk", "capacity", "state_code",
     "zip_code", *LINEAGE_NAMES],
    _lengths(school_name=50, state_code=2, zip_code=5),
    sk="school_sk",
)
DIM_CHILD = _spec(
    "dim_child",
    [("child_sk", _l), ("person_sk", _l), ("school_sk", _l), ("fms_child_id", _l), ("drop_in_ind", _b), *_lineage()],
    ["child_sk"],
    ["child_sk"],
    _lengths(),
    sk="child_sk",
)
DIM_FRANCHISE_EMPLOYEE = _spec(
    "dim_franchise_employee",
    [("franchise_employee_sk", _l), ("person_sk", _l), ("school_sk", _l), ("fms_employee_id", _l), ("job_title", _s),
     *_lineage()],
    ["franchise_employee_sk"],
    ["franchise_employee_sk", "person_sk", "school_sk", "fms_employee_id", *LINEAGE_NAMES],
    _lengths(job_title=100),
    sk="franchise_employee_sk",
)
DIM_SCHOOL_MARKET = _spec(
    "dim_school_market",
    [("school_market_sk", _l), ("school_market_name", _s), *_lineage(_ts)],
    ["school_market_sk"],
    ["school_market_sk", "update_batch_sk"],
    _lengths(school_market_name=100),
    sk="school_market_sk",
)
DIM_EMPLOYMENT_STATUS = _spec(
    "dim_employment_status",
    [("employment_status_sk", _l), ("employment_status_desc", _s), *_lineage()],
    ["employment_status_sk"],
    ["employment_status_sk", "employment_status_desc", *LINEAGE_NAMES],
    _lengths(15, employment_status_desc=50),
    sk="employment_status_sk",
)
DIM_ENROLLMENT_STATUS = _spec(
    "dim_enrollment_status",
    [("enrollment_status_sk", _l), ("enrollment_status_desc", _s), *_lineage()],
    ["enrollment_status_sk", "src_system_code"],
    ["enrollment_status_sk", "enrollment_status_desc", *LINEAGE_NAMES],
    _lengths(15, enrollment_status_desc=50),
    sk="enrollment_status_sk",
)
DIM_INCIDENT_TYPE = _spec(
    "dim_incident_type",
    [("incident_type_sk", _l), ("incident_type_desc", _s), ("incident_type_subtype_desc", _s), *_lineage()],
    ["incident_type_sk"],
    ["incident_type_sk", "incident_type_desc", *LINEAGE_NAMES],
    _lengths(incident_type_desc=100, incident_type_subtype_desc=25),
    sk="incident_type_sk",
)
DIM_SITE_VISIT_TYPE = _spec(
    "dim_site_visit_type",
    [("site_visit_type_sk", _l), ("site_visit_type_name", _s), *_lineage()],
    ["site_visit_type_sk"],
    ["site_visit_type_sk"],
    _lengths(15, site_visit_type_name=50),
    sk="site_visit_type_sk",
)
DIM_PROGRAM = _spec(
    "dim_program",
    [("program_sk", _l), ("program_name", _s), *_lineage()],
    ["program_sk"],
    ["program_sk"],
    _lengths(15, program_name=50),
    sk="program_sk",
)
DIM_DATE = _spec(
    "dim_date",
    [
        ("date_sk", _l), ("date_value", _d), ("day_of_week", ByteType()), ("day_name", _s), ("day_name_abrev", _s),
        ("day_of_month", ByteType()), ("day_of_month_suffix", _s), ("day_of_year", ShortType()),
        ("week_of_month", ByteType()), ("week_of_year", ByteType()), ("month_of_year", ByteType()),
        ("month_name", _s), ("month_name_abrev", _s), ("quarter_of_year", ByteType()), ("year", ShortType()),
        ("weekday_ind", _b), ("holiday_ind", _b), *_lineage(),
    ],
    ["date_sk"],
    [
        "date_sk", "date_value", "day_of_week", "day_name", "day_name_abrev", "day_of_month", "day_of_month_suffix",
        "day_of_year", "week_of_month", "week_of_year", "month_of_year", "month_name", "month_name_abrev",
        "quarter_of_year", "year", "weekday_ind", "holiday_ind", *LINEAGE_NAMES,
    ],
    _lengths(day_name=15, day_name_abrev=3, day_of_month_suffix=2, month_name=15, month_name_abrev=3),
    sk="date_sk",
)
WORK_ENROLL_FACT = _spec(
    "work_enroll_fact",
    [("childid", _l), ("type", _s), ("dateofoccurrence", _d), ("newprimaryprogram", IntegerType()), ("id", _l),
     ("row_rank", IntegerType())],
    ["childid", "type", "dateofoccurrence", "newprimaryprogram", "id"],
    ["childid", "type", "dateofoccurrence", "newprimaryprogram"],
    {"type": 25},
)
ENROLLMENT_FACT = _spec(
    "enrollment_fact",
    [("school_sk", _l), ("child_sk", _l), ("program_sk", _l), ("enrollment_status_date_sk", _l),
     ("enrollment_status_sk", _l), *_lineage()],
    ["school_sk", "child_sk", "program_sk", "enrollment_status_date_sk", "enrollment_status_sk"],
    ["school_sk", "child_sk", "program_sk", "enrollment_status_date_sk", "enrollment_status_sk", *LINEAGE_NAMES],
    _lengths(),
    unique_by_construction=True,
    partition_by=("status_month",),
    month_of="enrollment_status_date_sk",
)
FRANCHISE_EMPLOYMENT_FACT = _spec(
    "franchise_employment_fact",
    [("franchise_employee_sk", _l), ("employment_status_sk", _l), ("employment_status_date_sk", _l)],
    ["franchise_employee_sk", "employment_status_sk", "employment_status_date_sk"],
    ["franchise_employee_sk", "employment_status_sk", "employment_status_date_sk"],
    {},
    unique_by_construction=True,
    partition_by=("status_month",),
    month_of="employment_status_date_sk",
    order=("franchise_employee_sk", "employment_status_date_sk", "employment_status_sk"),
)
SITE_VISIT_FACT = _spec(
    "site_visit_fact",
    [("school_sk", _l), ("site_visit_type_sk", _l), ("site_visit_date_sk", _l), ("pass_ind", _b),
     ("score_value", DecimalType(10, 4))],
    ["school_sk", "site_visit_type_sk", "site_visit_date_sk"],
    ["school_sk", "site_visit_type_sk", "site_visit_date_sk", "pass_ind"],
    {},
    partition_by=("visit_month",),
    month_of="site_visit_date_sk",
    n_months=50,
)
INCIDENT_FACT = _spec(
    "incident_fact",
    [("school_sk", _l), ("incident_type_sk", _l), ("incident_date", _ts), ("incident_desc", _s)],
    ["school_sk", "incident_type_sk", "incident_date"],
    ["school_sk", "incident_type_sk", "incident_date"],
    {},
    partition_by=("incident_month",),
    month_of="incident_date",
    n_months=170,
)


#: Name of the unknown person, which also replaces that of an erased one.
UNKNOWN_PERSON = "DEFAULT PERSON"


def _default_lineage(validity_type=dt.date) -> dict:
    low, high = LOW_DATE, HIGH_DATE
    if validity_type is dt.datetime:
        low, high = dt.datetime.combine(low, dt.time()), dt.datetime.combine(high, dt.time())
    return dict(
        row_effective_date=low, row_expiration_date=high, src_system_code="", insert_batch_sk=-1, update_batch_sk=-1
    )


def unknown_members(user: str) -> dict[str, dict]:
    """The SK = -1 row each dimension is created with, by table.

    Keys and batch columns are -1, validity runs from the low to the high
    date, the system code is empty and labels start with DEFAULT. The
    calendar's is dated 1899-12-31 with zeros and empty strings.
    """
    lin = {**_default_lineage(), "last_update_user": user}
    lin_ts = {**_default_lineage(dt.datetime), "last_update_user": user}
    return {
        "dim_person": dict(person_sk=-1, fms_person_id=-1, first_name=UNKNOWN_PERSON, last_name=UNKNOWN_PERSON,
                           date_of_birth=None, **lin),
        "dim_school": dict(school_sk=-1, school_number=-1, school_name="DEFAULT_SCHOOL", fms_school_id=-1,
                           school_market_sk=-1, opening_date=None, capacity=Decimal("0.00"), state_code="",
                           zip_code="", **lin_ts),
        "dim_child": dict(child_sk=-1, person_sk=-1, school_sk=-1, fms_child_id=-1, drop_in_ind=False, **lin),
        "dim_franchise_employee": dict(franchise_employee_sk=-1, person_sk=-1, school_sk=-1, fms_employee_id=-1,
                                       job_title="DEFAULT FRANCHISE EMPLOYEE", **lin),
        "dim_school_market": dict(school_market_sk=-1, school_market_name="DEFAULT SCHOOL MARKET", **lin_ts),
        "dim_employment_status": dict(employment_status_sk=-1, employment_status_desc="DEFAULT EMPLOYMENT STATUS",
                                      **lin),
        "dim_enrollment_status": dict(enrollment_status_sk=-1, enrollment_status_desc="DEFAULT ENROLLMENT STATUS",
                                      **lin),
        "dim_incident_type": dict(incident_type_sk=-1, incident_type_desc="DEFAULT INCIDENT TYPE",
                                  incident_type_subtype_desc="DEFAULT", **lin),
        "dim_site_visit_type": dict(site_visit_type_sk=-1, site_visit_type_name="DEFAULT SITE VISIT TYPE", **lin),
        "dim_program": dict(program_sk=-1, program_name="DEFAULT PROGRAM", **lin),
        "dim_date": dict(date_sk=-1, date_value=dt.date(1899, 12, 31), day_of_week=0, day_name="", day_name_abrev="",
                         day_of_month=0, day_of_month_suffix="", day_of_year=0, week_of_month=0, week_of_year=0,
                         month_of_year=0, month_name="", month_name_abrev="", quarter_of_year=0, year=0,
                         weekday_ind=False, holiday_ind=False, **lin),
    }


FACT_TABLES = ("work_enroll_fact", "enrollment_fact", "franchise_employment_fact", "site_visit_fact", "incident_fact")
