"""Staging and new-member plans of the warehouse's dimensions, as pure DataFrame functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.calendar import calendar_columns
from dimforge.functions.text import school_number_value, text_key
from dimforge.operators.dimensions import append_new_members, literal_rows, stamp_lineage
from dimforge.operators.scd2 import Scd2Spec
from dimforge.operators.sequence import latest_per_key
from dimforge.plans import schemas
from dimforge.settings import LoadClock

CALENDAR_START = dt.date(1900, 1, 1)
CALENDAR_END_EXCLUSIVE = dt.date(2099, 12, 31)

# The programs of the operations system: (program code, name). The code is
# the program's surrogate key; code 7 is not used. Names are kept exactly as
# the source system spells them.
PROGRAMS = (
    (0, "NONE"),
    (1, "Infants"),
    (2, "First Stemps"),
    (3, "Pre Toddlers"),
    (4, "Toddlers"),
    (5, "Get Set"),
    (6, "Pre School"),
    (8, "Pre Kindergarten"),
    (9, "Kindergarten"),
    (10, "Kindergarten Enrichment"),
    (11, "Before & After School"),
    (12, "Before School"),
    (13, "After School"),
    (14, "Summer Program"),
    (15, "Toddleroo"),
    (16, "Pre School Prep"),
    (17, "State Pre K"),
    (18, "Junior Kindergarten"),
    (19, "First Grade"),
)

PERSON = Scd2Spec(
    sk="person_sk",
    nk="fms_person_id",
    tracked=("first_name", "last_name", "date_of_birth"),
    text_tracked=("first_name", "last_name"),
)
SCHOOL = Scd2Spec(
    sk="school_sk",
    nk="fms_school_id",
    tracked=("school_number", "school_name", "school_market_sk", "opening_date", "capacity", "state_code", "zip_code"),
    text_tracked=("school_name", "state_code", "zip_code"),
    validity_type="timestamp_ntz",
)
CHILD = Scd2Spec(sk="child_sk", nk="fms_child_id", tracked=("person_sk", "school_sk", "drop_in_ind"))
FRANCHISE_EMPLOYEE = Scd2Spec(
    sk="franchise_employee_sk",
    nk="fms_employee_id",
    tracked=("person_sk", "school_sk", "job_title"),
    text_tracked=("job_title",),
)


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end_exclusive: dt.date = CALENDAR_END_EXCLUSIVE,
             partitions: int | None = None) -> DataFrame:
    """One row per day in [start, end_exclusive) with every calendar attribute, as one plan."""
    n = (end_exclusive - start).days
    days = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return days.select(*[c.alias(k) for k, c in calendar_columns(d).items()])


def program_rows(spark: SparkSession, clock: LoadClock, batch: int) -> DataFrame:
    rows = [dict(program_sk=k, program_name=name) for k, name in PROGRAMS]
    base = literal_rows(spark, rows, schemas.DIM_PROGRAM.schema[:2])
    return stamp_lineage(base, user=clock.user, system="FMS", batch=batch)


def market_members(dim: DataFrame, school: DataFrame) -> DataFrame:
    labels = school.filter(F.col("istestschool") == F.lit(False)).select("regionnumber")
    return append_new_members(
        dim, labels, sk="school_market_sk", label_col="school_market_name", source_col="regionnumber"
    )


def employment_status_members(dim: DataFrame, events: DataFrame) -> DataFrame:
    return append_new_members(
        dim, events.select("type"), sk="employment_status_sk", label_col="employment_status_desc", source_col="type"
    )


def enrollment_status_members(dim: DataFrame, events: DataFrame) -> DataFrame:
    return append_new_members(
        dim, events.select("type"), sk="enrollment_status_sk", label_col="enrollment_status_desc", source_col="type",
        order="desc",
    )


def incident_type_members(dim: DataFrame, subjects: DataFrame) -> DataFrame:
    new = append_new_members(
        dim, subjects.select("title"), sk="incident_type_sk", label_col="incident_type_desc", source_col="title"
    )
    return new.withColumn("incident_type_subtype_desc", F.lit(None).cast("string"))


def site_visit_type_members(dim: DataFrame, forms: DataFrame) -> DataFrame:
    return append_new_members(
        dim, forms.select("form_id", "form_name"), sk="site_visit_type_sk", label_col="site_visit_type_name",
        source_col="form_name", distinct=False, order_by="form_id",
    ).drop("form_id")


def stage_person(person: DataFrame) -> DataFrame:
    """Person snapshot in dimension form; the birth date is cut to midnight."""
    return person.select(
        F.col("id").alias("fms_person_id"),
        F.col("givenname").alias("first_name"),
        F.col("familyname").alias("last_name"),
        F.to_date("birthdate").cast("timestamp_ntz").alias("date_of_birth"),
    )


def without_erased(people: DataFrame, erased: DataFrame) -> DataFrame:
    """``people``, in dimension form, with the unknown member's name and no birth date where ``erased`` names their id.

    Staged and stored rows of an erased person look alike, so a load never sees a change in them.
    """
    gone = erased.select("fms_person_id", F.lit(True).alias("_erased")).distinct()
    blank = {"first_name": F.lit(schemas.UNKNOWN_PERSON), "last_name": F.lit(schemas.UNKNOWN_PERSON), "date_of_birth": F.lit(None)}
    marked = people.join(gone, "fms_person_id", "left")
    return marked.select(*[F.when(F.col("_erased"), blank[c]).otherwise(F.col(c)).alias(c) if c in blank else c for c in people.columns])


def latest_capacity(statistics: DataFrame) -> DataFrame:
    """Each school's newest calculation; ties on the timestamp take the larger value, NULL lowest."""
    s = statistics.select("schoolid", "calculationdate", "ftecapacity")
    return latest_per_key(s, ["schoolid"], ["calculationdate", "ftecapacity"])


def real_schools(school: DataFrame) -> DataFrame:
    return school.filter(F.col("istestschool") == F.lit(False))


def stage_school(school: DataFrame, statistics: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Non-test schools with their market key and newest capacity (0.00 when unknown)."""
    markets = dim_market.select(text_key("school_market_name").alias("_market_key"), "school_market_sk")
    cap = latest_capacity(statistics).select(F.col("schoolid").alias("id"), "ftecapacity")
    return (
        real_schools(school)
        .withColumn("_market_key", text_key("regionnumber"))
        .join(markets, "_market_key")
        .join(cap, "id", "left")
        .select(
            school_number_value("number").alias("school_number"),
            F.col("name").alias("school_name"),
            F.col("id").alias("fms_school_id"),
            "school_market_sk",
            F.to_date("opened").alias("opening_date"),
            F.coalesce(F.col("ftecapacity"), F.lit(0)).cast("decimal(6,2)").alias("capacity"),
            F.col("region").alias("state_code"),
            F.col("postalcode").alias("zip_code"),
        )
    )


def _person_and_school_keys(rows: DataFrame, school: DataFrame, dim_person: DataFrame,
                            dim_school: DataFrame) -> DataFrame:
    people = dim_person.select(F.col("fms_person_id").alias("id"), "person_sk")
    numbers = school.select(F.col("id").alias("schoolid"), school_number_value("number").alias("school_number"))
    schools = dim_school.select("school_number", "school_sk")
    return rows.join(people, "id").join(numbers, "schoolid").join(schools, "school_number")


def stage_child(child: DataFrame, school: DataFrame, dim_person: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Children with the person and school keys of every matching dimension version."""
    keyed = _person_and_school_keys(child, school, dim_person, dim_school)
    return keyed.select(
        "person_sk", "school_sk", F.col("id").alias("fms_child_id"), F.col("isdropinonly").alias("drop_in_ind")
    )


def stage_franchise_employee(employee: DataFrame, school: DataFrame, dim_person: DataFrame,
                             dim_school: DataFrame) -> DataFrame:
    keyed = _person_and_school_keys(employee, school, dim_person, dim_school)
    return keyed.select(
        "person_sk", "school_sk", F.col("id").alias("fms_employee_id"), F.col("jobtitle").alias("job_title")
    )
