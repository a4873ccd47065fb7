"""Fact-row plans as pure DataFrame functions, shared by batch loads, reports and streams.

Daily status facts follow one shape: number each entity's events, pair
every event with the next one (an interval), look up surrogate keys on the
intervals, then expand intervals into days and drop repeated grains.
Looking keys up before the expansion joins intervals instead of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.calendar import date_key
from dimforge.functions.text import school_number_value, text_key
from dimforge.operators.intervals import events_to_intervals, expand_daily_once, first_covered_day
from dimforge.operators.sequence import first_per_key
from dimforge.settings import LoadClock

# Employment event types: a separation ends employment on its own day; a
# hire or an active status lasts until the load date when nothing follows.
EMPLOYMENT_TERMINAL = ("SEPARATION",)
EMPLOYMENT_OPEN = ("HIRE", "ACTIVE")
# Enrollment event types: deactivation and graduation end on their day;
# registration and enrollment last until the load date.
ENROLLMENT_TERMINAL = ("DEACTIVATION", "GRADUATION")
ENROLLMENT_OPEN = ("REGISTRATION", "ENROLLMENT")

EMPLOYMENT_EVENTS_FROM = dt.datetime(1988, 1, 1)
EMPLOYMENT_DAYS = (dt.date(2018, 1, 1), dt.date(2019, 12, 31))
WORK_EVENTS = (dt.datetime(2014, 1, 1), dt.datetime(2019, 12, 31))
ENROLLMENT_DAYS = (dt.date(2019, 1, 1), dt.date(2019, 12, 31))
SITE_VISITS_FROM = dt.date(2016, 1, 1)
INCIDENTS_FROM = dt.date(2006, 1, 1)
QA_SITE_VISIT_FORM = 1


def _day_range(col: str, lo: dt.date, hi: dt.date) -> Column:
    """``date(col)`` in [lo, hi], written as a range on the raw column so it reaches the scan."""
    return (F.col(col) >= F.lit(dt.datetime.combine(lo, dt.time()))) & (
        F.col(col) < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()))
    )


# --------------------------------------------------------------------------- employment


def employment_intervals(events: DataFrame, clock: LoadClock, numbered: bool = True) -> DataFrame:
    """Employment events as intervals: (employeeid, seq, type, start_ts, end_ts, has_next, next_start_ts).

    Events from 1988-01-01 up to the start of the load date count. Per employee they are
    ordered by time, then type descending as a text key (so on one day a
    SEPARATION precedes a HIRE, which precedes an ACTIVE). With ``numbered``
    False the ``seq`` column is left out and not computed.
    """
    load_date = dt.datetime.combine(clock.today, dt.time())
    ev = events.filter(
        (F.col("dateofoccurrence") >= F.lit(EMPLOYMENT_EVENTS_FROM)) & (F.col("dateofoccurrence") <= F.lit(load_date))
    ).select("employeeid", "type", F.col("dateofoccurrence").alias("start_ts"))
    iv = events_to_intervals(
        ev,
        ["employeeid"],
        [F.col("start_ts").asc(), text_key("type").desc(), F.col("type").desc()],
        "start_ts",
        "type",
        EMPLOYMENT_TERMINAL,
        EMPLOYMENT_OPEN,
        load_date,
        seq_col="seq" if numbered else None,
        end_col="end_ts",
    )
    seq = ["seq"] if numbered else []
    return iv.select("employeeid", *seq, "type", "start_ts", "end_ts", "has_next", "next_start_ts")


def _last_day(end: str, next_start: str, overlap: bool, is_date: bool) -> Column:
    end_day = F.col(end) if is_date else F.to_date(end)
    if overlap:
        return end_day
    nxt = F.col(next_start) if is_date else F.to_date(next_start)
    return F.when(F.col("has_next"), F.date_sub(nxt, 1)).otherwise(end_day)


def employment_spans(
    events: DataFrame, dim_employee: DataFrame, dim_status: DataFrame, clock: LoadClock, overlap: bool = True
) -> DataFrame:
    """The employment fact's keys with the first and last day that each event covers, see :func:`employment_fact_rows`."""
    iv = employment_intervals(events, clock, numbered=False)
    first = first_covered_day(F.col("start_ts"), iv.schema["start_ts"].dataType)
    last = _last_day("end_ts", "next_start_ts", overlap, is_date=False)
    iv = iv.select("employeeid", "type", first.alias("first_day"), last.alias("last_day"))
    emp = dim_employee.select(F.col("fms_employee_id").alias("employeeid"), "franchise_employee_sk")
    st = dim_status.select(text_key("employment_status_desc").alias("_status_key"), "employment_status_sk")
    keyed = iv.join(emp, "employeeid").withColumn("_status_key", text_key("type")).join(st, "_status_key")
    return keyed.select("franchise_employee_sk", "employment_status_sk", "first_day", "last_day")


def employment_fact_rows(
    events: DataFrame,
    dim_employee: DataFrame,
    dim_status: DataFrame,
    clock: LoadClock,
    days: tuple[dt.date, dt.date] = EMPLOYMENT_DAYS,
    overlap: bool = True,
    by_month: bool = False,
) -> DataFrame:
    """Distinct (franchise_employee_sk, employment_status_sk, employment_status_date_sk) rows.

    A day is covered when its midnight lies within [start, end]. With
    ``overlap`` False an interval followed by another event stops the day
    before that event's date, so a change day carries only the new status.
    ``by_month`` deals the rows for storage by month.
    """
    daily = expand_daily_once(
        employment_spans(events, dim_employee, dim_status, clock, overlap), *days,
        spread_by="franchise_employee_sk" if by_month else None,
    )
    return daily.select(
        "franchise_employee_sk", "employment_status_sk", date_key("day").alias("employment_status_date_sk")
    )


# --------------------------------------------------------------------------- enrollment


def first_program_transitions(transitions: DataFrame) -> DataFrame:
    """Earliest transition of each child into each program, by date then version."""
    t = transitions.select("childid", "nextprimaryprogram", "actualtransitiondate", "version")
    return first_per_key(t, ["childid", "nextprimaryprogram"], ["actualtransitiondate", "version"])


def work_enroll_rows(child_events: DataFrame, transitions: DataFrame) -> DataFrame:
    """The enrollment work table: events of 2014-2019 plus first program transitions, ranked per child.

    Events keep their type as stored; a missing program becomes -1.
    Transitions become ENROLLMENT rows with id -1 on the date of the first
    move into their program. ``row_rank`` numbers each child's rows by date,
    then id (transitions first on a shared day), then program.
    """
    from dimforge.operators.sequence import sequence_within

    lo, hi = WORK_EVENTS
    events = child_events.filter(
        (F.col("dateofoccurrence") >= F.lit(lo)) & (F.col("dateofoccurrence") <= F.lit(hi))
    ).select(
        "childid",
        "type",
        F.to_date("dateofoccurrence").alias("dateofoccurrence"),
        F.coalesce(F.col("newprimaryprogram"), F.lit(-1)).cast("int").alias("newprimaryprogram"),
        F.col("id").cast("long").alias("id"),
    )
    firsts = first_program_transitions(transitions).select(
        "childid",
        F.lit("ENROLLMENT").alias("type"),
        F.to_date("actualtransitiondate").alias("dateofoccurrence"),
        F.col("nextprimaryprogram").cast("int").alias("newprimaryprogram"),
        F.lit(-1).cast("long").alias("id"),
    )
    rows = events.unionByName(firsts)
    ranked = sequence_within(
        rows, ["childid"], ["dateofoccurrence", "id", "newprimaryprogram", "type"], seq_col="row_rank"
    )
    return ranked.select("childid", "type", "dateofoccurrence", "newprimaryprogram", "id", "row_rank")


def enrollment_intervals(work: DataFrame, clock: LoadClock) -> DataFrame:
    """Work rows as intervals: start_date = own date, end_date = next row's date or the last-row rule."""
    iv = events_to_intervals(
        work.withColumnRenamed("dateofoccurrence", "start_date"),
        ["childid"],
        ["row_rank"],
        "start_date",
        "type",
        ENROLLMENT_TERMINAL,
        ENROLLMENT_OPEN,
        clock.today,
        end_col="end_date",
        rank_col="row_rank",
    )
    return iv.select(
        "childid", "row_rank", "type", "newprimaryprogram", "start_date", "end_date", "has_next", "next_start_date"
    )


def child_school_keys(child: DataFrame, school: DataFrame, dim_school: DataFrame) -> DataFrame:
    """(childid, school_sk): the child's present school, by its number, to every school version."""
    sch = school.select(F.col("id").alias("schoolid"), school_number_value("number").alias("school_number"))
    dims = dim_school.select("school_number", "school_sk")
    return (
        child.select(F.col("id").alias("childid"), "schoolid")
        .join(sch, "schoolid")
        .join(dims, "school_number")
        .select("childid", "school_sk")
    )


def enrollment_spans(
    work: DataFrame, child: DataFrame, school: DataFrame, dim_child: DataFrame, dim_school: DataFrame, dim_status: DataFrame,
    clock: LoadClock, overlap: bool = True,
) -> DataFrame:
    """The enrollment fact's keys with the first and last day that each work row covers, see :func:`enrollment_fact_rows`."""
    iv = enrollment_intervals(work, clock)
    last = _last_day("end_date", "next_start_date", overlap, is_date=True)
    iv = iv.select("childid", "type", "newprimaryprogram", F.col("start_date").alias("first_day"), last.alias("last_day"))
    kids = dim_child.select(F.col("fms_child_id").alias("childid"), "child_sk")
    st = dim_status.select(text_key("enrollment_status_desc").alias("_status_key"), "enrollment_status_sk")
    keyed = (
        iv.join(kids, "childid")
        .join(child_school_keys(child, school, dim_school), "childid")
        .withColumn("_status_key", text_key("type"))
        .join(st, "_status_key")
    )
    program = F.col("newprimaryprogram").cast("long").alias("program_sk")
    return keyed.select("school_sk", "child_sk", program, "enrollment_status_sk", "first_day", "last_day")


def enrollment_fact_rows(
    work: DataFrame,
    child: DataFrame,
    school: DataFrame,
    dim_child: DataFrame,
    dim_school: DataFrame,
    dim_status: DataFrame,
    clock: LoadClock,
    days: tuple[dt.date, dt.date] = ENROLLMENT_DAYS,
    overlap: bool = True,
    by_month: bool = False,
) -> DataFrame:
    """Distinct (school_sk, child_sk, program_sk, enrollment_status_date_sk, enrollment_status_sk) rows.

    The school is the child's present source school for all history; the
    program is the work row's, unchecked. Misses in any lookup drop the row.
    """
    daily = expand_daily_once(
        enrollment_spans(work, child, school, dim_child, dim_school, dim_status, clock, overlap), *days,
        spread_by="child_sk" if by_month else None,
    )
    return daily.select(
        "school_sk", "child_sk", "program_sk", date_key("day").alias("enrollment_status_date_sk"), "enrollment_status_sk"
    )


# --------------------------------------------------------------------------- transaction facts


def qualifying_reviews(reviews: DataFrame, clock: LoadClock) -> DataFrame:
    """Submitted, scored reviews of the quality-assurance form dated 2016-01-01 up to the load date."""
    return reviews.filter(
        (F.col("submitted") == F.lit(True))
        & (F.col("form_id") == QA_SITE_VISIT_FORM)
        & F.col("finalscore").isNotNull()
        & _day_range("time_stamp", SITE_VISITS_FROM, clock.today)
    )


def site_visit_rows(
    reviews: DataFrame, forms: DataFrame, dim_school: DataFrame, dim_visit_type: DataFrame, clock: LoadClock
) -> DataFrame:
    """Site-visit fact candidates, one per qualifying review and matching dimension rows."""
    rv = qualifying_reviews(reviews, clock).join(forms.select("form_id", "form_name"), "form_id")
    sch = dim_school.select("school_number", "school_sk")
    vt = dim_visit_type.select(text_key("site_visit_type_name").alias("_form_key"), "site_visit_type_sk")
    return (
        rv.withColumn("school_number", school_number_value("school_number"))
        .join(sch, "school_number")
        .withColumn("_form_key", text_key("form_name"))
        .join(vt, "_form_key")
        .select(
            "school_sk",
            "site_visit_type_sk",
            date_key("time_stamp").alias("site_visit_date_sk"),
            F.coalesce(text_key("results") == "passed", F.lit(False)).alias("pass_ind"),
            F.col("finalscore").alias("score_value"),
        )
    )


def qualifying_incidents(incidents: DataFrame, clock: LoadClock) -> DataFrame:
    """CRM cases created from 2006-01-01 up to the load date."""
    return incidents.filter(_day_range("createdon", INCIDENTS_FROM, clock.today))


def incident_rows(
    incidents: DataFrame,
    subjects: DataFrame,
    dim_school: DataFrame,
    dim_incident_type: DataFrame,
    clock: LoadClock,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Incident fact candidates: account number to school version, subject title to incident type."""
    sch = dim_school.select("school_number", "school_sk")
    it = dim_incident_type.select(text_key("incident_type_desc").alias("_title_key"), "incident_type_sk")
    subj = subjects.select("subjectid", text_key("title").alias("_title_key"))
    return (
        qualifying_incidents(incidents, clock)
        .withColumn("school_number", school_number_value("accountnumber"))
        .join(sch, "school_number")
        .join(subj, "subjectid")
        .join(it, "_title_key")
        .select(
            "school_sk",
            "incident_type_sk",
            F.col("createdon").alias("incident_date"),
            F.col("description").alias("incident_desc"),
            *keep,
        )
    )
