"""Reports on schools, children and staff over time, as pure functions of warehouse tables.

Capacities follow a school's dated history, not today's value. Distinct
counts and sums are taken in two steps, so no school is held by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.calendar import date_key
from dimforge.functions.text import text_key
from dimforge.operators.days import count_days, days_by_month
from dimforge.operators.intervals import cut_by_month
from dimforge.operators.sequence import latest_per_key
from dimforge.operators.validity import clipped, join_valid_on, merge_equal_days
from dimforge.plans.facts import INCIDENTS_FROM
from dimforge.plans.reports import key_to_date
from dimforge.settings import HIGH_DATE, LOW_DATE, UNKNOWN_SK, LoadClock

YEAR = (dt.date(2019, 1, 1), dt.date(2019, 12, 31))
EMPLOYED = ("hire", "active")
BAND = 50


def _real(dim: DataFrame, sk: str) -> DataFrame:
    return dim.filter(F.col(sk) != UNKNOWN_SK)


def _ratio(value: Column, by: Column) -> Column:
    return F.when(by != 0, value.cast("double") / by.cast("double"))


def _with_status(fact: DataFrame, dim_status: DataFrame, name: str, labels: tuple[str, ...]) -> DataFrame:
    wanted = dim_status.filter(text_key(f"{name}_desc").isin(*labels)).select(f"{name}_sk")
    return fact.join(wanted, f"{name}_sk")


def school_capacity_history(dim_school: DataFrame, statistics: DataFrame) -> DataFrame:
    """Each school's capacity as dated versions that cover every day once; neighbours differ.

    A day's capacity is that of the newest calculation by its end, 0 if that
    is NULL. The first version reaches back to the low date; a school without
    calculations has one version with 0.
    """
    schools = _real(dim_school, "school_sk").select("fms_school_id").distinct()
    daily = latest_per_key(
        statistics.select(
            F.col("schoolid").alias("fms_school_id"), F.to_date("calculationdate").alias("day"), "calculationdate", "ftecapacity"
        ),
        ["fms_school_id", "day"],
        ["calculationdate", "ftecapacity"],
    )
    value = F.coalesce("ftecapacity", F.lit(0)).cast("decimal(6,2)").alias("capacity")
    known = daily.join(schools, "fms_school_id", "left_semi").select("fms_school_id", "day", value)
    never = schools.join(known, "fms_school_id", "left_anti").select(
        "fms_school_id", F.lit(LOW_DATE).alias("day"), F.lit(0).cast("decimal(6,2)").alias("capacity")
    )
    stretches = merge_equal_days(known.unionByName(never), ["fms_school_id"], "day", "capacity")
    starts = stretches.groupBy("fms_school_id").agg(F.min("first_day").alias("first"))
    return stretches.join(starts, "fms_school_id").select(
        "fms_school_id",
        F.when(F.col("first_day") == F.col("first"), F.lit(LOW_DATE)).otherwise(F.col("first_day")).alias("row_effective_date"),
        F.coalesce("last_day", F.lit(HIGH_DATE)).alias("row_expiration_date"),
        "capacity",
    )


def _capacity_intervals(history: DataFrame) -> DataFrame:
    return history.select(
        "fms_school_id", F.col("row_effective_date").alias("first_day"), F.col("row_expiration_date").alias("last_day"), "capacity"
    )


def incident_rate_by_school_size(incident_fact: DataFrame, dim_school: DataFrame, history: DataFrame, clock: LoadClock) -> DataFrame:
    """Incidents per 1,000 place-days, by year and by the capacity that each school had on the day."""
    band = (F.floor(F.col("capacity") / BAND) * BAND).cast("int").alias("size_band")
    opened = _real(dim_school, "school_sk").select("school_sk", "fms_school_id", F.coalesce("opening_date", F.lit(LOW_DATE)).alias("opened"))
    capacity = _capacity_intervals(history)
    from_opening = capacity.join(opened.select("fms_school_id", "opened").distinct(), "fms_school_id")
    pieces = cut_by_month(clipped(from_opening, F.greatest(F.lit(INCIDENTS_FROM), F.col("opened")), clock.today))
    n_days = F.date_diff("last_day", "first_day") + 1
    places = pieces.groupBy(F.year("month").alias("year"), band).agg(
        F.sum(n_days).cast("long").alias("school_days"), F.sum(n_days * F.col("capacity")).cast("decimal(18,2)").alias("place_days")
    )
    cases = incident_fact.select("school_sk", F.to_date("incident_date").alias("day")).join(opened, "school_sk").filter("day >= opened")
    counted = join_valid_on(cases, "day", capacity, ["fms_school_id"], INCIDENTS_FROM, clock.today)
    incidents = counted.groupBy(F.year("day").alias("year"), band).agg(F.count(F.lit(1)).alias("incidents"))
    found = places.join(incidents, ["year", "size_band"], "left").withColumn("incidents", F.coalesce("incidents", F.lit(0)))
    return found.select(
        "year", "size_band", "school_days", "place_days", "incidents",
        _ratio(1000 * F.col("incidents"), F.col("place_days")).alias("incidents_per_1000_place_days"),
    )


def school_month_scorecard(
    enrollment: DataFrame, employment: DataFrame, incidents: DataFrame, visits: DataFrame, dim_school: DataFrame,
    dim_child: DataFrame, dim_employee: DataFrame, dim_enrollment_status: DataFrame, dim_employment_status: DataFrame,
    history: DataFrame, days: tuple[dt.date, dt.date] = YEAR,
) -> DataFrame:
    """Enrollment, staffing, capacity use, incidents and visits of every school in every month of the period."""
    lo, hi = days
    schools = _real(dim_school, "school_sk").select("school_sk", "fms_school_id")
    months = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month"))).alias("month_start")
    key = ["fms_school_id", "month_start"]

    def per_month(rows: DataFrame, day: Column) -> DataFrame:
        """``rows`` of the period with their school and month."""
        dated = rows.withColumn("day", day).filter(F.col("day").between(F.lit(lo), F.lit(hi)))
        return dated.join(schools, "school_sk").withColumn("month_start", F.trunc("day", "month"))

    def days_of(rows: DataFrame, who: str, date_sk: str, name: str) -> DataFrame:
        """Distinct days of each ``who`` in the period, added up by school and month."""
        inside = rows.filter(F.col(date_sk).between(date_key(F.lit(lo)), date_key(F.lit(hi))))
        months = days_by_month(inside.join(schools, "school_sk"), ["fms_school_id"], who, date_sk)
        month_start = key_to_date(F.col("month") * 100 + 1).alias("month_start")
        return months.groupBy("fms_school_id", month_start).agg(count_days(who).alias(name))

    enrolled = _with_status(enrollment, dim_enrollment_status, "enrollment_status", ("enrollment",)).join(
        dim_child.select("child_sk", "fms_child_id"), "child_sk"
    )
    employed = _with_status(employment, dim_employment_status, "employment_status", EMPLOYED).join(
        dim_employee.select("franchise_employee_sk", "fms_employee_id", "school_sk"), "franchise_employee_sk"
    )
    capacity = cut_by_month(clipped(_capacity_intervals(history), lo, hi), "month_start")
    n_days = F.date_diff("last_day", "first_day") + 1
    parts = [
        days_of(enrolled, "fms_child_id", "enrollment_status_date_sk", "child_days"),
        days_of(employed, "fms_employee_id", "employment_status_date_sk", "staff_days"),
        per_month(incidents, F.to_date("incident_date")).groupBy(*key).agg(F.count(F.lit(1)).alias("incidents")),
        per_month(visits, key_to_date("site_visit_date_sk")).groupBy(*key).agg(
            F.count(F.lit(1)).alias("visits"), F.count_if("pass_ind").alias("passed_visits")
        ),
        capacity.groupBy(*key).agg(F.sum(n_days * F.col("capacity")).alias("place_days")),
    ]
    card = schools.select("fms_school_id").distinct().select("fms_school_id", months)
    for part in parts:
        card = card.join(part, key, "left")
    card = card.na.fill(0, ["child_days", "staff_days", "incidents", "visits", "passed_visits"])
    return card.select(
        *key, "child_days", "staff_days",
        _ratio(F.col("child_days"), F.col("place_days")).alias("utilization"),
        _ratio(F.col("child_days"), F.col("staff_days")).alias("children_per_staff"),
        "incidents",
        _ratio(1000 * F.col("incidents"), F.col("child_days")).alias("incidents_per_1000_child_days"),
        "visits", "passed_visits",
    )


def failed_visit_follow_up(visits: DataFrame, incidents: DataFrame, dim_school: DataFrame) -> DataFrame:
    """How long each school took to pass again after a failed visit, and its failed visits and incidents until then.

    Visits and incidents are first counted by day, so the window over a school holds one row for each day at most. A day
    on which some visits fail counts as failed.
    """
    schools = dim_school.select("school_sk", "fms_school_id")
    key = ["fms_school_id", "day"]
    visited = visits.select("school_sk", key_to_date("site_visit_date_sk").alias("day"), "pass_ind", F.lit(0).alias("incident"))
    happened = incidents.select("school_sk", F.to_date("incident_date").alias("day"), F.lit(None).cast("boolean").alias("pass_ind"), F.lit(1).alias("incident"))
    days = visited.unionByName(happened).join(schools, "school_sk").groupBy(*key).agg(F.min("pass_ind").alias("passed"), F.sum("incident").alias("incidents"))
    from_here = Window.partitionBy("fms_school_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = days.withColumns({
        "failed_onwards": F.sum((~F.coalesce("passed", F.lit(True))).cast("long")).over(from_here),
        "incidents_onwards": F.sum("incidents").over(from_here),
    })
    next_pass = F.min(F.when(F.col("passed"), F.struct("day", "failed_onwards", "incidents_onwards"))).over(from_here)
    failed = onwards.withColumn("next", next_pass).filter(~F.col("passed"))
    after = lambda count: F.coalesce(F.col(f"next.{count}"), F.lit(0))
    return failed.select(
        "fms_school_id", F.col("day").alias("visit_date"), F.col("next.day").alias("next_pass_date"),
        F.date_diff("next.day", "day").alias("days_to_pass"),
        (F.col("failed_onwards") - after("failed_onwards")).alias("failed_visits"),
        (F.col("incidents_onwards") - F.col("incidents") - after("incidents_onwards")).alias("incidents"),
    )


def registration_conversion_by_market(work: DataFrame, dim_child: DataFrame, dim_school: DataFrame, dim_market: DataFrame) -> DataFrame:
    """How many registered children enroll, and after how many days, by market and month of registration.

    Enrollments before the first registration do not count. A child counts once in each market of its schools.
    """
    dated = work.select("childid", text_key("type").alias("kind"), F.col("dateofoccurrence").alias("day"))
    registered = dated.filter("kind = 'registration'").groupBy("childid").agg(F.min("day").alias("registered_on"))
    enrolled = (
        dated.filter("kind = 'enrollment'").distinct().join(registered, "childid").filter("day >= registered_on")
        .groupBy("childid").agg(F.min("day").alias("enrolled_on"))
    )
    markets = (
        _real(dim_child, "child_sk").select(F.col("fms_child_id").alias("childid"), "school_sk")
        .join(_real(dim_school, "school_sk").select("school_sk", "school_market_sk"), "school_sk")
        .join(_real(dim_market, "school_market_sk").select("school_market_sk", "school_market_name"), "school_market_sk")
        .select("childid", "school_market_name").distinct()
    )
    waited = F.date_diff("enrolled_on", "registered_on")
    children = registered.join(enrolled, "childid", "left").join(markets, "childid")
    return children.groupBy("school_market_name", F.trunc("registered_on", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count("enrolled_on").alias("enrolled"),
        F.count_if(waited <= 30).alias("enrolled_30_days"),
        F.count_if(waited <= 90).alias("enrolled_90_days"),
        F.median(waited).alias("median_days"),
    )


def enrollment_retention_cohorts(intervals: DataFrame, last_month: dt.date = dt.date(2019, 12, 1)) -> DataFrame:
    """Of the children first enrolled in a month, how many are enrolled at the end of each later one."""
    enrolled = intervals.filter(text_key("type") == "enrollment").select("childid", "start_date", "end_date")
    cohorts = enrolled.groupBy("childid").agg(F.trunc(F.min("start_date"), "month").alias("cohort_month"))
    cohorts = cohorts.filter(F.col("cohort_month") <= F.lit(last_month))
    lasting = enrolled.withColumn("end_date", F.least("end_date", F.last_day(F.lit(last_month)))).filter("start_date <= end_date")
    months = F.explode(F.sequence(F.trunc("start_date", "month"), F.col("end_date"), F.expr("interval 1 month"))).alias("month")
    at_month_end = lasting.select("childid", "end_date", months).filter(F.last_day("month") <= F.col("end_date")).select("childid", "month").distinct()
    since = lambda month: F.months_between(month, "cohort_month").cast("int")
    enrolled_by = at_month_end.join(cohorts, "childid").groupBy("cohort_month", since("month").alias("months_since")).agg(F.count(F.lit(1)).alias("enrolled"))
    grid = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("children")).withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), since(F.lit(last_month))))
    )
    counted = grid.join(enrolled_by, ["cohort_month", "months_since"], "left").na.fill(0, ["enrolled"])
    return counted.select("cohort_month", "months_since", "children", "enrolled", _ratio(F.col("enrolled"), F.col("children")).alias("retention"))


def staff_turnover_by_school_year(
    employment: DataFrame, intervals: DataFrame, dim_employee: DataFrame, dim_school: DataFrame, dim_status: DataFrame,
    years: tuple[int, ...] = (2018, 2019),
) -> DataFrame:
    """Employees who left a school in a year against the average number employed there.

    Who is separated and hired again on the same day has not left.
    """
    staff = (
        _real(dim_employee, "franchise_employee_sk")
        .select("franchise_employee_sk", "fms_employee_id", "school_sk")
        .join(dim_school.select("school_sk", "fms_school_id"), "school_sk")
    )
    key = ["fms_school_id", "year"]
    average = (
        _with_status(employment, dim_status, "employment_status", EMPLOYED)
        .join(staff, "franchise_employee_sk")
        .transform(days_by_month, ["fms_school_id"], "fms_employee_id", "employment_status_date_sk")
        .groupBy("fms_school_id", (F.col("month") / 100).cast("int").alias("year"))
        .agg((count_days("fms_employee_id") / F.lit(365.0)).alias("average_staff"))
    )
    last_of_day = ~F.col("has_next") | (F.to_date("next_start_ts") > F.to_date("start_ts"))
    leavers = (
        intervals.filter((text_key("type") == "separation") & last_of_day)
        .select(F.col("employeeid").alias("fms_employee_id"), F.year("start_ts").alias("year"))
        .distinct()
        .join(staff, "fms_employee_id")
        .groupBy(*key)
        .agg(F.count_distinct("fms_employee_id").alias("leavers"))
    )
    both = average.join(leavers, key, "full").filter(F.col("year").isin(*years))
    both = both.na.fill(0, ["leavers"]).na.fill(0.0, ["average_staff"])
    return both.select(*key, "average_staff", "leavers", _ratio(F.col("leavers"), F.col("average_staff")).alias("turnover"))
