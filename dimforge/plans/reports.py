"""Reports over the loaded warehouse, as pure functions of its tables.

Every report is an aggregate over a fact joined to its dimensions by
surrogate key. Distinct counts and "largest share" figures are computed in
two aggregation levels, so no group is collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.calendar import calendar_columns
from dimforge.functions.text import school_number_value, text_key
from dimforge.operators.contracts import spread
from dimforge.operators.days import count_days, days_by_month, present_each_day
from dimforge.plans import facts
from dimforge.plans.schemas import LINEAGE_NAMES, SPECS


def key_to_date(key: Column | str):
    """The date of a ``yyyymmdd`` calendar key."""
    return F.to_date((F.col(key) if isinstance(key, str) else key).cast("string"), "yyyyMMdd")


def site_visit_pass_rate_by_school_year(fact: DataFrame, dim_school: DataFrame) -> DataFrame:
    schools = dim_school.select("school_sk", "fms_school_id")
    return (
        fact.join(schools, "school_sk")
        .withColumn("year", (F.col("site_visit_date_sk") / 10000).cast("int"))
        .groupBy("fms_school_id", "year")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("pass_ind")).alias("passed"),
            F.avg(F.col("score_value").cast("double")).alias("mean_score"),
        )
        .select(
            "fms_school_id", "year", "reviews", "passed",
            (F.col("passed").cast("double") / F.col("reviews").cast("double")).alias("pass_rate"), "mean_score",
        )
    )


def incidents_by_type_month(fact: DataFrame, dim_incident_type: DataFrame) -> DataFrame:
    types = dim_incident_type.select("incident_type_sk", "incident_type_desc")
    return (
        fact.join(types, "incident_type_sk")
        .groupBy("incident_type_desc", F.trunc(F.col("incident_date"), "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def incidents_by_market_year(fact: DataFrame, dim_school: DataFrame, dim_market: DataFrame) -> DataFrame:
    schools = dim_school.select("school_sk", "school_market_sk").join(
        dim_market.select("school_market_sk", "school_market_name"), "school_market_sk"
    )
    per_school = (
        fact.join(schools, "school_sk")
        .groupBy("school_market_name", F.year("incident_date").alias("year"), "school_sk")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_school.groupBy("school_market_name", "year").agg(
        F.sum("n").cast("long").alias("incident_count"),
        F.count(F.lit(1)).alias("schools"),
        (F.max("n").cast("double") / F.sum("n").cast("double")).alias("top_school_share"),
    )


def dim_change_log(dim_person: DataFrame) -> DataFrame:
    return (
        dim_person.filter(F.col("person_sk") != -1)
        .groupBy("fms_person_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("row_effective_date").alias("first_effective"),
            F.max("row_expiration_date").alias("last_expiration"),
            F.max((F.col("row_expiration_date") == F.lit(dt.date(2999, 12, 31)))).alias("is_current"),
        )
    )


def person_as_of_version(dim_person: DataFrame, day: dt.date) -> DataFrame:
    valid = dim_person.filter(
        (F.col("person_sk") != -1)
        & (F.col("row_effective_date") <= F.lit(day))
        & (F.col("row_expiration_date") >= F.lit(day))
    )
    picked = valid.groupBy("fms_person_id").agg(F.max(F.struct("person_sk", "last_name")).alias("v"))
    return picked.select("fms_person_id", "v.person_sk", "v.last_name")


def _school_lookup_keys(dim_school: DataFrame) -> DataFrame:
    return dim_school.select("school_number").distinct().withColumn("_school_hit", F.lit(True))


def dropped_fact_rows(
    incidents: DataFrame, subjects: DataFrame, reviews: DataFrame, forms: DataFrame, dim_school: DataFrame,
    dim_incident_type: DataFrame, dim_visit_type: DataFrame, dim_date: DataFrame, clock,
) -> DataFrame:
    """Source rows inside a load's filters that yield no fact row, with the first failed lookup."""
    schools = _school_lookup_keys(dim_school)
    types = dim_incident_type.select(text_key("incident_type_desc").alias("_k")).distinct()
    subject_hits = (
        subjects.select("subjectid", text_key("title").alias("_k")).join(types, "_k").select("subjectid")
        .distinct().withColumn("_subject_hit", F.lit(True))
    )
    inc = (
        facts.qualifying_incidents(incidents, clock)
        .withColumn("school_number", school_number_value("accountnumber"))
        .join(schools, "school_number", "left")
        .join(subject_hits, "subjectid", "left")
        .select(
            F.lit("incidentbase").alias("source"),
            F.col("incidentid").alias("source_id"),
            F.when(F.col("_school_hit").isNull(), F.lit("school"))
            .when(F.col("_subject_hit").isNull(), F.lit("subject"))
            .alias("reason"),
        )
    )
    form_hits = (
        forms.select("form_id", text_key("form_name").alias("_k"))
        .join(dim_visit_type.select(text_key("site_visit_type_name").alias("_k")).distinct(), "_k")
        .select("form_id").distinct().withColumn("_form_hit", F.lit(True))
    )
    dates = dim_date.select(F.col("date_sk").alias("_dk")).withColumn("_date_hit", F.lit(True))
    rev = (
        facts.qualifying_reviews(reviews, clock)
        .withColumn("school_number", school_number_value("school_number"))
        .join(schools, "school_number", "left")
        .join(form_hits, "form_id", "left")
        .withColumn("_dk", F.year("time_stamp") * 10000 + F.month("time_stamp") * 100 + F.dayofmonth("time_stamp"))
        .withColumn("_dk", F.col("_dk").cast("long"))
        .join(dates, "_dk", "left")
        .select(
            F.lit("site_review").alias("source"),
            F.col("review_id").cast("string").alias("source_id"),
            F.when(F.col("_school_hit").isNull(), F.lit("school"))
            .when(F.col("_form_hit").isNull(), F.lit("form"))
            .when(F.col("_date_hit").isNull(), F.lit("date"))
            .alias("reason"),
        )
    )
    return inc.unionByName(rev).filter(F.col("reason").isNotNull())


def fact_fan_out(incidents: DataFrame, subjects: DataFrame, dim_school: DataFrame, dim_incident_type: DataFrame,
                 clock) -> DataFrame:
    rows = facts.incident_rows(incidents, subjects, dim_school, dim_incident_type, clock, keep=("incidentid",))
    return (
        rows.groupBy("incidentid").agg(F.count(F.lit(1)).alias("fact_rows")).filter(F.col("fact_rows") > 1)
    )


def text_key_variants(school: DataFrame, employee_event: DataFrame, child_event: DataFrame,
                      subjects: DataFrame) -> DataFrame:
    sources = [
        ("school.regionnumber", school.filter(F.col("istestschool") == F.lit(False)).select(F.col("regionnumber").alias("raw"))),
        ("employee_event.type", employee_event.select(F.col("type").alias("raw"))),
        ("child_event.type", child_event.select(F.col("type").alias("raw"))),
        ("subjectbase.title", subjects.select(F.col("title").alias("raw"))),
    ]
    union = None
    for name, df in sources:
        part = df.select(F.lit(name).alias("source_column"), "raw")
        union = part if union is None else union.unionByName(part)
    per_spelling = (
        union.withColumn("label_key", text_key("raw"))
        .filter(F.col("label_key").isNotNull())
        .groupBy("source_column", "label_key", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("source_column", "label_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.min("raw").alias("stored_label"),
            F.sum("n").cast("long").alias("rows"),
        )
        .filter(F.col("spellings") >= 2)
    )


def school_number_resolution(school: DataFrame, incidents: DataFrame, reviews: DataFrame) -> DataFrame:
    raw = (
        school.select(F.lit("school.number").alias("source_column"), F.col("number").alias("raw_number"))
        .unionByName(incidents.select(F.lit("incidentbase.accountnumber").alias("source_column"),
                                      F.col("accountnumber").alias("raw_number")))
        .unionByName(reviews.select(F.lit("site_review.school_number").alias("source_column"),
                                    F.col("school_number").alias("raw_number")))
        .filter(F.col("raw_number").isNotNull())
        .groupBy("source_column", "raw_number")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("number_value", school_number_value("raw_number"))
    )
    targets = (
        school.filter(F.col("istestschool") == F.lit(False))
        .groupBy(school_number_value("number").alias("number_value"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    return raw.join(targets, "number_value", "left").select(
        "source_column", "raw_number", "number_value", F.coalesce(F.col("matches"), F.lit(0)).alias("matches"), "rows"
    )


# Calendar keys of the days on which staff are counted; as a list they reach the scan.
FIRSTS_OF_MONTH = [year * 10000 + month * 100 + 1 for year in (2018, 2019) for month in range(1, 13)]


def _status_is(col: str, *labels: str):
    return text_key(col).isin(*[label.lower() for label in labels])


def employee_headcount_by_school_month(fact: DataFrame, dim_employee: DataFrame, dim_status: DataFrame) -> DataFrame:
    day = key_to_date("employment_status_date_sk")
    return (
        fact.filter(F.col("employment_status_date_sk").isin(FIRSTS_OF_MONTH))
        .join(dim_status.filter(_status_is("employment_status_desc", "HIRE", "ACTIVE"))
              .select("employment_status_sk"), "employment_status_sk")
        .join(dim_employee.select("franchise_employee_sk", "school_sk", "fms_employee_id"), "franchise_employee_sk")
        .groupBy("school_sk", day.alias("month_start"))
        .agg(F.count_distinct("fms_employee_id").alias("headcount"))
    )


def enrollment_days_by_program(fact: DataFrame, dim_program: DataFrame, dim_status: DataFrame) -> DataFrame:
    return (
        fact.join(dim_status.select("enrollment_status_sk", "enrollment_status_desc"), "enrollment_status_sk")
        .transform(days_by_month, ["program_sk", "enrollment_status_desc"], "child_sk", "enrollment_status_date_sk")
        .groupBy("program_sk", "enrollment_status_desc")
        .agg(count_days("child_sk").alias("child_days"))
        .join(dim_program.select("program_sk", "program_name"), "program_sk", "left")
        .select("program_sk", "program_name", "enrollment_status_desc", "child_days")
    )


def daily_employment_status_counts(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    named = fact.join(dim_status.select("employment_status_sk", "employment_status_desc"), "employment_status_sk")
    day = "employment_status_date_sk"
    counts = present_each_day(named, ["employment_status_desc"], "franchise_employee_sk", day, "employee_count")
    return counts.select(key_to_date(day).alias("date_value"), "employment_status_desc", "employee_count")


def daily_enrollment_status_counts_by_school(fact: DataFrame) -> DataFrame:
    day = "enrollment_status_date_sk"
    counts = present_each_day(fact, ["school_sk", "enrollment_status_sk"], "child_sk", day, "child_count")
    return counts.select("school_sk", day, "enrollment_status_sk", "child_count")


def _enrolled(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    enrolled = dim_status.filter(_status_is("enrollment_status_desc", "ENROLLMENT")).select("enrollment_status_sk")
    return fact.join(enrolled, "enrollment_status_sk")


def monthly_enrolled_child_days_by_market(fact: DataFrame, dim_status: DataFrame, dim_school: DataFrame,
                                          dim_market: DataFrame) -> DataFrame:
    schools = dim_school.select("school_sk", "school_market_sk").join(
        dim_market.select("school_market_sk", "school_market_name"), "school_market_sk"
    )
    return (
        _enrolled(fact, dim_status)
        .join(schools, "school_sk")
        .transform(days_by_month, ["school_market_name"], "child_sk", "enrollment_status_date_sk")
        .groupBy("school_market_name", key_to_date(F.col("month") * 100 + 1).alias("month_start"))
        .agg(count_days("child_sk").alias("child_days"))
    )


def school_capacity_utilization_daily(fact: DataFrame, dim_status: DataFrame, dim_school: DataFrame) -> DataFrame:
    day = "enrollment_status_date_sk"
    per_day = present_each_day(_enrolled(fact, dim_status), ["school_sk"], "child_sk", day, "enrolled").withColumn(
        "date_value", key_to_date(day)
    )
    return per_day.join(dim_school.select("school_sk", "capacity"), "school_sk").select(
        "school_sk",
        "date_value",
        "enrolled",
        "capacity",
        F.when(F.col("capacity") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("enrolled").cast("double") / F.col("capacity").cast("double")).alias("utilization"),
    )


def _on_day(fact: DataFrame, date_col: str, day: dt.date) -> DataFrame:
    """Rows of one calendar key; on a month-partitioned fact the month filter prunes every other folder."""
    key = day.year * 10000 + day.month * 100 + day.day
    cond = F.col(date_col) == key
    if "status_month" in fact.columns:
        cond = cond & (F.col("status_month") == key // 100)
    return fact.filter(cond)


def employee_status_on_date(fact: DataFrame, dim_employee: DataFrame, dim_status: DataFrame, day: dt.date) -> DataFrame:
    return (
        _on_day(fact, "employment_status_date_sk", day)
        .join(dim_employee.select("franchise_employee_sk", "fms_employee_id"), "franchise_employee_sk")
        .join(dim_status.select("employment_status_sk", "employment_status_desc"), "employment_status_sk")
        .select("fms_employee_id", "employment_status_desc")
        .distinct()
    )


def child_status_on_date(fact: DataFrame, dim_child: DataFrame, dim_status: DataFrame, day: dt.date) -> DataFrame:
    return (
        _on_day(fact, "enrollment_status_date_sk", day)
        .join(dim_child.select("child_sk", "fms_child_id"), "child_sk")
        .join(dim_status.select("enrollment_status_sk", "enrollment_status_desc"), "enrollment_status_sk")
        .select("fms_child_id", "enrollment_status_desc", "program_sk")
        .distinct()
    )


def grain_report(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Candidate rows per grain key, largest count first; a load succeeds when every count is 1."""
    return candidates.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).orderBy(
        F.col("row_count").desc(), *key
    )


def calendar_of_events(events: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct day on which an event occurs."""
    days = events.select(F.to_date("dateofoccurrence").alias("d")).filter(F.col("d").isNotNull()).distinct()
    cols = calendar_columns("d")
    keep = ["date_sk", "date_value", "day_of_week", "week_of_year", "week_of_month", "day_of_month_suffix",
            "weekday_ind", "holiday_ind"]
    return days.select(*[cols[k].alias(k) for k in keep])


def school_roster(spark: SparkSession) -> DataFrame:
    """Children and employees at every current school, from the current-row views of the session."""
    return spark.sql("""
        SELECT s.fms_school_id, s.school_name, coalesce(c.n, 0) AS children, coalesce(e.n, 0) AS employees
        FROM dim_school_cur s
        LEFT JOIN (SELECT school_sk, count(DISTINCT fms_child_id) AS n FROM dim_child_cur
                   WHERE person_sk IN (SELECT person_sk FROM dim_person_cur) GROUP BY school_sk) c USING (school_sk)
        LEFT JOIN (SELECT school_sk, count(DISTINCT fms_employee_id) AS n FROM dim_franchise_employee_cur
                   WHERE person_sk IN (SELECT person_sk FROM dim_person_cur) GROUP BY school_sk) e USING (school_sk)
        WHERE s.school_sk <> -1
    """)


def changes_by_month(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of each stored month before and after a refresh, and how many are only in one of them, lineage aside."""
    (month,) = SPECS[table].partition_by
    values = [c for c in before.columns if c not in LINEAGE_NAMES]
    sides = before.select(*values, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*values, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = spread(sides, values).groupBy(*values).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    gone = F.greatest(F.col("old") - F.col("new"), F.lit(0))
    come = F.greatest(F.col("new") - F.col("old"), F.lit(0))
    return rows.groupBy(F.to_date(F.concat(month, F.lit("01")), "yyyyMMdd").alias("month_start")).agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.sum(gone).alias("rows_removed"), F.sum(come).alias("rows_added")
    ).select(F.lit(table).alias("fact_table"), "*")
