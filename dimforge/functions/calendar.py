"""Calendar attributes of a date column, Sunday-first as the warehouse uses.

Weeks start on Sunday and week 1 is the week holding 1 January, so
``week_of_year`` runs from 1 to 54. Spark's ``weekofyear`` is ISO-8601 and
is deliberately not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed holidays flagged in the calendar, as (month, day): New Year's Day,
# Independence Day and Christmas Day. No observed-day shift is applied.
FIXED_HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """``yyyymmdd`` as a bigint, the calendar dimension's key."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def week_of_year(col: Column | str) -> Column:
    """Sunday-first week of the year; the week holding 1 January is 1."""
    d = _c(col)
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1


def week_of_month(col: Column | str) -> Column:
    """Week of the year minus that of the month's first day, plus one."""
    d = _c(col)
    first_dow = F.dayofweek(F.trunc(d, "month"))
    return F.floor((F.dayofmonth(d) + first_dow - 2) / 7) + 1


def day_of_month_suffix(col: Column | str) -> Column:
    """English ordinal suffix of the day of the month."""
    day = F.dayofmonth(_c(col))
    return (
        F.when(day.isin(1, 21, 31), F.lit("st"))
        .when(day.isin(2, 22), F.lit("nd"))
        .when(day.isin(3, 23), F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def weekday_flag(col: Column | str) -> Column:
    """True from Monday to Friday."""
    return F.dayofweek(_c(col)).between(2, 6)


def holiday_flag(col: Column | str) -> Column:
    d = _c(col)
    month_day = F.month(d) * 100 + F.dayofmonth(d)
    return month_day.isin(*[m * 100 + day for m, day in FIXED_HOLIDAYS])


def calendar_columns(col: Column | str) -> dict[str, Column]:
    """All attributes of the calendar dimension for a date column, typed as stored."""
    d = _c(col)
    day_name = F.date_format(d, "EEEE")
    month_name = F.date_format(d, "MMMM")
    return {
        "date_sk": date_key(d),
        "date_value": d.cast("date"),
        "day_of_week": F.dayofweek(d).cast("tinyint"),
        "day_name": day_name,
        "day_name_abrev": F.upper(F.substring(day_name, 1, 3)),
        "day_of_month": F.dayofmonth(d).cast("tinyint"),
        "day_of_month_suffix": day_of_month_suffix(d),
        "day_of_year": F.dayofyear(d).cast("smallint"),
        "week_of_month": week_of_month(d).cast("tinyint"),
        "week_of_year": week_of_year(d).cast("tinyint"),
        "month_of_year": F.month(d).cast("tinyint"),
        "month_name": month_name,
        "month_name_abrev": F.upper(F.substring(month_name, 1, 3)),
        "quarter_of_year": F.quarter(d).cast("tinyint"),
        "year": F.year(d).cast("smallint"),
        "weekday_ind": weekday_flag(d),
        "holiday_ind": holiday_flag(d),
    }
