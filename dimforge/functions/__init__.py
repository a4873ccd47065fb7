"""Column expressions shared by the loads."""

from dimforge.functions.calendar import (
    calendar_columns,
    date_key,
    day_of_month_suffix,
    holiday_flag,
    week_of_month,
    week_of_year,
    weekday_flag,
)
from dimforge.functions.text import school_number_value, text_key

__all__ = [
    "calendar_columns",
    "date_key",
    "day_of_month_suffix",
    "holiday_flag",
    "school_number_value",
    "text_key",
    "week_of_month",
    "week_of_year",
    "weekday_flag",
]
