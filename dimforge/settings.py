"""Warehouse-wide constants and the injected load clock."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Validity bounds of type-2 rows: "since always" and "still current".
LOW_DATE = dt.date(1900, 1, 1)
HIGH_DATE = dt.date(2999, 12, 31)

# Keys of the unknown member and of "never updated".
UNKNOWN_SK = -1
NOT_UPDATED = -1

# The operational extracts shipped with the warehouse were taken on this day;
# loads over them pin their clock to it so that reruns are reproducible.
EXTRACT_AS_OF = dt.datetime(2020, 2, 6, 0, 0, 0)
DEFAULT_USER = "etl"


@dataclass(frozen=True)
class LoadClock:
    """The clock and user of one load run.

    ``as_of`` replaces the database's ``getdate()``: every row a run writes
    is stamped from it, so a rerun with the same clock writes the same rows.
    """

    as_of: dt.datetime = EXTRACT_AS_OF
    user: str = DEFAULT_USER

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def yesterday(self) -> dt.date:
        return self.today - dt.timedelta(days=1)

    @staticmethod
    def on(day: dt.date, user: str = DEFAULT_USER) -> "LoadClock":
        return LoadClock(dt.datetime.combine(day, dt.time()), user)
