"""Text comparison and number parsing as the source systems define them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(col: Column | str) -> Column:
    """Comparison form of a label: lower case, trailing blanks removed.

    The warehouse compares text case-insensitively and ignores trailing
    blanks; accents and inner blanks still count. Joins, grouping and
    ordering of labels all go through this key so that 'Billing ' and
    'BILLING' are one label. NULL stays NULL and therefore matches nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def school_number_value(col: Column | str) -> Column:
    """Integer value of a school number as typed in a source system.

    Leading and trailing blanks are ignored and an empty text counts as 0,
    as an implicit text-to-integer conversion does. Text that is not a
    number gives NULL and so names no school.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed == "", F.lit(0)).otherwise(trimmed.try_cast("int"))


def is_no_school_number(col: Column | str) -> Column:
    """Whether a text is there but is neither blank nor a whole number of 32 bits."""
    trimmed = F.trim(F.col(col) if isinstance(col, str) else col)
    number = trimmed.rlike("^[+-]?[0-9]+$") & trimmed.try_cast("int").isNotNull()
    return F.coalesce((trimmed != "") & ~number, F.lit(False))
