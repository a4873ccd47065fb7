"""dimforge: build and maintain a star-schema warehouse with Spark.

The package turns operational extracts (people, schools, children, staff,
enrollment and employment events, CRM cases and quality reviews) into
versioned dimensions and fact tables:

* ``functions``  column expressions (text keys, school numbers, calendar parts)
* ``operators``  reusable DataFrame operators (surrogate keys, type-2 merge,
  lookups, event sequencing, intervals to days, table contracts)
* ``sources``    readers for the extracts, the versioned table store and the
  batch audit ledger
* ``plans``      the table loads, the whole-warehouse run and reports over it
* ``streaming``  Structured Streaming jobs that keep the facts up to date
"""

from dimforge.settings import HIGH_DATE, LOW_DATE, LoadClock

__all__ = ["HIGH_DATE", "LOW_DATE", "LoadClock"]
