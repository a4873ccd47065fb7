"""The operational extracts the warehouse loads from, one Parquet table each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_ts = TimestampNTZType()
_s = StringType()
_l = LongType()

# Declared source schemas; every column is nullable as delivered.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "person": _schema(("id", _l), ("givenname", _s), ("familyname", _s), ("birthdate", _ts)),
    "school": _schema(
        ("id", _l), ("number", _s), ("name", _s), ("regionnumber", _s), ("opened", _ts),
        ("region", _s), ("postalcode", _s), ("istestschool", BooleanType()),
    ),
    "school_statistic": _schema(("schoolid", _l), ("calculationdate", _ts), ("ftecapacity", DecimalType(6, 2))),
    "child": _schema(("id", _l), ("schoolid", _l), ("isdropinonly", BooleanType())),
    "employee": _schema(("id", _l), ("schoolid", _l), ("jobtitle", _s)),
    "employee_event": _schema(("employeeid", _l), ("type", _s), ("dateofoccurrence", _ts)),
    "child_event": _schema(
        ("id", _l), ("childid", _l), ("type", _s), ("dateofoccurrence", _ts), ("newprimaryprogram", IntegerType()),
    ),
    "program_transition": _schema(
        ("childid", _l), ("actualtransitiondate", _ts), ("nextprimaryprogram", IntegerType()), ("version", _l),
    ),
    "incidentbase": _schema(
        ("incidentid", _s), ("accountnumber", _s), ("subjectid", _s), ("createdon", _ts), ("description", _s),
    ),
    "subjectbase": _schema(("subjectid", _s), ("title", _s)),
    "visit_form": _schema(("form_id", IntegerType()), ("form_name", _s)),
    "site_review": _schema(
        ("review_id", _l), ("form_id", IntegerType()), ("school_number", _s), ("time_stamp", _ts),
        ("results", _s), ("finalscore", DecimalType(10, 4)), ("submitted", BooleanType()),
    ),
}


class Extracts:
    """Source tables under one folder (``<folder>/<name>.parquet``).

    ``overrides`` replaces individual tables with DataFrames, for example a
    later snapshot of one source; every other table is read from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    def with_tables(self, **tables: DataFrame) -> "Extracts":
        merged = {**self.overrides, **tables}
        return Extracts(self.spark, self.folder, merged)
