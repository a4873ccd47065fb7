"""Compare jobs with their plain-SQL statements, run on DuckDB over the same extracts."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from dimforge.plans import jobs
from dimforge.plans.oracles import ORACLE_SQL
from dimforge.sources.extracts import SOURCE_SCHEMAS


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql, columns):
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = _duck(folder, ORACLE_SQL[name], df.columns)
    assert len(got) == len(want)
    assert got == want
