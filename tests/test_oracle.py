"""Queries with reference SQL return the same rows as DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from arenaflow.operators.oracle import STATED, reference_sql
from arenaflow.plans import folder

TABLES = ("broker_records", "partition_offsets", "metric_scrapes", "checkpoint_history", "maintenance_runs", "placement_points")


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_matches_reference_sql(spark, data_dir, scale, name):
    base = os.path.join(data_dir, scale)
    got = getattr(folder, name)(spark, base)
    columns = got.columns
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    rel = con.sql(reference_sql(name))
    expected = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    assert rows_of(got.collect(), columns) == rows_of(expected, columns)
