"""Latency rollups over the sf0.01 facts against an independent computation."""

import datetime as dt
import math
import os

import pytest

from arenaflow.operators.ingest import ingest
from arenaflow.operators.rollups import latency_p95_rollup
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import stage


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.01", "broker_records.parquet"))
    run = ingest(records, as_of=dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc), stage=stage)
    return Warehouse(stage(run.facts, "facts"))


def test_ten_second_server_rollup_equals_window_p95(wh):
    rollup = {(r["namespace"], r["run_id"], r["group"], r["window_start"]): r["latency_p95_ms"]
              for r in latency_p95_rollup(wh.events, wh.dim_servers, 10, "server").collect()}
    windows = {(r["namespace"], r["run_id"], r["server_id"], r["window_start"]): r["latency_p95_ms"]
               for r in wh.window_latency.collect()}
    assert rollup.keys() == windows.keys()
    for key, value in windows.items():
        assert rollup[key] == pytest.approx(value)


def test_region_rollup_matches_brute_force(wh):
    regions = {}
    for r in wh.dim_servers.collect():
        regions.setdefault((r["namespace"], r["run_id"], r["server_id"]), []).append(r["region"])
    pooled = {}
    for r in wh.events.filter("event_type = 'server_sample'").select(
            "namespace", "run_id", "server_id", "event_time", "payload.latency_ms").collect():
        start = r["event_time"].replace(second=0, microsecond=0)
        for region in regions.get((r["namespace"], r["run_id"], r["server_id"]), []):
            pooled.setdefault((r["namespace"], r["run_id"], region, start), []).extend(r["latency_ms"])
    got = {(r["namespace"], r["run_id"], r["group"], r["window_start"]): (r["observations"], r["latency_p95_ms"])
           for r in latency_p95_rollup(wh.events, wh.dim_servers, 60, "region").collect()}
    assert got.keys() == pooled.keys()
    for key, values in pooled.items():
        v = sorted(values)
        pos = 0.95 * (len(v) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert got[key][0] == len(v)
        assert got[key][1] == pytest.approx(v[lo] + (pos - lo) * (v[hi] - v[lo]))
