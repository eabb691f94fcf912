"""Ingest of the sf0.01 broker records against brute force: first arrival
wins, and the late flags respect the exact watermark within the allowed
micro-batch stepping."""

import datetime as dt
import os

import pytest

from arenaflow.operators.ingest import ingest
from arenaflow.session import stage

IDLE = dt.timedelta(seconds=15)
OUT_OF_ORDER = dt.timedelta(seconds=10)


@pytest.fixture(scope="module")
def run(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.01", "broker_records.parquet"))
    result = ingest(records, as_of=dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc), stage=stage)
    wire = result.wire.select("namespace", "run_id", "event_id", "topic", "partition_id", "kafka_offset",
                              "ingested_at", "usable_event_time", "event_time", "reason").collect()
    facts = result.facts.select("namespace", "run_id", "event_id", "topic", "partition_id", "kafka_offset",
                                "excessively_late").collect()
    return wire, facts


def arrival(r):
    return (r["ingested_at"], r["topic"], r["partition_id"], r["kafka_offset"])


def test_first_arrival_wins(run):
    wire, facts = run
    first = {}
    for r in sorted((r for r in wire if r["reason"] is None), key=arrival):
        first.setdefault((r["namespace"], r["run_id"], r["event_id"]), (r["topic"], r["partition_id"], r["kafka_offset"]))
    got = {(f["namespace"], f["run_id"], f["event_id"]): (f["topic"], f["partition_id"], f["kafka_offset"]) for f in facts}
    assert got == first


def exact_watermarks(wire):
    """Watermark seen by each record, taken after every earlier arrival."""
    run_max, last = {}, {}
    best = None
    seen = {}
    for r in sorted(wire, key=arrival):
        seen[(r["topic"], r["partition_id"], r["kafka_offset"])] = best
        p = (r["topic"], r["partition_id"])
        if r["usable_event_time"] is not None and (run_max.get(p) is None or r["usable_event_time"] > run_max[p]):
            run_max[p] = r["usable_event_time"]
        run_max.setdefault(p, None)
        last[p] = r["ingested_at"]
        active = [q for q in last if last[q] >= r["ingested_at"] - IDLE]
        if all(run_max[q] is not None for q in active):
            candidate = min(run_max[q] for q in active) - OUT_OF_ORDER
            if best is None or candidate > best:
                best = candidate
    return seen


def test_late_flags_follow_the_watermark(run):
    wire, facts = run
    marks = exact_watermarks(wire)
    times = {(r["topic"], r["partition_id"], r["kafka_offset"]): r["event_time"] for r in wire}
    flagged = 0
    for f in facts:
        c = (f["topic"], f["partition_id"], f["kafka_offset"])
        w, et = marks[c], times[c]
        if w is not None and et < w - dt.timedelta(seconds=120):
            assert f["excessively_late"], c
        if w is None or et >= w - dt.timedelta(seconds=60):
            assert not f["excessively_late"], c
        flagged += f["excessively_late"]
    assert flagged > 0
