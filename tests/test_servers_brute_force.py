"""Sessions, session counts and server windows over the sf0.01 facts against plain Python."""

import datetime as dt
import math
import os

import pytest

from arenaflow.operators.ingest import ingest
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import stage

SESSION_TYPES = ("player_connected", "player_disconnected", "player_reconnected")


@pytest.fixture(scope="module")
def events(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.01", "broker_records.parquet"))
    run = ingest(records, as_of=dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc), stage=stage)
    wh = Warehouse(stage(run.facts, "facts"))
    cols = ["namespace", "run_id", "event_id", "event_type", "server_id", "player_id", "sequence", "event_time",
            "corrected_at", "payload"]
    rows = [r.asDict(recursive=True) for r in wh.events.select(*cols).collect()]
    return wh, rows


def test_sessions_and_counts(events):
    wh, rows = events
    latest = {}
    for e in rows:
        if e["event_type"] in SESSION_TYPES:
            k = (e["namespace"], e["run_id"], e["server_id"], e["player_id"], e["payload"]["session_id"])
            if k not in latest or (e["sequence"], e["event_id"]) > (latest[k]["sequence"], latest[k]["event_id"]):
                latest[k] = e
    got = {(r["namespace"], r["run_id"], r["server_id"], r["player_id"], r["session_id"]): (r["sequence"], r["connected"])
           for r in wh.sessions.collect()}
    assert got == {k: (e["sequence"], e["payload"]["connected"]) for k, e in latest.items()}
    counts = {}
    for k, e in latest.items():
        c = counts.setdefault(k[:3], [0, set()])
        if e["payload"]["connected"]:
            c[0] += 1
            c[1].add(k[3])
    got_counts = {(r["namespace"], r["run_id"], r["server_id"]): (r["connections"], r["online_players"])
                  for r in wh.session_counts.collect()}
    assert got_counts == {k: (c[0], len(c[1])) for k, c in counts.items()}


def test_server_windows(events):
    wh, rows = events
    groups = {}
    for e in rows:
        if e["event_type"] == "server_sample":
            t = e["event_time"]
            start = t.replace(second=t.second - t.second % 10, microsecond=0)
            groups.setdefault((e["namespace"], e["run_id"], e["server_id"], start), []).append(e)
    got = {(r["namespace"], r["run_id"], r["server_id"], r["window_start"]): r for r in wh.server_windows.collect()}
    assert got.keys() == groups.keys()
    for k, samples in groups.items():
        w = got[k]
        p = [s["payload"] for s in samples]
        lat = sorted(x for s in p for x in s["latency_ms"])
        pos = 0.95 * (len(lat) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        sent, lost = sum(s["packets_sent"] for s in p), sum(s["packets_lost"] for s in p)
        assert w["sample_count"] == len(samples)
        assert w["latency_p95_ms"] == pytest.approx(lat[lo] + (pos - lo) * (lat[hi] - lat[lo]))
        assert w["packet_loss_pct"] == pytest.approx(100.0 * lost / sent)
        assert w["cpu_pct"] == pytest.approx(sum(s["cpu_pct"] for s in p) / len(p))
        assert w["incident"] == any(s["incident"] for s in p)
        assert w["status"] == ("corrected" if any(s["corrected_at"] for s in samples) else "provisional")
