"""Builders of broker records for tests. All events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from arenaflow.contract import EVENT_TOPICS
from arenaflow.sources.wire import RECORD_DDL

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    return at(seconds).isoformat()


def event(event_type, seq, t, payload, event_id=None, player=None, run="r1", match="m1", server="s1", **extra):
    body = {
        "event_id": event_id or f"{match}-{event_type}-{seq}-{t}",
        "schema_version": 1,
        "run_id": run,
        "producer_id": "test",
        "event_time": iso(t),
        "emitted_at": iso(t),
        "sequence": seq,
        "match_id": match,
        "server_id": server,
        "player_id": player,
        "simulated": True,
        "simulation_elapsed_seconds": float(t),
        "event_type": event_type,
        "payload": payload,
    }
    body.update(extra)
    return body


class Feed:
    """Appends records with increasing offsets per (topic, partition)."""

    def __init__(self):
        self.rows = []
        self.offsets = {}

    def send(self, body, ingest_at, topic=None, partition=0, namespace="live", raw=None):
        if topic is None:
            topic = EVENT_TOPICS.get(body["event_type"], "server.v1")
        key = (topic, partition)
        offset = self.offsets.get(key, 0)
        self.offsets[key] = offset + 1
        value = raw if raw is not None else (None if body is None else json.dumps(body).encode())
        headers = [("namespace", namespace.encode())] if namespace is not None else None
        self.rows.append((b"k", value, topic, partition, offset, at(ingest_at), headers))
        return self

    def frame(self, spark):
        return spark.createDataFrame(self.rows, RECORD_DDL)


def hand_match(feed: Feed, late_hit: float = 0.0, with_manifest=True, with_events=True, delay: float = 0.5):
    """The hand-computed four-player match: p1 wins with 2 kills.

    late_hit delays the delivery of gameplay sequence 1 by that many seconds.
    """
    players = ["p1", "p2", "p3", "p4"]
    sends = []
    sends.append((event("match_created", 1, 0, {"players": players, "region": "eu-west", "map": "harbor", "duration_seconds": 60}), 0))
    sends.append((event("match_started", 2, 0, {"alive": 4}), 0))
    sends.append((event("player_connected", 1, 0, {"session_id": "a", "connected": True}, player="p1"), 0))
    sends.append((event("server_sample", 1, 1, {
        "cpu_pct": 40.0, "memory_pct": 50.0, "latency_ms": [10, 20, 30, 40], "packets_sent": 100, "packets_lost": 2,
        "tick_ms": 16.0, "target_tick_ms": 15.625, "online_players": 4, "incident": False}), 1))
    ids = []

    def fight(seq, t, attacker, victim, place, alive):
        out = []
        for k, (tt, health) in enumerate(((t, 100), (t + 1, 50))):
            eid = f"g{seq + k}"
            ids.append(eid)
            out.append((event("damage_dealt", seq + k, tt, {"victim_id": victim, "damage": 50, "health_before": health,
                                                          "health_after": health - 50}, event_id=eid, player=attacker), tt))
        eid = f"g{seq + 2}"
        ids.append(eid)
        out.append((event("player_eliminated", seq + 2, t + 1, {"victim_id": victim, "placement": place, "alive": alive},
                          event_id=eid, player=attacker), t + 1))
        return out

    gameplay = fight(1, 1, "p1", "p4", 4, 3) + fight(4, 11, "p2", "p3", 3, 2) + fight(7, 31, "p1", "p2", 2, 1)
    if with_events:
        for i, (body, t) in enumerate(gameplay):
            sends.append((body, t + (late_hit if i == 0 else 0)))
    if with_manifest:
        outcomes = [
            {"player_id": "p1", "kills": 2, "damage": 200, "placement": 1},
            {"player_id": "p2", "kills": 1, "damage": 100, "placement": 2},
            {"player_id": "p3", "kills": 0, "damage": 0, "placement": 3},
            {"player_id": "p4", "kills": 0, "damage": 0, "placement": 4},
        ]
        sends.append((event("match_finished", 3, 33, {"outcomes": outcomes, "expected_gameplay_count": 9,
                                                      "gameplay_sequence_max": 9, "expected_event_ids": ids}), 33))
    sends.append((event("player_disconnected", 2, 34, {"session_id": "a", "connected": False}, player="p1"), 34))
    for body, t in sorted(sends, key=lambda s: s[1]):
        feed.send(body, t + delay)
    return feed


def filler(feed: Feed, start: float, stop: float, every: float = 5.0, server="s9", run="r-fill", partition=1,
           namespace="live"):
    """Server samples of another run that keep the watermark moving."""
    t, seq = start, 1
    while t <= stop:
        feed.send(event("server_sample", seq, t, {
            "cpu_pct": 10.0, "memory_pct": 10.0, "latency_ms": [5], "packets_sent": 10, "packets_lost": 0,
            "tick_ms": 10.0, "target_tick_ms": 10.0, "online_players": 0, "incident": False},
            run=run, match="soak", server=server), t + 0.2, partition=partition, namespace=namespace)
        t += every
        seq += 1
    return feed
