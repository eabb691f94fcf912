"""Places at which made-up records break the contract."""

import json
import os

from arenaflow.operators.ingest import checked_wire
from arenaflow.operators.violations import contract_violations
from arenaflow.session import stage
from tests.builders import Feed, event

GONE = object()
SAMPLE = {"cpu_pct": 1, "memory_pct": 1, "latency_ms": [1], "packets_sent": 1, "packets_lost": 0, "tick_ms": 1, "target_tick_ms": 1,
          "online_players": 0, "incident": False}
OUTCOME = {"player_id": "a", "kills": 1, "damage": 0, "placement": 1}


def changed(body, **fields):
    return {k: v for k, v in (body | fields).items() if v is not GONE}


def finished(outcomes, **fields):
    payload = {"outcomes": outcomes, "expected_gameplay_count": 1, "gameplay_sequence_max": 1, "expected_event_ids": ["x"]}
    return event("match_finished", 1, 0, changed(payload, **fields))


def test_every_faulty_place_is_named(spark):
    started, hit = event("match_started", 1, 0, {"alive": 4}), {"victim_id": "b", "damage": 50, "health_before": 100, "health_after": 50}
    session = event("player_connected", 1, 0, {"session_id": "a", "connected": True})
    cases = [
        (changed(started, sequence=0, extra=1, match_id=GONE, run_id=""), {"/sequence": "value", "/extra": "unexpected", "/match_id": "missing", "/run_id": "value"}),
        (changed(started, **{"a/b~c": {"deep": 1}}), {"/a~1b~0c": "unexpected"}),
        (changed(started, sequence="1", simulated=False, schema_version=2), {"/sequence": "type", "/simulated": "value", "/schema_version": "value"}),
        (changed(started, sequence=10**30, producer_id=None), {"/sequence": "value", "/producer_id": "type"}),
        (changed(started, payload={"alive": 1.5, "dead": 1}), {"/payload/alive": "type", "/payload/dead": "unexpected"}),
        (changed(started, payload=[]), {"/payload": "type"}),
        (changed(started, payload=GONE, player_id=5), {"/payload": "missing", "/player_id": "type"}),
        (changed(started, event_type="unknown", payload={"anything": 1}), {"/event_type": "value"}),
        (changed(started, event_type=GONE, player_id=GONE), {"/event_type": "missing"}),
        (changed(started, event_type=None, player_id=[1]), {"/event_type": "type", "/player_id": "type"}),
        (session, {"/player_id": "type"}),
        (changed(session, player_id=GONE), {"/player_id": "missing"}),
        (event("damage_dealt", 1, 0, hit | {"damage": 0, "victim_id": None}, player="a"), {"/payload/damage": "value", "/payload/victim_id": "type"}),
        (event("server_sample", 1, 0, SAMPLE | {"latency_ms": [1, "2", None], "tick_ms": 0}),
         {"/payload/latency_ms/1": "type", "/payload/latency_ms/2": "type", "/payload/tick_ms": "value"}),
        (event("server_sample", 1, 0, SAMPLE | {"latency_ms": []}), {"/payload/latency_ms": "value"}),
        (event("server_sample", 1, 0, SAMPLE | {"latency_ms": ["1"] + [1] * 100}), {"/payload/latency_ms": "value", "/payload/latency_ms/0": "type"}),
        (finished([OUTCOME, OUTCOME | {"kills": -1, "more": 0}, 7, changed(OUTCOME, damage=GONE)]),
         {"/payload/outcomes/1/kills": "value", "/payload/outcomes/1/more": "unexpected", "/payload/outcomes/2": "type", "/payload/outcomes/3/damage": "missing"}),
        (finished({}, expected_event_ids="x"), {"/payload/outcomes": "type", "/payload/expected_event_ids": "type"}),
        ([started], {"": "type"}),
        ("text", {"": "type"}),
    ]
    feed = Feed()
    for body, _ in cases:
        feed.send(None, 1, topic="match.v1", raw=json.dumps(body).encode())
    feed.send(started, 1).send(None, 1, topic="match.v1", raw=b"{").send(started, 1, topic="server.v1")  # valid, and faults with reasons of their own
    found = {i: {} for i in range(len(cases))}
    for r in contract_violations(stage(checked_wire(feed.frame(spark)), "wire")).collect():
        assert r["topic"] == "match.v1" and r["path"] not in found[r["kafka_offset"]]
        found[r["kafka_offset"]][r["path"]] = r["problem"]
        body = cases[r["kafka_offset"]][0]
        assert r["producer_id"] == (body["producer_id"] if isinstance(body, dict) else None)
    assert found == {i: places for i, (_, places) in enumerate(cases)}


def test_every_record_rejected_for_its_schema_is_explained(spark, data_dir):
    wire = stage(checked_wire(spark.read.parquet(os.path.join(data_dir, "sf0.01", "broker_records.parquet"))), "wire").where("reason = 'schema'")
    place = ["topic", "partition_id", "kafka_offset"]
    rejected, explained = wire.select(*place), contract_violations(wire).select(*place).distinct()
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, explained.collect()))
