"""Each invalid case gets its reason code; the first failing rule wins."""

import copy
import json

import pytest

from arenaflow.contract import EVENT_TOPICS
from arenaflow.operators.ingest import checked_wire, ingest
from tests.builders import Feed, event

SAMPLE = event("server_sample", 1, 10, {
    "cpu_pct": 40.0, "memory_pct": 50.0, "latency_ms": [10, 20], "packets_sent": 100, "packets_lost": 2,
    "tick_ms": 16.0, "target_tick_ms": 15.625, "online_players": 4, "incident": False})
HIT = event("damage_dealt", 1, 10, {"victim_id": "p2", "damage": 50, "health_before": 100, "health_after": 50}, player="p1")
FINISH = event("match_finished", 3, 10, {
    "outcomes": [{"player_id": "p1", "kills": 1, "damage": 100, "placement": 1},
                 {"player_id": "p2", "kills": 0, "damage": 0, "placement": 2}],
    "expected_gameplay_count": 2, "gameplay_sequence_max": 2, "expected_event_ids": ["a", "b"]})
LEAVE = event("player_disconnected", 2, 10, {"session_id": "s", "connected": False}, player="p1")


def changed(base, path, value, drop=False):
    body = copy.deepcopy(base)
    target = body
    for key in path[:-1]:
        target = target[key]
    if drop:
        del target[path[-1]]
    else:
        target[path[-1]] = value
    return body


CASES = [
    ("valid sample", SAMPLE, {}, None),
    ("valid hit", HIT, {}, None),
    ("valid manifest", FINISH, {}, None),
    ("valid disconnect", LEAVE, {}, None),
    ("namespace with a space", SAMPLE, {"namespace": "qa canary"}, "invalid_namespace"),
    ("body too large", None, {"raw": ("{" + " " * 262_144 + "}").encode()}, "too_large"),
    ("unclosed brace", None, {"raw": b'{"event_id": "x"'}, "malformed_json"),
    ("trailing text", None, {"raw": (json.dumps(SAMPLE) + " x").encode()}, "malformed_json"),
    ("repeated key", None, {"raw": json.dumps(SAMPLE).replace('"run_id": "r1"', '"run_id": "r1", "run_id": "r1"').encode()}, "malformed_json"),
    ("tombstone", None, {"raw": None}, "schema"),
    ("version 2", changed(SAMPLE, ["schema_version"], 2), {}, "schema"),
    ("simulated false", changed(SAMPLE, ["simulated"], False), {}, "schema"),
    ("sequence 0", changed(SAMPLE, ["sequence"], 0), {}, "schema"),
    ("extra key", changed(SAMPLE, ["extra"], 1), {}, "schema"),
    ("extra payload key", changed(SAMPLE, ["payload", "extra"], 1), {}, "schema"),
    ("missing field", changed(SAMPLE, ["producer_id"], None, drop=True), {}, "schema"),
    ("string for a number", changed(SAMPLE, ["payload", "packets_sent"], "100"), {}, "schema"),
    ("unknown type", changed(SAMPLE, ["event_type"], "server_probe"), {}, "schema"),
    ("hit without player", changed(HIT, ["player_id"], None), {}, "schema"),
    ("latency out of range count", changed(SAMPLE, ["payload", "latency_ms"], []), {}, "schema"),
    ("slash in event id", changed(SAMPLE, ["event_id"], "a/b"), {}, "invalid_identity"),
    ("sample on gameplay topic", SAMPLE, {"topic": "gameplay.v1"}, "wrong_topic"),
    ("health arithmetic", changed(HIT, ["payload", "health_after"], 49), {}, "inconsistent_health"),
    ("more lost than sent", changed(SAMPLE, ["payload", "packets_lost"], 200), {}, "invalid_packet_counts"),
    ("negative latency", changed(SAMPLE, ["payload", "latency_ms"], [10, -1]), {}, "negative_latency"),
    ("disconnect still connected", changed(LEAVE, ["payload", "connected"], True), {}, "invalid_session_transition"),
    ("repeated placement", changed(FINISH, ["payload", "outcomes", 1, "placement"], 1), {}, "invalid_outcomes"),
    ("wrong kill total", changed(FINISH, ["payload", "outcomes", 1, "kills"], 1), {}, "invalid_manifest"),
    ("repeated id", changed(FINISH, ["payload", "expected_event_ids"], ["a", "a"]), {}, "invalid_manifest"),
    ("not a date", changed(SAMPLE, ["event_time"], "yesterday"), {}, "invalid_timestamp"),
    ("no zone", changed(SAMPLE, ["emitted_at"], "2026-01-01T00:00:10"), {}, "invalid_timestamp"),
    ("over 30 s ahead", changed(SAMPLE, ["event_time"], "2026-01-01T00:00:40.501+00:00"), {}, "clock_ahead"),
    # Deliberately odd bodies, made up for the test.
    ("newline after the body", None, {"raw": (json.dumps(SAMPLE | {"event_id": "n1"}) + "\n\t\r ").encode()}, None),
    ("second object", None, {"raw": (json.dumps(SAMPLE) + " {}").encode()}, "malformed_json"),
    ("extra brace", None, {"raw": (json.dumps(SAMPLE) + "}").encode()}, "malformed_json"),
    ("extra bracket", None, {"raw": (json.dumps(SAMPLE) + "]").encode()}, "malformed_json"),
    ("two numbers", None, {"raw": b"1 2"}, "malformed_json"),
    ("number list without brackets", None, {"raw": b"1, 2"}, "malformed_json"),
    ("empty body", None, {"raw": b""}, "malformed_json"),
    ("damage beyond 32 bits", changed(FINISH, ["payload", "outcomes", 0, "damage"], 5_000_000_000), {}, "invalid_manifest"),
    ("kills beyond 64 bits", changed(changed(FINISH, ["payload", "outcomes", 0, "kills"], 9 * 10**18),
                                     ["payload", "outcomes", 1, "kills"], 9 * 10**18), {}, "invalid_manifest"),
    ("30 s ahead", changed(SAMPLE, ["event_time"], "2026-01-01T00:00:40.5+00:00"), {}, None),
]


@pytest.fixture(scope="module")
def reasons(spark):
    feed = Feed()
    coordinates = {}
    for i, (name, body, opts, _) in enumerate(CASES):
        topic = opts.get("topic") or (EVENT_TOPICS.get(body["event_type"], "server.v1") if body else "server.v1")
        kwargs = {"namespace": opts.get("namespace", "live"), "partition": i % 2, "topic": topic}
        if "raw" in opts:
            feed.send(None, 10.5, raw=opts["raw"], **kwargs)
        else:
            feed.send(body, 10.5, **kwargs)
        _, _, t, p, o, _, _ = feed.rows[-1]
        coordinates[name] = (t, p, o)
    wire = checked_wire(feed.frame(spark)).collect()
    by_coord = {(r["topic"], r["partition_id"], r["kafka_offset"]): r["reason"] for r in wire}
    return {name: by_coord[c] for name, c in coordinates.items()}


@pytest.mark.parametrize("name,expected", [(c[0], c[3]) for c in CASES])
def test_reason(reasons, name, expected):
    assert reasons[name] == expected


def test_invalid_namespace_stored_as_invalid(spark):
    feed = Feed().send(SAMPLE, 10.5, namespace="bad space")
    rows = ingest(feed.frame(spark)).rejections.collect()
    assert [(r["namespace"], r["reason"]) for r in rows] == [("invalid", "invalid_namespace")]


def test_rejected_record_claims_no_identity(spark):
    bad = changed(SAMPLE, ["payload", "packets_lost"], 500)
    feed = Feed().send(bad, 10.5).send(SAMPLE, 11.0)
    facts = ingest(feed.frame(spark)).facts.collect()
    assert len(facts) == 1 and facts[0]["kafka_offset"] == 1


def test_poison_records_do_not_stop_valid_ones(spark):
    huge = changed(FINISH, ["payload", "outcomes", 0, "damage"], 5_000_000_000)
    many = changed(changed(FINISH, ["payload", "outcomes", 0, "kills"], 9 * 10**18), ["payload", "outcomes", 1, "kills"], 9 * 10**18)
    run = ingest(Feed().send(huge, 10.5).send(many, 10.6).send(SAMPLE, 11.0).frame(spark))
    assert [r["event_type"] for r in run.facts.collect()] == ["server_sample"]
    assert {r["reason"] for r in run.rejections.collect()} == {"invalid_manifest"}
