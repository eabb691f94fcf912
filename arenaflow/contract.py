"""Version-1 event contract: topics, event types and the field rules of each payload.

These values define what a valid record is and must stay as stated: the four
source topics, the eleven event types with their topic, and per field its JSON
type and bounds. A bound is (low, high); None leaves that side open; a field in
EXCLUSIVE_LOW must be strictly greater than its low bound.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source topics, in the order reports list them.
TOPICS = ("match.v1", "gameplay.v1", "session.v1", "server.v1")
MATCH_TOPIC, GAMEPLAY_TOPIC, SESSION_TOPIC, SERVER_TOPIC = TOPICS

# Largest accepted body, in UTF-16 code units (256 KiB).
MAX_BODY_UNITS = 262_144
# Event and emission times may run at most this far ahead of ingest.
MAX_CLOCK_AHEAD_MS = 30_000
# Identity patterns, matched against the whole text.
NAMESPACE_PATTERN = r"\A[A-Za-z0-9_-]{1,64}\z"
IDENTITY_PATTERN = r"\A[A-Za-z0-9_.-]{1,128}\z"
REPLAY_NAMESPACE_PATTERN = r"\Areplay-[A-Za-z0-9_-]{1,57}\z"
DEFAULT_NAMESPACE = "live"
INVALID_NAMESPACE = "invalid"
# ISO-8601 instant with a zone: date, T, hours and minutes, optional seconds
# and fraction, then Z or a numeric offset.
INSTANT_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)\z"

SESSION_TYPES = ("player_connected", "player_disconnected", "player_reconnected")

# Event type -> topic it must arrive on.
EVENT_TOPICS = {
    "match_created": MATCH_TOPIC,
    "match_started": MATCH_TOPIC,
    "zone_changed": MATCH_TOPIC,
    "match_finished": MATCH_TOPIC,
    "damage_dealt": GAMEPLAY_TOPIC,
    "player_eliminated": GAMEPLAY_TOPIC,
    "player_position_sample": GAMEPLAY_TOPIC,
    "player_connected": SESSION_TOPIC,
    "player_disconnected": SESSION_TOPIC,
    "player_reconnected": SESSION_TOPIC,
    "server_sample": SERVER_TOPIC,
}
EVENT_TYPES = tuple(EVENT_TOPICS)

# Event types whose player_id must be a string; for the others it is optional
# and may be null.
PLAYER_REQUIRED = {"damage_dealt", "player_eliminated", "player_position_sample", *SESSION_TYPES}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # string, nonempty, int, number, bool, strings, numbers, outcomes, const_int, const_true
    low: float | None = None
    high: float | None = None
    exclusive_low: bool = False
    min_items: int | None = None
    max_items: int | None = None


ENVELOPE_FIELDS = (
    Field("event_id", "nonempty"),
    Field("schema_version", "const_int", 1, 1),
    Field("run_id", "nonempty"),
    Field("producer_id", "nonempty"),
    Field("event_time", "string"),
    Field("emitted_at", "string"),
    Field("sequence", "int", 1, None),
    Field("match_id", "nonempty"),
    Field("server_id", "nonempty"),
    Field("simulated", "const_true"),
    Field("simulation_elapsed_seconds", "number", 0, None),
    Field("event_type", "string"),
    Field("payload", "object"),
)
OPTIONAL_ENVELOPE_FIELDS = ("player_id",)

# One manifest outcome.
OUTCOME_FIELDS = (
    Field("player_id", "string"),
    Field("kills", "int", 0, None),
    Field("damage", "int", 0, None),
    Field("placement", "int", 1, 100),
)

_SESSION_PAYLOAD = (Field("session_id", "string"), Field("connected", "bool"))

# Event type -> its payload fields; every payload field is required and no
# other key is allowed.
PAYLOAD_FIELDS: dict[str, tuple[Field, ...]] = {
    "match_created": (
        Field("players", "strings", min_items=2, max_items=100),
        Field("region", "string"),
        Field("map", "string"),
        Field("duration_seconds", "int", 10, 600),
    ),
    "match_started": (Field("alive", "int", 2, 100),),
    "zone_changed": (Field("phase", "int", 1, 10), Field("radius_m", "number", 0, None, exclusive_low=True)),
    "match_finished": (
        Field("outcomes", "outcomes", min_items=2, max_items=100),
        Field("expected_gameplay_count", "int", 1, None),
        Field("gameplay_sequence_max", "int", 1, None),
        Field("expected_event_ids", "strings", min_items=1),
    ),
    "damage_dealt": (
        Field("victim_id", "string"),
        Field("damage", "int", 1, 100),
        Field("health_before", "int", 1, 100),
        Field("health_after", "int", 0, 99),
    ),
    "player_eliminated": (
        Field("victim_id", "string"),
        Field("placement", "int", 2, 100),
        Field("alive", "int", 1, 99),
    ),
    "player_position_sample": (
        Field("x", "number", 0, 1000),
        Field("y", "number", 0, 1000),
        Field("alive", "int", 1, 100),
    ),
    "player_connected": _SESSION_PAYLOAD,
    "player_disconnected": _SESSION_PAYLOAD,
    "player_reconnected": _SESSION_PAYLOAD,
    "server_sample": (
        Field("cpu_pct", "number", 0, 100),
        Field("memory_pct", "number", 0, 100),
        Field("latency_ms", "numbers", min_items=1, max_items=100),
        Field("packets_sent", "int", 1, None),
        Field("packets_lost", "int", 0, None),
        Field("tick_ms", "number", 0, None, exclusive_low=True),
        Field("target_tick_ms", "number", 0, None, exclusive_low=True),
        Field("online_players", "int", 0, 300),
        Field("incident", "bool"),
    ),
}

# Typed payload: the union of all payload fields. Fields that share a name
# share a type, so one struct covers every event type.
PAYLOAD_DDL = (
    "players ARRAY<STRING>, region STRING, map STRING, duration_seconds INT, "
    "alive INT, phase INT, radius_m DOUBLE, "
    "outcomes ARRAY<STRUCT<player_id: STRING, kills: INT, damage: INT, placement: INT>>, "
    "expected_gameplay_count INT, gameplay_sequence_max INT, expected_event_ids ARRAY<STRING>, "
    "victim_id STRING, damage INT, health_before INT, health_after INT, placement INT, "
    "x DOUBLE, y DOUBLE, session_id STRING, connected BOOLEAN, "
    "cpu_pct DOUBLE, memory_pct DOUBLE, latency_ms ARRAY<DOUBLE>, packets_sent BIGINT, "
    "packets_lost BIGINT, tick_ms DOUBLE, target_tick_ms DOUBLE, online_players INT, incident BOOLEAN"
)

# Rejection reason codes, in the order the rules are applied.
REASONS = (
    "invalid_namespace",
    "too_large",
    "malformed_json",
    "schema",
    "invalid_identity",
    "wrong_topic",
    "inconsistent_health",
    "invalid_packet_counts",
    "negative_latency",
    "invalid_session_transition",
    "invalid_outcomes",
    "invalid_manifest",
    "invalid_timestamp",
    "clock_ahead",
)

# Statuses a match can have.
STATUSES = ("running", "provisional", "final", "corrected")
SETTLED = ("final", "corrected")

LATE_REASON = "older than watermark minus allowed lateness"
