"""Player measures against brute force over small made-up games."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from arenaflow.operators.play import elimination_map, impossible_actions, online_history

PAYLOAD = "STRUCT<victim_id: STRING, health_before: INT, health_after: INT, x: DOUBLE, y: DOUBLE, session_id: STRING, connected: BOOLEAN>"
EVENTS = ("namespace STRING, run_id STRING, match_id STRING, server_id STRING, topic STRING, event_id STRING, event_type STRING, "
          f"sequence BIGINT, player_id STRING, event_time TIMESTAMP, payload {PAYLOAD}")
FIELDS = ("victim_id", "health_before", "health_after", "x", "y", "session_id", "connected")
START = dt.datetime(2026, 1, 1)


def fact(event_id, event_type, sequence, player, run="r", match="m", namespace="live", seconds=0, **payload):
    topic = "gameplay.v1" if event_type in ("damage_dealt", "player_eliminated", "player_position_sample") else "session.v1"
    return (namespace, run, match, "s", topic, event_id, event_type, sequence, player, START + dt.timedelta(seconds=seconds),
            tuple(payload.get(f) for f in FIELDS))


def made_up_game(seed):
    """Random events, most of them against the rules, with repeated and missing numbers."""
    rng = random.Random(seed)
    rows = []
    for i in range(160):
        kind = rng.choice(["damage_dealt", "damage_dealt", "player_eliminated", "player_position_sample"])
        who, victim, health = rng.choice("abcde"), rng.choice("abcdef"), rng.choice([100, 50])
        payload = {"damage_dealt": {"victim_id": victim, "health_before": health, "health_after": health - 50},
                   "player_eliminated": {"victim_id": victim},
                   "player_position_sample": {"x": rng.choice([0.0, 49.9, 50.0, 1000.0, rng.uniform(0, 1000)]), "y": rng.uniform(0, 1000)}}[kind]
        rows.append(fact(f"e{i:03}", kind, rng.randint(1, 60), who, run=rng.choice(["r", "q"]), match=rng.choice("mn"), **payload))
    return rows


def as_dicts(rows):
    names = [c.split()[0] for c in EVENTS.split(", payload")[0].split(", ")]
    return [dict(zip(names, r)) | dict(zip(FIELDS, r[-1])) for r in rows]


def broken_rules(rows):
    out = set()
    games = {}
    for e in as_dicts(rows):
        games.setdefault((e["namespace"], e["run_id"], e["match_id"]), []).append(e)
    for game, events in games.items():
        dead, health, numbers = set(), {}, {e["sequence"] for e in events}
        for e in sorted(events, key=lambda e: (e["sequence"], e["event_id"])):
            victim, rules = e["victim_id"], []
            rules += ["dead_actor"] if e["player_id"] in dead else []
            rules += ["dead_victim"] if victim in dead else []
            if e["event_type"] == "damage_dealt":
                rules += ["wrong_health"] if e["health_before"] != health.get(victim, 100) else []
                health[victim] = e["health_after"]
            if e["event_type"] == "player_eliminated":
                rules += ["not_dead"] if health.get(victim, 100) else []
                dead.add(victim)
            proven = numbers >= set(range(1, e["sequence"] + 1))
            out |= {(*game, e["event_id"], rule, e["sequence"], e["player_id"], proven) for rule in rules}
    return out


@pytest.mark.parametrize("chunk", [7, 100_000])
def test_broken_rules_equal_brute_force(spark, chunk):
    rows = made_up_game(chunk) + [fact("p1", "damage_dealt", 1, "a", match="whole", victim_id="b", health_before=50, health_after=0),
                                  fact("p3", "player_eliminated", 3, "a", match="whole", victim_id="c"),
                                  fact("p2", "player_eliminated", 2, "a", match="whole", victim_id="b")]
    found = [tuple(r) for r in impossible_actions(spark.createDataFrame(rows, EVENTS), chunk).collect()]
    expected = broken_rules(rows)
    assert len(found) == len(expected) and set(found) == expected
    assert {r[4] for r in found} == {"dead_actor", "dead_victim", "wrong_health", "not_dead"} and {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("chunk", [7, 100_000])
def test_eliminations_lie_where_the_victim_was_last_seen(spark, chunk):
    rows = made_up_game(chunk + 1) + [fact("other", "player_eliminated", 1, "a", namespace="replay-x", victim_id="b")]
    maps = {("live", "r", "m"): "harbor", ("live", "r", "n"): "Harbor", ("live", "q", "m"): "harbor"}
    expected = {}
    live = [e for e in as_dicts(rows) if (e["namespace"], e["run_id"], e["match_id"]) in maps]
    cell = lambda v: min(int(v // 50), 19)
    for e in live:
        key = (e["namespace"], e["run_id"], e["match_id"])
        if e["event_type"] == "player_position_sample":
            expected.setdefault((maps[key], cell(e["x"]), cell(e["y"])), [0, 0])[0] += 1
        if e["event_type"] == "player_eliminated":
            seen = [o for o in live if o["event_type"] == "player_position_sample" and (o["namespace"], o["run_id"], o["match_id"]) == key
                    and o["player_id"] == e["victim_id"] and o["sequence"] < e["sequence"]]
            last = max(seen, key=lambda o: (o["sequence"], o["event_id"]), default=None)
            expected.setdefault((maps[key], *((cell(last["x"]), cell(last["y"])) if last else (None, None))), [0, 0])[1] += 1
    definitions = spark.createDataFrame([(*k, m) for k, m in maps.items()], "namespace STRING, run_id STRING, match_id STRING, map STRING")
    found = elimination_map(spark.createDataFrame(rows, EVENTS), definitions, chunk=chunk).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert ("harbor", None, None) in expected


def test_a_cell_must_divide_the_map(spark):
    with pytest.raises(ValueError):
        elimination_map(None, None, cell=300)


@pytest.mark.parametrize("chunk_seconds", [5, 86_400])
def test_online_players_equal_brute_force(spark, chunk_seconds):
    rng = random.Random(chunk_seconds)
    rows = []
    for i in range(120):
        up = rng.random() < 0.6
        rows.append(fact(f"e{i:03}", "player_connected" if up else "player_disconnected", rng.randint(1, 50), rng.choice("abc"), run=rng.choice("rq"),
                         seconds=rng.randint(0, 40), session_id=rng.choice(["1", "2"]), connected=up))
    expected = set()
    for run in "rq":
        own = [e for e in as_dicts(rows) if e["run_id"] == run]
        for instant in {e["event_time"] for e in own}:
            state = {}
            for e in sorted((e for e in own if e["event_time"] <= instant), key=lambda e: (e["sequence"], e["event_id"])):
                state[e["player_id"], e["session_id"]] = e["connected"]
            connected = [who for (who, _), up in state.items() if up]
            expected.add(("live", run, "s", instant, len(connected), len(set(connected))))
    found = [tuple(r) for r in online_history(spark.createDataFrame(rows, EVENTS), chunk_seconds).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_no_events_give_no_rows(spark):
    none = spark.createDataFrame([], EVENTS)
    definitions = none.select("namespace", "run_id", "match_id", F.lit("harbor").alias("map"))
    assert online_history(none).isEmpty() and impossible_actions(none).isEmpty() and elimination_map(none, definitions).isEmpty()
