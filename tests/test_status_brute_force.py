"""Match status and leaderboard over the sf0.01 facts against a plain-Python version."""

import datetime as dt
import os

import pytest

from arenaflow.operators.ingest import ingest
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import stage

POINTS = {1: 10, 2: 6, 3: 5, **{p: 2 for p in range(4, 11)}}


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "sf0.01", "broker_records.parquet"))
    run = ingest(records, as_of=dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc), stage=stage)
    return Warehouse(stage(run.facts, "facts"))


def latest(rows):
    best = {}
    for r in rows:
        k = (r["namespace"], r["run_id"], r["match_id"])
        if k not in best or (r["sequence"], r["event_id"]) > (best[k]["sequence"], best[k]["event_id"]):
            best[k] = r
    return best


def brute(events):
    defs = latest([e for e in events if e["event_type"] == "match_created"])
    mans = latest([e for e in events if e["event_type"] == "match_finished"])
    kills, damage, places, gameplay, corrected = {}, {}, {}, {}, {}
    for e in events:
        mk = (e["namespace"], e["run_id"], e["match_id"])
        corrected[mk] = corrected.get(mk, False) or e["corrected_at"] is not None
        if e["topic"] == "gameplay.v1":
            gameplay.setdefault(mk, []).append(e)
        pk = mk + (e["player_id"],)
        if e["event_type"] == "player_eliminated":
            kills[pk] = kills.get(pk, 0) + 1
            vk = mk + (e["payload"]["victim_id"],)
            places[vk] = min(places.get(vk, 999), e["payload"]["placement"])
        if e["event_type"] == "damage_dealt":
            damage[pk] = damage.get(pk, 0) + e["payload"]["damage"]
    status, board = {}, {}
    for mk, d in defs.items():
        m = mans.get(mk)
        outcomes = {o["player_id"]: o for o in (m["payload"]["outcomes"] if m else [])}
        rows = []
        for p in dict.fromkeys(d["payload"]["players"]):
            pk = mk + (p,)
            o = outcomes.get(p)
            placement = places.get(pk, 1 if o and o["placement"] == 1 else None)
            rows.append((p, kills.get(pk, 0), damage.get(pk, 0), placement, o))
        if m is None:
            st = "running"
        else:
            g = gameplay.get(mk, [])
            ids = set(m["payload"]["expected_event_ids"])
            matched_players = sum(1 for p, k, dmg, pl, o in rows
                                  if o and pl is not None and (k, dmg, pl) == (o["kills"], o["damage"], o["placement"]))
            complete = (len(g) == m["payload"]["expected_gameplay_count"]
                        and sum(1 for i in ids if any(e["event_id"] == i for e in g)) == len(g)
                        and g and max(e["sequence"] for e in g) == m["payload"]["gameplay_sequence_max"]
                        and matched_players == len(d["payload"]["players"]))
            st = ("corrected" if corrected.get(mk) else "final") if complete else "provisional"
        status[mk] = st
        settled = st in ("final", "corrected")
        scored = []
        for p, k, dmg, pl, _ in rows:
            wins = 1 if settled and pl == 1 else 0
            scored.append((-(k + POINTS.get(pl, 0)), -wins, -k, p.encode(), (p, k, dmg, pl, k + POINTS.get(pl, 0), wins)))
        for rank, s in enumerate(sorted(scored), start=1):
            board[mk + (s[4][0],)] = s[4][1:] + (rank,)
    return status, board


def test_status_and_leaderboard(wh):
    cols = ["namespace", "run_id", "event_id", "event_type", "match_id", "player_id", "sequence", "topic",
            "corrected_at", "payload"]
    events = [r.asDict(recursive=True) for r in wh.events.select(*cols).collect()]
    status, board = brute(events)
    got_status = {(r["namespace"], r["run_id"], r["match_id"]): r["status"] for r in wh.match_status.collect()}
    assert got_status == status
    assert {"running", "provisional", "final"} <= set(status.values())
    got_board = {(r["namespace"], r["run_id"], r["match_id"], r["player_id"]):
                 (r["kills"], r["damage"], r["placement"], r["score"], r["wins"], r["rank"]) for r in wh.leaderboard.collect()}
    assert got_board == board
