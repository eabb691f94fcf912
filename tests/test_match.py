"""The hand-computed match and its variations, through ingest, curated relations and marts."""

import datetime as dt
import random

import pytest

from arenaflow.operators.ingest import ingest
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import stage
from tests.builders import Feed, at, event, filler, hand_match

AS_OF = dt.datetime(2026, 1, 1, 1, tzinfo=dt.timezone.utc)


class Staged:
    def __init__(self, run):
        self.run = run
        self.facts = stage(run.facts, "facts")


def warehouse(spark, feed, corrections=None):
    run = Staged(ingest(feed.frame(spark), as_of=AS_OF, stage=stage))
    return Warehouse(run.facts, corrections=corrections, as_of=AS_OF), run


def board(wh):
    rows = wh.leaderboard.filter("match_id = 'm1'").orderBy("rank").collect()
    return [(r["player_id"], r["kills"], r["damage"], r["placement"], r["score"], r["wins"], r["rank"]) for r in rows]


def status(wh):
    return {r["match_id"]: r["status"] for r in wh.match_status.collect()}


EXPECTED = [("p1", 2, 200, 1, 12, 1, 1), ("p2", 1, 100, 2, 7, 0, 2), ("p3", 0, 0, 3, 5, 0, 3), ("p4", 0, 0, 4, 2, 0, 4)]


def test_complete_match(spark):
    wh, run = warehouse(spark, hand_match(Feed()))
    assert run.facts.count() == 15
    assert board(wh) == EXPECTED
    assert status(wh) == {"m1": "final"}
    timeline = [(r["window_start"], r["alive_players"], r["eliminations"]) for r in wh.match_timeline.orderBy("window_start").collect()]
    assert timeline == [(at(0).replace(tzinfo=None), 3, 1), (at(10).replace(tzinfo=None), 2, 1), (at(30).replace(tzinfo=None), 1, 1)]
    window = wh.server_windows.collect()
    assert len(window) == 1 and window[0]["latency_p95_ms"] == pytest.approx(38.5) and window[0]["packet_loss_pct"] == pytest.approx(2.0)
    assert window[0]["status"] == "provisional"
    assert wh.sessions.filter("connected").count() == 0


def test_no_manifest_is_running(spark):
    wh, _ = warehouse(spark, hand_match(Feed(), with_manifest=False))
    assert status(wh) == {"m1": "running"}
    rows = board(wh)
    assert [r[0] for r in rows] == ["p2", "p3", "p1", "p4"]
    p1 = [r for r in rows if r[0] == "p1"][0]
    assert p1[3] is None and p1[4] == 2


def test_manifest_and_creation_only_is_provisional(spark):
    wh, _ = warehouse(spark, hand_match(Feed(), with_events=False))
    assert status(wh) == {"m1": "provisional"}
    p1 = [r for r in board(wh) if r[0] == "p1"][0]
    assert p1[4] == 10 and p1[5] == 0


def test_manifest_alone_gives_no_status_row(spark):
    feed = Feed()
    hand_match(feed)
    feed.rows = [r for r in feed.rows if b"match_finished" in (r[1] or b"")]
    wh, run = warehouse(spark, feed)
    assert run.facts.count() == 1 and wh.match_status.count() == 0


def test_shuffled_and_resent_twice(spark):
    base = hand_match(Feed())
    bodies = [r[1] for r in base.rows]
    topics = [r[2] for r in base.rows]
    feed = Feed()
    order = list(range(len(bodies))) * 3
    random.Random(7).shuffle(order)
    for n, i in enumerate(order):
        feed.send(None, 40 + n * 0.01, topic=topics[i], raw=bodies[i])
    wh, run = warehouse(spark, feed)
    assert run.facts.count() == 15
    assert board(wh) == EXPECTED
    assert status(wh) == {"m1": "final"}


def test_twenty_seconds_late_is_not_flagged(spark):
    feed = hand_match(Feed(), late_hit=20)
    filler(feed, 0, 60)
    wh, run = warehouse(spark, feed)
    assert run.facts.filter("excessively_late").count() == 0
    assert status(wh)["m1"] == "final"


def test_undeclared_position_sample_turns_provisional(spark):
    feed = hand_match(Feed())
    feed.send(event("player_position_sample", 10, 20, {"x": 1.0, "y": 2.0, "alive": 2}, player="p1"), 20.5)
    wh, _ = warehouse(spark, feed)
    assert status(wh)["m1"] == "provisional"


def test_second_sample_in_window(spark):
    feed = hand_match(Feed())
    feed.send(event("server_sample", 2, 2, {
        "cpu_pct": 40.0, "memory_pct": 50.0, "latency_ms": [200], "packets_sent": 1000, "packets_lost": 60,
        "tick_ms": 16.0, "target_tick_ms": 15.625, "online_players": 4, "incident": True}), 2.5)
    wh, _ = warehouse(spark, feed)
    w = wh.server_windows.collect()[0]
    assert w["latency_p95_ms"] == pytest.approx(168.0)
    assert w["packet_loss_pct"] == pytest.approx(5.636364, rel=1e-6)
    assert w["sample_count"] == 2 and w["incident"] is True


def test_disconnect_before_connect_stays_closed(spark):
    feed = Feed()
    feed.send(event("player_disconnected", 2, 5, {"session_id": "a", "connected": False}, player="p1"), 5.5)
    feed.send(event("player_connected", 1, 0, {"session_id": "a", "connected": True}, player="p1"), 6.0)
    wh, _ = warehouse(spark, feed)
    rows = wh.sessions.collect()
    assert len(rows) == 1 and rows[0]["connected"] is False and rows[0]["sequence"] == 2


def test_equal_scores_rank_by_kills(spark):
    feed = Feed()
    players = ["p1", "p2", "p3", "p4"]
    feed.send(event("match_created", 1, 0, {"players": players, "region": "eu", "map": "m", "duration_seconds": 60}), 0.5)
    elims = [("p3", "p4", 4, 3), ("p1", "p3", 3, 2), ("p1", "p2", 2, 1)]
    for i, (a, v, place, alive) in enumerate(elims):
        feed.send(event("player_eliminated", i + 1, 1 + i, {"victim_id": v, "placement": place, "alive": alive},
                        event_id=f"e{i}", player=a), 1.5 + i)
    wh, _ = warehouse(spark, feed)
    rows = {r[0]: r for r in board(wh)}
    assert rows["p2"][4] == 6 and rows["p3"][4] == 6
    assert rows["p3"][6] < rows["p2"][6]
