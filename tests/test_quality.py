"""Each data test finds a made-up violation and passes clean rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenaflow.operators import quality as QA

T = dt.datetime(2026, 1, 1)
PM = "namespace string, run_id string, match_id string, player_id string, kills int, damage int, placement int"
STATUS = "namespace string, run_id string, match_id string, status string, processed_at timestamp"
WINDOW = ("namespace string, run_id string, server_id string, window_start timestamp, packet_loss_pct double, latency_p95_ms double, "
          "tick_ms double, packets_sent bigint")
SESSION = ("namespace string, run_id string, server_id string, player_id string, session_id string, sequence bigint, connected boolean, "
           "source_last_event_at timestamp")


def players(spark, *rows):
    return spark.createDataFrame([("live", "r", "m", *r) for r in rows], PM)


def status(spark, value="final"):
    return spark.createDataFrame([("live", "r", "m", value, T)], STATUS)


def sessions(spark, *rows):
    return spark.createDataFrame([("live", "r", "s", *r, T) for r in rows], SESSION)


@pytest.fixture(scope="module")
def good(spark):
    return players(spark, ("a", 1, 100, 1), ("b", 0, 0, 2))


def test_unique_and_not_null(spark):
    keys = spark.createDataFrame([("k",), ("k",), ("l",), (None,), (None,)], "key string")
    assert [tuple(r) for r in QA.check_unique([("m", keys, "key")]).collect()] == [("m", "k", 2)]
    assert [tuple(r) for r in QA.check_not_null([("m", keys, "key")]).collect()] == [("m", 2)]
    clean = keys.where("key = 'l'")
    assert QA.check_unique([("m", clean, "key")]).isEmpty() and QA.check_not_null([("m", clean, "key")]).isEmpty()


def test_accepted_values(spark):
    events = spark.createDataFrame([("damage_dealt",), ("teleport",), (None,)], "event_type string")
    board = spark.createDataFrame([("final",), ("draft",)], "status string")
    found = {(r["model"], r["value"], r["rows"]) for r in QA.check_accepted_values(events, board).collect()}
    assert found == {("stg_events", "teleport", 1), ("leaderboard", "draft", 1)}


def test_relationship(spark, good):
    from arenaflow.functions import keys as K

    members = good.where("player_id = 'a'").select(K.player_match_key().alias("player_match_key"))
    windows = spark.createDataFrame([("live", "r", "s", T, 0.0, 1.0, 1.0, 1)], WINDOW)
    servers = windows.select(K.server_key().alias("server_key"))
    assert [(r["model"], r["rows"]) for r in QA.check_relationship(good, members, windows, servers).collect()] == [("fct_player_match", 1)]
    assert [(r["model"], r["rows"]) for r in QA.check_relationship(good.limit(0), members, windows, servers.limit(0)).collect()] == [("fct_server_windows", 1)]


def test_one_winner(spark, good):
    two = players(spark, ("a", 1, 100, 1), ("b", 0, 0, 1))
    assert QA.check_one_winner(good, status(spark)).isEmpty()
    assert QA.check_one_winner(two, status(spark)).first()["winners"] == 2
    assert QA.check_one_winner(good.limit(0), status(spark)).first()["winners"] == 0
    assert QA.check_one_winner(two, status(spark, "running")).isEmpty()


def test_placements_unique(spark, good):
    assert QA.check_placements_unique(good).isEmpty()
    assert QA.check_placements_unique(players(spark, ("a", 0, 0, 2), ("b", 0, 0, 2), ("c", 0, 0, None), ("d", 0, 0, None))).count() == 1


@pytest.mark.parametrize("row", [("b", 1, 0, 2), ("b", 0, 7, 2), ("b", 0, 0, 1)])
def test_reconciled_totals(spark, good, row):
    assert QA.check_reconciled_totals(good, status(spark)).isEmpty()
    assert QA.check_reconciled_totals(players(spark, ("a", 1, 100, 1), row), status(spark)).count() == 1


def test_server_bounds(spark):
    rows = [(0.0, 1.0, 16.0, 1), (None, None, None, None), (-1.0, 1.0, 16.0, 1), (101.0, 1.0, 16.0, 1), (0.0, -1.0, 16.0, 1), (0.0, 1.0, 0.0, 1), (0.0, 1.0, 16.0, 0)]
    windows = spark.createDataFrame([("live", "r", str(i), T, *r) for i, r in enumerate(rows)], WINDOW)
    assert {r["server_id"] for r in QA.check_server_bounds(windows).collect()} == {"2", "3", "4", "5", "6"}


def test_session_counts(spark):
    found = QA.check_session_counts(sessions(spark, ("a", "1", 1, True), ("b", "1", 1, True), ("b", "1", 2, True), ("c", "1", 0, True)))
    assert {r["player_id"] for r in found.collect()} == {"b", "c"}


def test_sessions_closed(spark):
    rows, later = sessions(spark, ("a", "1", 1, True), ("b", "1", 1, False)), F.lit(T + dt.timedelta(seconds=60))
    assert [r["player_id"] for r in QA.check_sessions_closed(rows, status(spark), later).collect()] == ["a"]
    assert QA.check_sessions_closed(rows, status(spark), F.lit(T)).isEmpty()
    assert QA.check_sessions_closed(rows, status(spark, "running"), later).isEmpty()
