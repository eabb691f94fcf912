"""Dashboard measures, picks and standings over small hand-made marts with hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenaflow.operators import marts, reports

RUN = ("live", "r1")
T0, T1 = dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 10)
BOARD = (
    "namespace string, run_id string, match_id string, player_id string, kills int, damage int, placement int, "
    "status string, wins int, completed_eligible_matches int, score int, rank int, region string, map string, "
    "server_id string, started_at timestamp"
)
HEALTH = (
    "namespace string, run_id string, server_id string, region string, window_start timestamp, sample_count bigint, "
    "cpu_pct double, memory_pct double, tick_ms double, target_tick_ms double, packets_lost bigint, packets_sent bigint, "
    "incident boolean, latency_p95_ms double, packet_loss_pct double, current_connections bigint, current_online_players bigint"
)


@pytest.fixture(scope="module")
def board(spark):
    """p1 wins a final match and leads a running one; p2 has a corrected match as well; p3 has no placement."""
    rows = [
        ("m1", "p1", 3, 300, 1, "final", 1, 1, 13, 1, "eu", "harbor", "s1", T0),
        ("m1", "p2", 1, 120, 2, "final", 0, 1, 7, 2, "eu", "harbor", "s1", T0),
        ("m2", "p1", 2, 200, 1, "running", 0, 0, 12, 1, None, "ridge", "s2", T1),
        ("m3", "p2", 0, 10, 4, "corrected", 0, 1, 2, 1, "us", "ridge", "s2", T1),
        ("m3", "p3", 2, 50, None, "corrected", 0, 1, 2, 2, "us", "ridge", "s2", T1),
    ]
    return spark.createDataFrame([RUN + r for r in rows], BOARD)


@pytest.fixture(scope="module")
def health(spark):
    rows = [
        ("s1", "eu", T0, 5, 40.0, 50.0, 20.0, 10.0, 4, 100, True, 90.0, 4.0, 7, 9),
        ("s1", "eu", T1, 5, 60.0, 50.0, 10.0, 10.0, 0, 100, False, 30.0, 0.0, 7, 9),
        ("s2", "us", T0, 1, 10.0, 10.0, 5.0, 0.0, 0, 0, None, None, None, 0, 0),
    ]
    return spark.createDataFrame([RUN + r for r in rows], HEALTH)


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_totals_count_settled_matches_once(board):
    assert values(reports.leaderboard_totals(board), "kills", "damage", "wins", "eligible_matches") == [(8, 680, 1, 2)]


def test_player_measures(board):
    assert values(reports.result_badge(board), "player_id", "badge") == [("p1", "PROVISIONAL"), ("p2", "CORRECTED"), ("p3", "CORRECTED")]
    assert values(reports.player_rates(board), "player_id", "eligible_matches", "wins", "win_rate", "avg_placement") == [
        ("p1", 1, 1, 1.0, 1.0), ("p2", 2, 0, 0.0, 3.0), ("p3", 1, 0, 0.0, None)]
    assert values(reports.player_standings(board), "match_id", "player_id", "eligible_placement") == [
        ("m1", "p1", 1), ("m1", "p2", 2), ("m2", "p1", None), ("m3", "p2", 4), ("m3", "p3", None)]


def test_cross_match_standings_rank_by_score_then_wins_then_kills(board):
    found = reports.cross_match_standings(board)
    assert values(found, "rank", "player_id", "matches", "total_score", "avg_eligible_placement") == [
        (1, "p1", 2, 25, 1.0), (2, "p2", 2, 9, 3.0), (3, "p3", 1, 2, None)]
    tied = reports.cross_match_standings(board.filter("match_id = 'm3'"))
    assert values(tied, "rank", "player_id") == [(1, "p3"), (2, "p2")]


def test_picks_from_one_run(board):
    assert [(r["match_id"], r["player_id"]) for r in marts.top_players(board, *RUN, n=3).collect()] == [("m1", "p1"), ("m2", "p1"), ("m3", "p2")]
    assert [(r["player_id"], r["eligible_placement"]) for r in marts.final_placements(board, *RUN).collect()] == [
        ("p1", 1), ("p2", 2), ("p2", 4), ("p1", None), ("p3", None)]
    assert values(marts.scope(board, *RUN, regions=["eu", "us"], maps=["ridge"]), "match_id", "player_id") == [("m3", "p2"), ("m3", "p3")]
    assert marts.scope(board, "live", "other").isEmpty()
    with pytest.raises(ValueError):
        marts.scope(board, *RUN, regions=[])


def test_match_counts_and_completeness(spark):
    rows = [("m1", "final", 9, 9, 10), ("m2", "running", 4, 0, None), ("m3", "corrected", 5, 5, 5), ("m4", "provisional", 0, 0, 0)]
    overview = spark.createDataFrame([RUN + r for r in rows], "namespace string, run_id string, match_id string, status string, "
                                     "actual_gameplay_count bigint, matched_ids bigint, expected_gameplay_count bigint")
    assert values(reports.match_counts(overview), "running", "provisional", "final", "corrected", "completed", "total") == [(1, 1, 1, 1, 2, 4)]
    assert values(reports.manifest_completeness(overview), "match_id", "completeness") == [("m1", 0.9), ("m2", None), ("m3", 1.0), ("m4", None)]


def test_match_series_filters_and_sums(spark):
    rows = [("m1", T0, 4, 1), ("m1", T0, 3, 2), ("m2", T1, 8, 0)]
    timeline = spark.createDataFrame([RUN + r for r in rows], "namespace string, run_id string, match_id string, "
                                     "window_start timestamp, alive_players int, eliminations bigint")
    assert values(reports.match_series(timeline), "match_id", "alive_players", "eliminations") == [("m1", 3, 3), ("m2", 8, 0)]
    assert values(reports.match_series(timeline, *RUN, match_ids=["m2"]), "match_id") == [("m2",)]


def test_server_measures(health):
    assert values(reports.server_sessions(health), "server_id", "current_connections", "latest_window_start", "latest_p95_ms", "latest_loss_pct") == [
        ("s1", 7, T1, 30.0, 0.0), ("s2", 0, T0, None, None)]
    assert values(reports.server_series(health), "server_id", "window_start", "packet_loss_pct", "tick_budget_ratio") == [
        ("s1", T0, 4.0, 2.0), ("s1", T1, 0.0, 1.0), ("s2", T0, None, None)]
    assert values(reports.incident_windows(health), "server_id", "window_start") == [("s1", T0)]


def test_freshness_counts_pending_late_facts(spark):
    rows = [(T0, T1, True, None), (T1, T0, True, T1), (T0, T0, False, None)]
    facts = spark.createDataFrame([RUN + r for r in rows], "namespace string, run_id string, event_time timestamp, processed_at timestamp, "
                                  "excessively_late boolean, corrected_at timestamp")
    assert values(marts.freshness(facts, F.lit(T1)), "source_last_event_at", "processed_at", "pending_late") == [(T1, T1, 1)]


@pytest.mark.parametrize("status, collected, checkpoint_age, stale", [
    ("running", 20, 60.0, False), ("running", 21, 5.0, True), ("provisional", 5, 61.0, True), ("final", 99, 99.0, False)])
def test_only_active_runs_go_stale(spark, status, collected, checkpoint_age, stale):
    now = T0 + dt.timedelta(seconds=100)
    fresh = spark.createDataFrame([(*RUN, T0)], "namespace string, run_id string, processed_at timestamp")
    overview = spark.createDataFrame([(*RUN, status)], "namespace string, run_id string, status string")
    samples = [(now - dt.timedelta(seconds=collected), "checkpoint_age_seconds", checkpoint_age), (now + dt.timedelta(seconds=1), "later", 0.0)]
    metrics = spark.createDataFrame(samples, "sampled_at timestamp, metric string, value double")
    found = reports.staleness(fresh, overview, metrics, F.lit(now))
    assert values(found, "data_age_seconds", "collection_age_seconds", "stale") == [(100, collected, stale)]


def test_server_health_joins_regions_and_session_counts(spark):
    ids = "namespace string, run_id string, server_id string"
    names = [c for c in marts.SERVER_HEALTH_COLUMNS[4:] if not c.startswith("current_") and c != "mart_updated_at"]
    windows = spark.createDataFrame([RUN + (s,) for s in ("s1", "s2", "s3")], ids).select("*", *(F.lit(1).alias(c) for c in names))
    servers = spark.createDataFrame([RUN + r for r in [("s1", "eu"), ("s1", "us"), ("s2", "eu")]], f"{ids}, region string")
    counts = spark.createDataFrame([(*RUN, "s1", 7, 5)], f"{ids}, connections bigint, online_players bigint")
    found = marts.server_health(windows, servers, counts, F.lit(T0))
    assert values(found, "server_id", "region", "current_connections", "current_online_players") == [
        ("s1", "eu", 7, 5), ("s1", "us", 7, 5), ("s2", "eu", 0, 0)]
