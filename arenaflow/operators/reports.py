"""Dashboard measures over the marts.

Ratios divide sums and percentiles are never averaged; a missing measure is
NULL, never 0. Session counts repeat on every server window and are taken
once, never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.clock import seconds_between
from arenaflow.functions.ranking import ranked
from arenaflow.operators.curated import MK, R, SK, loss_pct
from arenaflow.operators.marts import settled


def leaderboard_totals(board: DataFrame) -> DataFrame:
    return board.groupBy(*R).agg(
        F.sum("kills").cast("bigint").alias("kills"),
        F.sum("damage").cast("bigint").alias("damage"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.count_distinct(F.when(settled(F.col("status")), F.col("match_id"))).alias("eligible_matches"),
    )


def match_counts(overview: DataFrame) -> DataFrame:
    def n(*statuses: str) -> Column:
        return F.count_if(F.col("status").isin(*statuses))

    return overview.groupBy(*R).agg(
        n("running").alias("running"), n("provisional").alias("provisional"), n("final").alias("final"),
        n("corrected").alias("corrected"), n("final", "corrected").alias("completed"), F.count("*").alias("total"),
    )


def eligible_placement(status: Column, placement: Column) -> Column:
    return F.when(settled(status), placement)


def player_standings(board: DataFrame) -> DataFrame:
    return board.select(
        *MK, "player_id", "kills", "damage", "score", "wins", "rank", "status",
        eligible_placement(F.col("status"), F.col("placement")).alias("eligible_placement"),
    )


def match_series(timeline: DataFrame, namespace: str | None = None, run_id: str | None = None,
                 match_ids: list[str] | None = None) -> DataFrame:
    rows = timeline
    if namespace is not None:
        rows = rows.filter(F.col("namespace") == namespace)
    if run_id is not None:
        rows = rows.filter(F.col("run_id") == run_id)
    if match_ids is not None:
        rows = rows.filter(F.col("match_id").isin(*match_ids))
    return rows.groupBy(*R, "window_start", "match_id").agg(
        F.min("alive_players").alias("alive_players"), F.sum("eliminations").cast("bigint").alias("eliminations")
    )


def manifest_completeness(overview: DataFrame) -> DataFrame:
    share = F.when(F.col("expected_gameplay_count") > 0, F.col("matched_ids") / F.col("expected_gameplay_count"))
    return overview.select(
        *MK, "status", "actual_gameplay_count", "matched_ids", "expected_gameplay_count", share.cast("double").alias("completeness")
    )


def server_sessions(health: DataFrame) -> DataFrame:
    """Current counts once per server, with the latest window's p95 and loss."""
    latest = F.max_by(F.struct("latency_p95_ms", "packet_loss_pct"), "window_start")
    return health.groupBy(*SK, "region").agg(
        F.max("current_connections").alias("current_connections"),
        F.max("current_online_players").alias("current_online_players"),
        F.max("window_start").alias("latest_window_start"),
        latest.alias("_latest"),
    ).select(
        *SK, "region", "current_connections", "current_online_players", "latest_window_start",
        F.col("_latest.latency_p95_ms").alias("latest_p95_ms"), F.col("_latest.packet_loss_pct").alias("latest_loss_pct"),
    )


def server_series(health: DataFrame) -> DataFrame:
    agg = health.groupBy(*R, "window_start", "server_id").agg(
        F.max("latency_p95_ms").alias("latency_p95_ms"),
        F.sum("packets_lost").alias("_lost"), F.sum("packets_sent").alias("_sent"),
        F.avg("cpu_pct").alias("cpu_pct"), F.avg("memory_pct").alias("memory_pct"), F.avg("tick_ms").alias("tick_ms"),
        F.avg("target_tick_ms").alias("_target"),
    )
    return agg.select(
        *R, "window_start", "server_id", "latency_p95_ms", loss_pct(F.col("_lost"), F.col("_sent")).alias("packet_loss_pct"),
        "cpu_pct", "memory_pct", "tick_ms", F.try_divide(F.col("tick_ms"), F.col("_target")).alias("tick_budget_ratio"),
    )


def incident_windows(health: DataFrame) -> DataFrame:
    return health.filter(F.col("incident")).select(
        *SK, "region", "window_start", "latency_p95_ms", "packet_loss_pct", "sample_count"
    )


def _badge(status: Column) -> Column:
    open_ = F.bool_or(status.isin("running", "provisional"))
    corrected = F.bool_or(status == "corrected")
    return F.when(open_, F.lit("PROVISIONAL")).when(corrected, F.lit("CORRECTED")).otherwise(F.lit("FINAL"))


def result_badge(board: DataFrame) -> DataFrame:
    return board.groupBy(*R, "player_id").agg(_badge(F.col("status")).alias("badge"))


def _eligible_mean_placement() -> Column:
    return F.avg(F.when((F.col("completed_eligible_matches") == 1) & F.col("placement").isNotNull(), F.col("placement")))


def player_rates(board: DataFrame) -> DataFrame:
    agg = board.groupBy(*R, "player_id").agg(
        F.sum("completed_eligible_matches").cast("bigint").alias("eligible_matches"),
        F.sum("wins").cast("bigint").alias("wins"),
        _eligible_mean_placement().alias("avg_placement"),
    )
    rate = F.when(F.col("eligible_matches") > 0, F.col("wins") / F.col("eligible_matches")).cast("double")
    return agg.select(*R, "player_id", "eligible_matches", "wins", rate.alias("win_rate"), "avg_placement")


def cross_match_standings(rows: DataFrame) -> DataFrame:
    """Per player over the given leaderboard rows of one run, ranked afresh."""
    agg = rows.groupBy(*R, "player_id").agg(
        F.count("*").alias("matches"),
        F.sum("score").cast("bigint").alias("total_score"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("kills").cast("bigint").alias("kills"),
        F.sum("damage").cast("bigint").alias("damage"),
        _eligible_mean_placement().cast("double").alias("avg_eligible_placement"),
        _badge(F.col("status")).alias("badge"),
    )
    return ranked(agg, R, [F.col("total_score").desc(), F.col("wins").desc(), F.col("kills").desc(), F.col("player_id").asc()], "rank").withColumn("rank", F.col("rank").cast("int"))


def staleness(fresh: DataFrame, overview: DataFrame, metrics: DataFrame, as_of: Column) -> DataFrame:
    """Data age per run and whether a dashboard should show it as stale.

    Stale only while the run is active, when metric collection is over 20 s
    old or the last checkpoint over 60 s old.
    """
    active = overview.groupBy(*R).agg(F.bool_or(F.col("status").isin("running", "provisional")).alias("_active"))
    upto = metrics.filter(F.col("sampled_at") <= as_of)
    last = upto.agg(F.max("sampled_at")).scalar()
    checkpoint = upto.filter((F.col("metric") == "checkpoint_age_seconds") & (F.col("sampled_at") == last)).agg(F.max("value")).scalar()
    joined = fresh.join(active, R, "left").select(
        "*", seconds_between(as_of, last).alias("collection_age_seconds"), checkpoint.alias("checkpoint_age_seconds")
    )
    is_active = F.coalesce("_active", F.lit(False))
    stale = is_active & F.coalesce(
        (F.col("collection_age_seconds") > 20) | (F.col("checkpoint_age_seconds") > 60), F.lit(False)
    )
    return joined.select(
        *R,
        F.floor(seconds_between(as_of, F.col("processed_at"))).cast("bigint").alias("data_age_seconds"),
        is_active.alias("active"), "collection_age_seconds", "checkpoint_age_seconds", stale.alias("stale"),
    )
