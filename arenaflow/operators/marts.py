"""Dashboard marts: leaderboard, match overview and timeline, server health, freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions.clock import floor_to
from arenaflow.operators.curated import MK, R, SK, WINDOW_SECONDS

DEFAULT_KILL_POINTS = 1
# Placement points are configuration with one row per place 1..100, so the
# table is broadcast.
MAX_PLACEMENTS = 100

LEADERBOARD_COLUMNS = [
    *MK, "player_id", "server_id", "region", "map", "started_at", "kills", "damage", "placement",
    "expected_kills", "expected_damage", "expected_placement", "source_last_event_at", "processed_at",
    "status", "wins", "completed_eligible_matches", "score", "rank", "mart_updated_at",
]


def settled(status: Column) -> Column:
    return status.isin(*C.SETTLED)


def default_scoring(spark) -> DataFrame:
    """Placement points: 10, 6 and 5 for places 1 to 3, 2 for 4 to 10, else 0."""
    n = F.col("id").cast("int")
    points = F.when(n == 1, 10).when(n == 2, 6).when(n == 3, 5).when(n <= 10, 2).otherwise(0)
    return spark.range(1, MAX_PLACEMENTS + 1).select(n.alias("placement"), points.cast("int").alias("points"))


def leaderboard(pm: DataFrame, status: DataFrame, scoring: DataFrame, as_of: Column,
                kill_points: int = DEFAULT_KILL_POINTS) -> DataFrame:
    """Rostered players of each defined match, scored and ranked within the match.

    score counts whatever the status; wins and completed_eligible_matches only
    for final or corrected matches. Ranks are unique: score, wins and kills
    descending, then player_id in binary order.
    """
    st = status.select(*MK, "status")
    points = F.broadcast(scoring.select("placement", F.col("points").alias("_points")))
    joined = pm.join(st, MK).join(points, "placement", "left")
    eligible = settled(F.col("status"))
    scored = joined.select(
        "*",
        F.when(eligible & (F.col("placement") == 1), 1).otherwise(0).alias("wins"),
        F.when(eligible, 1).otherwise(0).alias("completed_eligible_matches"),
        (F.col("kills") * F.lit(kill_points) + F.coalesce("_points", F.lit(0))).cast("int").alias("score"),
    )
    order = Window.partitionBy(*MK).orderBy(F.col("score").desc(), F.col("wins").desc(), F.col("kills").desc(), F.col("player_id").asc())
    return scored.withColumn("rank", F.row_number().over(order)).withColumn("mart_updated_at", as_of).select(*LEADERBOARD_COLUMNS)


def match_overview(status: DataFrame, as_of: Column) -> DataFrame:
    return status.select(
        *MK, "region", "map", "server_id", "started_at", "finished_at", "status", "actual_gameplay_count", "matched_ids",
        F.when(F.col("status") != "running", F.col("expected_gameplay_count")).alias("expected_gameplay_count"),
        "processed_at", as_of.alias("mart_updated_at"),
    )


def match_timeline(events: DataFrame, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Smallest alive count and eliminations per match window; empty windows absent."""
    relevant = events.filter(F.col("event_type").isin("match_started", "player_position_sample", "player_eliminated"))
    return relevant.groupBy(*MK, floor_to(F.col("event_time"), width_seconds).alias("window_start")).agg(
        F.min("payload.alive").alias("alive_players"),
        F.count_if(F.col("event_type") == "player_eliminated").alias("eliminations"),
        F.max("processed_at").alias("processed_at"),
    )


SERVER_HEALTH_COLUMNS = [
    *SK, "region", "window_start", "sample_count", "cpu_pct", "memory_pct", "tick_ms", "target_tick_ms",
    "packets_lost", "packets_sent", "incident", "latency_p95_ms", "packet_loss_pct", "status",
    "current_connections", "current_online_players", "mart_updated_at",
]


def server_health(windows: DataFrame, servers: DataFrame, counts: DataFrame, as_of: Column) -> DataFrame:
    """Windows with each declared region of their server and its current session
    counts, repeated on every window (never to be summed over windows)."""
    joined = windows.join(servers.select(*SK, "region"), SK).join(counts, SK, "left")
    return joined.select(
        *[c for c in SERVER_HEALTH_COLUMNS if c not in ("current_connections", "current_online_players", "mart_updated_at")],
        F.coalesce("connections", F.lit(0)).cast("bigint").alias("current_connections"),
        F.coalesce("online_players", F.lit(0)).cast("bigint").alias("current_online_players"),
        as_of.alias("mart_updated_at"),
    )


def freshness(all_facts: DataFrame, as_of: Column) -> DataFrame:
    """Per run over all facts, late or not."""
    return all_facts.groupBy(*R).agg(
        F.max("event_time").alias("source_last_event_at"),
        F.max("processed_at").alias("processed_at"),
        F.count_if(F.col("excessively_late") & F.col("corrected_at").isNull()).alias("pending_late"),
    ).withColumn("mart_updated_at", as_of)


def latest_run(all_facts: DataFrame, namespace: str) -> DataFrame:
    """The run of a namespace processed most recently (ties: later ingest, then
    the greater run_id)."""
    runs = all_facts.filter(F.col("namespace") == namespace).groupBy(*R).agg(
        F.max("processed_at").alias("_p"), F.max("ingested_at").alias("_i")
    )
    return runs.orderBy(F.col("_p").desc(), F.col("_i").desc(), F.col("run_id").desc()).limit(1).select(*R)


def in_run(df: DataFrame, namespace: str, run_id: str) -> DataFrame:
    return df.filter((F.col("namespace") == namespace) & (F.col("run_id") == run_id))


def top_players(board: DataFrame, namespace: str, run_id: str, n: int = 100) -> DataFrame:
    """The first n leaderboard rows of a run by rank."""
    cols = [*MK, "player_id", "kills", "damage", "placement", "status", "wins", "score", "rank"]
    return in_run(board, namespace, run_id).orderBy("rank", *MK, "player_id").limit(n).select(*cols)


def final_placements(board: DataFrame, namespace: str, run_id: str, match_id: str | None = None) -> DataFrame:
    rows = in_run(board, namespace, run_id)
    if match_id is not None:
        rows = rows.filter(F.col("match_id") == match_id)
    eligible = F.when(F.col("completed_eligible_matches") == 1, F.col("placement"))
    return rows.select(
        *MK, "player_id", eligible.alias("eligible_placement"), "kills", "damage", "status"
    ).orderBy(F.col("eligible_placement").asc_nulls_last(), *MK, "player_id")


def scope(board: DataFrame, namespace: str, run_id: str, match_ids=None, regions=None, maps=None,
          server_ids=None, started_from=None, started_to=None) -> DataFrame:
    """Leaderboard rows of one run narrowed by optional filters; an omitted
    filter accepts all, a NULL value never matches a given one."""
    rows = in_run(board, namespace, run_id)
    for col, values in (("match_id", match_ids), ("region", regions), ("map", maps), ("server_id", server_ids)):
        if values is not None:
            if not values:
                raise ValueError(f"filter on {col} must list at least one value")
            rows = rows.filter(F.col(col).isin(*values))
    if started_from is not None:
        rows = rows.filter(F.col("started_at") >= F.to_timestamp(F.lit(started_from)))
    if started_to is not None:
        rows = rows.filter(F.col("started_at") <= F.to_timestamp(F.lit(started_to)))
    return rows.select(
        *MK, "player_id", "region", "map", "server_id", "started_at", "kills", "damage", "placement", "status",
        "wins", "score", "rank",
    )


def resolve_latest_run(all_facts: DataFrame, namespace: str) -> str:
    """latest_run as a value; an ill-formed or empty namespace is an error."""
    import re

    if not re.fullmatch(r"[A-Za-z0-9_-]{1,64}", namespace or ""):
        raise ValueError(f"invalid namespace {namespace!r}")
    row = latest_run(all_facts, namespace).first()
    if row is None:
        raise LookupError(f"namespace {namespace!r} has no facts")
    return row["run_id"]
