"""Curated relations over canonical facts.

Every join and grouping of game data includes (namespace, run_id): match,
server and player ids repeat across runs. Aggregates are taken before joins,
so no join ever fans out, and each relation is recomputed from facts rather
than incremented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions import keys as K
from arenaflow.functions.clock import floor_to
from arenaflow.functions.latest import by_sequence_then_event_id, latest_by

R = ["namespace", "run_id"]
MK = [*R, "match_id"]
PK = [*MK, "player_id"]
SK = [*R, "server_id"]
ID = [*R, "event_id"]
WINDOW_SECONDS = 10


def facts_with_corrections(facts: DataFrame, corrections: DataFrame | None) -> DataFrame:
    """All facts with corrected_at filled from the corrections table.

    Only late facts can be corrected, so only they are joined; the on-time
    majority passes through without a shuffle.
    """
    if corrections is None:
        return facts
    on_time = facts.filter(~F.col("excessively_late"))
    late = facts.filter(F.col("excessively_late"))
    fixes = corrections.select(*ID, F.col("corrected_at").alias("_fix"))
    late = late.join(fixes, ID, "left").withColumn("corrected_at", F.coalesce("corrected_at", "_fix")).drop("_fix")
    return on_time.unionByName(late)


def curated_events(facts: DataFrame) -> DataFrame:
    """Visible facts: not excessively late, or late and since corrected."""
    return facts.filter(~F.col("excessively_late") | F.col("corrected_at").isNotNull())


def stg_events(events: DataFrame) -> DataFrame:
    return events.select(
        *ID, "event_type", "match_id", "server_id", "player_id", "sequence", "event_time", K.event_key().alias("event_key")
    )


def match_definitions(events: DataFrame) -> DataFrame:
    created = events.filter(F.col("event_type") == "match_created")
    latest = latest_by(created, MK, by_sequence_then_event_id())
    return latest.select(
        *MK, "server_id", F.col("payload.region").alias("region"), F.col("payload.map").alias("map"),
        F.col("payload.players").alias("players"), F.col("event_time").alias("started_at"),
    )


def manifests(events: DataFrame) -> DataFrame:
    finished = events.filter(F.col("event_type") == "match_finished")
    latest = latest_by(finished, MK, by_sequence_then_event_id())
    return latest.select(
        *MK, F.col("event_time").alias("finished_at"), F.col("payload.outcomes").alias("outcomes"),
        F.col("payload.expected_gameplay_count").alias("expected_gameplay_count"),
        F.col("payload.gameplay_sequence_max").alias("gameplay_sequence_max"),
        F.col("payload.expected_event_ids").alias("expected_event_ids"),
    )


def dim_players(definitions: DataFrame) -> DataFrame:
    members = definitions.select(*MK, F.explode(F.array_distinct("players")).alias("player_id"))
    return members.select(*PK, K.player_match_key().alias("player_match_key"))


def dim_servers(definitions: DataFrame) -> DataFrame:
    servers = definitions.select(*SK, "region").distinct()
    return servers.select(*SK, "region", K.server_key().alias("server_key"))


def manifest_outcomes(manifest: DataFrame) -> DataFrame:
    return manifest.select(*MK, F.inline("outcomes")).select(*PK, "kills", "damage", "placement")


def player_actions(events: DataFrame) -> DataFrame:
    acts = events.filter(F.col("event_type").isin("damage_dealt", "player_eliminated", "player_position_sample"))
    return acts.groupBy(*PK).agg(
        F.count_if(F.col("event_type") == "player_eliminated").cast("int").alias("kills"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "damage_dealt", F.col("payload.damage"))), F.lit(0)).cast("int").alias("damage"),
        F.max("event_time").alias("source_last_event_at"),
        F.max("processed_at").alias("processed_at"),
    )


def victim_placements(events: DataFrame) -> DataFrame:
    elims = events.filter(F.col("event_type") == "player_eliminated")
    return elims.groupBy(*MK, F.col("payload.victim_id").alias("player_id")).agg(F.min("payload.placement").alias("placement"))


def player_match(definitions: DataFrame, actions: DataFrame, places: DataFrame, outcomes: DataFrame,
                 players: DataFrame | None = None) -> DataFrame:
    players = dim_players(definitions) if players is None else players
    defs = definitions.select(*MK, "server_id", "region", "map", "started_at")
    expected = outcomes.select(
        *PK, F.col("kills").alias("expected_kills"), F.col("damage").alias("expected_damage"),
        F.col("placement").alias("expected_placement"),
    )
    joined = (
        players.select(*PK).join(defs, MK)
        .join(actions, PK, "left")
        .join(places.withColumnRenamed("placement", "_observed"), PK, "left")
        .join(expected, PK, "left")
    )
    return joined.select(
        *PK, "server_id", "region", "map", "started_at",
        F.coalesce("kills", F.lit(0)).cast("int").alias("kills"),
        F.coalesce("damage", F.lit(0)).cast("int").alias("damage"),
        F.coalesce(F.col("_observed"), F.when(F.col("expected_placement") == 1, F.lit(1))).cast("int").alias("placement"),
        "expected_kills", "expected_damage", "expected_placement", "source_last_event_at", "processed_at",
    )


def match_evidence(events: DataFrame) -> DataFrame:
    gameplay = F.col("topic") == C.GAMEPLAY_TOPIC
    return events.groupBy(*MK).agg(
        F.count_if(gameplay).alias("actual_gameplay_count"),
        F.max(F.when(gameplay, F.col("sequence"))).alias("sequence_max"),
        F.bool_or(F.col("corrected_at").isNotNull()).alias("corrected"),
        F.max("processed_at").alias("processed_at"),
    )


def matched_ids(definitions: DataFrame, manifest: DataFrame, events: DataFrame) -> DataFrame:
    """Declared ids present among the match's visible gameplay facts."""
    declared = manifest.select(*MK, F.explode("expected_event_ids").alias("event_id"))
    gameplay = events.filter(F.col("topic") == C.GAMEPLAY_TOPIC).select(*MK, "event_id")
    found = declared.join(gameplay, [*MK, "event_id"], "left_semi").groupBy(*MK).agg(F.count("*").alias("_found"))
    return definitions.select(*MK).join(found, MK, "left").select(
        *MK, F.coalesce("_found", F.lit(0)).cast("bigint").alias("matched_ids")
    )


def matched_players(definitions: DataFrame, pm: DataFrame) -> DataFrame:
    agree = (
        (F.col("kills") == F.col("expected_kills"))
        & (F.col("damage") == F.col("expected_damage"))
        & (F.col("placement") == F.col("expected_placement"))
    )
    counts = pm.groupBy(*MK).agg(F.count_if(agree).alias("_agree"))
    return definitions.select(*MK).join(counts, MK, "left").select(
        *MK, F.coalesce("_agree", F.lit(0)).cast("bigint").alias("matched_players")
    )


MATCH_STATUS_COLUMNS = [
    *MK, "server_id", "region", "map", "started_at", "finished_at", "actual_gameplay_count", "matched_ids",
    "matched_players", "sequence_max", "corrected", "processed_at", "status",
]


def match_status(definitions: DataFrame, manifest: DataFrame, evidence: DataFrame, ids: DataFrame,
                 agreeing: DataFrame) -> DataFrame:
    """Finality per defined match; keeps expected_gameplay_count for the overview.

    Complete when the visible gameplay count equals the declared count, every
    visible gameplay fact is a declared id, the highest sequence equals the
    declared maximum and every roster entry agrees with the manifest. NULL
    counts as false; a complete match with any corrected fact is 'corrected'.
    """
    m = manifest.select(*MK, "finished_at", "expected_gameplay_count", "gameplay_sequence_max", F.lit(True).alias("_has_manifest"))
    joined = (
        definitions.join(m, MK, "left").join(evidence, MK, "left").join(ids, MK, "left").join(agreeing, MK, "left")
        .withColumn("actual_gameplay_count", F.coalesce("actual_gameplay_count", F.lit(0)).cast("bigint"))
    )
    complete = F.coalesce(
        (F.col("actual_gameplay_count") == F.col("expected_gameplay_count"))
        & (F.col("matched_ids") == F.col("actual_gameplay_count"))
        & (F.col("sequence_max") == F.col("gameplay_sequence_max"))
        & (F.col("matched_players") == F.size("players")),
        F.lit(False),
    )
    status = (
        F.when(F.col("_has_manifest").isNull(), F.lit("running"))
        .when(~complete, F.lit("provisional"))
        .when(F.coalesce("corrected", F.lit(False)), F.lit("corrected"))
        .otherwise(F.lit("final"))
    )
    return joined.withColumn("status", status).select(*MATCH_STATUS_COLUMNS, "expected_gameplay_count")


def sessions(events: DataFrame) -> DataFrame:
    s = events.filter(F.col("event_type").isin(*C.SESSION_TYPES)).withColumn("session_id", F.col("payload.session_id"))
    latest = latest_by(s, [*SK, "player_id", "session_id"], by_sequence_then_event_id())
    return latest.select(
        *SK, "player_id", "session_id", "sequence", F.col("payload.connected").alias("connected"),
        F.col("event_time").alias("source_last_event_at"), "processed_at", K.session_key().alias("session_key"),
    )


def session_counts(sess: DataFrame) -> DataFrame:
    return sess.groupBy(*SK).agg(
        F.count_if("connected").alias("connections"),
        F.count_distinct(F.when(F.col("connected"), F.col("player_id"))).alias("online_players"),
    )


def server_samples(events: DataFrame, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    samples = events.filter(F.col("event_type") == "server_sample")
    return samples.withColumn("window_start", floor_to(F.col("event_time"), width_seconds))


def window_latency(events: DataFrame, width_seconds: int = WINDOW_SECONDS, p: float = 0.95) -> DataFrame:
    """Exact continuous percentile of all latency values pooled per server window.

    Groups are bounded by one server's samples within one window, so the
    exact aggregate holds them in one buffer.
    """
    values = server_samples(events, width_seconds).select(*SK, "window_start", F.explode("payload.latency_ms").alias("latency_ms"))
    return values.groupBy(*SK, "window_start").agg(F.percentile("latency_ms", F.lit(p)).alias("latency_p95_ms"))


def loss_pct(lost: Column, sent: Column) -> Column:
    """100 x lost / sent from summed counts; NULL when nothing was sent."""
    return F.try_divide(lost.cast("double") * F.lit(100.0), sent.cast("double"))


SERVER_WINDOW_COLUMNS = [
    *SK, "window_start", "sample_count", "cpu_pct", "memory_pct", "tick_ms", "target_tick_ms", "packets_lost",
    "packets_sent", "incident", "source_last_event_at", "processed_at", "corrected", "latency_p95_ms",
    "packet_loss_pct", "status", "window_key",
]


def server_windows(events: DataFrame, width_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per server and window: statistics over samples, aggregated before the
    latency values are exploded, then joined to the pooled p95 on the same keys."""
    stats = server_samples(events, width_seconds).groupBy(*SK, "window_start").agg(
        F.count("*").alias("sample_count"),
        F.avg("payload.cpu_pct").alias("cpu_pct"),
        F.avg("payload.memory_pct").alias("memory_pct"),
        F.avg("payload.tick_ms").alias("tick_ms"),
        F.avg("payload.target_tick_ms").alias("target_tick_ms"),
        F.try_sum("payload.packets_lost").alias("packets_lost"),
        F.try_sum("payload.packets_sent").alias("packets_sent"),
        F.bool_or("payload.incident").alias("incident"),
        F.max("event_time").alias("source_last_event_at"),
        F.max("processed_at").alias("processed_at"),
        F.bool_or(F.col("corrected_at").isNotNull()).alias("corrected"),
    )
    joined = stats.join(window_latency(events, width_seconds), [*SK, "window_start"])
    return joined.select(
        *SK, "window_start", "sample_count", "cpu_pct", "memory_pct", "tick_ms", "target_tick_ms", "packets_lost",
        "packets_sent", "incident", "source_last_event_at", "processed_at", "corrected", "latency_p95_ms",
        loss_pct(F.col("packets_lost"), F.col("packets_sent")).alias("packet_loss_pct"),
        F.when(F.col("corrected"), F.lit("corrected")).otherwise(F.lit("provisional")).alias("status"),
        K.window_key().alias("window_key"),
    )
