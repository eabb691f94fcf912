"""What players did: where they fell, events against the rules of the game, and how many were online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions.scan import aggregate_before
from arenaflow.operators.curated import MK, R, SK
from arenaflow.operators.delivery import sequence_gaps
from arenaflow.session import stage

MAP_SIZE = 1000  # positions run from 0 to this, both included
FULL_HEALTH = 100
SEQUENCE_CHUNK = 100_000  # numbers of one player's events that are ordered together
CHUNK_SECONDS = 86_400  # time of one server's events that is ordered together


def _sequence_chunk(size: int) -> Column:
    return F.expr(f"sequence div {size}")


def elimination_map(events: DataFrame, definitions: DataFrame, namespace: str = C.DEFAULT_NAMESPACE, cell: int = 50,
                    chunk: int = SEQUENCE_CHUNK) -> DataFrame:
    """Position samples and eliminations per map and square cell, over the defined matches of a namespace.

    An elimination lies where its victim was last seen: at the victim's position sample with the greatest
    number below the elimination's. Victims never seen before count in one row for each map without a cell.
    """
    if cell < 1 or MAP_SIZE % cell:
        raise ValueError(f"cell must divide {MAP_SIZE}")
    play = events.where((F.col("namespace") == namespace) & F.col("event_type").isin("player_position_sample", "player_eliminated"))
    sample = F.col("event_type") == "player_position_sample"

    def cell_of(axis: str) -> Column:
        return F.least(F.floor(F.col(f"payload.{axis}") / cell), F.lit(MAP_SIZE // cell - 1)).cast("int")

    spots = play.select(
        *MK, F.when(sample, F.col("player_id")).otherwise(F.col("payload.victim_id")).alias("player_id"), "sequence", sample.alias("sample"),
        F.when(sample, F.struct("sequence", "event_id", cell_of("x").alias("cell_x"), cell_of("y").alias("cell_y"))).alias("spot"))
    maps = definitions.select(*MK, "map")
    samples = spots.where("sample").groupBy(*MK, "spot.cell_x", "spot.cell_y").agg(
        F.count("*").alias("samples"), F.lit(0).cast("bigint").alias("eliminations"))
    by_number = spots.groupBy(*MK, "player_id", "sequence").agg(F.max("spot").alias("spot"), F.count_if(~F.col("sample")).alias("eliminations"))
    seen = aggregate_before(by_number, [*MK, "player_id"], ["sequence"], _sequence_chunk(chunk), "max", {"spot": "last_seen"})
    falls = seen.where("eliminations > 0").select(
        *MK, "last_seen.cell_x", "last_seen.cell_y", F.lit(0).cast("bigint").alias("samples"), "eliminations")
    return samples.unionByName(falls).join(maps, MK).groupBy("map", "cell_x", "cell_y").agg(
        F.sum("samples").alias("samples"), F.sum("eliminations").alias("eliminations"))


def impossible_actions(events: DataFrame, chunk: int = SEQUENCE_CHUNK) -> DataFrame:
    """Gameplay events that break the rules of the game: one row for each event and rule.

    Events of a match are taken by number, then event id; their times and order of arrival do not matter.
    - dead_actor, dead_victim: the acting or the hit player was eliminated earlier.
    - wrong_health: a hit starts from another health than the victim's last hit left, or than 100.
    - not_dead: a player is eliminated whose health is not 0.

    proven tells that no number up to the event's is missing, so that no lost event can explain the breach.
    """
    play = events.where(F.col("topic") == C.GAMEPLAY_TOPIC)
    moves = play.select(*MK, "event_id", "event_type", "sequence", "player_id", F.col("payload.victim_id").alias("victim_id"),
                        F.col("payload.health_before").alias("health_before"), F.col("payload.health_after").alias("health_after"))
    place = F.struct("sequence", "event_id")
    dead = moves.where("event_type = 'player_eliminated'").groupBy(*MK, F.col("victim_id").alias("dead_id")).agg(F.min(place).alias("dead_at"))

    hits = moves.where("victim_id is not null").withColumn(
        "hit", F.when(F.col("event_type") == "damage_dealt", F.struct("sequence", "event_id", "health_after")))
    hits = aggregate_before(hits, [*MK, "victim_id"], ["sequence", "event_id"], _sequence_chunk(chunk), "max", {"hit": "last_hit"})
    health = F.coalesce("last_hit.health_after", F.lit(FULL_HEALTH))
    wrong = hits.withColumn("rule", F.when((F.col("event_type") == "damage_dealt") & (F.col("health_before") != health), "wrong_health")
                            .when((F.col("event_type") == "player_eliminated") & (health != 0), "not_dead")).where("rule is not null")

    def after_death(who: str, rule: str) -> DataFrame:
        late = moves.join(dead.withColumnRenamed("dead_id", who), [*MK, who]).where(place > F.col("dead_at"))
        return late.withColumn("rule", F.lit(rule))

    columns = [*MK, "event_id", "rule", "sequence", "player_id"]
    breaches = wrong.select(*columns)
    for who, rule in (("player_id", "dead_actor"), ("victim_id", "dead_victim")):
        breaches = breaches.unionByName(after_death(who, rule).select(*columns))
    gaps = sequence_gaps(play).groupBy(*R, F.col("entity").alias("match_id")).agg(F.min("first_missing").alias("first_missing"))
    return breaches.join(gaps, MK, "left").select(
        *columns, F.coalesce(F.col("sequence") < F.col("first_missing"), F.lit(True)).alias("proven"))


def online_history(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Connected sessions and distinct connected players of each server, right after each instant with a session event.

    A session is in the state of its highest-numbered event so far (equal numbers: the greater event id).
    Each step turns states into changes and adds these up over time: first for a session, then for a
    player, who is online with any connected session, then for the server.
    """
    by_time = F.expr(f"unix_seconds(event_time) div {chunk_seconds}")
    player, zero = [*SK, "player_id"], F.lit(0).cast("bigint")
    state = F.struct("sequence", "event_id", F.col("payload.connected").cast("bigint").alias("connected"))
    sessions = events.where(F.col("event_type").isin(*C.SESSION_TYPES)).groupBy(
        *player, F.col("payload.session_id").alias("session_id"), "event_time").agg(F.max(state).alias("state"))
    sessions = aggregate_before(stage(sessions, "sessions"), [*player, "session_id"], ["event_time"], by_time, "max", {"state": "past"})
    change = F.greatest("state", "past").getField("connected") - F.coalesce("past.connected", zero)

    players = sessions.groupBy(*player, "event_time").agg(F.sum(change).alias("change"))
    players = aggregate_before(stage(players, "players"), player, ["event_time"], by_time, "sum", {"change": "open"})
    before = F.coalesce("open", zero)
    arrived = (before + F.col("change") > 0).cast("bigint") - (before > 0).cast("bigint")

    servers = players.groupBy(*SK, "event_time").agg(F.sum("change").alias("change"), F.sum(arrived).alias("arrived"))
    servers = aggregate_before(stage(servers, "servers"), SK, ["event_time"], by_time, "sum", {"change": "connections", "arrived": "online"})
    return servers.select(
        *SK, F.col("event_time").alias("changed_at"), (F.coalesce("connections", zero) + F.col("change")).alias("connections"),
        (F.coalesce("online", zero) + F.col("arrived")).alias("online_players"))
