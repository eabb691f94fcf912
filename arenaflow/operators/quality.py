"""Data tests of the modelling layer. Each returns its violating rows; empty passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions import keys as K
from arenaflow.operators.curated import MK, R, SK
from arenaflow.operators.marts import settled


def keyed_models(stg: DataFrame, players: DataFrame, servers: DataFrame, pm: DataFrame, sess: DataFrame,
                 windows: DataFrame) -> list[tuple[str, DataFrame, str]]:
    """The six keyed models as (model name, relation, key column)."""
    return [
        ("stg_events", stg, "event_key"),
        ("dim_player", players, "player_match_key"),
        ("dim_server", servers, "server_key"),
        ("fct_player_match", pm.withColumn("player_match_key", K.player_match_key()), "player_match_key"),
        ("fct_sessions", sess, "session_key"),
        ("fct_server_windows", windows, "window_key"),
    ]


def check_unique(models: list[tuple[str, DataFrame, str]]) -> DataFrame:
    out = None
    for name, df, key in models:
        dup = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("copies"))
        dup = dup.filter(F.col("copies") > 1).select(F.lit(name).alias("model"), "key_value", "copies")
        out = dup if out is None else out.unionByName(dup)
    return out


def check_not_null(models: list[tuple[str, DataFrame, str]]) -> DataFrame:
    out = None
    for name, df, key in models:
        nulls = df.agg(F.count_if(F.col(key).isNull()).alias("rows")).select(F.lit(name).alias("model"), "rows")
        out = nulls if out is None else out.unionByName(nulls)
    return out.filter(F.col("rows") > 0)


def check_accepted_values(stg: DataFrame, board: DataFrame) -> DataFrame:
    def unknown(model: str, df: DataFrame, col: str, accepted: tuple[str, ...]) -> DataFrame:
        bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
        return bad.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("rows")).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "rows"
        )

    return unknown("stg_events", stg, "event_type", C.EVENT_TYPES).unionByName(unknown("leaderboard", board, "status", C.STATUSES))


def check_relationship(pm: DataFrame, players: DataFrame, windows: DataFrame, servers: DataFrame) -> DataFrame:
    def orphans(model: str, child: DataFrame, child_key: Column, parent: DataFrame, parent_key: str) -> DataFrame:
        keys = child.select(child_key.alias("key_value")).filter(F.col("key_value").isNotNull())
        parents = parent.select(F.col(parent_key).alias("key_value"))
        return keys.join(parents, "key_value", "left_anti").groupBy("key_value").agg(F.count("*").alias("rows")).select(
            F.lit(model).alias("model"), "key_value", "rows"
        )

    return orphans("fct_player_match", pm, K.player_match_key(), players, "player_match_key").unionByName(
        orphans("fct_server_windows", windows, K.server_key(), servers, "server_key")
    )


def _settled_matches(pm: DataFrame, status: DataFrame) -> DataFrame:
    done = status.filter(settled(F.col("status"))).select(*MK)
    return pm.join(done, MK, "left_semi")


def check_one_winner(pm: DataFrame, status: DataFrame) -> DataFrame:
    done = status.filter(settled(F.col("status"))).select(*MK)
    winners = pm.groupBy(*MK).agg(F.count_if(F.col("placement") == 1).alias("winners"))
    return done.join(winners, MK, "left").select(*MK, F.coalesce("winners", F.lit(0)).cast("bigint").alias("winners")).filter(
        F.col("winners") != 1
    )


def check_placements_unique(pm: DataFrame) -> DataFrame:
    return pm.filter(F.col("placement").isNotNull()).groupBy(*MK, "placement").agg(F.count("*").alias("players")).filter(
        F.col("players") > 1
    )


def check_reconciled_totals(pm: DataFrame, status: DataFrame, full_health: int = 100) -> DataFrame:
    totals = _settled_matches(pm, status).groupBy(*MK).agg(
        F.count("*").alias("players"),
        F.sum("kills").cast("bigint").alias("kills"),
        F.sum("damage").cast("bigint").alias("damage"),
        F.count_distinct("placement").alias("placements"),
    )
    n = F.col("players")
    return totals.filter(
        (F.col("kills") != n - 1) | (F.col("damage") != F.lit(full_health) * (n - 1)) | (F.col("placements") != n)
    )


def check_server_bounds(windows: DataFrame) -> DataFrame:
    loss = F.col("packet_loss_pct")
    bad = (loss < 0) | (loss > 100) | (F.col("latency_p95_ms") < 0) | (F.col("tick_ms") <= 0) | (F.col("packets_sent") <= 0)
    return windows.filter(F.coalesce(bad, F.lit(False))).select(
        *SK, "window_start", "packet_loss_pct", "latency_p95_ms", "tick_ms", "packets_sent"
    )


def check_session_counts(sess: DataFrame) -> DataFrame:
    key = [*SK, "player_id", "session_id"]
    return sess.groupBy(*key).agg(F.count("*").alias("rows"), F.min("sequence").alias("min_sequence")).filter(
        (F.col("rows") > 1) | (F.col("min_sequence") < 1)
    )


def check_sessions_closed(sess: DataFrame, status: DataFrame, as_of: Column) -> DataFrame:
    """Connected sessions in runs whose matches are all settled and quiet for 30 s."""
    busy = status.filter(
        ~settled(F.col("status")) | (F.col("processed_at") > as_of - F.make_dt_interval(secs=F.lit(30)))
    ).select(*R).distinct()
    return sess.filter(F.col("connected")).join(busy, R, "left_anti").select(
        *SK, "player_id", "session_id", "sequence", "source_last_event_at"
    )


def source_coverage(all_facts: DataFrame) -> DataFrame:
    expected = F.array(*[F.lit(t) for t in sorted(C.TOPICS)])
    topics = all_facts.groupBy(*R).agg(F.array_sort(F.collect_set("topic")).alias("topics"))
    return topics.select(
        *R, "topics", F.array_sort(F.array_except(expected, F.col("topics"))).alias("missing"),
        (F.col("topics") == expected).alias("complete"),
    )


def run_check(all_facts: DataFrame, events: DataFrame, status: DataFrame, pm: DataFrame, sess: DataFrame,
              full_health: int = 100) -> DataFrame:
    """Verdict per run with facts: sources, matches, settlement, outcomes, sessions."""
    coverage = source_coverage(all_facts).select(*R, F.col("complete").alias("topics_ok"))
    matches = status.groupBy(*R).agg(F.count("*").alias("_n"), F.bool_and(settled(F.col("status"))).alias("_settled"))
    per_match = pm.groupBy(*MK).agg(
        F.count("*").alias("_rows"), F.count_distinct("placement").alias("_places"),
        F.count_if(F.col("placement") == 1).alias("_wins"), F.sum("kills").alias("_kills"), F.sum("damage").alias("_damage"),
    )
    n = F.col("_rows")
    consistent = (F.col("_places") == n) & (F.col("_wins") == 1) & (F.col("_kills") == n - 1) & (F.col("_damage") == F.lit(full_health) * (n - 1))
    outcomes = per_match.groupBy(*R).agg(F.bool_and(consistent).alias("_outcomes"))
    open_sessions = sess.groupBy(*R).agg(F.bool_or("connected").alias("_open"))
    joined = coverage.join(matches, R, "left").join(outcomes, R, "left").join(open_sessions, R, "left")
    has_matches = F.coalesce(F.col("_n"), F.lit(0)) > 0
    all_settled = has_matches & F.coalesce("_settled", F.lit(False))
    outcomes_ok = F.coalesce("_outcomes", F.lit(True))
    closed = ~F.coalesce("_open", F.lit(False))
    return joined.select(
        *R, "topics_ok", has_matches.alias("has_matches"), all_settled.alias("all_settled"),
        outcomes_ok.alias("outcomes_ok"), closed.alias("sessions_closed"),
        (F.col("topics_ok") & has_matches & all_settled & outcomes_ok & closed).alias("passed"),
    )


def compare_replay(board: DataFrame, namespace_a: str, namespace_b: str, run_id: str) -> DataFrame:
    """Multiset differences of the compared leaderboard columns between two
    namespaces of one run; status and times are ignored."""
    return compare_replays(board.filter(F.col("run_id") == run_id), namespace_a, namespace_b).drop("run_id")


def compare_replays(board: DataFrame, namespace_a: str, namespace_b: str) -> DataFrame:
    """compare_replay for all runs at once, with their run_id."""
    cols = ["run_id", "match_id", "player_id", "kills", "damage", "placement", "score", "wins"]

    def side(ns: str) -> DataFrame:
        return board.filter(F.col("namespace") == ns).select(*cols)

    a, b = side(namespace_a), side(namespace_b)
    return a.exceptAll(b).select(F.lit("a_only").alias("side"), *cols).unionByName(
        b.exceptAll(a).select(F.lit("b_only").alias("side"), *cols)
    )
