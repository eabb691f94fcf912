"""Jobs that store their results: ingest into a store, audits, reconciliation,
history, exports and checks."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions.clock import as_of_col
from arenaflow.operators import ingest as IN
from arenaflow.operators import maintenance as MN
from arenaflow.operators import marts as MA
from arenaflow.operators import metrics as ME
from arenaflow.operators import quality as QA
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import stage
from arenaflow.sources import export as EX
from arenaflow.sources.tables import Store


def ingest_into(store: Store, run: IN.Ingest, facts: DataFrame | None = None) -> DataFrame:
    """Append a batch's new facts and rejections; returns all stored facts.

    facts, when given, are the batch's facts already materialized. A rerun
    over the same records adds nothing: facts are keyed by identity and
    rejections by source coordinates.
    """
    store.append_facts(run.facts if facts is None else facts)
    store.append_rejections(run.rejections)
    return store.facts()


def ingest_throughput(records: DataFrame, store: Store, as_of: dt.datetime) -> DataFrame:
    """Ingest records into an empty store and measure it: rows, seconds and the seconds of each stage.

    The clock runs from before the first read until both tables are written; rows are counted afterwards.
    """
    stages: list[tuple[str, float]] = []
    start = time.perf_counter()

    def timed(name, work):
        begun = time.perf_counter()
        result = work()
        stages.append((name, time.perf_counter() - begun))
        return result

    names = iter(("decode and validate", "watermarks", "repeated identities"))
    run = IN.ingest(records, as_of=as_of, stage=lambda df: timed(name := next(names), lambda: stage(df, name.split()[0])))
    timed("store facts", lambda: store.append_facts(run.facts))
    timed("store rejections", lambda: store.append_rejections(run.rejections))
    seconds = time.perf_counter() - start
    total = run.wire.count()
    row = (total, store.facts().count(), store.rejections().count(), seconds, total / seconds, stages)
    return records.sparkSession.createDataFrame([row], (
        "records BIGINT, facts BIGINT, rejected BIGINT, seconds DOUBLE, records_per_second DOUBLE, "
        "stages ARRAY<STRUCT<stage: STRING, seconds: DOUBLE>>"))


def write_json_audit(messages: DataFrame, folder: str) -> DataFrame:
    """Write audit messages as JSON lines, as a folder stands in for a topic."""
    messages.write.mode("errorifexists").json(folder)
    return messages.sparkSession.read.schema(messages.schema).json(folder)


def counter_samples(counts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ingest counts as metric samples with empty labels."""
    empty = F.create_map().cast("map<string,string>")
    names = {"validated": "validated_events", "rejected": "rejected_events", "duplicates": "duplicate_events", "late": "late_events"}
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), empty.alias("labels"), F.col(col).cast("double").alias("value"))
        for col, metric in names.items()
    ])))
    return rows.select(F.lit(as_of).cast("timestamp").alias("sampled_at"), "metric", "labels", "value")


def store_counters(store: Store, counts: DataFrame, as_of: dt.datetime) -> DataFrame:
    return store.append_metrics(counter_samples(counts, as_of))


def replayed_run(all_facts: DataFrame) -> tuple[str, str] | None:
    """A (replay namespace, run_id) pair whose run also exists live, if any."""
    runs = all_facts.select("namespace", "run_id").distinct()
    live = runs.filter(F.col("namespace") == C.DEFAULT_NAMESPACE).select("run_id")
    replays = runs.filter(F.col("namespace").startswith("replay-")).join(live, "run_id", "left_semi")
    row = replays.orderBy("namespace", "run_id").first()
    return (row["namespace"], row["run_id"]) if row else None


def quality_checks(wh: Warehouse) -> dict[str, DataFrame]:
    """The ten data tests of the modelling layer over one warehouse snapshot."""
    models = QA.keyed_models(wh.stg_events, wh.dim_players, wh.dim_servers, wh.player_match, wh.sessions, wh.server_windows)
    return {
        "check_unique": QA.check_unique(models),
        "check_not_null": QA.check_not_null(models),
        "check_accepted_values": QA.check_accepted_values(wh.stg_events, wh.leaderboard),
        "check_relationship": QA.check_relationship(wh.player_match, wh.dim_players, wh.server_windows, wh.dim_servers),
        "check_one_winner": QA.check_one_winner(wh.player_match, wh.match_status),
        "check_placements_unique": QA.check_placements_unique(wh.player_match),
        "check_reconciled_totals": QA.check_reconciled_totals(wh.player_match, wh.match_status),
        "check_server_bounds": QA.check_server_bounds(wh.server_windows),
        "check_session_counts": QA.check_session_counts(wh.sessions),
        "check_sessions_closed": QA.check_sessions_closed(wh.sessions, wh.match_status, wh.as_of),
    }


def quality_suite(wh: Warehouse) -> DataFrame:
    """One row per data test: violations and whether it passed, in one job."""
    out = None
    for name, df in quality_checks(wh).items():
        row = df.agg(F.count("*").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations", (F.col("violations") == 0).alias("passed")
        )
        out = row if out is None else out.unionByName(row)
    return out


@dataclass
class Reconciliation:
    admitted: DataFrame
    count: int
    overview: DataFrame


def reconcile(store: Store, facts: DataFrame, namespace: str, run_id: str, as_of: dt.datetime) -> Reconciliation:
    """Admit a run's pending late facts once; a second call admits nothing."""
    all_facts = Warehouse(facts, corrections=store.corrections()).all_facts
    pending = MN.pending_corrections(all_facts, namespace, run_id, as_of_col(as_of))
    admitted = store.append_corrections(pending)
    after = Warehouse(facts, corrections=store.corrections(), as_of=as_of)
    overview = MA.in_run(after.match_overview, namespace, run_id)
    return Reconciliation(admitted=admitted, count=admitted.count(), overview=overview)


def run_marts(wh: Warehouse, namespace: str, run_id: str, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The six exported marts of a run; pipeline health covers the last 15
    minutes across all runs."""
    clock = as_of_col(as_of)
    recent = ME.recent_metrics(wh.metrics_table, clock).filter(F.col("sampled_at") > clock - F.make_dt_interval(mins=F.lit(15)))
    return {
        "leaderboard": MA.in_run(wh.leaderboard, namespace, run_id),
        "match_overview": MA.in_run(wh.match_overview, namespace, run_id),
        "match_timeline": MA.in_run(wh.match_timeline, namespace, run_id),
        "server_health": MA.in_run(wh.server_health, namespace, run_id),
        "freshness": MA.in_run(wh.freshness, namespace, run_id),
        "pipeline_health": recent,
    }


def export_run(wh: Warehouse, namespace: str, run_id: str, folder: str, as_of: dt.datetime,
               max_rows: int | None = None) -> DataFrame:
    return EX.export_snapshot(run_marts(wh, namespace, run_id, as_of), namespace, run_id, folder, as_of, max_rows)


def rebuild_history(store: Store, wh: Warehouse) -> DataFrame:
    """Replace history rows of matches that are final or corrected now."""
    new = MN.history_rows(wh.player_match, wh.match_status, wh.as_of)
    return store.replace("history_player_match", MN.rebuild_history(store.history(MN.HISTORY_DDL), new))


def build_marts(wh: Warehouse, folder: str) -> DataFrame:
    """Materialize every curated relation and mart under folder; returns rows per relation."""
    out = []
    for name in Warehouse.VIEW_NAMES:
        if name.startswith("tableau_"):
            continue
        path = f"{folder}/{name}"
        wh.relation(name).write.mode("errorifexists").parquet(path)
        out.append((name, wh.spark.read.parquet(path).count()))
    return wh.spark.createDataFrame(out, "relation STRING, rows BIGINT")


def collect_metrics(store: Store, facts: DataFrame, rejections: DataFrame, offsets: DataFrame, history: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """One sampler pass: compute, append new keys, expire old samples."""
    clock = as_of_col(as_of)
    samples = ME.collect_metrics(facts, rejections, offsets, history, clock)
    store.append_metrics(samples)
    store.expire_metrics(ME.expire_metrics(store.metrics(), clock))
    return samples
