"""Jobs over a folder of input tables, one function per query.

Each function takes (spark, folder), reads the tables it names from the
folder (<folder>/<table>.parquet) and returns a DataFrame. Jobs that store
tables write them under a fresh folder inside the session's working folder
(spark.checkpoint.dir). Clocks are fixed by the data: facts are processed as
of the last broker record, and each job runs as of the newest instant in the
tables it reads, so a rerun over the same folder gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.operators import delivery as DE
from arenaflow.operators import finality as FI
from arenaflow.operators import ingest as IN
from arenaflow.operators import lateness as LA
from arenaflow.operators import maintenance as MN
from arenaflow.operators import marts as MA
from arenaflow.operators import match_quality as MQ
from arenaflow.operators import metrics as ME
from arenaflow.operators import outages as OU
from arenaflow.operators import play as PL
from arenaflow.operators import quality as QA
from arenaflow.operators import reports as RP
from arenaflow.operators import rollups as RO
from arenaflow.operators import violations as VI
from arenaflow.plans import jobs, maintenance, recovery, retention
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import ensure_session_settings, fresh_location, stage
from arenaflow.sources import archive as AR
from arenaflow.sources.tables import Store, read_table
from arenaflow.sources.wire import decode_wire

# Time columns that date each input table.
CLOCK_COLUMNS = {
    "broker_records": ["timestamp"],
    "metric_scrapes": ["sampled_at"],
    "partition_offsets": ["sampled_at"],
    "checkpoint_history": ["triggered_at", "latest_ack_at"],
    "maintenance_runs": ["started_at", "finished_at"],
}


class FolderData:
    """Input tables of one folder and the relations derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_session_settings(spark)
        self.spark = spark
        self.folder = folder
        self._clocks: dict[tuple[str, ...], dt.datetime] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def clock(self, *tables: str) -> dt.datetime:
        """The newest instant over the time columns of the given tables."""
        key = tuple(sorted(set(tables)))
        if key not in self._clocks:
            self._clocks[key] = self._newest(key)
        return self._clocks[key]

    def _newest(self, tables: tuple[str, ...]) -> dt.datetime:
        newest = None
        for t in tables:
            cols = CLOCK_COLUMNS[t]
            row = self.table(t).agg(F.greatest(*[F.max(c) for c in cols]) if len(cols) > 1 else F.max(cols[0])).first()
            if row and row[0] is not None and (newest is None or row[0] > newest):
                newest = row[0]
        if newest is None:
            raise LookupError("the input tables hold no instants")
        return newest.replace(tzinfo=dt.timezone.utc) if newest.tzinfo is None else newest

    @cached_property
    def records(self) -> DataFrame:
        return self.table("broker_records")

    @cached_property
    def fact_clock(self) -> dt.datetime:
        return self.clock("broker_records")

    @cached_property
    def ingest(self) -> IN.Ingest:
        records = spread(self.records)
        return IN.ingest(records, as_of=self.fact_clock, stage=lambda df: stage(df, "wire"))

    @property
    def wire(self) -> DataFrame:
        """Checked wire rows for a single pass: the stored ones after an ingest, else checked while they are read."""
        return self.ingest.wire if "ingest" in self.__dict__ else IN.checked_wire(spread(self.records))

    @cached_property
    def facts(self) -> DataFrame:
        """Facts staged once: a folder per event type, so that the many plans
        reading one type prune the others. Every task writes the types among
        its rows, so that facts are neither shuffled nor sorted for it."""
        staged = stage(by_event_type(self.ingest.facts), "facts", partition_by=["event_type"])
        return staged.select(*IN.FACT_COLUMNS, *IN.EVENT_COLUMNS)

    @cached_property
    def metrics(self) -> DataFrame:
        return ME.clean_metrics(self.table("metric_scrapes"))

    def warehouse(self, *tables: str, corrections: DataFrame | None = None) -> Warehouse:
        clock = self.clock("broker_records", *tables)
        scoring = self.table("placement_points")
        metrics = self.metrics if "metric_scrapes" in tables else None
        return Warehouse(self.facts, corrections=corrections, scoring=scoring, metrics=metrics, as_of=clock)

    @cached_property
    def wh(self) -> Warehouse:
        return self.warehouse()

    def live_run(self) -> str:
        return self.wh.latest_run(C.DEFAULT_NAMESPACE)


def by_event_type(facts: DataFrame) -> DataFrame:
    """Facts with the event type as last column, as a table with a folder per type reads back; rows stay where they are."""
    return facts.select(*[c for c in facts.columns if c != "event_type"], "event_type")


def spread(records: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core.

    Large inputs already split into many more file splits than cores and are
    left alone; only an input with fewer splits than cores is redistributed.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records


# Derived tables of each folder, staged once per session: a folder's facts
# are ingested once and read by every job after, as a deployment reads its
# stored facts table. New or rewritten record files make a new entry.
_FOLDERS: dict[tuple, FolderData] = {}


def _file_state(spark: SparkSession, path: str) -> tuple:
    """Number and digest of the names, sizes and times of the files under path; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count("*"), digest).first())


def _data(spark: SparkSession, folder: str) -> FolderData:
    key = (spark.sparkContext.applicationId, folder, *_file_state(spark, f"{folder}/broker_records.parquet"))
    if key not in _FOLDERS:
        _FOLDERS[key] = FolderData(spark, folder)
    return _FOLDERS[key]


# Ingest.
def decode_wire_rows(spark, folder):
    return decode_wire(_data(spark, folder).records)


def reject_reasons(spark, folder):
    return _data(spark, folder).ingest.rejections


def ingest_batch(spark, folder):
    d = _data(spark, folder)
    store = Store(spark, fresh_location(spark, "store"))
    return jobs.ingest_into(store, d.ingest, d.facts).select(*IN.FACT_COLUMNS)


def dead_letters(spark, folder):
    d = _data(spark, folder)
    return jobs.write_json_audit(IN.dead_letters(d.ingest.rejections), fresh_location(spark, "dead-letter"))


def late_audit(spark, folder):
    d = _data(spark, folder)
    return jobs.write_json_audit(IN.late_audit(d.facts), fresh_location(spark, "excessively-late"))


def ingest_counters(spark, folder):
    d = _data(spark, folder)
    store = Store(spark, fresh_location(spark, "store"))
    counts = d.ingest.counters()
    jobs.store_counters(store, counts, d.fact_clock)
    return counts


def reject_reason_counts(spark, folder):
    return DE.reject_reason_counts(_data(spark, folder).ingest.wire)


def contract_violations(spark, folder):
    return VI.contract_violations(_data(spark, folder).ingest.wire)


def sequence_gaps(spark, folder):
    return DE.sequence_gaps(_data(spark, folder).facts)


def redelivered_events(spark, folder):
    return DE.redelivered_events(_data(spark, folder).ingest.valid)


def ingest_outages(spark, folder):
    return OU.ingest_outages(_data(spark, folder).table("partition_offsets"))


def lateness_profile(spark, folder, allowances=LA.ALLOWANCES):
    d = _data(spark, folder)
    return LA.lateness_profile(d.facts, d.ingest.marks, allowances, d.ingest.broadcast_marks)


def watermark_progress(spark, folder):
    return IN.watermark_progress(_data(spark, folder).wire)


# Curated relations.
def _relation(name):
    def run(spark, folder):
        return getattr(_data(spark, folder).wh, name)
    run.__name__ = name
    run.__doc__ = f"The {name} relation over the folder's facts."
    return run


match_definitions = _relation("match_definitions")
manifests = _relation("manifests")
dim_players = _relation("dim_players")
dim_servers = _relation("dim_servers")
manifest_outcomes = _relation("manifest_outcomes")
player_actions = _relation("player_actions")
victim_placements = _relation("victim_placements")
player_match = _relation("player_match")
matched_ids = _relation("matched_ids")
match_evidence = _relation("match_evidence")
matched_players = _relation("matched_players")
match_status = _relation("match_status")
sessions = _relation("sessions")
session_counts = _relation("session_counts")
window_latency = _relation("window_latency")
server_windows = _relation("server_windows")
stg_events = _relation("stg_events")
leaderboard = _relation("leaderboard")
match_overview = _relation("match_overview")
match_timeline = _relation("match_timeline")
server_health = _relation("server_health")
freshness = _relation("freshness")


def latency_p95_rollup(spark, folder, width_seconds: int = 60, grain: str = "server"):
    wh = _data(spark, folder).wh
    return RO.latency_p95_rollup(wh.events, wh.dim_servers, width_seconds, grain)


def latency_p95_by_region(spark, folder):
    return latency_p95_rollup(spark, folder, 60, "region")


def match_server_quality(spark, folder):
    wh = _data(spark, folder).wh
    return MQ.match_server_quality(wh.match_status, wh.events)


def explain_provisional(spark, folder):
    d = _data(spark, folder)
    return FI.explain_provisional(d.wh.all_facts, d.wh.manifests, d.wh.match_status, d.ingest.wire)


def elimination_map(spark, folder, namespace: str = C.DEFAULT_NAMESPACE, cell: int = 50):
    wh = _data(spark, folder).wh
    return PL.elimination_map(wh.events, wh.match_definitions, namespace, cell)


def impossible_actions(spark, folder):
    return PL.impossible_actions(_data(spark, folder).wh.events)


def online_history(spark, folder):
    return PL.online_history(_data(spark, folder).wh.events)


# Marts scoped to the latest live run.
def top_players(spark, folder, n: int = 100):
    d = _data(spark, folder)
    return MA.top_players(d.wh.leaderboard, C.DEFAULT_NAMESPACE, d.live_run(), n)


def final_placements(spark, folder):
    d = _data(spark, folder)
    return MA.final_placements(d.wh.leaderboard, C.DEFAULT_NAMESPACE, d.live_run())


def scope_filter(spark, folder):
    d = _data(spark, folder)
    return MA.scope(d.wh.leaderboard, C.DEFAULT_NAMESPACE, d.live_run())


def cross_match_standings(spark, folder):
    d = _data(spark, folder)
    return RP.cross_match_standings(MA.in_run(d.wh.leaderboard, C.DEFAULT_NAMESPACE, d.live_run()))


def run_status(spark, folder):
    d = _data(spark, folder)
    return MN.run_status(d.wh.match_overview, d.wh.freshness, C.DEFAULT_NAMESPACE, d.live_run())


def latest_run(spark, folder):
    d = _data(spark, folder)
    d.live_run()  # a namespace without facts is an error
    return MA.latest_run(d.wh.all_facts, C.DEFAULT_NAMESPACE)


# Dashboard reports.
def leaderboard_totals(spark, folder):
    return RP.leaderboard_totals(_data(spark, folder).wh.leaderboard)


def match_counts(spark, folder):
    return RP.match_counts(_data(spark, folder).wh.match_overview)


def player_standings(spark, folder):
    return RP.player_standings(_data(spark, folder).wh.leaderboard)


def match_series(spark, folder):
    return RP.match_series(_data(spark, folder).wh.match_timeline)


def manifest_completeness(spark, folder):
    return RP.manifest_completeness(_data(spark, folder).wh.match_overview)


def server_sessions(spark, folder):
    return RP.server_sessions(_data(spark, folder).wh.server_health)


def server_series(spark, folder):
    return RP.server_series(_data(spark, folder).wh.server_health)


def incident_windows(spark, folder):
    return RP.incident_windows(_data(spark, folder).wh.server_health)


def player_rates(spark, folder):
    return RP.player_rates(_data(spark, folder).wh.leaderboard)


def result_badge(spark, folder):
    return RP.result_badge(_data(spark, folder).wh.leaderboard)


def staleness(spark, folder):
    wh = _data(spark, folder).warehouse("metric_scrapes")
    return RP.staleness(wh.freshness, wh.match_overview, wh.metrics_table, wh.as_of)


def compare_replay(spark, folder):
    """Live against the replay namespace holding a re-delivered live run."""
    d = _data(spark, folder)
    pair = jobs.replayed_run(d.wh.all_facts)
    if pair is None:
        raise LookupError("no replay namespace re-delivers a live run")
    namespace_b, run_id = pair
    return QA.compare_replay(d.wh.leaderboard, C.DEFAULT_NAMESPACE, namespace_b, run_id)


# Data quality.
def _check(name):
    def run(spark, folder):
        d = _data(spark, folder)
        return jobs.quality_checks(d.wh)[name]
    run.__name__ = name
    run.__doc__ = f"The {name} data test over the folder's facts; empty means pass."
    return run


check_unique = _check("check_unique")
check_not_null = _check("check_not_null")
check_accepted_values = _check("check_accepted_values")
check_relationship = _check("check_relationship")
check_one_winner = _check("check_one_winner")
check_placements_unique = _check("check_placements_unique")
check_reconciled_totals = _check("check_reconciled_totals")
check_server_bounds = _check("check_server_bounds")
check_session_counts = _check("check_session_counts")
check_sessions_closed = _check("check_sessions_closed")


def data_quality_suite(spark, folder):
    return jobs.quality_suite(_data(spark, folder).warehouse().pin())


def source_coverage(spark, folder):
    return QA.source_coverage(_data(spark, folder).wh.all_facts)


def run_check(spark, folder):
    wh = _data(spark, folder).wh
    return QA.run_check(wh.all_facts, wh.events, wh.match_status, wh.player_match, wh.sessions)


# Maintenance.
def reconcile_run(spark, folder, store: Store | None = None):
    """store keeps the corrections; without one, a new and empty store is made."""
    d = _data(spark, folder)
    store = store or Store(spark, fresh_location(spark, "store"))
    return jobs.reconcile(store, d.facts, C.DEFAULT_NAMESPACE, d.live_run(), d.fact_clock).admitted


def archive_run(spark, folder):
    d = _data(spark, folder)
    manifest = AR.archive_run(d.wh.all_facts, C.DEFAULT_NAMESPACE, d.live_run(), fresh_location(spark, "archive"), d.fact_clock)
    return spark.read.parquet(manifest["folder"])


def replay_run(spark, folder):
    d = _data(spark, folder)
    root = fresh_location(spark, "archive")
    run_id = d.live_run()
    manifest = AR.archive_run(d.wh.all_facts, C.DEFAULT_NAMESPACE, run_id, root, d.fact_clock)
    archived = AR.read_archive(spark, manifest["folder"], root)
    target = f"replay-{AR.run_token(C.DEFAULT_NAMESPACE, run_id)}"
    records = AR.replay_records(archived, target, d.fact_clock, d.wh.all_facts)
    return AR.deliver(records, fresh_location(spark, "replayed")).select("topic", "key", "value", "headers")


def restore_drill(spark, folder, source: str = C.DEFAULT_NAMESPACE, target: str = "replay-drill"):
    d = _data(spark, folder)
    return recovery.restore_drill(d.facts, d.table("placement_points"), source, target, d.fact_clock, fresh_location(spark, "drill"))


def retire_runs(spark, folder, store: Store | None = None, namespace: str = C.DEFAULT_NAMESPACE, keep: dt.timedelta = retention.KEEP):
    """store holds the facts; without one, a new store is filled from the folder."""
    d = _data(spark, folder)
    if store is None:
        store = Store(spark, fresh_location(spark, "store"))
        jobs.ingest_into(store, d.ingest, d.facts)
    return retention.retire_runs(store, fresh_location(spark, "archive"), d.fact_clock, namespace, keep)


def ingest_throughput(spark, folder):
    """Always measures anew, over all records and into new tables."""
    d = FolderData(spark, folder)
    return jobs.ingest_throughput(spread(d.records), Store(spark, fresh_location(spark, "store")), d.fact_clock)


def export_snapshot(spark, folder):
    d = _data(spark, folder)
    wh = d.warehouse("metric_scrapes").pin()
    as_of = d.clock("broker_records", "metric_scrapes")
    return jobs.export_run(wh, C.DEFAULT_NAMESPACE, d.live_run(), fresh_location(spark, "export"), as_of)


def rebuild_history(spark, folder):
    d = _data(spark, folder)
    store = Store(spark, fresh_location(spark, "store"))
    return jobs.rebuild_history(store, d.wh)


def filled_store(spark, folder) -> Store:
    """A new store that holds the folder's facts, rejections, metrics and maintenance ledger."""
    d = _data(spark, folder)
    store = Store(spark, fresh_location(spark, "store"))
    jobs.ingest_into(store, d.ingest, d.facts)
    store.append_metrics(d.metrics)
    store.append_ledger(d.table("maintenance_runs"))
    return store


def maintain_run(spark, folder, store: Store | None = None):
    """store is the installation to maintain; without one, a new store is filled from the folder."""
    d = _data(spark, folder)
    as_of = d.clock("broker_records", "metric_scrapes")
    return maintenance.maintain_run(store or filled_store(spark, folder), d.table("placement_points"), f"nightly__{as_of.isoformat()}", as_of,
                                    fresh_location(spark, "maintenance"))


def resume_maintenance(spark, folder, store: Store | None = None):
    """store is the installation to maintain; without one, a new store is filled from the folder."""
    d = _data(spark, folder)
    as_of = d.clock("broker_records", "metric_scrapes", "maintenance_runs")
    return maintenance.resume_maintenance(store or filled_store(spark, folder), d.table("placement_points"), as_of, fresh_location(spark, "maintenance"))


def batch_status(spark, folder):
    return MN.batch_status(_data(spark, folder).table("maintenance_runs"))


def build_marts(spark, folder):
    d = _data(spark, folder)
    return jobs.build_marts(d.warehouse("metric_scrapes").pin(), fresh_location(spark, "marts"))


def register_views(spark, folder):
    return _data(spark, folder).warehouse("metric_scrapes").register_views()


# Metrics.
def clean_metrics(spark, folder):
    d = _data(spark, folder)
    store = Store(spark, fresh_location(spark, "store"))
    return store.append_metrics(d.metrics)


def _metrics_clock(d: FolderData):
    return F.lit(d.clock("metric_scrapes")).cast("timestamp")


def recent_metrics(spark, folder):
    d = _data(spark, folder)
    return ME.recent_metrics(d.metrics, _metrics_clock(d))


def latest_metrics(spark, folder):
    d = _data(spark, folder)
    return ME.latest_metrics(ME.recent_metrics(d.metrics, _metrics_clock(d)))


def counter_rate(spark, folder):
    return ME.counter_rate(_data(spark, folder).metrics)


def metric_rollups(spark, folder):
    return ME.metric_rollups(_data(spark, folder).metrics)


def ingest_series(spark, folder):
    d = _data(spark, folder)
    return ME.ingest_series(ME.recent_metrics(d.metrics, _metrics_clock(d)))


def expire_metrics(spark, folder):
    d = _data(spark, folder)
    store = Store(spark, fresh_location(spark, "store"))
    store.append_metrics(d.metrics)
    return store.expire_metrics(ME.expire_metrics(store.metrics(), _metrics_clock(d)))


def committed_lag(spark, folder):
    return ME.committed_lag(_data(spark, folder).table("partition_offsets"))


def checkpoint_health(spark, folder):
    d = _data(spark, folder)
    as_of = F.lit(d.clock("checkpoint_history")).cast("timestamp")
    return ME.checkpoint_health(d.table("checkpoint_history"), as_of)


def ingest_totals(spark, folder):
    d = _data(spark, folder)
    return ME.ingest_totals(d.facts, d.ingest.rejections)


def delay_percentiles(spark, folder):
    d = _data(spark, folder)
    return ME.delay_percentiles(d.facts, F.lit(d.fact_clock).cast("timestamp"))


def collect_metrics(spark, folder):
    d = _data(spark, folder)
    as_of = d.clock("broker_records", "partition_offsets", "checkpoint_history")
    store = Store(spark, fresh_location(spark, "store"))
    return jobs.collect_metrics(store, d.facts, d.ingest.rejections, d.table("partition_offsets"),
                                d.table("checkpoint_history"), as_of)
