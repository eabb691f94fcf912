"""All curated relations and marts over one snapshot of facts, at one as_of.

Relations are built lazily and memoized, so a report that needs the
leaderboard and the match overview shares their plans; Spark reuses the
common exchanges where the plans match.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.clock import AsOf, as_of_col
from arenaflow.operators import curated as CU
from arenaflow.operators import marts as MA
from arenaflow.operators import metrics as ME
from arenaflow.operators.curated import MATCH_STATUS_COLUMNS
from arenaflow.session import stage


class Warehouse:
    """Facts (wide form: fact columns plus typed envelope) -> curated and mart relations.

    facts: canonical facts with typed columns; corrections: (namespace,
    run_id, event_id, corrected_at) rows admitting late facts; scoring:
    placement points; metrics: the cleaned metrics table.
    """

    def __init__(self, facts: DataFrame, corrections: DataFrame | None = None, scoring: DataFrame | None = None,
                 metrics: DataFrame | None = None, as_of: AsOf = None, kill_points: int = MA.DEFAULT_KILL_POINTS):
        self.spark = facts.sparkSession
        self.raw_facts = facts
        self.corrections = corrections
        self.scoring = scoring if scoring is not None else MA.default_scoring(self.spark)
        self.metrics_table = metrics
        self.as_of = as_of_col(as_of)
        self.kill_points = kill_points

    # Curated layer.
    @cached_property
    def all_facts(self) -> DataFrame:
        return CU.facts_with_corrections(self.raw_facts, self.corrections)

    @cached_property
    def events(self) -> DataFrame:
        return CU.curated_events(self.all_facts)

    @cached_property
    def stg_events(self) -> DataFrame:
        return CU.stg_events(self.events)

    @cached_property
    def match_definitions(self) -> DataFrame:
        return CU.match_definitions(self.events)

    @cached_property
    def manifests(self) -> DataFrame:
        return CU.manifests(self.events)

    @cached_property
    def dim_players(self) -> DataFrame:
        return CU.dim_players(self.match_definitions)

    @cached_property
    def dim_servers(self) -> DataFrame:
        return CU.dim_servers(self.match_definitions)

    @cached_property
    def manifest_outcomes(self) -> DataFrame:
        return CU.manifest_outcomes(self.manifests)

    @cached_property
    def player_actions(self) -> DataFrame:
        return CU.player_actions(self.events)

    @cached_property
    def victim_placements(self) -> DataFrame:
        return CU.victim_placements(self.events)

    @cached_property
    def player_match(self) -> DataFrame:
        return CU.player_match(self.match_definitions, self.player_actions, self.victim_placements,
                               self.manifest_outcomes, self.dim_players)

    @cached_property
    def match_evidence(self) -> DataFrame:
        return CU.match_evidence(self.events)

    @cached_property
    def matched_ids(self) -> DataFrame:
        return CU.matched_ids(self.match_definitions, self.manifests, self.events)

    @cached_property
    def matched_players(self) -> DataFrame:
        return CU.matched_players(self.match_definitions, self.player_match)

    @cached_property
    def match_status_wide(self) -> DataFrame:
        return CU.match_status(self.match_definitions, self.manifests, self.match_evidence, self.matched_ids,
                               self.matched_players)

    @cached_property
    def match_status(self) -> DataFrame:
        return self.match_status_wide.select(*MATCH_STATUS_COLUMNS)

    @cached_property
    def sessions(self) -> DataFrame:
        return CU.sessions(self.events)

    @cached_property
    def session_counts(self) -> DataFrame:
        return CU.session_counts(self.sessions)

    @cached_property
    def window_latency(self) -> DataFrame:
        return CU.window_latency(self.events)

    @cached_property
    def server_windows(self) -> DataFrame:
        return CU.server_windows(self.events)

    # Marts.
    @cached_property
    def leaderboard(self) -> DataFrame:
        return MA.leaderboard(self.player_match, self.match_status, self.scoring, self.as_of, self.kill_points)

    @cached_property
    def match_overview(self) -> DataFrame:
        return MA.match_overview(self.match_status_wide, self.as_of)

    @cached_property
    def match_timeline(self) -> DataFrame:
        return MA.match_timeline(self.events)

    @cached_property
    def server_health(self) -> DataFrame:
        return MA.server_health(self.server_windows, self.dim_servers, self.session_counts, self.as_of)

    @cached_property
    def freshness(self) -> DataFrame:
        return MA.freshness(self.all_facts, self.as_of)

    @cached_property
    def pipeline_health(self) -> DataFrame:
        if self.metrics_table is None:
            raise ValueError("pipeline_health needs the metrics table")
        return ME.recent_metrics(self.metrics_table, self.as_of)

    # Relations many others read, in dependency order.
    CORE = ("match_definitions", "manifests", "dim_players", "dim_servers", "player_match", "match_status_wide",
            "sessions", "session_counts", "server_windows")

    def pin(self, names=CORE) -> "Warehouse":
        """Materialize the named relations once, in order, so that every
        relation built after reads them from files instead of recomputing them.

        For jobs that evaluate many relations over one snapshot (the data
        tests, a mart build, an export). Call before reading other relations.
        """
        for name in names:
            self.__dict__[name] = stage(getattr(self, name), name)
        return self

    def latest_run(self, namespace: str = "live") -> str:
        return MA.resolve_latest_run(self.all_facts, namespace)

    # Names exposed for ad-hoc SQL, with the dashboard aliases of the marts.
    VIEW_NAMES = {
        "events": "events",
        "match_definitions": "match_definitions",
        "manifests": "manifests",
        "dim_players": "dim_players",
        "dim_servers": "dim_servers",
        "player_match": "player_match",
        "match_status": "match_status",
        "sessions": "sessions",
        "server_windows": "server_windows",
        "leaderboard": "leaderboard",
        "match_overview": "match_overview",
        "match_timeline": "match_timeline",
        "server_health": "server_health",
        "pipeline_health": "pipeline_health",
        "freshness": "freshness",
        "tableau_leaderboard": "leaderboard",
        "tableau_match_overview": "match_overview",
        "tableau_match_timeline": "match_timeline",
        "tableau_server_health": "server_health",
        "tableau_pipeline_health": "pipeline_health",
    }

    def relation(self, name: str) -> DataFrame:
        attr = self.VIEW_NAMES[name]
        if attr == "events":
            return self.events.drop("payload")
        return getattr(self, attr)

    def register_views(self) -> DataFrame:
        """Register every curated relation, mart and alias as a temp view and
        return (view_name, rows) for each, counted in one job."""
        counts = None
        for name in self.VIEW_NAMES:
            df = self.relation(name)
            df.createOrReplaceTempView(name)
            one = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("view_name"), "rows")
            counts = one if counts is None else counts.unionByName(one)
        return counts
