"""Server quality while each match was played: an interval join of samples to matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.percentile import exact_percentile
from arenaflow.operators.curated import MK, SK, loss_pct
from arenaflow.session import stage

SLICE_SECONDS = 300


def samples_during(status: DataFrame, events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Server samples within each finished match on the same server, both ends included.

    A sample counts for every match that its server was running. Matches and samples meet by slice of
    time, so that a server with very many samples is dealt over many tasks.
    """
    def slice_of(ts):
        return F.expr(f"unix_seconds({ts}) div {slice_seconds}")

    spans = status.where("started_at <= finished_at").select(
        *MK, "server_id", "started_at", "finished_at", F.explode(F.sequence(slice_of("started_at"), slice_of("finished_at"))).alias("slice"))
    samples = events.where("event_type = 'server_sample'").select(
        *SK, "event_time", slice_of("event_time").alias("slice"), *[F.col(f"payload.{c}").alias(c) for c in
                                                                    ("incident", "latency_ms", "packets_lost", "packets_sent", "tick_ms", "target_tick_ms")])
    return samples.join(spans, [*SK, "slice"]).where("event_time between started_at and finished_at")


def match_server_quality(status: DataFrame, events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Samples, incidents, latency p95, packet loss and tick ratio of the server during each finished match.

    The percentile pools all latency values, and loss and tick ratio divide sums. A match without
    samples has counts 0 and no measures.
    """
    finished = stage(status.where("finished_at is not null").select(*MK, "server_id", "status", "started_at", "finished_at"), "finished")
    during = samples_during(finished, events, slice_seconds)
    sums = during.groupBy(*MK).agg(
        F.count("*").alias("samples"), F.count_if("incident").alias("incident_samples"),
        loss_pct(F.try_sum("packets_lost"), F.try_sum("packets_sent")).alias("packet_loss_pct"),
        F.try_divide(F.avg("tick_ms"), F.avg("target_tick_ms")).alias("tick_ratio"))
    p95 = exact_percentile(during.select(*MK, F.explode("latency_ms").alias("latency_ms")), MK, "latency_ms", 0.95, "latency_p95_ms")
    zero = F.lit(0).cast("bigint")
    return finished.join(sums, MK, "left").join(p95, MK, "left").select(
        *MK, "server_id", "status", F.coalesce("samples", zero).alias("samples"), F.coalesce("incident_samples", zero).alias("incident_samples"),
        "latency_p95_ms", "packet_loss_pct", "tick_ratio")
