"""Latency p95 at coarser grains, recomputed from raw observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.clock import floor_to
from arenaflow.functions.percentile import exact_percentile
from arenaflow.operators.curated import R, SK


def latency_p95_rollup(events: DataFrame, servers: DataFrame, width_seconds: int = 60, grain: str = "server",
                       p: float = 0.95) -> DataFrame:
    """Pooled latency p95 per (run, server or region, window of width seconds).

    Never an average of smaller p95s: the latency values themselves are
    pooled. At region grain a sample counts once per declared region of its
    server, and not at all without one.
    """
    if 86400 % width_seconds:
        raise ValueError("width must divide a day")
    samples = events.filter(F.col("event_type") == "server_sample").select(
        *SK, floor_to(F.col("event_time"), width_seconds).alias("window_start"), F.col("payload.latency_ms").alias("_l")
    )
    if grain == "server":
        grouped = samples.withColumnRenamed("server_id", "group")
    elif grain == "region":
        grouped = samples.join(servers.select(*SK, "region"), SK).drop("server_id").withColumnRenamed("region", "group")
    else:
        raise ValueError("grain must be 'server' or 'region'")
    values = grouped.select(*R, "group", "window_start", F.explode("_l").alias("latency_ms"))
    p95 = exact_percentile(values, [*R, "group", "window_start"], "latency_ms", p, "latency_p95_ms", "observations")
    return p95.select(*R, "group", "window_start", "observations", "latency_p95_ms")
