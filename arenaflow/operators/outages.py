"""Outages of the ingest consumer, found in sampled offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.scan import max_before

PARTITION = ["topic", "partition_id"]
DAY = 86_400


def ingest_outages(offsets: DataFrame) -> DataFrame:
    """Runs of instants at which records waited and no partition's position advanced.

    The position is the committed offset, or the earliest held one before the first commit. An instant
    stalls if an earlier one exists, some record waits and no partition sampled then stands further than
    at its previous sample. caught_up_at is the first later instant by which every partition of the last
    stalled one has reached the end that it had then; null if some never did.
    """
    position = F.when(F.col("committed_offset") >= 0, F.col("committed_offset")).otherwise(F.col("low_offset"))
    samples = offsets.select("sampled_at", *PARTITION, "end_offset", position.alias("position"))
    before = F.lag("position").over(Window.partitionBy(*PARTITION).orderBy("sampled_at"))
    lag = F.greatest(F.lit(0).cast("bigint"), F.col("end_offset") - F.col("position"))
    instants = samples.withColumn("advanced", F.coalesce(F.col("position") > before, F.lit(False))).groupBy("sampled_at").agg(
        F.sum(lag).cast("bigint").alias("lag"), F.bool_or("advanced").alias("advanced"))
    # The last instant that did not stall names the outage after it. The very first one never stalls.
    first = samples.agg(F.min("sampled_at")).scalar()
    at = F.unix_micros("sampled_at")
    stalled = (F.col("sampled_at") > first) & (F.col("lag") > 0) & ~F.col("advanced")
    marked = instants.select(at.alias("at"), "sampled_at", "lag", stalled.alias("stalled"), F.when(~stalled, at).alias("moving"))
    runs = max_before(marked, "at", "moving", "before", chunk_size=DAY * 1_000_000).where("stalled").groupBy("before").agg(
        F.min("sampled_at").alias("started_at"), F.max("sampled_at").alias("last_stalled_at"), F.count("*").alias("samples"),
        F.max("lag").alias("peak_lag"))
    outages = runs.join(marked.select(F.col("at").alias("before"), F.col("lag").alias("lag_before")), "before")
    return outages.join(_caught_up(outages, samples), "started_at", "left").select(
        "started_at", "last_stalled_at", "samples", "lag_before", "peak_lag", "caught_up_at")


def _caught_up(outages: DataFrame, samples: DataFrame) -> DataFrame:
    """(started_at, caught_up_at) of each outage.

    For each partition the day in which it caught up is found from daily greatest positions, and only
    that day's samples are searched. The day of the outage itself is searched first.
    """
    day = F.expr(f"unix_seconds(sampled_at) div {DAY}")
    dated = samples.withColumn("day", day)
    goals = outages.select("started_at", F.col("last_stalled_at").alias("sampled_at")).join(samples, "sampled_at").select(
        "started_at", F.col("sampled_at").alias("stalled_at"), *PARTITION, F.col("end_offset").alias("goal"), day.alias("stalled_day"))
    later = dated.groupBy(*PARTITION, "day").agg(F.max("position").alias("reached"))
    days = goals.join(later, PARTITION).where("day > stalled_day and reached >= goal").groupBy("started_at", *PARTITION).agg(F.min("day").alias("next_day"))
    # Each goal is looked up on the day of the outage and on the first later day that reached it.
    searched = goals.join(days, ["started_at", *PARTITION], "left").withColumn(
        "day", F.explode(F.array_distinct(F.array(F.col("stalled_day"), F.coalesce("next_day", "stalled_day")))))
    hits = searched.join(dated.select(*PARTITION, "day", "sampled_at", "position"), [*PARTITION, "day"], "left")
    hit = F.when((F.col("sampled_at") > F.col("stalled_at")) & (F.col("position") >= F.col("goal")), F.col("sampled_at"))
    first = hits.groupBy("started_at", *PARTITION).agg(F.min(hit).alias("at"))
    return first.groupBy("started_at").agg(F.when(F.count_if(F.col("at").isNull()) == 0, F.max("at")).alias("caught_up_at"))
