"""Pipeline metrics: cleaning, retention, rollups, rates, lag and checkpoints.

A missing measurement is absent or NULL, never 0. Series are keyed by their
label set as key-sorted JSON text, since maps cannot be grouped on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.clock import seconds_between
from arenaflow.functions.json import labels_text
from arenaflow.functions.percentile import global_percentile

METRIC_KEY = ["sampled_at", "metric", "labels_text"]
RECENT_HOURS = 1
RETENTION_HOURS = 6


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def clean_metrics(scrapes: DataFrame) -> DataFrame:
    """Finite samples without the __name__ label, one row per sample key.

    Copies of a key with different values keep the greatest, so the choice
    is repeatable.
    """
    rows = scrapes.filter(finite(F.col("value"))).select(
        "sampled_at", "metric", F.map_filter("labels", lambda k, v: k != "__name__").alias("labels"), "value"
    ).withColumn("labels_text", labels_text(F.col("labels")))
    return rows.groupBy(*METRIC_KEY).agg(F.max("value").alias("value")).select(
        "sampled_at", "metric", F.from_json("labels_text", "map<string,string>").alias("labels"), "value"
    )


def with_labels_text(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("labels_text", labels_text(F.col("labels")))


def recent_metrics(metrics: DataFrame, as_of: Column) -> DataFrame:
    """Samples of the last hour: sampled_at in (as_of - 1 hour, as_of]."""
    return metrics.filter((F.col("sampled_at") > as_of - _hours(RECENT_HOURS)) & (F.col("sampled_at") <= as_of)).select(
        "sampled_at", "metric", "labels", "value", as_of.alias("mart_updated_at")
    )


def latest_metrics(recent: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("sampled_at", "value"), "sampled_at")
    return with_labels_text(recent).groupBy("metric", "labels_text").agg(newest.alias("_n")).select(
        "metric", "labels_text", F.col("_n.sampled_at").alias("sampled_at"), F.col("_n.value").alias("value")
    )


def expire_metrics(metrics: DataFrame, as_of: Column) -> DataFrame:
    """Samples at most six hours old; one exactly six hours old stays."""
    return metrics.filter(F.col("sampled_at") >= as_of - _hours(RETENTION_HOURS))


def counter_rate(metrics: DataFrame, metric: str = "producer_deliveries", span_seconds: int = 60) -> DataFrame:
    """Per-second rate of a counter over the trailing span, reset-aware.

    Each step between consecutive samples adds the difference, or the new
    value after a drop (a reset). Over the samples in (t - span, t] the rate
    is their summed increase over the time they span, floored at 0. Instants
    with fewer than two samples in the span are absent.
    """
    series = with_labels_text(metrics.filter(F.col("metric") == metric)).select(
        "labels_text", "sampled_at", "value", F.unix_micros("sampled_at").alias("_us")
    )
    ordered = Window.partitionBy("labels_text").orderBy("_us")
    prev = F.lag("value").over(ordered)
    steps = series.withColumn("_inc", F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value")))
    span = ordered.rangeBetween(-(span_seconds * 1_000_000) + 1, 0)
    windowed = steps.select(
        "labels_text", "sampled_at", "_us",
        F.count("*").over(span).alias("_n"),
        F.min("_us").over(span).alias("_first_us"),
        F.sum("_inc").over(span).alias("_sum_inc"),
        F.first("_inc").over(span).alias("_first_inc"),
    )
    rate = (F.col("_sum_inc") - F.col("_first_inc")) / ((F.col("_us") - F.col("_first_us")) / F.lit(1_000_000.0))
    return windowed.filter(F.col("_n") >= 2).select("labels_text", "sampled_at", F.greatest(rate, F.lit(0.0)).alias("rate"))


def metric_rollups(metrics: DataFrame) -> DataFrame:
    names = ("duplicate_events", "producer_deliveries", "watermark_ms")
    rows = metrics.filter(F.col("metric").isin(*names))

    def of(name: str) -> Column:
        return F.when(F.col("metric") == name, F.col("value"))

    return rows.groupBy("sampled_at").agg(
        F.sum(of("duplicate_events")).alias("duplicate_events"),
        F.sum(of("producer_deliveries")).alias("producer_deliveries"),
        F.min(of("watermark_ms")).alias("watermark_ms"),
    )


def ingest_series(recent: DataFrame) -> DataFrame:
    def of(name: str) -> Column:
        return F.when(F.col("metric") == name, F.col("value"))

    return recent.groupBy("sampled_at").agg(
        F.max(of("persisted_events_per_second")).alias("events_per_second"),
        F.sum(of("committed_lag")).alias("committed_lag"),
        F.max(of("delay_p95_seconds")).alias("delay_p95_seconds"),
        F.max(of("checkpoint_duration_ms")).alias("checkpoint_duration_ms"),
    )


def committed_lag(offsets: DataFrame) -> DataFrame:
    """Lag per partition and sample, and the drain form summed per instant."""
    position = F.when(F.col("committed_offset") >= 0, F.col("committed_offset")).otherwise(F.col("low_offset"))
    lag = F.greatest(F.lit(0).cast("bigint"), F.col("end_offset") - position)
    drain = F.greatest(F.lit(0).cast("bigint"), F.col("end_offset") - F.greatest("low_offset", "committed_offset"))
    rows = offsets.select("sampled_at", "topic", "partition_id", "end_offset", lag.alias("lag"), drain.alias("drain_lag"))
    instant = Window.partitionBy("sampled_at")
    return rows.withColumn("drained", F.sum("drain_lag").over(instant) == 0)


def checkpoint_health(history: DataFrame, as_of: Column) -> DataFrame:
    """Per job: distinct completed and failed checkpoints, and the duration and
    age of the completed one with the greatest id (NULL when none)."""
    done = F.col("status") == "COMPLETED"
    last = F.max_by(F.struct("end_to_end_duration_ms", "latest_ack_at"), F.when(done, F.col("checkpoint_id")))
    agg = history.groupBy("job_id").agg(
        F.count_distinct(F.when(done, F.col("checkpoint_id"))).alias("completed"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("checkpoint_id"))).alias("failed"),
        last.alias("_last"),
    )
    return agg.select(
        "job_id", "completed", "failed", F.col("_last.end_to_end_duration_ms").alias("last_duration_ms"),
        seconds_between(as_of, F.col("_last.latest_ack_at")).alias("last_age_seconds"),
    )


def ingest_totals(facts: DataFrame, rejections: DataFrame) -> DataFrame:
    """Stored facts, facts pending as late, and rejections, in one row."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    by_fact = facts.select(
        one.alias("canonical_events"),
        (F.col("excessively_late") & F.col("corrected_at").isNull()).cast("bigint").alias("pending_late"),
        zero.alias("rejected_events"),
    )
    by_rejection = rejections.select(zero.alias("canonical_events"), zero.alias("pending_late"), one.alias("rejected_events"))
    cols = ("canonical_events", "pending_late", "rejected_events")
    return by_fact.unionByName(by_rejection).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in cols])


def delay_percentiles(facts: DataFrame, as_of: Column, p: float = 0.95) -> DataFrame:
    """Exact p95 of processing delay and event age, in seconds, over facts
    processed in the last minute; NULL when none.

    All facts in scope form one group, so the percentile is found by
    narrowing value buckets (global_percentile) rather than by one aggregate
    buffer holding every delay.
    """
    scope = facts.filter((F.col("processed_at") > as_of - F.make_dt_interval(mins=F.lit(1))) & (F.col("processed_at") <= as_of))
    delay = global_percentile(scope.select((F.unix_micros("processed_at") - F.unix_micros("emitted_at")).alias("d")), "d", p)
    age = global_percentile(scope.select((F.unix_micros("processed_at") - F.unix_micros("event_time")).alias("d")), "d", p)

    def seconds(micros):
        return None if micros is None else micros / 1_000_000.0

    return facts.sparkSession.createDataFrame(
        [(seconds(delay), seconds(age))], "delay_p95_seconds DOUBLE, event_age_p95_seconds DOUBLE"
    )


def collect_metrics(facts: DataFrame, rejections: DataFrame, offsets: DataFrame, history: DataFrame,
                    as_of: Column) -> DataFrame:
    """One collection pass: pipeline measures at as_of as metric samples.

    Rows with a NULL or non-finite measure are left out, never stored as 0.
    """
    empty = F.create_map().cast("map<string,string>")
    totals = ingest_totals(facts, rejections)
    total_rows = totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), empty.alias("labels"), F.col(c).cast("double").alias("value"))
        for c in ("canonical_events", "pending_late", "rejected_events")
    ])))
    upto = offsets.filter(F.col("sampled_at") <= as_of)
    newest = Window.partitionBy("topic", "partition_id").orderBy(F.col("sampled_at").desc())
    current = upto.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1").drop("_rn")
    lag = committed_lag(current)
    part_labels = F.create_map(F.lit("partition"), F.col("partition_id").cast("string"), F.lit("topic"), F.col("topic"))
    lag_rows = lag.select(F.inline(F.array(
        F.struct(F.lit("committed_lag").alias("metric"), part_labels.alias("labels"), F.col("lag").cast("double").alias("value")),
        F.struct(F.lit("broker_end_offset").alias("metric"), part_labels.alias("labels"), F.col("end_offset").cast("double").alias("value")),
    )))
    delays = delay_percentiles(facts, as_of).select(F.inline(F.array(
        F.struct(F.lit("delay_p95_seconds").alias("metric"), empty.alias("labels"), F.col("delay_p95_seconds").alias("value")),
        F.struct(F.lit("event_age_p95_seconds").alias("metric"), empty.alias("labels"), F.col("event_age_p95_seconds").alias("value")),
    )))
    known = history.filter(F.col("triggered_at") <= as_of)
    job = known.orderBy(F.col("triggered_at").desc(), F.col("job_id").desc()).limit(1).select("job_id")
    health = checkpoint_health(known.join(job, "job_id", "left_semi"), as_of)
    cp_rows = health.select(F.inline(F.array(
        F.struct(F.lit("checkpoint_completed").alias("metric"), empty.alias("labels"), F.col("completed").cast("double").alias("value")),
        F.struct(F.lit("checkpoint_failed").alias("metric"), empty.alias("labels"), F.col("failed").cast("double").alias("value")),
        F.struct(F.lit("checkpoint_duration_ms").alias("metric"), empty.alias("labels"), F.col("last_duration_ms").cast("double").alias("value")),
        F.struct(F.lit("checkpoint_age_seconds").alias("metric"), empty.alias("labels"), F.col("last_age_seconds").alias("value")),
    )))
    rows = total_rows.unionByName(lag_rows).unionByName(delays).unionByName(cp_rows)
    return rows.filter(F.col("value").isNotNull() & finite(F.col("value"))).select(
        as_of.alias("sampled_at"), "metric", "labels", "value"
    )
