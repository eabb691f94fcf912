"""Batch ingest: records become canonical facts and rejections.

Order of the steps matters and mirrors the stream: the watermark is taken
from every decoded record (rejected ones included), validation precedes
deduplication (a rejected record never claims an identity), and
deduplication precedes the late test (a duplicate is never audited twice).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions.clock import AsOf, as_of_col
from arenaflow.functions.scan import max_before
from arenaflow.operators import validate as V
from arenaflow.sources.wire import decode_wire

# Watermark settings: out-of-orderness bound, idle timeout of a partition,
# and the allowed lateness before a fact is flagged excessively late.
OUT_OF_ORDER_SECONDS = 10
IDLE_SECONDS = 15
ALLOWED_LATENESS_SECONDS = 60
# Ingest time is cut into steps of this many seconds; a record sees the
# watermark as of the end of the previous step, like a micro-batch.
WATERMARK_STEP_SECONDS = 1
# The per-step watermark table is broadcast only up to this many rows
# (about 24 bytes each); larger tables are joined by shuffle.
MAX_BROADCAST_STEPS = 2_000_000
# Hashes of identities that occur more than once are broadcast up to this many.
MAX_BROADCAST_REPEATS = 4_000_000

FACT_COLUMNS = [
    "namespace", "run_id", "event_id", "envelope", "topic", "partition_id", "kafka_offset",
    "ingested_at", "processed_at", "excessively_late", "corrected_at",
]
EVENT_COLUMNS = [
    "event_type", "match_id", "server_id", "player_id", "sequence", "event_time", "emitted_at", "payload",
]
REJECTION_COLUMNS = ["namespace", "topic", "partition_id", "kafka_offset", "reason", "body", "processed_at"]
ARRIVAL_ORDER = ["ingested_at", "topic", "partition_id", "kafka_offset"]


def checked_wire(records: DataFrame) -> DataFrame:
    """Decode and validate: wire rows with reason, usable event time and, for
    valid rows, the typed envelope and payload. One map-only pass."""
    doc = V.with_reason(V.with_document(decode_wire(records)))
    wire_cols = ["namespace", "topic", "partition_id", "kafka_offset", "body", "ingested_at", "reason"]
    valid = F.col("reason").isNull()
    return doc.select(
        *wire_cols, V.usable_event_time().alias("usable_event_time"),
        *[F.when(valid, expr).alias(name) for name, expr in V.event_fields().items()],
    )


def _step(ts: Column, step_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(step_seconds * 1_000_000)).cast("bigint")


def step_summary(wire: DataFrame, step_seconds: int = WATERMARK_STEP_SECONDS) -> DataFrame:
    """One row per (topic, partition, step): greatest usable event time and last arrival."""
    return (
        wire.select("topic", "partition_id", "ingested_at", "usable_event_time", _step(F.col("ingested_at"), step_seconds).alias("step"))
        .groupBy("topic", "partition_id", "step")
        .agg(F.max("usable_event_time").alias("step_max_et"), F.max("ingested_at").alias("last_at"))
    )


def watermark_candidates(summary: DataFrame, step_seconds: int = WATERMARK_STEP_SECONDS,
                         out_of_order_seconds: int = OUT_OF_ORDER_SECONDS, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Candidate watermark at the last arrival of each step: the minimum, over
    partitions with a record in the preceding idle_seconds, of their greatest
    usable event time so far, less out_of_order_seconds. An active partition
    with no usable event time yet holds it back (NULL)."""
    per_partition = Window.partitionBy("topic", "partition_id").orderBy("step")
    running = summary.select(
        "step", "last_at",
        F.max("step_max_et").over(per_partition.rowsBetween(Window.unboundedPreceding, 0)).alias("run_max_et"),
        F.lead("step").over(per_partition).alias("next_step"),
    )
    idle_until = _step(F.col("last_at") + F.make_dt_interval(secs=F.lit(idle_seconds)), step_seconds)
    last_covered = F.least(F.coalesce(F.col("next_step") - 1, idle_until), idle_until)
    covering = running.select("last_at", "run_max_et", F.explode(F.sequence(F.col("step"), last_covered)).alias("step"))
    instants = summary.groupBy("step").agg(F.max("last_at").alias("instant"))
    active = covering.join(instants, "step").filter(
        F.col("last_at") >= F.col("instant") - F.make_dt_interval(secs=F.lit(idle_seconds))
    )
    return active.groupBy("step").agg(
        F.when(F.count_if(F.col("run_max_et").isNull()) == 0, F.min("run_max_et")).alias("min_et")
    ).select("step", (F.col("min_et") - F.make_dt_interval(secs=F.lit(out_of_order_seconds))).alias("candidate"))


def watermarks(summary: DataFrame, step_seconds: int = WATERMARK_STEP_SECONDS) -> DataFrame:
    """Watermark per ingest step: one row per step with arrivals.

    Columns step, watermark. watermark is what records arriving in that step
    see: the greatest candidate reached at the last arrival of an earlier
    step (see watermark_candidates). NULL until a watermark exists; it never
    decreases.

    Works on a summary of one row per (topic, partition, step), never on the
    records themselves (see step_summary).
    """
    return max_before(watermark_candidates(summary, step_seconds), "step", "candidate", "watermark").select("step", "watermark")


IDENTITY = ["namespace", "run_id", "event_id"]


def repeated_identities(valid: DataFrame) -> DataFrame:
    """Hashes (identity) of the identities that several records carry; only hashes are shuffled."""
    return valid.groupBy(F.xxhash64(*IDENTITY).alias("identity")).agg(F.count("*").alias("n")).where("n > 1").select("identity")


def first_arrivals(valid: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per (namespace, run_id, event_id): the earliest arrival wins,
    whatever the later copies carry.

    repeated, when given, holds the repeated_identities of valid and is broadcast: only rows that may have
    copies are then shuffled and sorted, all others pass as they are. Hashes that collide do no harm, since
    the copies are compared by their identity.
    """
    if repeated is not None:
        marked = valid.withColumn("identity", F.xxhash64(*IDENTITY))
        copies = marked.join(F.broadcast(repeated), "identity", "left_semi").select(*valid.columns)
        return marked.join(F.broadcast(repeated), "identity", "left_anti").select(*valid.columns).unionByName(first_arrivals(copies))
    w = Window.partitionBy(*IDENTITY).orderBy(*ARRIVAL_ORDER)
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_watermark(rows: DataFrame, marks: DataFrame, step_seconds: int = WATERMARK_STEP_SECONDS,
                   broadcast_marks: bool = True) -> DataFrame:
    """Attach the watermark each row saw at its arrival."""
    m = F.broadcast(marks) if broadcast_marks else marks
    return rows.withColumn("step", _step(F.col("ingested_at"), step_seconds)).join(m, "step", "left").drop("step")


def classify_late(kept: DataFrame, marks: DataFrame, step_seconds: int = WATERMARK_STEP_SECONDS,
                  allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS, broadcast_marks: bool = True,
                  keep_watermark: bool = False) -> DataFrame:
    """Flag kept facts whose event time is older than watermark - lateness.

    Never late before a watermark exists. Late facts are kept, only flagged.
    """
    joined = with_watermark(kept, marks, step_seconds, broadcast_marks)
    late = F.col("event_time") < F.col("watermark") - F.make_dt_interval(secs=F.lit(allowed_lateness_seconds))
    flagged = joined.withColumn("excessively_late", F.coalesce(late, F.lit(False)))
    return flagged if keep_watermark else flagged.drop("watermark")


def small_marks(marks: DataFrame) -> bool:
    """Whether a watermark table is small enough to be broadcast; its rows are counted."""
    return marks.limit(MAX_BROADCAST_STEPS + 1).count() <= MAX_BROADCAST_STEPS


def as_facts(flagged: DataFrame, processed_at: Column) -> DataFrame:
    """Canonical facts with the typed envelope columns beside them."""
    return flagged.select(
        "namespace", "run_id", "event_id", F.col("body").alias("envelope"), "topic", "partition_id",
        "kafka_offset", "ingested_at", processed_at.alias("processed_at"), "excessively_late",
        F.lit(None).cast("timestamp").alias("corrected_at"), *EVENT_COLUMNS,
    )


def as_rejections(wire: DataFrame, processed_at: Column) -> DataFrame:
    """The rejected records among checked wire rows; an unusable namespace is replaced by a fixed name."""
    ns = F.when(F.col("namespace").rlike(C.NAMESPACE_PATTERN), F.col("namespace")).otherwise(F.lit(C.INVALID_NAMESPACE))
    return wire.filter(F.col("reason").isNotNull()).select(
        ns.alias("namespace"), "topic", "partition_id", "kafka_offset", "reason", "body", processed_at.alias("processed_at")
    )


WINDOW_COUNT_SECONDS = 10


def window_increments(flagged: DataFrame, width_seconds: int = WINDOW_COUNT_SECONDS,
                      allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """On-time server samples counted per server and event-time window.

    A sample counts while its window is open: the watermark it saw at arrival
    had not passed window_end + allowed lateness. flagged needs the
    watermark column (classify_late with keep_watermark).
    """
    samples = flagged.filter((F.col("event_type") == "server_sample") & ~F.col("excessively_late"))
    window_end = F.timestamp_micros(
        F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(width_seconds * 1_000_000))
        + F.lit(width_seconds * 1_000_000)
    )
    open_ = F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end") + F.make_dt_interval(secs=F.lit(allowed_lateness_seconds)))
    return samples.withColumn("window_end", window_end).filter(open_).groupBy(
        "namespace", "run_id", "server_id", "window_end"
    ).agg(F.count("*").alias("sample_count"))


@dataclass
class Ingest:
    """The outputs of one batch ingest over a set of records."""

    wire: DataFrame
    marks: DataFrame
    as_of: Column
    broadcast_marks: bool = True
    repeated: DataFrame | None = None

    @property
    def valid(self) -> DataFrame:
        return self.wire.filter(F.col("reason").isNull())

    @property
    def facts(self) -> DataFrame:
        """Canonical facts with the typed envelope columns beside them."""
        kept = first_arrivals(self.valid, self.repeated)
        return as_facts(classify_late(kept, self.marks, broadcast_marks=self.broadcast_marks), self.as_of)

    @property
    def rejections(self) -> DataFrame:
        return as_rejections(self.wire, self.as_of)

    def counters(self) -> DataFrame:
        """validated, rejected, duplicates and late over the whole ingest."""
        zero = F.lit(0).cast("bigint")
        by_record = self.wire.select(
            F.when(F.col("reason").isNull(), 1).otherwise(0).cast("bigint").alias("validated"),
            F.when(F.col("reason").isNotNull(), 1).otherwise(0).cast("bigint").alias("rejected"),
            zero.alias("facts"), zero.alias("late"),
        )
        by_fact = self.facts.select(
            zero.alias("validated"), zero.alias("rejected"), F.lit(1).cast("bigint").alias("facts"),
            F.col("excessively_late").cast("bigint").alias("late"),
        )
        totals = by_record.unionByName(by_fact).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("validated", "rejected", "facts", "late")])
        return totals.select("validated", "rejected", (F.col("validated") - F.col("facts")).alias("duplicates"), "late")


def ingest(records: DataFrame, as_of: AsOf = None, stage=None) -> Ingest:
    """Run decode, validation, watermarking, deduplication and late flags.

    stage, when given, materializes the checked wire rows (for example
    DataFrame.checkpoint) so that the outputs share one decoding pass. The
    per-step watermark table is broadcast to the facts only after its row
    count is checked against MAX_BROADCAST_STEPS; beyond that it is joined
    by shuffle on the step. Over materialized rows, the identities that occur
    more than once are found first, so that all other rows need no shuffle.
    """
    wire = checked_wire(records)
    if stage is None:
        marks = watermarks(step_summary(wire))
        return Ingest(wire=wire, marks=marks, as_of=as_of_col(as_of), broadcast_marks=small_marks(marks))
    wire = stage(wire)
    marks = stage(watermarks(step_summary(wire)))
    repeated = stage(repeated_identities(wire.filter(F.col("reason").isNull())))
    few = repeated.count() <= MAX_BROADCAST_REPEATS
    return Ingest(wire=wire, marks=marks, as_of=as_of_col(as_of), broadcast_marks=small_marks(marks), repeated=repeated if few else None)


def fact_columns(facts: DataFrame) -> DataFrame:
    """Only the canonical fact columns, as stored and archived."""
    return facts.select(*FACT_COLUMNS)


def dead_letters(rejections: DataFrame) -> DataFrame:
    """Audit JSON per rejection: namespace, topic, partition, offset, reason,
    body and processed_at in epoch milliseconds."""
    value = F.to_json(F.struct(
        F.col("namespace"), F.col("topic"), F.col("partition_id").alias("partition"),
        F.col("kafka_offset").alias("offset"), F.col("reason"), F.col("body"),
        F.unix_millis("processed_at").alias("processed_at"),
    ))
    return rejections.select("topic", "partition_id", "kafka_offset", value.alias("value"))


def late_audit(facts: DataFrame) -> DataFrame:
    """Audit JSON per excessively late fact, with the envelope nested as 'event'."""
    value = F.to_json(F.struct(
        F.col("namespace"), F.col("topic"), F.col("partition_id").alias("partition"),
        F.col("kafka_offset").alias("offset"), F.lit(C.LATE_REASON).alias("reason"),
        F.parse_json("envelope").alias("event"),
    ))
    return facts.filter("excessively_late").select("namespace", "run_id", "event_id", value.alias("value"))


def watermark_progress(wire: DataFrame) -> DataFrame:
    """Per source partition: records, last ingest time and greatest usable event time."""
    return wire.groupBy("topic", "partition_id").agg(
        F.count("*").alias("records"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max("usable_event_time").alias("max_event_time"),
    )
