"""How events were delivered: numbers that never arrived, copies that contradict each other, bad records over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions import json as J
from arenaflow.operators.curated import ID, R
from arenaflow.sources.wire import entity_of

SOURCE = [*R, "topic", "entity"]
SPAN = 1_000_000  # numbers of one source that one window orders


def sequence_gaps(facts: DataFrame, span: int = SPAN) -> DataFrame:
    """Ranges of numbers that no fact of a source has, from 1 up to the source's greatest.

    A source is a match on the match and gameplay topics, else a server, and numbers its events 1, 2, 3
    and so on. A range is found from the numbers on both sides of it, so it costs one row however long it
    is. A busy source is cut into spans of numbers; only each span's least and greatest are then ordered
    together.
    """
    entity = entity_of(F.col("topic"), F.col("match_id"), F.col("server_id"))
    numbers = facts.select(*R, "topic", entity.alias("entity"), "sequence", F.expr(f"sequence div {span}").alias("span")).distinct()
    inside = Window.partitionBy(*SOURCE, "span").orderBy("sequence")
    steps = numbers.select(*SOURCE, F.lag("sequence").over(inside).alias("before"), F.col("sequence").alias("after")).where("before is not null")
    ends = numbers.groupBy(*SOURCE, "span").agg(F.min("sequence").alias("after"), F.max("sequence").alias("greatest"))
    across = Window.partitionBy(*SOURCE).orderBy("span")
    borders = ends.select(*SOURCE, F.coalesce(F.lag("greatest").over(across), F.lit(0).cast("bigint")).alias("before"), "after")
    return steps.unionByName(borders).where(F.col("after") - F.col("before") > 1).select(
        *SOURCE, (F.col("before") + 1).alias("first_missing"), (F.col("after") - 1).alias("last_missing"),
        (F.col("after") - F.col("before") - 1).alias("missing"))


def redelivered_events(valid: DataFrame) -> DataFrame:
    """Events that at least two valid records carry, and the envelope fields in which the copies differ.

    valid holds checked wire rows without a reason. Fields are compared as JSON values: key order, white
    space and the way a number is written do not matter. A field missing from one copy differs from a
    null. emitted_at is left out, since a resend may replace it. Only repeated events are taken apart.
    """
    copies = valid.groupBy(*ID).agg(
        F.count("*").alias("deliveries"), F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")
    ).where("deliveries > 1")
    fields = F.map_entries(F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>"))
    bodies = valid.join(copies.select(*ID), ID, "left_semi")
    values = bodies.select(*ID, F.explode(fields).alias("f")).select(*ID, "f.key", F.md5(J.canonical(F.col("f.value"))).alias("value"))
    seen = values.where("key <> 'emitted_at'").groupBy(*ID, "key").agg(
        F.count("*").alias("present"), (F.min("value") != F.max("value")).alias("unequal"))
    differing = seen.join(copies.select(*ID, "deliveries"), ID).where(F.col("unequal") | (F.col("present") < F.col("deliveries")))
    names = differing.groupBy(*ID).agg(F.array_sort(F.collect_list("key")).alias("differing_fields"))
    found = F.coalesce("differing_fields", F.array().cast("array<string>"))
    return copies.join(names, ID, "left").select(
        *ID, "deliveries", "first_ingested_at", "last_ingested_at", found.alias("differing_fields"), (F.size(found) > 0).alias("conflicting"))


def reject_reason_counts(wire: DataFrame) -> DataFrame:
    """Rejected records per reason, topic and hour of arrival; wire holds checked wire rows."""
    return wire.where("reason is not null").groupBy("reason", "topic", F.date_trunc("hour", "ingested_at").alias("hour")).agg(
        F.count("*").alias("rejections"))
