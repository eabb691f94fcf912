"""Broker records <-> wire rows.

A broker record is the Kafka row (key, value, topic, partition, offset,
timestamp, headers); the same schema is used for files standing in for the
topics. A wire row is the decoded form that validation works on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C

RECORD_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
WIRE_COLUMNS = ["namespace", "topic", "partition_id", "kafka_offset", "body", "ingested_at"]


def header_namespace(headers: Column) -> Column:
    """Value of the last 'namespace' header with a value; 'live' when none."""
    named = F.filter(headers, lambda h: (h["key"] == F.lit("namespace")) & h["value"].isNotNull())
    last = F.try_element_at(named, F.lit(-1))
    return F.coalesce(F.make_valid_utf8(last["value"].cast("string")), F.lit(C.DEFAULT_NAMESPACE))


def body_text(value: Column) -> Column:
    """Body as UTF-8 with invalid bytes replaced by U+FFFD; a tombstone reads 'null'."""
    return F.coalesce(F.make_valid_utf8(value.cast("string")), F.lit("null"))


def decode_wire(records: DataFrame) -> DataFrame:
    """One wire row per broker record; repeated deliveries stay separate rows."""
    return records.select(
        header_namespace(F.col("headers")).alias("namespace"),
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("kafka_offset"),
        body_text(F.col("value")).alias("body"),
        F.col("timestamp").alias("ingested_at"),
    )


def entity_of(topic: Column, match_id: Column, server_id: Column) -> Column:
    """Record key entity: the match on match and gameplay topics, else the server."""
    return F.when(topic.isin(C.MATCH_TOPIC, C.GAMEPLAY_TOPIC), match_id).otherwise(server_id)


def to_wire(events: DataFrame, namespace: str, *more: Column) -> DataFrame:
    """Broker records for re-delivery under a namespace.

    events needs topic, run_id, match_id, server_id and envelope (JSON text).
    The key is 'namespace:run_id:entity' and the only header names the namespace. more columns follow.
    """
    key = F.concat_ws(":", F.lit(namespace), F.col("run_id"), entity_of(F.col("topic"), F.col("match_id"), F.col("server_id")))
    header = F.struct(F.lit("namespace").alias("key"), F.lit(namespace).cast("binary").alias("value"))
    return events.select(
        F.col("topic"),
        key.cast("binary").alias("key"),
        F.col("envelope").cast("binary").alias("value"),
        F.array(header).alias("headers"),
        *more,
    )
