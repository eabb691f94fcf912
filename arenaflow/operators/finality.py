"""Why a match is not final: its missing and undeclared gameplay events, each with the most likely cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions import json as J
from arenaflow.operators.curated import ID, MK, curated_events
from arenaflow.operators.ingest import ARRIVAL_ORDER


def rejected_identities(wire: DataFrame) -> DataFrame:
    """Identity and reason of the earliest rejected record that still tells both its run and its event.

    Rejected records are found by a comparison, since Spark may test for NULL last, after it has parsed every body.
    """
    body = J.parse(F.col("body"))
    run, event = J.get(body, "$.run_id"), J.get(body, "$.event_id")
    named = wire.where("reason <> ''").select(
        "namespace", F.when(J.is_string(run), J.as_string(run)).alias("run_id"), F.when(J.is_string(event), J.as_string(event)).alias("event_id"),
        F.struct(*ARRIVAL_ORDER, "reason").alias("record")).where("run_id is not null and event_id is not null")
    return named.groupBy(*ID).agg(F.min("record")["reason"].alias("reject_reason"))


def explain_provisional(all_facts: DataFrame, manifests: DataFrame, status: DataFrame, wire: DataFrame) -> DataFrame:
    """Event ids on which a provisional match and its manifest disagree, with the first cause that applies.

    undeclared: the match has it, the manifest does not. pending_late: it arrived too late and waits for a
    reconciliation. misplaced: it is visible on another topic or match. rejected: a rejected record of the
    run carries it; reject_reason tells what to mend. missing: only a new delivery helps.

    all_facts has every fact with corrections applied; wire holds checked wire rows. Facts are looked up
    for the disagreeing ids only.
    """
    open_matches = status.where("status = 'provisional'").select(*MK)
    expected = manifests.join(open_matches, MK, "left_semi").select(*MK, F.explode(F.array_distinct("expected_event_ids")).alias("event_id"))
    gameplay = curated_events(all_facts).where(F.col("topic") == C.GAMEPLAY_TOPIC).select(*MK, "event_id")
    present = gameplay.join(open_matches, MK, "left_semi")
    sides = expected.withColumn("declared", F.lit(1)).withColumn("seen", F.lit(0)).unionByName(
        present.withColumn("declared", F.lit(0)).withColumn("seen", F.lit(1)))
    differing = sides.groupBy(*MK, "event_id").agg(F.max("declared").alias("declared"), F.max("seen").alias("seen")).where("declared <> seen")
    arrived = all_facts.select(*ID, (F.col("excessively_late") & F.col("corrected_at").isNull()).alias("pending"))
    causes = differing.join(arrived, ID, "left").join(rejected_identities(wire), ID, "left")
    cause = (F.when(F.col("declared") == 0, "undeclared").when(F.col("pending"), "pending_late").when(F.col("pending").isNotNull(), "misplaced")
             .when(F.col("reject_reason").isNotNull(), "rejected").otherwise("missing"))
    return causes.withColumn("cause", cause).select(
        *MK, "event_id", "cause", F.when(F.col("cause") == "rejected", F.col("reject_reason")).alias("reject_reason"))

