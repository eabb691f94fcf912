"""What each choice of allowed lateness would have held back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.operators.curated import R
from arenaflow.operators.ingest import with_watermark

ALLOWANCES = (0, 10, 30, 60, 120, 300, 600)


def lateness_profile(facts: DataFrame, marks: DataFrame, allowances: Sequence[int] = ALLOWANCES, broadcast_marks: bool = True) -> DataFrame:
    """Late facts, and matches with a late fact, per namespace and allowance in seconds.

    A fact is late when its event time lies further than the allowance behind the watermark that it met at
    its arrival. Session and server facts delay no match result, so only the match topics count matches.
    """
    behind = F.unix_micros("watermark") - F.unix_micros("event_time")
    match_id = F.when(F.col("topic").isin(C.MATCH_TOPIC, C.GAMEPLAY_TOPIC), F.col("match_id"))
    measured = with_watermark(facts.select(*R, match_id.alias("match_id"), "ingested_at", "event_time"), marks, broadcast_marks=broadcast_marks)
    measured = measured.select(*R, "match_id", behind.alias("behind"))
    limits = {seconds: F.col("behind") > seconds * 1_000_000 for seconds in sorted(set(allowances))}

    matches = measured.groupBy(*R, "match_id").agg(
        F.count("*").alias("facts"), F.max("behind").alias("behind"), *[F.count_if(late).alias(f"late_{s}") for s, late in limits.items()])
    totals = matches.groupBy("namespace").agg(F.sum("facts").alias("facts"), F.array(*[
        F.struct(F.lit(s).alias("allowed_seconds"), F.sum(f"late_{s}").alias("late_facts"),
                 F.count_if(late & F.col("match_id").isNotNull()).alias("late_matches"))
        for s, late in limits.items()]).alias("profile"))
    return totals.select("namespace", "facts", F.inline("profile")).select("namespace", "allowed_seconds", "facts", "late_facts", "late_matches")
