"""Retention of stored facts: runs that have been quiet for long live on in their archives only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions.clock import as_of_col
from arenaflow.operators.curated import facts_with_corrections
from arenaflow.session import stage
from arenaflow.sources import archive as AR
from arenaflow.sources.tables import Store

KEEP = dt.timedelta(days=3)


def retire_runs(store: Store, archive_root: str, as_of: dt.datetime, namespace: str = C.DEFAULT_NAMESPACE, keep: dt.timedelta = KEEP) -> DataFrame:
    """Archive the runs of a namespace without a new fact since as_of - keep, then take their facts out of the store.

    All runs are archived in one pass. Nothing is taken out unless every checksum and row count of the
    archives agrees. Later copies of the facts stay duplicates; an event that was never stored is a new fact.

    Returns a row for each run that had facts: their number, the last arrival, whether the run was retired,
    and the rows in its archive.
    """
    stored = store.facts_by_batch().where(F.col("namespace") == namespace)
    runs = stage(stored.groupBy("run_id").agg(F.count("*").alias("facts"), F.max("ingested_at").alias("last_ingested_at")).withColumn(
        "retired", F.col("last_ingested_at") < as_of_col(as_of) - F.lit(keep)), "runs")
    quiet = runs.where("retired")
    if quiet.isEmpty():
        return runs.withColumn("archived_rows", F.lit(None).cast("bigint"))
    leaving = stored.join(quiet.select("run_id"), "run_id", "left_semi")
    manifests = AR.archive_runs(facts_with_corrections(leaving, store.corrections()), namespace, archive_root, as_of)
    archived = AR.read_archives(store.spark, manifests, archive_root).groupBy("run_id").agg(F.count("*").alias("archived_rows"))
    result = stage(runs.join(archived, "run_id", "left"), "retired")
    if not result.where("retired and not archived_rows <=> facts").isEmpty():
        raise ValueError("an archive does not hold all facts of its run")
    store.retire(leaving.select("namespace", "run_id", "batch").distinct())
    return result
