"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (all times are UTC), ANSI
# arithmetic, adaptive execution for shuffle coalescing and skewed joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16  # that a task writes side by side


def build_session(master: str | None = None, app_name: str = "arenaflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_session_settings(spark)
    return spark


def ensure_session_settings(spark: SparkSession) -> None:
    """Pin the session clock to UTC; the jobs compare instants as UTC text."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write, taken from spark.checkpoint.dir.

    On a cluster the folder must be set, so that a lost executor never takes a
    written table with it. Only a local session with no setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="arenaflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def stage(df, name: str = "stage", partition_by: list[str] | None = None):
    """Write df once as a Parquet table in the working folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing the plan) and computes the plan once, where
    DataFrame.checkpoint computes it a second time to write it. Later reads
    prune columns and skip row groups by their statistics.

    partition_by is for columns of few values: a task keeps a file open for
    each value among its rows instead of sorting them all. From OPEN_FILES
    values on, it sorts the rest.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    writer = df.write.mode("errorifexists")
    if not partition_by:
        writer.parquet(path)
        return spark.read.parquet(path)
    before = spark.conf.get(WRITERS, "0")
    spark.conf.set(WRITERS, str(OPEN_FILES))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(WRITERS, before)
    return spark.read.parquet(path)
