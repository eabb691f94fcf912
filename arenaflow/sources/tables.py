"""Reading input tables and keeping the stored tables of an installation.

Stored tables are Parquet folders under one root. Fact-like tables only grow:
a batch appends the rows whose key is new, so a rerun adds nothing, and a
failed write leaves no files because Spark commits a job's files together.
Tables that are rewritten (history, window counts, metrics) keep versions
side by side and switch a small pointer once a new version is complete, since
a job cannot overwrite the folder it reads.

Facts lie in folders by a hash of their run, so that a batch is compared only
with stored facts of its own runs' folders. A retired run's facts are left out
when facts are read, but their identities stay taken.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder: <folder>/<name>.parquet."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


FACTS_DDL = (
    "namespace STRING, run_id STRING, event_id STRING, envelope STRING, topic STRING, partition_id INT, "
    "kafka_offset BIGINT, ingested_at TIMESTAMP, processed_at TIMESTAMP, excessively_late BOOLEAN, "
    "corrected_at TIMESTAMP"
)
REJECTIONS_DDL = (
    "namespace STRING, topic STRING, partition_id INT, kafka_offset BIGINT, reason STRING, body STRING, "
    "processed_at TIMESTAMP"
)
CORRECTIONS_DDL = "namespace STRING, run_id STRING, event_id STRING, corrected_at TIMESTAMP"
WINDOW_COUNTS_DDL = "namespace STRING, run_id STRING, server_id STRING, window_end TIMESTAMP, sample_count BIGINT"
METRICS_DDL = "sampled_at TIMESTAMP, metric STRING, labels MAP<STRING, STRING>, value DOUBLE"
LEDGER_DDL = "batch_id STRING, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, details MAP<STRING, STRING>"
RETIRED_KEY = ["namespace", "run_id", "batch"]
FACT_KEY = ["namespace", "run_id", "event_id"]
COORDINATES = ["topic", "partition_id", "kafka_offset"]
RUN_BUCKETS = 64


def run_bucket() -> Column:
    """The folder number of a fact's run."""
    return F.pmod(F.xxhash64("namespace", "run_id"), F.lit(RUN_BUCKETS)).cast("int")


class Store:
    """The stored tables of one installation under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _load(self, path: str) -> DataFrame | None:
        """The Parquet files under path, in any sub-folder; None when there are none."""
        try:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(path)
        except AnalysisException:
            return None

    def _read(self, path: str, ddl: str) -> DataFrame:
        df = self._load(path)
        return df if df is not None else self.spark.createDataFrame([], ddl)

    # Append-only tables.
    def facts(self) -> DataFrame:
        return self.facts_by_batch().drop("batch")

    def facts_by_batch(self) -> DataFrame:
        """The facts of all runs that are not retired, with the batch that stored them."""
        stored, retired = self._facts().drop("run_bucket"), self._load(self.path("retired"))
        return stored if retired is None else stored.join(retired, RETIRED_KEY, "left_anti").select(*stored.columns)

    def retire(self, runs: DataFrame) -> DataFrame:
        """Leave out the facts that the given batches stored for the given runs; their files are not deleted."""
        return self._append(runs.select(*RETIRED_KEY), "retired")

    def _facts(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path("facts"))
        except AnalysisException:
            return self.spark.createDataFrame([], f"{FACTS_DDL}, batch STRING, run_bucket INT")

    def rejections(self) -> DataFrame:
        return self._read(self.path("rejections"), REJECTIONS_DDL)

    def corrections(self) -> DataFrame:
        return self._read(self.path("corrections"), CORRECTIONS_DDL)

    def fact_keys(self, buckets: list[int]) -> DataFrame:
        """Identities of the stored facts in the given run folders; no other folder is read."""
        return self._facts().filter(F.col("run_bucket").isin(buckets)).select(*FACT_KEY)

    def append_facts(self, facts: DataFrame) -> DataFrame:
        """Append facts whose identity is new; the first stored copy wins for good.

        Only the stored folders of the batch's runs are read. Returns the rows
        that were new (as read back from the written batch).
        """
        batch = facts.withColumn("run_bucket", run_bucket())
        buckets = [r[0] for r in batch.select("run_bucket").distinct().collect()]  # at most RUN_BUCKETS
        stored = self.fact_keys(buckets)
        new = batch if stored.isEmpty() else batch.join(stored, FACT_KEY, "left_anti")  # the join shuffles whole facts
        new = new.hint("rebalance", "run_bucket")
        target = f"{self.path('facts')}/batch={uuid.uuid4().hex}"
        new.write.mode("errorifexists").partitionBy("run_bucket").parquet(target)
        return self.spark.read.schema(new.schema).parquet(target).drop("run_bucket")

    def append_rejections(self, rejections: DataFrame) -> DataFrame:
        """Store each source coordinate's rejection once.

        Of the stored rejections, only those between the batch's first and last offset are compared; the
        files of other batches are skipped by their statistics.
        """
        batch = rejections.dropDuplicates(COORDINATES)
        first, last = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        stored = self.rejections().filter(F.col("kafka_offset").between(F.lit(first), F.lit(last)))
        new = batch.join(stored.select(*COORDINATES), COORDINATES, "left_anti")
        return self._append(new, "rejections")

    def append_corrections(self, corrections: DataFrame) -> DataFrame:
        new = corrections.join(self.corrections().select(*FACT_KEY), FACT_KEY, "left_anti")
        return self._append(new, "corrections")

    def _append(self, rows: DataFrame, name: str) -> DataFrame:
        target = f"{self.path(name)}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    # Versioned tables.
    def current(self, name: str, ddl: str) -> DataFrame:
        version = self._current_version(name)
        if version is None:
            return self.spark.createDataFrame([], ddl)
        return self._read(f"{self.path(name)}/{version}", ddl)

    def _current_version(self, name: str) -> str | None:
        try:
            row = self.spark.read.text(f"{self.path(name)}/_current").first()
        except AnalysisException:
            return None
        return row["value"].strip() if row else None

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new version of a table, then point readers at it."""
        version = f"v-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.path(name)}/{version}")
        self.spark.createDataFrame([(version,)], "value STRING").coalesce(1).write.mode("overwrite").text(
            f"{self.path(name)}/_current"
        )
        return self.spark.read.parquet(f"{self.path(name)}/{version}")

    def window_counts(self) -> DataFrame:
        return self.current("window_observations", WINDOW_COUNTS_DDL)

    def merge_window_counts(self, new: DataFrame) -> DataFrame:
        """Keep the greater count per server window, so a retry never lowers one."""
        key = ["namespace", "run_id", "server_id", "window_end"]
        merged = self.window_counts().unionByName(new.select(*key, "sample_count")).groupBy(*key).agg(
            F.max("sample_count").alias("sample_count")
        )
        return self.replace("window_observations", merged)

    def metrics(self) -> DataFrame:
        return self.current("metrics", METRICS_DDL)

    def append_metrics(self, samples: DataFrame) -> DataFrame:
        """Add samples whose (sampled_at, metric, labels) key is not stored yet; returns all samples.

        Only stored samples from the batch's span of time are compared, and nothing stored is rewritten.
        """
        from arenaflow.functions.json import labels_text

        key = ["sampled_at", "metric", "_labels"]
        fresh = samples.withColumn("_labels", labels_text(F.col("labels"))).dropDuplicates(key)
        version = self._current_version("metrics")
        if version is None:
            return self.replace("metrics", fresh.drop("_labels"))
        first, last = samples.agg(F.min("sampled_at"), F.max("sampled_at")).first()
        stored = self.metrics().filter(F.col("sampled_at").between(F.lit(first), F.lit(last)))
        known = stored.withColumn("_labels", labels_text(F.col("labels"))).select(*key)
        self._append(fresh.join(known, key, "left_anti").drop("_labels"), f"metrics/{version}")
        return self.metrics()

    def expire_metrics(self, keep: DataFrame) -> DataFrame:
        return self.replace("metrics", keep)

    def history(self, ddl: str) -> DataFrame:
        return self.current("history_player_match", ddl)

    def ledger(self) -> DataFrame:
        return self._read(self.path("ledger"), LEDGER_DDL)

    def append_ledger(self, rows: DataFrame) -> DataFrame:
        return self._append(rows, "ledger")
