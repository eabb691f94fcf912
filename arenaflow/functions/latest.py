"""Latest row per key: the DISTINCT ON selection of the curated layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in the given order (highest first for desc).

    Planned as row_number = 1, which Spark turns into a WindowGroupLimit that
    drops losing rows before the shuffle, so a key with many revisions does
    not ship all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def by_sequence_then_event_id() -> list[Column]:
    """Highest sequence wins; equal sequences go to the greater event_id."""
    return [F.col("sequence").desc(), F.col("event_id").desc()]
