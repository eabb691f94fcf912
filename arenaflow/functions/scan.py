"""Distributed running aggregates over an ordered key.

A window with no partitioning pulls every row into one task. Instead the keys
are cut into chunks: a running maximum inside each chunk (partitioned by
chunk), a running maximum over the per-chunk maxima (one row per chunk), and
the two are combined. Only the chunk table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, chunk_size: int = 4096) -> DataFrame:
    """Add out_col: the greatest value_col over rows with a smaller order_col.

    order_col must be a unique integral key. NULL values are ignored; the
    result is NULL when no earlier row has a value.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_size)))
    inside = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value_col).over(inside))
    totals = chunked.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    across = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", F.max("_chunk_max").over(across).alias("_earlier"))
    return (
        local.join(F.broadcast(offsets), "_chunk", "left")
        .withColumn(out_col, F.greatest("_local", "_earlier"))
        .drop("_chunk", "_local", "_earlier")
    )


def aggregate_before(df: DataFrame, keys: list[str], order: list[str], chunk: Column, how: str, columns: dict[str, str]) -> DataFrame:
    """Add, for each column and its new name, the 'max' or 'sum' over earlier rows of the same keys.

    order must be unique within keys, and chunk must never fall along it. The rows of a key are ordered a
    chunk at a time, so that a key with very many rows is dealt over many tasks; only one row for each chunk
    is ordered across chunks. The result is NULL where no earlier row has a value.
    """
    fn = {"max": F.max, "sum": F.sum}[how]
    cut = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys, "_chunk").agg(*[fn(c).alias(f"_total_{c}") for c in columns])
    chunks = totals.select(*keys, "_chunk", *[fn(f"_total_{c}").over(across).alias(f"_past_{c}") for c in columns])
    local = cut.select("*", *[fn(c).over(inside).alias(f"_local_{c}") for c in columns])

    def combined(c: str) -> Column:
        past, here = F.col(f"_past_{c}"), F.col(f"_local_{c}")
        return F.greatest(past, here) if how == "max" else F.coalesce(past + here, past, here)

    return local.join(chunks, [*keys, "_chunk"]).select(*df.columns, *[combined(c).alias(new) for c, new in columns.items()])
