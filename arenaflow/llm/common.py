"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
PACK_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, length: Column | None = None) -> DataFrame:
    """Mark a table for broadcast if it has at most max_rows rows; larger ones join by shuffle.

    A row that holds a list counts as often as `length` says. The rows are counted, so df should be a
    stored table or a cheap plan.
    """
    rows = df.limit(max_rows + 1).count() if length is None else df.agg(F.sum(length + 1)).first()[0] or 0
    return F.broadcast(df) if rows <= max_rows else df


def map_batches(df: DataFrame, run, schema) -> DataFrame:
    """df.mapInArrow(run, schema) in batches of at most 8 MiB: texts can be long, and every task holds a batch or two."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return df.mapInArrow(run, schema)


def _packs(batches: Iterable[pa.RecordBatch], most_rows: int) -> Iterator[pa.Table]:
    """The rows of the batches in tables of at least PACK_BYTES, or of most_rows rows; the last may be smaller."""
    held: list[pa.RecordBatch] = []
    for part in (b.slice(at, most_rows) for b in batches for at in range(0, b.num_rows, most_rows)):
        if held and (sum(b.nbytes for b in held) >= PACK_BYTES or sum(b.num_rows for b in held) + part.num_rows > most_rows):
            yield pa.Table.from_batches(held)
            held = []
        held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def pack(df: DataFrame, most_rows: int = 1 << 20) -> DataFrame:
    """The rows of df in packs that one Python call handles together, as (pack, n, rows).

    pack numbers the packs, n counts a pack's rows, and rows holds them as a compressed Arrow table for
    `unpack`. Numbers change when the plan runs again, so store the result before using them.
    """

    def run(batches):
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(_packs(batches, most_rows), first):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
                stream.write_table(part)
            yield pa.RecordBatch.from_pydict({"pack": [number], "n": [part.num_rows], "rows": [sink.getvalue().to_pybytes()]})

    return map_batches(df, run, "pack long, n long, rows binary")


def unpack(rows: bytes) -> pa.Table:
    """The table held in one row of `pack`, in one chunk."""
    return pa.ipc.open_stream(rows).read_all().combine_chunks()
