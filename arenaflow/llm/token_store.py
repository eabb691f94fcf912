"""A compact store of token ids: documents in id order, Huffman-coded in blocks that decode by themselves."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, table
from arenaflow.llm.huffman import Code, code_lengths
from arenaflow.llm.pieces import PieceEncoder
from arenaflow.session import fresh_location, stage

SEGMENT = 1 << 18  # ids after which a stored row ends, at the next document
BLOCK = 1024  # ids between two checkpoints


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> PieceEncoder:
    """The tokenizer of a definition, kept with its encoded pieces for a worker's later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    first = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
    first[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def each(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(texts: list[str]) -> list[bytes]:
        """Pieces whose only space is their first character are encoded in one text, which is parted again at the spaces."""
        out = dict(enumerate(texts))
        joined = [i for i, t in out.items() if t.rfind(" ") == 0]
        for at in range(0, len(joined), 5000):
            group = joined[at:at + 5000]
            ids = np.array(tokenizer.encode_batch_fast(["".join([texts[i] for i in group])], add_special_tokens=False)[0].ids, "<u4")
            ends = [*(4 * np.flatnonzero(first[ids])).tolist(), 4 * len(ids)]
            packed = ids.tobytes()
            out.update(zip(group, (packed[a:b] for a, b in zip(ends, ends[1:])), strict=True))
        alone = [i for i, t in enumerate(texts) if t.rfind(" ") != 0]
        out.update(zip(alone, each([texts[i] for i in alone])))
        return list(out.values())

    return PieceEncoder(encode_all, most=200_000)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Definition of a byte-level tokenizer; folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Token ids of docs(doc_id, text) in doc_id order, each document closed by end_id.

    Returns segments of whole documents: part and first (ids of the same part before it) give their
    order; doc_ids, sizes (ids per document) and ids (packed unsigned 32-bit) their contents. Equal
    doc_ids are ordered by text.
    """
    kind = docs.schema["doc_id"].dataType
    source = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    end = np.array([end_id], "<u4").tobytes()
    names = ["part", "first", "doc_ids", "sizes", "ids"]

    def run(batches):
        encoder, part, first = _tokenizer(definition), TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0

        def segment():
            values = [[part], [first], [keys], [sizes], [b"".join(ids)]]
            types = [pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, packed in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                keys.append(key)
                ids.append(packed + end)
                sizes.append(len(packed) // 4 + 1)
                held += sizes[-1]
                if held >= SEGMENT:
                    yield segment()
                    first += held
                    keys, sizes, ids, held = [], [], [], 0
        if keys:
            yield segment()

    return map_batches(source, run, f"part int, first long, doc_ids array<{kind.simpleString()}>, sizes array<int>, ids binary")


def count_ids(segments: DataFrame) -> DataFrame:
    """How often each id occurs over all segments(ids), as (id, count)."""

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    return map_batches(segments.select("ids"), run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


@lru_cache(maxsize=2)
def _code(ids: bytes, lengths: bytes) -> Code:
    return Code(np.frombuffer(ids, "<i8"), np.frombuffer(lengths, np.uint8))


def write_store(docs: DataFrame, path: str, definition: str, end_id: int = 2) -> None:
    """Tokenize docs(doc_id, text) and write their ids under path, in ascending doc_id order.

    `code` has the code length of every id, found from its count over all documents; codes are
    canonical, so the lengths are all that a reader needs. `segments` has one row for about 262,000
    ids: start (ids of all documents before it), doc_ids, sizes, the coded bits, and offsets, the bit
    at which every block of 1,024 ids begins. A null text counts as empty and holds only end_id.
    """
    spark = docs.sparkSession
    segments = stage(tokenize(docs, definition, end_id), "token-ids")
    # One row for each id of the vocabulary, and one for each part: neither grows with the rows.
    counts = sorted((r["id"], r["count"]) for r in count_ids(segments).collect())
    ids, seen = (np.array(v, np.int64) for v in (zip(*counts) if counts else ((), ())))
    lengths = code_lengths(seen) if counts else np.zeros(0, np.uint8)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    before, starts = 0, []
    for row in sorted(sizes.collect()):
        starts.append((row["part"], before))
        before += row["n"]
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, before long"))
    placed = segments.join(offsets, "part").select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "sizes", "ids")
    packed_ids, packed_lengths = ids.astype("<i8").tobytes(), lengths.tobytes()

    def run(batches):
        code = _code(packed_ids, packed_lengths)
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            bits, marks = code.encode(np.frombuffer(batch.column(3)[0].as_py(), "<u4"), BLOCK)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([bits], pa.binary()), pa.array([marks], pa.list_(pa.int64()))],
                                             ["start", "doc_ids", "sizes", "bits", "offsets"])

    kind = placed.schema["doc_ids"].dataType.simpleString()
    map_batches(placed, run, f"start long, doc_ids {kind}, sizes array<int>, bits binary, offsets array<long>").write.parquet(f"{path}/segments")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it) and ids (packed unsigned 32-bit)."""
    rows = sorted((r["id"], r["bits"]) for r in spark.read.parquet(f"{path}/code").collect())
    packed_ids, packed_lengths = np.array([r[0] for r in rows], "<i8").tobytes(), np.array([r[1] for r in rows], np.uint8).tobytes()
    segments = spark.read.parquet(f"{path}/segments").select("start", "doc_ids", "sizes", "bits", "offsets")

    def run(batches):
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            start, keys, sizes, bits, offsets = (c[0] for c in batch.columns)
            ends = np.cumsum([0, *sizes.as_py()])
            ids = _code(packed_ids, packed_lengths).decode(
                bits.as_py(), np.array(offsets.as_py(), np.int64), BLOCK, int(ends[-1])).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [keys.values, pa.array(start.as_py() + ends[:-1]), pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["doc_id", "start", "ids"])

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return map_batches(segments, run, f"doc_id {kind}, start long, ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of every document to a new store, and describe each document as read back from it."""
    path = fresh_location(spark, "token-store")
    write_store(table(spark, folder, "documents"), path, tokenizer_file(tokenizer_dir))
    return read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
