"""Near-duplicate documents by SimHash fingerprints and an index over their bytes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, table
from arenaflow.llm.graph import components
from arenaflow.session import stage

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are held at once


def simhash(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, as a signed integer.

    A-Z is lower-cased and words are parted by ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero. A bit is set if it is set in more
    than half of the shingles' hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        part = words[at:min(at + CHUNK, n) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """SimHash of each document(doc_id, text), as (doc_id, simhash)."""
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "simhash"])

    return map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, simhash long")


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of distinct fingerprints(node, simhash) that differ in at most max_distance bits, as (a, b).

    So few bits change at most max_distance of the eight bytes, so a near pair shares at least
    8 - max_distance bytes in place. The index is keyed by each choice of that many positions with
    their bytes: fingerprints meet in a posting only if their tally of shared bytes reaches that
    minimum, and the bits are then compared. With a distance of two a posting holds at most 65,536
    fingerprints, however many documents there are.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the byte index serves distances from 0 to 4")
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(8), 8 - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("at"), F.col("simhash").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(signed)))
    index = prints.where("node is not null").select("node", "simhash", F.inline(keys))
    one = index.select("at", "bytes", F.col("node").alias("a"), F.col("simhash").alias("x"))
    two = index.select("at", "bytes", F.col("node").alias("b"), F.col("simhash").alias("y"))
    near = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance
    # Spark estimates the index by the size of prints, many times too small, and would broadcast it.
    return one.join(two.hint("merge"), ["at", "bytes"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at max_distance or fewer differing bits.

    Returns one row per row of docs(doc_id, text): doc_id, simhash (signed 64 bits) and component_id,
    the smallest doc_id reachable over links, itself included. Equal fingerprints count as one node, so
    copies are never paired with each other. Null and empty texts have fingerprint zero and link like
    any other. A null doc_id gets its group's component, null if no row of the group has an id. Other
    columns are ignored.
    """
    prints = stage(fingerprints(docs, shingle_words), "simhash")
    nodes = stage(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    found = components(near_pairs(nodes, max_distance))
    grouped = stage(nodes.join(found, "node", "left")
                    .select("simhash", F.coalesce("component", "node").alias("component_id")), "simhash-groups")
    return prints.join(grouped, "simhash").select("doc_id", "simhash", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
