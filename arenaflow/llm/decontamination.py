"""Benchmark passages in documents: SimHash over item-sized windows, then exact similarity."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.common import small_side, table
from arenaflow.llm.windows import reference_windows, shingles
from arenaflow.session import stage

BLOCKS = 8  # of eight bits each
FLIPS = 2  # bits in which a block may differ
RADIUS = BLOCKS * (FLIPS + 1) - 1  # with more differing bits than this, every block could differ in over FLIPS


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash of shingle hashes: each bit is set if it is set in more than half of them."""
    def bit(i):
        count = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i))
        return F.when(count * 2 > F.size(hashes), F.lit(1)).otherwise(F.lit(0))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), bit)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda value, b: F.shiftleft(value, 1).bitwiseOR(b.cast("bigint")))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of hashes; a hash weighs as often as it occurs."""
    def times(hashes, h):
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def _block(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(255))


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Find items(item_id, text) in docs(doc_id, text).

    Returns one row per document and item: doc_id, item_id, the place of the best window (start_shingle,
    counted from 0) and its similarity, at least `least`, over five-word shingles. Windows have the
    length of an item, or less at the end of a text, and may start anywhere. Fingerprints of windows and
    items of that length meet if any of their eight blocks differs in at most two bits, which finds every
    pair within 23 differing bits; the exact similarity decides. An item with fewer than five words is found only in a text with the same words
    and no others. Texts without words match nothing. Repeated item_ids count as one item, and repeated
    doc_ids as one document; a null id is kept as null.
    """
    marked = stage(items.select("item_id", shingles(F.col("text")).alias("item_hashes")).where(F.size("item_hashes") > 0)
                   .select("*", fingerprint(F.col("item_hashes")).alias("item_print"), F.monotonically_increasing_id().alias("item")), "items")
    flips = [sum(1 << b for b in chosen) for n in range(FLIPS + 1) for chosen in combinations(range(8), n)]
    near = F.explode(F.array(*(F.struct(F.lit(i).alias("block"), _block(F.col("item_print"), i).bitwiseXOR(F.col("flip")).alias("value"))
                               for i in range(BLOCKS)))).alias("key")
    index = (marked.withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
             .select("item", "item_print", F.size("item_hashes").alias("n"), near))
    windows = reference_windows(docs, marked.select(F.col("item_hashes").alias("hashes")), least).withColumn("print", fingerprint(F.col("hashes")))
    keyed = windows.withColumn("key", F.explode(F.array(*(
        F.struct(F.lit(i).alias("block"), _block(F.col("print"), i).alias("value")) for i in range(BLOCKS)))))
    pairs = keyed.join(small_side(index), ["n", "key"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    texts = small_side(marked.select("item", "item_id", "item_hashes"), length=F.size("item_hashes"))
    scored = pairs.join(texts, "item").select("doc_id", "item_id", "start", similarity(F.col("hashes"), F.col("item_hashes")).alias("similarity"))
    return (scored.where(F.col("similarity") >= least).groupBy("doc_id", "item_id")
            .agg(F.max_by(F.col("start"), F.struct("similarity", -F.col("start"))).alias("start_shingle"), F.max("similarity").alias("similarity")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
