"""Word shingles, and the windows of documents that reference texts can match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.common import small_side
from arenaflow.session import stage

SHINGLE_WORDS = 5


def once(value: Column, use) -> Column:
    """use(value), with the value computed once however often use names it."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of a text's word shingles in order.

    Words are runs of letters and digits in lower case. A text with fewer words than a shingle is one
    shingle; a null text or one without words has none.
    """
    parts = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return once(parts, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - words + 1)),
                    lambda i: F.xxhash64(F.slice(w, i, words)))))


def reference_windows(docs: DataFrame, references: DataFrame, least: float) -> DataFrame:
    """Windows of docs(doc_id, text) that can reach the similarity `least` to a reference, as (doc_id, start, n, hashes).

    references has the `hashes` of each reference text. A window has as many shingles as a reference, or
    fewer at the end of a text. One that is similar enough shares at least `least` of the reference's
    shingles. A shared shingle lines the reference up with one start. Moving a window towards the starts
    of its shared shingles loses none of them, so the best window starts between the smallest and the
    largest such start; all of these are taken. At the end of a text a later start makes the window
    shorter, so starts up to the last shared shingle are taken too. start counts the document's shingles
    from 0, n the reference's shingles.
    """
    marks = stage(references.select(F.size("hashes").alias("n"), F.posexplode("hashes").alias("offset", "hash")).distinct(), "marks")
    hits = docs.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("at", "hash")).join(small_side(marks), "hash")
    # Windows that start in a stretch of n shingles end in the next one at the latest.
    stretch = F.floor(F.col("at") / F.col("n")).cast("int")
    near = hits.select("doc_id", "n", "at", (F.col("at") - F.col("offset")).alias("aligned"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    spans = (near.where("stretch >= 0").groupBy("doc_id", "n", "stretch")
             .agg(F.count_distinct("at").alias("shared"), F.min("aligned").alias("low"), F.max("aligned").alias("high"), F.max("at").alias("last"))
             .where(F.col("shared") >= least * F.col("n")))
    spans = spans.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("n", "stretch", "low", "high", "last")).alias("spans"))
    found = docs.join(small_side(stage(spans, "windows"), length=F.size("spans")), F.col("doc_id").eqNullSafe(F.col("hit_id")))

    def starts(w, size):
        shortest = F.ceil(least * w["n"]).cast("int")
        high = F.when(w["last"] + w["n"] > size, F.greatest(w["high"], F.least(w["last"], size - shortest))).otherwise(w["high"])
        first = F.greatest(w["low"], w["stretch"] * w["n"])
        last = F.least(F.greatest(high, F.lit(0)), (w["stretch"] + 1) * w["n"] - 1)
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    cut = once(shingles(F.col("text")), lambda h: F.flatten(F.transform("spans", lambda w: F.transform(starts(w, F.size(h)), lambda s: F.struct(
        s.alias("start"), w["n"].alias("n"), F.slice(h, s + 1, w["n"]).alias("hashes"))))))
    return found.select("doc_id", F.inline(cut)).where(F.size("hashes") > 0)
