"""Corpus preparation in four stages: languages, near duplicates, benchmark leaks, token ids.

Each stage takes (spark, docs, folder), works on every row of docs and returns a DataFrame, which
`run` writes to the shared working folder and reads back as the next stage's docs. All stages but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import bpe, decontamination, language, simhash
from arenaflow.llm.common import small_side, table
from arenaflow.session import stage


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told; null texts and texts without letters go.

    Where no document teaches a language, no model can be fitted, and every text with letters stays.
    """
    model = language.train(docs.where(~language.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Store docs as (row_key, doc_id, text, doc) with a key of its own for each row: doc_id can be null or occur twice.

    doc holds all columns, so none can clash with those that a stage adds.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return stage(docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text", whole.alias("doc")), "keyed")


def _without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row_key is not among keys(gone)."""
    return keyed.join(small_side(stage(keys, "gone")), F.col("row_key") == F.col("gone"), "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, one without an id only if none has one."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    groups = stage(groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"]
    kept = groups.groupBy("component_id").agg(first.alias("kept"))
    return _without(keyed, groups.join(kept, F.col("row_key") == F.col("kept"), "left_anti").select(F.col("row_key").alias("gone")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows that hold a benchmark passage."""
    keyed = _keyed(docs)
    leaks = decontamination.contaminated(keyed.select(F.col("row_key").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return _without(keyed, leaks.select(F.col("doc_id").alias("gone")).distinct())


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """BPE token ids of every document, checked by decoding them to the bytes of the text."""
    ranks = bpe.rank_file()
    tokens = bpe.encode_and_decode(docs.select("doc_id", "text"), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the one before it kept."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
