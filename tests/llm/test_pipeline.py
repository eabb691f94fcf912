"""Stages of the corpus pipeline on made-up rows without labels, with repeated rows and null ids."""

import random

import corpus_pipeline
from arenaflow.session import fresh_location

DOCS = "doc_id long, text string, lang string"


def sentence(seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words))


def rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_unlabelled_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "\u4e2d", None), (3, "12 !?", None), (4, "", None), (None, None, None)], DOCS)
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert rows(kept) == [(1, "some words"), (2, "\u4e2d")] and kept.columns == docs.columns


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c = map(sentence, range(3))
    docs = spark.createDataFrame([(None, a, "en"), (7, a, "en"), (5, a, "en"), (5, a, "en"), (None, b, "en"), (None, b, "en"), (5, c, "en")], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert rows(kept) == sorted([(5, a), (None, b), (5, c)], key=str) and kept.columns == docs.columns


def test_leaks_go_by_row_and_not_by_id(spark):
    item, clean = sentence(3, 30), sentence(4)
    folder = fresh_location(spark, "benchmark-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{clean} {item}", "en"), (1, clean, "en"), (None, item, "en"), (None, clean, "en")], DOCS)
    assert rows(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == sorted([(1, clean), (None, clean)], key=str)


def test_columns_named_like_the_stages_own_stay(spark):
    a, item = sentence(1), sentence(3, 30)
    folder = fresh_location(spark, "benchmark-test")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(1, a, 7, "g", "c"), (2, a, 8, "h", "d"), (3, f"{a} {item}", 9, "i", "e")],
                                 "doc_id long, text string, row_key long, gone string, doc string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, corpus_pipeline.drop_near_duplicates(spark, docs, folder), folder)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, a, 7, "g", "c")]


def test_the_whole_pipeline_keeps_one_clean_copy(spark):
    """Made-up documents: a copy, a benchmark passage, an empty and a null text go; the token ids decode to the texts."""
    folder = fresh_location(spark, "corpus-test")
    item = sentence(3, 30)
    texts = [sentence(1), sentence(1), sentence(2), f"{sentence(4)} {item}", "", None]
    spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == [0, 2] and all(r["round_trip"] and r["n_tokens"] > 0 for r in found)
