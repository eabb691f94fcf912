"""Staged facts: a large event type is split over several files."""

from pyspark.sql import functions as F

from arenaflow.plans import folder
from arenaflow.plans.folder import by_event_type
from arenaflow.session import fresh_location, stage
from arenaflow.sources.tables import Store
from tests.builders import Feed, hand_match


def test_large_type_gets_several_files(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 100 == 0, "match_created").otherwise("server_sample").alias("event_type"), F.lit("live").alias("namespace"),
        F.lit("r1").alias("run_id"), F.sha2(F.col("id").cast("string"), 256).alias("match_id"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(name, "1m")
    try:
        staged = stage(by_event_type(rows), "facts", partition_by=["event_type"])
    finally:
        spark.conf.unset(name)
    files = [f for f in staged.inputFiles() if "event_type=server_sample" in f]
    assert len(files) > 1 and staged.count() == 200_000


def test_facts_are_laid_out_where_they_are(spark, capsys):
    rows = spark.range(1000).select(F.concat(F.lit("t"), F.col("id") % 3).alias("event_type"), "id")
    by_event_type(rows).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Sort" not in plan
    staged = stage(by_event_type(rows), "facts", partition_by=["event_type"])
    assert staged.columns == ["id", "event_type"] and sorted(map(tuple, staged.collect())) == sorted((i, f"t{i % 3}") for i in range(1000))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"


def test_watermark_progress_stores_nothing(spark, tmp_path, monkeypatch):
    hand_match(Feed()).frame(spark).write.parquet(f"{tmp_path}/broker_records.parquet")
    monkeypatch.setattr(folder, "stage", None)  # any stored table would fail
    found = {r["topic"]: r["records"] for r in folder.watermark_progress(spark, str(tmp_path)).collect()}
    monkeypatch.undo()
    assert found == {r["topic"]: r["count"] for r in folder._data(spark, str(tmp_path)).records.groupBy("topic").count().collect()}
    folder.ingest_totals(spark, str(tmp_path)).collect()
    assert found == {r["topic"]: r["records"] for r in folder.watermark_progress(spark, str(tmp_path)).collect()}


def test_facts_enter_an_empty_store_without_a_join(spark, monkeypatch):
    rows = spark.range(20).selectExpr("'live' as namespace", "'r1' as run_id", "string(id) as event_id")
    store = Store(spark, fresh_location(spark, "store"))

    def join(*args):
        raise AssertionError("nothing is stored that could be joined")

    monkeypatch.setattr(type(rows), "join", join)
    assert store.append_facts(rows).count() == 20
    monkeypatch.undo()
    assert store.append_facts(rows).count() == 0
