"""Verdicts on runs, audit messages, keys, views and metric series, each against hand-computed values."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from arenaflow import contract as C
from arenaflow.functions import keys
from arenaflow.operators import ingest as IN
from arenaflow.operators import marts, metrics, quality
from arenaflow.session import fresh_location, stage
from arenaflow.sources.tables import METRICS_DDL, REJECTIONS_DDL, Store
from tests.builders import Feed, filler, hand_match

AS_OF = dt.datetime(2026, 1, 1, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 1, 1, 12)
MATCH = "namespace string, run_id string, match_id string"


@pytest.fixture(scope="module")
def run(spark):
    """The hand-computed match with its first hit three minutes late, and a body that is deliberately no JSON."""
    feed = filler(hand_match(Feed(), late_hit=180), 0, 185)
    feed.send(None, 186, topic="server.v1", partition=7, raw=b"{oops")
    return IN.ingest(feed.frame(spark), as_of=AS_OF, stage=stage)


@pytest.fixture(scope="module")
def samples(spark):
    """Made-up metric samples: two at noon from two tasks, older ones at the edges of one and six hours."""
    rows = [
        (NOW, "duplicate_events", {"task": "0"}, 3.0), (NOW, "duplicate_events", {"task": "1"}, 4.0),
        (NOW, "watermark_ms", {"task": "0"}, 900.0), (NOW, "watermark_ms", {"task": "1"}, 700.0),
        (NOW, "committed_lag", {"task": "0"}, 5.0), (NOW, "committed_lag", {"task": "1"}, 6.0),
        (NOW, "delay_p95_seconds", {"task": "0"}, 1.5), (NOW, "delay_p95_seconds", {"task": "1"}, 2.5),
        (NOW - dt.timedelta(minutes=59), "duplicate_events", {"task": "0"}, 1.0),
        (NOW - dt.timedelta(hours=1), "duplicate_events", {"task": "0"}, 9.0),
        (NOW - dt.timedelta(hours=6), "duplicate_events", {"task": "0"}, 8.0),
        (NOW - dt.timedelta(hours=6, microseconds=1), "duplicate_events", {"task": "0"}, 7.0),
    ]
    return spark.createDataFrame(rows, METRICS_DDL)


def test_dead_letter_holds_the_rejected_record(run):
    letter, = IN.dead_letters(run.rejections).collect()
    reason = run.rejections.first()["reason"]
    assert (letter["topic"], letter["partition_id"], letter["kafka_offset"]) == ("server.v1", 7, 0)
    assert json.loads(letter["value"]) == {"namespace": "live", "topic": "server.v1", "partition": 7, "offset": 0, "reason": reason,
                                           "body": "{oops", "processed_at": int(AS_OF.timestamp() * 1000)}


def test_late_audit_nests_the_event(run):
    audit, = IN.late_audit(run.facts).collect()
    value = json.loads(audit["value"])
    assert audit["event_id"] == "g1" == value["event"]["event_id"] and value["reason"] == C.LATE_REASON
    assert value["event"]["payload"]["damage"] == 50 and value["topic"] == C.EVENT_TOPICS["damage_dealt"]


def test_keys_are_digests_of_all_parts(spark):
    rows = spark.createDataFrame([("live", "r", "m", "é/p"), ("live", "r", "m", None)], f"{MATCH}, player_id string")
    assert [r[0] for r in rows.select(keys.player_match_key()).collect()] == [hashlib.md5("live/r/m/é/p".encode()).hexdigest(), None]
    window = spark.createDataFrame([("live", "r", "s", dt.datetime(2026, 3, 2, 10, 0, 10))], "namespace string, run_id string, server_id string, window_start timestamp")
    assert window.select(keys.window_key()).first()[0] == hashlib.md5(b"live/r/s/2026-03-02 10:00:10+00").hexdigest()


def test_latest_run_prefers_processing_then_ingest_then_id(spark):
    t = [NOW + dt.timedelta(seconds=i) for i in range(3)]
    rows = [("live", "z", t[0], t[2]), ("live", "a", t[1], t[0]), ("live", "b", t[1], t[1]), ("live", "c", t[1], t[1]), ("other", "x", t[2], t[2])]
    facts = spark.createDataFrame(rows, "namespace string, run_id string, processed_at timestamp, ingested_at timestamp")
    assert marts.resolve_latest_run(facts, "live") == "c"
    assert marts.resolve_latest_run(facts.filter("run_id <> 'c'"), "live") == "b"
    assert marts.resolve_latest_run(facts.filter("run_id in ('z', 'a')"), "live") == "a"
    with pytest.raises(LookupError):
        marts.resolve_latest_run(facts, "empty")
    with pytest.raises(ValueError):
        marts.resolve_latest_run(facts, "no/name")


def test_run_check_names_what_is_wrong(spark):
    """Each run but the first breaks one rule; the last has no match at all."""
    topics = sorted(C.TOPICS)
    runs = ["sound", "silent topic", "unsettled", "two winners", "open session", "no match"]
    facts = [("live", r, t) for r in runs for t in (topics[1:] if r == "silent topic" else topics)]
    status = [("live", r, m, "running" if (r, m) == ("unsettled", "m2") else "final") for r in runs[:-1] for m in ("m1", "m2")]
    players = [("live", r, "m1", 1 if r == "two winners" else place, kills, damage)
               for r in runs[:-1] for place, kills, damage in ((1, 2, 150), (2, 0, 50), (3, 0, 0))]
    sessions = [("live", r, c) for r in runs[:-1] for c in (False, r == "open session")]
    all_facts = spark.createDataFrame(facts, "namespace string, run_id string, topic string")
    found = quality.run_check(all_facts, None, spark.createDataFrame(status, f"{MATCH}, status string"),
                              spark.createDataFrame(players, f"{MATCH}, placement int, kills int, damage int"),
                              spark.createDataFrame(sessions, "namespace string, run_id string, connected boolean"))
    rules = ["topics_ok", "has_matches", "all_settled", "outcomes_ok", "sessions_closed"]
    broken = {r["run_id"]: [c for c in rules if not r[c]] for r in found.collect()}
    assert broken == {"sound": [], "silent topic": ["topics_ok"], "unsettled": ["all_settled"], "two winners": ["outcomes_ok"],
                      "open session": ["sessions_closed"], "no match": ["has_matches", "all_settled"]}
    assert [r["run_id"] for r in found.filter("passed").collect()] == ["sound"]
    coverage = {r["run_id"]: (r["missing"], r["complete"]) for r in quality.source_coverage(all_facts).collect()}
    assert coverage["silent topic"] == (topics[:1], False) and coverage["sound"] == ([], True)


def test_metric_series(samples):
    now = F.lit(NOW)
    recent = metrics.recent_metrics(samples, now)
    assert sorted(r["value"] for r in recent.filter("metric = 'duplicate_events'").collect()) == [1, 3, 4]
    latest = {(r["metric"], json.loads(r["labels_text"])["task"]): r["value"] for r in metrics.latest_metrics(recent).collect()}
    assert latest["duplicate_events", "0"] == 3 and latest["watermark_ms", "1"] == 700 and len(latest) == 8
    kept = metrics.expire_metrics(samples, now).collect()
    assert {r["value"] for r in kept} >= {8, 9} and 7 not in {r["value"] for r in kept}
    roll = metrics.metric_rollups(samples).filter(F.col("sampled_at") == now).first()
    assert (roll["duplicate_events"], roll["producer_deliveries"], roll["watermark_ms"]) == (7, None, 700)
    series = metrics.ingest_series(recent).filter(F.col("sampled_at") == now).first()
    assert (series["events_per_second"], series["committed_lag"], series["delay_p95_seconds"]) == (None, 11, 2.5)


def test_rejections_are_stored_once(spark):
    store = Store(spark, fresh_location(spark, "store"))

    def batch(*offsets):
        return spark.createDataFrame([("live", "t", p, o, "made up", "x", NOW) for p, o in offsets], REJECTIONS_DDL)

    assert store.append_rejections(batch((0, 1), (0, 5), (0, 5))).count() == 2
    assert store.append_rejections(batch((0, 5), (1, 5), (0, 9))).count() == 2
    assert store.append_rejections(batch()).count() == 0
    assert sorted((r["partition_id"], r["kafka_offset"]) for r in store.rejections().collect()) == [(0, 1), (0, 5), (0, 9), (1, 5)]
