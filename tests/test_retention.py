"""Retiring quiet runs from a store. All records are made up."""

import datetime as dt

import pytest

from arenaflow.operators.ingest import ingest
from arenaflow.plans import jobs
from arenaflow.plans.retention import retire_runs
from arenaflow.session import fresh_location, stage
from arenaflow.sources.tables import Store
from tests.builders import Feed, at, event

HOUR = 3600
KEEP = dt.timedelta(hours=5)


def send(feed, run, hour, number=1, **where):
    return feed.send(event("match_started", number, hour * HOUR, {"alive": 4}, run=run), hour * HOUR, **where)


def deliver(store, feed):
    jobs.ingest_into(store, ingest(feed.frame(store.spark), stage=stage))
    return sorted((r["namespace"], r["run_id"], r["event_id"]) for r in store.facts().collect())


@pytest.fixture
def filled(spark):
    feed = Feed()
    for run, hour, number in (("old", 0, 1), ("old", 1, 2), ("edge", 5, 1), ("busy", 0, 1), ("busy", 9, 2)):
        send(feed, run, hour, number)
    send(feed, "old", 0, namespace="replay-x").send(None, 9 * HOUR, topic="match.v1", raw=b"{")
    store = Store(spark, fresh_location(spark, "store"))
    deliver(store, feed)
    return store, feed


def retire(store):
    rows = retire_runs(store, fresh_location(store.spark, "archive"), at(10 * HOUR), keep=KEEP).collect()
    return {r["run_id"]: (r["facts"], r["last_ingested_at"], r["retired"], r["archived_rows"]) for r in rows}


def test_quiet_runs_leave_for_good(filled):
    store, feed = filled
    before, hour = store.facts().count(), lambda n: at(n * HOUR).replace(tzinfo=None)
    kept = {"edge": (1, hour(5), False, None), "busy": (2, hour(9), False, None)}
    assert retire(store) == kept | {"old": (2, hour(1), True, 2)}
    left = sorted((r["namespace"], r["run_id"], r["event_id"]) for r in store.facts().collect())
    assert len(left) == before - 2 and ("live", "old") not in {r[:2] for r in left} and ("replay-x", "old") in {r[:2] for r in left}
    assert store.rejections().count() == 1
    assert deliver(store, feed) == left
    assert retire(store) == kept
    send(feed, "old", 9, number=3)
    assert len(deliver(store, feed)) == len(left) + 1
