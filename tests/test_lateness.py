"""The lateness profile against the flags of the ingest and a count by hand. All records are made up."""

from arenaflow.operators.ingest import ingest
from arenaflow.operators.lateness import lateness_profile
from arenaflow.session import stage
from tests.builders import Feed, event, filler


def test_profile_counts_facts_and_matches_behind_the_watermark(spark):
    feed = filler(Feed(), 0, 1000)
    for match, behind in (("m1", 5), ("m1", 200), ("m2", 45), ("m3", 990)):
        feed.send(event("match_started", 1, 1000 - behind, {"alive": 4}, match=match), 1001)
    feed.send(event("player_connected", 1, 300, {"session_id": "a", "connected": True}, player="p1", match="m9"), 1001)
    feed.send(event("match_started", 1, 0, {"alive": 4}, match="first"), 0, namespace="other")
    run = ingest(feed.frame(spark), stage=stage)
    facts = run.facts
    found = {(r["namespace"], r["allowed_seconds"]): (r["facts"], r["late_facts"], r["late_matches"])
             for r in lateness_profile(facts, run.marks, (600, 0, 30, 60, 300, 60)).collect()}
    total = facts.where("namespace = 'live'").count()
    # The watermark is ten seconds behind the newest event, so that a fact 45 seconds old is 35 behind it.
    expected = {0: (4, 3), 30: (4, 3), 60: (3, 2), 300: (2, 1), 600: (2, 1)}
    assert found == {("live", s): (total, *late) for s, late in expected.items()} | {("other", s): (1, 0, 0) for s in expected}
    assert found["live", 60][1] == facts.where("excessively_late and namespace = 'live'").count()
