"""Each cause for which a match stays provisional, on made-up records."""

import json

from pyspark.sql import functions as F

from arenaflow.operators.finality import explain_provisional, rejected_identities
from arenaflow.operators.ingest import ingest
from arenaflow.plans.warehouse import Warehouse
from arenaflow.session import stage
from tests.builders import Feed, at, event, filler, hand_match


def test_every_cause(spark):
    whole = hand_match(Feed(), late_hit=180)  # g1 comes too late
    feed = Feed()
    for row in whole.rows:
        body = json.loads(row[1])
        if body["event_id"] == "g2":  # never arrives
            continue
        if body["event_id"] == "g3":  # belongs to another match when it arrives
            body["match_id"] = "m2"
        if body["event_id"] in ("g4", "g5"):  # can be mended; g5 comes twice, first with another fault
            body["surplus"] = 1
        if body["event_id"] == "g5":
            feed.send(body | {"sequence": 0, "event_id": "g5", "surplus": None} , (row[5] - at(0)).total_seconds() - 0.2, topic="server.v1")
        feed.send(body, (row[5] - at(0)).total_seconds(), topic=row[2])
    extra = event("player_position_sample", 11, 20, {"x": 1.0, "y": 1.0, "alive": 3}, event_id="extra", player="p1")
    feed.send(extra, 20.5)
    feed.send(None, 21, raw=b'{"run_id": "r1", "event_id": "g2"', topic="gameplay.v1")  # not well-formed, so no evidence
    feed.send(None, 21, raw=b'{"run_id": "r1", "event_id": 2}', topic="gameplay.v1")
    filler(feed, 0, 185)
    hand_match_final = hand_match(Feed())
    feed.rows += [(*r[:4], r[4] + 1000, r[5], [("namespace", b"other")]) for r in hand_match_final.rows]
    run = ingest(feed.frame(spark), as_of=at(3600), stage=stage)
    wh = Warehouse(stage(run.facts, "facts"), as_of=at(3600))
    assert {(r["namespace"], r["status"]) for r in wh.match_status.collect()} == {("live", "provisional"), ("other", "final")}
    found = explain_provisional(wh.all_facts, wh.manifests, wh.match_status, run.wire).collect()
    assert {r["event_id"]: (r["cause"], r["reject_reason"]) for r in found} == {
        "g1": ("pending_late", None), "g2": ("missing", None), "g3": ("misplaced", None), "g4": ("rejected", "schema"),
        "g5": ("rejected", "schema"), "extra": ("undeclared", None)}
    assert len(found) == 6 and {(r["run_id"], r["match_id"]) for r in found} == {("r1", "m1")}


def test_only_rejected_bodies_are_read(spark):
    feed = Feed().send(event("match_started", 1, 0, {"alive": 2}, event_id="good"), 1)
    feed.send(event("match_started", 2, 1, {"alive": 0}, event_id="bad"), 2)
    wire = ingest(feed.frame(spark), as_of=at(60), stage=stage).wire
    guarded = F.when(F.col("reason").isNull(), F.concat("body", F.lit("!")).cast("int").cast("string")).otherwise(F.col("body"))
    found = rejected_identities(wire.withColumn("body", guarded)).collect()  # the cast fails for every accepted body
    assert [(r["event_id"], r["reject_reason"]) for r in found] == [("bad", "schema")]
