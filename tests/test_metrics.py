"""Metric cleaning, lag, rates, checkpoints and exact percentiles against brute force."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenaflow.functions.percentile import exact_percentile
from arenaflow.operators import metrics as ME

T0 = dt.datetime(2026, 3, 2, 12)
MDDL = "sampled_at TIMESTAMP, metric STRING, labels MAP<STRING, STRING>, value DOUBLE"


def test_committed_lag_example(spark):
    rows = [(T0, "t", i, 10, 50, c) for i, c in enumerate([-1, 5, 30, 60])]
    df = spark.createDataFrame(rows, "sampled_at TIMESTAMP, topic STRING, partition_id INT, low_offset BIGINT, end_offset BIGINT, committed_offset BIGINT")
    out = sorted(ME.committed_lag(df).collect(), key=lambda r: r["partition_id"])
    assert [r["lag"] for r in out] == [40, 45, 20, 0]
    assert [r["drain_lag"] for r in out] == [40, 40, 20, 0]
    assert {r["drained"] for r in out} == {False}


def test_clean_metrics(spark):
    rows = [
        (T0, "lag", {"__name__": "x", "topic": "a", "p": "0"}, 5.0),
        (T0, "lag", {"p": "0", "topic": "a"}, 7.0),
        (T0, "lag", {"topic": "b"}, float("nan")),
        (T0, "lag", {"topic": "c"}, float("inf")),
        (T0, "up", {}, 1.0),
        (T0, "up", {}, 1.0),
    ]
    out = ME.clean_metrics(spark.createDataFrame(rows, MDDL)).collect()
    assert len(out) == 2
    lag = [r for r in out if r["metric"] == "lag"][0]
    assert lag["labels"] == {"p": "0", "topic": "a"} and lag["value"] in (5.0, 7.0)


def test_counter_rate_with_reset(spark):
    values = [(0, 100.0), (10, 110.0), (20, 5.0), (30, 15.0), (200, 20.0)]
    rows = [(T0 + dt.timedelta(seconds=s), "producer_deliveries", {"job": "p"}, v) for s, v in values]
    out = {r["sampled_at"]: r["rate"] for r in ME.counter_rate(spark.createDataFrame(rows, MDDL)).collect()}
    assert T0 not in out and (T0 + dt.timedelta(seconds=200)) not in out
    assert out[T0 + dt.timedelta(seconds=10)] == pytest.approx(1.0)
    assert out[T0 + dt.timedelta(seconds=20)] == pytest.approx((10 + 5) / 20)
    assert out[T0 + dt.timedelta(seconds=30)] == pytest.approx((10 + 5 + 10) / 30)


def test_checkpoint_health(spark):
    rows = [
        ("j", 1, "COMPLETED", T0, T0 + dt.timedelta(seconds=1), 100, 5, False),
        ("j", 2, "IN_PROGRESS", T0, None, None, None, False),
        ("j", 2, "COMPLETED", T0, T0 + dt.timedelta(seconds=20), 300, 5, False),
        ("j", 2, "COMPLETED", T0, T0 + dt.timedelta(seconds=20), 300, 5, False),
        ("j", 3, "FAILED", T0, None, None, None, False),
        ("k", 1, "FAILED", T0, None, None, None, False),
    ]
    df = spark.createDataFrame(rows, "job_id STRING, checkpoint_id BIGINT, status STRING, triggered_at TIMESTAMP, latest_ack_at TIMESTAMP, end_to_end_duration_ms BIGINT, state_size_bytes BIGINT, is_savepoint BOOLEAN")
    out = {r["job_id"]: r for r in ME.checkpoint_health(df, F.lit(T0 + dt.timedelta(seconds=50))).collect()}
    assert (out["j"]["completed"], out["j"]["failed"], out["j"]["last_duration_ms"]) == (2, 1, 300)
    assert out["j"]["last_age_seconds"] == pytest.approx(30.0)
    assert out["k"]["last_duration_ms"] is None and out["k"]["last_age_seconds"] is None


def brute_percentile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentile_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in range(5):
        n = rng.choice([1, 2, 7, 50, 400])
        rows += [(f"g{g}", float(rng.choice([rng.randint(0, 30), rng.random() * 100]))) for _ in range(n)]
    rows += [("hot", 5.0)] * 300 + [("hot", 9.0)] * 2
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: (r["p95"], r["n"]) for r in exact_percentile(df, ["g"], "v", 0.95, "p95", "n").collect()}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g]
        assert got[g][0] == pytest.approx(brute_percentile(values, 0.95))
        assert got[g][1] == len(values)
    assert brute_percentile([10, 20, 30, 40], 0.95) == pytest.approx(38.5)
    assert float(np.percentile([10, 20, 30, 40], 95)) == pytest.approx(38.5)


@pytest.mark.parametrize("p", [0.0, 0.001, 0.5, 0.95, 1.0])
def test_bracketed_percentile_of_hot_groups(spark, p):
    rng = random.Random(4)
    groups = {"spread": [rng.lognormvariate(3, 2) for _ in range(20_000)], "tied": [7.0] * 15_000 + [rng.random() * 9 for _ in range(5000)],
              None: [float(i) for i in range(12_000)], "few": [1.0, 2.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g STRING, v DOUBLE")
    got = {r["g"]: (r["p"], r["n"]) for r in exact_percentile(df, ["g"], "v", p, "p", "n").collect()}
    assert got == {g: (pytest.approx(brute_percentile(values, p)), len(values)) for g, values in groups.items()}


def test_ingest_totals_and_delay_percentiles(spark):
    now = T0 + dt.timedelta(seconds=100)
    rows = [(late, corrected, T0 + dt.timedelta(seconds=processed), T0 + dt.timedelta(seconds=emitted), T0)
            for late, corrected, processed, emitted in [(False, None, 90, 80), (True, None, 100, 80), (True, T0, 20, 0)]]
    facts = spark.createDataFrame(rows, "excessively_late BOOLEAN, corrected_at TIMESTAMP, processed_at TIMESTAMP, emitted_at TIMESTAMP, event_time TIMESTAMP")
    assert tuple(ME.ingest_totals(facts, spark.range(4)).first()) == (3, 1, 4)
    assert tuple(ME.delay_percentiles(facts, F.lit(now)).first()) == pytest.approx((19.5, 99.5))
    assert tuple(ME.delay_percentiles(facts.limit(0), F.lit(now)).first()) == (None, None)


def test_global_percentile_matches_brute_force(spark):
    from arenaflow.functions.percentile import global_percentile

    rng = random.Random(11)
    values = [rng.randint(0, 10**9) for _ in range(3000)] + [42] * 2000 + [rng.random() for _ in range(500)]
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    for p in (0.0, 0.5, 0.95, 1.0):
        assert global_percentile(df, "x", p, bins=16, small=50) == pytest.approx(brute_percentile(values, p))
    assert global_percentile(df.filter("x < 0"), "x", 0.95) is None
