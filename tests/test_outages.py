"""Outages of the consumer against brute force, on made-up offsets."""

import datetime as dt
import random

import pytest

from arenaflow.operators.outages import ingest_outages

OFFSETS = "sampled_at TIMESTAMP, topic STRING, partition_id INT, low_offset BIGINT, end_offset BIGINT, committed_offset BIGINT"
START = dt.datetime(2026, 1, 1)


def brute_force(rows):
    place = lambda r: r[5] if r[5] >= 0 else r[3]
    times = sorted({r[0] for r in rows})
    at = {t: {r[1:3]: r for r in rows if r[0] == t} for t in times}
    lag = {t: sum(max(0, r[4] - place(r)) for r in at[t].values()) for t in times}

    def stalled(i):
        if not i or not lag[times[i]]:
            return False
        for part, r in at[times[i]].items():
            before = [t for t in times[:i] if part in at[t]]
            if before and place(r) > place(at[before[-1]][part]):
                return False
        return True

    flags, out, i = [stalled(i) for i in range(len(times))], [], 0
    while i < len(times):
        if flags[i]:
            j = i
            while j + 1 < len(times) and flags[j + 1]:
                j += 1
            goals = {part: r[4] for part, r in at[times[j]].items()}
            reached = [min((t for t in times[j + 1:] if part in at[t] and place(at[t][part]) >= goal), default=None) for part, goal in goals.items()]
            out.append((times[i], times[j], j - i + 1, lag[times[i - 1]], max(lag[t] for t in times[i:j + 1]), None if None in reached else max(reached)))
            i = j
        i += 1
    return out


@pytest.mark.parametrize("seed,step", [(1, 10), (2, 20_000), (3, 90_000), (4, 3_600)])
def test_equals_brute_force(spark, seed, step):
    rng = random.Random(seed)
    rows, end, done = [], {p: 5 for p in range(3)}, {p: -1 for p in range(3)}
    down = False
    for i in range(150):
        down = rng.random() < (0.8 if down else 0.15)
        for p in range(3):
            end[p] += rng.randint(0, 4)
            if not down and rng.random() < 0.7:
                done[p] = rng.randint(max(done[p], 0), end[p])
            if rng.random() < 0.02:
                done[p] = max(-1, done[p] - 6)
            if rng.random() < 0.9:
                rows.append((START + dt.timedelta(seconds=i * step), "t", p, 2, end[p], done[p]))
    expected = brute_force(rows)
    assert len(expected) > 5 and any(r[5] is None for r in expected) | any(r[5] is not None for r in expected)
    assert sorted(map(tuple, ingest_outages(spark.createDataFrame(rows, OFFSETS)).collect())) == expected


def test_no_samples_no_outages(spark):
    assert ingest_outages(spark.createDataFrame([], OFFSETS)).collect() == []
