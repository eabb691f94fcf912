"""Hard negatives against a brute-force version, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenaflow.llm import negatives
from arenaflow.session import stage

ROWS = "id long, label string, vector array<float>, score string"


def brute_force(rows, every, positives=5, most=10):
    best = {}
    for i, label, v, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            best[i] = min(best.get(i, (label, v)), (label, v))
    ints = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (_, v) in best.items()}
    out = []
    for a in (i for i in best if i % every == 0):
        order = sorted((-sum(x * y for x, y in zip(ints[a], ints[i])), i) for i in best if i != a)
        for score, p in [(-s, i) for s, i in order if best[i][0] == best[a][0]][:positives]:
            fit = [(-s, i) for s, i in order if best[i][0] != best[a][0] and 30 * score <= -100 * s <= 90 * score]
            out += [(a, p, rank, i, score, s) for rank, (s, i) in enumerate(fit[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 19))
    rows = []
    for i in range(500):
        v = centres[i % 6] + spread * rng.normal(size=19)
        rows.append((i, "abcd"[int(rng.integers(4))], (v / np.linalg.norm(v)).astype(np.float32).tolist(), "x"))
    rows += [(1000 + i, "ab"[i % 2], rows[0][2], None) for i in range(80)]
    rows += [(2000, None, rows[0][2], None), (None, "a", rows[0][2], None), (2001, "a", None, None), (2002, "a", [1.0, None], None),
             (2010, "a", [float("nan")], None), (2020, "b", [float("inf")], None), (2030, "a", [], None), (2040, "rare", rows[1][2], None),
             (2050, "b", [1.0, 2.0], None), (10, "a", rows[3][2], None), (10, "a", rows[3][2], None), (2060, "c", [0.0] * 19, None)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(3), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_the_anchors_copies_for_all_slices_are_never_broadcast(spark):
    anchors = spark.createDataFrame([(0, 1, [1.0], 0.0, [5])], "id long, label long, vector array<float>, floor double, windows array<long>")
    anchors = stage(anchors)
    blocks = spark.createDataFrame([(0, 0, b"")], "slice int, pack long, rows binary")
    joined = negatives._join(anchors, stage(blocks), 3, 256, None)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_no_usable_vector_gives_no_rows(spark):
    rows = spark.createDataFrame([(0, "a", None, None)], ROWS)
    assert negatives.hard_negatives(rows, F.col("id") % 10 == 0).collect() == []


def test_the_index_finds_every_pair_above_a_floor():
    rng = np.random.default_rng(1)
    rows, anchors = np.floor(50 * rng.normal(size=(300, 30))), np.floor(50 * rng.normal(size=(9, 30)))
    products = anchors @ rows.T
    for floor in (-1e9, 0, 1, 2e4, 5e4, 1e6):
        i, j, scores = negatives.Index(rows).at_least(anchors, np.full(9, float(floor)))
        assert {*zip(i.tolist(), j.tolist())} == {*zip(*(a.tolist() for a in np.nonzero(products >= floor)))}
        assert (scores == products[i, j]).all()
