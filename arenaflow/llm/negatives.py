"""Hard negatives for contrastive training, found by threshold joins with an inverted index.

Rows lie in blocks. A block's index holds, for each dimension, the rows whose remaining dimensions could
still lift a score to the wanted threshold; the dimensions that their norms rule out are left out.
Scores are summed up dimension by dimension, and rows are dropped once what remains cannot reach the
threshold. Thresholds begin high and are lowered for the anchors that have not found enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, pack, unpack
from arenaflow.session import stage

BLOCK_ROWS = 4096
ANCHOR_ROWS = 256
STRIDE = 8  # dimensions whose products are added at once
SCORES = "anchor_id long, window int, other_id long, score long"
# Shares of the greatest possible score, and of the way down a window, that the thresholds take in turn.
POSITIVE_STEPS = (0.75, 0.5, 0.25, None)
NEGATIVE_STEPS = (0.8, 0.4, 0.0)


def matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * x); shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _remaining(rows: np.ndarray) -> np.ndarray:
    """Norm of each row from every STRIDE-th dimension to the last; the final column is zero."""
    squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], STRIDE), axis=1)
    return np.sqrt(np.c_[np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros(len(rows))])


class Index:
    """Inverted index over the rows of a block."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-(rows**2).sum(0), kind="stable")  # heavy dimensions first, so that little remains soon
        self.rows = rows[:, self.order]
        self.left = _remaining(self.rows)

    def at_least(self, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (anchor, row, score) whose inner product reaches the anchor's floor."""
        anchors = anchors[:, self.order]
        own = _remaining(anchors) * (1 + 1e-9)
        # What the dimensions from each stride on can add at most, for the anchor that it helps most.
        with np.errstate(divide="ignore", invalid="ignore"):
            need = np.where(floors > 0, 1 / floors, np.inf)
            reach = np.nan_to_num(own * need[:, None], nan=0.0, posinf=np.inf).max(0, initial=0)
            bound = np.nan_to_num(self.left * reach, nan=0.0, posinf=np.inf)
        indexed = (bound >= 1).sum(1)  # strides of each row that the index holds; norms only fall
        alive = np.argsort(-indexed, kind="stable")
        alive = alive[indexed[alive] > 0] if (floors > 0).all() else alive
        scores = np.zeros((len(anchors), len(alive)))
        for stride in range(self.left.shape[1] - 1):
            held = int((indexed[alive] > stride).sum())
            dims = slice(stride * STRIDE, (stride + 1) * STRIDE)
            scores[:, :held] += anchors[:, dims] @ self.rows[alive[:held], dims].T
            if stride % 2:
                after = np.minimum(stride + 1, indexed[alive])
                possible = (scores + own[:, after] * self.left[alive, after] >= floors[:, None]).any(0)
                if possible.sum() < 0.7 * len(possible):
                    alive, scores = alive[possible], scores[:, possible]
        after = indexed[alive]
        i, j = np.nonzero(scores + own[:, after] * self.left[alive, after] >= floors[:, None])
        exact = scores[i, j]
        for stride in range(self.left.shape[1] - 1):  # the dimensions that the index left out
            part = np.flatnonzero(after[j] <= stride)
            dims = slice(stride * STRIDE, (stride + 1) * STRIDE)
            exact[part] += np.einsum("nd,nd->n", anchors[i[part], dims], self.rows[alive[j[part]], dims])
        good = exact >= floors[i]
        return i[good], alive[j[good]], exact[good]


def _first(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first rows of each group: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, groups))
    start = np.r_[True, groups[order][1:] != groups[order][:-1]] if len(order) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
    return order[rank < most]


def _join(anchors: DataFrame, blocks: DataFrame, count: int, scale: int, choose) -> DataFrame:
    """Match packs of anchors(id, label, vector, floor, windows) with every block of rows.

    choose(anchors, index, rows) gives the arrays of SCORES for one such pair. blocks(slice, pack, rows)
    lie in count slices, and each pack of anchors goes to every slice.
    """
    packs = pack(anchors, ANCHOR_ROWS).select(F.col("rows").alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("slice"))

    def run(batches):
        seen, index, rows = None, None, None
        for batch in batches:
            for own, number, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if number != seen:
                    seen, rows = number, unpack(packed)
                    index = Index(matrix(rows["vector"].combine_chunks(), scale))
                found = choose(unpack(own), index, rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                                 ["anchor_id", "window", "other_id", "score"])

    # A copy of the anchors for every slice is far more than Spark estimates, so it is never broadcast. With
    # the blocks on the left, each meets all its anchors in a row and is indexed once.
    return map_batches(blocks.join(packs.hint("merge"), "slice").select("anchors", "pack", "rows"), run, SCORES)


def _together(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Anchors with as many dimensions as rows; further ones meet only zeros."""
    width = rows.shape[1]
    return np.pad(anchors, ((0, 0), (0, max(0, width - anchors.shape[1]))))[:, :width]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are not too close.

    vectors has id, label and vector; is_anchor tells by id which rows are anchors. A score is the inner
    product of floor(scale * x) over all dimensions, the missing ones of a shorter vector being zero;
    higher scores come first, ties by smaller id. Positives are the first other rows with the anchor's
    label. Negatives are the first rows with another label whose score lies between low and high percent
    of the positive's. Fewer are returned where there are no more; no row is skipped otherwise.

    Rows with a null id, label or vector and rows with a null or non-finite component take no part. Of
    rows with the same id the one with the smallest label and vector counts. Scores are exact up to 2^53.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = stage(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        F.col("id").cast("long").alias("id"), F.xxhash64("row.label").alias("label"), "row.vector"), "vectors")
    numbered = stage(pack(rows, BLOCK_ROWS), "vector-blocks")
    count = max(1, numbered.count())
    blocks = numbered.select(F.pmod(F.xxhash64("pack"), F.lit(count)).cast("int").alias("slice"), "pack", "rows")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x * float(scale)), F.lit(2.0))))
    greatest = rows.agg(F.max(norm)).first()[0] or 0.0
    anchors = rows.where(is_anchor).withColumn("norm", norm)

    def same_label(own, index, rows):
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        others, kinds = rows["id"].to_numpy(), rows["label"].to_numpy()
        i, j, scores = index.at_least(_together(matrix(own["vector"].combine_chunks(), scale), index.rows), own["floor"].to_numpy())
        fit = (labels[i] == kinds[j]) & (ids[i] != others[j])
        i, j, scores = i[fit], j[fit], scores[fit]
        best = _first(i, scores, others[j], positives)
        return ids[i[best]], np.zeros(len(best), np.int32), others[j[best]], scores[best].astype(np.int64)

    def other_label(own, index, rows):
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        others, kinds = rows["id"].to_numpy(), rows["label"].to_numpy()
        i, j, scores = index.at_least(_together(matrix(own["vector"].combine_chunks(), scale), index.rows), own["floor"].to_numpy())
        fit = labels[i] != kinds[j]
        i, j, scores = i[fit], j[fit], scores[fit]
        out = []
        for window in range(positives):
            score = np.array([w[window] if window < len(w) else -1 for w in own["windows"].to_pylist()], np.float64)[i]
            inside = np.flatnonzero((low * score <= 100 * scores) & (100 * scores <= high * score))
            best = inside[_first(i[inside], scores[inside], others[j[inside]], negatives)]
            out.append((ids[i[best]], np.full(len(best), window, np.int32), others[j[best]], scores[best].astype(np.int64)))
        return [np.concatenate(c) for c in zip(*out)]

    def rounds(waiting, steps, floor, wanted, choose):
        """Lower the thresholds step by step; what an anchor found counts once all its windows are full."""
        found = []
        for step in steps:
            ready = waiting.withColumn("floor", floor(step))
            order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "other_id")
            most = positives if choose is same_label else negatives
            got = stage(_join(ready, blocks, count, scale, choose).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "scores")
            if step == steps[-1]:
                return found + [got]
            full = got.groupBy("anchor_id").agg(F.count("*").alias("n"))
            done = waiting.join(full, waiting["id"] == full["anchor_id"]).where(F.col("n") >= wanted).select("anchor_id")
            done = stage(done, "full")
            found.append(got.join(done, "anchor_id", "left_semi"))
            waiting = stage(waiting.join(done, F.col("id") == F.col("anchor_id"), "left_anti"), "waiting")
            if waiting.isEmpty():
                return found
        return found

    def union(parts):
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def of_norm(step):
        return F.lit(-float("inf")) if step is None else F.col("norm") * F.lit(greatest * step)

    waiting = stage(anchors.withColumn("windows", F.array().cast("array<long>")), "anchors")
    near = stage(union(rounds(waiting, POSITIVE_STEPS, of_norm, positives, same_label)), "positives")
    # Equal or not, each positive has its own window, numbered by rank.
    windows = near.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("windows"))
    waiting = stage(anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "windows")

    def of_window(step):
        return F.array_min(F.transform("windows", lambda s: s * (low + (high - low) * step) / 100)) - 1

    far = union(rounds(waiting, NEGATIVE_STEPS, of_window, F.size("windows") * negatives, other_label))
    named = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
