"""Shards of near-equal bytes, cut by a k-d tree over document metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.common import table
from arenaflow.session import stage

DIMENSIONS = ["n_chars", "source", "lang"]
BINS = 4096
NUMBERING = 64  # parts in which the rows of one shard are numbered


@dataclass
class Node:
    """A cell of the tree: `shards` shards from `first` on, cut in two at `cut` along `dimension`."""

    first: int
    shards: int
    dimension: int = 0
    cut: int | None = None
    low: int = 0
    high: int = 0
    goal: float = 0  # weight still to lie below the cut, counted from low
    children: tuple = ()

    def place(self, leaf) -> Column:
        """leaf(node) of the undivided cell that a row lies in."""
        if not self.children:
            return leaf(self)
        left, right = self.children
        return F.when(F.col(f"at{self.dimension}") < self.cut, left.place(leaf)).otherwise(right.place(leaf))

    def leaves(self) -> list[Node]:
        return [n for c in self.children for n in c.leaves()] if self.children else [self]


def _settle(node: Node, bins: list, tolerance: float) -> None:
    """Set the cut next to the bin in which the goal is reached, or go on within that bin."""
    below = 0
    for row in sorted(bins, key=lambda r: r["low"]):
        if below + row["weight"] >= node.goal:
            break
        below += row["weight"]
    if row["low"] == row["high"] or row["weight"] <= tolerance:
        node.cut = row["low"] if node.goal - below < row["weight"] / 2 else row["high"] + 1
    else:
        node.low, node.high, node.goal = row["low"], row["high"], node.goal - below


def grow(points: DataFrame, shards: int, total: int) -> Node:
    """Split points(at0, at1, ..., weight) at weighted medians until each cell is one shard.

    Every level measures all cells in one job and cuts each along its widest dimension. The median is
    found by histograms of at most 4,096 bins a cell, each pass looking into the bin that holds it, so
    the driver sees bins only, never rows.
    """
    root, tolerance = Node(0, shards), total / shards / 2000
    spans = None
    while open_cells := [n for n in root.leaves() if n.shards > 1]:
        ends = [f(f"at{i}").alias(f"{f.__name__}{i}") for i in range(len(DIMENSIONS)) for f in (F.min, F.max)]
        cell = root.place(lambda n: F.lit(n.first)).alias("cell")
        found = {r["cell"]: r for r in points.groupBy(cell).agg(F.sum("weight").alias("weight"), *ends).collect()}
        spans = spans or [max(1, found[0][f"max{i}"] - found[0][f"min{i}"]) for i in range(len(DIMENSIONS))]
        for node in open_cells:
            if node.first not in found:  # no rows left for these shards
                node.cut = 0
                continue
            row = found[node.first]
            node.dimension = max(range(len(DIMENSIONS)), key=lambda i: (row[f"max{i}"] - row[f"min{i}"]) / spans[i])
            node.low, node.high = row[f"min{node.dimension}"], row[f"max{node.dimension}"]
            node.goal = row["weight"] * (node.shards // 2) / node.shards
        while seeking := {n.first: n for n in open_cells if n.cut is None}:
            def bin_of(n):
                if n.first not in seeking:
                    return F.lit(None).cast("struct<cell:int,bin:bigint,at:bigint>")
                at = F.col(f"at{n.dimension}")
                step = (n.high - n.low) // BINS + 1
                return F.when(at.between(n.low, n.high), F.struct(
                    F.lit(n.first).alias("cell"), F.floor((at - n.low) / step).alias("bin"), at.alias("at")))

            bins = (points.select(root.place(bin_of).alias("b"), "weight").where("b is not null").groupBy("b.cell", "b.bin")
                    .agg(F.sum("weight").alias("weight"), F.min("b.at").alias("low"), F.max("b.at").alias("high")).collect())
            for first, node in seeking.items():
                _settle(node, [r for r in bins if r["cell"] == first], tolerance)
        for node in open_cells:
            half = node.shards // 2
            node.children = (Node(node.first, half), Node(node.first + half, node.shards - half))
    return root


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every row of docs(doc_id, text, source, lang) into one of the shards 0 to shards - 1.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard, and slot, which numbers
    the rows of a shard from 0 without gaps. Shards hold nearly the same bytes; a single text larger
    than a shard's share makes its shard larger. Rows with equal texts share a shard, unless together
    they exceed an eighth of one: then they are dealt in pieces that lie next to each other. A null
    text counts as empty. The tree's dimensions are the text's length, the source and the language; of
    equal texts the smallest source and language count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same"), F.length(text).alias("n_chars"), "source", "lang"), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    piece = max(1, total // shards // 16)
    # At most 8 groups for each shard are this large.
    large = (rows.groupBy("same").agg(F.sum("size").alias("all"), F.count("*").alias("n")).where((F.col("all") > 2 * piece) & (F.col("n") > 1))
             .select("same", F.least("n", F.ceil(F.col("all") / piece)).alias("pieces")))
    large = F.broadcast(stage(large, "large-groups"))
    cut = rows.join(large, "same", "left").withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)))
    # A coordinate has the metadata value in its upper bits; below them the text and the piece part equal values.
    tie = F.shiftleft(F.pmod("same", F.lit(1 << 21)), 10) + F.pmod("piece", F.lit(1 << 10))
    values = [F.least(F.max("n_chars"), F.lit((1 << 30) - 1)), *(F.pmod(F.xxhash64(F.min(c)), F.lit(1 << 30)) for c in DIMENSIONS[1:])]
    points = stage(cut.groupBy("same", "piece").agg(F.sum("size").alias("weight"), *(v.cast("long").alias(f"value{i}") for i, v in enumerate(values)))
                   .select("same", "piece", "weight", *((F.shiftleft(f"value{i}", 31) + tie).alias(f"at{i}") for i in range(len(values)))), "points")
    if total:
        points = points.select("same", "piece", grow(points, shards, total).place(lambda n: F.lit(n.first)).alias("shard"))
    else:
        points = points.select("same", "piece", F.lit(0).alias("shard"))
    placed = stage(cut.join(stage(points, "cells"), ["same", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING)).alias("part")), "placed")
    before = placed.groupBy("shard", "part").count().select(
        "shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("within", within).join(F.broadcast(before), ["shard", "part"])  # 64 rows for each shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards of near-equal bytes."""
    return shard(table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
