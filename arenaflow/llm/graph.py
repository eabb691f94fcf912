"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.session import stage

# A node with very many links is dealt over this many tasks when its links meet its smallest neighbour.
SALTS = 32


def _to_smallest(links: DataFrame) -> DataFrame:
    """Add to each link (node, other) the smallest of node and all its others, as `least`."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    copies = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = links.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
    # The copies are many times what Spark estimates, so they are never broadcast.
    return salted.join(copies.hint("merge"), ["node", "salt"]).drop("salt")


def components(links: DataFrame) -> DataFrame:
    """Give each node of links(a, b) the smallest node that it can reach, as (node, component).

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    one, then every node ties its smaller neighbours and itself to the smallest. Each pass shortens all
    paths, so long chains take a logarithmic number of passes. Each pass is written as a table in the
    shared working folder, and no links are collected. Links with a null end and self links are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"), "a", "b")
    edges = stage(pairs.where("a <> b").select("node", "other").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other").distinct())
        seen = state
        both = edges.union(edges.select("other", "node"))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        down = large.where("node <> other").distinct()
        small = _to_smallest(down)
        edges = stage(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct(), "links")
