"""The trie of conversation prefixes: what conversations share with one another, turn by turn.

Conversations are sorted by their turns and dealt into shards at splitter conversations. A node whose
conversations lie in more than one shard is a prefix of a splitter, so the trie of the splitters (the
skeleton) holds all such nodes. It is sent to every task. Each shard finishes its other nodes by itself,
and the skeleton's are put together from one partial result for each shard.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.common import map_batches, small_side
from arenaflow.session import stage

SHARD_TURNS = 500_000  # turns that one task holds at once
LEAST_SHARDS = 32
SAMPLES = 50  # conversations sampled for each shard, to place the splitters
WORD = r"[^\x20\x09-\x0D]+"
STEP = 16  # bytes of a prefix's digest; a path is the digests of a conversation's prefixes, end to end
NODE = "skeleton long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends binary"


@dataclass
class Node:
    """A prefix and what is known of the conversations that start with it."""

    depth: int
    words: int  # in its last text
    skeleton: int | None = None
    first: int | None = None  # smallest member
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    below: list["Node"] = field(default_factory=list)  # finished children, which wait for this node's smallest member

    def add(self, child: "Node") -> None:
        self.first = child.first if self.first is None else min(self.first, child.first)
        self.convs += child.convs
        if child.skeleton is None:
            self.children += 1
            self.leaves += child.leaves
            self.saved += child.saved


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, path (the digest of its first turn, first two, and so on) and words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    each = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    rows = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    every = conversations.where("conv_id is not null").select("conv_id").distinct().join(rows, "conv_id", "full")
    own = every.select("conv_id", F.coalesce("turns.digest", F.array().cast("array<binary>")).alias("digests"),
                       F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))

    def run(batches):
        for batch in batches:
            made = pa.array([_path(digests) for digests in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), made, batch.column(2)], ["conv_id", "path", "words"])

    return map_batches(own, run, "conv_id long, path binary, words array<int>")


def _path(digests: list[bytes]) -> bytes:
    steps = [b""]
    for digest in digests:
        steps.append(hashlib.md5(steps[-1] + digest).digest())
    return b"".join(steps)


def splitters(rows: DataFrame, shards: int, count: int) -> list[tuple[bytes, int]]:
    """Conversations (path, conv_id) that part the sorted rows into shards of about even size.

    They come from a random sample of at most about SAMPLES for each shard. Sampling moves only the
    borders; results do not depend on them.
    """
    sample = rows.select("path", "conv_id").sample(min(1.0, SAMPLES * shards / max(count, 1)), seed=42)
    found = sorted((bytes(r["path"]), r["conv_id"]) for r in sample.collect())
    return [found[len(found) * i // shards] for i in range(1, shards)] if found else []


def skeleton_of(borders: list[tuple[bytes, int]]) -> tuple[dict[bytes, int], list[int | None]]:
    """Numbers of all prefixes of the splitters by digest (the root's is empty), and each one's parent, which has a smaller number."""
    numbers, parents = {b"": 0}, [None]
    for path, _ in borders:
        parent = 0
        for at in range(0, len(path), STEP):
            step = path[at:at + STEP]
            if step not in numbers:
                numbers[step] = len(parents)
                parents.append(parent)
            parent = numbers[step]
    return numbers, parents


def shard_nodes(rows: list[tuple[bytes, int, list[int]]], skeleton: dict[bytes, int]):
    """Nodes of one shard's rows (path, conv_id, words); those of the skeleton hold this shard's part only."""
    path, open_nodes = b"", [Node(0, 0, skeleton[b""])]

    def close(to: int):
        while len(open_nodes) > to:
            node = open_nodes.pop()
            node.saved += (node.convs - 1) * node.words if node.skeleton is None else 0
            node.leaves += node.skeleton is None and not node.children
            for child in node.below:
                yield child, node
            node.below = []
            if open_nodes:
                open_nodes[-1].add(node)
                if node.skeleton is None:
                    open_nodes[-1].below.append(node)
            if node.skeleton is not None:
                yield node, None

    for own, conv, words in sorted(rows):
        both = min(len(own), len(path))
        shared = next((i for i in range(0, both, STEP) if own[i:i + STEP] != path[i:i + STEP]), both) // STEP
        yield from close(shared + 1)
        for depth in range(shared + 1, len(words) + 1):
            open_nodes.append(Node(depth, words[depth - 1], skeleton.get(own[(depth - 1) * STEP:depth * STEP])))
        last, path = open_nodes[-1], own
        last.first = conv if last.first is None else min(last.first, conv)
        last.convs += 1
        last.ends.append(conv)
    yield from close(0)


def _text(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _columns(node: Node, parent: Node | None) -> tuple:
    """A node as a row of NODE. ends is a digest for a finished node and the ids themselves for a part."""
    whole = node.skeleton is None
    ends = hashlib.sha256(_text(sorted(node.ends))).digest() if whole else _text(node.ends)
    return (node.skeleton, None if parent is None else parent.skeleton, node.first, node.depth,
            parent.first if parent and parent.skeleton is None else None,
            node.convs, node.children, node.leaves, node.saved, node.words, ends)


def _table(rows: list[tuple], schema: pa.Schema):
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


ARROW = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in NODE.split(", ")])
PART = pa.schema([("shard", pa.int32()), *ARROW])


def _joined(parts: DataFrame) -> DataFrame:
    """Parts of each skeleton node in one row. A task reads a node's parts in the order of the shards, in
    which its conversation ids ascend, so that the digest of all ids needs no list of them."""
    ordered = parts.repartition("skeleton").sortWithinPartitions("skeleton", "shard")

    def run(batches):
        number, row, digest = None, None, None
        done = []
        for batch in batches:
            for part in batch.to_pylist():
                if part["skeleton"] != number:
                    if row:
                        done.append(row | {"ends": digest.digest()})
                    number, row, digest, empty = part["skeleton"], part, hashlib.sha256(), True
                else:
                    row["conv_id"] = min(row["conv_id"], part["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        row[name] += part[name]
                if part["ends"]:
                    digest.update(part["ends"] if empty else b"," + part["ends"])
                    empty = False
        if row:
            done.append(row | {"ends": digest.digest()})
        yield from pa.Table.from_pylist([{k: r[k] for k in ARROW.names} for r in done], ARROW).to_batches()

    return map_batches(ordered, run, NODE)


def _finish(rows: list[dict], parents: list[int | None]) -> list[tuple]:
    """Add to each skeleton node what its children in the skeleton hold, from the deepest up."""
    nodes = {r["skeleton"]: r for r in rows}
    for i in sorted(nodes, reverse=True):
        node = nodes[i]
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if i:
            parent = nodes[parents[i]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = parent["conv_id"]
    return [tuple(n[c] for c in ARROW.names) for n in nodes.values()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns in turns(conv_id, turn, role, text), as one node each.

    A conversation's turns are ordered by turn, nulls first; equal ones by a digest of role and text.
    Null role and text count as empty. conversations(conv_id) names further ones, which may have no
    turns. Rows without conv_id are left out; other columns are ignored. Without any conversation there
    are no nodes.

    Returns conv_id (the smallest member, that is a conversation that starts with the sequence), depth,
    parent_conv_id (the parent's conv_id; null for the root), n_convs (members), n_children, n_leaves
    (childless nodes from here down), saved_tokens (over all nodes from here down: the words of the last
    text, for every member but one), and ends_sha256 (digest of the ids of members that end here,
    ascending and comma-joined).

    What the driver holds is bounded by the number of shards and the length of a conversation: splitters
    and their prefixes. A task holds one shard, about SHARD_TURNS turns, or one longer conversation.
    """
    rows = stage(paths(turns, turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))), "paths")
    count, size = rows.agg(F.count("*"), F.sum(F.size("words") + 1)).first()
    shards = max(LEAST_SHARDS, (size or 0) // SHARD_TURNS)
    borders = splitters(rows, shards, count)
    skeleton, parents = skeleton_of(borders)

    def place(batches):
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([bisect_left(borders, k) for k in keys], pa.int32()), *batch.columns], ["shard", *batch.schema.names])

    def finish(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        own = list(zip(*(shard[c].to_pylist() for c in ("path", "conv_id", "words"))))
        return _table([(number, *_columns(node, parent)) for node, parent in shard_nodes(own, skeleton)], PART)

    placed = map_batches(rows, place, "shard int, conv_id long, path binary, words array<int>")
    found = stage(placed.groupBy("shard").applyInArrow(finish, f"shard int, {NODE}"), "prefixes")
    joined = _finish([r.asDict() for r in _joined(found.where("skeleton is not null")).collect()], parents)
    tops = rows.sparkSession.createDataFrame(joined, NODE)
    names = tops.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("top"))
    rest = found.where("skeleton is null").drop("shard").join(small_side(names), "parent", "left")
    every = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top")).unionByName(tops.withColumn("top", F.lit(None).cast("long")))
    return every.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.lower(F.hex("ends")).alias("ends_sha256"))
