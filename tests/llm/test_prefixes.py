"""The prefix trie against a brute-force version, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from arenaflow.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns, alone=()):
    own = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    rows = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in own.items()} | {c: () for c in alone if c not in own}
    members = defaultdict(list)
    for conv, path in rows.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(rows[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(rng, convs, choices):
    turns = []
    for conv in range(convs):
        for turn in range(rng.randint(1, 6)):
            turns.append((conv, turn if turn else None, rng.choice(["user", None]), rng.choice(choices), "x"))
    return turns


@pytest.mark.parametrize("least_shards", [1, 7, 32])
def test_equals_brute_force(spark, monkeypatch, least_shards):
    monkeypatch.setattr(prefixes, "LEAST_SHARDS", least_shards)
    rng = random.Random(least_shards)
    turns = made_up(rng, 150, ["a b", "", None, "c\td  e"])
    turns += [(conv, turn, "user", "same words", None) for conv in range(1000, 1100) for turn in range(3)]
    turns += [(None, 1, "user", "no id", None), (2000, 0, "user", "long " * 50_000, None)]
    alone = [5000, 5001, 3, None]
    found = prefixes.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in alone], "conv_id long"))
    expected = brute_force(turns, [c for c in alone if c is not None])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_conversation_has_no_nodes(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
