"""The conversation trie against a plain one; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stationflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, keys string, shard int, skeleton string"


def made_up_turns():
    rng = random.Random(9)
    turns = []
    for conv in range(400):
        length = rng.randrange(1, 7)
        turns += [(conv, turn, rng.choice(["user", "assistant", None]) if turn > 3 else "user",
                   rng.choice(["hi", "hello ü", "", None]) if turn else "hi") for turn in range(length)]
    turns += [(1000 + conv, turn, "user", f"copied {turn}") for conv in range(300) for turn in range(5)]
    turns += [(2000, turn, "user", "again") for turn in range(3000)]
    turns += [(2001, None, "user", "first"), (2001, 0, "user", "second"), (2002, 0, "user", "first"), (2002, 7, "user", "second"),
              (2003, 0, "us", "erfirst"), (2004, 1, "user", "x" * 1_200_000), (None, 0, "user", "nobody's")]
    return turns


def plain_trie(turns, ids):
    by_conv = {c: [] for c in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            by_conv.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    names = {}
    for conv, rows in sorted(by_conv.items()):
        node = 0
        members[node].append(conv)
        for _, role, text in sorted(rows):
            child = names.setdefault((node, role, text), (len(names) + 1, node, len(text.encode())))
            children[node].add(child[0])
            node = child[0]
            members[node].append(conv)
        ends[node].append(conv)
    parent = {i: (above, size) for i, above, size in names.values()} | {0: (None, 0)}
    leaves, saved, depth = defaultdict(int), defaultdict(int), {0: 0}
    for node in sorted(parent):
        depth[node] = depth[parent[node][0]] + 1 if node else 0
    for node in sorted(parent, reverse=True):
        above, size = parent[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * size
        if node:
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    return sorted((members[n][0], depth[n], members[parent[n][0]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in parent if members[n])


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie(spark, shards):
    turns = made_up_turns()
    frame = spark.createDataFrame([(*t, "clash", 1, "clash") for t in turns], SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in (3, 5000, 5001, 5001)], "conv_id long")
    found = prefix_trie(frame, ids, shards).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_trie(turns, [3, 5000, 5001])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).collect() == []
    turnless = prefix_trie(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in turnless] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
