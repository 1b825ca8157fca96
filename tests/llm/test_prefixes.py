"""The prefix trie against one built with plain dictionaries; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from airshed.llm import prefixes


def brute(turns, ids):
    """{prefix: row} from whole lists of turns."""
    paths = {c: [] for c in ids}
    for conv, _, role, text in sorted(turns, key=lambda r: (r[0] is None, r[0], r[1] is not None, r[1])):
        if conv is not None:
            paths.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(node) if x)
        leaves = sum(not children[x] for x in below(node))
        above = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), above, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_turns():
    rnd = random.Random(3)
    turns = []
    for conv in range(-5, 300):
        for turn in range(rnd.choice([1, 2, 3, 3, 9])):
            turns.append((conv, turn or None, rnd.choice(["user", None]), rnd.choice(["a", "é", "", None, "long text"]) if turn else rnd.choice("xy")))
    turns += [(1000 + i, t, "user", f"same {t}") for i in range(200) for t in range(4)]
    turns += [(2000, t, "user", "again") for t in range(700)] + [(None, 0, "user", "nobody")]
    return turns


@pytest.mark.parametrize("size", [200_000, 50])
def test_matches_dictionaries(spark, monkeypatch, size):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", size)
    turns, ids = made_up_turns(), [-9, 3, 5000, 5001]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS shard", "2 AS one").repartition(3)
    rows = prefixes.prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, rows), key=str) == brute(turns, ids)


def test_no_conversations(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_repeated_rows_are_turns(spark):
    rows = prefixes.prefix_trie(spark.createDataFrame([(1, 0, "user", "hi")] * 3, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.depth for r in rows) == [0, 1, 2, 3]


def test_slots_are_a_bijection_and_tell_digests_apart():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    assert sorted(prefixes.Slots(keys)[keys]) == list(range(len(keys)))
    one, two = np.repeat(keys, 2), np.tile(keys[:2], len(keys))
    assert len(set(prefixes.node_slots(one, two))) == len(one)
