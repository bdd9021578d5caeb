"""The trie of conversations against openings counted one by one; all turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from brokerscope.llm.conversation_trie import Trie, conversation_trie, two_fattest


def expected(conversations):
    """Rows of the trie of {conv_id: [(role, text)]}."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        path = tuple(turns)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, there in members.items():
        spare = (len(there) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += spare
    for node, there in members.items():
        ids = ",".join(map(str, sorted(ends[node])))
        above = min(members[node[:-1]]) if node else None
        yield min(there), len(node), above, len(there), len(children[node]), leaves[node], saved[node], sha256(ids.encode()).hexdigest()


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie_counts_every_opening(spark, batch):
    rng = random.Random(6)
    conversations = {}
    for c in range(150):
        start = conversations[rng.randrange(c)] if c else []
        conversations[c * 9_000] = conversations[c] = start[: rng.randrange(len(start) + 1)] + [(rng.choice("ab"), rng.choice(["", "é", "xy"])) for _ in range(rng.randrange(5))]
    conversations |= {c: conversations[7] for c in range(200, 260)} | {300: [("user", "long")] * 500}
    rows = [(c, n, role or None, text or None, "k") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", "k"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = sorted(map(str, map(tuple, conversation_trie(turns, ids).collect())))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(map(str, expected(conversations)))


def test_ties_and_nulls(spark):
    rows = [(1, 0, "b", "y"), (1, 0, "b", "y"), (1, None, "a", "x"), (2, 5, "a", "x"), (2, 6, "b", "y")]
    got = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.depth, r.conv_id, r.n_convs) for r in got.collect()} == {(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1)}
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_nodes_are_found_by_their_two_fattest_opening():
    assert [two_fattest(a, b) for a, b in ((0, 1), (0, 7), (4, 7), (5, 6), (7, 9))] == [1, 4, 6, 6, 8]
    trie = Trie()
    keys = [bytes([n]) for n in range(1, 12)]
    trie.insert(keys, [1] * 11)
    assert list(trie.handles) == [keys[7]]
    trie.insert(keys[:5], [1] * 5)
    assert set(trie.handles) == {keys[3], keys[7]}
