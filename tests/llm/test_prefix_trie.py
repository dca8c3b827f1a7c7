"""The trie of conversation openings against one that lists every prefix of every conversation.

All conversations are made up for the tests.
"""

import hashlib
import random

from tunelake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth string"


def expected(conversations):
    nodes, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    for path in nodes:
        if path:
            below.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        repeated = (len(nodes[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[p] for p in below.get(path, [])) or 1
        saved[path] = repeated + sum(saved[p] for p in below.get(path, []))
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        yield (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(below.get(path, [])),
               leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())


def check(spark, conversations):
    rows = [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(conversations), key=str)


def test_every_prefix_is_a_node(spark):
    """Openings of all lengths are shared, across block ends too; many copies and long ones among them."""
    pick = random.Random(3)
    told = [(("user", "assistant")[i % 2], f"turn {i} é") for i in range(60)]
    conversations = {}
    for c in range(150):
        shared = told[: pick.choice([0, 1, 7, 8, 9, 15, 16, 17, 33])]
        own = [("user", f"{pick.randrange(3)}") for _ in range(pick.randrange(4))]
        conversations[c * 97] = tuple(shared + own)
    conversations |= {20_000 + c: tuple(told[:20]) for c in range(5000)} | {-3: tuple(told), -4: ()}
    check(spark, conversations)


def test_odd_conversations(spark):
    """Only silent ones; none at all; null turns, roles and texts; repeated rows; rows without a conv_id."""
    check(spark, {4: (), 2: ()})
    check(spark, {})
    rows = [(1, 2, "user", "b", "", ""), (1, None, None, None, "", ""), (1, 2, "user", "b", "", ""), (None, 0, "user", "lost", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = prefix_trie(turns, turns.select("conv_id")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected({1: (("", ""), ("user", "b"), ("user", "b"))}), key=str)
