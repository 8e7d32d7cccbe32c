"""The conversation trie and its parentheses against brute force."""

import hashlib
import random

import numpy as np
import pytest

from rxchain.llm.conversation_trie import conversation_trie
from rxchain.llm.parentheses import Parentheses


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                 sum(len(p) == len(path) + 1 for p in below), sum(map(leaf, below)), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_matches_brute_force(spark, shards):
    """Made-up turns, with one conversation that many share, so that it spans shards."""
    draw = random.Random(shards)
    talks = {c: [("user", f"say {draw.randrange(3)}"), *((draw.choice(["user", "bot"]), "w " * draw.randrange(3))
                                                         for _ in range(draw.randrange(5)))] for c in range(150)}
    talks |= {c: [("user", "say 1"), ("bot", "always the same")] for c in range(200, 300)}
    talks |= {400: [], 401: []}
    rows = [(c, n, role, text) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(row) for row in conversation_trie(turns, ids).select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found)) and set(found) == _expected(talks)


def test_trie_on_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, node string, path string"
    rows = [(1, None, None, None, "x", "y"), (1, 0, "user", "hi", "x", "y"), (1, 0, "user", "hi", "x", "y"),
            (2, 5, "", "", None, None), (None, 1, "user", "lost", None, None), (3, 1, "user", "long " * 50000, "", "")]
    found = conversation_trie(spark.createDataFrame(rows, schema)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in found} == {(1, 0, 3), (1, 1, 2), (1, 2, 1), (1, 3, 1), (3, 1, 1)}
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0


def test_closing_parentheses_are_found_across_blocks():
    draw, opening, depth = random.Random(1), [], 0
    while len(opening) < 20000 or depth:
        more = len(opening) < 20000 and (not depth or draw.random() < 0.6)
        opening.append(more)
        depth += 1 if more else -1
    waiting, closed = [], {}
    for at, more in enumerate(opening):
        if more:
            waiting.append(at)
        else:
            closed[waiting.pop()] = at
    tree, opens = Parentheses(np.array(opening)), np.array(sorted(closed))
    assert tree.find_close(opens).tolist() == [closed[at] for at in opens.tolist()]
    assert tree.leaves_before()[-1] == sum(a and not b for a, b in zip(opening, opening[1:]))
