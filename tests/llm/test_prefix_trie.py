"""Prefix tries against a plain Python trie. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from readerpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows, without_turns=()):
    convs = {c: [] for c in without_turns}
    for conv, turn, role, text, *_ in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for d in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:d])].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(paths[c]) == len(node)).encode()).hexdigest()
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children.get(node, 0), leaves[node], saved[node], ends(node))
                  for node, convs in members.items())


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.mark.parametrize("cells", [1, 64, 1 << 20])
def test_every_node(spark, cells):
    chance = random.Random(5)
    rows = []
    for conv in range(120):
        # Long shared beginnings, deep repeats and branches; a narrow sketch clears few prefixes.
        text = ["a"] * chance.choice([0, 3, 17]) + [chance.choice("bc") * 3 for _ in range(chance.randrange(6))] + [f"{conv}"] * chance.randrange(3)
        rows += [(conv, i, "user" if i % 2 else "assistant", t, 9) for i, t in enumerate(text)]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    trie = prefix_trie(turns, spark.range(120).withColumnRenamed("id", "conv_id"), most_cells=cells)
    assert found(trie) == expected(rows, range(120))


def test_odd_rows(spark):
    rows = [(7, None, None, None, 1), (7, 0, "user", "x" * 100_000, 1), (8, 0, "", "", 1), (8, 0, "", "", 1), (8, 0, "", "", 1),
            (9, 2, "user", "é", 1), (9, 2, "user", "a", 1), (10, 5, None, "", 1)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], SCHEMA)
    assert found(prefix_trie(turns)) == expected(rows)
    assert found(prefix_trie(turns.limit(0))) == []
    assert found(prefix_trie(turns.limit(0), turns.select("conv_id"))) == expected([], [7, 8, 9, 10])
