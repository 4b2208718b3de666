"""The double array against a dictionary, and the conversation trie against plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from statlake.llm.doublearray import DoubleArray
from statlake.llm.prefixes import conversation_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
TURNS = "conv_id long, turn long, role string, text string, depth string, shard string"


def test_double_array_finds_exactly_the_children_it_got():
    draw, trie, held = random.Random(5), DoubleArray(), {}
    states = [0]
    for _ in range(6):
        pairs = sorted({(s, draw.choice([draw.randrange(5), draw.randrange(50), draw.randrange(100_000)]))
                        for s in states for _ in range(draw.choice([0, 1, 1, 2, 3, 4]) if s else 300)})
        if not pairs:
            break
        parents, labels = np.array(pairs).T
        states = trie.add(parents, labels).tolist()
        assert len(set(states)) == len(states) and not set(states) & set(held.values())
        held |= dict(zip(pairs, states))
    assert len(held) > 500
    asked = [*held, *((s, draw.randrange(100_000)) for s in held.values() for _ in range(5)), (0, 10 ** 9)]
    parents, labels = np.array(asked).T
    assert trie.step(parents, labels).tolist() == [held.get(pair, -1) for pair in asked]


def plain_nodes(rows, extra=()):
    turns = {conv_id: [] for conv_id in extra}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, (role or "", text or "")))
    turns = {c: tuple(t for *_, t in sorted(v)) for c, v in turns.items()}
    members = defaultdict(list)
    for conv_id in sorted(turns):
        for depth in range(len(turns[conv_id]) + 1):
            members[turns[conv_id][:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
    nodes = [(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node])
             for node, ids in members.items()]
    return nodes, [(members[t][0], len(t), c) for c, t in turns.items()]


def conversations():
    """Made-up turns: popular openings, a popular whole conversation, long, odd and single ones."""
    draw, rows = random.Random(2), []
    for conv_id in range(0, 900, 3):
        kind = draw.random()
        if kind < 0.4:
            texts = ["hello there", "what is it", *(f"t{draw.randrange(40)} x" for _ in range(draw.randrange(4)))]
        elif kind < 0.6:
            texts = ["hello there", "what is it", "no", "no", "bye now then"]
        else:
            texts = [f"{draw.randrange(30)} a b" for _ in range(draw.randrange(1, 5))]
        rows += [(conv_id, turn, "user" if turn % 2 else None, text, "d", "s") for turn, text in enumerate(texts)]
    rows += [(1, turn, "user", f"w {turn % 7}", "d", "s") for turn in range(700)]
    return rows + [(4, None, None, None, "d", "s"), (4, 0, "", "", "d", "s"), (None, 0, "user", "lost", "d", "s"), *rows[:3]]


@pytest.mark.parametrize("per_shard", [7, 60, 10_000])
def test_nodes_and_ends_whatever_the_shards(spark, per_shard):
    rows = conversations()
    ids = spark.createDataFrame([(0,), (2,), (5000,)], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), ids, per_shard)
    want_nodes, want_ends = plain_nodes(rows, (2, 5000))
    assert sorted(map(tuple, nodes.select(*COLUMNS).collect()), key=repr) == sorted(want_nodes, key=repr)
    assert sorted(map(tuple, ends.collect())) == sorted(want_ends)


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.collect() == ends.collect() == []
