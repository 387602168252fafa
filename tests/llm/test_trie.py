import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from nodepulse.llm import trie


def expected_tree(conversations):
    members, children, ends = collections.defaultdict(list), collections.defaultdict(set), collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        turns = tuple(turns)
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[x] for x in below)
    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    }


def tree_of(spark, conversations):
    """The tree of made-up conversations, given as lists of (role, text)."""
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, key string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations]], "conv_id bigint")
    return [tuple(r) for r in trie.conversation_tree(turns, ids).collect()]


@pytest.mark.parametrize("piece", [trie.PIECE, 7])
def test_tree_matches_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    monkeypatch.setattr(trie, "IDS", 5)
    rng = random.Random(1)
    made = {c: [("user", f"say {'a ' * rng.randrange(2)}b")] * rng.randrange(2) + [(rng.choice("ab"), rng.choice(["", "x y", "x"])) for _ in range(rng.randrange(6))] for c in range(150)}
    made |= {1000 + c: [("user", "one of many copies"), ("assistant", "yes")] for c in range(40)}
    made |= {2000: [("user", f"turn {i}") for i in range(120)], 2001: [("user", f"turn {i}") for i in range(90)] + [("user", "end")]}
    found = tree_of(spark, made)
    assert len(found) == len(set(found)) and set(found) == expected_tree(made)


def test_nulls_ties_and_no_conversations(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, 0, None, "b"), (1, None, "a", None), (2, None, "a", ""), (2, 0, "", "b"), (None, 1, "a", "lost"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    turns = spark.createDataFrame(rows, schema)
    found = {(r.conv_id, r.depth): r for r in trie.conversation_tree(turns, turns).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)}
    assert found[1, 2].n_convs == 2 and found[1, 2].saved_tokens == 1 and found[1, 0].n_leaves == 2
    assert trie.conversation_tree(turns.limit(0), turns.limit(0)).count() == 0


def test_sums_of_deep_and_wide_trees():
    rng = random.Random(2)
    for up in ([-1, *range(20_000)], [-1] + [0] * 20_000, [-1, -1] + [rng.randrange(i) for i in range(2, 5000)]):
        values = [rng.randrange(9) for _ in up]
        sums = list(values)
        for i in range(len(up) - 1, -1, -1):
            if up[i] >= 0:
                sums[up[i]] += sums[i]
        assert trie.subtree_sums(up, values) == sums
