"""The trie of conversations against one built in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from spokeline.llm import prefix_trie as module
from spokeline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node):
        return [node] + [n for c in children[node] for n in below(c)]

    out = set()
    for node, ids in members.items():
        subtree = below(node)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        leaves = sum(not children[n] for n in subtree)
        parent = members[node[:-1]][0] if node else None
        out.add((ids[0], len(node), parent, len(ids), len(children[node]), leaves, saved, sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_matches_plain_python_whatever_the_shards(spark, monkeypatch, shard):
    # chat turns made up for the test: few distinct ones, so that many beginnings are shared
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(5)
    says = [("user", "hi"), ("user", ""), ("", "user"), ("system", "é" * 9), ("user", "x" * 50_000)]
    conversations = {i * 3 - 20: [rng.choice(says[: 2 + d % 4]) for d in range(rng.randrange(6))] for i in range(60)}
    conversations[500] = [says[0]] * 300
    rows = [(i, t, r or None, x or None, "") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {tuple(r) for r in got} == brute_force(conversations)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, "user", "a", ""), (2, 1, "user", "a", ""), (2, 2, "user", "b", ""), (2, 2, "user", "b", ""), (None, 1, "user", "a", "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b"), ("user", "b")]})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
