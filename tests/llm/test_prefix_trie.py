"""The prefix trie against one built turn by turn from nested dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventlake.llm import prefix_trie


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(other) == len(node) + 1 for other in below),
                sum(other not in parents for other in below),
                sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return found


def _conversations(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations over few different turns, one of them much longer and one very frequent."""
    rng = random.Random(seed)
    turns = [(role, "x" * n) for role in ("user", "assistant") for n in range(1, 4)]
    found = {3 * i: [rng.choice(turns) for _ in range(rng.choice([0, 1, 1, 2, 3, 4, 9]))] for i in range(count)}
    found.update({3 * i + 1: turns[:2] for i in range(count)})
    return found | {5: turns * 7, 8: turns * 7 + turns[:1]}


def _table(spark, conversations):
    # The extra columns carry names that the operator uses inside.
    rows = [(c, n, role, text, 0, "k", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, shard int, key string, depth int").repartition(4)


@pytest.mark.parametrize(("shard", "chunk"), [(10**6, 1000), (60, 7), (5, 1)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, shard, chunk):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(prefix_trie, "ENDS_CHUNK", chunk)
    conversations = {c: turns for c, turns in _conversations(4, 60).items() if turns}
    rows = prefix_trie.conversation_trie(_table(spark, conversations)).collect()
    expected = _nodes(conversations)
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


@pytest.mark.parametrize("shard", [10**6, 20])
def test_conversations_without_turns_belong_to_the_root(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    conversations = _conversations(7, 30)
    sequences = prefix_trie.turn_sequences(_table(spark, conversations))
    empty = spark.createDataFrame([(c,) for c, turns in conversations.items() if not turns], "conv_id bigint")
    rows = prefix_trie.trie_nodes(sequences.unionByName(empty, allowMissingColumns=True).selectExpr("conv_id", "coalesce(turns, array()) turns")).collect()
    assert {tuple(r) for r in rows} == _nodes(conversations)
    only = prefix_trie.trie_nodes(sequences.selectExpr("conv_id", "slice(turns, 1, 0) turns")).collect()
    assert [(r["depth"], r["n_leaves"], r["n_children"], r["saved_tokens"]) for r in only] == [(0, 1, 0, 0)]


def test_odd_rows(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(1, None, "a", "first"), (1, 2, None, None), (2, 1, "a", "first"), (2, 1, "a", "first"), (None, 1, "a", "b"), (3, 1, "a", "y" * 10**6)]
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in found} == _nodes({1: [("a", "first"), ("", "")], 2: [("a", "first")] * 2, 3: [("a", "y" * 10**6)]})
    assert prefix_trie.conversation_trie(spark.createDataFrame([], schema)).count() == 0
