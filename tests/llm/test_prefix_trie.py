"""The prefix tree of conversations on small rows."""

from __future__ import annotations

import random

import pytest

from clickpulse.llm import prefix_trie, queries
from tests.llm import brute

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def talks(seed: int = 1, n: int = 60) -> list[tuple]:
    """Made-up conversations that often begin alike; some turns have nulls, blanks or equal numbers."""
    drawn, rows = random.Random(seed), []
    for conv_id in range(-5, n):
        for turn in range(drawn.randint(0, 5)):
            text = drawn.choice(["a b", "a b", "c  d\te", "", None, "f" * 3000])
            rows.append((conv_id, drawn.choice([turn, turn, None if turn == 0 else turn]), drawn.choice(["user", "user", None]), text))
    return rows


@pytest.mark.parametrize("branch_bytes", [prefix_trie.BRANCH_BYTES, 400, 0])
def test_nodes_of_the_tree(spark, monkeypatch, branch_bytes):
    monkeypatch.setattr(prefix_trie, "BRANCH_BYTES", branch_bytes)
    rows, silent = talks(), list(range(-5, 63))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*silent, silent[0], None]], "conv_id bigint")
    found = [tuple(r) for r in queries.prefix_nodes(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == brute.prefix_nodes(rows, silent)


def test_many_copies_of_one_conversation(spark):
    # Made-up turns; the digest of a node's conversations is put together from several runs.
    rows = [(c, t, "user", f"turn {t}") for c in range(9000) for t in range(2)]
    found = {r.depth: r for r in queries.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {d: (r.conv_id, r.n_convs, r.n_leaves, r.saved_tokens) for d, r in found.items()} == {
        0: (0, 9000, 1, 4 * 8999), 1: (0, 9000, 1, 4 * 8999), 2: (0, 9000, 1, 2 * 8999),
    }
    assert found[2].ends_sha256 == brute.sha(",".join(map(str, range(9000)))) and found[1].ends_sha256 == brute.sha("")


def test_long_conversations(spark):
    # Made-up turns: two conversations part after 300 turns, a third has only the first 200.
    rows = [(c, t, "user", f"turn {t}" + "!" * (c == 2 and t >= 300)) for c, n in ((1, 500), (2, 500), (3, 200)) for t in range(n)]
    found = {(r.conv_id, r.depth): r for r in queries.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 1 + 500 + 200 and found[1, 300].n_children == 2 and found[1, 0].n_leaves == 2
    assert found[1, 0].saved_tokens == 2 * (2 * 200 + 100)


def test_turns_without_a_conversation_and_no_turns(spark):
    rows = [(None, 0, "user", "lost"), (1, 0, "user", "kept")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as path", "1 as depth")
    nodes, ends = prefix_trie.prefix_tree(turns)
    assert {(r.depth, r.n_convs) for r in nodes.collect()} == {(0, 1), (1, 1)} and ends.count() == 1
    assert queries.prefix_nodes(turns.limit(0)).count() == 0
