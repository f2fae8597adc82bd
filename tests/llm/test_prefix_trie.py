"""The trie of conversation beginnings against brute force, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsmith.llm.list_sums import sums_from_here
from starsmith.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, parent int, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    return {(inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, inside in members.items()}


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented turns: many shared beginnings, one conversation repeated often, and some without turns."""
    rng = random.Random(6)
    out = {k: [(rng.choice(["user", ""]), rng.choice(["", "a", "é", "bcd"])) for _ in range(rng.choice([0, 1, 2, 4, 9]))] for k in range(300)}
    return out | {k: [("user", "same")] * 3 for k in range(1_000, 1_200)}


@pytest.mark.parametrize("one_task", [60, 200_000])
def test_nodes_equal_brute_force(spark, conversations, one_task):
    rows = []
    for conv_id, turns in conversations.items():
        for turn, (role, text) in enumerate(turns):
            rows.append((conv_id, turn if turn else None, role or None, text or None, 0, "x"))
    rows.append((None, 1, "user", "no conversation", 0, "x"))
    random.Random(7).shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*conversations, None, 5]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, one_task).collect()
    assert {tuple(r) for r in found} == brute_force(conversations)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_a_root(spark):
    found = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert {tuple(r) for r in found} == brute_force({4: []})


@pytest.mark.parametrize("one_task", [20, 1_000])
def test_list_sums(spark, one_task):
    order = list(range(150))
    random.Random(8).shuffle(order)
    follows = dict(zip(order, [*order[1:], None], strict=True))
    rows = spark.createDataFrame([(k, n, k * k) for k, n in follows.items()], "a int, b int, w long")
    items = rows.select(F.struct("a").alias("item"), F.when(F.col("b").isNotNull(), F.struct(F.col("b").alias("a"))).alias("next"), "w")
    found = {r["item"]["a"]: r["w"] for r in sums_from_here(items, ["w"], one_task).collect()}
    assert found == {k: sum(x * x for x in order[p:]) for p, k in enumerate(order)}
