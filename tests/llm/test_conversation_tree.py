"""The tree of shared conversation starts against one built from dictionaries."""

import hashlib
import random

import pytest

from tests.conftest import assert_same_rows
from tillroll.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in subtree), len(childless),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_bytes", [60, 400, 1 << 20])
def test_tree_equals_one_built_from_all_prefixes(spark, shard_bytes):
    # Made-up turns from few words, so that many conversations begin alike and some are equal.
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "yes", "né 本"])) for _ in range(rng.randint(1, 6))]
                     for c in range(300)}
    conversations |= {c: conversations[7] for c in range(70_000, 70_200)} | {900: [], 901: []}
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7]], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, shard_bytes).select(*COLUMNS)
    assert_same_rows(found.collect(), tree_of(conversations))


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 2, "b", "end", ""), (1, None, "b", "first", ""), (1, 2, "b", "end", ""), (None, 1, "b", "no id", "")]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS)
    assert_same_rows(found.collect(), tree_of({1: [("b", "first"), ("b", "end"), ("b", "end")]}))


def test_one_very_long_conversation(spark):
    rows = [(1, i, "user", "more", "") for i in range(3000)] + [(2, 0, "user", "more", "")]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), shard_bytes=2000)
    assert found.count() == 3001
    top = found.where("depth = 0").first()
    assert (top.n_convs, top.n_leaves, top.saved_chars) == (2, 1, 4)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
