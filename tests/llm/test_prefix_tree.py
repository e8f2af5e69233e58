"""The tree of shared prefixes against a brute-force version. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from aqmart.llm import prefix_tree
from aqmart.llm.queries import shared_prefixes


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for node, held in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = lambda x: sum(len(y) == len(x) + 1 and y[: len(x)] == x for y in members)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in held if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(held), len(node), parent, len(held), children(node), sum(not children(x) for x in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "hé", "lo🙂ng", "x y"]))
    found = {rng.randrange(20_000): [turn() for _ in range(rng.randrange(6))] for _ in range(150)}
    copied = [("user", "same"), ("assistant", "answer")]
    return found | {30_000 + i: copied[: 1 + i % 2] for i in range(60)} | {40_000: []}


@pytest.mark.parametrize("seed, cells", [(1, None), (2, 1 << 12)])
def test_tree_equals_brute_force(spark, monkeypatch, seed, cells):
    if cells:  # a sketch so small that many single prefixes look shared
        monkeypatch.setattr(prefix_tree, "LEAST_CELLS", cells)
        monkeypatch.setattr(prefix_tree, "MOST_CELLS", cells)
    monkeypatch.setattr(prefix_tree, "COMMON", 20)
    held = conversations(seed)
    rows = [(c, k or None, r or None, t or None, b"own") for c, turns in held.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node binary").repartition(5)
    ids = spark.createDataFrame([(c,) for c in held], "conv_id long")
    found = shared_prefixes(turns, ids).collect()
    assert {tuple(r) for r in found} == brute_force(held) and len(found) == len(set(found))


def test_parents_where_single_prefixes_look_shared(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "LEAST_CELLS", 1 << 12)
    monkeypatch.setattr(prefix_tree, "MOST_CELLS", 1 << 12)
    rows = [(c, k, "user", f"{c} says {k}") for c in range(300) for k in range(8)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = shared_prefixes(turns, turns.select("conv_id")).select("conv_id", "depth", "parent_conv_id").collect()
    nodes = {(c, k, c if k > 1 else 0) for c in range(300) for k in range(1, 9)} | {(0, 0, None)}
    assert {tuple(r) for r in found} == nodes and len(found) == len(nodes)


def test_empty_table(spark):
    empty = spark.createDataFrame([(None, 1, "user", "no id")], "conv_id long, turn long, role string, text string")
    assert shared_prefixes(empty, empty).count() == 0
