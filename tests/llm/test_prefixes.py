"""The tree of shared beginnings against a tree walked in Python; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillsight.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key1 string"  # the last two clash with names of the operator


def _walked(rows: list[tuple], silent: list[int]) -> set[tuple]:
    talks = {c: [] for c in silent}
    for c, turn, role, text in rows:
        if c is not None:
            talks.setdefault(c, []).append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple((r, t) for _, r, t in sorted(said)) for c, said in talks.items()}
    members, children = defaultdict(set), defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[said[:d]].add(c)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves = sum(nodes[b][5] for b in below) or 1
        saved = sum(nodes[b][6] for b in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        parent = min(members[node[:-1]]) if node else None
        last = ",".join(str(c) for c in sorted(members[node]) if talks[c] == node)
        nodes[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved, hashlib.sha256(last.encode()).hexdigest())
        if node:
            children[node[:-1]].append(node)
    return set(nodes.values())


def _found(turns, silent=None) -> list[tuple]:
    tree = prefixes.tree(turns, silent)
    rows = tree.nodes.join(prefixes.id_digests(tree.ends), prefixes.NODE, "left")
    return [tuple(r) for r in rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
                                          F.coalesce("sha256", F.sha2(F.lit(""), 256))).collect()]


@pytest.mark.parametrize("at_once", [5, 1 << 16])
def test_tree_equals_one_walked_in_python(spark, monkeypatch, at_once):
    monkeypatch.setattr(prefixes, "_TURNS_AT_ONCE", at_once)  # so that conversations cross its limit
    monkeypatch.setattr(prefixes, "_IDS_AT_ONCE", 3)
    r = random.Random(4)
    opening = [("user", "hello"), ("assistant", "hi, how can I help?")] * 9
    rows = []
    for c in range(70):
        said = opening[: r.choice([0, 1, 2, 6, 7, 12, 18])] + [(r.choice("ab"), r.choice(["x", "yy", ""])) for _ in range(r.choice([0, 1, 3]))]
        rows += [(c, i * 2, *turn) for i, turn in enumerate(said or opening[:1])]
    rows += [(90, i, *t) for i, t in enumerate(opening * 3)] + [(91, i, "a", "x") for i in range(20)] * 2
    rows += [(95, None, None, None), (95, None, None, None), (95, 0, None, "x"), (96, None, "", ""), (97, 1, "b", "tie"), (97, 1, "a", "tie"), (None, 0, "a", "lost")]
    turns = spark.createDataFrame([(*row, 1, "k") for row in rows], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(c,) for c in (3, 200, 201, None)], "conv_id long")
    found = _found(turns, silent)
    assert len(found) == len(set(found))
    assert set(found) == _walked(rows, [200, 201])


def test_tables_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert _found(nothing) == []
    two = spark.createDataFrame([(7,), (5,)], "conv_id long")
    assert _found(nothing, two) == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]
