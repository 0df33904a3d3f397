"""Filter audits against filters applied one by one in Python; the texts are made up for the test."""

from __future__ import annotations

import math
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tillsight.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, quality int, failed string, part string"  # the last three clash with names of the operator
MANY = " ".join(f"w{i}" for i in range(210))
TEXTS = [None, "", "", "short", "short", "A" * 30, MANY, MANY, MANY + " $", MANY.upper(), "same " * 250, "same " * 250, "SAME| " * 250, "\t" + MANY + "\n", "é" * 5]


def _applied(rows: list[tuple], marks: dict[int, tuple]) -> set[tuple]:
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = {}
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and smallest[text] < i}
        parts.setdefault(part or "", []).append(({k for k, f in fails.items() if f}, *marks.get(i, (0, 0))))
    out = set()
    for part, docs in parts.items():
        steps = []
        for order in permutations("ABCDE"):
            for k, name in enumerate(order):
                left = [d for d in docs if not d[0] & set(order[:k])]
                lost = [d for d in left if name in d[0]]
                steps.append((name, (part, "".join(order), k + 1, len(left) - len(lost), len(lost), sum(name in d[0] for d in docs) - len(lost),
                                     sum(d[0] == {name} for d in docs), sum(d[1] for d in lost), sum(d[2] for d in lost))))
        out |= {(*row, sum(r[4] for n, r in steps if n == name)) for name, row in steps}
    return out


def test_audit_equals_filters_applied_one_by_one(spark):
    rows = [(i, t, [None, "a", "b"][i % 3]) for i, t in enumerate(TEXTS)] + [(7, MANY, "a")] * 2 + [(None, "short", "a"), (None, "short", "b")]
    marks = {0: (1, 0), 3: (1, 1), 4: (0, 1), 6: (1, 0), 7: (1, 1), 11: (0, 1)}
    docs = spark.createDataFrame([(*r, 5, "k", "k") for r in rows], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(6, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit(docs, labels, filter_audit.text_filters(), copies="E").collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == _applied(rows, marks)


def test_filters_of_ones_own(spark):
    docs = spark.createDataFrame([(1, "a", "s", 1, "", ""), (2, None, "s", 1, "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, labels, {"x": F.col("text") == "a", "y": F.col("doc_id") < 3})
    assert {(r.filter_order, r.step): (r.removed, r.kept, r.redundant, r.shapley) for r in found.collect()} == {
        ("xy", 1): (1, 1, 0, 1), ("xy", 2): (1, 0, 1, 3), ("yx", 1): (2, 0, 0, 3), ("yx", 2): (0, 0, 1, 1)}
    assert filter_audit.audit(docs.limit(0), labels, filter_audit.text_filters(), copies="E").isEmpty()
    with pytest.raises(ValueError):
        filter_audit.audit(docs, labels, {})


@pytest.mark.parametrize("n", [1, 3, 5])
def test_every_order_takes_one_edge_per_filter(n):
    edges = filter_audit.edges(n)
    assert len(edges) == n * 2 ** (n - 1)
    for f in range(n):
        assert sum(orders for _, i, orders in edges if i == f) == math.factorial(n)
