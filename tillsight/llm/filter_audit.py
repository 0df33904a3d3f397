"""What each filter adds to a chain of filters, in every order that they could be applied in.

Filters that have been applied form a state, a set; applying one more is an edge to the
next state. What an edge removes doesn't depend on the order in which its state was
reached, so a few dozen edges tell all about the many orders: each order reads its steps
from the edges it takes, and a filter's Shapley total weighs each of its edges by the number of
orders that take it. That number is the orders that reach the edge's state, counted forward,
times those that leave its end, counted backward.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import store, text_key

MAX_FILTERS = 6  # every order of them is reported: 720


def edges(n: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders that take the edge) for ``n`` filters; bit i of a state is filter i."""
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << i] for i in range(n) if state >> i & 1)
    for state in reversed(range(full)):
        leave[state] = sum(leave[state | 1 << i] for i in range(n) if not state >> i & 1)
    return [(s, i, reach[s] * leave[s | 1 << i]) for s in range(full) for i in range(n) if not s >> i & 1]


def _copies(docs: DataFrame, id_col: str, parts: list[str]) -> DataFrame:
    """Counts of ``docs`` (with columns failed, k1 and k2) by ``parts`` and whether a smaller id has the same text.

    Only the first document of each text isn't a copy, so it is enough to find those and to
    subtract them: a text that very many documents share is summed up before the shuffle.
    """
    known = docs.where(F.col(id_col).isNotNull())
    rows = known.groupBy(id_col, "k1", "k2", *parts).agg(F.count("*").alias("n"))  # repeated rows are no copies of each other
    first = rows.groupBy("k1", "k2").agg(F.min(F.struct(id_col, *parts, "n")).alias("first")).select("first.*").drop(id_col)
    return (docs.select(*parts, F.col(id_col).isNotNull().alias("copy"), F.lit(1).cast("long").alias("n"))
            .unionByName(first.withColumn("copy", F.lit(False))).unionByName(first.withColumns({"copy": F.lit(True), "n": -F.col("n")})))


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str | None = None, part_col: str = "source",
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every step of every order of ``filters``, for each part of ``docs``.

    ``filters`` gives for each one-letter name when a row fails; null means that it doesn't.
    ``copies`` names one more filter, which removes documents whose text a smaller id has. It
    looks at the whole table, whatever other filters remove. ``labels`` marks ids with
    quality and toxic, 0 or 1; an id counts as marked if any of its rows is.

    Returns for each ``part`` (null: empty), ``filter_order`` and ``step`` the rows ``kept``,
    ``removed``, ``redundant`` (they fail this filter, but an earlier one has removed them),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here, of good
    quality or toxic), and ``shapley``, the rows that the filter removes summed over all orders. Null texts
    are empty. Rows without an id are no copies. Rows that repeat id and text are no copies of each
    other unless their parts differ. An empty table gives no rows.
    """
    names = [*filters, *([copies] if copies else [])]
    if not 0 < len(names) <= MAX_FILTERS or any(len(n) != 1 for n in names):
        raise ValueError(f"takes one to {MAX_FILTERS} filters with names of one letter")
    failed = reduce(Column.bitwiseOR, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())], F.lit(0))
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    rows = store(docs.select(F.col(id_col).alias("_id"), *text_key(text_col), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), failed.alias("failed")))
    rows = rows.join(marks, "_id", "left").fillna(0, ["quality", "toxic"])
    groups = ["part", "failed", "quality", "toxic"]
    if copies:
        rows = _copies(rows, "_id", groups).withColumn("failed", F.when(F.col("copy"), F.col("failed").bitwiseOR(1 << len(filters))).otherwise(F.col("failed")))
    else:
        rows = rows.withColumn("n", F.lit(1).cast("long"))
    counts = rows.groupBy(*groups).agg(F.sum("n").alias("n"))  # a few rows per part from here on

    edge = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(i).alias("filter"), F.lit(w).cast("long").alias("orders")) for s, i, w in edges(len(names))]))
    at = counts.select("*", edge.alias("edge")).select("*", "edge.*")
    bit = F.expr("shiftleft(1, filter)")
    fails, gone = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0
    total = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    removed = fails & ~gone
    steps = at.groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"), total(F.col("failed") == bit).alias("unique_fails"),
        total(removed & (F.col("quality") == 1)).alias("good_lost"), total(removed & (F.col("toxic") == 1)).alias("toxic_lost"))
    shapley = steps.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))

    taken = [("".join(names[i] for i in order), k + 1, sum(1 << i for i in order[:k]), order[k])
             for order in permutations(range(len(names))) for k in range(len(names))]
    orders = docs.sparkSession.createDataFrame(taken, "filter_order string, step int, state int, filter int")
    return steps.join(shapley, ["part", "filter"]).join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text_col: str = "text") -> dict[str, Column]:
    """Filters of texts that are A: short, B: full of repeated words, C: in capitals, D: full of signs as in code or markup."""
    text = F.coalesce(text_col, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}
