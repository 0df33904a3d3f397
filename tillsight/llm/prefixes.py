"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; the root is the empty one. For every node
the tree tells how many conversations begin so and how much text a cache of shared
beginnings saves below it.

Turns stand in columns by position, ``BLOCK`` of them to a row, and one ``ROLLUP`` over
these columns counts all beginnings of a row's turns together. The row for a
conversation's later turns also names the node where its block before ended, so however
long conversations are, all blocks are counted at once.

A node is named by its depth and the combined hashes of its turns with their positions
(128 bits), which can be summed up in any order. So a conversation with very many turns is
split among tasks, and so are nodes with very many conversations: sums are made before rows
are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import store

BLOCK = 6  # turns in a row; a rollup makes one more row than that of each
NODE = ["depth", "key1", "key2"]
_TURNS_AT_ONCE = 1 << 16  # of one conversation in one window
_IDS_AT_ONCE = 1000


@dataclass
class Tree:
    """Nodes of the tree, and where each conversation ends.

    ``nodes``, one row per node: ``depth``, ``key1`` and ``key2`` name it; ``conv_id`` is its
    smallest conversation and ``parent_conv_id`` that of its parent (null for the root);
    ``n_convs`` conversations begin with it; it has ``n_children`` children, and ``n_leaves``
    nodes without any at or below it; ``saved`` is the text that conversations at or below it
    share: over its nodes, the characters of the last turn times the conversations after the first.

    ``ends``, one row per conversation: ``conv_id`` and the node of all its turns.
    """

    nodes: DataFrame
    ends: DataFrame


def _with_totals_before(rows: DataFrame, chunk: str, order: str, sums: list[str], xors: list[str]) -> DataFrame:
    """``rows`` with ``before_<name>``: the sum or exclusive or of a column over the conversation's earlier rows.

    ``chunk`` splits a conversation into ranges of ``order``; each is summed up by itself
    and then moved by the totals of the ranges before it.
    """
    kinds = [(c, F.sum) for c in sums] + [(c, F.bit_xor) for c in xors]
    within = Window.partitionBy("conv_id", chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", chunk).agg(*[f(c).alias(c) for c, f in kinds])
    moved = totals.select("conv_id", chunk, *[f(c).over(across).alias(f"moved_{c}") for c, f in kinds]).where(F.col(f"moved_{kinds[0][0]}").isNotNull())
    found = rows.select("*", *[F.coalesce(f(c).over(within), F.lit(0)).alias(f"before_{c}") for c, f in kinds]).join(moved, ["conv_id", chunk], "left")
    for c, f in kinds:
        here, more = F.col(f"before_{c}"), F.coalesce(f"moved_{c}", F.lit(0))
        found = found.withColumn(f"before_{c}", here + more if f is F.sum else here.bitwiseXOR(more)).drop(f"moved_{c}")
    return found


def numbered(turns: DataFrame, keep: list[Column]) -> DataFrame:
    """``conv_id``, ``place`` (from 0) and the columns ``keep`` of every turn.

    ``turns`` has conv_id, turn, role and text. Turns are in the order of ``turn``, null first;
    ties are settled by role, then text. Rows without a conv_id are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranged = rows.repartitionByRange("conv_id", "turn", F.substring("role", 1, 16)).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = store(ranged.select("conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), F.lit(1).alias("one"), *keep))
    return _with_totals_before(ordered, "part", "at", ["one"], []).withColumnRenamed("before_one", "place").drop("part", "at", "one")


def _rollup(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` (SQL aggregates) over the conversations of every node, with the node's names and level in its block."""
    turns = [f"(a{i}, b{i})" for i in range(BLOCK)]
    level = " + ".join(f"1 - grouping(a{i})" for i in range(BLOCK))
    given = " + ".join(f"int(a{i} IS NOT NULL)" for i in range(BLOCK))
    key = {n: " ^ ".join([f"before_{h}", *(f"coalesce({n}{i}, 0L)" for i in range(BLOCK))]) for n, h in (("a", "h1"), ("b", "h2"))}
    last = {n: f"coalesce({', '.join(f'{n}{i}' for i in reversed(range(BLOCK)))}, 0L)" for n in "ab"}
    # Levels beyond a conversation's last turn have no turn there. Level 0 is the block before's last node, but for the root.
    return blocks.sparkSession.sql(f"""
        SELECT * FROM (
            SELECT {BLOCK} * block + level AS depth, {key['a']} AS key1, {key['b']} AS key2, {last['a']} AS last1, {last['b']} AS last2, *
            FROM (SELECT block, before_h1, before_h2, {', '.join(f'a{i}, b{i}' for i in range(BLOCK))}, {level} AS level, {totals}
                  FROM {{blocks}} GROUP BY block, before_h1, before_h2, ROLLUP({', '.join(turns)}))
            WHERE level = {given} AND (level > 0 OR block = 0))""", blocks=blocks)


def tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of the conversations in ``turns`` (conv_id, turn, role, text; other columns are not read).

    Turns are equal if role and text are; null counts as empty text. ``conversations`` may name
    further ids (column conv_id) that have no turns: they end at the root. Repeated rows are
    turns of their own. Without any conversation there are no nodes.
    """
    said = [F.xxhash64("role", "text").alias("k1"), F.xxhash64(F.lit("second"), "role", "text").alias("k2"), F.length("text").cast("long").alias("n")]
    placed = numbered(turns, said).select(
        "conv_id", "place", "n", F.xxhash64(F.lit(1), "place", "k1", "k2").alias("h1"), F.xxhash64(F.lit(2), "place", "k1", "k2").alias("h2"),
        F.floor(F.col("place") / _TURNS_AT_ONCE).alias("chunk"))
    placed = store(_with_totals_before(store(placed), "chunk", "place", ["n"], ["h1", "h2"]))

    column = F.col("place") % BLOCK
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        *[F.max(F.when(column == 0, F.col(f"before_{c}"))).alias(f"before_{c}") for c in ("h1", "h2", "n")],
        *[F.max(F.when(column == i, F.col(h))).alias(f"{name}{i}") for i in range(BLOCK) for name, h in (("a", "h1"), ("b", "h2"))],
        F.array(*[F.coalesce(F.max(F.when(column == i, F.col("n"))), F.lit(0)) for i in range(BLOCK)]).alias("sizes"))
    ends = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("h1").alias("key1"), F.bit_xor("h2").alias("key2"), F.sum("n").alias("size"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        ends = ends.unionByName(silent.select("conv_id", *[zero.alias(c) for c in ("depth", "key1", "key2", "size")]))
        blocks = blocks.unionByName(silent.select("conv_id", *[zero.alias(c) for c in ("block", "before_h1", "before_h2", "before_n")],
                                                  F.array_repeat(zero, BLOCK).alias("sizes")), allowMissingColumns=True)
    blocks, ends = store(blocks), store(ends)

    # above: characters of a node's turns but the last, the same in all its conversations.
    counted = _rollup(blocks, "count(*) AS n_convs, min(struct(conv_id, before_n, sizes)) AS first")
    nodes = store(counted.select(
        *NODE, F.col("first.conv_id").alias("conv_id"), "n_convs", F.col("key1").bitwiseXOR(F.col("last1")).alias("up1"), F.col("key2").bitwiseXOR(F.col("last2")).alias("up2"),
        F.expr("first.before_n + aggregate(slice(first.sizes, 1, greatest(level - 1, 0)), 0L, (s, x) -> s + x)").alias("above")))
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("key1"), F.col("up2").alias("key2")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(below, NODE, "left").fillna(0, ["n_children"]))

    # A node belongs to its smallest conversation. All turns before the first node that belongs to
    # a conversation are shared with a smaller one.
    own = nodes.groupBy("conv_id").agg(F.min_by("above", "depth").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = ends.join(own, "conv_id", "left").select("conv_id", F.coalesce("shared", "size").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    summed = _rollup(blocks.join(shares, "conv_id"), "sum(shared) AS shared, sum(leaf) AS n_leaves, min(struct(conv_id, shared)).shared AS own_shared")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("above")
    found = nodes.join(summed.select(*NODE, "shared", "own_shared", "n_leaves"), NODE).join(parents, ["depth", "up1", "up2"], "left")
    return Tree(found.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved")), ends.select("conv_id", *NODE))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end at a node, ascending and joined by commas, of each node with any.

    A digest has to be made in one go, so first all tasks join ids to long strings; what
    makes the digest only streams over these.
    """
    kind = ends.schema["conv_id"].dataType.simpleString()

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            run = b[NODE].ne(b[NODE].shift()).any(axis=1).cumsum()
            part = b.groupby(run).cumcount() // _IDS_AT_ONCE
            grouped = b.assign(ids=b["conv_id"].astype(str)).groupby([run.rename("run"), part.rename("piece")], sort=False)
            yield grouped.agg({**dict.fromkeys([*NODE, "conv_id"], "first"), "ids": ",".join}).reset_index(drop=True)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for b in batches:
            out = []
            for *key, ids in b[[*NODE, "ids"]].itertuples(index=False, name=None):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append([*node, state.hexdigest()])
                node, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=[*NODE, "sha256"])
        if node:
            yield pd.DataFrame([[*node, state.hexdigest()]], columns=[*NODE, "sha256"])

    names = "depth long, key1 long, key2 long"
    joined = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInPandas(join, f"{names}, conv_id {kind}, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(digest, f"{names}, sha256 string")
