"""Near-duplicate embeddings: spherical k-means cells, cosine products within cells, one vector kept per group.

Every vector lives in the cell of its nearest centre and is compared with all vectors
there. Of two linked vectors in different cells, one visits the other's cell. The plane
halfway between the two centres parts them, so neither is farther from it than the angle
between the two: a vector visits the cells behind all planes that near, and no link is
missed. Which of two cells sends its vectors to the other depends on their numbers alone,
so each pair is compared once.

Equal vectors are compared once, however many there are. From a block of products go
out the number of links of each vector and a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.graph import components
from tillsight.llm.tables import store
from tillsight.llm.vectors import BLOCK, Block, in_blocks, matrix, packed, unit, usable

SIMILARITY = 0.9
REACH = 1.0
FIT_ON = 20_000  # vectors that the centres are fitted on
PER_CELL = 4096
MOST_CELLS = 8192
ROUNDS = 8


def centres(sample: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means: ``k`` unit centres, or as many as there are different vectors."""
    sample = np.unique(sample, axis=0)
    found = sample[np.random.default_rng(seed).permutation(len(sample))[:k]]
    for _ in range(ROUNDS):
        near = np.concatenate([(part @ found.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, near, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def forest(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of a spanning forest of the two-sided graph that a boolean matrix describes."""
    left, right = [], []
    open_rows, open_cols = links.any(1), links.any(0)
    while open_rows.any():
        rows = np.flatnonzero(open_rows)[:1]
        open_rows[rows] = False
        while len(rows):
            cols = np.flatnonzero(links[rows].any(0) & open_cols)
            open_cols[cols] = False
            left.append(rows[links[np.ix_(rows, cols)].argmax(0)] if len(cols) else cols)
            right.append(cols)
            rows = np.flatnonzero(links[:, cols].any(1) & open_rows)
            open_rows[rows] = False
            if len(rows):
                left.append(rows)
                right.append(cols[links[np.ix_(rows, cols)].argmax(1)])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = SIMILARITY,
                    reach: float = REACH, fit_on: int = FIT_ON, per_cell: int = PER_CELL) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``similarity``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is its own
    component_id). ``reach`` times the distance at which links across a plane can still occur
    is searched: less than 1 may miss links. Vectors that can't be compared (see ``usable``) link with nothing. Rows
    that repeat an id are vectors of their own, which share a name. An empty table gives no rows.
    """
    spark = rows.sparkSession
    keys = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    known = usable(rows, id_col, vector_col).select("id", *keys, "vector")
    distinct = store(known.groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector")))
    total = distinct.count()
    sample = distinct.orderBy("k1", "k2").limit(fit_on).select("vector").toPandas()["vector"]
    middle = centres(unit(matrix(sample)), max(1, min(MOST_CELLS, total // per_cell))) if total else np.zeros((1, 1))
    farthest = reach * np.sqrt(1 - max(similarity, 0.0) ** 2)
    sent = spark.sparkContext.broadcast(middle)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = unit(matrix(b["vector"]))
                yield pd.DataFrame({"cell": (x @ sent.value.T).argmax(1), "id": b["id"], "k1": b["k1"], "weight": b["weight"], "data": packed(x)})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.arange(len(sent.value))
        for b in batches:
            for at in range(0, len(b), 512):
                part = b.iloc[at:at + 512]
                home = part["cell"].to_numpy()[:, None]
                near = matrix(part["data"]) @ sent.value.T
                apart = np.sqrt(np.maximum(2 - 2 * sent.value[home[:, 0]] @ sent.value.T, 1e-12))
                fits = np.take_along_axis(near, home, 1) - near <= farthest * apart + 1e-6
                fits &= (home < cells) ^ ((home + cells) % 2 == 1)  # true for one of the two directions, evenly spread
                row, cell = np.nonzero(fits | (home == cells))
                yield part.iloc[row].assign(away=cell != home[row, 0], cell=cell)

    # Written, so that both sides of the comparison agree on where a vector lives.
    placed = store(distinct.select("id", "k1", "weight", "vector").mapInPandas(place, "cell int, id long, k1 long, weight long, data binary"))

    # A cell with many vectors is cut into blocks, each of which sees all that visit the cell.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    home = placed.join(F.broadcast(sizes), "cell").select(
        "cell", F.pmod(F.xxhash64("id", "k1"), "blocks").cast("int").alias("block"), "id", "k1", "weight", "data", F.lit(False).alias("away"))
    guests = placed.mapInPandas(visit, "cell int, id long, k1 long, weight long, data binary, away boolean").join(F.broadcast(sizes), "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "k1", "weight", "data", "away")

    def link(block: Block, passing: Iterator[Block]) -> pd.DataFrame:
        own, x = block
        ids, keys, weight, found = own["id"].to_numpy(), own["k1"].to_numpy(), own["weight"].to_numpy(), []
        count = weight - 1
        for other, y in passing:
            near = x @ y.T >= similarity
            names, marks = other["id"].to_numpy(), other["k1"].to_numpy()
            near &= (ids[:, None] != names[None, :]) | (keys[:, None] != marks[None, :])
            if near.any():
                count = count + near @ other["weight"].to_numpy()
                a, b = forest(near)
                found.append(pd.DataFrame({"u": ids[a], "uk": keys[a], "v": names[b], "vk": marks[b], "n": 0}))
                theirs = np.where(other["away"].to_numpy(bool), weight @ near, 0)  # counted here, since these don't see the pair at home
                found.append(pd.DataFrame({"u": names, "uk": marks, "v": names, "vk": marks, "n": theirs})[theirs > 0])
        return pd.concat([pd.DataFrame({"u": ids, "uk": keys, "v": ids, "vk": keys, "n": count}), *found])

    links = store(in_blocks(home, guests, ["cell", "block"], link, "u long, uk long, v long, vk long, n long"))
    # Different vectors may share an id: a node is an id and a hash, and the smallest one has the smallest id.
    node = lambda i, k: F.struct(F.col(i).alias("id"), F.col(k).alias("k1"))
    groups = components(links.select(node("u", "uk").alias("u"), node("v", "vk").alias("v"))).select("node.*", F.col("component.id").alias("component"))
    counts = links.where("u = v and uk = vk").groupBy(F.col("u").alias("id"), F.col("uk").alias("k1")).agg(F.sum("n").alias("n_links"))
    named = distinct.select("k1", "k2", "id").join(counts, ["id", "k1"])
    named = named.join(groups, ["id", "k1"], "left").select("k1", "k2", "n_links", F.coalesce("component", "id").alias("component_id"))
    same = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).select("vec_id", *keys)
    out = same.join(named, ["k1", "k2"], "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id"),
                      F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
