"""Nearest neighbours through several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a projection to a few dimensions,
turned and shifted differently each time. Its key range is cut into windows of about
equal numbers of vectors. A query is compared with the vectors in its own window and
the two beside it on every curve, and the nearest found are merged and ranked by exact
distances.

Near vectors may still lie far apart on all curves, above all where vectors have no
structure. So each window of the first curve also has bounds in the projection, which
never lengthens a distance. Windows that could hold a nearer vector than those found are
searched as well, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import store
from tillsight.llm.vectors import BLOCK, Block, in_blocks, matrix, packed, usable

CURVES = 3
DIMENSIONS = 8
BITS = 7
FIT_ON = 20_000  # vectors that the projections' scale and the windows are fitted on
PER_WINDOW = 4096
MOST_WINDOWS = 8192


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid point (a row of whole numbers below 2**bits) on the Hilbert curve."""
    x = grid.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = x[i] >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


class Curves:
    """Projections, shifts and window limits of the curves, fitted on a sample."""

    def __init__(self, sample: np.ndarray, curves: int, windows: int, seed: int = 11):
        rng, d = np.random.default_rng(seed), sample.shape[1]
        self.axes = [np.linalg.qr(rng.normal(size=(d, min(d, DIMENSIONS))))[0] for _ in range(curves)]
        self.low, self.scale, self.limits = [], [], []
        for a in self.axes:
            p = sample @ a
            low, high = np.quantile(p, (0.001, 0.999), axis=0)
            size = np.maximum(high - low, 1e-12) * 1.5
            self.low.append(low - rng.uniform(0, 1 / 3, len(low)) * size)  # the curve's grid begins at another place
            self.scale.append((1 << BITS) / size)
            self.limits.append(np.quantile(self.keys(len(self.limits), p), np.arange(1, windows) / windows))

    def project(self, curve: int, x: np.ndarray) -> np.ndarray:
        return x @ self.axes[curve]

    def keys(self, curve: int, projected: np.ndarray) -> np.ndarray:
        grid = np.clip((projected - self.low[curve]) * self.scale[curve], 0, (1 << BITS) - 1)
        return hilbert_keys(grid.astype(np.int64), BITS)

    def window(self, curve: int, projected: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.limits[curve], self.keys(curve, projected), side="right")


def _nearest(k: int):
    """Compares a block of queries with passing vectors; gives the k nearest of each by distance and id."""
    def run(block: Block, passing: Iterator[Block]) -> pd.DataFrame:
        own, q = block
        ids = own["id"].to_numpy()
        dist, names = np.full((len(q), 0), np.inf), np.zeros((len(q), 0), np.int64)
        for other, x in passing:
            theirs = other["id"].to_numpy()
            rough = (q * q).sum(1)[:, None] + (x * x).sum(1)[None, :] - 2 * q @ x.T
            rough[ids[:, None] == theirs[None, :]] = np.inf
            # The short formula is only off by rounding: take all up to the k-th and that much more, then measure exactly.
            kth = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(len(q), np.inf)
            if dist.shape[1] >= k:
                kth = np.minimum(kth, dist[:, k - 1] ** 2)
            error = 1e-12 * ((q * q).sum(1) + (x * x).sum(1).max())
            row, col = np.nonzero((rough <= (kth + error)[:, None]) & np.isfinite(rough))
            exact = np.sqrt(((q[row] - x[col]) ** 2).sum(1))
            all_rows = np.concatenate([np.repeat(np.arange(len(q)), dist.shape[1]), row])
            all_dist, all_names = np.concatenate([dist.ravel(), exact]), np.concatenate([names.ravel(), theirs[col]])
            order = np.lexsort((all_names, all_dist, all_rows))
            order = order[np.isfinite(all_dist[order])]
            place = np.arange(len(order)) - np.searchsorted(all_rows[order], all_rows[order])
            order, place = order[place < k], place[place < k]
            dist, names = np.full((len(q), k), np.inf), np.zeros((len(q), k), np.int64)
            dist[all_rows[order], place], names[all_rows[order], place] = all_dist[order], all_names[order]
        row, col = np.nonzero(np.isfinite(dist))
        return pd.DataFrame({"query_id": ids[row], "vec_id": names[row, col], "score": dist[row, col]})
    return run


def _search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query in each (curve, window) that it visits.

    Queries of one window are cut into blocks, each of which sees all vectors of the window.
    """
    blocks = queries.groupBy("curve", "window").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = queries.join(F.broadcast(blocks), ["curve", "window"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
    passing = rows.join(F.broadcast(blocks), ["curve", "window"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return in_blocks(held, passing, ["curve", "window", "block"], _nearest(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query among what its windows gave, each vector once."""
    once = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return once.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           curves: int = CURVES, exact: bool = True, fit_on: int = FIT_ON, per_window: int = PER_WINDOW) -> DataFrame:
    """The ``k`` nearest other rows, by Euclidean distance, of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller id. Repeated rows count once. Fewer rows than ``k`` give them all. Vectors that can't be
    compared (see ``usable``) take no part. With ``exact`` false only the curves' own windows
    are searched. Ids must be whole numbers that name a vector; an empty table gives no rows.
    """
    spark = rows.sparkSession
    asked = rows.where(is_query).select(F.col(id_col).alias("id")).distinct()
    usable_rows = usable(rows, id_col, vector_col).distinct()  # copies of a row would take several of the k places
    # Of equal vectors only the k smallest ids besides the query's own can be among its nearest, so however
    # many there are, few of them fill a window.
    equal = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("id")
    known = store(usable_rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth").withColumn("asks", F.lit(False))
                  .unionByName(usable_rows.join(asked, "id", "left_semi").withColumn("asks", F.lit(True))))
    total = known.where("NOT asks").count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(known.where("NOT asks").orderBy(F.xxhash64("id"), "id").limit(fit_on).select("vector").toPandas()["vector"])
    windows = max(1, min(MOST_WINDOWS, total // per_window))
    sent = spark.sparkContext.broadcast(Curves(sample, curves, windows))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = matrix(b["vector"])
                for c in range(curves):
                    p = sent.value.project(c, x)
                    yield pd.DataFrame({"curve": c, "window": sent.value.window(c, p), "id": b["id"], "weight": 1, "data": packed(x), "at": packed(p), "asks": b["asks"]})

    everything = store(known.mapInPandas(place, "curve int, window int, id long, weight long, data binary, at binary, asks boolean")
                       .repartitionByRange("curve", "window"))
    placed, queries = (everything.where(F.col("asks") == asks).drop("asks") for asks in (False, True))
    beside = queries.withColumn("window", F.explode(F.array(F.col("window") - 1, F.col("window"), F.col("window") + 1))).drop("at")
    first = store(_best(_search(beside, placed.drop("at"), k), k))
    if not exact:
        return first

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for w, part in b.groupby("window"):
                p = matrix(part["at"])
                yield pd.DataFrame({"window": w, "axis": np.arange(p.shape[1]), "low": p.min(0), "high": p.max(0)})

    boxes = placed.where("curve = 0").select("window", "at").mapInPandas(bounds, "window int, axis int, low double, high double")
    boxes = boxes.groupBy("window", "axis").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("window", "axis").toPandas()
    names = boxes["window"].unique()  # at most MOST_WINDOWS
    limits = spark.sparkContext.broadcast((names, boxes["low"].to_numpy().reshape(len(names), -1), boxes["high"].to_numpy().reshape(len(names), -1)))
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).otherwise(float("inf")).alias("reached"))
    seen = queries.where("curve = 0").join(reached, F.col("id") == F.col("query_id"), "left").select(
        "id", "window", "data", "at", F.coalesce("reached", F.lit(float("inf"))).alias("reached"))

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, low, high = limits.value
        for b in batches:
            for at in range(0, len(b), 512):
                part = b.iloc[at:at + 512]
                p = matrix(part["at"])[:, None, :] if len(part) else np.zeros((0, 1, low.shape[1]))
                away = np.sqrt((np.maximum(np.maximum(low - p, p - high), 0) ** 2).sum(2))
                open_ = away <= part["reached"].to_numpy()[:, None] * (1 + 1e-9) + 1e-9
                open_ &= np.abs(names[None, :] - part["window"].to_numpy()[:, None]) > 1
                row, col = np.nonzero(open_)
                yield pd.DataFrame({"curve": 0, "window": names[col], "id": part["id"].to_numpy()[row], "weight": 1, "data": part["data"].to_numpy()[row]})

    further = seen.mapInPandas(widen, "curve int, window int, id long, weight long, data binary")
    more = _search(further, placed.where("curve = 0").drop("at"), k)
    return _best(first.select("query_id", "vec_id", "score").unionByName(more), k)
