"""Comparing vectors in blocks: what the operators on embeddings share.

A task holds one block of vectors in memory and lets all others that may matter to it
pass by in batches, so memory stays bounded however many share a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048  # vectors held in memory
PASSING = 4096  # vectors looked at together as they pass


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (array of doubles) of the rows that can be compared.

    Left out are vectors that are null, zero or hold null or non-finite components, and
    those of another length than most.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.select(F.col(id_col).alias("id"), v.alias("vector")).where(finite)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths["length"] if lengths else 0))


def matrix(rows: pd.Series) -> np.ndarray:
    """The vectors of a column of arrays, or of the bytes of doubles, as a matrix."""
    if len(rows) and isinstance(rows.iloc[0], bytes):
        return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    return np.array(rows.tolist(), np.float64)


def packed(x: np.ndarray) -> list[bytes]:
    """The rows of a matrix as bytes of doubles."""
    return [r.tobytes() for r in np.ascontiguousarray(x, np.float64)]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is taken out first, so tiny and huge ones neither vanish nor overflow."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


Block = tuple[pd.DataFrame, np.ndarray]


def in_blocks(held: DataFrame, passing: DataFrame, keys: list[str], compare: Callable[[Block, Iterator[Block]], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` each block of ``held`` with the rows of ``passing`` that have the same ``keys``.

    Both have the key columns, ``id``, ``weight`` and ``data`` (bytes of doubles). The keys must
    part ``held`` into blocks that fit in memory; the rows that pass are never all there.
    """
    rows = held.withColumn("side", F.lit(0)).unionByName(passing.withColumn("side", F.lit(1)))
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, "side")

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for b in batches:
            if len(b):
                labels = b[[*keys, "side"]].to_numpy(np.int64)
                cuts = np.flatnonzero((labels[1:] != labels[:-1]).any(1)) + 1
                for a, z in zip([0, *cuts], [*cuts, len(b)]):
                    yield tuple(labels[a]), b.iloc[a:z]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = groups(batches)
        ahead = next(rest, None)
        while ahead is not None:
            block, own = ahead[0][:-1], []
            while ahead is not None and ahead[0] == (*block, 0):
                own.append(ahead[1])
                ahead = next(rest, None)

            def others() -> Iterator[Block]:
                nonlocal ahead
                while ahead is not None and ahead[0] == (*block, 1):
                    for at in range(0, len(ahead[1]), PASSING):
                        part = ahead[1].iloc[at:at + PASSING]
                        yield part, matrix(part["data"])
                    ahead = next(rest, None)

            stream = others()
            if own:
                both = pd.concat(own)
                yield compare((both, matrix(both["data"])), stream)
            for _ in stream:  # nothing to compare with
                pass

    return rows.mapInPandas(run, schema)
