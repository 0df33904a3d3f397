"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared through keys made with the binary Golay code of length
23: every 23-bit word lies within three bits of exactly one codeword. Two words
that differ in one bit therefore share a codeword if one side is looked up under
its nearest codeword and the other under all codewords within four bits (one or
six of them).

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ in
at most two bits agree in at least one segment, and some segment next to such a
one (in cyclic order) differs in at most one bit. So three keys, each one whole
segment and the codeword of the next, find every pair; a bit count verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.graph import components
from tillsight.llm.tables import store

HASH_SEED = 42
MAX_BITS = 2  # the most differing bits that the keys are made for
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle counts as one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, zip(*(words[i:] for i in range(size)))))
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _SHINGLES_AT_ONCE):
        h = np.fromiter(hashes, np.dtype("<u8"), min(_SHINGLES_AT_ONCE, total - at))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row of ``docs``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.array([fingerprint(t, shingle) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fp.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word after division by the generator."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GENERATOR << (bit - 11)), out)
    return out


def _near_codewords() -> np.ndarray:
    """For each remainder the bit patterns, nearest first, that lead to a codeword within four bits; -1 fills up."""
    table = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in c) for c in combinations(range(23), weight)], np.int64)
        for r, p in zip(_remainders(patterns).tolist(), patterns.tolist()):
            if weight < 4 or filled[r] < 6:
                table[r, filled[r]] = p
                filled[r] += 1
    return table


def golay_keys(fp: np.ndarray, near: np.ndarray, every: bool) -> np.ndarray:
    """Keys of each fingerprint: three with ``every`` false, else up to eighteen; -1 marks an unused place."""
    bits, out = fp.view(np.uint64), []
    parts = [((bits >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    for t, part in enumerate(parts):
        other = parts[(t + 1) % 3]
        flips = near[_remainders(other)][:, : 6 if every else 1]
        codeword = (other[:, None] ^ flips) >> 11
        out.append(np.where(flips < 0, -1, (t << 40) | (part[:, None] << 12) | codeword))
    return np.concatenate(out, axis=1)


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints in ``fps`` (column fp) that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")
    near = _near_codewords()

    def keys(every: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                k = golay_keys(b["fp"].to_numpy(np.int64), near, every)
                row, col = np.nonzero(k >= 0)
                yield pd.DataFrame({"key": k[row, col], "fp": b["fp"].to_numpy()[row]})
        return run

    home = fps.mapInPandas(keys(False), "key long, fp long").withColumnRenamed("fp", "v")
    probe = fps.mapInPandas(keys(True), "key long, fp long").withColumnRenamed("fp", "u")
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    return probe.join(home, (probe["key"] == home["key"]) & (F.col("u") < F.col("v")) & close).select("u", "v")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group of near-duplicates of every row of ``docs``.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that the row reaches over links between fingerprints of at most
    ``max_bits`` differing bits. Rows with equal fingerprints are linked, so null,
    empty and blank texts form one group. Null ids are kept but never name a
    group, unless all its ids are null. An empty table gives no rows; other columns
    of ``docs`` are not read.

    Only distinct fingerprints are compared: a group of copies, however large, is
    one of them.
    """
    rows = store(fingerprints(docs, id_col, text_col, shingle))
    distinct = store(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = components(near_links(distinct.select("fp"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    named = named.withColumn("component", F.coalesce("component", "fp"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fp = named.join(lowest, "component").select("fp", "component_id")
    return rows.join(by_fp, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
             max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    The id names the document: rows that repeat an id stay or go together, and rows
    without one stay unless their group has an id.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    lost = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_lost")).distinct()
    return docs.join(lost, docs[id_col].eqNullSafe(lost["_lost"]), "left_anti")
