"""Removing long byte strings that occur more than once, by sorting suffixes bucket by bucket.

Only suffixes whose first ``length`` bytes occur twice matter, and a full suffix
sort of a large corpus is out of reach. So the suffixes are put into buckets that
equal strings always share, and each bucket is sorted on its own:

1. Anchors. In every window of ``length`` bytes, the short string with the lowest
   hash is the window's anchor. Equal windows have equal anchors at the same place,
   so windows whose anchor occurs once are dropped.
2. Cover sample. Beside an anchor every ``PERIOD``-th position is a sample. Equal
   windows lie alike relative to their anchor, hence any two of them reach a sample
   after the same shift: the samples are a difference cover for all ties that can
   occur. Each sample gets a rank, the hash of the long string that follows it.
3. Suffix buckets. A bucket holds the suffixes that begin at one shift before
   samples of one rank. The rank settles the long tie, so that only the few bytes
   on both sides of it are ever sorted and compared. Spark sorts a bucket at a time
   and spills what exceeds memory.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import store, text_key

LENGTH = 400
ANCHOR = 100  # bytes of an anchor
PERIOD = 50  # bytes between two samples
WORD = 4  # bytes that stand for a word where words are compared
_AT_ONCE = (1 << 16) - 1024  # windows looked at together
_SAMPLES_AT_ONCE = 50_000
_FACTOR = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Anchors:
    """Finds the anchors of byte strings, for windows of one length."""

    def __init__(self, length: int, size: int):
        n = _AT_ONCE + length + 1
        self.length, self.size = length, size
        self.up, self.down = _powers(_FACTOR, n), _powers(pow(_FACTOR, -1, 1 << 64), n)
        self.index = np.arange(n, dtype=np.uint64)

    def _part(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, its hash, and the first window it stands for; a run ends where the next begins."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        h = (sums[self.size:] - sums[:-self.size]) * self.down[: len(data) - self.size + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        low = (h & np.uint64(~0x1FFFF & (1 << 64) - 1)) | self.index[: len(h)]  # equal hashes: the first one
        width, reach = self.length - self.size + 1, 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if width > reach:
            low = np.minimum(low[: reach - width], low[width - reach:])
        at = (low & np.uint64(0x1FFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        return at[first], h[at[first]].view(np.int64), first

    def of(self, text: bytes) -> np.ndarray:
        """Rows (anchor, first window, last window, hash) that together cover every window of ``text``."""
        data, out = np.frombuffer(text, np.uint8), []
        for begin in range(0, len(data) - self.length + 1, _AT_ONCE):
            part = data[begin: begin + _AT_ONCE + self.length - 1]
            at, h, first = self._part(part)
            last = np.append(first[1:], len(part) - self.length + 1) - 1
            out.append(np.stack([at + begin, first + begin, last + begin, h]))
        return np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _words(text: str | None) -> bytes:
    """``WORD`` bytes of hash for each word, so that equal runs of words are equal strings of one length."""
    return b"".join(map(xxhash.xxh32_digest, _bytes(text).split()))


def _samples(text: bytes, spots: list, length: int) -> Iterator[tuple]:
    """The samples beside each anchor, with the shifts that they serve and the bytes around what they rank."""
    core, rank = length - PERIOD + 1, struct.Struct("<qq").unpack
    for spot in spots:
        anchor, first, last = spot["anchor"], spot["first"], spot["last"]
        at = anchor - (anchor - first) // PERIOD * PERIOD
        while at - PERIOD < last:
            near, far = max(0, at - last), min(PERIOD - 1, at - first)
            if near <= far:
                yield (at, near, far, *rank(xxhash.xxh3_128_digest(text[at: at + core])),
                       text[at - far: at], text[at + core: at - near + length])
            at += PERIOD


def repeated_spans(docs: DataFrame, text_col: str = "text", length: int = LENGTH,
                   content: Callable[[str | None], bytes] = _bytes, shortest: int | None = None) -> DataFrame:
    """Where texts hold strings of ``length`` bytes that begin at more than one place of the table.

    Returns ``k1`` and ``k2`` (see ``text_key``) of every distinct text that has such
    strings, and ``spans``, an array of their (start, end) in UTF-8 bytes, end exclusive;
    spans may overlap. Matches never cross rows. Null, empty and shorter texts have none.
    ``content`` gives other bytes to compare in place of a text's own; texts of fewer than
    ``shortest`` bytes (``length`` by default) can't hold such a string.
    """
    texts = docs.select(*text_key(text_col), F.col(text_col).alias("text")).where(F.octet_length("text") >= (shortest or length))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length, min(ANCHOR, length))
        for b in batches:
            found = [anchors.of(content(t)) for t in b["text"]]
            n = [f.shape[1] for f in found]
            at, first, last, h = np.concatenate(found, axis=1)
            yield pd.DataFrame({"k1": np.repeat(b["k1"].to_numpy(), n), "k2": np.repeat(b["k2"].to_numpy(), n),
                                "anchor": at, "first": first, "last": last, "hash": h})

    anchors = store(texts.mapInPandas(find, "k1 long, k2 long, anchor long, first long, last long, hash long"))
    # Written, so that both sides of the join are shuffled for it alone and a frequent anchor's rows can be split.
    twice = store(anchors.groupBy("hash").count().where("count > 1").select("hash"))
    spots = anchors.join(twice, "hash").groupBy("k1", "k2").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("spots"))
    open_texts = store(texts.join(spots, ["k1", "k2"]))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["k1", "k2", "at", "near", "far", "r1", "r2", "before", "after"]
        for b in batches:
            rows = ((k1, k2, *row) for k1, k2, text, own in b.itertuples(index=False, name=None) for row in _samples(content(text), own, length))
            while part := list(islice(rows, _SAMPLES_AT_ONCE)):
                yield pd.DataFrame(dict(zip(names, zip(*part))))

    rank, flanks = ["r1", "r2"], ["near", "far", "before", "after"]
    samples = open_texts.select("k1", "k2", "text", "spots").mapInPandas(
        sample, "k1 long, k2 long, at long, near int, far int, r1 long, r2 long, before binary, after binary")
    kinds = samples.groupBy(*rank, *flanks).agg(F.count("*").alias("n"))
    kinds = kinds.withColumn("rivals", F.count("*").over(Window.partitionBy(*rank)))
    suffixes = kinds.where("rivals > 1").withColumn("shift", F.explode(F.sequence("near", "far"))).withColumn(
        "around", F.expr(f"concat(substring(before, far - shift + 1, shift), substring(after, 1, {PERIOD - 1} - shift))"))
    bucket = Window.partitionBy(*rank, "shift", "around")
    equal = suffixes.withColumn("n", F.sum("n").over(bucket)).where("n > 1")
    kind = F.xxhash64(*flanks).alias("kind")
    settled = kinds.where("rivals = 1 and n > 1").select(*rank, kind, "near", "far").unionByName(
        equal.groupBy(*rank, *flanks).agg(F.min("shift").alias("lo"), F.max("shift").alias("hi"))
        .select(*rank, kind, F.col("lo").alias("near"), F.col("hi").alias("far")))
    placed = samples.select("k1", "k2", "at", *rank, kind).distinct().join(settled, [*rank, "kind"])
    # Windows at neighbouring shifts overlap, so those from the nearest to the farthest cover one span.
    span = F.struct((F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + length).alias("end"))
    return placed.groupBy("k1", "k2").agg(F.collect_set(span).alias("spans"))


def merged(spans: list) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _word_spans(data: bytes, spans: list) -> list[dict]:
    """Where the words lie that ``spans`` cover in the bytes of ``_words``."""
    at = [m.span() for m in re.finditer(rb"\S+", data)]
    return [{"start": at[-(-start // WORD)][0], "end": at[end // WORD - 1][1]} for start, end in merged(spans)]


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without the characters that it covers only in part."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH, whole_characters: bool = False,
                    words: int | None = None, out_col: str = "kept") -> DataFrame:
    """``docs`` with a column ``out_col``: what is left of each text and what was cut. It replaces one of that name.

    It has ``data`` (the remaining UTF-8 bytes), ``n_removed`` and ``n_spans``
    (maximal removed runs). Every byte covered by a string of ``length`` bytes that
    begins anywhere else too is removed, so all copies of a passage go, the first one
    included. With ``whole_characters`` those covered only in part stay, so that the rest is
    text again. With ``words``, runs of that many words that begin anywhere else too are
    removed as well, however short and whatever white space parts them. Null counts as empty; repeated rows are copies of each other.
    """
    spans = repeated_spans(docs, text_col, length)
    if words:
        # Each is written on its own, so that the driver never keeps track of the tasks of both searches at once.
        spans = store(spans)
        runs = store(repeated_spans(docs, text_col, words * WORD, _words, shortest=2 * words - 1))
        spans = spans.join(runs.withColumnRenamed("spans", "runs"), ["k1", "k2"], "full")
    else:
        spans = spans.withColumn("runs", F.lit(None).cast(spans.schema["spans"].dataType))
    spans = spans.select(*(F.col(c).alias(f"_text_{c}") for c in ("k1", "k2", "spans", "runs")))
    keys = [k.alias(f"_text_{n}") for k, n in zip(text_key(text_col), ("k1", "k2"))]

    @F.pandas_udf("data binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own, run in zip(texts, spans, runs):
            data = _bytes(text)
            gone = merged([*(own if own is not None else []), *(_word_spans(data, run) if run is not None else [])])
            if whole_characters:
                gone = [_whole_characters(data, *s) for s in gone]
            edges = [0, *(x for s in gone for x in s), len(data)]
            out.append((b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), sum(b - a for a, b in gone), len(gone)))
        return pd.DataFrame(out, columns=["data", "n_removed", "n_spans"])

    both = docs.select("*", *keys).join(spans, ["_text_k1", "_text_k2"], "left")
    return both.withColumn(out_col, cut(F.col(text_col), F.col("_text_spans"), F.col("_text_runs"))).drop(*spans.columns)
