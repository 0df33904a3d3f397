"""Scoring the quality of texts by votes of labelled texts that lie near them.

A text is described by how often it uses terms: letter triples, pairs of character
classes, and words said twice in a row. Terms are weighted by how few documents of the
table have them. A singular value decomposition of labelled texts gives the latent
axes; a text's labelled neighbours on them, found by exact cosine products with all
labelled vectors, vote with their similarity as weight.

Labelled vectors and axes are sent to every task. Their size is bounded by
``max_labelled``, whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIPLES = 2048
CLASSES = 16
REPEATS = 8
TERMS = TRIPLES + CLASSES * CLASSES + REPEATS
AXES = 64
NEIGHBOURS = 15
MAX_LABELLED = 4000
ACCEPT = 0.3
_TEXTS_AT_ONCE = 256


def _classes() -> np.ndarray:
    """Class of each byte: letters by case, digits, space, line end, other scripts, and groups of punctuation."""
    out = np.full(256, 15, np.int64)
    for i, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:",
                               b"!?", b"'\"`", b"()[]{}<>", b"|", b"-_/\\", b"#$%&*+=@^~")):
        out[list(chars)] = i
    out[128:] = 13
    return out


_CLASS = _classes()


def term_counts(text: str | None) -> np.ndarray:
    """How often ``text`` uses each term."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    out = np.zeros(TERMS, np.float32)
    if len(data) < 3:
        return out
    kind, low = _CLASS[data], np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    triples = ((low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    out[:TRIPLES] = np.bincount(triples, minlength=TRIPLES)
    out[TRIPLES:-REPEATS] = np.bincount(kind[:-1] * CLASSES + kind[1:], minlength=CLASSES * CLASSES)
    words = text.split()
    # One term for each doubling of the share of words that repeat the one before.
    share = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    level = int(np.clip(REPEATS + np.floor(np.log2(share)), 0, REPEATS)) if share else 0
    out[TERMS - REPEATS: TERMS - REPEATS + level] = len(words)
    return out


def _blocks(texts: pd.Series) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), _TEXTS_AT_ONCE):
        yield np.stack([term_counts(t) for t in texts[at:at + _TEXTS_AT_ONCE]])


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many rows of ``docs`` each term occurs, and the number of rows.

    Each task sums up its rows first; what is gathered is one number per term.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(TERMS, np.int64), 0
        for b in batches:
            rows += len(b)
            for block in _blocks(b["text"]):
                seen += (block > 0).sum(0)
        yield pd.DataFrame({"term": np.arange(-1, TERMS), "n": np.append(rows, seen)})

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = np.zeros(TERMS + 1, np.int64)
    for r in found.collect():
        n[r["term"] + 1] = r["n"]
    return n[1:], int(n[0])


@dataclass
class Model:
    """Term weights, latent axes, and the labelled vectors on them with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.weights
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors on the latent axes; zero for texts without terms."""
        x = self._weighted(counts) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes that are for label 1; that of all labels where nothing is similar."""
        near = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        if not k:
            return np.full(len(counts), 0.5)
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, top, axis=1), 0.0).astype(np.float64) ** 2
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[top]).sum(1) / np.where(total > 0, total, 1), self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from labelled rows of ``docs`` for which ``learn``, an expression over the labels' columns, holds.

    Takes up to ``max_labelled`` rows, half of each label, in an order given by a hash of
    the id; term weights come from all rows. Labels other than 0 and 1 are left out.
    """
    label = labels.where(learn & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    halves = [label.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(max_labelled // 2) for v in (0, 1)]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["id", "label"]].assign(terms=[term_counts(t).tobytes() for t in b["text"]])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(halves[0].unionByName(halves[1])), "id").select(F.col("id").cast("string"), "label", "text")
    sample = rows.mapInPandas(describe, "id string, label int, terms binary").groupBy("id", "label").agg(F.min("terms").alias("terms"))
    seen, n = document_frequencies(docs, text_col)
    weights = np.log((n + 1) / (seen + 1)).astype(np.float32) + 0.1

    def learn_axes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"id": [], "label": [], "terms": []}), *batches]).sort_values(["id", "label"])
        counts = np.frombuffer(b"".join(found["terms"]), np.float32).reshape(-1, TERMS)
        model = Model(weights, np.zeros((TERMS, AXES), np.float32), np.zeros((0, AXES), np.float32), found["label"].to_numpy(np.float64))
        x = model._weighted(counts)
        _, vectors = np.linalg.eigh(x.T @ x)
        model.axes = np.ascontiguousarray(vectors[:, ::-1][:, :AXES])
        yield pd.DataFrame({"axes": [model.axes.tobytes()], "vectors": [model.place(counts).tobytes()], "labels": [model.labels.tobytes()]})

    # One task learns from the sample, whose size is bounded, so that the driver only holds the model.
    learned = sample.repartition(1).mapInPandas(learn_axes, "axes binary, vectors binary, labels binary").first()
    if learned is None:  # no labelled rows
        return Model(weights, np.zeros((TERMS, AXES), np.float32), np.zeros((0, AXES), np.float32), np.zeros(0))
    return Model(weights, np.frombuffer(learned["axes"], np.float32).reshape(TERMS, AXES),
                 np.frombuffer(learned["vectors"], np.float32).reshape(-1, AXES), np.frombuffer(learned["labels"], np.float64))


def scorer(docs: DataFrame, model: Model) -> Callable[[Column | str], Column]:
    """A function from a column of texts in ``docs`` to their scores, from 0 to 1: the higher, the likelier label 1.

    Null, empty and very short texts have no terms and get the mean of the labels; equal texts
    get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([sent.value.score(b) for b in _blocks(texts)]) if len(texts) else [], dtype=float)

    return run


def score(docs: DataFrame, model: Model, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the score of every text in column ``out_col``, which replaces one of that name. An empty table stays empty."""
    return docs.withColumn(out_col, scorer(docs, model)(F.col(text_col)))
