"""The language of a text, by how few phrases known text of a language needs to spell it.

A text is parsed into phrases, each the longest piece from where the last one ended that
also occurs in sample text of the language. Text in that language repeats its words and
endings, so it takes fewer and longer phrases. A suffix automaton of each language's sample
finds the longest piece in one step per byte.

All texts of a batch are parsed side by side, against all languages at once. The automata are
sent to every task; their size is bounded by ``sample_bytes``, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_BYTES = 160_000  # of all languages together
PIECE = 400  # characters taken from one text
MAX_LANGUAGES = 100
_PARSED_AT_ONCE = 1024  # bytes; a longer text is parsed in parts of this length
_BYTES_AT_ONCE = 1 << 22
_SPACE = 32


def _symbols() -> np.ndarray:
    """What each byte counts as: ASCII that is no letter is space."""
    out = np.arange(256, dtype=np.uint8)
    out[:128][[not chr(i).isalpha() for i in range(128)]] = _SPACE
    return out


_SYMBOL = _symbols()


def spelled(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased letters of all texts as UTF-8, with a single space between words, and where each text ends."""
    data = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(d) for d in data], dtype=np.int64)
    symbols = _SYMBOL[np.frombuffer(b"".join(data), np.uint8)]
    keep = symbols != _SPACE
    after_letter = np.append(False, keep[:-1])[: len(keep)]
    after_letter[ends[:-1][ends[:-1] < len(keep)]] = False  # of another text
    keep |= after_letter
    return symbols[keep], np.append(0, np.cumsum(keep))[ends]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Steps by byte from each state; state 0 is the start, and exactly the pieces of ``data`` can be walked from it."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in data:
        new, p = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] > length[p] + 1:  # q also stands for longer pieces: split it
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return steps


@dataclass
class Model:
    """Languages with the bits that a phrase costs, and one table of all their automata.

    ``column`` is a byte's column in the table, whose rows are states. An entry is the place of the next
    row times four plus the number of phrases that the step ends; it already starts the next phrase.
    """

    languages: list[str]
    bits: np.ndarray
    starts: np.ndarray
    column: np.ndarray
    table: np.ndarray

    @staticmethod
    def of(samples: dict[str, bytes]) -> Model:
        """Learn from one sample of spelled text per language."""
        samples = dict(sorted(samples.items()))
        used = sorted(set(b"".join(samples.values())))
        column, width = np.zeros(256, np.int64), len(used) + 1  # column 0: bytes that no sample has
        column[used] = np.arange(1, width)
        tables, starts, at = [], [], 0
        for data in samples.values():
            steps = suffix_automaton(data)
            start = np.full(width, at * 4 + 1, np.int64)  # an unknown byte is a phrase of its own
            for c, to in steps[0].items():
                start[column[c]] = (at + to * width) * 4
            table = np.tile(np.where(start == at * 4 + 1, at * 4 + 2, start + 1), (len(steps), 1))
            table[0] = start
            for row, moves in zip(table[1:], steps[1:]):
                for c, to in moves.items():
                    row[column[c]] = (at + to * width) * 4
            tables.append(table.ravel())
            starts.append(at)
            at += table.size
        bits = np.log2([len(d) + 1 for d in samples.values()])
        kind = np.int32 if at < 1 << 29 else np.int64
        return Model(list(samples), bits, np.array(starts, np.int64), column, np.concatenate([*tables, np.zeros(0, np.int64)]).astype(kind))

    def phrases(self, texts: Iterable[str | None]) -> np.ndarray:
        """Number of phrases that each text (row) takes in each language (column)."""
        symbols, ends = spelled(texts)
        columns, size = self.column[symbols], np.diff(ends, prepend=0)
        parts = -(-size // _PARSED_AT_ONCE)
        text = np.repeat(np.arange(len(size)), parts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(ends - size, parts) + nth * _PARSED_AT_ONCE
        length = np.minimum(_PARSED_AT_ONCE, np.repeat(ends, parts) - begin)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        state = np.repeat(self.starts[:, None], len(text), axis=1)
        ended = np.zeros(state.shape, np.int64)
        longer = len(length) - np.searchsorted(length[::-1], np.arange(_PARSED_AT_ONCE), side="right")
        for i, n in enumerate(longer):  # parts longer than i come first
            if not n:
                break
            step = self.table.take(state[:, :n] + columns[begin[:n] + i])
            ended[:, :n] += step & 3
            state[:, :n] = step >> 2
        ended += state != self.starts[:, None]
        return np.stack([np.bincount(text, e, len(size)) for e in ended], axis=1) if len(self.languages) else np.zeros((len(size), 0))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the likelihood of all, if a phrase costs its bits."""
        cost = self.phrases(texts) * self.bits
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = cost.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000)).sum(axis=1)
        spoken = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)], np.where(spoken, share, 0.0)


def fit(docs: DataFrame, learn: Column, lang_col: str = "lang", text_col: str = "text", sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Learn from rows of ``docs`` that ``learn`` holds for and that have a language and a text.

    Takes about ``sample_bytes`` bytes of text, as much of each of the ``MAX_LANGUAGES`` commonest
    languages, in pieces of up to ``PIECE`` characters of texts that a hash picks.
    """
    known = docs.where(learn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return Model.of({})
    each = sample_bytes // len(counts)
    texts = 4 * each // PIECE + 1  # more than enough where many texts are short
    chance = docs.sparkSession.createDataFrame([(r["lang"], min(1.0, 4 * texts / r["count"])) for r in counts], "lang string, chance double")
    lot = F.xxhash64("text")
    place = F.pmod(F.xxhash64(F.lit("place"), "text"), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1)
    drawn = known.join(F.broadcast(chance), "lang").where((F.pmod(lot, F.lit(1 << 30)) <= F.col("chance") * (1 << 30)))
    pieces = drawn.select("lang", lot.alias("lot"), F.substring("text", (place + 1).cast("int"), F.lit(PIECE)).alias("piece"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "piece"))
    samples: dict[str, set[tuple[int, str]]] = {}
    for r in pieces.withColumn("rank", first).where(F.col("rank") <= texts).collect():
        samples.setdefault(r["lang"], set()).add((r["lot"], r["piece"]))
    return Model.of({lang: spelled([" ".join(p for _, p in sorted(rows))])[0][:each].tobytes() for lang, rows in samples.items()})


def _runs(texts: pd.Series) -> Iterator[list[str | None]]:
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t or "")
        if size >= _BYTES_AT_ONCE:
            yield run
            run, size = [], 0
    yield run


def predict(docs: DataFrame, model: Model, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``docs`` with a struct ``out_col`` of ``lang`` and ``score``, from 0 to 1.

    Null texts and those without a letter get ``und`` and 0, and so do all if nothing was learned. Where
    languages tie, the first by name is taken. Equal texts get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [sent.value.predict(r) for r in _runs(texts)]
        return pd.DataFrame({"lang": [x for lang, _ in found for x in lang], "score": np.concatenate([s for _, s in found])})

    return docs.withColumn(out_col, run(F.col(text_col)))
