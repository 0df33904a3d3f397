"""Packing token streams into training sequences of one length by concatenating and cutting.

First pass: tokenize, and note for each document where it begins within its
partition. Prefix sums over the partitions' token totals, one row each, turn that
into an offset in one endless stream. Second pass: cut the stream every
``length`` tokens; a document that crosses cuts gives one piece per sequence.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import store

END_ID = 2
LENGTH = 4096
_KNOWN_WORDS = 600_000  # words whose ids a Python worker remembers
_WORDS_AT_ONCE = 256
_BYTES_AT_ONCE = 1 << 20
_SIGNS = string.punctuation.encode()
_SPACE = re.compile(rb"\s")


class WordTokenizer:
    """Ids of a tokenizer file that never joins characters across white space.

    Encodes each distinct word once and remembers its ids, so a text costs little
    more than a lookup per word. The ids are exactly those of the whole text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)  # pieces that end a word, in files that mark them
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.dtype)

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``; those of letters only are encoded many at a time."""
        plain, signed = set(), []
        for w in words:
            stem = w.rstrip(_SIGNS)  # signs after a letter are always tokens of their own
            if stem.isalpha() or stem.decode().isalpha():
                plain.add(stem)
                if len(stem) < len(w):
                    signed.append((w, stem, w[len(stem):]))
            else:
                self.known[w] = self._ids(w).tobytes()
        plain = list(plain.difference(self.known))
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            group = plain[at:at + _WORDS_AT_ONCE]
            ids = self._ids(b" ".join(group))
            data, cuts = ids.tobytes(), ((np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(cuts) == len(group):
                self.known.update(zip(group, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
            else:  # lower-casing took a word apart, or the file marks no ends
                self.known.update((w, self._ids(w).tobytes()) for w in group)
        for w, stem, signs in signed:
            if signs not in self.known:
                self.known[signs] = self._ids(signs).tobytes()
            self.known[w] = self.known[stem] + self.known[signs]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as the bytes of an array of ``self.dtype``; null counts as empty."""
        out: list[list[bytes]] = []
        for run in _runs(texts):
            # The file lower-cases all but its special tokens.
            split = [(data if b"<|" in data else data.lower()).split() for _, data in run]
            new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
            if len(self.known) + 2 * len(new) > _KNOWN_WORDS:
                self.known.clear()
                new = set(chain.from_iterable(split))
            self._learn(new)
            for (i, _), words in zip(run, split):
                if i == len(out):
                    out.append([])
                out[i].append(b"".join(map(self.known.__getitem__, words)))
        return [b"".join(parts) for parts in out]


def _runs(texts: Iterable[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    """Texts with their numbers, in runs of about ``_BYTES_AT_ONCE``; longer texts come in parts cut at white space."""
    run, size = [], 0
    for i, text in enumerate(texts):
        data, at = (text or "").encode(), 0
        while at == 0 or at < len(data):
            space = _SPACE.search(data, at + _BYTES_AT_ONCE)
            end = space.end() if space else len(data)
            run.append((i, data[at:end]))
            size += end - at
            at = max(end, 1)
            if size >= _BYTES_AT_ONCE:
                yield run
                run, size = [], 0
    if run:
        yield run


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def token_stream(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """Every document's ids, closed by ``end_id``, with the partition and the place in it where they begin.

    Written once, so places stay as they are however often later steps run.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, at = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], words.dtype).tobytes()
        for b in batches:
            ids = [x + end for x in words.encode(b["text"])]
            n = np.array([len(x) // words.dtype.itemsize for x in ids], np.int64)
            begin = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pd.DataFrame({"doc_id": b["doc_id"], "part": part, "begin": begin, "doc_tokens": n, "ids": ids})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return store(rows.mapInPandas(run, f"doc_id {kind}, part int, begin long, doc_tokens long, ids binary"))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
         end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence may be shorter.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``padded_length`` of
    the sequence (``length``, but a last sequence that fills a power of two stays as
    it is) and, ``with_ids``, the ids as an array. A null or empty text still has its
    closing id; repeated rows and null ids are documents like others. An empty
    table gives no rows.
    """
    stream = token_stream(docs, tokenizer, id_col, text_col, end_id)
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), F.sum("n").over(whole).alias("all_tokens"))
    placed = stream.join(F.broadcast(offsets), "part")  # one row per partition of the first pass
    placed = placed.select("doc_id", (F.col("base") + F.col("begin")).alias("at"), "doc_tokens", "all_tokens", "ids")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = word_tokenizer(tokenizer).dtype
        for b in batches:
            out = []
            for doc, at, n, total, data in b.itertuples(index=False, name=None):
                ids = np.frombuffer(data, kind).astype("<u4")
                last = total % length
                short = last if last & (last - 1) == 0 and last else length
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    own = ids[start:start + size]
                    row = [doc, start, size, zlib.crc32(own.tobytes()), n, sequence, offset,
                           short if (sequence + 1) * length > total else length]
                    out.append(row + [own.astype(np.int32)] if with_ids else row)
                    start += size
            yield pd.DataFrame(out, columns=columns)

    kind = stream.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "padded_length long" + ", ids array<int>" * with_ids)
    columns = [c.split()[0] for c in schema.split(", ")]
    return placed.mapInPandas(cut, schema)
