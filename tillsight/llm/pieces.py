"""Encoding text with a SentencePiece vocabulary by a streaming Viterbi search, and decoding it.

The search finds the split of a text into pieces with the highest sum of scores. It
keeps only the end of the text that is still undecided: a piece has a longest
length, so a later piece can start only at one of the last few boundaries. Once the
best paths to all of these run through one earlier boundary, what lies before it is
final and its ids are handed out.

Every best path runs through a boundary that no piece can cross, as before a space
in most vocabularies. The text is cut there, and since words recur, the ids of the
parts between such cuts are remembered. New parts shorter than the window are searched
side by side, a boundary of all of them at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
_KNOWN_BYTES = 48 << 20  # of parts whose ids a Python worker remembers
_PART_BYTES = 200  # that one takes besides its ids
_LONG_PART = 64  # longer ones are not remembered
_PARTS_AT_ONCE = 4096
_TEXTS_AT_ONCE = 256
_FACTOR = 0x9E3779B97F4A7C15


class PieceVocabulary:
    """Pieces, scores and ids of a SentencePiece model file, with encoder and decoder."""

    def __init__(self, path: str | None = None, model: bytes | None = None):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(**({"model_file": path} if model is None else {"model_proto": model}))
        self.normalize: Callable[[str], str] = sp.normalize
        plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        self.pieces = {sp.id_to_piece(i): (sp.get_score(i), i) for i in plain}
        self.longest = max(map(len, self.pieces), default=1)
        # Every ending of a piece, with score and id where it is a piece itself: what isn't here ends no piece.
        self.endings = {p[i:]: None for p in self.pieces for i in range(len(p))} | self.pieces
        self.unknown_score = min((s for s, _ in self.pieces.values()), default=0.0) - 10
        self.unknown = sp.unk_id()
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(sp.get_piece_size()) if sp.is_byte(i)}
        self.prefix = sp.normalize("a").startswith(SPACE)
        self.data = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(sp.get_piece_size())]
        for i in range(sp.get_piece_size()):
            if sp.is_control(i):
                self.data[i] = b""
            elif sp.is_unknown(i):
                self.data[i] = "⁇".encode()
        for b, i in self.byte_ids.items():
            self.data[i] = bytes([b])
        # Piece hashes in order with scores and ids, and which first 20 bits they have.
        self.weights = np.cumprod(np.full(self.longest, _FACTOR, np.uint64), dtype=np.uint64)
        hashes = np.array([self._hash(p) for p in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores, self.ids = (np.array([x[i] for x in self.pieces.values()], kind)[order] for i, kind in enumerate((np.float64, np.int32)))
        self.starts = np.zeros(1 << 20, bool)
        self.starts[self.hashes >> np.uint64(44)] = True
        self.parts = self._uncrossed()
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _hash(self, piece: str) -> int:
        codes = np.array([ord(c) + 1 for c in reversed(piece)], np.uint64)
        return int((codes * self.weights[:len(codes)]).sum(dtype=np.uint64))

    def _uncrossed(self) -> re.Pattern:
        """Matches the parts of a text between boundaries that no piece crosses.

        Such are, as far as the pieces allow, those before spaces, around line ends and
        tabs, and between a letter and a comma or full stop.
        """
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            return re.compile("(?s).+")
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.pieces))
        joined = re.escape("".join(sorted({c for p in self.pieces for c in re.findall(r"(.)(?=[.,])", p)} | {SPACE})))
        word = rf"[^\W\d_]++(?<![{joined}])(?=[.,])"
        return re.compile(f"{SPACE}*+(?:{word}|[^{SPACE}{alone}]++)|{SPACE}++" + f"|[{alone}]" * bool(alone))

    def _committed(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(start, end, id) of the best pieces of ``text`` in order, each as soon as it is final; id -1: unknown."""
        done, scores, back = 0, [0.0], [(0, -1)]  # scores and steps of boundaries from ``done`` on
        window, endings = 4 * self.longest, self.endings
        for end in range(1, len(text) + 1):
            best, step = None, (end - 1, -1)
            for start in range(end - 1, max(done, end - self.longest) - 1, -1):
                found = endings.get(text[start:end], 0)
                if found:
                    score = scores[start - done] + found[0]
                    if best is None or score >= best:  # among equals the longest last piece
                        best, step = score, (start, found[1])
                elif found == 0:
                    break
            if text[end - 1] not in self.pieces:
                score = scores[end - 1 - done] + self.unknown_score
                if best is None or score > best:
                    best, step = score, (end - 1, -1)
            scores.append(best)
            back.append(step)
            if end == len(text) or end - done >= window:
                alive = {end} if end == len(text) else set(range(end - self.longest + 1, end + 1))
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(back[last - done][0])
                common = at = alive.pop()
                path = []
                while at > done:
                    start, piece = back[at - done]
                    path.append((start, at, piece))
                    at = start
                yield from reversed(path)
                scores, back, done = scores[common - done:], back[common - done:], common
                window = max(4 * self.longest, 2 * (end - done))  # look again only after as much text

    def _part(self, part: str) -> list[int]:
        ids: list[int] = []
        for start, end, piece in self._committed(part):
            if piece >= 0:
                ids.append(piece)
            elif self.byte_ids:
                ids += (self.byte_ids[b] for b in part[start:end].encode("utf-8", "surrogatepass"))
            elif not ids or ids[-1] != self.unknown:  # unknown characters in a row are one piece
                ids.append(self.unknown)
        return ids

    def _side_by_side(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of each of ``parts``, the last of which is the longest; the same as those of ``_part``."""
        n, size = len(parts), len(parts[-1])
        codes = np.frombuffer("".join(p.ljust(size, "\0") for p in parts).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.ascontiguousarray(codes.reshape(n, size).T).astype(np.uint64) + np.uint64(1)
        best, piece, step = np.zeros((size + 1, n)), np.full((size + 1, n), -1, np.int32), np.ones((size + 1, n), np.int64)
        for end in range(1, size + 1):
            best[end], h, known = -np.inf, np.zeros(n, np.uint64), np.zeros(n, bool)
            for length in range(1, min(end, self.longest) + 1):
                h += codes[end - length] * self.weights[length - 1]
                row = np.flatnonzero(self.starts[h >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, h[row]), len(self.hashes) - 1)
                score = best[end - length, row] + self.scores[at]
                # Among equals the longest last piece.
                good = (self.hashes[at] == h[row]) & (score >= best[end, row])
                row, at = row[good], at[good]
                best[end, row], piece[end, row], step[end, row] = score[good], self.ids[at], length
                if length == 1:
                    known[row] = True
            score = best[end - 1] + self.unknown_score
            row = np.flatnonzero(~known & (score > best[end]))
            best[end, row], piece[end, row], step[end, row] = score[row], -1, 1
        end, row, used = np.array([len(p) for p in parts]), np.arange(n), np.zeros((n, size + 1), bool)
        while len(row):
            used[row, end] = True
            end = end - step[end, row]
            row, end = row[end > 0], end[end > 0]
        odd = (used & (piece.T < 0)).any(1)  # with unknown characters
        ids, ends = piece.T[used].tobytes(), 4 * np.cumsum(used.sum(1))
        for part, unknown, a, z in zip(parts, odd.tolist(), [0, *ends.tolist()], ends.tolist()):
            yield np.array(self._part(part), np.int32).tobytes() if unknown else ids[a:z]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        out: list[np.ndarray] = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            split = [self.parts.findall(self.normalize(t)) if t else [] for t in texts[at:at + _TEXTS_AT_ONCE]]
            here = set().union(*split)
            new = here.difference(self.known)
            if self.known_bytes > _KNOWN_BYTES:
                self.known.clear()
                self.known_bytes, new = 0, here
            short = sorted((p for p in new if len(p) <= _LONG_PART), key=len)
            for first in range(0, len(short), _PARTS_AT_ONCE):
                group = short[first:first + _PARTS_AT_ONCE]
                found = list(self._side_by_side(group))
                self.known.update(zip(group, found))
                self.known_bytes += sum(map(len, found)) + _PART_BYTES * len(found)
            long = {p: np.array(self._part(p), np.int32).tobytes() for p in new if len(p) > _LONG_PART}
            self.known.update(long)
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]
            for part in long:
                del self.known[part]
        return out

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.data.__getitem__, [] if ids is None else ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_VOCABULARIES: dict[str, PieceVocabulary] = {}


def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of ``path``, loaded once per Python worker."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = PieceVocabulary(path)
    return _VOCABULARIES[path]


def encode(text: Column, path: str) -> Column:
    """Struct of the ``ids`` of ``text`` and whether they decode to it (``restored``); null counts as empty."""
    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def run(texts: pa.Array) -> pa.Array:
        v, ids, restored = vocabulary(path), [], []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = texts[at:at + _TEXTS_AT_ONCE].to_pylist()
            found = v.encode(some)
            restored += [v.decode(i) == (t or "") for i, t in zip(found, some)]
            ids.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found)))
        lists = pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["ids", "restored"])
    return run(text)


def decode(ids: Column, path: str) -> Column:
    """Text of an array of ids. Encoding and decoding give the text back, but for U+2581, which means a space."""
    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        v = vocabulary(path)
        return pd.Series([v.decode(r) for r in rows], dtype=object)
    return run(ids)
