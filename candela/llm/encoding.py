"""Token ids of whole Arrow columns with a trained tokenizer, each distinct word encoded once.

Splitting a text before a single space that stands between two visible
characters does not change its ids: the tokenizers used here start a new
pre-token there, as they do between a letter and a stop or a lone line feed. Texts repeat their words far more often than they add new
ones, so the pieces' ids are kept, and a document's ids are put together from
them with numpy.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from candela.llm.words import Text, byte_class, span_hash

LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
STOP = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"))
# Pieces held before the store starts anew; about 100 MB.
HELD_PIECES = 2_000_000


class Encoder:
    """Encodes runs of documents with the tokenizer in ``file`` and ends each with ``end_id``."""

    def __init__(self, file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.end_id = end_id
        self._empty()

    def _empty(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.store, self.used = np.zeros(1 << 16, np.uint32), 1
        self.store[0] = self.end_id

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for one in ids for i in one), np.uint32, int(length.sum()))
        if self.used + len(flat) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros(max(len(self.store), len(flat)), np.uint32)])
        self.store[self.used:self.used + len(flat)] = flat
        at = np.searchsorted(self.known, hashes)
        self.begin = np.insert(self.begin, at, self.used + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.known = np.insert(self.known, at, hashes)
        self.used += len(flat)

    def encode(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the documents as uint32, and where each document's ids begin and end."""
        start, end = pieces(text)
        hashes = span_hash(text.data, start, end)
        distinct, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > HELD_PIECES:
            self._empty()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            data = text.data.tobytes()
            self._learn(distinct[new], [data[start[k]:end[k]].decode("utf-8", "replace") for k in first[new]])
        at = np.searchsorted(self.known, distinct)
        closing = np.searchsorted(start, text.ends[1:])  # the end id follows each document's last piece
        begin = np.insert(self.begin[at][group], closing, 0)
        length = np.insert(self.length[at][group], closing, 1)
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.store[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends[closing + np.arange(1, len(closing) + 1)]])


@lru_cache(maxsize=2)
def held_encoder(file: str, end_id: int) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that later ones know the words of earlier ones."""
    return Encoder(file, end_id)


def pieces(text: Text) -> tuple[np.ndarray, np.ndarray]:
    """Spans of each document, cut before single spaces between visible characters, and around stops and line feeds after words.

    A byte that may belong to a non-ASCII white-space character does not count
    as visible here; that only makes a piece longer.
    """
    data, n = text.data, len(text.data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        before = (data[:-2] > 0x20) & (data[:-2] < 0x7F)
        before[1:] |= (data[1:-2] >= 0x80) & (data[:-3] >= 0xC3) & (data[:-3] < 0xE0)
        after = (data[2:] > 0x20) & (data[2:] != 0x7F) & ~np.isin(data[2:], (0xC2, 0xE1, 0xE2, 0xE3))
        cut[1:n - 1] = before & (data[1:-1] == 0x20) & after
        letter, stop = LETTER[data], STOP[data]
        cut[1:n] |= letter[:-1] & stop[1:]
        feed = (letter | stop)[:-2] & (data[1:-1] == 0x0A) & letter[2:]
        cut[1:n - 1] |= feed
        cut[2:n] |= feed
    cut[text.ends] = True
    cut[n] = False
    start = np.flatnonzero(cut)
    return start, np.append(start[1:], n) if len(start) else start
