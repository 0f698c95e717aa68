"""Words, lines and their hashes for whole Arrow columns of text, with numpy.

Texts stay UTF-8 bytes from end to end. Every word class used here is defined
by ASCII bytes alone, so a table of 256 flags tells word bytes from the rest
and no text is decoded. A word's 64-bit hash is a polynomial over its bytes,
read off one running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Held(dict):
    """Tables worked out so far. Functions sent to tasks leave them behind: after long texts they are very large."""

    def __reduce__(self):
        return _Held, ()


_POWERS = _Held()


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes in the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for lo, hi in ranges:
        flags[lo:hi + 1] = True
    return flags


# Runs of anything but ASCII white space.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but the line feed.
LINE = ~byte_class((0x0A, 0x0A))


def _powers(base: int, n: int) -> np.ndarray:
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        held = _POWERS[base] = np.multiply.accumulate(steps)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


@dataclass
class Text:
    """Consecutive documents of a column: their bytes, and where each begins and ends."""

    first: int  # index of the first document in the column
    data: np.ndarray  # uint8
    ends: np.ndarray  # int64, one more than there are documents

    def __len__(self) -> int:
        return len(self.ends) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Text]:
    """A text column in runs of whole documents of about ``limit`` bytes; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, held = column.buffers()
    ends = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        yield Text(lo, data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
        lo = hi


@dataclass
class Words:
    """The words of a run of documents, in order."""

    start: np.ndarray  # byte positions
    end: np.ndarray
    doc: np.ndarray  # index of the document in the run
    hash: np.ndarray  # uint64
    first: np.ndarray  # index of each document's first word, and the number of words


def words(text: Text, kind: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes of class ``kind`` that stay inside a document."""
    n = len(text.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros(len(text) + 1, np.int64))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind[text.data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = text.ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    both = cuts[inside[cuts] & inside[cuts + 1]]  # a word would run over a document's end
    opens[both] = True
    closes[both] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(start, text.ends)
    doc = np.repeat(np.arange(len(text)), np.diff(first))
    return Words(start, end, doc, span_hash(text.data, start, end, lower), first)


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal content wherever it stands."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * _powers(_BASE, n + 1)[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))


def runs(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words inside a document, and their first words."""
    m = len(w.hash) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(w.doc[:m] == w.doc[n - 1:])
    total = w.hash[:m].copy()
    for k in range(1, n):
        total = total * np.uint64(_BASE) + w.hash[k:k + m]
    return mix(total[at]), at
