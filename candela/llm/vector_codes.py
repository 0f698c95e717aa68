"""Vectors as short codes: each part of a vector is replaced by the index of its nearest codebook entry.

The nearest entry is found by equal-average search. By the Cauchy-Schwarz
inequality, the squared gap between two parts' component sums, divided by
their length, is never more than their squared distance. With the entries
sorted by their sums, the search starts at a part's own sum and walks outward
on both sides until that bound alone exceeds the best distance found.

Components are scaled to integers first, so sums, means and distances are
exact and the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import written

# Squared distances of larger components would not be exact.
LARGEST = 1 << 22
ROWS, ENTRIES = 256, 16


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the nearest row of ``book`` and its squared distance; ties go to the lower index.

    Rows are taken in order of their sums, ``ROWS`` at a time, and walk outward
    together, ``ENTRIES`` at a time on either side, until no row of them can
    gain. All values are whole and below 2**53, so doubles hold them exactly.
    """
    width, order = parts.shape[1], np.argsort(book.sum(1), kind="stable")
    entries, index = book[order].astype(float), np.zeros(len(parts), np.int64)
    sums, squares, best = entries.sum(1), (entries**2).sum(1), np.full(len(parts), np.inf)
    by_sum = np.argsort(parts.sum(1), kind="stable")
    for lo in range(0, len(parts), ROWS):
        rows = by_sum[lo:lo + ROWS]
        x = parts[rows].astype(float)
        own, own_squares = x.sum(1), (x**2).sum(1)
        distance, found = best[rows], index[rows]
        below = above = int(np.searchsorted(sums, own[len(own) // 2]))
        while True:
            # A bound equal to the best distance may hide an equally near entry of a lower index.
            up = above < len(book) and (np.maximum(sums[above] - own, 0) ** 2 / width <= distance).any()
            down = below > 0 and (np.maximum(own - sums[below - 1], 0) ** 2 / width <= distance).any()
            if not (up or down):
                break
            first, last = (max(below - ENTRIES, 0) if down else below), (min(above + ENTRIES, len(book)) if up else above)
            for some in (slice(first, below), slice(above, last)):
                if some.start < some.stop:
                    each = own_squares[:, None] + squares[some] - 2 * (x @ entries[some].T)
                    least = each.min(1)
                    at = np.where(each == least[:, None], order[some], len(book)).min(1)
                    nearer = (least < distance) | ((least == distance) & (at < found))
                    distance, found = np.where(nearer, least, distance), np.where(nearer, at, found)
            below, above = first, last
        best[rows], index[rows] = distance, found
    return index, best.astype(np.int64)


def scaled_vectors(vectors: DataFrame, column: str = "embedding", scale: int = 1024, keep: Sequence[str] = ()) -> DataFrame:
    """``(vec_id, vector, *keep)`` with components ``floor(scale * x)``, written once.

    Vectors that are null, or hold a null or non-finite component or one of
    over 2**22 once scaled, are left out, as are those shorter than the longest.
    """
    x = F.transform(column, lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall(column, lambda v: F.coalesce(F.abs(v.cast("double") * scale) <= LARGEST, F.lit(False)))
    table = written(vectors.where(usable & (F.size(column) > 0)).select("vec_id", x.alias("vector"), *keep), "scaled_vectors")
    return table.where(F.size("vector") == (table.agg(F.max(F.size("vector"))).first()[0] or 0))


def _matrix(column: pa.Array, books: np.ndarray) -> np.ndarray:
    """A vector column as (part, row, component)."""
    parts, _, width = books.shape
    return column.flatten().to_numpy().reshape(-1, parts, width).transpose(1, 0, 2)


def _first_books(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0].vector)
    if width % parts:
        raise ValueError(f"the vectors' length, {width}, is not a multiple of {parts}")
    return np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)


def train_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks ``(part, entry, component)`` for the vectors of :func:`scaled_vectors`.

    They start as the vectors of the ``entries`` smallest ids. In each round
    every task assigns its vectors and returns one sum per entry; entries move
    to their vectors' mean, rounded down, and unused ones stay. Fewer vectors
    than ``entries`` give smaller codebooks, and none at all empty ones.
    """
    books = _first_books(vectors, parts, entries)
    width = books.shape[2]
    sums = [f"s{k}" for k in range(width)]
    for _ in range(rounds if books.size else 0):

        def assign(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for p, rows in enumerate(_matrix(batch.column(0), books)):
                    index, _ = nearest(rows, books[p])
                    np.add.at(total[p], index, rows)
                    count[p] += np.bincount(index, minlength=len(books[p]))
            p, e = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(p), pa.array(e), pa.array(count[p, e]), *(pa.array(total[p, e, k]) for k in range(width))],
                ["part", "entry", "n", *sums],
            )

        used = vectors.select("vector").mapInArrow(assign, "part long, entry long, n long, " + ", ".join(f"{s} long" for s in sums))
        books = books.copy()
        for r in used.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(s) for s in sums]).collect():
            books[r[0], r[1]] = np.array(r[3:], np.int64) // r[2]
    return books


def encoded_vectors(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = ()) -> DataFrame:
    """``(vec_id, code, error, *keep)``: the nearest entry of each part as one byte, and the summed squared distances."""
    if books.shape[1] > 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    picked = vectors.select("vec_id", "vector", *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in picked.select("vec_id", *keep).schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(rows, books[p]) for p, rows in enumerate(_matrix(batch.column(1), books))]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(batch.column(k + 2) for k in range(len(keep))), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))],
                ["vec_id", *keep, "code", "error"],
            )

    return picked.mapInArrow(encode, f"{schema}, code binary, error long")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as comma-joined decimals."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_text(code: str = "code") -> Column:
    """A code as lower-case hexadecimal digits, two for each part."""
    return F.lower(F.hex(code))
