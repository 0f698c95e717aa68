"""Training sequences of bounded length, cut by dynamic programming in document order."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.encoding import held_encoder
from candela.llm.tables import written
from candela.llm.words import slices

# What a cut costs, in padding tokens: at a sentence's end, and inside a long sentence.
SENTENCE_CUT, INNER_CUT = 8, 32
# Sentences of more tokens may be cut inside, this many tokens apart.
INNER_EVERY = 64
# Ids that a task holds before it cuts them into sequences.
HELD_IDS = 4_000_000


def best_cuts(places: np.ndarray, cost: np.ndarray, capacity: int) -> list[int]:
    """Indices of the places to cut at, the first and last included.

    Minimises padding to ``capacity`` plus ``cost`` over all windows between
    cuts. With ``f`` the best total up to a place, ``f[j] = cost[j] + capacity
    - places[j] + min(f[i] + places[i])`` over the places ``i`` at most
    ``capacity`` before ``j``; a monotone queue holds the candidates for the
    minimum, so the whole takes linear time. No two neighbouring places may be
    further apart than ``capacity``.
    """
    at, extra = places.tolist(), cost.tolist()
    came, queue = [0] * len(at), deque([(0, 0, at[0])])  # (f + place, index, place)
    for j in range(1, len(at)):
        place = at[j]
        while queue[0][2] < place - capacity:
            queue.popleft()
        value, came[j], _ = queue[0]
        total = value + extra[j] + capacity
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j, place))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, enders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end, from 0 to ``len(ids)``, and what a cut there costs."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[1:][enders[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[[0, len(ids)]] = 0
    at = np.flatnonzero(cost >= 0)
    gaps = np.diff(at)
    extra = np.maximum(gaps - 1, 0) // INNER_EVERY
    inner = np.repeat(at[:-1], extra) + INNER_EVERY * (1 + np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra))
    cost[inner] = INNER_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def _powers_of_two(lo: int, hi: int) -> list[int]:
    """Cuts of the last, short stretch into lengths that need no padding."""
    cuts = []
    while hi - lo:
        lo += 1 << ((hi - lo).bit_length() - 1)
        cuts.append(lo)
    return cuts


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for every piece of a document: which sequence it stands in, and where.

    Documents follow each other in the table's order, each as its ids and
    ``end_id``, and are cut into sequences of at most ``capacity`` ids; every
    id lies in exactly one piece. Cuts fall at document and sentence ends, or
    inside long sentences, so that padding and cut penalties are least. A
    sequence is padded to ``capacity``, or not at all if its length is a power
    of two: the ids left at a task's end make up a few such sequences.

    Returns ``doc_id``; ``start``, the document's ids before the piece;
    ``length``; ``ids_crc32``, a checksum of the piece as little-endian unsigned
    32-bit integers;
    ``doc_tokens``, the document's ids in all; ``sequence_id``, from 0 without
    gaps; and ``offset``, the piece's place in its sequence. A null text is
    packed like an empty one.
    """
    columns = ["part", "sequence", "doc_id", "start", "doc_tokens", "offset", "length", "ids_crc32"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = held_encoder(tokenizer, end_id), TaskContext.get().partitionId()
        enders = np.zeros(max(encoder.tokenizer.get_vocab_size(), end_id + 1), bool)
        enders[[i for word, i in encoder.tokenizer.get_vocab().items() if word.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        held, n_held, names, sizes, skipped, sequence = [], 0, [], [], 0, 0

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            """Emit the held ids as sequences, but for the last one while more may follow."""
            nonlocal held, n_held, names, sizes, skipped, sequence
            ids, size, name = np.concatenate(held), np.array(sizes, np.int64), np.array(names, np.int64)
            ends = np.cumsum(size) - skipped
            places, cost = _places(ids, ends, enders)
            cuts = places[best_cuts(places, cost, capacity)]
            if last:
                cuts = np.array([*cuts[:-1], *_powers_of_two(int(cuts[-2]), int(cuts[-1]))])
            else:
                cuts = cuts[:-1]
            to = int(cuts[-1])
            edges = np.unique(np.concatenate([cuts, ends[ends < to]]))
            begin, end = edges[:-1], edges[1:]
            doc = np.searchsorted(ends, begin, "right")
            window = np.searchsorted(cuts, begin, "right") - 1
            data = ids.astype("<u4")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(begin, end)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (
                    np.full(len(begin), part), window + sequence, name[doc], begin - (ends - size)[doc], size[doc],
                    begin - cuts[window], end - begin, sums)],
                columns,
            )
            sequence += len(cuts) - 1
            open_from = int(np.searchsorted(ends, to, "right"))
            skipped = int(to - (ends - size)[open_from]) if open_from < len(ends) else 0
            names, sizes = names[open_from:], sizes[open_from:]
            held, n_held = [ids[to:]], len(ids) - to

        for batch in batches:
            for text in slices(batch.column(1)):
                ids, ends = encoder.encode(text)
                held.append(ids)
                n_held += len(ids)
                names += batch.column(0).slice(text.first, len(text)).to_pylist()
                sizes += np.diff(ends).tolist()
                if n_held >= HELD_IDS:
                    yield from cut(last=False)
        if n_held:
            yield from cut(last=True)

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = written(picked.mapInArrow(pack, ", ".join(f"{c} long" for c in columns)), "packed")
    # One row per task that packed something, however many documents there are.
    base, bases = 0, []
    for row in packed.groupBy("part").agg(F.max("sequence").alias("last")).orderBy("part").collect():
        bases.append((row.part, base))
        base += row.last + 1
    bases = docs.sparkSession.createDataFrame(bases, "part long, base long")
    return packed.join(F.broadcast(bases), "part").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("sequence") + F.col("base")).alias("sequence_id"), "offset"
    )
