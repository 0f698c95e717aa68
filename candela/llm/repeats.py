"""Passages that repeat across or inside documents, found on Burrows-Wheeler transforms.

One suffix index over a large corpus fits no machine, so the corpus is dealt
out first, without losing a match. Of the short byte runs inside any
``length``-byte window the one with the least hash is its anchor. Equal windows
have equal anchors, so windows can be grouped by anchor, and only groups with
several members can hold repeats. Neighbouring windows mostly share an anchor
and travel as one segment of text. Each task then indexes the segments of its
anchors and finds the windows they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import written
from candela.llm.words import Text, mix, slices, span_hash

ANCHOR = 24
# Never part of UTF-8 text.
SEPARATOR = 0xFF
# Text that a task indexes at once, and the most segments of one anchor that it takes.
INDEX_BYTES = 1 << 19
EARLY_STEPS = 12
GROUP_SEGMENTS = 20_000


def segments(text: Text, length: int, whole: bool = True) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor hash and content hash (0 unless ``whole``) of every segment."""
    data, n = text.data, len(text.data)
    windows = n - length + 1
    none = np.zeros(0, np.int64)
    if windows <= 0:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    at = np.arange(n - ANCHOR + 1)
    grams = span_hash(data, at, at + ANCHOR)
    # The low bits hold the position, so of equal hashes the first one is least.
    least = (grams >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
    wide, span = length - ANCHOR + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:windows], least[wide - span:wide - span + windows])
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    size = np.diff(text.ends)
    first = np.repeat(text.ends[:-1], np.maximum(size - length + 1, 0))
    valid = first + np.arange(len(first)) - np.repeat(
        np.cumsum(np.maximum(size - length + 1, 0)) - np.maximum(size - length + 1, 0), np.maximum(size - length + 1, 0))
    if not len(valid):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(valid) > 1) | (np.diff(anchor[valid]) != 0)]))
    start, count = valid[opens], np.diff(np.append(opens, len(valid)))
    doc = np.searchsorted(text.ends, start, "right") - 1
    content = np.zeros(len(start), np.uint64)
    if whole:
        content = mix(span_hash(data, start, start + count + length - 1) + (anchor[start] - start).astype(np.uint64))
    return doc, start - text.ends[doc], count, grams[anchor[start]], content


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` sorted by the ``depth`` bytes or more that follow, by prefix doubling.

    After the first eight bytes only rows that still tie are sorted on, inside the slots that they share.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    order = np.argsort(key, kind="stable")
    key, moved, slots, done = key[order], order, np.arange(n), 8
    rank = np.zeros(n + 2 * depth, np.uint64)  # the first slot of each row's ties, from 1; 0 beyond the end
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[moved] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        slots = slots[~(new & np.append(new[1:], True))]
        if done >= depth or not len(slots):
            return order
        rows = order[slots]
        key = (rank[rows] << np.uint64(32)) | rank[rows + done]
        by = np.argsort(key, kind="stable")
        key, moved = key[by], rows[by]
        order[slots] = moved
        done *= 2


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first`` and hold ``size`` numbers, one range after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def common_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order, and where in it runs of ``length`` equal first bytes begin.

    Works on the Burrows-Wheeler transform alone: if ``x`` is a run of rows
    whose suffixes share their first ``k`` bytes, the rows of ``x`` with byte
    ``c`` before the suffix are, one step back, a run that shares ``k + 1``.
    So two neighbours come apart one step after any of the rows between the
    two they stem from. Steps go breadth first, by increasing common prefix,
    and stop at ``length``. The first steps, in which most rows come apart,
    look at all rows still open; the later ones only at those that wait for a
    row of the step before.
    """
    order = suffix_order(data, length + 1)
    n = len(order)
    before = data[order - 1]  # the transform
    back = np.argsort(before, kind="stable")  # row of the suffix one byte shorter, by row
    head = before[back]
    rows = np.flatnonzero(head[1:] == head[:-1]) + 1
    apart = np.ones(n, bool)
    apart[rows] = False
    first, last = back[rows - 1] + 1, back[rows]
    place, closed = np.zeros(n, np.int64), np.flatnonzero(apart)
    early = min(EARLY_STEPS, length)
    for _ in range(1, early):
        place[rows] = np.arange(len(rows))
        whole = ~(apart[first] | apart[last]) & (place[last] - place[first] == last - first)
        closed = rows[~whole]
        apart[closed] = True
        rows, first, last = rows[whole], first[whole], last[whole]
    size = last - first + 1
    on = _spread(first, size)
    waiting = np.repeat(rows, size)[np.argsort(on, kind="stable")]
    edges = np.concatenate([[0], np.cumsum(np.bincount(on, minlength=n))])
    for _ in range(early, length):
        reached = waiting[_spread(edges[closed], edges[closed + 1] - edges[closed])]
        closed = np.unique(reached[~apart[reached]])
        if not len(closed):
            break
        apart[closed] = True
    return order, apart


def later_windows(segs: pa.Table, length: int) -> pa.RecordBatch:
    """Spans ``(doc_id, start, end)`` of the windows that also begin at an earlier place in ``segs``."""
    doc, start, count = (segs[c].to_numpy() for c in ("doc_id", "start", "n"))
    joined = np.frombuffer(bytes([SEPARATOR]).join(segs["bytes"].to_pylist()) + bytes([SEPARATOR]), np.uint8)
    base = np.concatenate([[0], np.cumsum(count + length)])[:-1]  # a segment has count + length - 1 bytes, then a separator
    order, apart = common_windows(joined, length)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(apart)
    seg = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(seg)) - np.repeat(np.cumsum(count) - count, count)
    group, where, doc = group[base[seg] + step], start[seg] + step, doc[seg]
    by_place = np.lexsort((where, doc, group))
    same = np.concatenate([[False], np.diff(group[by_place]) == 0])
    again = np.zeros(len(seg) + 1, bool)
    again[by_place[same]] = True
    new = np.concatenate([[True], np.diff(seg) != 0, [True]])
    opens = np.flatnonzero(again & (new | ~np.concatenate([[False], again[:-1]])))
    after = np.concatenate([again[1:], [False]]) & ~np.concatenate([new[1:], [True]])
    closes = np.flatnonzero(again & ~after)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[opens]), pa.array(where[opens]), pa.array(where[closes] + length)], ["doc_id", "start", "end"])


def repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: the bytes of every text without its repeated passages.

    A byte goes if some ``length``-byte string around it also begins earlier:
    in a document of smaller id, or further up in the same one. Strings are
    judged on the texts as they came in and may overlap. ``spans`` are the
    maximal runs taken out (start and end as byte offsets) and ``kept`` is what
    remains, as bytes, since a cut may fall inside a character. A null text
    counts as empty.

    Segments of equal content are told apart by hash alone, so a passage
    copied very often is indexed once. Where one anchor still has more than
    ``GROUP_SEGMENTS`` different segments, its windows are grouped one by one
    instead, so that they spread over the cluster.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for text in slices(batch.column(1)):
                doc, start, count, key, content = segments(text, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(names[text.first + doc]),
                     pa.array(start), pa.array(count)],
                    ["key", "content", "doc_id", "start", "n"],
                )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(segments(text, length, whole=False)[3].view(np.int64))], ["key"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; those of one key are indexed together."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(4).nbytes
            if size > INDEX_BYTES:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if whole:
                    yield later_windows(table.slice(0, whole), length)
                    held = table.slice(whole).to_batches()
                    size = sum(b.column(4).nbytes for b in held)
        if held:
            yield later_windows(pa.Table.from_batches(held), length)

    found = texts.mapInArrow(cut, "key long, content long, doc_id long, start long, n long")
    # Counting anchors apart from the segments is cheaper than writing all segments first.
    several = texts.select("text").mapInArrow(anchors, "key long").groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    found = written(found.join(several, "key", "left_semi"), "segments")

    firsts = found.groupBy("key", "content").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"))
    copies = found.join(firsts, ["key", "content"]).where("doc_id != first.doc_id or start != first.start")
    spans = copies.select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))

    groups = firsts.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    wanted = firsts.join(groups, "key").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("key", "size", "first.start", "first.n")).alias("segs"))
    fetched = written(
        texts.join(wanted, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("segs").alias("seg")).select(
            "seg.key", "doc_id", "seg.start", "seg.n",
            F.substring("text", F.col("seg.start").cast("int") + 1, F.col("seg.n").cast("int") + length - 1).alias("bytes"),
            "seg.size"),
        "segment_texts")
    indexed = fetched.where(F.col("size") <= GROUP_SEGMENTS).drop("size").repartition("key").sortWithinPartitions("key")
    spans = spans.unionAll(indexed.mapInArrow(index, "doc_id long, start long, end long"))

    step = F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("step")
    windows = fetched.where(F.col("size") > GROUP_SEGMENTS).select("doc_id", "start", "bytes", step).select(
        "doc_id", (F.col("start") + F.col("step")).alias("start"), F.substring("bytes", F.col("step") + 1, F.lit(length)).alias("bytes"))
    earliest = windows.groupBy("bytes").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = windows.join(earliest, "bytes").where("doc_id != first.doc_id or start != first.start")
    spans = spans.unionAll(later.select("doc_id", "start", (F.col("start") + length).alias("end")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                edges = np.zeros(len(data) + 2, np.int64)
                if cuts.is_valid:
                    both = cuts.values.flatten()
                    np.add.at(edges, both[0].to_numpy() + 1, 1)
                    np.add.at(edges, both[1].to_numpy() + 1, -1)
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                runs.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip([0, *turns[1::2]], [*turns[::2], len(data)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    return texts.join(by_doc, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
