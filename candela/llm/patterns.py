"""Benchmark passages in documents, found by Wu-Manber search over words.

Wu-Manber searches many patterns at once. A table says, for the last few words
read, how far the search may jump because no pattern holds them any further
right; only where it says "not at all" are the patterns that end in those
words compared. Here every word is one symbol (its hash), and many stretches
of text advance side by side as one numpy vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.words import ALPHANUMERIC, Words, mix, slices, words

TABLE = 1 << 18
LANE = 1024
PASS_BYTES = 8 << 20


class Patterns:
    """Search tables for all patterns of one length: windows of ``length`` words starting at ``starts``."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, item: np.ndarray, length: int):
        self.text, self.length = text, length
        self.block = min(3, length)
        ends = starts + length - 1
        suffix = self.blocks(text)[ends]
        order = np.argsort(suffix, kind="stable")
        self.starts, self.item, self.suffix = starts[order], item[order], suffix[order]
        farthest = length - self.block + 1
        self.shift = np.full(TABLE, farthest, np.int32)
        codes = self.blocks(text)
        for back in range(farthest):
            np.minimum.at(self.shift, (codes[ends - back] % np.uint64(TABLE)).astype(np.int64), back)

    def blocks(self, text: np.ndarray) -> np.ndarray:
        """A hash of the last ``block`` words up to every word."""
        codes = text.copy()
        for k in range(1, self.block):
            codes[k:] = mix(codes[k:]) + text[:-k] * np.uint64(2 * k + 1)
        return codes

    def find(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences inside one document, and the items they belong to."""
        text, last = w.hash, self.length - 1
        none = np.zeros(0, np.int64)
        if len(text) <= last:
            return none, none
        codes = self.blocks(text)
        jump = self.shift[(codes % np.uint64(TABLE)).astype(np.int64)]
        at = np.arange(last, len(text), LANE)
        stop = np.minimum(at + LANE, len(text))
        stops = []
        while len(at):
            step = jump[at]
            stops.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(stops)
        end = end[w.doc[end] == w.doc[end - last]]
        lo, hi = np.searchsorted(self.suffix, codes[end], "left"), np.searchsorted(self.suffix, codes[end], "right")
        found, items = [none], [none]
        while len(end := end[lo < hi]):  # the next pattern of every place's bucket
            lo, hi = lo[lo < hi], hi[lo < hi]
            begin, pattern = end - last, self.starts[lo]
            same = np.ones(len(end), bool)
            for k in range(self.length):
                same &= text[begin + k] == self.text[pattern + k]
            found.append(begin[same])
            items.append(self.item[lo[same]])
            lo = lo + 1
        return np.concatenate(found), np.concatenate(items)


def pattern_tables(texts: list[str], window: int) -> list[Patterns]:
    """Tables for every ``window``-word window of the items, and for whole items of fewer words."""
    parts, starts, item, length, at = [np.zeros(0, np.uint64)], [], [], [], 0
    for text in slices(pa.array(texts, pa.string())):
        w = words(text, ALPHANUMERIC, lower=True)
        parts.append(w.hash)
        for k, (lo, hi) in enumerate(zip(w.first[:-1], w.first[1:])):
            n = max(1, hi - lo - window + 1) if hi > lo else 0
            starts.append(np.arange(lo, lo + n) + at)
            item.append(np.full(n, text.first + k))
            length.append(np.full(n, min(window, hi - lo)))
        at += len(w.hash)
    if not starts:
        return []
    stream, starts, item, length = np.concatenate(parts), *map(np.concatenate, (starts, item, length))
    return [Patterns(stream, starts[length == n], item[length == n], int(n)) for n in np.unique(length)]


def _search(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(sorted(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables([text for _, text in shipped.value], window)
        names = np.array([name for name, _ in shipped.value], object)
        for batch in batches:
            sizes, spans, hits = [], [], []
            for text in slices(batch.column(1)):
                w = words(text, ALPHANUMERIC, lower=True)
                edges = np.zeros(len(w.hash) + 1, np.int64)
                pairs = [np.zeros(0, np.int64)]
                for t in tables:
                    begin, item = t.find(w)
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + t.length, -1)
                    pairs.append(np.unique(w.doc[begin] * len(names) + item))
                inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
                opens = np.flatnonzero(inside[1:] & ~inside[:-1])
                closes = np.flatnonzero(inside[:-1] & ~inside[1:])
                found = [[] for _ in range(len(text))]
                for lo, hi in zip(opens, closes):
                    while lo < hi:  # a run may go on into the next document
                        d = w.doc[lo]
                        to = min(hi, w.first[d + 1])
                        found[d].append({"first": int(lo - w.first[d]), "last": int(to - 1 - w.first[d])})
                        lo = to
                seen = [[] for _ in range(len(text))]
                for pair in np.unique(np.concatenate(pairs)):
                    seen[pair // len(names)].append(names[pair % len(names)])
                sizes.append(np.diff(w.first))
                spans += found
                hits += [sorted(set(s)) for s in seen]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                 pa.array(hits, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, n_words long, spans array<struct<first: long, last: long>>, items array<string>"
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``(doc_id, n_words, spans, items)``: where documents repeat benchmark items, and which.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item matches through any ``window`` consecutive words of
    it, or through all of its words if it has fewer. ``spans`` are the runs of
    matched words (positions from 0, both ends included) and ``items`` the
    matched items' ids as sorted strings. Null and blank texts match nothing;
    items without an id are ignored; rows of one id count as one item.

    The benchmark goes to the tasks in passes of at most about ``pass_bytes``
    of text, so a benchmark of any size fits; each pass reads the documents
    once, and usually there is one.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        one = _search(docs, [(r.item_id, r.text) for r in part.toLocalIterator()], window)
        found = one if found is None else found.unionAll(one)
    if passes == 1:
        return found
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def matched_words(spans: str = "spans") -> Column:
    """How many words the spans cover, each once."""
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    return F.size(F.array_distinct(covered)).cast("long")
