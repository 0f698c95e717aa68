"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A signature needs only two permutations. The first places a document's
shingles on a ring; the second is a table of values around the ring, and
coordinate ``k`` of the signature is the least value found ``k`` places after
the shingles. All coordinates of one shingle are thus one contiguous stretch
of the table, read at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.llm.tables import written
from candela.llm.words import NON_SPACE, Words, mix, runs, slices, words

RING = 1 << 20
BANDS, ROWS = 36, 6
SKETCH_BITS = 1024  # coordinates of a signature; one bit of each is kept to compare documents by


def distinct_shingles(w: Words, n: int) -> list[np.ndarray]:
    """Each document's sorted distinct hashes of ``n`` consecutive words; of all its words if it has fewer."""
    found, at = runs(w, n)
    bounds = np.searchsorted(at, w.first)
    sets = [np.unique(found[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]
    for k, size in enumerate(np.diff(w.first)):
        if 0 < size < n:
            whole = w.hash[w.first[k]:w.first[k + 1]] * np.arange(3, 3 + 2 * size, 2, dtype=np.uint64)
            sets[k] = mix(np.atleast_1d(whole.sum(dtype=np.uint64)))
    return sets


def _ring(width: int) -> np.ndarray:
    values = np.random.default_rng(7).permutation(RING).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:width]]), width)


def signature(shingles: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """The least ring value ``k`` places after any of the shingles, for every ``k``."""
    places = (mix(shingles) % np.uint64(RING)).astype(np.int64)
    least = np.full(ring.shape[1], RING, np.int32)
    for lo in range(0, len(places), 256):
        np.minimum(least, ring[places[lo:lo + 256]].min(axis=0), out=least)
    return least


def shingle_signatures(docs: DataFrame, shingle_words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, n_shingles, key_a, key_b, bands, sketch)``; equal keys mean equal shingle sets.

    ``bands`` holds one hash for each band of the signature, ``sketch`` one bit
    of every coordinate. Both are empty for a document without words.
    """
    schema = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, sketch array<long>"

    def longs(rows: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = _ring(SKETCH_BITS)
        weights = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)
        none = np.zeros(0, np.int64)
        for batch in batches:
            sizes, keys, hashes, sketches = [], [], [], []
            for text in slices(batch.column(1)):
                for s in distinct_shingles(words(text, NON_SPACE, lower=True), shingle_words):
                    sizes.append(len(s))
                    keys.append((mix(s).sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)))
                    least = signature(s, ring) if len(s) else None
                    if least is None:
                        hashes.append(none)
                        sketches.append(none)
                    else:
                        banded = least[:bands * rows].astype(np.uint64).reshape(bands, rows) * weights
                        hashes.append(mix(banded.sum(axis=1) + weights[:, 0]).view(np.int64))
                        sketches.append(np.packbits((least & 1).astype(np.uint8)).view(np.int64))
            both = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
                 longs(hashes), longs(sketches)],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, schema
    )


def may_be_similar(percent: int) -> Column:
    """Whether rows with sizes ``n, m`` and sketches ``s, t`` can reach ``percent`` similarity.

    Sizes bound the similarity exactly. Sketch bits of a pair at the threshold
    differ with a known probability; the limit lies 4.5 standard deviations
    above their expected number, which fewer than 4 such pairs in a million
    exceed.
    """
    apart = (1 - percent / 100) / 2
    limit = SKETCH_BITS * apart + 4.5 * (SKETCH_BITS * apart * (1 - apart)) ** 0.5
    differing = sum((F.bit_count(F.col("s")[k].bitwiseXOR(F.col("t")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (differing <= limit)


def similar_pairs(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full shingle sets reach ``percent`` Jaccard similarity.

    Only the texts that occur in a pair are read into sets again.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in slices(batch.column(1)):
                found = distinct_shingles(words(text, NON_SPACE, lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(text.first, len(text)), pa.array([s.tobytes() for s in found], pa.binary())],
                    ["id", "shingles"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Once written, few enough ids are seen to be so, and are sent to the texts instead of these to them.
    named = written(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct(), "named")
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held = written(held.join(named, "doc_id", "left_semi").mapInArrow(sets, "id long, shingles binary"), "shingles")
    return (
        pairs.join(held.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(held.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked when their sets of distinct ``shingle_words``-word
    shingles reach ``percent`` Jaccard similarity; ``component_id`` is the
    smallest document id reachable over links and ``kept`` marks that
    document. Words are runs without ASCII white space, with A-Z lower-cased.
    A text of fewer words counts as one shingle; a null or blank one has none
    and is linked with nothing. Ids must be unique; other columns are ignored.

    Equal sets are one class and only its smallest id goes on. Two rounds of
    candidates follow, so that a large group of near copies never turns into
    all its pairs: first each document meets the smallest one it shares a band
    with; then, within bands, only documents of still separate components meet.
    Sketches rule out most pairs before their full sets are compared.
    """
    signed = written(shingle_signatures(docs, shingle_words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    members = signed.select("doc_id", "n_shingles", "key_a", "key_b").join(
        classes, ["key_a", "key_b", "n_shingles"], "left"
    ).select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep"))
    reps = signed.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands", F.col("sketch").alias("s")
    )
    banded = reps.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    banded = written(banded.join(shared.select("band", "hub"), "band"), "bands")

    hubs = reps.select(F.col("id").alias("hub"), F.col("n").alias("m"), F.col("s").alias("t"))
    near = may_be_similar(percent)
    stars = banded.where("id > hub").select("id", "hub").distinct().join(reps.drop("bands"), "id").join(hubs, "hub")
    stars = stars.where(near).groupBy("id").agg(F.min("hub").alias("a")).select("a", F.col("id").alias("b"))
    links = written(similar_pairs(docs, stars, shingle_words, percent), "pairs")

    placed = banded.join(components(links), "id", "left").select("band", "id", F.coalesce("component", "id").alias("c"))
    mixed = placed.groupBy("band").agg(F.min("c").alias("least"), F.max("c").alias("most")).where("least < most")
    placed = written(placed.join(mixed.select("band"), "band", "left_semi").join(reps, "id"), "bands")
    other = placed.select(
        "band", F.col("id").alias("b"), F.col("c").alias("d"), F.col("n").alias("m"), F.col("s").alias("t"),
        F.col("bands").alias("others"),
    )
    first_shared = F.array_intersect("bands", "others")[0] == F.col("left.band")
    rest = placed.alias("left").join(other.alias("right"), (F.col("left.band") == F.col("right.band")) & (
        F.col("c") < F.col("d")) & near & first_shared)
    rest = written(rest.select(F.col("id").alias("a"), "b"), "pairs")
    links = links.unionAll(similar_pairs(docs, rest, shingle_words, percent))

    final = components(links).select(F.col("id").alias("rep"), "component")
    component = F.coalesce("component", "rep")
    return members.join(final, "rep", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
