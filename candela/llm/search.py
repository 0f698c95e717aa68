"""Ranked word search over all documents, one query term at a time.

Documents are indexed in blocks: for every query term the documents that hold
it, and how often. A block is searched term by term, rarest first, with one
running score (accumulator) per document. Once all terms still to come could
not lift a document without a score to the k-th best place, no accumulators
are added; the later, longer lists only update those that exist. The scores
returned are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.tables import written
from candela.llm.words import ALPHANUMERIC, slices, words

PASS_BYTES = 8 << 20
BLOCK_DOCUMENTS = 8192
BLOCK_POSTINGS = 2 << 20
LENGTH_PERCENT = 75  # how far a document's length counts against it

BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<int>, counts array<long>, places array<int>, times array<int>"
)


@dataclass
class Queries:
    """Queries as positions in a sorted list of term hashes."""

    ids: list[str]
    vocabulary: np.ndarray  # uint64, sorted
    terms: list[np.ndarray]  # each query's distinct terms
    repeats: list[np.ndarray]  # and how often it has them


def parsed_queries(rows: list[tuple[str, str]]) -> Queries:
    """Rows of one id are one query with the terms of all of them."""
    found: dict[str, list[np.ndarray]] = {}
    for text in slices(pa.array([t for _, t in rows], pa.string())):
        w = words(text, ALPHANUMERIC, lower=True)
        for k, (lo, hi) in enumerate(zip(w.first[:-1], w.first[1:])):
            found.setdefault(rows[text.first + k][0], []).append(w.hash[lo:hi])
    hashes = {name: np.concatenate(parts) for name, parts in found.items()}
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes.values()]))
    counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes.values()]
    return Queries(list(hashes), vocabulary, [c[0] for c in counted], [c[1] for c in counted])


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of documents with a posting list for each term of ``vocabulary`` that they hold."""

    def block(parts: list[tuple]) -> pa.RecordBatch:
        names, lengths = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        before = np.cumsum([0] + [len(p[0]) for p in parts[:-1]])
        term = np.concatenate([p[2] for p in parts])
        place = np.concatenate([p[3] + b for p, b in zip(parts, before)])
        order = np.argsort(term, kind="stable")  # places stay ascending in each list
        held, size = np.unique(term, return_counts=True)
        times = np.concatenate([p[4] for p in parts])[order]
        columns = [names, lengths, held.astype(np.int32), size, place[order].astype(np.int32), times.astype(np.int32)]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns],
            ["doc_ids", "lengths", "terms", "counts", "places", "times"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, documents, postings = [], 0, 0
        for batch in batches:
            names = batch.column(0).to_numpy()
            for text in slices(batch.column(1)):
                w = words(text, ALPHANUMERIC, lower=True)
                term = np.minimum(np.searchsorted(vocabulary, w.hash), max(len(vocabulary) - 1, 0))
                asked = np.flatnonzero(vocabulary[term] == w.hash) if len(vocabulary) else np.zeros(0, np.int64)
                pair, times = np.unique(w.doc[asked] * len(vocabulary) + term[asked], return_counts=True)
                place, term = np.divmod(pair, max(len(vocabulary), 1))
                parts.append((names[text.first:text.first + len(text)], np.diff(w.first), term, place, times))
                documents, postings = documents + len(text), postings + len(pair)
                if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield block(parts)
                    parts, documents, postings = [], 0, 0
        if parts:
            yield block(parts)

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return picked.mapInArrow(build, BLOCK_SCHEMA)


def best_of_block(
    lists: dict[int, tuple[np.ndarray, np.ndarray]], n_docs: int, terms: np.ndarray, weights: np.ndarray, k: int, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of all documents of a block that may be among the best ``k``.

    ``lists`` holds a term's document places, ascending, and what one unit of
    weight adds to each. ``terms`` come rarest first. ``floor`` is the k-th best
    score of earlier blocks: lower scores need not be found.
    """
    held = [(*lists[t], w) for t, w in zip(terms.tolist(), weights.tolist()) if t in lists and w > 0]
    bounds = np.array([int(gain.max()) * w for _, gain, w in held], np.int64)
    coming = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    scores = np.zeros(n_docs, np.int64)
    done = 0
    while done < len(held):
        least = max(floor, int(np.partition(scores, -k)[-k]) if n_docs >= k else 0)
        if coming[done] < least:
            break
        places, gain, w = held[done]
        scores[places] += w * gain
        done += 1
    found = np.flatnonzero(scores)
    for places, gain, w in held[done:]:
        if not len(found):
            break
        at = np.minimum(np.searchsorted(places, found), len(places) - 1)
        has = places[at] == found
        scores[found[has]] += w * gain[at[has]]
    return found, scores[found]


def _search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best ``k`` documents of every task for every query."""
    n, total = index.select(
        F.sum(F.size(F.filter("lengths", lambda x: x > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
    ).first()
    n, total = int(n or 0), int(total or 0)
    frequency = np.zeros(len(queries.vocabulary), np.int64)
    for r in index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts")).collect():
        frequency[r[0]] = r[1]
    weight = np.floor(1000 * np.log((2 * n + 2) / (2 * frequency + 1))).astype(np.int64)
    asked = []
    for terms, repeats in zip(queries.terms, queries.repeats):
        order = np.argsort(frequency[terms], kind="stable")
        asked.append((terms[order], (weight[terms] * repeats)[order]))
    names = queries.ids

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, lengths, held, size, places, times = (batch.column(c)[row].values.to_numpy() for c in range(6))
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n // max(total, 1)
                times = times.astype(np.int64)
                gain = 1_000_000_000 * times // (1000 * times + 8 * norm[places])
                ends = np.cumsum(size)
                lists = {t: (places[e - s:e], gain[e - s:e]) for t, s, e in zip(held.tolist(), size.tolist(), ends.tolist())}
                for q, (terms, weights) in enumerate(asked):
                    ids, scores = best[q]
                    floor = int(scores[-1]) if len(scores) == k else 0
                    at, new = best_of_block(lists, len(doc_ids), terms, weights, k, floor)
                    at, new = at[new >= floor], new[new >= floor]
                    if len(at):
                        ids, scores = np.concatenate([ids, doc_ids[at]]), np.concatenate([scores, new])
                        top = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[top], scores[top]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[q] for q in query], pa.string()),
             *(pa.array(np.concatenate([np.zeros(0, np.int64), *(b[k] for b in best)])) for k in (0, 1))],
            ["item_id", "doc_id", "score"],
        )

    return index.mapInArrow(search, "item_id string, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for the text of every query row.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, where
    ``df`` of the ``N`` documents with terms hold it; more occurrences add less
    and less, and long documents need more of them. Repeated query terms count
    again. Equal scores are ordered by ``doc_id``; documents without any of the
    terms are not listed, nor are queries without a match. Null texts have no
    terms, queries without an id are ignored, equal query rows count once, and
    other rows of one id are one query.

    Queries go to the tasks in passes of at most about ``pass_bytes`` of text;
    usually there is one.
    """
    kind = queries.schema["item_id"].dataType
    items = queries.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")
    ).distinct()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes) or 1
    found = None
    for p in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p) if passes > 1 else items
        asked = parsed_queries(sorted((r.item_id, r.text) for r in part.toLocalIterator()))
        one = _search(written(_index(docs, asked.vocabulary), "search_blocks"), asked, k)
        found = one if found is None else found.unionAll(one)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
