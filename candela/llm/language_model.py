"""Stupid-backoff scores of documents under an n-gram model of all the others."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import text_bytes, written
from candela.llm.words import NON_SPACE, Words, mix, runs, slices, words

BACKOFF = 0.4
# Documents whose ids fall in one stretch of this many ids are scored together.
BLOCK_IDS = 4000
# Bytes of text whose n-grams are counted at once.
SLICE = 4 << 20
# Bytes of text for each part of the count table.
PART_BYTES = 8 << 20
# N-grams are counted, and documents scored, in this many shares one after another: only one share's data is shuffled at a time.
SHARES = 3
ALL_WORDS = np.uint64(0)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, first bytes first: the nearly equal high bytes of sorted hashes then compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each row of a column that :func:`_planes` made."""
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel() for x in column]


def _grams(w: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys of the 1- to ``order``-word runs, and the positions of their first words."""
    keys = [(mix(w.hash), np.arange(len(w.hash)))]
    for n in range(2, order + 1):
        found, at = runs(w, n)
        keys.append((mix(found + np.uint64(n)), at))
    return keys


def _counts(keys: np.ndarray, order: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """Occurrences of each of the sorted distinct ``order`` among ``keys``."""
    return np.bincount(np.searchsorted(order, keys), weight, len(order)).astype(np.int64)


def backoff_scores(docs: DataFrame, order: int = 2, backoff: float = BACKOFF) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for every document.

    A word scores its count after the words before it over their count; where
    that run occurs in no other document, the shorter run's score times
    ``backoff``, down to the word's share of all words. Counts cover all
    documents but the scored one, so a text doesn't vouch for itself; a word
    found nowhere else counts as seen once. Scores are natural logarithms,
    summed and averaged over the words. Words are runs without ASCII white
    space, A-Z in lower case. A null or blank text has no words, a sum of 0
    and no mean.

    The count table lies in parts by the n-grams' hashes. Each block of
    documents sends every distinct n-gram once, however often it occurs, to
    its part, and gets back the total counts of those found more than once.
    Parts take their turns in ``SHARES``, and so do blocks when they are scored.
    """
    parts = max(8, text_bytes(docs) // PART_BYTES)
    block = F.expr(f"cast(doc_id as long) div {BLOCK_IDS}").alias("block")
    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), block)

    def ask(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The n-grams of one share of the parts."""
        step, begin, end = (1 << 64) // parts, share * parts // SHARES, (share + 1) * parts // SHARES
        low, high = np.uint64(begin * step), np.uint64(end * step - 1 if end < parts else (1 << 64) - 1)

        def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bounds = (np.arange(1, parts) * step).astype(np.uint64)
            for batch in batches:
                block_of = batch.column(2).to_numpy()
                for text in slices(batch.column(1), SLICE):
                    w = words(text, NON_SPACE, lower=True)
                    here = block_of[text.first:text.first + len(text)][w.doc]
                    chosen = [(k[some], here[at[some]]) for k, at in _grams(w, order) for some in [(k >= low) & (k <= high)]]
                    for block in np.unique(here):
                        keys = np.concatenate([k[of == block] for k, of in chosen])
                        keys, counts = np.unique(keys, return_counts=True)
                        if not share:
                            keys = np.concatenate([[ALL_WORDS], keys])
                            counts = np.concatenate([[(here == block).sum()], counts])
                        counts = counts.astype(np.uint32)
                        edges = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
                        full = np.flatnonzero(np.diff(edges))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(full), pa.array(np.full(len(full), block)),
                             pa.array([_planes(keys[edges[k]:edges[k + 1]]) for k in full], pa.binary()),
                             pa.array([_planes(counts[edges[k]:edges[k + 1]]) for k in full], pa.binary())],
                            ["part", "block", "grams", "counts"],
                        )

        return asked

    def answer(asked: pa.Table) -> pa.Table:
        keys = _numbers(asked["grams"], np.uint64)
        every = np.concatenate(keys)
        distinct = np.unique(every)
        counts = np.concatenate(_numbers(asked["counts"], np.uint32))
        total = _counts(every, distinct, counts)
        known, sums = [], []
        for some in keys:
            of = total[np.searchsorted(distinct, some)]
            known.append(_planes(some[of > 1]))
            sums.append(_planes(of[of > 1]))
        return pa.table({"block": asked["block"], "grams": pa.array(known, pa.binary()), "totals": pa.array(sums, pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.concatenate([np.zeros(0, np.uint64), *_numbers(answers["grams"], np.uint64)])
        total = np.concatenate([np.zeros(0, np.int64), *_numbers(answers["totals"], np.int64)])
        known, first = np.unique(known, return_index=True)
        total = total[first]
        n_all = total[0] if len(known) and known[0] == ALL_WORDS else 0
        sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for text in slices(texts["text"].combine_chunks()):
            w = words(text, NON_SPACE, lower=True)

            def elsewhere(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
                """Each n-gram's count outside the document it stands in, at its last word; 0 where there is none."""
                _, group, own = np.unique(mix(keys + mix(w.doc[at].astype(np.uint64))), return_inverse=True, return_counts=True)
                k = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                return np.where(known[k] == keys, total[k] - own[group], 0) if len(known) else np.zeros(len(keys), np.int64)

            size = np.diff(w.first)
            others = np.maximum(n_all - size, 1)[w.doc]
            shorter = None
            value = None
            for n, (keys, at) in enumerate(_grams(w, order)):
                count = elsewhere(keys, at)
                if n == 0:
                    value = np.log(np.maximum(count, 1) / others)
                else:
                    value[at + n] += np.log(backoff)
                    context = shorter[at + n - 1]  # the run without its last word
                    seen = (count > 0) & (context > 0)
                    value[(at + n)[seen]] = np.log(count[seen] / context[seen])
                shorter = np.zeros(len(w.hash), np.int64)
                shorter[at + n] = count
            sizes.append(size)
            sums.append(np.bincount(w.doc, value, len(text)))
        size, log_score = np.concatenate(sizes), np.concatenate(sums)
        mean = pa.array(log_score / np.maximum(size, 1), mask=size == 0)
        return pa.table({"doc_id": texts["doc_id"], "n_words": size, "log_score": log_score, "mean_log_score": mean})

    def answered(share: int) -> DataFrame:
        found = picked.mapInArrow(ask(share), "part long, block long, grams binary, counts binary")
        return written(found.groupBy("part").applyInArrow(answer, "block long, grams binary, totals binary"), "ngrams")

    answers = reduce(DataFrame.unionAll, [answered(share) for share in range(SHARES)])

    def scored(share: int) -> DataFrame:
        mine = F.pmod(F.coalesce("block", F.lit(0)), F.lit(SHARES)) == share
        texts, known = picked.where(mine).groupBy("block"), answers.where(mine).groupBy("block")
        return written(texts.cogroup(known).applyInArrow(score, "doc_id long, n_words long, log_score double, mean_log_score double"), "scores")

    return reduce(DataFrame.unionAll, [scored(share) for share in range(SHARES)])
