import math
import random
import re
from collections import Counter

import pytest

from candela.llm import search
from tests.llm.samples import SCHEMA, invented_documents


def terms(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(docs, queries, k=10):
    held = {doc: Counter(terms(text)) for doc, text in docs}
    size = {doc: sum(c.values()) for doc, c in held.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    df = Counter(t for c in held.values() for t in c)
    rows = set()
    for item, text in queries:
        scores = Counter()
        for t in terms(text):
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            for doc, c in held.items():
                if c[t]:
                    scores[doc] += w * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * size[doc] * n // total)))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        rows |= {(item, r, doc, -s) for r, (s, doc) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("block,pass_bytes", [(8192, 1 << 20), (7, 200)])
def test_equals_scoring_every_document(spark, monkeypatch, block, pass_bytes):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block)
    rng = random.Random(4)
    rows = invented_documents(n=150)
    queries = [(k, " ".join(f"W{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 12, 40])))) for k in range(20)]
    queries += [(50, "Été w7, w7 w7"), (51, "one"), (52, "nowhere"), (53, ""), (54, None), (None, "w1")]
    found = search.ranked_documents(
        spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(queries + queries[:2], "item_id long, text string"),
        pass_bytes=pass_bytes,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_force([r[:2] for r in rows], [q for q in queries if q[0] is not None])
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_equal_scores_follow_ids(spark):
    docs = spark.createDataFrame([(k, "same words here") for k in range(30, 0, -1)] + [(99, "others")] * 40, "doc_id long, text string")
    queries = spark.createDataFrame([("q", "words")], "item_id string, text string")
    assert [r.doc_id for r in search.ranked_documents(docs, queries, k=5).orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_documents(docs, queries).count() == 0
    assert search.ranked_documents(spark.createDataFrame([(1, "a")], docs.schema), queries.limit(0)).count() == 0


def test_few_accumulators_are_enough():
    """Once rare terms have filled the best places, the long list of a common term adds no documents."""
    import numpy as np

    lists = {0: (np.arange(5), np.full(5, 900)), 1: (np.arange(1000), np.full(1000, 900))}
    found, scores = search.best_of_block(lists, 1000, np.array([0, 1]), np.array([5000, 10]), 5, 0)
    assert found.tolist() == [0, 1, 2, 3, 4] and set(scores.tolist()) == {900 * 5010}
