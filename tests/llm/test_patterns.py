import random
import re

import pytest
from pyspark.sql import functions as F

from candela.llm.patterns import benchmark_overlap, matched_words
from tests.llm.samples import SCHEMA, invented_documents


def split(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items, window):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [300, 1 << 20])
def test_equals_comparing_everywhere(spark, pass_bytes):
    rng = random.Random(2)
    rows = [r for r in invented_documents(n=40) if len(r[1] or "") < 5000]
    items = [(k, " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 9, 10, 14, 30])))) for k in range(12)]
    items += [(20, "w1"), (21, "w2, W3"), (22, ""), (23, None), (24, "a b a b a b a b a b a b"), (3, "w5 w6"), (25, items[0][1])]
    for k, (_, item) in enumerate(items):
        words = f"x1 x2 x3 {item} x4 {item}".upper().split()
        rows.append((5000 + k, "-".join(words), None, None, None))
        del words[6:7]
        rows.append((6000 + k, "; ".join(words), None, None, None))
    rows.append((7000, "a b " * 30, None, None, None))
    found = benchmark_overlap(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*items, (None, "w7")], "item_id long, text string"), 10, pass_bytes
    ).withColumn("n_hit", matched_words()).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_hit, list(r["items"])) == brute_force(texts[r.doc_id], items, 10), texts[r.doc_id]


def test_empty_tables(spark):
    docs = spark.createDataFrame(invented_documents(n=5), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(docs, none).where(F.size("spans") > 0).collect() == []
    assert benchmark_overlap(docs.limit(0), none).collect() == []
