import itertools
import re

import pytest

from candela.llm.components import components
from candela.llm.minhash import near_duplicates
from tests.llm.samples import SCHEMA, invented_documents


def brute_force(rows, n, percent):
    sets, root = {}, {}
    for doc_id, text, *_ in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        root[doc_id] = doc_id

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


@pytest.mark.parametrize("n", [4, 5])
def test_groups_equal_all_pairs(spark, n):
    rows = invented_documents(n)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, n, 80)
    assert len(found) == len(rows)


def test_chain_of_edits_is_one_group(spark):
    """Neighbours in the chain are similar, its two ends are not."""
    words = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(12):
        rows.append((100 - k, " ".join(words), None, None, None))
        words[k * 15] = "edited"
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {89}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (5, 3), (3, 5)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 160)}, 3: 3, 5: 3}
