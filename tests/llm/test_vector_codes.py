import math
import random

import numpy as np
import pytest

from candela.llm.vector_codes import code_text, codebooks_digest, encoded_vectors, nearest, scaled_vectors, train_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, error string"


def closest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def plainly(vectors, entries, rounds=4):
    """Codebooks and codes by comparing every part with every entry."""
    cut = {k: [v[i:i + len(v) // 4] for i in range(0, len(v), len(v) // 4)] for k, v in sorted(vectors.items())}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(4)]
    for _ in range(rounds):
        for p in range(4):
            groups = {}
            for v in cut.values():
                groups.setdefault(closest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])]
    coded = {}
    for k, v in cut.items():
        found = [closest(v[p], books[p]) for p in range(4)]
        coded[k] = ("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found))
    return books, coded


@pytest.mark.parametrize("entries", [7, 256])
def test_equals_comparing_every_entry(spark, entries):
    rng = random.Random(3)
    rows = [(k, [rng.choice([0.0, rng.gauss(0, 0.1)]) for _ in range(8)], k % 3, "x", "y") for k in range(300)]
    rows += [(500 + k, rows[k][1], None, None, None) for k in range(20)]
    good = {r[0]: [math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows}
    rows += [(900, None, 1, "", ""), (901, [0.1] * 7 + [None], 1, "", ""), (902, [0.1] * 7 + [math.nan], 1, "", ""),
             (903, [math.inf] + [0.1] * 7, 1, "", ""), (-1, [], 1, "", ""), (-2, [0.5] * 4, 1, "", ""), (904, [1e9] * 8, 1, "", "")]
    vectors = scaled_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=["label"])
    books = train_codebooks(vectors, entries=entries)
    coded = encoded_vectors(vectors, books, keep=["label"])
    expected_books, expected = plainly(good, entries)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.code, r.error) for r in coded.select("vec_id", code_text().alias("code"), "error").collect()} == expected
    assert len(codebooks_digest(books)) == 64


def test_ties_go_to_the_lower_index():
    book = np.array([[4, 0], [0, 4], [0, 4], [2, 2]])
    index, distance = nearest(np.array([[0, 4], [3, 3], [2, 0], [100, -100]]), book)
    assert index.tolist() == [1, 3, 0, 0] and distance.tolist() == [0, 2, 4, 96**2 + 100**2]


def test_no_vectors(spark):
    vectors = scaled_vectors(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA))
    assert encoded_vectors(vectors, train_codebooks(vectors)).count() == 0
