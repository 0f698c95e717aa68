import random

import numpy as np
import pytest

from candela.llm import repeats
from candela.llm.repeats import common_windows, repeated_passages
from tests.llm.samples import SCHEMA


def invented_passages():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randrange(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(40) for _ in range(4)]
    rows = []
    for k in range(50):
        parts = [text(rng.choice([0, 3, 30]))]
        for _ in range(rng.randrange(3)):
            cut = rng.randrange(60)
            parts += [rng.choice(shared)[cut:cut + rng.choice([98, 99, 101, 150])], text(rng.choice([0, 5]))]
        rows.append((1000 - 7 * k, "".join(parts), None, None, None))
    rows += [(2000, "ab" * 300, None, None, None), (2001, "a" * 99, None, None, None), (2002, "a" * 250, None, None, None)]
    rows += [(2003, rows[3][1], None, None, None), (2004, None, None, None, None), (2005, "", None, None, None)]
    return rows


def brute_force(rows, length):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            window = data[k:k + length]
            if window in seen:
                gone[k:k + length] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]]))).reshape(-1, 2).tolist()
        result[doc_id] = (len(data), edges, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return result


@pytest.mark.parametrize("group", [20_000, 2])
def test_equals_looking_up_every_window(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", group)
    rows = invented_passages()
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in found} == brute_force(rows, 100)


def test_rows_part_where_prefixes_end():
    data = np.frombuffer(b"banana bandana cabana\xff", np.uint8)
    order, apart = common_windows(data, 3)
    start = lambda k: bytes(np.concatenate([data, data])[k:k + 3])
    assert [start(a) != start(b) for a, b in zip(order[1:], order)] == apart[1:].tolist()


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_share_their_first_bytes(monkeypatch):
    """Places are in one run just if the same bytes begin there, however many steps look at all rows."""
    import numpy as np

    from candela.llm import repeats

    rng = np.random.default_rng(5)
    for _ in range(150):
        n, letters, length = rng.integers(1, 300), rng.integers(1, 5), int(rng.integers(1, 30))
        monkeypatch.setattr(repeats, "EARLY_STEPS", int(rng.integers(1, 15)))
        data = rng.integers(97, 97 + letters, n).astype(np.uint8)
        data = np.append(np.where(rng.random(n) < 0.01, repeats.SEPARATOR, data).astype(np.uint8), np.uint8(repeats.SEPARATOR))
        order, apart = repeats.common_windows(data, length)
        run = np.empty(len(order), int)
        run[order] = np.cumsum(apart)
        text = data.tobytes()
        windows = [(text[k:k + length], run[k]) for k in range(len(text) - length + 1) if repeats.SEPARATOR not in text[k:k + length]]
        assert len(set(windows)) == len({w for w, _ in windows}) == len({r for _, r in windows})
