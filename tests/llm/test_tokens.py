import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from candela.llm.encoding import Encoder
from candela.llm.packing import best_cuts, packed_sequences
from candela.llm.tokenfiles import read_token_files, write_token_files
from candela.llm.words import slices
from tests.llm.samples import SCHEMA, invented_documents

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_ids(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    rng = random.Random(3)
    parts = ["a", "The", "été", "don't", "7", "2024", ".", "...", "?", ",", "Go", " ", " ", " ", "  ", "\n", "\t", "\r\n", " ", " ",
             "　", "́", "中文", "𝄞", "Σ", "ας", "\x1f", "\x7f", "\x85", "<|endoftext|>", "#"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    encoder, found = Encoder(tokenizer_file(name), 2), []
    for text in slices(pa.array(texts), 5_000):
        ids, ends = encoder.encode(text)
        found += [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    assert found == whole_text_ids(name, texts)


def test_files_give_back_every_document(spark, tmp_path):
    rows = invented_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    write_token_files(docs, tokenizer_file(FILES[0]), str(tmp_path / "out"))
    found = sorted(read_token_files(spark, str(tmp_path / "out")).collect())
    rows.sort()
    expected, start = whole_text_ids(FILES[0], [r[1] for r in rows]), 0
    assert [r.doc_id for r in found] == [r[0] for r in rows]
    for r, ids in zip(found, expected):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    write_token_files(docs, tokenizer_file(FILES[0]), str(tmp_path / "out"))
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []
    assert packed_sequences(docs, tokenizer_file(FILES[1])).collect() == []


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_id_is_packed_once(spark, capacity):
    rows = sorted(invented_documents())
    found = packed_sequences(spark.createDataFrame(rows, SCHEMA).coalesce(2), tokenizer_file(FILES[1]), capacity).collect()
    expected = dict(zip([r[0] for r in rows], whole_text_ids(FILES[1], [r[1] for r in rows])))
    by_doc, by_sequence = {}, {}
    for r in found:
        ids = np.array(expected[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.length > 0 and r.doc_tokens == len(expected[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids.tobytes())
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(by_doc) == set(expected) and set(by_sequence) == set(range(len(by_sequence)))
    for spans, total in [*((s, len(expected[d])) for d, s in by_doc.items()), *((s, None) for s in by_sequence.values())]:
        end = 0
        for begin, length in sorted(spans):
            assert begin == end
            end += length
        assert end == total if total else end <= capacity
    lengths = [sum(n for _, n in s) for s in by_sequence.values()]
    padding = sum(capacity - n for n in lengths if n & (n - 1))
    assert padding <= 0.1 * sum(lengths)


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.randrange(4, 12)
        places = np.cumsum([0, *(rng.randrange(1, 5) for _ in range(9))])
        cost = np.array([0, *(rng.randrange(6) for _ in range(8)), 0])
        best = [0] + [None] * 9
        for j in range(1, 10):
            best[j] = min(best[i] + capacity - (places[j] - places[i]) + cost[j]
                          for i in range(j) if places[j] - places[i] <= capacity)
        cuts = best_cuts(places, cost, capacity)
        paid = sum(capacity - (places[j] - places[i]) + cost[j] for i, j in zip(cuts, cuts[1:]))
        assert (cuts[0], cuts[-1]) == (0, 9) and paid == best[9]
        assert all(places[j] - places[i] <= capacity for i, j in zip(cuts, cuts[1:]))
