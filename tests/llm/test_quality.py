import re
from collections import Counter

from candela.llm.quality import quality_verdicts
from tests.llm.samples import SCHEMA, invented_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again)


def test_measures_equal_plain_counts(spark):
    rows = invented_documents()
    rows += [(9000 + k, t, "a", None, None) for k, t in enumerate([
        "a b c a b c", "x\nx\n\n\ny\nx", "<b>ç€ 𝄞</b> | # é", "a b c d\na b c d", "\n", "one two three " * 40,
    ])]
    found = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        counts = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, texts[r.doc_id]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.kept and r.base_failed)


def test_host_of_junk_is_rejected_and_small_host_is_not(spark):
    good, bad = " ".join(f"w{k}" for k in range(80)), "too short"
    rows = [(k, bad if k % 20 else good, "junk", None, None) for k in range(400)]
    rows += [(1000 + k, good, f"host{k % 10}", None, None) for k in range(400)]
    rows += [(5000, bad, "tiny", None, None), (5001, good, "tiny", None, None), (5002, good, None, None, None)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[k] for k in range(400))
    assert all(kept[1000 + k] for k in range(400)) and kept[5001] and kept[5002] and not kept[5000]


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
