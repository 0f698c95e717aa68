import math
import re
from collections import Counter

import pytest

from candela.llm import language_model
from candela.llm.language_model import backoff_scores
from candela.llm.jobs import document_model_scores
from candela.llm.tables import written
from tests.llm.samples import SCHEMA, invented_documents


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_counting(spark, order):
    rows = [(r[0] * 150, *r[1:]) for r in invented_documents(n=40)]  # ids of several blocks
    texts = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows}
    grams = lambda words: Counter(tuple(words[k:k + n]) for n in range(1, order + 1) for k in range(len(words) - n + 1))
    every, n_all = sum(map(grams, texts.values()), Counter()), sum(map(len, texts.values()))
    found = backoff_scores(spark.createDataFrame(rows, SCHEMA).repartition(3), order).collect()
    assert len(found) == len(rows)
    for r in found:
        words, total = texts[r.doc_id], 0.0
        own = grams(words)
        count = lambda gram: every[gram] - own[gram]
        for k in range(len(words)):
            penalty = 0.0
            for n in range(min(order, k + 1), 0, -1):
                gram = tuple(words[k - n + 1:k + 1])
                if n == 1:
                    total += penalty + math.log(max(count(gram), 1) / max(n_all - len(words), 1))
                elif count(gram):
                    total += penalty + math.log(count(gram) / count(gram[:-1]))
                    break
                penalty += math.log(0.4)
        assert r.n_words == len(words) and r.log_score == pytest.approx(total)
        assert (r.mean_log_score is None) == (not words)


def test_scores_do_not_depend_on_ids(spark):
    texts = [r[1] for r in invented_documents(n=40)]
    scored = lambda ids: {r.doc_id: (r.n_words, r.log_score) for r in backoff_scores(
        spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), 3).collect()}
    small, large = range(len(texts)), [(k * 0x9E3779B97F4A7C15) % (1 << 63) - (k % 3 == 0) * (1 << 62) for k in range(len(texts))]
    few, many = scored(small), scored(large)
    assert [many[k] for k in large] == [(few[k][0], pytest.approx(few[k][1])) for k in small]


def test_known_pairs_in_a_new_order_score_less(spark, tmp_path):
    texts = ["a b x", "a b x", "c b d", "c b d", "a b x", "a b d"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.log_score for r in document_model_scores(spark, str(tmp_path)).collect()}
    assert found[5] < found[4] - 0.5


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ngrams_are_sent_in_shares(spark, monkeypatch):
    """Shares together hold every n-gram's answer once, and none of them holds most."""
    tables = []

    def noted(df, job):
        tables.append((job, written(df, job)))
        return tables[-1][1]

    monkeypatch.setattr(language_model, "written", noted)
    rows = [(r[0] * 150, *r[1:]) for r in invented_documents(n=40)]
    backoff_scores(spark.createDataFrame(rows, SCHEMA), 2).count()
    sizes = [sum(len(r.grams) for r in t.collect()) for job, t in tables if job == "ngrams"]
    assert len(sizes) > 1 and 0 < max(sizes) < 0.7 * sum(sizes)
