import pytest

from tests.llm.samples import invented_documents


def test_every_stage_takes_effect_and_the_odd_rows_pass(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(r[0], r[1], "en", r[2], len(r[1] or "")) for r in invented_documents(n=80)]
    # Words of letters alone: lines that differ in digits only count as repeated.
    letters = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    leak = " ".join(f"secret{letters(k)}" for k in range(20))
    filler = lambda k: " ".join(f"{letters(k)}x{letters(7 * k * j + j)}" for j in range(100))
    rows += [(9000, f"{filler(1)} {leak}", "en", "a", 1), (9001, filler(2), "en", "a", 1), (9002, f"{filler(2)} end", "en", "a", 1)]
    rows += [(9003, f"{filler(3)}\nsome long line that repeats here", "en", "a", 1), (9004, f"{filler(4)}\nSome long line that repeats here!", "en", "a", 1)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [docs]
    for _, stage in pipeline.STAGES:
        kept.append(stage(spark, kept[-1], str(tmp_path)))
    ids = [{r.doc_id for r in k.select("doc_id").collect()} for k in kept]
    assert all(k.columns == docs.columns for k in kept[:-1])
    assert ids[0] > ids[1] >= ids[2] >= ids[3] > ids[4] == ids[5]
    assert {9000, 9001, 9003, 9004} <= ids[3] and 9000 not in ids[4]
    assert {r.text for r in kept[2].where("doc_id = 9004").collect()} == {filler(4)}
