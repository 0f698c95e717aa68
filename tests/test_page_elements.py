"""Elements of landed pages that look like bars but cannot be held as one (made up for the test)."""

import datetime as dt
import json

from candela.sources import klines


def test_bad_elements_are_set_aside_and_their_neighbours_stay(spark):
    def bar(time, close="1.5"):
        return [time, "1", "2", "0.5", close, "10", 0, "0", 1, "0", "0", "0"]

    payload = json.dumps([bar(1735689600000), bar(9223372036854775807), bar(12345678901234567890123), bar(1735693200000, "1e999"), bar(1735696800000)])
    now = dt.datetime(2025, 1, 2)
    schema = "page_id long, symbol string, interval string, request_start_ms long, request_limit int, landed_at timestamp, http_status int, payload string"
    pages = spark.createDataFrame([(1, "S", "1h", None, 1000, now, 200, payload)], schema)
    assert sorted(r.pos for r in klines.bad_rows(klines.page_rows(pages)).collect()) == [2, 3, 4]
    assert klines.bars_from_pages(pages).count() == 2


def test_items_keep_their_text(spark):
    payload = '[[1,"2.50",2.50,null,"a\\"b, 3.10",-1.0e5], "[1,2]", 3.0, null, [], {"a":[1]}, "", ["", " X "]]'
    wanted = [["1", "2.50", "2.50", None, 'a"b, 3.10', "-1.0e5"], None, None, None, [], None, None, ["", " X "]]
    rows = [(k, "S", "1h", dt.datetime(2025, 1, 2), p) for k, p in enumerate([payload, "[2-3]", '{"a": [1.5]}', "[[1.5]", None])]
    pages = spark.createDataFrame(rows, "page_id long, symbol string, interval string, landed_at timestamp, payload string")
    found = klines.page_rows(pages).orderBy("page_id", "pos").collect()
    assert [r.fields for r in found] == wanted and [r.pos for r in found] == list(range(1, 9))


def test_text_of_a_bar_is_no_bar(spark):
    bar = json.dumps([1735689600000, "1", "2", "0.5", "1.5", "10", 0, "0", 1, "0", "0", "0"])
    rows = [(1, "S", "1h", dt.datetime(2025, 1, 2), json.dumps([bar]))]
    pages = spark.createDataFrame(rows, "page_id long, symbol string, interval string, landed_at timestamp, payload string")
    assert klines.bars_from_pages(pages).count() == 0
    assert [r.reason for r in klines.bad_rows(klines.page_rows(pages)).collect()] == ["shape"]


def test_one_parse_serves_bars_and_bad_elements(spark):
    bar = [1735689600000, "1", "2", "0.5", "1.5", "10", 0, "0", 1, "0", "0", "0"]
    payload = json.dumps([bar, bar[:5], [*bar[:4], "none", *bar[5:]], "text"])
    rows = [(1, "S", "1h", dt.datetime(2025, 1, 2), payload), (2, "S", "7h", dt.datetime(2025, 1, 2), payload), (3, None, "1h", None, "{}")]
    pages = spark.createDataFrame(rows, "page_id long, symbol string, interval string, landed_at timestamp, payload string")
    found, elements = klines.judged_elements(klines.page_rows(pages)), klines.page_rows(pages)
    for part, want in ((found.where("reason is not null"), klines.bad_rows(elements)), (found.where("reason is null"), klines.typed_elements(elements))):
        kept = sorted(map(tuple, part.select(*want.columns).collect()))
        assert kept == sorted(map(tuple, want.collect())) and len(kept) in (2, 6)
