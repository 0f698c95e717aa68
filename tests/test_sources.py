"""Landed pages and trade ticks on small made-up inputs, including malformed ones."""

import datetime as dt

from candela.sources import klines

PAGE_SCHEMA = "page_id bigint, symbol string, interval string, landed_at timestamp, http_status int, payload string"
GOOD = '[[1672531200000,"100.0","102.5","99.0","101.0","12.5",1672534799999,"1260.0",42,"6.0","605.0","0"]]'
T0 = dt.datetime(2024, 1, 1)


def _pages(spark, payloads):
    rows = [(i + 1, "AXMUSDQ", "1h", T0 + dt.timedelta(minutes=i), 200, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_pages_to_bars_rejects_and_bad_rows(spark):
    # Made-up responses: one good page, an empty page, two error objects, a bad value and a repeat landing.
    payloads = [
        GOOD,
        "[]",
        '{"code":-1121,"msg":"Invalid symbol."}',
        '{"code":-1}',
        GOOD.replace('"101.0"', '"x"'),
        GOOD,
        '[[1672531200000,"1"',
        '[[1672534800000,"1","2","0.5","1.5"]]',
    ]
    pages = _pages(spark, payloads)
    bars = klines.bars_from_pages(pages).collect()
    assert len(bars) == 1
    b = bars[0]
    assert b["open_time"] == dt.datetime(2023, 1, 1, 0, 0) or b["open_time"].isoformat().startswith("2023-01-01")
    assert (b["open"], b["high"], b["low"], b["close"], b["volume"]) == (100.0, 102.5, 99.0, 101.0, 12.5)
    rej = {r["page_id"]: (r["reason"], r["message"]) for r in klines.rejects(pages).collect()}
    assert rej == {3: ("error_object", "Invalid symbol."), 4: ("error_object", "Unknown error"), 7: ("unparsable", None)}
    bad = {r["page_id"]: r["reason"] for r in klines.bad_rows(klines.page_rows(pages)).collect()}
    assert bad == {5: "value", 8: "shape"}


def test_latest_landing_wins(spark):
    revised = GOOD.replace('"101.0"', '"101.5"')
    pages = _pages(spark, [GOOD, revised])
    bars = klines.bars_from_pages(pages).collect()
    assert [r["close"] for r in bars] == [101.5]
    rev = klines.revisions(pages).collect()
    assert len(rev) == 1 and rev[0]["first_close"] == 101.0 and rev[0]["final_close"] == 101.5


TICK_SCHEMA = (
    "trade_id bigint, symbol string, price double, qty double, quote_qty double, "
    "trade_time timestamp, is_buyer_maker boolean, received_at timestamp"
)
