"""Indicator values on small hand-checked series, warm-up rules and layout independence."""

import math

import pytest
from pyspark.sql import functions as F

from candela.config import IndicatorPeriods
from candela.operators.indicators import Layout, enrich, indicators_all
from tests.conftest import make_bars

F2_ROWS = [
    (10, 11, 9, 10, 100),
    (10, 12, 10, 11, 200),
    (11, 13, 10, 12, 150),
    (12, 15, 12, 14, 300),
    (14, 14, 12, 14, 120),
    (14, 14, 10, 11, 250),
    (11, 11, 8, 9, 400),
    (9, 12, 9, 12, 180),
]
SMALL = IndicatorPeriods(
    donchian=3, adx=3, atr=3, rsi=3, macd_fast=2, macd_slow=3, macd_signal=2,
    bollinger=3, sma=(3,), stoch=3, stoch_smooth=3,
)
N = None
EXPECTED = {
    "donchian_high": [N, N, 13, 15, 15, 15, 14, 14],
    "donchian_low": [N, N, 9, 10, 10, 10, 8, 8],
    "sma3": [N, N, 11.0, 12.3333, 13.3333, 13.0, 11.3333, 10.6667],
    "bb_upper": [N, N, 12.6330, 14.8278, 15.2190, 15.8284, 15.4429, 13.1611],
    "stoch_k": [N, N, 75.0, 80.0, 80.0, 20.0, 16.6667, 66.6667],
    "stoch_d": [N, N, N, N, 78.3333, 60.0, 38.8889, 34.4444],
    "obv": [100, 300, 450, 750, 870, 620, 220, 400],
    "atr": [N, N, 2.3333, 2.5556, 2.3704, 2.9136, 2.9424, 2.9616],
    "adx": [N, N, N, N, N, 68.6275, 61.5986, 44.6555],
    "rsi": [N, N, 100.0, 100.0, 100.0, 31.5493, 18.7291, 57.5453],
    "macd": [N, N, 0.3056, 0.5602, 0.4159, -0.2468, -0.6083, 0.0342],
    "macd_signal": [N, N, N, 0.4753, 0.4357, -0.0193, -0.4120, -0.1145],
}


def _close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


@pytest.mark.parametrize("layout", [Layout(8192, 128), Layout(6, 3)])
def test_eight_bars_match_hand_values(spark, layout):
    bars = make_bars(spark, F2_ROWS)
    rows = enrich(bars, periods=SMALL, layout=layout).orderBy("open_time").collect()
    for col, want in EXPECTED.items():
        got = [r[col] for r in rows]
        assert all(_close(g, w) for g, w in zip(got, want)), (col, got)


def test_flat_bars(spark):
    bars = make_bars(spark, [(5, 5, 5, 5, 1)] * 40)
    rows = indicators_all(bars).orderBy("open_time").collect()
    last = rows[-1]
    assert last["stoch_k"] is None
    assert last["rsi"] == 100.0
    assert last["atr"] == 0.0
    assert last["adx"] == 0.0
    assert all(r["adx"] is None for r in rows[:27]) and rows[27]["adx"] == 0.0


def test_short_series_only_obv(spark):
    bars = make_bars(spark, F2_ROWS + F2_ROWS[:2])
    rows = indicators_all(bars).collect()
    assert len(rows) == 10
    skip = {"symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "obv"}
    for r in rows:
        assert r["obv"] is not None
        assert all(r[c] is None for c in r.asDict() if c not in skip)


def _random_walk(n, seed):
    import random

    rnd = random.Random(seed)
    price, rows = 100.0, []
    for _ in range(n):
        o = price
        price = max(1.0, price + rnd.choice([-1, 1]) * rnd.random() * 2)
        h, lo = max(o, price) + rnd.random(), min(o, price) - rnd.random()
        rows.append((o, h, lo, price, rnd.random() * 100))
    return rows


def test_series_never_mix_and_layout_does_not_matter(spark):
    a = make_bars(spark, _random_walk(700, 1), symbol="A")
    b = make_bars(spark, _random_walk(500, 2), symbol="B")
    both = a.unionByName(b).repartition(7)
    cols = ["symbol", "open_time", "atr", "adx", "rsi", "macd", "macd_signal", "sma200", "obv", "stoch_d"]
    wide = {(r.symbol, r.open_time): r for r in indicators_all(both, layout=Layout(8192, 128)).select(*cols).collect()}
    small = {(r.symbol, r.open_time): r for r in indicators_all(both, layout=Layout(256, 32)).select(*cols).collect()}
    alone = {(r.symbol, r.open_time): r for r in indicators_all(a).select(*cols).collect()}
    assert wide.keys() == small.keys()
    for k, r in wide.items():
        for c in cols[2:]:
            x, y = r[c], small[k][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (k, c, x, y)
            if k in alone:
                z = alone[k][c]
                assert (x is None and z is None) or math.isclose(x, z, rel_tol=1e-9, abs_tol=1e-9)


def test_appending_bars_keeps_earlier_rows(spark):
    rows = _random_walk(300, 3)
    short = indicators_all(make_bars(spark, rows[:250])).orderBy("open_time").collect()
    full = indicators_all(make_bars(spark, rows)).orderBy("open_time").collect()[:250]
    for r, s in zip(short, full):
        for c in ("atr", "adx", "rsi", "macd_signal", "sma200", "bb_lower"):
            assert (r[c] is None and s[c] is None) or math.isclose(r[c], s[c], rel_tol=1e-12, abs_tol=1e-12)


def test_recurrence_matches_sequential_loop(spark):
    rows = _random_walk(400, 4)
    got = indicators_all(make_bars(spark, rows), layout=Layout(256, 16)).orderBy("open_time").collect()
    # Sequential Wilder ATR and standard EMA-based MACD, written directly.
    n, atr, prev = 14, None, None
    trs, want = [], []
    for i, (o, h, lo, c, v) in enumerate(rows):
        tr = h - lo if prev is None else max(h - lo, abs(h - prev), abs(lo - prev))
        trs.append(tr)
        if i + 1 == n:
            atr = sum(trs) / n
        elif i + 1 > n:
            atr = (atr * (n - 1) + tr) / n
        want.append(atr)
        prev = c
    for r, w in zip(got, want):
        assert (r["atr"] is None and w is None) or math.isclose(r["atr"], w, rel_tol=1e-12)
    ef = es = None
    for i, (o, h, lo, c, v) in enumerate(rows):
        ef = c if ef is None else ef + (2 / 13) * (c - ef)
        es = c if es is None else es + (2 / 27) * (c - es)
        if i + 1 >= 26:
            assert math.isclose(got[i]["macd"], ef - es, rel_tol=1e-9, abs_tol=1e-10)
        else:
            assert got[i]["macd"] is None


def test_no_nan_in_output(spark):
    out = indicators_all(make_bars(spark, _random_walk(260, 5)))
    nans = out.select(*[F.count_if(F.isnan(c)).alias(c) for c in out.columns if c not in ("symbol", "interval", "open_time")]).first()
    assert all(v == 0 for v in nans)
