"""Trades, sizing and metrics on hand-checked signals, plus brute-force checks of the exit search and trade pick."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candela.operators.indicators import Layout
from candela.operators.positions import one_at_a_time
from candela.operators.trades import first_exit
from candela.plans.engine import run_engine

SIG_SCHEMA = "symbol string, interval string, bar_no bigint, open_time timestamp, close double, atr double, signal int"
F4 = [(100, 2, 0), (100, 2, 1), (104, 2, 1), (107, 2, 1), (105, 2.5, -1), (110, 2.5, 0), (108, 2, 1), (109, 0.5, -1), (107, 2, 0)]
T0 = dt.datetime(2024, 1, 1)


def _sig(spark, rows, chunk=8192, symbol="S"):
    data = [(symbol, "1h", i + 1, T0 + dt.timedelta(hours=i), float(c), float(a), s) for i, (c, a, s) in enumerate(rows)]
    return spark.createDataFrame(data, SIG_SCHEMA).withColumn("_part", F.floor((F.col("bar_no") - 1) / chunk).cast("bigint"))


@pytest.mark.parametrize("chunk", [8192, 4])
def test_hand_checked_trades_and_metrics(spark, chunk):
    bt = run_engine(_sig(spark, F4, chunk), layout=Layout(chunk, 2 if chunk == 4 else 128))
    taken = bt.sized.orderBy("seq").collect()
    assert [(t["_e"], t["_x"]) for t in taken] == [(2, 4), (5, 6), (7, None)]
    assert taken[0]["position_size"] == pytest.approx(50)
    assert taken[0]["pnl"] == pytest.approx(350)
    assert taken[1]["exit_type"] == "stop_loss" and taken[1]["pnl"] == pytest.approx(-207)
    m = bt.metrics.first()
    assert m["total_trades"] == 2
    assert m["win_rate"] == pytest.approx(0.5)
    assert m["profit_factor"] == pytest.approx(1.690821, abs=1e-6)
    assert m["total_return"] == pytest.approx(0.0143, abs=1e-9)
    assert m["max_drawdown"] == pytest.approx(0.02, abs=1e-9)
    assert m["sharpe_ratio"] == pytest.approx(1.970675, abs=1e-6)
    assert m["score"] == pytest.approx(0.794923, abs=1e-6)


def test_profit_without_loss_is_infinite(spark):
    m = run_engine(_sig(spark, F4[:4])).metrics.first()
    assert m["total_trades"] == 1
    assert math.isinf(m["profit_factor"]) and m["max_drawdown"] == 0.0


def test_no_closed_trade_scores_point_one(spark):
    m = run_engine(_sig(spark, [(100, 2, 0)] * 5)).metrics.first()
    assert [m[c] for c in ("total_trades", "win_rate", "profit_factor", "total_return", "max_drawdown", "sharpe_ratio")] == [0, 0, 0, 0, 0, 0]
    assert m["score"] == pytest.approx(0.1)


def _brute_exit(closes, e, lo, hi):
    for t in range(e + 1, len(closes) + 1):
        c = closes[t - 1]
        if c <= lo or c >= hi:
            return t
    return None


def test_exit_search_matches_brute_force(spark):
    rnd = random.Random(7)
    closes = [100.0]
    for _ in range(600):
        closes.append(closes[-1] + rnd.uniform(-1, 1))
    bars = spark.createDataFrame(
        [("S", "1h", i + 1, T0 + dt.timedelta(hours=i), c) for i, c in enumerate(closes)],
        "symbol string, interval string, bar_no bigint, open_time timestamp, close double",
    )
    cands = []
    for e in rnd.sample(range(1, len(closes) + 1), 80):
        width = rnd.choice([0.5, 2, 8, 30])
        cands.append(("S", "1h", e, closes[e - 1] - width, closes[e - 1] + width * rnd.uniform(0.5, 2)))
    cdf = spark.createDataFrame(cands, "symbol string, interval string, _e bigint, _lo double, _hi double")
    got = {r["_e"]: r["_x"] for r in first_exit(cdf, bars, ["symbol", "interval"], ["symbol", "interval"], levels=3, bits=2).collect()}
    for _, _, e, lo, hi in cands:
        assert got[e] == _brute_exit(closes, e, lo, hi), e


@pytest.mark.parametrize("block", [1, 16, 1024])
def test_taken_entries_match_ordered_scan(spark, block):
    rnd = random.Random(11)
    rows, want = [], []
    for run, longest in [("short", 3), ("mixed", 40), ("long", 900), ("open", 20)]:
        last, seq = -1, 0
        for e in sorted(rnd.sample(range(3000), 700)):
            x = None if run == "open" and e > 1500 else e + rnd.randint(1, longest)
            rows.append((run, e, x, e * 2))
            if last is not None and e > last:
                seq, last = seq + 1, x
                want.append((run, e, x, e * 2, seq))
    df = spark.createDataFrame(rows, "run string, _e bigint, _x bigint, other bigint").repartition(3)
    got = one_at_a_time(df, ["run"], block).select("run", "_e", "_x", "other", "seq").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert one_at_a_time(df.limit(0), ["run"], block).count() == 0
