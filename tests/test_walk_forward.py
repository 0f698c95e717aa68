"""Folds against running every combination over every window's bars."""

import datetime as dt
import random

import pytest

from candela.plans.walk_forward import walk_forward_tests
from tests.conftest import BAR_SCHEMA
from tests.plain import plain_signals, sequential_backtest

WEEK = dt.timedelta(days=7)
RUNS = [(1, 0.02, 1.5, 2.0), (2, 0.05, 1.5, 2.0), (3, 0.02, 3.0, 5.0), (4, 0.02, 1.5, 2.0)]


def score(m):
    if m["sharpe_ratio"] is None:
        return None
    return 0.4 * m["total_return"] + 0.3 * m["sharpe_ratio"] + 0.2 * m["win_rate"] + 0.1 * (1 - m["max_drawdown"])


def plain_folds(bars):
    signal, atr = plain_signals(bars)
    times = bars["open_time"]
    monday = (times[0] - dt.timedelta(days=times[0].weekday())).normalize()

    def run(start, end, run):
        at = bars.index[(times >= start) & (times < end)]
        return sequential_backtest(bars.loc[at].reset_index(drop=True), 10000.0, *run[1:], signals=(signal[at], atr[at])) if len(at) else None

    while monday <= times.iloc[-1]:
        start = monday - 4 * WEEK
        if times[0] <= start and run(monday, monday + WEEK, RUNS[0]) and run(start, monday, RUNS[0]):
            scores = {r: s for r in RUNS if (s := score(run(start, monday, r))) is not None}
            if scores:
                best = min(scores, key=lambda r: (-round(scores[r], 9), r[0]))
                yield monday, best[0], scores[best], run(monday, monday + WEEK, best)
        monday += WEEK


def random_walks(hours=1500):
    """Invented hourly bars of three symbols that start on different days and miss some hours, one of them a whole week."""
    rng, rows = random.Random(5), []
    for k, symbol in enumerate("ABC"):
        price, drift = 100.0, 0.0
        for h in range(hours - 300 * k):
            drift = 0.9 * drift + rng.gauss(0, 0.3)
            low, high = sorted((price, price + drift))
            if rng.random() > 0.02 and not (symbol == "B" and 700 < h < 900):
                time = dt.datetime(2024, 1, 3, 5) + dt.timedelta(hours=h + 50 * k)
                rows.append((symbol, "1h", time, price, high + rng.random(), low - rng.random(), price + drift, 1.0))
            price += drift
    return rows


def test_folds_equal_plain_runs(spark):
    bars = spark.createDataFrame(random_walks(), BAR_SCHEMA).cache()
    runs = spark.createDataFrame(
        [(*r, 10000.0) for r in RUNS], "combo_id bigint, position_size_percent double, sl_multiplier double, tp_multiplier double, initial_balance double"
    )
    got = {(r.symbol, r.test_start): r for r in walk_forward_tests(bars, runs).collect()}
    want = {}
    table = bars.toPandas().sort_values(["symbol", "open_time"])
    for symbol, b in table.groupby("symbol"):
        want |= {(symbol, monday): row for monday, *row in plain_folds(b.reset_index(drop=True))}
    assert set(got) == set(want) and len(want) > 8
    for key, (combo, train, test) in want.items():
        r = got[key]
        assert (r.combo_id, r.test_trades) == (combo, test["total_trades"]), key
        found = [r.train_score, r.test_return, r.test_max_drawdown, r.test_sharpe_ratio]
        assert found == [None if v is None else pytest.approx(v, rel=1e-7, abs=1e-9)
                         for v in (train, test["total_return"], test["max_drawdown"], test["sharpe_ratio"])], key
    # Later bars never change an earlier fold.
    cut = sorted(key[1] for key in want)[len(want) // 2]
    early = walk_forward_tests(bars.where(bars.open_time < cut), runs).collect()
    assert len(early) == sum(key[1] < cut for key in want)
    assert all(r.combo_id == got[r.symbol, r.test_start].combo_id and r.test_return == got[r.symbol, r.test_start].test_return for r in early)
