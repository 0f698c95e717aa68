"""Moves after signals and correlations against going through all bars."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from candela.plans.studies import correlations, hourly_returns, signal_moves
from tests.conftest import BAR_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def test_moves_equal_looking_ahead_from_every_bar(spark):
    rng, rows, want = random.Random(2), [], {}
    for symbol, interval, n in [("A", "1h", 90), ("B", "1h", 7), ("C", "1d", 30)]:
        closes = [rng.choice([0.0, *[rng.uniform(90, 110) for _ in range(9)]]) for _ in range(n)]
        signal = [rng.choice([0, 0, 1, -1] if interval == "1h" else [0, 1]) for _ in range(n)]
        rows += [(symbol, interval, k + 1, closes[k], signal[k]) for k in range(n)]
        for k, h in ((k, h) for k in range(n) for h in range(1, 11) if k + h < n and closes[k] > 0):
            move = closes[k + h] / closes[k] - 1
            for name, sign in (("BUY", 1), ("SELL", -1)):
                signals, every = want.setdefault((interval, name, h), ([], []))
                every.append(sign * move)
                if signal[k] == sign:
                    signals.append(sign * move)
    sig = spark.createDataFrame(rows, "symbol string, interval string, bar_no bigint, close double, signal int")
    found = {(r.interval, r.direction, r.h): tuple(r)[3:] for r in signal_moves(sig, 10, 16).collect()}
    want = {k: (len(s), np.mean(s), np.mean([m > 0 for m in s]), np.mean(e)) for k, (s, e) in want.items() if s}
    assert set(found) == set(want) and len(want) > 20
    assert all(found[k] == pytest.approx(v) for k, v in want.items())


def test_correlations_use_common_hours_alone(spark):
    rng, rows, returns = random.Random(7), [], {}
    for symbol in ("A", "B", "b", "flat"):
        closes = {h: 5.0 if symbol == "flat" else rng.choice([0.0] + [rng.uniform(1, 2)] * 12) for h in range(60) if rng.random() > 0.15}
        rows += [(symbol, "1h", T0 + dt.timedelta(hours=h), 1.0, 1.0, 1.0, c, 1.0) for h, c in closes.items()]
        returns[symbol] = {h: math.log(c / closes[h - 1]) for h, c in closes.items() if c > 0 and closes.get(h - 1, 0) > 0}
    rows.append(("lonely", "1h", T0, 1.0, 1.0, 1.0, 1.0, 1.0))
    found = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in correlations(hourly_returns(spark.createDataFrame(rows, BAR_SCHEMA), 16)).collect()}
    names = sorted(returns)
    assert set(found) == {(a, b) for a in names for b in names if a < b}
    for (a, b), (hours, value) in found.items():
        common = sorted(returns[a].keys() & returns[b].keys())
        assert hours == len(common)
        want = None if b == "flat" else pytest.approx(np.corrcoef([returns[a][h] for h in common], [returns[b][h] for h in common])[0, 1])
        assert value == want
