"""A shared account against settling all its trades in order of time."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from candela.plans.accounts import shared_accounts
from candela.plans.luck import redrawn_ranges

SCHEMA = (
    "symbol string, quote string, entry_time timestamp, exit_time timestamp, entry_price double, exit_price double, stop_loss double, _dir int"
)
T0 = dt.datetime(2024, 1, 1)


def invented_trades():
    rng, rows = random.Random(9), []
    for k in range(12):
        hour = rng.randrange(50)
        while hour < 2500:
            end = hour + rng.choice([1, 2, 10, 60, 900])
            price = rng.uniform(90, 110)
            rows.append((f"S{k}", rng.choice("AAB") if k == 11 else "AB"[k % 2], T0 + dt.timedelta(hours=hour), T0 + dt.timedelta(hours=end),
                         100.0, price, rng.choice([95.0, 99.0, 105.0]), rng.choice([1, -1])))
            hour = end + rng.choice([1, 5, 100])
    return rows


def settled(rows):
    """Balances by walking through all entries and exits of an account."""
    balance, size, out = 10000.0, {}, {}
    moves = sorted([(r[3], 0, r) for r in rows] + [(r[2], 1, r) for r in rows], key=lambda m: m[:2])
    for _, group in itertools.groupby(moves, key=lambda m: m[:2]):
        group = [(kind, r) for _, kind, r in group]
        for kind, r in group:
            if kind == 0:
                balance += size[r] * r[7] * (r[5] - r[4])
            else:
                size[r] = balance * 0.02 / abs(r[4] - r[6])
                out[r] = [balance, size[r], size[r] * r[7] * (r[5] - r[4])]
        for kind, r in group:
            if kind == 0:
                out[r].append(balance)
    return {r[0:1] + r[2:3]: tuple(v) for r, v in out.items()}


@pytest.mark.parametrize("days", [2, 28, 4000])
def test_equals_settling_in_order(spark, days):
    rows = invented_trades()
    want = settled([r for r in rows if r[1] == "A"]) | settled([r for r in rows if r[1] == "B"])
    trades = spark.createDataFrame(rows + [("N", None, *rows[0][2:])], SCHEMA)
    found = shared_accounts(trades, "quote", block_days=days).collect()
    assert len(found) == len(want) > 100
    for r in found:
        assert (r.balance_before, r.position_size, r.pnl, r.balance_after) == pytest.approx(want[r.symbol, r.entry_time], rel=1e-9)


def test_redraws_cover_all_outcomes(spark):
    """Every possible redraw of few trades, listed, gives the percentiles that the estimates must be near to."""
    series = {"one": [0.03], "two": [0.05, -0.02], "five": [0.03, -0.02, 0.1, -0.3, 0.01], "ruin": [-1.2, 0.5, 0.5]}
    rows = [(name, seq, r) for name, rs in series.items() for seq, r in enumerate(rs)]
    trades = spark.createDataFrame(rows, "name string, seq int, r double")
    found = {r.name: r for r in redrawn_ranges(trades, ["name"]).collect()}
    again = {r.name: r for r in redrawn_ranges(trades.repartition(3), ["name"]).collect()}
    assert found == again and set(found) == set(series)
    for name, rs in series.items():
        equity = np.cumprod([[1.0, *(1 + r for r in draw)] for draw in itertools.product(rs, repeat=len(rs))], axis=1)
        peak = np.maximum.accumulate(equity, axis=1)
        outcomes = {"return": equity[:, -1] - 1, "drawdown": ((peak - equity) / peak).max(axis=1)}
        assert found[name].trades == len(rs)
        for column, p in [("return_p05", 0.05), ("return_p50", 0.5), ("return_p95", 0.95), ("drawdown_p50", 0.5), ("drawdown_p95", 0.95)]:
            all_of, value = outcomes[column.split("_")[0]], found[name][column]
            assert (all_of < value - 1e-9).mean() <= p + 0.03 and (all_of <= value + 1e-9).mean() >= p - 0.03
