"""Per-bar equity and saved results against walking through each series' bars."""

import os

import numpy as np
import pytest

from candela.operators.trades import EQUITY_BLOCK, equity_by_bar
from candela.plans import backtests, market, saved
from tests.plain import plain_trades, sequential_backtest

GRID = {"sl_multiplier": [1.5, 3.0], "tp_multiplier": [2.0]}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def series(spark, folder, interval=None):
    table = market.typed_bars(spark, folder).toPandas().sort_values(["symbol", "interval", "open_time"])
    return {k: b.reset_index(drop=True) for k, b in table.groupby(["symbol", "interval"]) if interval in (None, k[1])}


def test_equity_on_every_bar(spark, folder):
    want, returns, profits = {}, {}, {}
    for key, bars in series(spark, folder).items():
        closed = {t[7]: t for t in plain_trades(bars) if t[7] is not None}
        equity = peak = 10000.0
        for k, time in enumerate(bars["open_time"]):
            before, equity = equity, closed[time][11] if time in closed else equity
            peak = max(peak, equity)
            want[*key, time] = (equity, peak, (equity - peak) / peak)
            if k:
                returns[*key, time] = equity / before - 1
        profits[key] = [t[10] for t in closed.values()]
    found = {tuple(r[:3]): r[3:] for r in backtests.drawdown_series(spark, folder).collect()}
    assert set(found) == set(want) and any(v[0] != 10000 for v in want.values())
    assert all(found[k] == pytest.approx(v, rel=1e-8, abs=1e-10) for k, v in want.items())
    found = {tuple(r[:3]): r.ret for r in backtests.equity_returns(spark, folder).collect()}
    assert found == pytest.approx(returns, abs=1e-9)
    bins = {}
    for r in backtests.pnl_histogram(spark, folder).orderBy("bin").collect():
        bins.setdefault((r.symbol, r.interval), []).append(r.trades)
    assert {k: sum(v) for k, v in bins.items()} == {k: len(p) for k, p in profits.items() if p}
    for key, counts in bins.items():
        if len(counts) == 50:
            # A profit on the edge of two bins may round into either.
            assert np.abs(np.cumsum(counts) - np.cumsum(np.histogram(profits[key], 50)[0])).max() <= 1


def test_sweep_of_own_grid(spark, folder, tmp_path):
    results = str(tmp_path / "sweeps")
    runs = saved.sweep_and_save(spark, folder, GRID, start=None, end=None, results=results).collect()
    found, best = {}, {}
    for r in runs:
        found[r.symbol, r.combo_id] = r
        best.setdefault(r.symbol, []).append((r.score is not None, r.score or 0.0, -r.combo_id, r.best))
    table = series(spark, folder, "1h")
    assert set(found) == {(s, k) for s, _ in table for k in (1, 2)}
    for (symbol, _), bars in table.items():
        for combo, sl in ((1, 1.5), (2, 3.0)):
            r, want = found[symbol, combo], sequential_backtest(bars, f=0.04, sl=sl, tp=2.0)
            assert (r.position_size_percent, r.sl_multiplier, r.tp_multiplier) == (0.04, sl, 2.0)
            for name, value in want.items():
                assert r[name] == (None if value is None else pytest.approx(value, rel=1e-7, abs=1e-9)), (symbol, name)
        winner = max(best[symbol])
        assert [b[3] for b in best[symbol]].count(True) == winner[0] and winner[3] == winner[0]
    csv = spark.read.option("header", True).csv(f"{results}/sweeps")
    assert csv.count() == len(runs) and spark.read.json(f"{results}/winners").count() == sum(r.best for r in runs)


def test_saved_backtests_come_back(spark, folder, tmp_path):
    results = str(tmp_path / "backtests")
    rows = lambda df: sorted(map(tuple, df.collect()))
    kept = saved.backtest_and_save(spark, folder, start=None, end=None, results=results)
    assert rows(kept) == rows(saved.backtest_and_save(spark, folder, start=None, end=None, save=False))
    bars = series(spark, folder, "1h")
    assert {r.symbol for r in kept.collect()} == {s for s, _ in bars}
    assert spark.read.parquet(f"{results}/equity").count() == sum(len(b) for b in bars.values())


def test_later_runs_leave_earlier_ones(spark, tmp_path):
    runs = [[("A", "1h", float("inf"), None), ("B", "1d", 1 / 3, -2.0)], [("A", "1h", 0.1 + 0.2, 0.0)]]
    for kind in ("json", "csv"):
        for k, rows in enumerate(runs):
            df = spark.createDataFrame(rows, "symbol string, interval string, profit_factor double, sharpe_ratio double")
            assert sorted(map(tuple, saved.save_run(df, f"{tmp_path}/{kind}", str(k), kind).select("symbol", "interval", "profit_factor", "sharpe_ratio").collect())) == rows
        assert saved.read_saved(spark, f"{tmp_path}/{kind}", df.schema, kind).count() == 3


def test_one_series_is_saved_and_superseded(spark, folder, tmp_path):
    (symbol, _), bars = max(series(spark, folder, "1h").items(), key=lambda s: len(s[1]))
    results, middle = str(tmp_path / "series"), str(bars["open_time"][len(bars) // 2].date())
    whole = saved.fetch_symbol_range(spark, folder, symbol, start=None, end=None, results=results)
    assert whole.count() == len(bars)
    late = saved.fetch_symbol_range(spark, folder, symbol, start=middle, end=None, results=results)
    alone = late.orderBy("open_time").collect()
    assert alone[0].open_time >= bars["open_time"][0] and alone[0].sma20 is None and alone[19].sma20 is not None
    assert saved.fetch_symbol_range(spark, folder, "NOSUCH", results=results).count() == 0
    assert sorted(saved.saved_series(spark, late.schema, results).collect()) == sorted(alone)
    everything = saved.fetch_enrich_save(spark, folder, results)
    assert saved.saved_series(spark, late.schema, results).count() == everything.count() > len(bars)


def test_bars_are_not_shuffled_for_each_run(spark):
    """Exits lie on both sides of a block's edge, and one block has none."""
    n = 3 * EQUITY_BLOCK + 7
    exits = {5: 90.0, EQUITY_BLOCK: 120.0, EQUITY_BLOCK + 1: 60.0, n: 130.0}
    bars = spark.range(1, n + 1).selectExpr("'A' AS symbol", "id AS bar_no", "timestamp_seconds(id) AS open_time")
    runs = spark.createDataFrame([(1, 100.0), (2, 50.0)], "combo_id bigint, initial_balance double")
    sized = spark.createDataFrame(
        [("A", 1, 100.0, k + 1, x, b) for k, (x, b) in enumerate(exits.items())] + [("A", 1, 100.0, 9, None, None)],
        "symbol string, combo_id bigint, initial_balance double, seq int, _x bigint, balance_after double")
    found = equity_by_bar(bars, runs, sized, ["symbol"], ["symbol", "combo_id", "initial_balance"])
    want, now, peak = {}, 100.0, 100.0
    for k in range(1, n + 1):
        now = exits.get(k, now)
        peak = max(peak, now)
        want[1, k], want[2, k] = (now, peak, (now - peak) / peak), (50.0, 50.0, 0.0)
    rows = found.collect()
    assert len(rows) == 2 * n
    assert {(r.combo_id, r.bar_no): (r.equity, r.running_peak, r.drawdown) for r in rows} == want
    unfolded = found._jdf.queryExecution().optimizedPlan().toString().split("Generate inline")[0]
    assert not any(step in unfolded for step in ("Join", "Window", "Aggregate"))
