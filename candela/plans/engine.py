"""The backtest engine: bars to signals, trades, sizing and metrics for many runs at once.

A *series* is identified by ``keys`` (symbol and interval, plus a request id
when each request is its own series). A *run* is a series with one parameter
set. Parameters arrive either as constants (one run per series), as a grid
without series keys (every combination on every series), or as a table keyed
by series (each series its own combinations). Trade timing depends only on
the stop and target multipliers, so exits and the one-position rule are
computed once per distinct bracket and shared by all risk fractions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import ADX_THRESHOLD, DEFAULT_RISK, PERIODS_PER_YEAR, SERIES, IndicatorPeriods
from candela.functions.series import PART
from candela.operators.indicators import Layout, enrich
from candela.operators.metrics import performance, score, trade_aggregates
from candela.operators.signals import with_signal
from candela.operators.positions import one_at_a_time
from candela.operators.trades import BRACKET, SIZING, bracket_levels, candidates, equity_by_bar, first_exit, size_trades
from candela.session import checkpoint

# Columns that name a parameter combination when runs come as a table.
RUN_IDS = ("grid_id", "combo_id")

DEFAULT_PARAMS = {
    "sl_multiplier": DEFAULT_RISK.sl_multiplier,
    "tp_multiplier": DEFAULT_RISK.tp_multiplier,
    "position_size_percent": DEFAULT_RISK.position_size_percent,
    "initial_balance": DEFAULT_RISK.initial_balance,
}


def signals(
    bars: DataFrame,
    keys: Sequence[str] = SERIES,
    periods: IndicatorPeriods = IndicatorPeriods(),
    layout: Layout = Layout(),
    threshold: float | None = ADX_THRESHOLD,
) -> DataFrame:
    """Bars with the breakout ``signal`` and the indicators that trades need: channel, ADX and ATR."""
    return with_signal(enrich(bars, keys, periods, layout, ("donchian", "adx", "atr")), threshold)


@dataclass
class Backtest:
    """The tables of one engine call; ``run_keys`` identify a run in ``sized`` and ``metrics``."""

    sig: DataFrame
    exits: DataFrame
    taken: DataFrame
    sized: DataFrame
    metrics: DataFrame
    run_keys: list[str]
    keys: list[str]


def _runs_table(runs: DataFrame | Mapping[str, float]) -> tuple[DataFrame | None, dict]:
    if isinstance(runs, Mapping):
        params = {**DEFAULT_PARAMS, **runs}
        return None, params
    return runs, {}


def series_bars(sig: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bars per series: the largest bar number."""
    return sig.groupBy(*keys).agg(F.max("bar_no").alias("bars"))


def run_engine(
    sig: DataFrame,
    keys: Sequence[str] = SERIES,
    runs: DataFrame | Mapping[str, float] = DEFAULT_PARAMS,
    layout: Layout = Layout(),
    periods_per_year: int = PERIODS_PER_YEAR,
) -> Backtest:
    """Trades and metrics of every run over signal bars ``sig``.

    ``runs`` is a mapping of constants, or a DataFrame with ``combo_id``
    (and optionally ``grid_id``) and the four parameter columns, with or
    without the series ``keys``.
    """
    keys = list(keys)
    table, consts = _runs_table(runs)
    # The signal table feeds candidates, the exit search and the bar counts; writing it once keeps each of those from re-running
    # the indicator job and keeps the plans short.
    keep = [*keys, "bar_no", PART, "open_time", "close", "atr", "signal"]
    sig = checkpoint(sig.select(*keep))
    base = candidates(sig, keys)
    series = series_bars(sig, keys)
    if table is None:
        lit = {k: F.lit(float(v)) for k, v in consts.items()}
        cands = base.withColumns({c: lit[c] for c in BRACKET})
        keyed = False
    else:
        keyed = all(k in table.columns for k in keys)
        br = table.select(*(keys if keyed else []), *BRACKET).distinct()
        if keyed:
            cands = base.join(br, keys)
        else:
            cands = base.crossJoin(br)
    rk = [*keys, *BRACKET]
    cands = bracket_levels(cands)
    exits = first_exit(cands, sig.select(*keys, "bar_no", "open_time", "close"), keys, rk)
    taken = one_at_a_time(exits, rk)
    if table is None:
        rr = [*rk, *SIZING]
        sized_in = taken.withColumns({c: lit[c] for c in SIZING})
        run_rows = series.withColumns({c: lit[c] for c in (*BRACKET, *SIZING)})
    else:
        ids = [c for c in RUN_IDS if c in table.columns]
        rr = [*rk, *ids, *SIZING]
        cols = [*(keys if keyed else []), *ids, *BRACKET, *SIZING]
        t = table.select(*cols)
        on = [*(keys if keyed else []), *BRACKET]
        # Spark broadcasts the grid if it is small by its own estimate.
        sized_in = taken.join(t, on)
        run_rows = series.join(t, keys) if keyed else series.crossJoin(t)
    sized = size_trades(sized_in, rr, layout.chunk_rows)
    metrics = performance(run_rows, trade_aggregates(sized, rr, layout.chunk_rows), rr, periods_per_year)
    metrics = metrics.withColumn("score", score())
    return Backtest(sig, exits, taken, sized, metrics, rr, keys)


def equity(bt: Backtest, runs: DataFrame | Mapping[str, float] = DEFAULT_PARAMS) -> DataFrame:
    """Equity, its peak and drawdown on every bar of the runs that ``bt`` was made with: constants, or a table without series keys."""
    table, consts = _runs_table(runs)
    if table is None:
        table = bt.sig.sparkSession.range(1).select(*(F.lit(float(consts[k])).alias(k) for k in (*BRACKET, *SIZING)))
    return equity_by_bar(bt.sig, table, bt.sized, bt.keys, bt.run_keys)


def backtest(
    bars: DataFrame,
    keys: Sequence[str] = SERIES,
    runs: DataFrame | Mapping[str, float] = DEFAULT_PARAMS,
    periods: IndicatorPeriods = IndicatorPeriods(),
    layout: Layout = Layout(),
    threshold: float | None = ADX_THRESHOLD,
) -> Backtest:
    """Bars to indicators, trend-filtered breakout signals, trades and metrics."""
    return run_engine(signals(bars, keys, periods, layout, threshold), keys, runs, layout)
