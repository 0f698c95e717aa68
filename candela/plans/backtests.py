"""Backtest jobs: trades, equity, metrics, sweeps and ranked backtests over the bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.config import DEFAULT_GRID_ID, SERIES
from candela.functions.series import DEFAULT_CHUNK_ROWS, chunk_window, native, with_context
from candela.operators import bars as B
from candela.operators.metrics import METRICS, pnl_histogram as histogram
from candela.operators.trades import BRACKET, SIZING, bracket_levels, candidates
from candela.plans import market
from candela.plans.engine import DEFAULT_PARAMS, Backtest, backtest as run_backtest, equity, signals
from candela.plans.sweep import best_run, expand_grids, grid_runs, ranked_combinations, sweep_columns
from candela.sources import ticks as T
from candela.sources.tables import read_table

LEDGER = (
    "entry_time",
    "exit_time",
    "direction",
    "entry_price",
    "exit_price",
    "position_size",
    "pnl",
    "exit_type",
)
TRADE = (
    "seq",
    "entry_time",
    "direction",
    "entry_price",
    "stop_loss",
    "take_profit",
    "exit_time",
    "exit_price",
    "exit_type",
)


def default_backtest(spark: SparkSession, folder: str) -> Backtest:
    """The default run (10000, 0.02, 2.0, 3.0) over the full history of every series."""
    return run_backtest(market.typed_bars(spark, folder))


def bracket_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entry candidates with stop and target at 2 and 3 ATR."""
    sig = signals(market.typed_bars(spark, folder))
    c = bracket_levels(candidates(sig, SERIES).withColumns({k: F.lit(DEFAULT_PARAMS[k]) for k in BRACKET}))
    return c.select(*SERIES, "entry_time", "direction", "entry_price", "stop_loss", "take_profit")


def first_exit(spark: SparkSession, folder: str) -> DataFrame:
    """The first later bar reaching each candidate's stop or target."""
    bt = default_backtest(spark, folder)
    return bt.exits.select(*SERIES, "entry_time", "exit_time", "exit_price", "exit_type")


def non_overlapping_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades taken with one position at a time, open ones included."""
    return default_backtest(spark, folder).taken.select(*SERIES, *TRADE)


def position_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Compounded balance, size and pnl of every closed trade."""
    s = default_backtest(spark, folder).sized.where(F.col("_x").isNotNull())
    return s.select(*SERIES, "seq", "balance_before", "position_size", "pnl", "balance_after")


def ledger(bt: Backtest) -> DataFrame:
    return bt.sized.where(F.col("_x").isNotNull())


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Closed trades of the default backtest."""
    return ledger(default_backtest(spark, folder)).select(*SERIES, *LEDGER)


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The trade still open at the end of each series, marked at the last close."""
    bt = default_backtest(spark, folder)
    last = bt.sig.groupBy(*SERIES).agg(F.max_by("close", "bar_no").alias("last_close"))
    open_ = bt.sized.where(F.col("_x").isNull()).join(last, list(SERIES))
    upnl = F.col("_dir") * (F.col("last_close") - F.col("entry_price")) * F.col("position_size")
    return open_.select(
        *SERIES,
        "entry_time",
        "direction",
        "entry_price",
        "stop_loss",
        "take_profit",
        "balance_before",
        "position_size",
        "last_close",
        upnl.alias("unrealised_pnl"),
    )


def equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Realised balance and drawdown on every bar."""
    return equity(default_backtest(spark, folder)).select(*SERIES, "open_time", "equity", "drawdown")


def drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    """Equity, its running peak and the drop below it on every bar."""
    eq = equity(default_backtest(spark, folder))
    return eq.select(*SERIES, "open_time", "equity", "running_peak", "drawdown")


def equity_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-to-bar change of realised equity (from the second bar of each series)."""
    eq = equity(default_backtest(spark, folder)).select(*SERIES, "bar_no", "open_time", "equity")
    before = F.lag("equity").over(chunk_window(SERIES))
    eq = native(with_context(eq, 1, DEFAULT_CHUNK_ROWS).withColumn("_before", before)).where("bar_no > 1")
    return eq.select(*SERIES, "open_time", (F.try_divide(F.col("equity"), F.col("_before")) - 1).alias("ret"))


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return default_backtest(spark, folder).metrics


def win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Closed trades and the share that made money, per series."""
    m = _metrics(spark, folder)
    return m.select(
        *SERIES, "total_trades", F.coalesce("winning_trades", F.lit(0)).cast("bigint").alias("winning_trades"), "win_rate"
    )


def profit_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit over gross loss per series."""
    m = _metrics(spark, folder)
    z = F.lit(0.0)
    return m.select(
        *SERIES,
        F.coalesce("gross_profit", z).alias("gross_profit"),
        F.coalesce("gross_loss", z).alias("gross_loss"),
        "profit_factor",
    )


def total_return(spark: SparkSession, folder: str) -> DataFrame:
    """Final realised balance and fractional return per series."""
    m = _metrics(spark, folder)
    return m.select(*SERIES, F.coalesce("final_balance", "initial_balance").alias("final_balance"), "total_return")


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest drop below a previous peak and the first bar reaching it."""
    m = _metrics(spark, folder)
    return m.select(*SERIES, "max_drawdown", F.when(F.col("max_drawdown") > 0, F.col("_trough")).alias("trough_time"))


def sharpe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Annualised Sharpe ratio of bar returns of realised equity."""
    return _metrics(spark, folder).select(*SERIES, "sharpe_ratio")


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The six metrics of the default run per series."""
    return _metrics(spark, folder).select(*SERIES, *METRICS)


def pnl_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-trade pnl in 50 bins per series."""
    return histogram(ledger(default_backtest(spark, folder)), SERIES, 50)


# --- sweeps --------------------------------------------------------------------

def param_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved grid expanded into its combinations."""
    return expand_grids(read_table(spark, folder, "param_grids"))


def default_sweep(spark: SparkSession, folder: str) -> Backtest:
    """Every series under every combination of the default grid."""
    runs = grid_runs(read_table(spark, folder, "param_grids"), DEFAULT_GRID_ID)
    return run_backtest(market.typed_bars(spark, folder), runs=runs)


def param_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and score of every series and default-grid combination."""
    return default_sweep(spark, folder).metrics.select(*sweep_columns())


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every run of the default sweep."""
    return default_sweep(spark, folder).metrics.select(*SERIES, "combo_id", "score")


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """The winning default-grid combination per series."""
    m = default_sweep(spark, folder).metrics.select(*sweep_columns())
    return best_run(m, SERIES).select(*sweep_columns())


def common_params(spark: SparkSession, folder: str) -> DataFrame:
    """The default grid's combinations ranked by how well they do on all hourly series together."""
    runs = grid_runs(read_table(spark, folder, "param_grids"), DEFAULT_GRID_ID)
    hourly = market.typed_bars(spark, folder).where(F.col("interval") == "1h")
    return ranked_combinations(run_backtest(hourly, runs=runs).metrics)


def sweep_equity_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Equity and drawdown on every bar of every run of the default sweep."""
    bt = default_sweep(spark, folder)
    runs = grid_runs(read_table(spark, folder, "param_grids"), DEFAULT_GRID_ID)
    return equity(bt, runs).select(*SERIES, "combo_id", "open_time", "equity", "drawdown")


def grid_sweeps(spark: SparkSession, folder: str) -> DataFrame:
    """Best run of every saved grid on every hourly series."""
    grids = expand_grids(read_table(spark, folder, "param_grids"))
    bars = market.typed_bars(spark, folder).where(F.col("interval") == "1h")
    m = run_backtest(bars, runs=grids).metrics
    counts = grids.groupBy("grid_id").agg(F.count(F.lit(1)).alias("runs"))
    best = best_run(m, [*SERIES, "grid_id"]).join(F.broadcast(counts), "grid_id")
    return best.select(
        *SERIES,
        "grid_id",
        "runs",
        "combo_id",
        "position_size_percent",
        "sl_multiplier",
        "tp_multiplier",
        "initial_balance",
        "total_trades",
        "total_return",
        "sharpe_ratio",
        "score",
    )


# --- whole backtests -------------------------------------------------------------

def backtest(
    spark: SparkSession,
    folder: str,
    symbols=None,
    interval: str = "1h",
    start: str | None = "2025-06-01",
    end: str | None = "2026-01-01",
    params=DEFAULT_PARAMS,
) -> DataFrame:
    """Metrics and score for chosen series and dates; warm-ups restart at ``start``."""
    bars = B.select_range(market.typed_bars(spark, folder), symbols, interval, start, end)
    m = run_backtest(bars, runs=dict(params)).metrics
    return m.select(*SERIES, *METRICS, "score")


def universe_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every trading symbol's hourly series backtested and ranked by return."""
    symbols = read_table(spark, folder, "symbols").where(F.col("status") == "TRADING")
    bars = market.typed_bars(spark, folder).where(F.col("interval") == "1h")
    bars = bars.join(symbols.select("symbol"), "symbol", "left_semi")
    m = run_backtest(bars).metrics.join(symbols.select("symbol", "quote_asset"), "symbol")
    # Ranking is one global order over one row per symbol: a small table.
    w = Window.orderBy(F.col("total_return").desc(), "symbol")
    return m.select(
        "symbol",
        "quote_asset",
        F.row_number().over(w).cast("int").alias("rank"),
        "total_trades",
        "total_return",
        "max_drawdown",
        "sharpe_ratio",
    )


def tick_backtest_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Default backtest of every symbol on hourly bars built from ticks."""
    bars = T.bars_from_ticks(read_table(spark, folder, "ticks"), "1h").drop("trade_count")
    m = run_backtest(bars).metrics
    return m.select("symbol", *METRICS)
