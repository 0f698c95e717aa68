"""Backtests on trade prices: positions close at the first trade that reaches a level, not at a bar's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import SERIES
from candela.functions.series import number_rows, running
from candela.operators.positions import BLOCK, one_at_a_time
from candela.operators.trades import BRACKET, bracket_levels, candidates, first_exit
from candela.plans.engine import DEFAULT_PARAMS, signals
from candela.session import checkpoint
from candela.sources.tables import read_table
from candela.sources.ticks import bars_from_trades, bucket_start, dedup

HOUR_MICROS = 3_600_000_000
LEVELS = ("stop_loss", "take_profit")


def numbered_trades(trades: DataFrame) -> DataFrame:
    """Each symbol's trades as a series of prices, numbered by time and trade id; counted hour by hour."""
    t = number_rows(trades, ["symbol"], ["trade_time", "trade_id"], F.unix_millis(bucket_start(F.col("trade_time"), "1h")))
    return t.select("symbol", F.lit("1h").alias("interval"), "bar_no", F.col("trade_time").alias("open_time"), F.col("price").alias("close"))


def tick_fills(ticks: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """Trades on hourly breakouts that exit at the first trade price to reach stop or target.

    An entry is live from the end of its bar. All earlier trades of the symbol
    lie in that bar or bars before it, so their running count is the place in
    the numbered trades from which the exit search starts. That search walks
    the same tree of price minima and maxima as the search over bars. Beside
    each exit stands the one that bar closes alone would have given.
    """
    trades = checkpoint(dedup(ticks).select("trade_id", "symbol", "trade_time", "price", "qty"))
    # The checkpointed signals, with the number of trades up to each bar's end.
    sig = checkpoint(running(signals(bars_from_trades(trades)), SERIES, "trade_count", "trades_before"))
    entries = bracket_levels(candidates(sig, SERIES).withColumns({c: F.lit(float(params[c])) for c in BRACKET}))
    by_bar = first_exit(entries, sig.select(*SERIES, "bar_no", "open_time", "close"), SERIES, SERIES).select(
        *SERIES, "entry_time", "direction", "entry_price", *LEVELS, "_dir", "_lo", "_hi",
        F.col("exit_time").alias("bar_exit_time"), F.col("exit_price").alias("bar_exit_price"),
    )
    place = sig.select(*SERIES, F.col("open_time").alias("entry_time"), F.col("trades_before").cast("bigint").alias("_e"))
    exits = first_exit(by_bar.join(place, [*SERIES, "entry_time"]), checkpoint(numbered_trades(trades)), SERIES, SERIES)
    timed = exits.withColumns({
        "_e": F.unix_micros("entry_time") + HOUR_MICROS,
        "_x": F.unix_micros("exit_time"),
    })
    return one_at_a_time(timed, SERIES, BLOCK * HOUR_MICROS)


def tick_fill_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly signals of all symbols filled trade by trade, beside the exits that bar closes give."""
    return tick_fills(read_table(spark, folder, "ticks")).select(
        "symbol", "entry_time", "direction", "entry_price", *LEVELS, "exit_time", "exit_price", "exit_type", "bar_exit_time", "bar_exit_price"
    )
