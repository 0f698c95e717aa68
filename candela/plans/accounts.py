"""One account per quote currency that all its symbols trade from at the same time.

A trade is sized from the balance at its entry, and its profit joins the
balance at its exit, while other trades open and close in between. Time is
cut into blocks. What a block does to an account is linear in the balance at
its start and in the profits of trades that are still open then, so:

1. all blocks are worked out at once, with one column for each of these
   unknowns;
2. the blocks' short tables are followed in order, which gives every block its
   real starting values;
3. all blocks are walked through again, now with numbers.

Only boundary values of an account ever come together: its balance and one
profit for each trade held over a boundary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import DEFAULT_RISK, SERIES
from candela.operators.trades import BRACKET
from candela.plans import market
from candela.plans.engine import backtest
from candela.session import checkpoint
from candela.sources.tables import read_table

BLOCK_DAYS = 28
EFFECT_SCHEMA = "account string, block long, trade string, inputs array<string>, weights array<double>"
START_SCHEMA = "account string, block long, balance double, held array<string>, profits array<double>"
STEP_SCHEMA = "account string, trade string, balance_before double, balance_after double"


def walk(trades: pd.DataFrame, balance: np.ndarray, held: dict[str, np.ndarray]) -> tuple[np.ndarray, dict, dict, dict]:
    """Take an account through the entries and exits of one block, exits first at equal times.

    ``trades`` has each trade's profit per unit of balance, ``gain``, and its
    ``entry`` and ``exit`` times, null where they lie outside the block.
    Values are vectors of any one length. Returns the balance at the end, the
    profits still to come, and every entry's and exit's balance.
    """
    exits = trades[trades["exit"].notna()].groupby("exit")["trade"].agg(list)
    entries = trades[trades["entry"].notna()].groupby("entry")[["trade", "gain"]].agg(list)
    held, before, after = dict(held), {}, {}
    for time in sorted(set(exits.index) | set(entries.index)):
        if time in exits.index:
            balance = balance + sum(held.pop(t) for t in exits[time])
            after |= dict.fromkeys(exits[time], balance)
        if time in entries.index:
            for trade, gain in zip(*entries.loc[time]):
                before[trade], held[trade] = balance, gain * balance
    return balance, held, before, after


def _effects(key: tuple, trades: pd.DataFrame) -> pd.DataFrame:
    """A block's end balance, and the profits it leaves open, as weights of its unknown starting values."""
    inputs = trades.loc[trades["entry"].isna(), "trade"].tolist()
    basis = np.eye(len(inputs) + 1)
    balance, held, _, _ = walk(trades, basis[0], dict(zip(inputs, basis[1:])))
    rows = [(*key, None, inputs, balance), *((*key, trade, inputs, profit) for trade, profit in held.items())]
    return pd.DataFrame(rows, columns=["account", "block", "trade", "inputs", "weights"])


def _starts(initial: float):
    def follow(key: tuple, effects: pd.DataFrame) -> pd.DataFrame:
        balance, held, rows = initial, {}, []
        for block, lines in effects.groupby("block", sort=True):
            inputs = list(lines["inputs"].iloc[0])
            profits = [held.pop(t) for t in inputs]
            rows.append((*key, block, balance, inputs, profits))
            values = np.stack(lines["weights"].tolist()) @ np.array([balance, *profits])
            for trade, value in zip(lines["trade"], values):
                if trade is None:
                    balance = value
                else:
                    held[trade] = value
        return pd.DataFrame(rows, columns=["account", "block", "balance", "held", "profits"])

    return follow


def _steps(key: tuple, trades: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    s = start.iloc[0]
    _, _, before, after = walk(trades, np.array([s["balance"]]), {t: np.array([p]) for t, p in zip(s["held"], s["profits"])})
    rows = [(key[0], t, float(b[0]), None) for t, b in before.items()] + [(key[0], t, None, float(b[0])) for t, b in after.items()]
    return pd.DataFrame(rows, columns=["account", "trade", "balance_before", "balance_after"])


def shared_accounts(
    trades: DataFrame, account: str, initial: float = DEFAULT_RISK.initial_balance,
    fraction: float = DEFAULT_RISK.position_size_percent, block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Closed ``trades`` with the balances, size and profit that a common account per ``account`` gives them.

    ``trades`` holds ``symbol``, entry and exit times and prices, ``stop_loss``
    and ``_dir`` (1 or -1); a symbol has one trade per entry time, and every
    exit is later than its entry. Trades of a null account are left out.
    """
    move = F.col("_dir") * (F.col("exit_price") - F.col("entry_price"))
    risk = F.abs(F.col("entry_price") - F.col("stop_loss"))
    name = F.concat_ws(" ", "symbol", F.unix_micros("entry_time").cast("string"))
    trades = checkpoint(trades.where(F.col(account).isNotNull()).withColumns({"_trade": name, "_gain": fraction * move / risk}))
    block = lambda time: F.floor(F.unix_seconds(time) / (block_days * 86_400)).cast("bigint")

    def part(of: Column, entry: Column, exit_: Column) -> Column:
        return F.struct(of.alias("block"), entry.alias("entry"), exit_.alias("exit"))

    came, left = F.unix_micros("entry_time"), F.unix_micros("exit_time")
    first, last, none = block("entry_time"), block("exit_time"), F.lit(None).cast("bigint")
    parts = F.when(first == last, F.array(part(first, came, left))).otherwise(F.array(part(first, came, none), part(last, none, left)))
    events = checkpoint(
        trades.select(F.col(account).cast("string").alias("account"), F.col("_trade").alias("trade"), F.col("_gain").alias("gain"), F.explode(parts).alias("_p"))
        .select("account", "trade", "gain", "_p.*")
    )
    effects = events.groupBy("account", "block").applyInPandas(_effects, EFFECT_SCHEMA)
    starts = effects.groupBy("account").applyInPandas(_starts(initial), START_SCHEMA)
    steps = events.groupBy("account", "block").cogroup(starts.groupBy("account", "block")).applyInPandas(_steps, STEP_SCHEMA)
    balances = steps.groupBy(F.col("trade").alias("_trade")).agg(
        F.max("balance_before").alias("balance_before"), F.max("balance_after").alias("balance_after")
    )
    return trades.join(balances, "_trade").withColumn("position_size", F.col("balance_before") * fraction / risk).withColumn(
        "pnl", move * F.col("position_size")
    )


def shared_account_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Default trades of all listed hourly symbols, paid from one account per quote currency."""
    listed = read_table(spark, folder, "symbols").select("symbol", "quote_asset")
    bars = market.typed_bars(spark, folder).where("interval = '1h'").join(listed, "symbol", "left_semi")
    closed = backtest(bars).taken.where("_x is not null").join(listed, "symbol").drop(*BRACKET, *SERIES[1:])
    return shared_accounts(closed, "quote_asset").select(
        "quote_asset", "symbol", "entry_time", "exit_time", "direction", "balance_before", "position_size", "pnl", "balance_after"
    )
