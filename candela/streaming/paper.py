"""Paper trading on the live trade stream, with one account per symbol kept as stream state.

Two streams work one after the other. The first turns trade messages into
hourly bars and stores each bar once its allowance for late messages has
passed. The second reads the stored bars, in order and once each. Its state
holds all that a symbol's later bars need: the running values of the
indicators behind the breakout signal, the open position and the balance. An
entry is reported when its bar is final and an exit likewise, each as an
appended row, so nothing reported ever changes. A stream's checkpoint commits
its state and output together: after a stop, both go on where they were, with
positions and balances intact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field, fields

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import ADX_THRESHOLD, DEFAULT_RISK, IndicatorPeriods, RiskParams
from candela.session import run_folder
from candela.sources.tables import start_table, table_glob
from candela.streaming.ticks import BAR_SCHEMA, TICK_SCHEMA, close_feed, run_tick_bars

P = IndicatorPeriods()
TRADE_SCHEMA = (
    "symbol string, seq int, entry_time timestamp, direction string, entry_price double, stop_loss double, take_profit double, "
    "position_size double, exit_time timestamp, exit_price double, exit_type string, pnl double, balance_after double"
)
TRADE_COLS = [c.split()[0] for c in TRADE_SCHEMA.split(", ")]
STATE_SCHEMA = (
    "balance double, bars long, last_bar long, close double, highs array<double>, lows array<double>, atr double, up double, down double, "
    "adx double, seq int, entry_time long, side int, entry double, stop double, target double, size double"
)


@dataclass
class Account:
    """One symbol's indicators, position and balance after its latest bar; times are microseconds since the epoch."""

    balance: float
    bars: int = 0
    last_bar: int | None = None
    close: float = 0.0
    highs: list[float] = field(default_factory=list)  # of the latest bars, as many as the channel spans
    lows: list[float] = field(default_factory=list)
    atr: float = 0.0  # this and the next three are sums until their first average is due
    up: float = 0.0
    down: float = 0.0
    adx: float = 0.0
    seq: int = 0
    entry_time: int | None = None  # null while no position is open
    side: int = 0
    entry: float = 0.0
    stop: float = 0.0
    target: float = 0.0
    size: float = 0.0

    def indicators(self, high: float, low: float) -> tuple[float, float]:
        """Directional movement up and down since the bar before."""
        rise, fall = high - self.highs[-1], self.lows[-1] - low
        return max(rise, 0.0) if rise > fall else 0.0, max(fall, 0.0) if fall > rise else 0.0

    def signal(self, high: float, low: float, close: float) -> int:
        """Take in one bar; 1 or -1 if it breaks out of the channel before it in a strong trend, else 0."""
        self.bars += 1
        n, before = self.bars, self.close
        true_range = high - low if n == 1 else max(high - low, abs(high - before), abs(low - before))
        self.atr = smoothed(self.atr, true_range, n, P.atr)
        if n > 1:
            up, down = self.indicators(high, low)
            self.up, self.down = smoothed(self.up, up, n - 1, P.adx), smoothed(self.down, down, n - 1, P.adx)
        if n > P.adx:
            total = self.up + self.down
            self.adx = smoothed(self.adx, 100 * abs(self.up - self.down) / total if total else 0.0, n - P.adx, P.adx)
        found = 0
        if n > P.donchian and n >= 2 * P.adx and self.adx >= ADX_THRESHOLD:
            top, bottom = max(self.highs), min(self.lows)
            found = 1 if close > top >= before else -1 if close < bottom <= before else 0
        self.highs, self.lows = [*self.highs, high][-P.donchian:], [*self.lows, low][-P.donchian:]
        self.close = close
        return found

    def trade(self, symbol: str, time: int, high: float, low: float, close: float, risk: RiskParams) -> tuple | None:
        """Take in one bar; the row to report if it opens or closes a position."""
        side, self.last_bar = self.signal(high, low, close), time
        if self.entry_time is not None:
            stopped = (close - self.stop) * self.side <= 0
            if not stopped and (close - self.target) * self.side < 0:
                return None
            pnl = self.side * (close - self.entry) * self.size
            self.balance += pnl
            row = self.row(symbol, time, close, "stop_loss" if stopped else "take_profit", pnl, self.balance)
            self.entry_time = None
            return row
        if not side or not self.atr > 0:
            return None
        self.seq, self.entry_time, self.side, self.entry = self.seq + 1, time, side, close
        self.stop, self.target = close - side * risk.sl_multiplier * self.atr, close + side * risk.tp_multiplier * self.atr
        self.size = self.balance * risk.position_size_percent / abs(close - self.stop)
        return self.row(symbol, None, None, None, None, None)

    def row(self, symbol: str, exit_time: int | None, *exit_: object) -> tuple:
        times = pd.to_datetime([self.entry_time, exit_time], unit="us")
        return (symbol, self.seq, times[0], "BUY" if self.side == 1 else "SELL", self.entry, self.stop, self.target, self.size, times[1], *exit_)


def smoothed(value: float, x: float, k: int, n: int) -> float:
    """Wilder's average after its ``k``-th term: a sum before the ``n``-th, the mean at it, smoothed from then on."""
    if k < n:
        return value + x
    return (value + x) / n if k == n else (value * (n - 1) + x) / n


def traded(symbol: str, account: Account, bars: pd.DataFrame, risk: RiskParams) -> pd.DataFrame:
    """Rows to report for a symbol's next final bars."""
    rows = [
        account.trade(symbol, b.time, b.high, b.low, b.close, risk) for b in bars.sort_values("time").itertuples()
    ]
    return pd.DataFrame([r for r in rows if r], columns=TRADE_COLS)


def _bar_values(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", F.unix_micros("open_time").alias("time"), "high", "low", "close")


def paper_trades(bars: DataFrame, risk: RiskParams = DEFAULT_RISK) -> DataFrame:
    """Entries and exits as rows appended for a stream of final bars."""

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        account = Account(*state.get) if state.exists else Account(risk.initial_balance)
        rows = traded(key[0], account, pd.concat(batches), risk)
        state.update(astuple(account))
        if len(rows):
            yield rows

    return _bar_values(bars).groupBy("symbol").applyInPandasWithState(update, TRADE_SCHEMA, STATE_SCHEMA, "append", "NoTimeout")


def trades_of(reports: DataFrame) -> DataFrame:
    """One row per trade from its reports: the exit's, or the entry's while it is open."""
    rest = F.struct(*TRADE_COLS[2:])
    return reports.groupBy("symbol", "seq").agg(F.max_by(rest, F.col("exit_time").isNotNull()).alias("_t")).select("symbol", "seq", "_t.*")


def accounts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every symbol's account as the stream last committed it."""
    stored = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return stored.select(F.col("key.symbol").alias("symbol"), *[F.col(f"value.groupState.{f.name}").alias(f.name) for f in fields(Account)])


def run_paper_trades(
    spark: SparkSession,
    source: str,
    out: str,
    lateness_minutes: int = 10,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    end_of_feed: bool = False,
    risk: RiskParams = DEFAULT_RISK,
) -> DataFrame:
    """Trade on the tick files in ``source`` that have not been read yet; return all trades so far.

    ``out`` receives the bars, the reported entries and exits and the checkpoints. With
    ``end_of_feed`` the bars still inside their allowance are traded too, on
    copies of the accounts: neither they nor their trades are stored, so a
    feed that goes on finds everything as it was.
    """
    bars = run_tick_bars(spark, source, f"{out}/feed", "1h", lateness_minutes, files_per_batch, file_glob)
    start_table(spark, f"{out}/reports", TRADE_SCHEMA)
    # All bars stored since the last run make one batch: parts of a stored batch hold no order among them.
    stored = spark.readStream.schema(f"{BAR_SCHEMA}, trade_count bigint").parquet(f"{out}/feed/bars")
    query = (
        paper_trades(stored, risk)
        .writeStream.format("parquet").option("path", f"{out}/reports").option("checkpointLocation", f"{out}/_checkpoints/accounts")
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    reports = spark.read.schema(TRADE_SCHEMA).parquet(f"{out}/reports")
    if not end_of_feed:
        return trades_of(reports)
    held = accounts(spark, f"{out}/_checkpoints/accounts")
    messages = spark.read.schema(TICK_SCHEMA).parquet(table_glob(source, file_glob))
    closing = _bar_values(close_feed(messages, bars, "1h", lateness_minutes))

    def close(key, account: pd.DataFrame, rest: pd.DataFrame) -> pd.DataFrame:
        state = Account(*account.iloc[0, 1:]) if len(account) else Account(risk.initial_balance)
        state.highs, state.lows = list(state.highs), list(state.lows)
        state.entry_time = None if pd.isna(state.entry_time) else int(state.entry_time)
        return traded(key[0], state, rest, risk)

    last = held.groupBy("symbol").cogroup(closing.groupBy("symbol")).applyInPandas(close, TRADE_SCHEMA)
    return trades_of(reports.unionByName(last))


def stream_paper_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Paper trades of every symbol from the tick stream, with a 10-minute lateness allowance."""
    out = run_folder(spark, "stream_paper_trades")
    return run_paper_trades(spark, folder, out, file_glob="ticks.parquet", end_of_feed=True)
