"""Shared constants: series keys, interval lengths and default parameters."""

from __future__ import annotations

from dataclasses import dataclass

# A series is one trading pair at one bar interval.
SERIES = ("symbol", "interval")

# Bar interval labels accepted by the exchange and their lengths in milliseconds.
INTERVAL_MS = {
    "1m": 60_000,
    "5m": 300_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
    "1d": 86_400_000,
}

# Values of a good bar element: open time, open, high, low, close, volume,
# close time, quote volume, trade count, taker buy base, taker buy quote, ignore.
KLINE_FIELDS = (
    "open_time_ms",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time_ms",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "ignore",
)

BAR_COLUMNS = ("open", "high", "low", "close", "volume")

# The 18 indicator columns in their published order.
INDICATOR_COLUMNS = (
    "donchian_high",
    "donchian_low",
    "donchian_middle",
    "adx",
    "atr",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_upper",
    "bb_middle",
    "bb_lower",
    "sma20",
    "sma50",
    "sma200",
    "stoch_k",
    "stoch_d",
    "obv",
)

DEFAULT_SYMBOL = "AXMUSDQ"
DEFAULT_GRID_ID = 1


@dataclass(frozen=True)
class IndicatorPeriods:
    """Window lengths of the indicator set; the defaults are the classic ones."""

    donchian: int = 20
    adx: int = 14
    atr: int = 14
    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    bollinger: int = 20
    bollinger_width: float = 2.0
    sma: tuple[int, ...] = (20, 50, 200)
    stoch: int = 14
    stoch_smooth: int = 3

    @property
    def lookback(self) -> int:
        """Longest trailing row window any indicator reads."""
        return max(
            self.donchian,
            self.bollinger,
            self.stoch + self.stoch_smooth,
            2 * self.adx + 1,
            self.atr + 1,
            max(self.sma),
            self.macd_slow + self.macd_signal,
        )


@dataclass(frozen=True)
class RiskParams:
    """One backtest parameter set: balance, risk fraction and ATR multipliers."""

    initial_balance: float = 10000.0
    position_size_percent: float = 0.02
    sl_multiplier: float = 2.0
    tp_multiplier: float = 3.0


DEFAULT_RISK = RiskParams()

# Values a grid falls back to when one of its lists is missing.
GRID_FALLBACK = {"position_size_percent": 0.04, "sl_multiplier": 1.5, "tp_multiplier": 3.0}

ADX_THRESHOLD = 25.0
PERIODS_PER_YEAR = 252

# Composite score weights for return, Sharpe ratio, win rate and (1 - drawdown).
SCORE_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
