"""candela: price-bar analytics on Spark.

Landed candle pages and raw trade ticks become typed OHLCV bars; bars gain
technical indicators, breakout signals, trade ledgers, equity curves and
performance metrics; parameter grids are swept over many series at once.
Every step is a DataFrame -> DataFrame function keyed by the series columns,
so one lazy plan covers every symbol and interval.
"""

__version__ = "0.1.0"
