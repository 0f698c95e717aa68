"""DataFrame -> DataFrame operators over bar series: bars, indicators, signals, trades, metrics."""
