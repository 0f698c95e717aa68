"""Whole jobs: bars to indicators, signals, trades, metrics, sweeps and served requests."""
