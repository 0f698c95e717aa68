"""Structured Streaming jobs: tick bars with a lateness allowance, kline upserts and live signals."""
