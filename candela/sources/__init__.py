"""Readers that turn landed pages, ticks and requests into typed tables."""
