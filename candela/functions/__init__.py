"""Reusable column and layout building blocks for ordered series."""
