"""Structured Streaming rollups of the stock movement log."""
