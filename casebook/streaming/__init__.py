"""Incremental jobs fed by arriving rows (Structured Streaming)."""
