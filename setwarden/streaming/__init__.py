"""Structured Streaming queries that update a store's tables with exactly-once semantics."""
