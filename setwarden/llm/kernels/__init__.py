"""Algorithms that run within a single Spark task on a bounded shard of the data."""
