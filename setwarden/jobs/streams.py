"""Structured Streaming jobs that read the tables in a source directory as file streams.

Each job processes the files not yet ingested into its `output`, then returns the table it maintains.
If `every` is set to a trigger interval, such as "1 minute", the job runs indefinitely instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setwarden.jobs._inputs import SourceTables
from setwarden.sources.membership import read_members
from setwarden.sources.store import Store
from setwarden.sources.tables import stream_table
from setwarden.streaming import lookups, membership, metrics


def stream_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the membership as requests arrive, and record their `outcomes`."""
    store = Store(spark, output)
    load_members = SourceTables(spark, source).members
    requests = stream_table(spark, source, "requests", whole_backlog=True)
    membership.apply_request_stream(
        requests, load_members, store, every=every
    ).awaitTermination()
    return read_members(store.latest())


def stream_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the membership from the call log, handling late, out-of-order and duplicate calls."""
    store = Store(spark, output)
    calls = stream_table(spark, source, "call_log")
    load_members = SourceTables(spark, source).members
    membership.apply_call_stream(
        calls, load_members, store, every=every
    ).awaitTermination()
    return read_members(store.latest())


def stream_counters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the eight request counters per minute into `minute_counters`."""
    store = Store(spark, output)
    requests = stream_table(spark, source, "requests")
    metrics.count_requests(requests, store, every=every).awaitTermination()
    return metrics.MINUTE_COUNTERS.read(store)


def stream_error_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write `alerts` for ten-minute windows in which the request error rate exceeds 25%."""
    store = Store(spark, output)
    requests = stream_table(spark, source, "requests")
    metrics.raise_error_alerts(requests, store, every=every).awaitTermination()
    return metrics.ALERTS.read(store)


def stream_edit_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each bucket's changes into edit `sessions`, so its owner is notified once per session."""
    store = Store(spark, output)
    requests = stream_table(spark, source, "requests")
    metrics.track_edit_sessions(requests, store, every=every).awaitTermination()
    return metrics.SESSIONS.read(store)


def stream_counter_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Roll up server counter flushes into `hourly_counters`, handling late and duplicate events."""
    store = Store(spark, output)
    flushes = stream_table(spark, source, "counter_flushes")
    metrics.roll_up_flushes(flushes, store, every=every).awaitTermination()
    return metrics.HOURLY_COUNTERS.read(store)


def stream_lookup_hits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match incoming lookups against the members, and maintain `hourly_hits` per bucket."""
    store = Store(spark, output)
    lookup_stream = stream_table(spark, source, "lookups")
    lookups.count_hits(
        lookup_stream, SourceTables(spark, source).members, store, every=every
    ).awaitTermination()
    return lookups.HOURLY_HITS.read(store)


def stream_stale_lookups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write `stale_lookups`: lookups made so soon after a change that a cache may have been stale."""
    store = Store(spark, output)
    lookup_stream = stream_table(spark, source, "lookups")
    requests = stream_table(spark, source, "requests")
    lookups.flag_stale_lookups(
        lookup_stream, requests, store, every=every
    ).awaitTermination()
    return lookups.STALE_LOOKUPS.read(store).drop("ts")
