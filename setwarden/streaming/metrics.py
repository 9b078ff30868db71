"""Streaming metrics: request counters, error alerts, hourly rollups and edit sessions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setwarden.operators import counters, intake, traffic
from setwarden.plans.checkpoints import checkpoint
from setwarden.sources.store import TableChanges, Store, StoreVersion
from setwarden.streaming.batches import TimePartitionedTable, start_batch_commit_query

MINUTE_COUNTERS = TimePartitionedTable("minute_counters", "window_start")
ALERTS = TimePartitionedTable("alerts", "window_start")
SEEN_FLUSHES = TimePartitionedTable("seen_flushes", "window_start")
HOURLY_COUNTERS_PER_NODE = TimePartitionedTable(
    "hourly_counters_per_node", "hour_start"
)
HOURLY_COUNTERS = TimePartitionedTable("hourly_counters", "hour_start")
SESSIONS = TimePartitionedTable("sessions", "last_ts")


def count_requests(
    requests_df: DataFrame,
    store: Store,
    *,
    every: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the eight request counters per minute.

    State is one row per minute regardless of traffic. By default it is retained indefinitely, so
    late requests are never dropped. Setting `max_lateness`, such as "3 days", adds a watermark that
    lets Spark evict older windows.
    """

    def upsert_batch(batch: DataFrame, version: StoreVersion) -> TableChanges:
        updates_df, days = MINUTE_COUNTERS.pin(batch)
        upserted_df = MINUTE_COUNTERS.upserted(
            version, updates_df, ["window_start", "counter"], days
        )
        return MINUTE_COUNTERS.replace_periods(upserted_df, days)

    minute_counts_df = counters.count_per_interval(
        _check_request_stream(requests_df, max_lateness)
    )
    return start_batch_commit_query(
        minute_counts_df, store, upsert_batch, mode="update", every=every
    )


def raise_error_alerts(
    requests_df: DataFrame,
    store: Store,
    *,
    every: str | None = None,
    max_lateness: str | None = None,
    min_requests: int = 5,
    max_error_rate: float = 0.25,
) -> StreamingQuery:
    """Maintain one alert per sliding window whose error rate exceeds `max_error_rate`.

    An alert is retracted if later requests bring the window's error rate back within the threshold.
    See `count_requests` for state retention and `max_lateness`.
    """
    exceeds_threshold = (F.col("request_count") >= min_requests) & (
        F.col("error_rate") > max_error_rate
    )

    def upsert_batch(batch: DataFrame, version: StoreVersion) -> TableChanges:
        updates_df, days = ALERTS.pin(batch)
        windows_df = ALERTS.upserted(version, updates_df, ["window_start"], days)
        return ALERTS.replace_periods(windows_df.filter(exceeds_threshold), days)

    error_rates_df = traffic.compute_error_rates(
        _check_request_stream(requests_df, max_lateness)
    )
    return start_batch_commit_query(
        error_rates_df, store, upsert_batch, mode="update", every=every
    )


def _check_request_stream(
    requests_df: DataFrame, max_lateness: str | None
) -> DataFrame:
    if max_lateness:
        requests_df = requests_df.withWatermark("ts", max_lateness)
    return intake.check_requests(requests_df)


def roll_up_flushes(
    flushes_df: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly totals of the servers' counter flushes, deduplicating on `flush_id`."""

    def process_batch(batch: DataFrame, version: StoreVersion) -> TableChanges:
        new_df, days = SEEN_FLUSHES.first_deliveries(version, batch, "flush_id")
        increments_df = counters.aggregate_hourly_per_node(new_df)
        group_keys = ["hour_start", "counter", "node"]
        per_node_df = checkpoint(
            HOURLY_COUNTERS_PER_NODE.increased(version, increments_df, group_keys, days)
        )
        return {
            **SEEN_FLUSHES.append(new_df.select("flush_id", "window_start")),
            **HOURLY_COUNTERS_PER_NODE.replace_periods(per_node_df, days),
            **HOURLY_COUNTERS.replace_periods(
                counters.aggregate_hourly_totals(per_node_df), days
            ),
        }

    return start_batch_commit_query(flushes_df, store, process_batch, every=every)


def track_edit_sessions(
    requests_df: DataFrame, store: Store, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per bucket and edit session. A late request may merge two sessions.

    Spark's session windows would process each bucket in a single task, and would either drop late
    requests or re-emit every session in each batch. Merging into the stored sessions avoids these
    problems.
    """

    def merge_batch(batch: DataFrame, version: StoreVersion) -> TableChanges:
        edits_df = intake.accepted(intake.check_requests(batch))
        bursts_df, days = SESSIONS.pin(traffic.aggregate_edit_bursts(edits_df))
        # Only sessions ending on or after the day before the earliest new request can be extended.
        earliest_day = min(days, default=math.inf)
        days |= {
            day for day in version.periods(SESSIONS.name) if day >= earliest_day - 1
        }
        partial_sessions_df = bursts_df.unionByName(
            SESSIONS.stored(version, days, bursts_df)
        )
        return SESSIONS.replace_periods(
            traffic.merge_sessions(partial_sessions_df), days
        )

    return start_batch_commit_query(requests_df, store, merge_batch, every=every)
