"""Streaming queries that count lookup hits and flag potentially stale lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setwarden.functions.times import HOUR_SECONDS, period_index
from setwarden.model import BUCKET_KEY, CACHE_REFRESH_SECONDS, MEMBER_KEY
from setwarden.operators import intake
from setwarden.operators.lookups import (
    IS_COMPLETE_LOOKUP,
    get_cache_invalidations,
    hourly_hits,
    stale_lookups,
)
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import (
    join_skewed,
    prefilter_by_keys,
    build_pushdown_filter,
    union_by_name,
)
from setwarden.plans.sizing import with_sized_shuffles
from setwarden.sources.membership import (
    InitialMembers,
    read_members_and_marks,
    read_members,
    seed_if_empty,
)
from setwarden.sources.store import TableChanges, Store, StoreVersion
from setwarden.streaming.batches import TimePartitionedTable, start_batch_commit_query

SEEN_LOOKUPS = TimePartitionedTable("seen_lookups", "ts")
HOURLY_HITS = TimePartitionedTable("hourly_hits", "hour_start", HOUR_SECONDS)
LOOKUPS_AND_CHANGES = TimePartitionedTable("lookups_and_changes", "ts")
STALE_LOOKUPS = TimePartitionedTable("stale_lookups", "ts")


def count_hits(
    lookups_df: DataFrame,
    initial_members: InitialMembers,
    store: Store,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain lookup and hit counts per hour and bucket, deduplicating on `lookup_id`.

    Lookups with a missing timestamp, bucket or value are quarantined. A new store is seeded with
    `initial_members`, sorted by bucket so that each batch reads only the buckets it references.
    """
    seed_if_empty(store, initial_members)
    quarantine = TimePartitionedTable("quarantine", "ts")

    def process_batch(batch: DataFrame, version: StoreVersion) -> TableChanges:
        new_df, _ = SEEN_LOOKUPS.first_deliveries(version, batch, "lookup_id")
        bucket_filter = build_pushdown_filter(new_df, "bucket_id")
        members_df = prefilter_by_keys(
            read_members(version, bucket_filter), new_df, MEMBER_KEY, new_df.count()
        )
        counts_df = hourly_hits(new_df.filter(IS_COMPLETE_LOOKUP), members_df)
        stored_df = read_members_and_marks(version).filter(bucket_filter)
        hits_df, hours = HOURLY_HITS.pin(
            with_sized_shuffles(counts_df, new_df, stored_df)
        )
        totals_df = HOURLY_HITS.increased(
            version, hits_df, ["hour_start", *BUCKET_KEY], hours
        )
        return {
            **SEEN_LOOKUPS.append(new_df.select("lookup_id", "ts")),
            **quarantine.append(new_df.filter(f"NOT ({IS_COMPLETE_LOOKUP})")),
            **HOURLY_HITS.replace_periods(totals_df, hours),
        }

    return start_batch_commit_query(lookups_df, store, process_batch, every=every)


def flag_stale_lookups(
    lookups_df: DataFrame,
    requests_df: DataFrame,
    store: Store,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per lookup made shortly after a change, regardless of arrival order.

    A stream-stream join would pair every lookup of a hot bucket with every change to it, and could
    only bound its state by dropping late rows. Instead, both streams are stored in one table, and
    each batch re-evaluates the lookups that are close to its rows in event time.
    """
    changes_df = get_cache_invalidations(
        intake.accepted(intake.check_requests(requests_df))
    )
    events_df = union_by_name(lookups_df.filter(IS_COMPLETE_LOOKUP), changes_df)
    return start_batch_commit_query(events_df, store, _flag_stale_batch, every=every)


def _flag_stale_batch(batch: DataFrame, version: StoreVersion) -> TableChanges:
    new_df = checkpoint(batch)
    history_df = LOOKUPS_AND_CHANGES.around(version, new_df, 2 * CACHE_REFRESH_SECONDS)
    # A cell is a time bin of one cache refresh interval. A new change affects lookups up to one bin
    # later, and a lookup depends on the changes in its own bin and the previous one.
    affected_lookups_df = _filter_nearby_events(
        history_df.filter("seq IS NULL"), new_df.filter("seq IS NOT NULL"), cells=(0, 1)
    )
    relevant_changes_df = _filter_nearby_events(
        history_df.filter("seq IS NOT NULL"), new_df, cells=(-1, 0, 1)
    )
    stale_df = stale_lookups(
        union_by_name(new_df.filter("seq IS NULL"), affected_lookups_df)
        .drop("seq")
        .distinct(),
        union_by_name(new_df.filter("seq IS NOT NULL"), relevant_changes_df).drop(
            "lookup_id"
        ),
    )
    stale_df, stale_days = STALE_LOOKUPS.pin(stale_df)
    upserted_df = STALE_LOOKUPS.upserted(version, stale_df, ["lookup_id"], stale_days)
    return {
        **LOOKUPS_AND_CHANGES.append(new_df),
        **STALE_LOOKUPS.replace_periods(upserted_df, stale_days),
    }


def _filter_nearby_events(
    events_df: DataFrame, reference_df: DataFrame, cells: tuple[int, ...]
) -> DataFrame:
    """Return the events near a `reference_df` row of the same bucket.

    `cells` lists the allowed offsets from the reference row's time bin, in cache refresh intervals.
    """
    time_bin = period_index("ts", CACHE_REFRESH_SECONDS)
    shifted_bins = F.explode(F.array(*(time_bin + offset for offset in cells)))
    join_keys_df = reference_df.select(
        *BUCKET_KEY, shifted_bins.alias("cell")
    ).distinct()
    return join_skewed(
        events_df.withColumn("cell", time_bin),
        join_keys_df,
        join_keys_df.columns,
        "left_semi",
    ).drop("cell")
