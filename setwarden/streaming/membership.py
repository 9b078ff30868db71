"""Incrementally update a store's membership from a stream of requests or logged calls.

Each batch reads only the buckets it references and writes only its own change marks, which become
visible to readers as soon as the batch is committed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setwarden.model import BUCKET_KEY, MEMBER_KEY
from setwarden.operators import intake
from setwarden.operators.compaction import (
    marks_to_operations,
    get_replace_seqs_from_marks,
    merge_change_marks,
    compute_net_operations,
    value_marks,
)
from setwarden.operators.replay import RequestLog, compute_request_outcomes
from setwarden.operators.sets import bucket_sizes
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import join_skewed, build_pushdown_filter, union_by_name
from setwarden.sources.membership import (
    BUCKET_SORT_COLUMNS,
    BUCKET_SIZES_TABLE,
    SNAPSHOT_TABLE,
    STEPS_PER_COMPACTION,
    InitialMembers,
    build_incremental_changes,
    read_members,
    seed_if_empty,
)
from setwarden.sources.store import TableChanges, Store, StoreVersion, append, replace
from setwarden.streaming.batches import TimePartitionedTable, start_batch_commit_query

OUTCOMES_TABLE = "outcomes"
CALL_MARKS_TABLE = "call_marks"
QUARANTINE = TimePartitionedTable("quarantine", "ts")


def apply_request_stream(
    requests_df: DataFrame,
    initial_members: InitialMembers,
    store: Store,
    *,
    every: str | None = None,
    compact_after: int = STEPS_PER_COMPACTION,
) -> StreamingQuery:
    """Apply requests and record their outcomes, in batch order and by `seq` within a batch.

    A new store is seeded with `initial_members`. Bucket sizes are stored alongside the membership,
    so computing a batch's outcomes never counts or shuffles a large bucket. Every `compact_after`
    batches, the pending change marks are compacted into a new snapshot.
    """
    seed_if_empty(store, initial_members)
    return start_batch_commit_query(
        requests_df, store, partial(_apply_request_batch, compact_after), every=every
    )


def _apply_request_batch(
    compact_after: int, batch: DataFrame, version: StoreVersion
) -> TableChanges:
    request_log = RequestLog(intake.check_requests(batch))
    bucket_filter = build_pushdown_filter(request_log.accepted, "bucket_id")
    members_df = read_members(version, bucket_filter, request_log.maybe_listed)
    old_sizes_df = _load_bucket_sizes(version)
    current_sizes_df = _get_latest_sizes(
        request_log.maybe_edited(old_sizes_df.filter(bucket_filter))
    )
    outcomes_df = checkpoint(
        compute_request_outcomes(members_df, request_log, current_sizes_df)
    )
    new_sizes_df = (
        outcomes_df.filter("status = 1")
        .groupBy(*BUCKET_KEY)
        .agg(F.max_by("size_after", "seq").alias("value_count"))
        .withColumn("as_of", F.lit(version.number))
    )
    membership_changes = build_incremental_changes(
        version, compute_net_operations(request_log.accepted), compact_after
    )
    if SNAPSHOT_TABLE in membership_changes or BUCKET_SIZES_TABLE not in version.tables:
        sizes_write = replace(
            _get_latest_sizes(union_by_name(old_sizes_df, new_sizes_df)),
            sort_by=BUCKET_SORT_COLUMNS,
        )
    else:
        sizes_write = append(new_sizes_df, sort_by=BUCKET_SORT_COLUMNS)
    return {
        **membership_changes,
        **QUARANTINE.append(request_log.rejected),
        OUTCOMES_TABLE: append(outcomes_df),
        BUCKET_SIZES_TABLE: sizes_write,
    }


def _load_bucket_sizes(version: StoreVersion) -> DataFrame:
    if BUCKET_SIZES_TABLE in version.tables:
        return version.read(BUCKET_SIZES_TABLE)
    return checkpoint(bucket_sizes(read_members(version)).withColumn("as_of", F.lit(0)))


def _get_latest_sizes(sizes_df: DataFrame) -> DataFrame:
    return sizes_df.groupBy(*BUCKET_KEY).agg(
        F.max_by("value_count", "as_of").alias("value_count"),
        F.max("as_of").alias("as_of"),
    )


def apply_call_stream(
    calls_df: DataFrame,
    initial_members: InitialMembers,
    store: Store,
    *,
    every: str | None = None,
    compact_after: int = STEPS_PER_COMPACTION,
) -> StreamingQuery:
    """Apply logged calls in call ID order, tolerating late and duplicate deliveries.

    Change marks carry the call IDs and can be merged in any order, so late calls are sequenced
    correctly. The `call_marks` table retains them for this purpose only. Membership readers never
    need it: each batch also writes its own changes, which are compacted into a new snapshot every
    `compact_after` batches.
    """
    seed_if_empty(store, initial_members)
    return start_batch_commit_query(
        calls_df, store, partial(_merge_call_batch, compact_after), every=every
    )


def _merge_call_batch(
    compact_after: int, batch: DataFrame, version: StoreVersion
) -> TableChanges:
    request_log = RequestLog(intake.check_calls(batch))
    new_rejected_df, _ = QUARANTINE.first_deliveries(
        version, request_log.rejected, "seq"
    )
    new_marks_df = checkpoint(value_marks(request_log.listings))
    old_marks_df = (
        version.read(CALL_MARKS_TABLE)
        if CALL_MARKS_TABLE in version.tables
        else new_marks_df.limit(0)
    )
    if len(version.folders(CALL_MARKS_TABLE)) >= compact_after:
        marks_write = replace(
            merge_change_marks(union_by_name(old_marks_df, new_marks_df)),
            sort_by=BUCKET_SORT_COLUMNS,
        )
    else:
        marks_write = append(new_marks_df, sort_by=BUCKET_SORT_COLUMNS)
    relevant_marks_df = request_log.maybe_edited(
        old_marks_df.filter(build_pushdown_filter(new_marks_df, "bucket_id"))
    )
    return {
        **build_incremental_changes(
            version,
            _compute_late_operations(relevant_marks_df, new_marks_df),
            compact_after,
        ),
        **QUARANTINE.append(new_rejected_df),
        CALL_MARKS_TABLE: marks_write,
    }


def _compute_late_operations(
    old_marks_df: DataFrame, new_marks_df: DataFrame
) -> DataFrame:
    """Compute the operations that apply the new marks to a membership that reflects the old ones.

    A bucket replaced by the new marks is rebuilt from all of its marks. In other buckets, only the
    values in the new marks can change, and an earlier replace must not clear the bucket again.
    """
    all_marks_df = union_by_name(old_marks_df, new_marks_df)
    operations_df = marks_to_operations(
        merge_change_marks(all_marks_df), get_replace_seqs_from_marks(all_marks_df)
    ).drop("cleared")
    affected_keys_df = new_marks_df.select(*MEMBER_KEY, F.lit(True).alias("listed"))
    return (
        join_skewed(
            operations_df, get_replace_seqs_from_marks(new_marks_df), BUCKET_KEY
        )
        .join(affected_keys_df, list(MEMBER_KEY), "left")
        .filter("listed OR cleared_seq IS NOT NULL")
        .selectExpr(*MEMBER_KEY, "present", "cleared_seq IS NOT NULL AS cleared")
    )
