"""Membership storage: a snapshot partitioned by env, plus the change marks appended since.

One-off jobs write a new snapshot. That is too expensive for every step of a stream or daily run,
so those only append change marks, and `read_members` merges the pending marks on read. Each mark
carries the number of its base version, which gives a total order across the steps of all jobs.
All files are sorted by bucket, so reads of a few buckets can skip the remaining data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from setwarden.model import MEMBER_KEY
from setwarden.operators.compaction import (
    NetChange,
    marks_to_operations,
    get_replace_seqs_from_marks,
    merge_change_marks,
    operations_to_marks,
    apply_change_marks,
    step_marks_to_operations,
    estimate_total_bytes,
)
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import union_by_name
from setwarden.plans.sizing import estimate_task_count
from setwarden.sources.store import TableChanges, Store, StoreVersion, append, replace

SNAPSHOT_TABLE = "members"
PENDING_MARKS_TABLE = "pending_marks"
# Optional table of bucket sizes. Any membership change that doesn't refresh it drops it.
BUCKET_SIZES_TABLE = "bucket_sizes"

BUCKET_SORT_COLUMNS = ("bucket_id",)
STEPS_PER_COMPACTION = 20
# Compaction is worth its cost when there are at most this many members per pending mark.
MEMBERS_PER_MARK = 10

# Seed members for a new store, or a function that loads them lazily.
InitialMembers = DataFrame | Callable[[], DataFrame]


def read_members(
    version: StoreVersion,
    bucket_filter: Column | str = "true",
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a version's members that match `bucket_filter`, a predicate on `env` and `bucket_id`.

    Callers that need only a few values can `prefilter` the snapshot to keep the rest out of the join.
    """
    members = prefilter(version.read(SNAPSHOT_TABLE).filter(bucket_filter))
    if not version.folders(PENDING_MARKS_TABLE):
        return members
    return apply_change_marks(
        members, version.read(PENDING_MARKS_TABLE).filter(bucket_filter)
    )


def read_members_and_marks(version: StoreVersion) -> DataFrame:
    """Union the snapshot and pending marks, a cheap upper bound on the size of `read_members`."""
    members = version.read(SNAPSHOT_TABLE)
    return (
        union_by_name(members, version.read(PENDING_MARKS_TABLE))
        if version.folders(PENDING_MARKS_TABLE)
        else members
    )


def read_current_members(
    version: StoreVersion, fallback: Callable[[], DataFrame]
) -> DataFrame:
    """Read the stored membership, or return `fallback()` if the store has none yet."""
    if SNAPSHOT_TABLE not in version.tables:
        return fallback()
    return (
        _apply_pending_marks(version)
        if version.folders(PENDING_MARKS_TABLE)
        else read_members(version)
    )


def compact_if_needed(version: StoreVersion) -> StoreVersion:
    """Return `version`, staging a new snapshot if many marks are pending. Its next commit publishes it.

    Without compaction, every pass over the membership would shuffle all members to join the marks.
    """
    n_marks = (
        version.read(PENDING_MARKS_TABLE).count()
        if version.folders(PENDING_MARKS_TABLE)
        else 0
    )
    if not n_marks or n_marks * MEMBERS_PER_MARK < version.read(SNAPSHOT_TABLE).count():
        return version
    changes = build_snapshot_changes(_apply_pending_marks(version))
    staged = version.stage(
        {name: change for name, change in changes.items() if name != BUCKET_SIZES_TABLE}
    )
    return StoreVersion(version.store, version.number, staged.tables, version.note)


def build_snapshot_changes(members: DataFrame) -> TableChanges:
    """Build the table changes that overwrite a store's entire membership with `members`."""
    snapshot_change = replace(members, partition_by="env", sort_by=BUCKET_SORT_COLUMNS)
    return {
        SNAPSHOT_TABLE: snapshot_change,
        PENDING_MARKS_TABLE: None,
        BUCKET_SIZES_TABLE: None,
    }


def seed_if_empty(store: Store, members: InitialMembers) -> StoreVersion:
    """Return the store's latest version, first seeding it with `members` if it has no membership."""
    version = store.latest()
    if SNAPSHOT_TABLE in version.tables:
        return version
    seed_df = members if isinstance(members, DataFrame) else members()
    return version.commit(
        build_snapshot_changes(
            _cluster_by_bucket(seed_df, sized_like=seed_df).distinct()
        )
    )


def build_incremental_changes(
    version: StoreVersion,
    operations: DataFrame,
    compact_after: int = STEPS_PER_COMPACTION,
) -> TableChanges:
    """Build the table changes that apply net `operations` to a version's membership.

    Every `compact_after` steps, the pending marks are compacted into a new snapshot.
    """
    marks = operations_to_marks(operations, version.number)
    pending_steps = len(version.folders(PENDING_MARKS_TABLE))
    if pending_steps + 1 < compact_after:
        return {
            PENDING_MARKS_TABLE: append(marks, sort_by=BUCKET_SORT_COLUMNS),
            BUCKET_SIZES_TABLE: None,
        }
    members = version.read(SNAPSHOT_TABLE)
    marks = checkpoint(marks)
    all_marks = (
        union_by_name(version.read(PENDING_MARKS_TABLE), marks)
        if pending_steps
        else marks
    )
    updated_members = apply_change_marks(members, all_marks)
    return build_snapshot_changes(
        _cluster_by_bucket(
            updated_members, sized_like=union_by_name(members, all_marks)
        )
    )


def _apply_pending_marks(version: StoreVersion) -> DataFrame:
    """Apply a version's pending marks to its full snapshot without shuffling unaffected members."""
    marks = version.read(PENDING_MARKS_TABLE)
    if len(version.folders(PENDING_MARKS_TABLE)) == 1:
        operations = step_marks_to_operations(marks)
    else:
        operations = marks_to_operations(
            merge_change_marks(marks), get_replace_seqs_from_marks(marks)
        )
    return NetChange(operations).apply(version.read(SNAPSHOT_TABLE))


def _cluster_by_bucket(members: DataFrame, sized_like: DataFrame) -> DataFrame:
    """Range-partition `members` to minimise files per bucket, splitting very large buckets by value.

    Partition size is bounded using `sized_like`, which should be cheap to read and at least as
    large as `members`.
    """
    num_partitions = estimate_task_count(
        members.sparkSession, sized_like.agg(estimate_total_bytes()).first()[0]
    )
    return members.repartitionByRange(num_partitions, *MEMBER_KEY)
