"""Bulk jobs that operate on whole buckets and on large uploads staged as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setwarden.jobs._inputs import SourceTables
from setwarden.model import ADD, DELETE, MEMBER_KEY, REPLACE
from setwarden.operators import compaction, sets, uploads
from setwarden.sources.membership import (
    read_current_members,
    read_members,
    build_snapshot_changes,
)
from setwarden.sources.store import Store, append

UPLOAD_QUARANTINE = "upload_quarantine"


def scan_members(spark: SparkSession, source: str) -> DataFrame:
    """Read the stored values of the selected buckets."""
    inputs = SourceTables(spark, source)
    return sets.select_buckets(inputs.members(), inputs.table("bucket_picks"))


def bucket_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the values in each selected bucket, returning 0 for empty buckets."""
    inputs = SourceTables(spark, source)
    return sets.count_bucket_values(inputs.members(), inputs.table("bucket_picks"))


def bucket_add(spark: SparkSession, source: str) -> DataFrame:
    """Return the membership after applying all staged adds."""
    return sets.add_values(
        SourceTables(spark, source).members(), _read_staged_uploads(spark, source, ADD)
    )


def bucket_delete(spark: SparkSession, source: str) -> DataFrame:
    """Return the membership after applying all staged deletes."""
    return sets.delete_values(
        SourceTables(spark, source).members(),
        _read_staged_uploads(spark, source, DELETE),
    )


def bucket_replace(spark: SparkSession, source: str) -> DataFrame:
    """Return the membership after applying each bucket's latest staged replacement."""
    latest_df = uploads.get_latest_uploads(_read_staged_uploads(spark, source, REPLACE))
    return sets.replace_values(SourceTables(spark, source).members(), latest_df)


def add_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report what the staged adds insert into each bucket, and its resulting size.

    Writes all submitted values to `echo`, one per row because a bucket's list can be very large.
    """
    submitted_df = Store(spark, output).save(
        "echo", _read_staged_uploads(spark, source, ADD).select(*MEMBER_KEY).distinct()
    )
    return sets.build_add_report(SourceTables(spark, source).members(), submitted_df)


def delete_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each bucket's size before and after the staged deletes, and its deleted row count."""
    return sets.build_delete_report(
        SourceTables(spark, source).members(),
        _read_staged_uploads(spark, source, DELETE),
    )


def replace_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each bucket's current size and the size of its latest staged replacement."""
    latest_df = uploads.get_latest_uploads(_read_staged_uploads(spark, source, REPLACE))
    return sets.build_replace_report(
        SourceTables(spark, source).members(), latest_df, "upload_id"
    )


def merge_staged_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all staged uploads in upload id order and return the net changes.

    Within an upload, the order is replace, add, delete. Starts from the membership in `output` if
    one exists. Writes `members` and appends invalid rows to `upload_quarantine`.
    """
    inputs = SourceTables(spark, source)
    version = Store(spark, output).latest()
    members_df = read_current_members(version, inputs.members)
    staged_df = inputs.table("staged_values")
    valid_df = uploads.get_valid_uploads(staged_df).withColumnRenamed(
        "upload_id", "seq"
    )
    marks_df = compaction.value_marks(valid_df)
    last_replace_df = compaction.get_last_replace_seqs(valid_df)
    net_change = compaction.NetChange(
        compaction.marks_to_operations(marks_df, last_replace_df)
    )
    invalid_df = uploads.get_invalid_uploads(staged_df)
    if UPLOAD_QUARANTINE in version.tables:
        invalid_df = invalid_df.exceptAll(version.read(UPLOAD_QUARANTINE))
    version.commit(
        {
            **build_snapshot_changes(net_change.apply(members_df)),
            UPLOAD_QUARANTINE: append(invalid_df),
        }
    )
    return net_change.difference(members_df)


def promote_dev_buckets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Promote the selected dev buckets by overwriting the corresponding prod buckets.

    Starts from the membership in `output` if one exists. Writes `members`.
    """
    inputs = SourceTables(spark, source)
    version = Store(spark, output).latest()
    members_df = read_current_members(version, inputs.members)
    buckets_df = inputs.table("bucket_picks")
    return read_members(
        version.commit(
            build_snapshot_changes(sets.promote_buckets(members_df, buckets_df))
        )
    )


def restore_from_copy(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Atomically overwrite the membership with the valid rows of an unvalidated copy.

    Writes valid rows to `members` and invalid rows to `quarantine`.
    """
    copy_df = SourceTables(spark, source).table("member_copy")
    restored_df = uploads.get_valid_members(copy_df).distinct()
    changes = {
        **build_snapshot_changes(restored_df),
        "quarantine": uploads.get_invalid_members(copy_df),
    }
    return read_members(Store(spark, output).commit(changes))


def _read_staged_uploads(spark: SparkSession, source: str, action: str) -> DataFrame:
    return uploads.get_valid_uploads(
        SourceTables(spark, source).table("staged_values"), action
    )
