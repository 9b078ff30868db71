"""The end state of an ordered log of changes, computed without sorting or replaying it.

All that matters about a value are its *marks*: the last `seq` that put it in, the last that
deleted it, and the last replace that listed it. A value ends up present if it was put after its
last delete and not before its bucket's last replace. Marks are maxima, so they combine before the
shuffle, and marks of different parts of a log merge in any order and any number of times.

`listed` always means one row per `seq`, `action` and member, as `intake.listings` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.model import BUCKET_KEY, DELETE, MEMBER_KEY, REPLACE
from setwarden.operators.intake import listings
from setwarden.plans.checkpoints import checkpoint_with_metrics
from setwarden.plans.joins import (
    join_skewed,
    can_broadcast,
    split_by_keys,
    prefilter_by_keys,
    union_by_name,
)

INSERTED, DELETED = "inserted", "deleted"

_BYTES_PER_ROW = 48
_SEQ_MARKER_CONDITIONS = {
    "put_seq": f"action != '{DELETE}'",
    "delete_seq": f"action = '{DELETE}'",
    "replace_seq": f"action = '{REPLACE}'",
}

# These also hold for a stored value without marks. Where changes share a seq, they mean that
# replace comes first, then add, then delete.
NOT_DELETED = "(delete_seq IS NULL OR put_seq > delete_seq) IS TRUE"
_NOT_CLEARED = "(cleared_seq IS NULL OR put_seq >= cleared_seq) IS TRUE"


def estimate_total_bytes() -> Column:
    """About how much memory some members, marks or operations take, as an aggregate."""
    return F.expr(
        f"coalesce(sum(coalesce(octet_length(bucket_value), 0) + {_BYTES_PER_ROW}L), 0)"
    )


def value_marks(listed: DataFrame, *also_by: str) -> DataFrame:
    """The marks of each listed value."""
    return listed.groupBy(*MEMBER_KEY, *also_by).agg(*_build_mark_aggregates())


def merge_change_marks(marks: DataFrame) -> DataFrame:
    """Reduce the marks of several parts of a log to one row per value."""
    return marks.groupBy(*MEMBER_KEY).agg(
        *(F.max(name).alias(name) for name in _SEQ_MARKER_CONDITIONS)
    )


def get_last_replace_seqs(changes: DataFrame) -> DataFrame:
    """The `cleared_seq` of each bucket that some requests or listings replace."""
    replaces = changes.filter(f"action = '{REPLACE}'")
    return replaces.groupBy(*BUCKET_KEY).agg(F.max("seq").alias("cleared_seq"))


class NetChange:
    """The net operations of a log, computed once and stored, to apply to any membership.

    Few operations are broadcast. With more, the members that they can't affect are told apart at
    the scan and are never shuffled. Of the others, those of replaced buckets are shuffled by
    bucket, and those that are listed by value.
    """

    def __init__(self, operations: DataFrame):
        self._operations, self._counts = checkpoint_with_metrics(
            operations.drop("last_seq"),
            listed=F.count("*"),
            edits=F.count_if(~F.col("cleared")),
            n_bytes=estimate_total_bytes(),
            cleared=F.approx_count_distinct(
                F.when(F.col("cleared"), F.xxhash64(*BUCKET_KEY))
            ),
        )
        self._cleared = self._operations.filter("cleared").select(*BUCKET_KEY)
        self._present = self._operations.filter("present").select(*MEMBER_KEY)

    def apply(self, members: DataFrame) -> DataFrame:
        """The membership after the change."""
        if can_broadcast(members.sparkSession, self._counts["n_bytes"]):
            spared = members.join(
                F.broadcast(self._cleared), list(BUCKET_KEY), "left_anti"
            )
            unlisted = spared.join(
                F.broadcast(self._operations), list(MEMBER_KEY), "left_anti"
            )
            return union_by_name(unlisted, self._present).select(*MEMBER_KEY)
        endangered, others = split_by_keys(
            members, self._cleared, BUCKET_KEY, self._counts["cleared"]
        )
        edits = self._operations.filter("NOT cleared")
        listed, untouched = split_by_keys(
            others, edits, MEMBER_KEY, self._counts["edits"]
        )
        spared = join_skewed(
            endangered, self._cleared.distinct(), BUCKET_KEY, "left_anti"
        )
        unlisted = union_by_name(listed, spared).join(
            edits, list(MEMBER_KEY), "left_anti"
        )
        return union_by_name(untouched, unlisted, self._present).select(*MEMBER_KEY)

    def difference(self, members: DataFrame) -> DataFrame:
        """The rows that `apply` inserts into or deletes from `members`, with that `change`."""
        endangered, others = split_by_keys(
            members, self._cleared, BUCKET_KEY, self._counts["cleared"]
        )
        dropped = self._cleared.distinct().withColumn("dropped", F.lit(True))
        affected = union_by_name(
            join_skewed(endangered, dropped, BUCKET_KEY),
            prefilter_by_keys(
                others, self._operations, MEMBER_KEY, self._counts["listed"]
            ),
        )
        return (
            union_by_name(affected, self._operations)
            .groupBy(*MEMBER_KEY)
            .agg(
                F.expr("any(present IS NULL) AS stored"),
                F.expr("coalesce(any(present), NOT any(dropped), true) AS stays"),
            )
            .filter("stored != stays")
            .selectExpr(*MEMBER_KEY, f"IF(stored, '{DELETED}', '{INSERTED}') AS change")
        )


def apply_requests(members: DataFrame, requests: DataFrame) -> DataFrame:
    """The membership after applying accepted requests in the order of their `seq`."""
    return NetChange(compute_net_operations(requests)).apply(members)


def apply_change_marks(members: DataFrame, marks: DataFrame) -> DataFrame:
    """The membership after the changes that `marks`, merged or not, sum up.

    This starts no job, and `members` is not shuffled while the marks are few.
    """
    unmarked = members.join(marks, list(MEMBER_KEY), "left_anti")
    undeleted = union_by_name(unmarked, merge_change_marks(marks)).filter(NOT_DELETED)
    return (
        join_skewed(undeleted, get_replace_seqs_from_marks(marks), BUCKET_KEY)
        .filter(_NOT_CLEARED)
        .select(*MEMBER_KEY)
    )


def compute_repair_operations(
    members: DataFrame, actual: DataFrame, meant: DataFrame
) -> DataFrame:
    """What to add or delete so that the `actual` requests' result becomes that of the `meant`."""
    return (
        union_by_name(
            apply_requests(members, meant).withColumn("balance", F.lit(1)),
            apply_requests(members, actual).withColumn("balance", F.lit(-1)),
        )
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("balance").alias("balance"))
        .filter("balance != 0")
        .selectExpr(*MEMBER_KEY, "IF(balance > 0, 'add', 'delete') AS repair")
    )


def compute_net_operations(requests: DataFrame) -> DataFrame:
    """One operation per value that stands for all accepted requests, whatever is stored.

    To apply them: empty the `cleared` buckets, insert the `present` values and remove the others.
    """
    return marks_to_operations(
        value_marks(listings(requests)), get_last_replace_seqs(requests)
    )


def marks_to_operations(marks: DataFrame, cleared: DataFrame) -> DataFrame:
    """The `net_operations` of merged marks, given the `cleared_seq` of each replaced bucket."""
    return (
        join_skewed(marks, cleared, BUCKET_KEY)
        .withColumn("last_seq", F.greatest("put_seq", "delete_seq"))
        .filter("cleared_seq IS NULL OR last_seq >= cleared_seq")
        .selectExpr(
            *MEMBER_KEY,
            "last_seq",
            f"{NOT_DELETED} AS present",
            "cleared_seq IS NOT NULL AS cleared",
        )
    )


def get_replace_seqs_from_marks(marks: DataFrame) -> DataFrame:
    """The `cleared_seq` of each bucket that marks, merged or not, show to be replaced."""
    replaced = marks.filter("replace_seq IS NOT NULL")
    return replaced.groupBy(*BUCKET_KEY).agg(F.max("replace_seq").alias("cleared_seq"))


def operations_to_marks(operations: DataFrame, seq: int) -> DataFrame:
    """Net operations as marks that all carry one `seq`, to order whole logs behind one another."""
    return operations.selectExpr(
        *MEMBER_KEY,
        f"IF(present, {seq}L, NULL) AS put_seq",
        f"IF(present, NULL, {seq}L) AS delete_seq",
        f"IF(cleared, {seq}L, NULL) AS replace_seq",
    )


def step_marks_to_operations(marks: DataFrame) -> DataFrame:
    """The net operations that one call of `operation_marks` was given."""
    return marks.selectExpr(
        *MEMBER_KEY,
        "put_seq IS NOT NULL AS present",
        "replace_seq IS NOT NULL AS cleared",
    )


def _build_mark_aggregates() -> list[Column]:
    return [
        F.expr(f"max(IF({applies}, seq, NULL)) AS {name}")
        for name, applies in _SEQ_MARKER_CONDITIONS.items()
    ]
