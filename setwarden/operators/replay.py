"""Replay requests in sequence order, computing the state around each one for all buckets at once.

There is no per-request loop. A value is in its bucket just before a request if the previous event
for that value inserted it and no replace has occurred since. One ordered scan per bucket finds the
replaces, one per value finds the previous event, and running totals give the bucket sizes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.model import ADD, BUCKET_KEY, DELETE, MEMBER_KEY, REPLACE
from setwarden.operators import intake
from setwarden.operators.sets import bucket_sizes
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint_with_metrics
from setwarden.plans.joins import join_skewed, prefilter_by_keys, union_by_name
from setwarden.plans.scans import WindowOrdering, ScanStage

# Whether a value is still present, given its previous event (`last_mention`) and the last replace.
IS_STILL_PRESENT = "(last_mention.present AND (cleared_seq IS NULL OR last_mention.seq >= cleared_seq)) IS TRUE"
_WAS_PRESENT = f"(seq IS NOT NULL AND {IS_STILL_PRESENT})"
# Deduplicate stored members by keeping only the last row of each.
_IS_NOT_DUPLICATE = "(next_mention IS NULL OR next_mention.seq IS NOT NULL)"
INSERTS_VALUE = f"(present AND NOT {_WAS_PRESENT} AND {_IS_NOT_DUPLICATE})"


class RequestLog:
    """Validated requests, cleaned once and checkpointed for reuse across replay passes."""

    def __init__(self, validated_requests: DataFrame):
        required_columns = {*intake.ACCEPTED_COLUMNS, *intake.ERROR_COLUMNS}
        raw_only_if_rejected = {
            name: F.expr(f"IF(error_id IS NULL, NULL, `{name}`)")
            for name in validated_requests.columns
            if name not in required_columns
        }
        self.requests, metrics = checkpoint_with_metrics(
            validated_requests.withColumns(raw_only_if_rejected),
            accepted=F.count("values"),
            listed=F.sum(F.array_size("values")),
        )
        self.accepted_count = metrics["accepted"]
        self.listed_count = metrics["listed"]
        self.accepted = intake.accepted(self.requests)
        self.rejected = intake.rejected(self.requests)
        self.listings = intake.listings(self.accepted)

    @cached_property
    def by_bucket(self) -> WindowOrdering:
        """Window ordering of requests, partitioned by bucket and ordered by `seq`."""
        return WindowOrdering.plan(
            self.accepted, BUCKET_KEY, ["seq"], self.accepted_count
        )

    @cached_property
    def by_value(self) -> WindowOrdering:
        """Window ordering of listings per value. A value can only be a hot key if its bucket is."""
        if not self.by_bucket.has_hot_keys:
            return WindowOrdering(MEMBER_KEY, ["seq"])
        return WindowOrdering.plan(
            self.listings, MEMBER_KEY, ["seq"], self.listed_count
        )

    @cached_property
    def has_heavy_bucket(self) -> bool:
        """Whether any bucket lists too many values for one task, regardless of request count."""
        return scans.has_hot_key(
            self.accepted, BUCKET_KEY, F.size("values"), self.listed_count
        )

    def scan_buckets(self, requests: DataFrame, *stages: ScanStage) -> DataFrame:
        """Run an ordered scan per bucket over accepted requests and any rows without a `seq`.

        Returns only the request rows. If a bucket has too many values for one task, `values` is
        dropped before the scan and joined back on `seq`, which distributes it evenly.
        """
        if not self.has_heavy_bucket:
            return self.by_bucket.scan(requests, *stages).filter("seq IS NOT NULL")
        scanned = self.by_bucket.scan(
            self.by_bucket.pin(requests.drop("values")), *stages
        )
        num_partitions = int(
            requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        values = self.accepted.select("seq", "values").repartition(
            num_partitions, "seq"
        )
        return values.join(scanned.hint("merge"), "seq")

    def maybe_edited(self, df: DataFrame) -> DataFrame:
        """Prefilter rows to the buckets of accepted requests. May keep false positives."""
        return prefilter_by_keys(df, self.accepted, BUCKET_KEY, self.accepted_count)

    def maybe_listed(self, members: DataFrame) -> DataFrame:
        """Prefilter members to those listed in accepted requests. May keep false positives."""
        return prefilter_by_keys(members, self.listings, MEMBER_KEY, self.listed_count)

    def listings_between_replaces(self) -> DataFrame:
        """Return listings with their previous and next replace: `cleared_seq`, `next_replace`."""
        adjacent_replaces = {
            "cleared_seq": scans.running_max(_when_replace("seq")),
            "next_replace": scans.least(_when_replace("struct(seq, ts)"), later=True),
        }
        return intake.listings(self.scan_buckets(self.accepted, adjacent_replaces))


def _when_replace(expression: str) -> Column:
    return F.expr(f"IF(action = '{REPLACE}', {expression}, NULL)")


def build_value_events(listings: DataFrame, members: DataFrame) -> DataFrame:
    """Union listings and stored members, flagging whether each event leaves its value `present`.

    A stored member has no `seq` or `ts`, so it sorts before every request.
    """
    return union_by_name(listings, members).withColumn(
        "present", F.expr(f"NOT action <=> '{DELETE}'")
    )


def compute_state_transitions(
    members: DataFrame, log: RequestLog, *stages: ScanStage
) -> DataFrame:
    """Return every value event with its state transition and the replace that ends it, if any.

    `was_present` and `present` are the value's state before and after the event. `dropped_by` is
    the replace (`seq`, `ts`) that next removes the value by omitting it, if one does so before the
    value's next event. `is_last` marks a value's final event. Additional `stages` of the per-value
    scan may use `INSERTS_VALUE`.
    """
    replaces = log.accepted.filter(f"action = '{REPLACE}'")
    first_replaces = replaces.groupBy(*BUCKET_KEY).agg(
        F.expr("struct(min(seq) AS seq, min_by(ts, seq) AS ts) AS next_replace")
    )
    is_dropped = (
        "present AND (next_mention IS NULL OR next_mention.seq > next_replace.seq)"
    )
    return (
        _scan_value_events(
            join_skewed(members, first_replaces, BUCKET_KEY), log, *stages
        )
        .filter(_IS_NOT_DUPLICATE)
        .withColumn("dropped_by", F.expr(f"IF({is_dropped}, next_replace, NULL)"))
        .withColumn("is_last", F.isnull("next_mention"))
    )


def _scan_value_events(
    members: DataFrame, log: RequestLog, *stages: ScanStage
) -> DataFrame:
    events = build_value_events(log.listings_between_replaces(), members)
    adjacent_events = {
        "last_mention": scans.previous(F.struct("seq", "present")),
        "next_mention": scans.lead_value(F.struct("seq")),
    }
    scanned = log.by_value.scan(events, adjacent_events, *stages)
    return scanned.withColumn("was_present", F.expr(_WAS_PRESENT))


def compute_request_effects(
    members: DataFrame, log: RequestLog, sizes: DataFrame | None = None
) -> DataFrame:
    """Return accepted requests with `listed_count`, `held_count`, `size_before` and `size_after`.

    `held_count` is the number of the request's distinct values already in the bucket. If the stored
    bucket `sizes` are given, the caller should prefilter `members` with `log.maybe_listed`.
    """
    if sizes is None:
        members, sizes = log.maybe_listed(members), bucket_sizes(members)
    existing_counts = (
        _scan_value_events(members, log)
        .filter("was_present")
        .groupBy("seq")
        .agg(F.count("*").alias("held_count"))
    )
    # Counting before the join keeps the values out of its shuffle wherever they aren't needed.
    requests = (
        log.accepted.selectExpr(
            "*", "bigint(size(array_distinct(values))) AS listed_count"
        )
        .join(existing_counts, "seq", "left")
        .selectExpr("* EXCEPT (held_count)", "coalesce(held_count, 0) AS held_count")
    )
    size_delta_sql = (
        f"CASE action WHEN '{ADD}' THEN listed_count - held_count"
        f" WHEN '{DELETE}' THEN -held_count ELSE 0 END"
    )
    size_deltas = union_by_name(
        requests.withColumn("growth", F.expr(size_delta_sql)),
        sizes.selectExpr(*BUCKET_KEY, "value_count AS growth"),
    )
    # A replace resets the size, so it records the new size as an offset from the running total.
    with_running_totals = log.scan_buckets(
        size_deltas,
        {"grown": scans.total(F.col("growth"))},
        {
            "reset": scans.running_max(
                _when_replace("struct(seq, listed_count - grown AS offset)")
            )
        },
    )
    return with_running_totals.selectExpr(
        *intake.ACCEPTED_COLUMNS,
        "listed_count",
        "held_count",
        "grown + coalesce(reset.offset, 0) AS size_before",
        f"IF(action = '{REPLACE}', listed_count, size_before + growth) AS size_after",
    )


def compute_request_outcomes(
    members: DataFrame, log: RequestLog, sizes: DataFrame | None = None
) -> DataFrame:
    """Return one row per request with its response counts or error.

    Columns that don't apply to a request are null. `added_values` contains every value of an add,
    including those already in the bucket.
    """
    is_add = f"action = '{ADD}'"
    rejected = log.rejected.selectExpr(
        "seq", "ts", "action", *BUCKET_KEY, *intake.ERROR_COLUMNS
    )
    return union_by_name(
        compute_request_effects(members, log, sizes), rejected
    ).selectExpr(
        "seq",
        "ts",
        "env",
        "action",
        "bucket_id",
        "int(error_id IS NULL) AS status",
        f"IF({is_add}, size_after - size_before, NULL) AS added_count",
        f"IF({is_add}, size_after, NULL) AS total_count",
        f"IF({is_add}, sort_array(values), NULL) AS added_values",
        f"IF({is_add}, NULL, size_before) AS old_values_count",
        f"IF({is_add}, NULL, size_after) AS new_values_count",
        f"IF(action = '{DELETE}', held_count, NULL) AS deleted_count",
        *intake.ERROR_COLUMNS,
        "size_before",
        "size_after",
    )
