"""Current and point-in-time lookups of whether a value is a member of a bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    period_index,
    period_start,
)
from setwarden.model import BUCKET_KEY, CACHE_REFRESH_SECONDS, MEMBER_KEY, REPLACE
from setwarden.operators.replay import IS_STILL_PRESENT, RequestLog, build_value_events
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint_with_count
from setwarden.plans.joins import join_skewed, prefilter_by_keys, union_by_name
from setwarden.plans.scans import WindowOrdering

HAS_MEMBER_KEY = (
    "env IS NOT NULL AND bucket_id IS NOT NULL AND bucket_value IS NOT NULL"
)
IS_COMPLETE_LOOKUP = f"ts IS NOT NULL AND {HAS_MEMBER_KEY}"


def resolve_lookups(
    lookups: DataFrame, members: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the `result` of each lookup: invalid, empty_bucket, hit or miss.

    If given, `candidates` must include every member that is looked up. Only those rows, rather
    than all of `members`, are then shuffled by value.
    """
    member_keys = (members if candidates is None else candidates).selectExpr(
        *MEMBER_KEY, "true AS is_hit"
    )
    non_empty_buckets = (
        members.select(*BUCKET_KEY).distinct().selectExpr("*", "true AS has_members")
    )
    result_expr = (
        "CASE WHEN NOT is_valid THEN 'invalid' WHEN is_hit THEN 'hit'"
        " WHEN has_members THEN 'miss' ELSE 'empty_bucket' END"
    )
    flagged_lookups = lookups.join(member_keys, list(MEMBER_KEY), "left").selectExpr(
        "lookup_id", *BUCKET_KEY, "is_hit", f"{HAS_MEMBER_KEY} AS is_valid"
    )
    resolved_lookups = join_skewed(flagged_lookups, non_empty_buckets, BUCKET_KEY)
    return resolved_lookups.selectExpr(
        "lookup_id", f"{result_expr} AS result"
    ).distinct()


def hourly_hits(lookups: DataFrame, members: DataFrame) -> DataFrame:
    """Count lookups and hits per hour and bucket. Expects complete, deduplicated lookups."""
    hour_start = period_start("ts", HOUR_SECONDS).alias("hour_start")
    # Aggregate before the join so that even a hot value has only one row per hour.
    lookup_counts = lookups.groupBy(hour_start, *MEMBER_KEY).count()
    hit_counts = lookup_counts.join(members, list(MEMBER_KEY), "left_semi")
    return (
        union_by_name(lookup_counts, hit_counts.withColumnRenamed("count", "hits"))
        .groupBy("hour_start", *BUCKET_KEY)
        .agg(
            F.expr("sum(count) AS lookup_count"),
            F.expr("coalesce(sum(hits), 0) AS hit_count"),
        )
    )


def compute_bucket_usage(lookups: DataFrame, members: DataFrame) -> DataFrame:
    """Compute lookup statistics for each stored bucket, so that unused buckets can be retired."""
    return (
        union_by_name(members, lookups.filter(HAS_MEMBER_KEY).distinct())
        .groupBy(*MEMBER_KEY)
        .agg(
            F.expr("any(lookup_id IS NULL) AS stored"),
            F.expr("count(lookup_id) AS asks"),
            F.expr("max(ts) AS last_ts"),
        )
        .groupBy(*BUCKET_KEY)
        .agg(
            F.expr("count_if(stored) AS value_count"),
            F.expr("sum(asks) AS lookup_count"),
            F.expr("sum(IF(stored, asks, 0)) AS hit_count"),
            F.expr("count_if(asks = 0) AS unused_count"),
            F.expr("max(IF(stored, last_ts, NULL)) AS last_hit_ts"),
        )
        .filter("value_count > 0")
    )


def resolve_lookups_as_of(
    lookups: DataFrame, members: DataFrame, log: RequestLog
) -> DataFrame:
    """Return whether each value was a member as of its lookup's `ts`, and the deciding request.

    Among the requests up to `ts`, the highest `seq` takes precedence. Lookups are unioned and
    sorted with the requests rather than joined to them, avoiding a join explosion on hot buckets.
    """
    distinct_lookups, lookup_count = checkpoint_with_count(lookups.distinct())
    complete_lookups = distinct_lookups.filter(IS_COMPLETE_LOOKUP)
    # Requests have a null lookup_id, so they sort before lookups with the same timestamp.
    order_by = ["ts", "lookup_id", "seq"]
    replaces = log.accepted.filter(f"action = '{REPLACE}'").selectExpr(
        *BUCKET_KEY, "ts", "seq"
    )
    timeline = union_by_name(complete_lookups, replaces)
    probes = (
        WindowOrdering.plan(
            timeline, BUCKET_KEY, order_by, lookup_count + log.accepted_count
        )
        .scan(timeline, {"cleared_seq": scans.running_max(F.col("seq"))})
        .filter("lookup_id IS NOT NULL")
    )
    resolved_lookups = with_last_mention(
        probes, complete_lookups, lookup_count, members, log, order_by
    ).selectExpr(
        "lookup_id",
        f"{IS_STILL_PRESENT} AS is_member",
        "greatest(last_mention.seq, cleared_seq) AS deciding_seq",
    )
    return union_by_name(
        resolved_lookups,
        distinct_lookups.filter(f"NOT ({IS_COMPLETE_LOOKUP})").select("lookup_id"),
    )


def with_last_mention(
    probes: DataFrame,
    probe_keys: DataFrame,
    probe_count: int,
    members: DataFrame,
    log: RequestLog,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `last_mention` to each probe: the highest-`seq` event for its value that sorts before it.

    `probe_keys` holds the key and sort columns of the probes and should be cheap to read. It may
    be `probes` itself.
    """
    value_events = prefilter_by_keys(
        build_value_events(log.listings, members), probe_keys, MEMBER_KEY, probe_count
    )
    row_count = probe_count + log.listed_count
    ordering = WindowOrdering.plan(
        union_by_name(probe_keys, log.listings), MEMBER_KEY, order_by, row_count
    )
    event_state = F.expr("IF(present IS NULL, NULL, struct(seq, present))")
    timeline = ordering.pin(union_by_name(probes, value_events))
    return ordering.scan(
        timeline, {"last_mention": scans.running_max(event_state)}
    ).filter("present IS NULL")


def get_cache_invalidations(requests: DataFrame) -> DataFrame:
    """Return the values that accepted requests invalidate. A null value means the whole bucket."""
    invalidated_values = f"IF(action = '{REPLACE}', NULL, array_distinct(values))"
    return requests.selectExpr(
        "seq", "ts", *BUCKET_KEY, f"explode_outer({invalidated_values}) AS bucket_value"
    )


def stale_lookups(
    lookups: DataFrame, invalidations: DataFrame, seconds: int = CACHE_REFRESH_SECONDS
) -> DataFrame:
    """Return the lookups made less than `seconds` after a change to their value or whole bucket.

    `lookups` must be complete and deduplicated. Time is split into bins (`cell`) of length
    `seconds`. A lookup is affected by the changes up to its offset in its own bin, and by those
    after that offset in the previous bin. Both are running totals, which avoids a range join
    between lookups and changes.
    """
    bin_micros = seconds * MICROS_PER_SECOND
    partition_key = [*MEMBER_KEY, "whole_bucket", "cell"]

    def with_time_bin(df: DataFrame, bin_shift: int) -> DataFrame:
        return df.withColumns(
            {
                "whole_bucket": F.isnull("bucket_value"),
                "bucket_value": F.expr("coalesce(bucket_value, '')"),
                "cell": period_index("ts", seconds) + bin_shift,
                "offset": F.expr(f"pmod(unix_micros(ts), {bin_micros})"),
            }
        )

    value_and_bucket_targets = F.expr("explode(array(bucket_value, NULL))")
    probes, probe_count = checkpoint_with_count(
        with_time_bin(
            lookups.withColumn("bucket_value", value_and_bucket_targets), bin_shift=0
        )
    )
    changes = union_by_name(
        with_time_bin(invalidations.withColumnRenamed("seq", "own_seq"), bin_shift=0),
        with_time_bin(invalidations.withColumnRenamed("seq", "older_seq"), bin_shift=1),
    )
    changes, change_count = checkpoint_with_count(
        prefilter_by_keys(changes, probes, partition_key, probe_count)
    )
    events = union_by_name(
        prefilter_by_keys(probes, changes, partition_key, change_count), changes
    )
    running_aggs = {
        "own_count": scans.total(F.expr("int(own_seq IS NOT NULL)")),
        "own_last": scans.running_max(F.col("own_seq")),
        "older_count": scans.total(F.expr("int(older_seq IS NOT NULL)"), later=True),
        "older_last": scans.running_max(F.col("older_seq"), later=True),
    }
    order_by = ["offset", "lookup_id", "own_seq", "older_seq"]
    return (
        scans.scan(events, partition_key, order_by, running_aggs)
        .filter("lookup_id IS NOT NULL AND own_count + older_count > 0")
        .groupBy("lookup_id", "ts", *BUCKET_KEY)
        .agg(
            F.expr("sum(own_count + older_count) AS request_count"),
            F.expr("max(greatest(own_last, older_last)) AS last_seq"),
        )
    )
