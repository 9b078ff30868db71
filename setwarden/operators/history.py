"""Views of bucket membership over time, derived by replaying a request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setwarden.functions.times import utc_day
from setwarden.model import BUCKET_KEY, MEMBER_KEY, REPLACE
from setwarden.operators.compaction import DELETED, INSERTED, NOT_DELETED, value_marks
from setwarden.operators.replay import (
    INSERTS_VALUE,
    RequestLog,
    compute_request_effects,
    compute_state_transitions,
)
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import join_skewed, union_by_name


def change_feed(members: DataFrame, log: RequestLog) -> DataFrame:
    """Return one row per request and value that it actually inserted or deleted.

    A replace emits only its diff against the old content, so a replica can apply the feed as is.
    """
    affected_members = log.maybe_edited(members)
    direct_change = f"struct(seq, ts, IF(present, '{INSERTED}', '{DELETED}') AS change)"
    implicit_delete = f"struct(dropped_by.seq, dropped_by.ts, '{DELETED}' AS change)"
    return (
        compute_state_transitions(affected_members, log)
        .selectExpr(
            *MEMBER_KEY,
            f"inline(array(IF(present != was_present, {direct_change}, NULL), {implicit_delete}))",
        )
        .filter("seq IS NOT NULL")
        .selectExpr("seq", "ts", *MEMBER_KEY, "change")
    )


def compute_presence_periods(members: DataFrame, log: RequestLog) -> DataFrame:
    """Return each continuous period a value was in its bucket, with its start and end requests.

    The start is null for a value already in `members`, and the end is null for an open period.
    """
    opening_event = F.expr(f"IF({INSERTS_VALUE}, struct(seq, ts), NULL)")
    running_aggs = {
        "earlier_opening": scans.running_max(opening_event),
        "earlier_periods": scans.total(F.expr(f"int({INSERTS_VALUE})")),
    }
    is_period_end = "IF(present, dropped_by IS NOT NULL OR is_last, was_present)"
    return (
        compute_state_transitions(members, log, running_aggs)
        .filter(is_period_end)
        .withColumn("opening", F.coalesce(opening_event, "earlier_opening"))
        .withColumn("closing", F.expr("IF(present, dropped_by, struct(seq, ts))"))
        .selectExpr(
            *MEMBER_KEY,
            f"int(earlier_periods + int({INSERTS_VALUE})) AS period_no",
            "opening.seq AS from_seq",
            "opening.ts AS from_ts",
            "closing.seq AS to_seq",
            "closing.ts AS to_ts",
        )
    )


def compute_bucket_churn(
    members: DataFrame, log: RequestLog, flapping_threshold: int = 3
) -> DataFrame:
    """Count the effective changes and no-op requests for each edited bucket.

    A value is flapping if it was inserted or deleted at least `flapping_threshold` times.
    """
    changes = checkpoint(change_feed(members, log).drop("ts"))
    value_churn = changes.groupBy(*MEMBER_KEY).agg(
        F.expr(f"count_if(change = '{INSERTED}') AS inserted"),
        F.expr(f"count_if(change = '{DELETED}') AS removed"),
        F.expr(f"int(count(*) >= {flapping_threshold}) AS flapping"),
    )
    partial_counts = union_by_name(
        value_churn.drop("bucket_value"),
        changes.select(*BUCKET_KEY, "seq")
        .distinct()
        .selectExpr(*BUCKET_KEY, "1 AS effective"),
        log.accepted.selectExpr(*BUCKET_KEY, "1 AS requests"),
        members.selectExpr(*BUCKET_KEY, "1 AS stored"),
    )
    metric_cols = [name for name in partial_counts.columns if name not in BUCKET_KEY]
    return (
        partial_counts.groupBy(*BUCKET_KEY)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
        .filter("requests > 0")
        .selectExpr(
            *BUCKET_KEY,
            "requests AS request_count",
            "requests - effective AS idle_count",
            "inserted AS inserted_count",
            "removed AS removed_count",
            "flapping AS flapping_count",
            "stored AS size_start",
            "stored + inserted - removed AS size_end",
        )
    )


def compute_replace_impact(members: DataFrame, log: RequestLog) -> DataFrame:
    """Count the values each replace kept, dropped and added, and flag buckets `wiped` by a blank list."""
    return (
        compute_request_effects(members, log)
        .filter(f"action = '{REPLACE}'")
        .selectExpr(
            "seq",
            *BUCKET_KEY,
            "held_count AS kept_count",
            "size_before - held_count AS dropped_count",
            "listed_count - held_count AS gained_count",
            "values = array('') AND size_before > held_count AS wiped",
        )
    )


def compute_daily_sizes(members: DataFrame, log: RequestLog) -> DataFrame:
    """Return the size of each edited bucket at the end of every day that has requests.

    A day's state comes from the requests timestamped up to that day, applied in `seq` order. To
    avoid replaying once per day, each value yields the spans of days in which it is present, and
    sizes are a running sum over span starts and ends. Every window and array here is bounded by
    the number of days.
    """
    day = utc_day("ts").alias("day")
    edited_buckets = (
        log.accepted.groupBy(*BUCKET_KEY, day)
        .agg(F.expr(f"max(IF(action = '{REPLACE}', seq, NULL)) AS seq"))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.expr("collect_list(IF(seq IS NULL, NULL, struct(day, seq))) AS replaces")
        )
    )
    cleared_day = (
        "array_min(filter(replaces, r -> put_seq IS NULL OR r.seq > put_seq).day)"
    )
    start_delta = "struct(day, n)"
    end_delta = "IF(end_day IS NULL, NULL, struct(end_day AS day, -n AS n))"
    size_deltas = (
        join_skewed(
            _count_presence_spans(members, log), edited_buckets, BUCKET_KEY, "inner"
        )
        .withColumn("end_day", F.expr(f"least(next_day, {cleared_day})"))
        .filter("(end_day <= day) IS NOT TRUE")
        .selectExpr(*BUCKET_KEY, f"inline(array({start_delta}, {end_delta}))")
    )
    request_days = log.requests.select(day).agg(F.collect_set("day")).scalar()
    date_spine = edited_buckets.select(
        *BUCKET_KEY, F.explode(request_days).alias("day"), F.lit(0).alias("n")
    )
    running_size = F.sum("net_change").over(
        Window.partitionBy(*BUCKET_KEY).orderBy("day")
    )
    return (
        union_by_name(size_deltas, date_spine)
        .groupBy(*BUCKET_KEY, "day")
        .agg(F.sum("n").alias("net_change"))
        .select(*BUCKET_KEY, "day", running_size.alias("value_count"), "net_change")
        .filter("day IS NOT NULL")
    )


def _count_presence_spans(members: DataFrame, log: RequestLog) -> DataFrame:
    """Count the values present from `day` until `next_day` per `put_seq`, ignoring later replaces.

    Stored members have a null `day` and `put_seq`.
    """
    daily_seqs = value_marks(log.listings.withColumn("day", utc_day("ts")), "day")
    affected_members = log.maybe_edited(members)
    day_window = Window.partitionBy("bucket_value", *BUCKET_KEY).orderBy("day")
    running_max_seqs = {
        name: F.max(name).over(day_window) for name in ("put_seq", "delete_seq")
    }
    return (
        union_by_name(daily_seqs, affected_members)
        .withColumns({**running_max_seqs, "next_day": F.lead("day").over(day_window)})
        .filter(NOT_DELETED)
        .groupBy(*BUCKET_KEY, "day", "next_day", "put_seq")
        .agg(F.count("*").alias("n"))
    )
