"""Compute the service's eight counters from checked requests or from server counter flushes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.functions.answers import ERROR_KIND, UNPARSEABLE_KIND
from setwarden.functions.params import normalize_action
from setwarden.functions.times import HOUR_SECONDS, period_start
from setwarden.model import (
    COUNTERS,
    FAILED_CHANGE_ERROR,
    METRICS_INTERVAL_SECONDS,
    UNKNOWN_ACTION_ERROR,
    ACTION_VERBS,
)
from setwarden.plans.joins import union_by_name


def count_requests(checked_requests: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return eight (`counter`, `n`) rows per group, including zeros. Supports streaming input.

    An unknown action counts as an error but not as a request. Invalid parameters count as both,
    but not as an action failure, because no change was attempted.
    """
    conditions = {
        "requests": f"NOT error_id <=> '{UNKNOWN_ACTION_ERROR}'",
        "errors": "error_id IS NOT NULL",
    }
    for action, verb in ACTION_VERBS.items():
        conditions[f"{verb}_success"] = f"action = '{action}' AND error_id IS NULL"
        conditions[f"{verb}_failure"] = (
            f"action = '{action}' AND error_id = '{FAILED_CHANGE_ERROR}'"
        )
    count_exprs = [
        F.expr(f"count_if({conditions[name]}) AS {name}") for name in COUNTERS
    ]
    wide_counts = checked_requests.groupBy(*group_cols).agg(*count_exprs)
    return wide_counts.unpivot(
        wide_counts.columns[: len(group_cols)], list(COUNTERS), "counter", "n"
    )


def count_per_interval(
    checked_requests: DataFrame, seconds: int = METRICS_INTERVAL_SECONDS
) -> DataFrame:
    """Compute the counters per tumbling window of event time (`ts`). Supports streaming input."""
    counts = count_requests(checked_requests, F.window("ts", f"{seconds} seconds"))
    return counts.selectExpr("window.start AS window_start", "counter", "n")


def reconcile_counter_flushes(responses: DataFrame, flushes: DataFrame) -> DataFrame:
    """Return the minutes and counters for which a server's flushes and parsed responses differ."""
    group_key = ["node", "window_start", "counter"]
    is_error = F.col("kind") == ERROR_KIND
    action = F.when(is_error, normalize_action("action")).otherwise(
        F.expr("'bucket-' || kind")
    )
    logged_counts = count_requests(
        responses.withColumn("action", action).filter(
            F.col("kind") != UNPARSEABLE_KIND
        ),
        "node",
        period_start("ts", METRICS_INTERVAL_SECONDS).alias("window_start"),
    )
    flushed_counts = (
        flushes.filter(F.col("counter").isin(*COUNTERS))
        .distinct()
        .withColumn(
            "window_start", period_start("window_start", METRICS_INTERVAL_SECONDS)
        )
    )
    return (
        union_by_name(
            flushed_counts.selectExpr(*group_key, "n AS flushed"),
            logged_counts.selectExpr(*group_key, "n AS logged"),
        )
        .filter("coalesce(flushed, logged) != 0")
        .groupBy(*group_key)
        .agg(
            *(
                F.expr(f"coalesce(sum({source}), 0) AS {source}")
                for source in ("flushed", "logged")
            )
        )
        .filter("flushed != logged")
    )


def aggregate_hourly_per_node(flushes: DataFrame) -> DataFrame:
    """Aggregate deduplicated flushes into `total` and `flush_count` per hour, counter and node."""
    hour_start = period_start("window_start", HOUR_SECONDS).alias("hour_start")
    return (
        flushes.filter("n IS NOT NULL")
        .groupBy(hour_start, "counter", "node")
        .agg(F.sum("n").alias("total"), F.count("*").alias("flush_count"))
    )


def aggregate_hourly_totals(node_totals: DataFrame) -> DataFrame:
    """Sum the output of `aggregate_hourly_per_node` across nodes and count the nodes."""
    return node_totals.groupBy("hour_start", "counter").agg(
        F.sum("total").alias("total"),
        F.sum("flush_count").alias("flush_count"),
        F.count("*").alias("node_count"),
    )
