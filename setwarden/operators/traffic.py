"""Operational reports on requests and calls: volume, errors, sessions and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setwarden.functions.times import (
    MICROS_PER_SECOND,
    period_index,
    period_start,
    utc_day,
)
from setwarden.model import (
    BUCKET_KEY,
    FAILED_CHANGE_ERROR,
    INVALID_PARAMETERS_ERROR,
    METRICS_INTERVAL_SECONDS,
    REQUEST_TIMEOUT_SECONDS,
    UNKNOWN_ACTION_ERROR,
    ACTION_VERBS,
)
from setwarden.operators.intake import NOT_ROUTED
from setwarden.plans.joins import union_by_name

SESSION_GAP_SECONDS = 30 * 60

_ERROR_COUNT_COLUMNS = {
    "unknown_action_count": UNKNOWN_ACTION_ERROR,
    "invalid_count": INVALID_PARAMETERS_ERROR,
    "failed_count": FAILED_CHANGE_ERROR,
}
_ACTION_COUNT_COLUMNS = {
    f"{verb}_count": action for action, verb in ACTION_VERBS.items()
}
_ACCEPTED_BUCKET_EXPR = "IF(error_id IS NULL, struct(env, bucket_id), NULL) AS bucket"


def roll_up_outcomes(validated_requests: DataFrame) -> DataFrame:
    """Count requests and errors by day, env and action, with subtotals labelled "all"."""
    dimensions = ["day", "env", "action"]
    # Pre-aggregate so the rollup doesn't duplicate every request once per grouping level.
    counts = validated_requests.groupBy(
        utc_day("ts").cast("string").alias("day"),
        "env",
        F.expr("coalesce(action, 'unknown') AS action"),
        "error_id",
        F.expr(_ACCEPTED_BUCKET_EXPR),
    ).count()
    rollup = counts.rollup(*dimensions).agg(
        F.expr("sum(count) AS request_count"),
        F.expr("sum(IF(error_id IS NULL, count, 0)) AS accepted_count"),
        *_build_conditional_counts("error_id", _ERROR_COUNT_COLUMNS, weight="count"),
        F.count_distinct("bucket").alias("bucket_count"),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder for it.
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in rollup.columns[len(dimensions) :]
    ]
    with_total = (
        union_by_name(rollup, validated_requests.sparkSession.range(1))
        .groupBy(*dimensions)
        .agg(*sums)
    )
    return with_total.fillna("all", subset=dimensions)


def build_caller_report(calls: DataFrame) -> DataFrame:
    """Return outcome counts and the most frequent error per caller, given validated calls."""
    error_structs = ", ".join(
        f"struct(-{name} AS rarity, '{error_id}' AS id)"
        for name, error_id in _ERROR_COUNT_COLUMNS.items()
    )
    return (
        calls.selectExpr(
            "coalesce(caller, 'unknown') AS caller", "error_id", _ACCEPTED_BUCKET_EXPR
        )
        .groupBy("caller")
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr(f"count_if(error_id = '{NOT_ROUTED}') AS unrouted_count"),
            F.expr("count_if(error_id IS NULL) AS accepted_count"),
            *_build_conditional_counts("error_id", _ERROR_COUNT_COLUMNS),
            F.count_distinct("bucket").alias("bucket_count"),
        )
        .selectExpr(
            "caller",
            "call_count",
            "unrouted_count",
            "call_count - unrouted_count - accepted_count AS rejected_count",
            "accepted_count",
            "bucket_count",
            f"IF(rejected_count > 0, least({error_structs}).id, NULL) AS top_error_id",
        )
    )


def compute_error_rates(
    validated_requests: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Compute the request error rate over sliding event-time (`ts`) windows. Supports streaming."""
    return (
        validated_requests.groupBy(F.window("ts", window_duration, slide_duration))
        .agg(
            F.count("*").alias("request_count"),
            F.count("error_id").alias("error_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "request_count",
            "error_count",
            "error_count / request_count AS error_rate",
        )
    )


def aggregate_edit_bursts(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate accepted requests into partial sessions per bucket and `gap_seconds` period.

    Requests in the same period always belong to the same session, so even a hot bucket passes
    only a few rows per day to `merge_sessions`.
    """
    return (
        requests.groupBy(*BUCKET_KEY, period_index("ts", gap_seconds).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *_build_conditional_counts("action", _ACTION_COUNT_COLUMNS),
            F.max("seq").alias("last_seq"),
        )
        .drop("period")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each bucket's bursts or sessions that overlap or are at most `gap_seconds` apart."""
    bucket_window = Window.partitionBy("bucket_id", "env").orderBy(
        "first_ts", "last_seq"
    )
    preceding_rows = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_end_micros = F.max(F.unix_micros("last_ts")).over(preceding_rows)
    starts_session = (
        F.unix_micros("first_ts") - prev_end_micros > gap_seconds * MICROS_PER_SECOND
    )
    return (
        partial_sessions.withColumn(
            "session", F.count_if(starts_session).over(bucket_window)
        )
        .groupBy(*BUCKET_KEY, "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in _ACTION_COUNT_COLUMNS),
            F.max("last_seq").alias("last_seq"),
        )
        .drop("session")
    )


def compute_latency_p90(
    calls: DataFrame, interval_seconds: int = METRICS_INTERVAL_SECONDS
) -> DataFrame:
    """Compute approximate p90 latency per interval, with a rank error of at most 0.01%.

    The percentile uses a mergeable sketch, so a busy interval is never sorted in a single task.
    """
    return (
        calls.select("call_id", "ts", "elapsed_ms")
        .filter("ts IS NOT NULL AND elapsed_ms IS NOT NULL")
        .distinct()
        .groupBy(period_start("ts", interval_seconds).alias("window_start"))
        .agg(
            F.count("*").alias("call_count"),
            F.percentile_approx("elapsed_ms", 0.9, 10_000).alias("p90_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def fit_cost_model(
    calls: DataFrame, timeout_seconds: int = REQUEST_TIMEOUT_SECONDS
) -> DataFrame:
    """Fit a least-squares regression of latency on token count per action, given validated calls.

    `timeout_tokens` is the payload length at which predicted latency reaches the timeout. The sums
    use exact decimals so that rounding error cannot turn a zero slope into a positive one.
    """
    decimal_type = "DECIMAL(19, 0)"
    points = calls.selectExpr(
        "action",
        f"CAST(token_count AS {decimal_type}) AS x",
        f"CAST(elapsed_ms AS {decimal_type}) AS y",
    )
    slope = (
        "try_divide(double(count(*) * sum(x * y) - sum(x) * sum(y)),"
        " double(count(*) * sum(x * x) - sum(x) * sum(x)))"
    )
    return (
        points.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("action")
        .agg(
            F.count("*").alias("call_count"),
            F.expr(f"{slope} AS slope"),
            *(
                F.expr(f"double(sum({axis})) / count(*) AS mean_{axis}")
                for axis in "xy"
            ),
            *(F.var_pop(axis).alias(f"variance_{axis}") for axis in "xy"),
        )
        .withColumn("unexplained", F.expr("variance_y - slope * slope * variance_x"))
        .selectExpr(
            "action",
            "call_count",
            "mean_y - slope * mean_x AS base_ms",
            "slope AS ms_per_token",
            "sqrt(IF(unexplained < 0, 0, unexplained)) AS rmse_ms",
            f"IF(slope > 0, ({timeout_seconds * 1000} - base_ms) / slope, NULL) AS timeout_tokens",
        )
    )


def _build_conditional_counts(
    column: str, values_by_alias: dict[str, str], weight: str = "1"
) -> list[Column]:
    """Build one aggregate per alias that counts the rows where `column` has the mapped value."""
    return [
        F.expr(f"sum(IF({column} = '{value}', {weight}, 0)) AS {alias}")
        for alias, value in values_by_alias.items()
    ]
