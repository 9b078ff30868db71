"""Jobs that report on service operations: counters, callers, latency and logged responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.functions.answers import NUMERIC_COLUMNS, UNPARSEABLE_KIND
from setwarden.jobs._inputs import SourceTables
from setwarden.model import METRICS_INTERVAL_SECONDS
from setwarden.operators import answers, counters, intake, sketches, traffic
from setwarden.plans.checkpoints import checkpoint
from setwarden.sources.store import Store


def action_counters(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the eight counters over all requests."""
    return counters.count_requests(SourceTables(spark, source).checked_requests())


def counters_per_interval(
    spark: SparkSession, source: str, seconds: int = METRICS_INTERVAL_SECONDS
) -> DataFrame:
    """Compute the eight counters per interval in batch, to backfill or verify a metrics table."""
    return counters.count_per_interval(
        SourceTables(spark, source).checked_requests(), seconds
    )


def outcome_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report requests and errors by day, env and action, with subtotals."""
    return traffic.roll_up_outcomes(SourceTables(spark, source).checked_requests())


def approx_distinct_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct submitted values.

    Writes one mergeable sketch per env and day to `value_sketches`.
    """
    values_df = intake.listings(SourceTables(spark, source).accepted_requests())
    sketches_df = sketches.build_daily_value_sketches(values_df)
    return sketches.estimate_distinct_by_day(
        Store(spark, output).save("value_sketches", sketches_df)
    )


def caller_report(spark: SparkSession, source: str) -> DataFrame:
    """Report traffic and failed requests by client tool."""
    return traffic.build_caller_report(
        intake.check_calls(SourceTables(spark, source).table("call_log"))
    )


def approx_latency_p90(spark: SparkSession, source: str) -> DataFrame:
    """Compute the p90 and maximum latency per minute."""
    return traffic.compute_latency_p90(SourceTables(spark, source).table("call_log"))


def call_cost_model(spark: SparkSession, source: str) -> DataFrame:
    """Regress latency on payload length per action, to predict which payloads will time out."""
    return traffic.fit_cost_model(
        intake.check_calls(SourceTables(spark, source).table("call_log"))
    )


def parse_response_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse logged responses, many of which are not valid JSON, into typed outcomes.

    Writes parsed responses to `logged_outcomes` and unparseable ones to `quarantine`.
    """
    parsed_df = checkpoint(_read_parsed_responses(spark, source))
    is_unparseable = F.col("kind") == UNPARSEABLE_KIND
    Store(spark, output).commit(
        {
            "logged_outcomes": parsed_df.filter(~is_unparseable).drop("body"),
            "quarantine": parsed_df.filter(is_unparseable).drop(
                "kind", "error_id", *NUMERIC_COLUMNS
            ),
        }
    )
    return parsed_df.select("response_id", "kind", *NUMERIC_COLUMNS, "error_id")


def response_size_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Detect lost updates and out-of-band changes from discontinuities in logged bucket sizes."""
    return answers.find_size_gaps(_read_parsed_responses(spark, source))


def reconcile_counters(spark: SparkSession, source: str) -> DataFrame:
    """Find the minutes in which a server's flushed counters don't match its logged responses."""
    return counters.reconcile_counter_flushes(
        _read_parsed_responses(spark, source),
        SourceTables(spark, source).table("counter_flushes"),
    )


def _read_parsed_responses(spark: SparkSession, source: str) -> DataFrame:
    return answers.parse_logged_responses(
        SourceTables(spark, source).table("response_log")
    )
