"""Jobs that track membership changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setwarden.jobs._inputs import SourceTables
from setwarden.operators import history
from setwarden.sources.store import Store


def membership_change_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the effective inserts and deletes of each request. Writes `change_feed`."""
    inputs = SourceTables(spark, source)
    feed_df = history.change_feed(inputs.members(), inputs.request_log())
    return Store(spark, output).save("change_feed", feed_df)


def membership_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every period during which a value was in a bucket. Writes `history`."""
    inputs = SourceTables(spark, source)
    periods_df = history.compute_presence_periods(
        inputs.members(), inputs.request_log()
    )
    return Store(spark, output).save("history", periods_df)


def daily_bucket_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the end-of-day size of every modified bucket, for growth charts."""
    inputs = SourceTables(spark, source)
    return history.compute_daily_sizes(inputs.members(), inputs.request_log())


def bucket_churn(spark: SparkSession, source: str) -> DataFrame:
    """Measure churn per bucket, and count no-op requests and flapping values."""
    inputs = SourceTables(spark, source)
    return history.compute_bucket_churn(inputs.members(), inputs.request_log())


def replace_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report what each replace retained, removed and added, flagging those that wiped a bucket."""
    inputs = SourceTables(spark, source)
    return history.compute_replace_impact(inputs.members(), inputs.request_log())
