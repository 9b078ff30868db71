"""Jobs that find requests that failed or had unintended effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setwarden.jobs._inputs import SourceTables
from setwarden.operators import anomalies, diagnostics


def failed_line_diagnosis(spark: SparkSession, source: str) -> DataFrame:
    """Find the payload lines that caused a request to fail."""
    return diagnostics.find_failed_lines(SourceTables(spark, source).checked_requests())


def repeated_requests(spark: SparkSession, source: str) -> DataFrame:
    """Find retries: requests that duplicate the previous request for the same bucket."""
    return diagnostics.find_repeated_requests(
        SourceTables(spark, source).accepted_requests()
    )


def racing_requests(spark: SparkSession, source: str) -> DataFrame:
    """Find possible race conditions: near-simultaneous adds and deletes of the same value."""
    return diagnostics.find_racing_requests(SourceTables(spark, source).request_log())


def near_miss_deletes(spark: SparkSession, source: str) -> DataFrame:
    """Find deletes that did not match because the stored value differs in case or padding."""
    inputs = SourceTables(spark, source)
    return diagnostics.find_near_miss_deletes(inputs.members(), inputs.request_log())


def misrouted_dev_repair(spark: SparkSession, source: str) -> DataFrame:
    """List the changes needed to revert requests intended for dev but routed to prod."""
    inputs = SourceTables(spark, source)
    return diagnostics.compute_misrouting_repairs(
        inputs.members(), inputs.table("requests")
    )


def unusual_changes(
    spark: SparkSession, source: str, min_score: float = 3.0
) -> DataFrame:
    """Rank requests that deviate from their bucket's baseline, such as mass deletes."""
    inputs = SourceTables(spark, source)
    return anomalies.unusual_changes(inputs.members(), inputs.request_log(), min_score)
