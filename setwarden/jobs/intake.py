"""Jobs that parse, validate and normalize requests before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.functions.params import raw_params
from setwarden.jobs._inputs import SourceTables
from setwarden.model import BUCKET_KEY, MEMBER_KEY
from setwarden.operators import intake, spool
from setwarden.sources.store import Store


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    """Parse logged HTTP calls into typed requests, filtering out calls to other routes."""
    requests_df = intake.get_routed_requests(
        SourceTables(spark, source).table("call_log")
    )
    return requests_df.select(
        "seq", "ts", "action", *raw_params(F.col("params")), "payload"
    )


def load_request_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load spooled JSON lines as requests and return each line with its `verdict`.

    Writes loaded lines to `requests`, and corrupt and duplicate lines to `quarantine`.
    """
    lines_df = spool.load_lines(SourceTables(spark, source).table("request_lines"))
    tables = {
        "requests": spool.get_loaded_requests(lines_df),
        "quarantine": spool.get_quarantined_lines(lines_df),
    }
    Store(spark, output).commit(tables)
    request_columns = ["seq", "ts", "action", *raw_params(F.col("params")), "payload"]
    return lines_df.select("line_id", "verdict", *request_columns)


def resolve_actions(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each request's action name to add, delete or replace, ignoring case."""
    resolved_df = intake.resolve_actions(SourceTables(spark, source).table("requests"))
    return resolved_df.selectExpr(
        "seq", "raw_action", "action", "action IS NOT NULL AS known"
    )


def route_environment(spark: SparkSession, source: str) -> DataFrame:
    """Return each request's target env and bucket alongside its raw parameters."""
    routed_df = intake.route_requests(SourceTables(spark, source).table("requests"))
    return routed_df.select("seq", *raw_params(F.col("params")), *BUCKET_KEY)


def validate_requests(spark: SparkSession, source: str) -> DataFrame:
    """Check that each request has a known action, a bucket id and at least one value."""
    return intake.validate_requests(SourceTables(spark, source).table("requests"))


def extract_values(spark: SparkSession, source: str) -> DataFrame:
    """Explode the payloads of accepted requests into rows of normalized, deduplicated values."""
    values_df = intake.listings(SourceTables(spark, source).accepted_requests())
    return values_df.select("seq", "action", *MEMBER_KEY)


def classify_errors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign an error id and message to each rejected request.

    Writes the rejected requests, with their raw parameters and payload, to `quarantine`.
    """
    rejected_df = intake.rejected(SourceTables(spark, source).checked_requests())
    version = Store(spark, output).commit({"quarantine": rejected_df})
    return version.read("quarantine").select(
        "seq", "ts", "action", *BUCKET_KEY, *intake.ERROR_COLUMNS
    )
