"""Jobs that apply requests to the membership table and generate their responses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setwarden.jobs._inputs import SourceTables
from setwarden.model import ADD, BUCKET_KEY, DELETE, REPLACE, ACTION_VERBS
from setwarden.operators import collation, compaction, counters, intake, replay
from setwarden.operators.answers import (
    HTTP_BAD_REQUEST,
    HTTP_NOT_FOUND,
    HTTP_OK,
    render_http_responses,
)
from setwarden.operators.replay import RequestLog
from setwarden.plans.checkpoints import checkpoint
from setwarden.sources.membership import read_members, build_snapshot_changes
from setwarden.sources.store import TableChanges, Store, TableWrite, replace
from setwarden.sources.tables import escape_glob, read_files, get_table_path


def serve_calls(
    spark: SparkSession,
    log_path: str,
    members_path: str,
    output: str | None = None,
    log_format: str = "parquet",
) -> DataFrame:
    """Process a call log end to end, and return each call's status and bucket sizes.

    Commits the updated `members`, the `answers` as JSON lines, the eight `counters`, and the
    rejected and unrouted calls as `quarantine`, all in one version. The inputs are never modified,
    so a rerun publishes the same content.
    """
    members = read_files(spark, members_path, "members")
    log = RequestLog(
        intake.check_calls(read_files(spark, log_path, "call_log", log_format))
    )
    outcomes = checkpoint(replay.compute_request_outcomes(members, log))
    is_routed = ~F.col("error_id").eqNullSafe(intake.NOT_ROUTED)
    Store(spark, output).commit(
        {
            **_build_changes(members, log),
            "answers": _build_json_lines_write(
                render_http_responses(outcomes.filter(is_routed))
            ),
            "counters": counters.count_requests(outcomes.filter(is_routed)),
        }
    )
    http_status = F.when(F.isnull("error_id"), HTTP_OK).when(
        is_routed, HTTP_BAD_REQUEST
    )
    return outcomes.select(
        F.col("seq").alias("call_id"),
        http_status.otherwise(HTTP_NOT_FOUND).alias("http_status"),
        "env",
        "action",
        "bucket_id",
        F.when(is_routed, F.col("error_id")).alias("error_id"),
        "size_before",
        "size_after",
    )


def serve_call_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run `serve_calls` on the `call_log` and `members` tables in a source directory."""
    source_dir = escape_glob(source)
    return serve_calls(
        spark,
        get_table_path(source_dir, "call_log"),
        get_table_path(source_dir, "members"),
        output,
    )


def apply_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all requests in `seq` order and return the updated membership.

    Writes `members`, and the rejected requests as `quarantine`.
    """
    inputs = SourceTables(spark, source)
    checked_requests = inputs.checked_requests()
    result = compaction.apply_requests(
        inputs.members(), intake.accepted(checked_requests)
    )
    changes = {
        **build_snapshot_changes(result),
        "quarantine": intake.rejected(checked_requests),
    }
    return read_members(Store(spark, output).commit(changes))


def restore_members_as_of(
    spark: SparkSession, source: str, instant: str, output: str | None = None
) -> DataFrame:
    """Restore the membership to a point in time by replaying requests up to and including `instant`.

    `instant` is an ISO 8601 timestamp, in UTC unless it specifies an offset. Writes `members`.
    """
    inputs = SourceTables(spark, source)
    requests = inputs.accepted_requests().filter(_is_at_or_before(instant))
    result = compaction.apply_requests(inputs.members(), requests)
    return read_members(Store(spark, output).commit(build_snapshot_changes(result)))


def rollback_changes(spark: SparkSession, source: str, instant: str) -> DataFrame:
    """Return the adds and deletes that roll the current membership back to its state at `instant`.

    Use this instead of `restore_members_as_of` for replicas that can be updated but not overwritten.
    """
    inputs = SourceTables(spark, source)
    log = inputs.request_log()
    retained_requests = log.accepted.filter(_is_at_or_before(instant))
    return compaction.compute_repair_operations(
        log.maybe_edited(inputs.members()), actual=log.accepted, meant=retained_requests
    )


def apply_requests_ignoring_case(spark: SparkSession, source: str) -> DataFrame:
    """Apply all requests under a key collation that ignores case and trailing spaces."""
    inputs = SourceTables(spark, source)
    return collation.apply_requests_ignoring_case(
        inputs.members(), inputs.accepted_requests()
    )


def compact_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compact the request log to one net operation per bucket and value. Writes `operations`."""
    operations = compaction.compute_net_operations(
        SourceTables(spark, source).accepted_requests()
    )
    return Store(spark, output).save("operations", operations)


def request_outcomes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay the requests in order and return each one's counts or error.

    Writes `outcomes`, which also includes the error messages.
    """
    inputs = SourceTables(spark, source)
    outcomes = replay.compute_request_outcomes(inputs.members(), inputs.request_log())
    saved_outcomes = Store(spark, output).save("outcomes", outcomes)
    return saved_outcomes.drop("error_msg", "size_before", "size_after")


def render_responses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Render every request's outcome as an HTTP status and a valid JSON body.

    Writes `answers` as JSON lines.
    """
    inputs = SourceTables(spark, source)
    outcomes = replay.compute_request_outcomes(inputs.members(), inputs.request_log())
    responses = render_http_responses(checkpoint(outcomes))
    Store(spark, output).commit({"answers": _build_json_lines_write(responses)})
    return responses


def bucket_add_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply only the add requests, and return each one's added count and resulting bucket size.

    Writes `members`, `outcomes`, `quarantine` and the add `counters`.
    """
    return _run_action(
        spark, source, output, ADD, "added_count", "total_count", "added_values"
    )


def bucket_delete_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply only the delete requests, and return the bucket size before and after each one.

    Writes `members`, `outcomes`, `quarantine` and the delete `counters`.
    """
    response_columns = "old_values_count", "new_values_count", "deleted_count"
    return _run_action(spark, source, output, DELETE, *response_columns)


def bucket_replace_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply only the replace requests. A failed request leaves its bucket unchanged.

    Writes `members`, `outcomes`, `quarantine` and the replace `counters`.
    """
    return _run_action(
        spark, source, output, REPLACE, "old_values_count", "new_values_count"
    )


def _run_action(
    spark: SparkSession,
    source: str,
    output: str | None,
    action: str,
    *response_columns: str,
) -> DataFrame:
    inputs = SourceTables(spark, source)
    members = inputs.members()
    log = RequestLog(inputs.checked_requests().filter(F.col("action") == action))
    outcomes = replay.compute_request_outcomes(members, log)
    is_action_counter = F.col("counter").startswith(f"{ACTION_VERBS[action]}_")
    changes = {
        **_build_changes(members, log),
        "outcomes": outcomes.select(
            "seq", *BUCKET_KEY, "status", "error_id", *response_columns
        ),
        "counters": counters.count_requests(log.requests).filter(is_action_counter),
    }
    return Store(spark, output).commit(changes).read("outcomes")


def _is_at_or_before(instant: str) -> Column:
    cutoff = datetime.fromisoformat(instant)
    return F.col("ts") <= (cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))


def _build_changes(members: DataFrame, log: RequestLog) -> TableChanges:
    result = compaction.apply_requests(members, log.accepted)
    return {**build_snapshot_changes(result), "quarantine": log.rejected}


def _build_json_lines_write(responses: DataFrame) -> TableWrite:
    return replace(responses.select("seq", "http_status", "body"), file_format="json")
