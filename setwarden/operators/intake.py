"""Parse and validate raw requests and logged calls, and extract the values that they list.

Whether a request is rejected depends only on the request, never on stored state. Validation
therefore runs row by row in the scan stage, before any shuffle.
"""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.functions import params, payloads, uris
from setwarden.functions.text import has_malformed_escape
from setwarden.model import (
    BUCKET_KEY,
    FAILED_CHANGE_ERROR,
    INVALID_PARAMETERS_ERROR,
    REPLACE,
    UNKNOWN_ACTION_ERROR,
)

NOT_ROUTED = "NOT_ROUTED"

ACCEPTED_COLUMNS = ("seq", "ts", "action", *BUCKET_KEY, "values")
ERROR_COLUMNS = ("error_id", "error_msg")


def resolve_actions(requests: DataFrame) -> DataFrame:
    """Normalize `action` to a known action or null, keeping the original as `raw_action`."""
    with_raw_action = requests.withColumn("raw_action", F.col("action"))
    return with_raw_action.withColumn("action", params.normalize_action("raw_action"))


def route_requests(requests: DataFrame) -> DataFrame:
    """Add the target `env` and `bucket_id`, parsed from each request's parameters."""
    request_params = F.col("params")
    return requests.withColumns(
        {
            "env": params.resolve_env(request_params),
            "bucket_id": params.parse_bucket_id(request_params),
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Flag each request as `valid` if it has a known action, a bucket id and at least one value."""
    return (
        route_requests(resolve_actions(requests))
        .select(
            "seq",
            "action",
            *BUCKET_KEY,
            payloads.has_values(F.col("payload")).alias("has_values"),
        )
        .withColumn(
            "valid",
            F.expr("action IS NOT NULL AND bucket_id IS NOT NULL AND has_values"),
        )
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Normalize, route and validate each request, keeping all its columns.

    A rejected request gets an `error_id` and `error_msg`. An accepted one gets `values`, with one
    decoded value per token. A single invalid line rejects the whole request.
    """
    payload = F.col("payload")
    has_collision = (
        (F.col("action") == REPLACE)
        & payloads.is_encoded(payload)
        & payloads.has_duplicates(payloads.values(payload))
    )
    # In order of precedence.
    rejection_rules = [
        (F.isnull("action"), UNKNOWN_ACTION_ERROR, "unknown action type"),
        (
            F.isnull("bucket_id"),
            INVALID_PARAMETERS_ERROR,
            "bucket_id must be a 64-bit integer",
        ),
        (
            ~payloads.has_values(payload),
            INVALID_PARAMETERS_ERROR,
            "the payload has no values",
        ),
        (
            has_malformed_escape(payload),
            FAILED_CHANGE_ERROR,
            "a line has a malformed % escape",
        ),
        (
            has_collision,
            FAILED_CHANGE_ERROR,
            "two different lines decode to the same value",
        ),
    ]
    error = F.coalesce(*starmap(_error_if, rejection_rules))
    return (
        route_requests(resolve_actions(requests))
        .withColumn("error", error)
        .withColumn("values", F.when(F.isnull("error"), payloads.values(payload)))
        .select("*", "error.*")
        .drop("error")
    )


def _error_if(applies: Column, error_id: str, message: str) -> Column:
    return F.when(
        applies, F.expr(f"struct('{error_id}' AS error_id, '{message}' AS error_msg)")
    )


def accepted(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that passed validation, without their raw columns."""
    return checked_requests.filter("error_id IS NULL").selectExpr(*ACCEPTED_COLUMNS)


def rejected(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw columns, for a quarantine table."""
    return checked_requests.filter("error_id IS NOT NULL").drop("values")


def listings(requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per request and distinct `bucket_value`."""
    return requests.selectExpr(
        "* EXCEPT (values)", "explode(array_distinct(values)) AS bucket_value"
    )


def get_routed_requests(calls: DataFrame) -> DataFrame:
    """Convert the logged calls that matched the action route to requests, deduplicated by `seq`."""
    return _calls_to_requests(calls).filter("routed").dropDuplicates(["seq"])


def check_calls(calls: DataFrame) -> DataFrame:
    """Validate and deduplicate logged calls as requests, adding `token_count` for accepted ones.

    A call that did not match the action route has `routed` false and the error id `NOT_ROUTED`.
    Deduplication runs last so that column pruning usually keeps request bodies out of the shuffle.
    """
    checked_calls = check_requests(_calls_to_requests(calls)).withColumns(
        {
            "env": F.expr("IF(routed, env, NULL)"),
            "bucket_id": F.expr("IF(routed, bucket_id, NULL)"),
            "error_id": F.expr(f"IF(routed, error_id, '{NOT_ROUTED}')"),
            "error_msg": F.expr("IF(routed, error_msg, 'the path names no action')"),
            "token_count": F.array_size("values"),
        }
    )
    return checked_calls.dropDuplicates(["seq"])


def _calls_to_requests(calls: DataFrame) -> DataFrame:
    uri = F.col("uri")
    return calls.withColumnsRenamed({"call_id": "seq", "body": "payload"}).withColumns(
        {
            "routed": uris.matches_action_route(uri),
            "action": uris.extract_action(uri),
            "params": uris.parse_query_params(uri, [params.BUCKET_ID, params.IS_DEV]),
        }
    )
