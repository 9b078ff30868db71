"""Build valid JSON response bodies and parse malformed legacy ones."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from setwarden.model import ADD, DELETE, REPLACE, ACTION_VERBS

# Each action's response fields, in order, mapped to the outcome columns that supply them.
DATA_FIELDS = {
    ADD: {
        "bucketId": "bucket_id",
        "addedCount": "added_count",
        "totalCount": "total_count",
        "addedValues": "added_values",
    },
    DELETE: {
        "bucketId": "bucket_id",
        "oldValuesCount": "old_values_count",
        "newValuesCount": "new_values_count",
        "deletedCount": "deleted_count",
    },
    REPLACE: {
        "bucketId": "bucket_id",
        "oldValuesCount": "old_values_count",
        "newValuesCount": "new_values_count",
    },
}

NUMERIC_COLUMNS = (
    "bucket_id",
    "added_count",
    "total_count",
    "old_values_count",
    "new_values_count",
    "deleted_count",
)

ERROR_KIND = "error"
UNPARSEABLE_KIND = "unreadable"


def build_response_data() -> Column:
    """Serialize an accepted request's outcome columns as the response's `data` object."""
    return F.coalesce(
        *(
            F.when(
                F.col("action") == action,
                F.to_json(
                    F.struct(
                        *(F.col(column).alias(key) for key, column in fields.items())
                    )
                ),
            )
            for action, fields in DATA_FIELDS.items()
        )
    )


def build_success_body(data: Column) -> Column:
    """Wrap a `data` object in the success response envelope."""
    return F.concat(F.lit('{"status":1,"data":'), data, F.lit("}"))


def build_error_body(error_id: Column, message: Column) -> Column:
    """Build the response body for a rejected request."""
    status = F.lit(0).alias("status")
    return F.to_json(
        F.struct(status, error_id.alias("errorId"), message.alias("errorMsg"))
    )


def parse_response_fields(body: Column) -> Column:
    """Parse a logged response into a string array of its kind, `NUMERIC_COLUMNS` and error id.

    Fields that don't apply to the kind are empty, and an unparseable body returns null. Logged
    responses contain trailing commas and unescaped text that JSON parsers reject, so each kind's
    fixed layout is matched with a regex instead.
    """
    patterns = [_build_success_pattern(action) for action in DATA_FIELDS] + [
        _build_error_pattern()
    ]
    csv_candidates = [
        F.when(body.rlike(pattern), F.regexp_replace(body, pattern, replacement))
        for pattern, replacement in patterns
    ]
    return F.split(F.coalesce(*csv_candidates), ",")


def _build_success_pattern(action: str) -> tuple[str, str]:
    field_patterns, group_refs = [], {}
    for key, column in DATA_FIELDS[action].items():
        if column in NUMERIC_COLUMNS:
            group_refs[column] = f"${len(group_refs) + 1}"
            field_patterns.append(f'"{key}" : (-?[0-9]+)')
        else:
            field_patterns.append(rf'"{key}" : \[.*\]')
    layout = (
        r'\{ "status" : 1 , "data" : \{ ' + " , ".join(field_patterns) + r" ,? \} \}"
    )
    numeric_refs = [group_refs.get(column, "") for column in NUMERIC_COLUMNS]
    return _to_full_match_regex(layout), ",".join(
        [ACTION_VERBS[action], *numeric_refs, ""]
    )


def _build_error_pattern() -> tuple[str, str]:
    layout = r'\{ "status" : 0 , "errorId" : "([A-Z_]+)" , "errorMsg" : ".*" \}'
    return _to_full_match_regex(layout), ",".join(
        [ERROR_KIND, *[""] * len(NUMERIC_COLUMNS), "$1"]
    )


def _to_full_match_regex(layout: str) -> str:
    """Convert a layout to an anchored regex where each space matches optional JSON whitespace."""
    return r"(?s)\A" + re.sub(" ", r"[ \\t\\r\\n]*+", f" {layout} ") + r"\z"
