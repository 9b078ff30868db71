"""Render outcomes as HTTP responses, and parse logged responses back into outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.functions import answers
from setwarden.functions.answers import NUMERIC_COLUMNS, UNPARSEABLE_KIND
from setwarden.model import BUCKET_KEY
from setwarden.plans import scans

HTTP_OK = 200
HTTP_BAD_REQUEST = 400
HTTP_NOT_FOUND = 404


def render_http_responses(outcomes: DataFrame) -> DataFrame:
    """Return each outcome's HTTP status and JSON `body`, with `data` also as a separate column."""
    succeeded = F.isnull("error_id")
    error_body = answers.build_error_body(F.col("error_id"), F.col("error_msg"))
    return outcomes.withColumn(
        "data", F.when(succeeded, answers.build_response_data())
    ).select(
        "seq",
        F.when(succeeded, HTTP_OK).otherwise(HTTP_BAD_REQUEST).alias("http_status"),
        "error_id",
        "data",
        F.when(succeeded, answers.build_success_body(F.col("data")))
        .otherwise(error_body)
        .alias("body"),
    )


def parse_logged_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into `kind`, numeric columns and `error_id`, deduplicated by `response_id`.

    Only unparseable responses keep their `body`, to avoid shuffling the other bodies.
    """
    numeric_fields = f"slice(fields, 2, {len(NUMERIC_COLUMNS)})"
    all_castable = f"forall({numeric_fields}, text -> text = '' OR try_cast(text AS BIGINT) IS NOT NULL)"
    numeric_exprs = [
        f"bigint(nullif(fields[{index}], '')) AS {name}"
        for index, name in enumerate(NUMERIC_COLUMNS, 1)
    ]
    return (
        responses.withColumn("fields", answers.parse_response_fields(F.col("body")))
        .withColumn("fields", F.expr(f"IF({all_castable}, fields, NULL)"))
        .selectExpr(
            "* EXCEPT (fields, body)",
            f"coalesce(fields[0], '{UNPARSEABLE_KIND}') AS kind",
            *numeric_exprs,
            "nullif(element_at(fields, -1), '') AS error_id",
            "IF(fields IS NULL, body, NULL) AS body",
        )
        .dropDuplicates(["response_id"])
    )


def find_size_gaps(parsed_responses: DataFrame) -> DataFrame:
    """Find responses whose initial bucket size differs from the previous response's final size."""
    # Logged numbers can be any 64-bit value, so the subtraction yields null on overflow.
    sizes = parsed_responses.filter(
        "env IS NOT NULL AND bucket_id IS NOT NULL"
    ).selectExpr(
        "response_id",
        *BUCKET_KEY,
        "coalesce(old_values_count, try_subtract(total_count, added_count)) AS found_size",
        "coalesce(new_values_count, total_count) AS size_after",
    )
    lag_spec = {"last": scans.previous(F.struct("response_id", "size_after"))}
    return (
        scans.scan(sizes, BUCKET_KEY, ["response_id"], lag_spec)
        .filter("last IS NOT NULL AND NOT found_size <=> last.size_after")
        .selectExpr(
            "response_id",
            *BUCKET_KEY,
            "last.response_id AS previous_id",
            "last.size_after AS expected_size",
            "found_size",
        )
    )
