"""Compute membership under a database collation that ignores case and trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.functions.payloads import has_duplicates
from setwarden.functions.text import match_key
from setwarden.model import BUCKET_KEY, DELETE, REPLACE
from setwarden.operators.compaction import get_last_replace_seqs
from setwarden.operators.intake import listings
from setwarden.plans.checkpoints import checkpoint_with_count
from setwarden.plans.joins import join_skewed, split_by_keys, union_by_name

_COLLATION_KEY = (*BUCKET_KEY, "match_key")


def collisions(members: DataFrame) -> DataFrame:
    """Find collation keys shared by several spellings in a bucket, and the spelling to keep."""
    return (
        _with_match_key(members)
        .groupBy("match_key", *BUCKET_KEY)
        .agg(
            F.count("*").alias("spelling_count"),
            F.min("bucket_value").alias("kept_value"),
        )
        .filter("spelling_count > 1")
        .select(*_COLLATION_KEY, "spelling_count", "kept_value")
    )


def apply_requests_ignoring_case(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the final membership under the collation, with the stored spelling of each key.

    An add never overwrites an existing spelling, so the first one inserted after the key was last
    removed is kept; ties go to the smallest spelling. A replace that lists the same key twice would
    violate the unique constraint and is a no-op.
    """
    violates_key = (F.col("action") == REPLACE) & has_duplicates(
        F.transform("values", match_key)
    )
    valid_requests, request_count = checkpoint_with_count(
        requests.filter(~violates_key).drop("ts")
    )
    listed = _with_match_key(listings(valid_requests))
    last_replaces = get_last_replace_seqs(valid_requests)
    last_deletes = (
        listed.filter(f"action = '{DELETE}'")
        .groupBy(*_COLLATION_KEY)
        .agg(F.max("seq").alias("delete_seq"))
    )
    surviving_puts = (
        join_skewed(
            join_skewed(
                listed.filter(f"action != '{DELETE}'"), last_deletes, _COLLATION_KEY
            ),
            last_replaces,
            BUCKET_KEY,
        )
        .filter("delete_seq IS NULL OR seq > delete_seq")
        .filter("cleared_seq IS NULL OR seq >= cleared_seq")
        .selectExpr(*_COLLATION_KEY, "struct(seq, bucket_value) AS put")
    )
    maybe_cleared, not_cleared = split_by_keys(
        members, last_replaces, BUCKET_KEY, request_count
    )
    retained = union_by_name(
        not_cleared, join_skewed(maybe_cleared, last_replaces, BUCKET_KEY, "left_anti")
    )
    existing = _with_match_key(retained).withColumnRenamed("bucket_value", "stored")
    spelling_expr = "coalesce(IF(delete_seq IS NULL, stored, NULL), put.bucket_value) AS bucket_value"
    return (
        union_by_name(existing, surviving_puts, last_deletes)
        .groupBy("match_key", *BUCKET_KEY)
        .agg(*(F.min(name).alias(name) for name in ("stored", "put", "delete_seq")))
        .selectExpr(*_COLLATION_KEY, spelling_expr)
        .filter("bucket_value IS NOT NULL")
    )


def _with_match_key(df: DataFrame) -> DataFrame:
    return df.withColumn("match_key", match_key("bucket_value"))
