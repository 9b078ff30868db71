"""Split rows from unvalidated sources, such as uploads and copies, into valid and invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setwarden.functions.params import normalize_action
from setwarden.model import BUCKET_KEY, ENVS
from setwarden.plans.joins import join_skewed


def get_valid_members(df: DataFrame) -> DataFrame:
    """Return rows with a known env, a bucket and a value. The filter is pushed down to the scan."""
    return df.filter(_is_valid_member())


def get_invalid_members(df: DataFrame) -> DataFrame:
    """Return the rows that fail member validation, with a `reason` column."""
    return df.withColumn("reason", _get_rejection_reason()).filter("reason IS NOT NULL")


def get_valid_uploads(staged: DataFrame, action: str | None = None) -> DataFrame:
    """Return valid staged rows for `action` (default: all three), with the action lower-cased."""
    valid_df = get_valid_members(staged).withColumn(
        "action", normalize_action("action")
    )
    return valid_df.filter(
        F.isnotnull("action") if action is None else F.col("action") == action
    )


def get_invalid_uploads(staged: DataFrame) -> DataFrame:
    """Return staged rows with an unknown action or an invalid member, with a `reason` column."""
    reason = F.when(normalize_action("action").isNull(), "unknown action").otherwise(
        _get_rejection_reason()
    )
    return staged.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the rows of each bucket's most recent upload."""
    latest_ids = uploads.groupBy(*BUCKET_KEY).agg(F.max("upload_id").alias("upload_id"))
    return join_skewed(uploads, latest_ids, [*BUCKET_KEY, "upload_id"], "left_semi")


def _is_valid_member() -> Column:
    return (
        F.col("env").isin(*ENVS)
        & F.isnotnull("bucket_id")
        & F.isnotnull("bucket_value")
    )


def _get_rejection_reason() -> Column:
    return (
        F.when(F.isnull("env") | ~F.col("env").isin(*ENVS), "unknown env")
        .when(F.isnull("bucket_id"), "missing bucket_id")
        .when(F.isnull("bucket_value"), "missing bucket_value")
    )
