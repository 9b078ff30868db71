"""Bulk set operations on buckets, with input values given as one row each.

`values` always has the member columns. It may contain duplicates, and is not cleaned or decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.model import BUCKET_KEY, DEV, MEMBER_KEY, PROD
from setwarden.plans.joins import (
    MAX_PUSHED_VALUES,
    join_skewed,
    split_by_keys,
    prefilter_by_keys,
    build_pushdown_filter,
    union_by_name,
)


def add_values(members: DataFrame, values: DataFrame) -> DataFrame:
    """Return the set union. Members are read once, and are not shuffled when `values` is small."""
    return delete_values(members, values).unionByName(_distinct(values))


def delete_values(members: DataFrame, values: DataFrame) -> DataFrame:
    """Return the set difference. Absent values and unknown buckets are ignored."""
    return members.join(_distinct(values), list(MEMBER_KEY), "left_anti")


def replace_values(members: DataFrame, values: DataFrame) -> DataFrame:
    """Overwrite the contents of each bucket in `values`, leaving other buckets unchanged."""
    unchanged = join_skewed(
        members, values.select(*BUCKET_KEY).distinct(), BUCKET_KEY, "left_anti"
    )
    return unchanged.unionByName(_distinct(values))


def select_buckets(members: DataFrame, bucket_keys: DataFrame) -> DataFrame:
    """Return the members of the given buckets. Duplicate keys do not duplicate members.

    A small key set is pushed down to the scan. With a large one, a prefilter drops most
    non-matching members before any shuffle.
    """
    if (key_count := bucket_keys.count()) <= MAX_PUSHED_VALUES:
        prefiltered = members.filter(build_pushdown_filter(bucket_keys, "bucket_id"))
    else:
        prefiltered = prefilter_by_keys(members, bucket_keys, BUCKET_KEY, key_count)
    return join_skewed(
        prefiltered, _get_distinct_bucket_keys(bucket_keys), BUCKET_KEY, "left_semi"
    )


def promote_buckets(members: DataFrame, bucket_keys: DataFrame) -> DataFrame:
    """Overwrite prod buckets with the given dev buckets. Empty dev buckets leave prod unchanged."""
    dev_members = select_buckets(members.filter(F.col("env") == DEV), bucket_keys)
    prod_keys = bucket_keys.filter(F.col("env") == DEV).withColumn("env", F.lit(PROD))
    affected, unchanged = split_by_keys(
        members, prod_keys, BUCKET_KEY, prod_keys.count()
    )
    return union_by_name(
        replace_values(affected, dev_members.withColumn("env", F.lit(PROD))), unchanged
    )


def bucket_sizes(members: DataFrame) -> DataFrame:
    """Return the `value_count` of every non-empty bucket."""
    return members.groupBy(*BUCKET_KEY).agg(F.count("*").alias("value_count"))


def count_bucket_values(members: DataFrame, bucket_keys: DataFrame) -> DataFrame:
    """Return the `value_count` of each given bucket, or 0 if it has no members."""
    if bucket_keys.count() <= MAX_PUSHED_VALUES:
        members = members.filter(build_pushdown_filter(bucket_keys, "bucket_id"))
    sizes = _get_distinct_bucket_keys(bucket_keys).join(
        bucket_sizes(members), list(BUCKET_KEY), "left"
    )
    return sizes.fillna(0, subset="value_count")


def build_add_report(members: DataFrame, values: DataFrame) -> DataFrame:
    """Report the submitted count, added count and new size of each bucket in `values`."""
    return _count_overlap(members, values).selectExpr(
        *BUCKET_KEY,
        "listed AS submitted_count",
        "listed - held AS added_count",
        "stored + listed - held AS total_count",
    )


def build_delete_report(members: DataFrame, values: DataFrame) -> DataFrame:
    """Report the old size, rows actually deleted and new size of each bucket in `values`."""
    return _count_overlap(members, values).selectExpr(
        *BUCKET_KEY,
        "stored AS old_values_count",
        "held AS deleted_count",
        "stored - held AS new_values_count",
    )


def build_replace_report(
    members: DataFrame, values: DataFrame, *label_columns: str
) -> DataFrame:
    """Report the old and new size of each bucket in `values`, with its shared `label_columns`."""
    new_sizes = values.groupBy(*BUCKET_KEY, *label_columns).agg(
        F.count_distinct("bucket_value").alias("listed")
    )
    return new_sizes.join(bucket_sizes(members), list(BUCKET_KEY), "left").selectExpr(
        *BUCKET_KEY,
        *label_columns,
        "coalesce(value_count, 0) AS old_values_count",
        "listed AS new_values_count",
    )


def _count_overlap(members: DataFrame, values: DataFrame) -> DataFrame:
    """Count the values that are `stored`, `listed` and both (`held`) per bucket in `values`."""
    submitted = _distinct(values)
    stored = members.join(
        submitted.selectExpr("*", "true AS held"), list(MEMBER_KEY), "left"
    )
    return (
        union_by_name(
            stored.selectExpr("*", "true AS stored"),
            submitted.selectExpr("*", "true AS listed"),
        )
        .groupBy(*BUCKET_KEY)
        .agg(*(F.count(name).alias(name) for name in ("stored", "listed", "held")))
        .filter("listed > 0")
    )


def _distinct(values: DataFrame) -> DataFrame:
    return values.select(*MEMBER_KEY).distinct()


def _get_distinct_bucket_keys(df: DataFrame) -> DataFrame:
    return df.select(*BUCKET_KEY).dropna().distinct()
