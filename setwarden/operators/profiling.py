"""Profile the stored members: bucket sizes, value frequencies and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setwarden.model import BUCKET_KEY, DEV, MEMBER_KEY, PROD
from setwarden.plans import scans
from setwarden.plans.checkpoints import checkpoint
from setwarden.plans.joins import join_skewed


def profile_bucket_sizes(members: DataFrame) -> DataFrame:
    """Count buckets, rows and bytes per env and power-of-two size class."""
    return (
        members.groupBy(*BUCKET_KEY)
        .agg(
            F.count("*").alias("size"),
            F.sum(F.octet_length("bucket_value")).alias("bytes"),
        )
        .groupBy("env", F.expr("shiftleft(1L, length(bin(size)) - 1) AS size_class"))
        .agg(
            F.expr("count(*) AS bucket_count"),
            F.expr("sum(size) AS member_count"),
            F.expr("sum(bytes) AS value_bytes"),
            F.expr("max(size) AS largest_size"),
            F.expr("min(struct(-size, bucket_id)).bucket_id AS largest_bucket_id"),
        )
    )


def rank_values_by_bucket_count(members: DataFrame) -> DataFrame:
    """Count the buckets containing each value per env, and rank values (`place`) by prod count.

    Ties share a rank. Ranks come from a histogram of the counts, which avoids sorting the values.
    """
    bucket_counts = checkpoint(
        members.groupBy("bucket_value").agg(
            F.expr(f"count_if(env = '{PROD}') AS prod_buckets"),
            F.expr(f"count_if(env = '{DEV}') AS dev_buckets"),
        )
    )
    histogram = bucket_counts.groupBy("prod_buckets").count()
    running_aggs = {"wider_values": scans.total(F.col("count"), later=True)}
    rank_offsets = scans.scan(histogram, [], ["prod_buckets"], running_aggs)
    return join_skewed(
        bucket_counts, rank_offsets, ["prod_buckets"], "inner"
    ).selectExpr(
        "bucket_value", "prod_buckets", "dev_buckets", "wider_values + 1 AS place"
    )


def find_value_quality_issues(members: DataFrame) -> DataFrame:
    """Return one row per member and issue (`flaw`) likely to keep it from matching any lookup."""
    value = F.col("bucket_value")
    quality_checks = {
        "empty": value == "",
        "upper_case": F.lower(value) != value,
        "padded": value.rlike(r"\A[\x00-\x20\xA0]|[\x00-\x20\xA0]\z"),
        "control": value.rlike(r"[\x00-\x1F]"),
        "still_encoded": value.rlike("%[0-9A-Fa-f]{2}"),
    }
    issues = F.array(
        *(F.when(condition, name) for name, condition in quality_checks.items())
    )
    return members.select(*MEMBER_KEY, F.explode(issues).alias("flaw")).filter(
        "flaw IS NOT NULL"
    )
