"""Jobs that resolve lookups and analyze access patterns to guide retention and caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setwarden.jobs._inputs import SourceTables
from setwarden.operators import lookups, sketches
from setwarden.sources.store import Store


def lookup_members(spark: SparkSession, source: str) -> DataFrame:
    """Check a batch of values against the stored membership."""
    inputs = SourceTables(spark, source)
    return lookups.resolve_lookups(inputs.table("lookups"), inputs.members())


def lookup_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return each value's membership as of its lookup time, and the request that determined it."""
    inputs = SourceTables(spark, source)
    return lookups.resolve_lookups_as_of(
        inputs.table("lookups"), inputs.members(), inputs.request_log()
    )


def bucket_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report which buckets and values are looked up, so that unused ones can be retired."""
    inputs = SourceTables(spark, source)
    return lookups.compute_bucket_usage(inputs.table("lookups"), inputs.members())


def approx_hot_lookups(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters to cache: values that account for at least `share` of all lookups."""
    return sketches.find_heavy_hitters(
        SourceTables(spark, source).table("lookups"), share
    )


def approx_member_filter(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter to `member_filter` for readers, then probe it with the lookups."""
    inputs = SourceTables(spark, source)
    bloom_filter_df = Store(spark, output).save(
        "member_filter", sketches.build_bloom_filter(inputs.members())
    )
    return sketches.probe_bloom_filter(inputs.table("lookups"), bloom_filter_df)
